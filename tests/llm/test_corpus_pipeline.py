"""End-to-end pipeline tests on a corpus with a test case for each stage. The email address is synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from plumbline.llm.queries import load_vocabulary
from plumbline.llm.tables import read_table, stored
from tests.compare import rows
from tests.llm.corpus import documents, edited, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_TEXTS = [generate_text(n, 120) for n in range(12)] + [
    generate_text("long", 60_000)
]
BAD_TEXTS_BY_STAGE = {
    "language_id": [None, "", "12345 !!!", "これは日本語の文章です"],
    "jaccard_join": [CLEAN_TEXTS[0], edited(CLEAN_TEXTS[1], 1, 1)],
    "decontamination": [f"{generate_text('host', 200)} {BENCHMARK_ITEM}"],
}


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_output_is_masked_and_packed(
    spark, tmp_path
):
    texts = [
        *CLEAN_TEXTS,
        f"{generate_text('personal', 50)} jo@mail.example",
        *sum(BAD_TEXTS_BY_STAGE.values(), []),
    ]
    langs = ["south"] * len(CLEAN_TEXTS) + [None] * (len(texts) - len(CLEAN_TEXTS))
    input_df = with_conflicting_columns(documents(spark, texts, lang=langs))
    data_dir = write_tables(
        spark, tmp_path, input_df.union(input_df.filter("doc_id = 5"))
    )

    docs_df, expected_ids = read_table(spark, data_dir, "documents"), list(
        range(len(texts))
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        del expected_ids[
            len(CLEAN_TEXTS)
            + 1 : len(CLEAN_TEXTS)
            + 1
            + len(BAD_TEXTS_BY_STAGE.get(name, []))
        ]
        assert docs_df.dtypes == input_df.dtypes and {
            doc_id for (doc_id,) in rows(docs_df, "doc_id")
        } == set(expected_ids)
    expected_texts = [*CLEAN_TEXTS, f"{generate_text('personal', 50)} <EMAIL>"]
    assert rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)
    ]

    segments = rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir),
        "doc_id",
        "start",
        "ids",
    )
    encodings = Tokenizer.from_str(load_vocabulary().definition).encode_batch(
        expected_texts, add_special_tokens=False
    )
    packed = np.frombuffer(b"".join(ids for *_, ids in segments), "<u4")
    assert packed.tolist() == [
        token for encoding in encodings for token in [*encoding.ids, 2]
    ]


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()
