"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the input table
directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import decontamination, jaccard_join, language_id, packing, pii
from plumbline.llm.pii_examples import generate_pii_examples
from plumbline.llm.queries import load_vocabulary
from plumbline.llm.tables import is_held_out, read_table, stored, apply_text_settings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a top language probability below 0.5.

    The language model is trained on the documents' own labels. If no language can be learned, the probability
    filter is skipped and only documents without letters are dropped.
    """
    apply_text_settings(spark)
    model = language_id.fit_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    return (
        language_id.filter_by_language(docs, model)
        if model.trees
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest document id in each group."""
    apply_text_settings(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` for modified texts. No rows are dropped."""
    apply_text_settings(spark)
    masked = pii.fit_tagger(generate_pii_examples(spark)).redact("text")
    updates = {
        "text": masked,
        "n_chars": F.when(masked != F.col("text"), F.length(masked)).otherwise(
            F.col("n_chars")
        ),
    }
    return docs.withColumns(
        {name: value for name, value in updates.items() if name in docs.columns}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 4096-token sequences. Return one row per segment, with its token ids and their checksum."""
    apply_text_settings(spark)
    return packing.pack_documents(docs, load_vocabulary(), window=4096).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
