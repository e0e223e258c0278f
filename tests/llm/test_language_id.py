"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm import language_id, queries
from plumbline.llm.language_id import (
    LanguageModel,
    fit_languages,
    filter_by_language,
    normalise_texts,
)
from plumbline.llm.ppm import ContextTree, extract_ngrams
from plumbline.llm.tables import read_table
from tests.compare import rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


def build_context_tree(data, order):
    return ContextTree(
        *np.unique(extract_ngrams(b" " * order + data, order), return_counts=True),
        order,
    )


def reference_ppm_bits(training_data, data, order):
    context_counts, bits = defaultdict(Counter), 0.0
    training_data, data = b" " * order + training_data, b" " * order + data
    for i in range(order, len(training_data)):
        for length in range(order + 1):
            context_counts[training_data[i - length : i]][training_data[i]] += 1
    for i in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None,
            (context_counts[data[i - length : i]] for length in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[data[i]] or len(byte_counts)))
            if byte_counts[data[i]]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 20
    texts = [generate_text(n, 80, lang) for n, lang in enumerate(langs)]
    texts, langs = [*texts, *texts[:1] * 50, "unlabelled", None, "123"], [
        *langs,
        *["north"] * 50,
        None,
        "x",
        "y",
    ]
    training_df = documents(spark, texts, lang=langs)
    return fit_languages(with_conflicting_columns(training_df))


@pytest.mark.parametrize("order", [0, 2, 5])
def test_code_lengths_match_reference_across_chunk_boundaries(monkeypatch, order):
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 97)
    training_data, *streams = normalise_texts(
        [
            generate_text(1, 300),
            generate_text(2, 60),
            "x",
            generate_text(3, 20, "east"),
            "la mi",
        ]
    )
    code_lengths = LanguageModel(
        {"south": build_context_tree(training_data, order)}, order
    ).code_lengths(streams)[:, 0]
    np.testing.assert_allclose(
        code_lengths,
        [reference_ppm_bits(training_data, stream, order) for stream in streams],
    )


@pytest.mark.parametrize("context", [b"lam", b"zzz", b"zla", b"   "])
def test_byte_probabilities_sum_to_one(context):
    ngrams = np.concatenate(
        [extract_ngrams(context + bytes([byte]), 3) for byte in range(256)]
    )
    assert np.exp2(
        -build_context_tree(generate_text(1, 300).encode(), 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def test_identifies_unseen_texts_regardless_of_case_length_or_punctuation(spark, model):
    langs = [*SYLLABLES] * 10
    texts = [
        generate_text(("new", n), 6, lang).upper().replace(" ", "!! ")
        for n, lang in enumerate(langs)
    ]
    # The prefix is in a different language, so this text must be scored in full.
    long_text = (
        f"{generate_text(1, 50_000, 'north')} {generate_text(2, 400_000, 'south')}"
    )
    predictions = rows(
        documents(spark, [*texts, long_text]).select(
            "doc_id", model.identify("text")["lang"].alias("found")
        )
    )
    assert list(model.trees) == sorted(SYLLABLES) and [
        lang for _, lang in predictions
    ] == [*langs, "south"]


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    df = with_conflicting_columns(
        documents(
            spark,
            [
                None,
                "",
                "12 !? 😀",
                "これは日本語の文章です",
                *[generate_text(5, 9)] * 2,
            ],
        )
    )
    predictions = [row[0] for row in df.select(model.identify("text")).collect()]
    assert predictions[:3] == [("und", 0, None)] * 3 and predictions[3].score < 0.01
    filtered_df = filter_by_language(df, model)
    assert filtered_df.columns == df.columns and rows(filtered_df, "doc_id") == [
        (4,),
        (5,),
    ]
    assert filter_by_language(df, model, languages=["north"]).isEmpty()


def test_ties_resolve_to_first_language_alphabetically(spark):
    df = documents(spark, [generate_text(1, 50)] * 2, lang=["b", "a"])
    prediction = df.select(fit_languages(df).identify("text")).first()[0]
    assert (prediction.lang, prediction.score) == ("a", pytest.approx(0.5))


@pytest.mark.parametrize("bound", [{"max_documents": 2}, {"max_bytes": 5}])
def test_training_respects_document_and_byte_limits(spark, bound):
    df = documents(spark, [letter * 3 for letter in "abcdef"], lang=["x"] * 6)
    tree = fit_languages(df, order=0, **bound).trees["x"]
    assert (tree.code_lengths(extract_ngrams(b"abcdef", 0)) < 8).sum() == 2


def test_untrained_model_returns_undetermined(spark):
    untrained_model = fit_languages(documents(spark, []))
    assert documents(spark, ["word"]).select(untrained_model.identify("text")).first()[
        0
    ] == ("und", 0, None)


def test_document_languages_query_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
