"""Tests for the quality classifier against a reference formula and held-out labels. Low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm import queries
from plumbline.llm.quality import STATISTICS, fit_quality, text_statistics
from plumbline.llm.tables import is_held_out, read_table
from tests.compare import assert_same_table, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def junk(seed):
    tokens = words(seed, 60)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 30)][
        seed % 3
    ]


def test_text_statistics_match_hand_computed_values(spark):
    def smoothed_logit(ratio):
        return np.log((ratio + 0.01) / (1.01 - ratio))

    df = documents(
        spark, ["neighbour", "Go go go 42 #x.\n\nGo go go 42 #x.\nend", "end"]
    )
    actual = df.select(text_statistics("text")).collect()[1][0]
    assert dict(zip(STATISTICS, actual)) == pytest.approx(
        {
            "log_words": np.log(12),
            "log_word_length": np.log(30 / 12),
            "log_words_per_line": np.log(12 / 4),
            "upper_case": smoothed_logit(2 / 17),
            "digits": smoothed_logit(4 / 25),
            "punctuation": smoothed_logit(2 / 25),
            "symbols": smoothed_logit(2 / 25),
            "words_starting_with_letter": smoothed_logit(7 / 11),
            "words_ending_with_letter": smoothed_logit(7 / 11),
            "lines_ending_in_punctuation": smoothed_logit(2 / 3),
            "repeated_words": smoothed_logit(7 / 11),
            "stuttered_words": smoothed_logit(4 / 11),
            "commonest_word": smoothed_logit(5 / 11),
            "repeated_trigrams": smoothed_logit(3 / 9),
            "repeated_lines": smoothed_logit(1 / 3),
        }
    )


def test_scores_match_reference_formula_with_explicit_inverses(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + shift
        for count, shift in ((40, 0), (90, 1))
    ]
    records = [
        (point.tolist(), label)
        for label, points in enumerate(class_samples)
        for point in points
    ]
    examples_df = spark.createDataFrame(
        [*records, ([9.0, 9.0, 9.0], None), ([9.0, 9.0, 9.0], 7)], EXAMPLES_SCHEMA
    )
    model = fit_quality(examples_df, pooling=0.3, shrinkage=0.2)
    scored_rows = examples_df.select("statistics", model.score("statistics")).collect()

    points = np.array([row[0] for row in scored_rows])
    densities = []
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 130
    )
    for samples in class_samples:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = (
            0.8 * blended_cov + 0.2 * np.diag(np.diag(blended_cov)) + 0.01 * np.eye(3)
        )
        centred = points - samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        [row[1] for row in scored_rows], densities[1] / sum(densities), atol=1e-9
    )


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    texts = [generate_text(n, 40 + n) if n % 2 else junk(n) for n in range(160)] + [
        *EDGE_CASE_TEXTS * 2,
        "x" * 2_000_000,
    ]
    features_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "statistics", text_statistics("text")
    )
    model = fit_quality(
        features_df.filter("doc_id < 100").withColumn("label", F.col("doc_id") % 2)
    )
    scores = [
        score
        for _, score in rows(
            features_df.select("doc_id", model.score("statistics").alias("found"))
        )
    ]
    assert [score >= 0.7 for score in scores[100:160]] == [False, True] * 30
    assert all(0 <= score <= 1 for score in scores)
    assert scores[160] == scores[161] and scores[160:167] == scores[167:174]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_returns_class_prior_with_too_few_examples(spark, labels, expected):
    model = fit_quality(
        spark.createDataFrame(
            [([1.0, 2.0], label) for label in labels], EXAMPLES_SCHEMA
        )
    )
    assert spark.range(1).select(model.score(F.lit([0.0, 0.0]))).first()[
        0
    ] == pytest.approx(expected)


def test_quality_scores_query_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = queries.quality_scores(spark, sample_dir)
    by_label = scores_df.filter("held_out").join(labels_df, "doc_id").groupBy("quality")
    class_recalls = by_label.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    ).collect()
    assert len(class_recalls) == 2 and all(recall > 0.9 for _, recall in class_recalls)

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_table(queries.quality_scores(spark, str(tmp_path)), scores_df)
