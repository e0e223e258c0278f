"""Tests for secret scanning. All credentials are randomly generated test data and grant no access."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm.random_forest import Split, fit_forest
from plumbline.llm.secret_examples import generate_secret_examples
from plumbline.llm.secret_scan import (
    find_candidates,
    fit_secret_filter,
    scan_secrets,
    score_candidates,
)
from tests.compare import get_query_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

HEX_SECRET = "".join(random.Random(1).choices("0123456789abcdef", k=40))
ALPHANUMERIC_SECRET = "".join(
    random.Random(2).choices(string.ascii_letters + string.digits, k=32)
)


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_filter(generate_secret_examples(spark))


def test_candidates_include_offsets_and_same_line_context(spark):
    text = f"{ALPHANUMERIC_SECRET} 😀\nkey = '{HEX_SECRET}' ok\nlongwordwithoutanydigits https://host.example x=short"
    candidates = rows(
        find_candidates(documents(spark, [text] * 2, doc_id=[1, 1]), "source")
    )
    assert candidates == [
        (1, "", 0, 32, ALPHANUMERIC_SECRET, "", " 😀"),
        (1, "", 42, 82, HEX_SECRET, "key = '", "' ok"),
    ]


def test_reports_secrets_and_filters_false_positives(spark, forest):
    secret_texts = [
        f'{generate_text(1, 9)} token = "{HEX_SECRET}" {generate_text(2, 9)}',
        f"Authorization: Bearer {ALPHANUMERIC_SECRET}",
        f"{'la ' * 700_000}pwd={ALPHANUMERIC_SECRET}",
    ]
    benign_texts = [
        f"fixed in commit {HEX_SECRET} last week",
        'api_key = "YOUR_API_KEY_HERE"',
        "password: xxxxxxxxxxxx",
        "token = request.session.token",
        "call getDefaultConnectionFactory2 first",
        "x" * 1_000_000,
        "ab1" * 300_000,
    ]
    texts = [*secret_texts, *benign_texts[:-1], *EDGE_CASE_TEXTS]
    report_df = scan_secrets(
        with_conflicting_columns(documents(spark, texts)), forest, "source"
    )
    assert [
        texts[doc_id][start:end]
        for doc_id, start, end in rows(report_df, "doc_id", "start", "end")
    ] == [HEX_SECRET, ALPHANUMERIC_SECRET, ALPHANUMERIC_SECRET]
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_query_plan(report_df))
    assert (
        score_candidates(
            find_candidates(documents(spark, benign_texts), "source"), forest
        )
        .dropna()
        .count()
        == 6
    )


def test_secret_filter_held_out_recall_per_class(spark, forest):
    by_label = score_candidates(
        generate_secret_examples(spark, rows=1000, seed=1), forest
    ).groupBy("is_secret")
    class_recalls = by_label.agg(
        F.avg(((F.col("score") >= 0.5) == F.col("is_secret")).cast("int"))
    ).collect()
    assert len(class_recalls) == 2 and all(recall > 0.93 for _, recall in class_recalls)


def test_forest_sql_expression_matches_tree_traversal(spark):
    def predict_tree(node, point):
        while isinstance(node, Split):
            node = node.low if point[node.feature] <= node.at_most else node.high
        return node

    points = np.random.default_rng(0).normal(size=(500, 3))
    labels = ((points[:, 0] > 0) != (points[:, 1] > 0)).astype(float)
    model = fit_forest(points[:400], labels[:400], ["a", "b", "c"], trees=9)
    held_out_df = spark.createDataFrame(points[400:].tolist(), ["a", "b", "c"])
    scores = [row[0] for row in held_out_df.select(model.probability()).collect()]
    np.testing.assert_allclose(
        scores,
        [
            np.mean([predict_tree(tree, point) for tree in model.trees])
            for point in points[400:]
        ],
    )
    assert np.mean((np.array(scores) > 0.5) == labels[400:]) > 0.9


def test_untrained_filter_keeps_all_candidates_and_empty_input_returns_no_rows(spark):
    unlabelled_df = spark.createDataFrame(
        [(None,) * 5], generate_secret_examples(spark, rows=1).schema
    )
    untrained_filter = fit_secret_filter(unlabelled_df)
    assert rows(
        scan_secrets(
            documents(spark, [f"commit {HEX_SECRET}"]), untrained_filter, "source"
        ),
        "preview",
        "score",
    ) == [(f"{HEX_SECRET[:4]}…", 1.0)]
    assert scan_secrets(documents(spark, []), untrained_filter, "source").isEmpty()
