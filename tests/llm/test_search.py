"""Tests for top-k search against brute-force scoring of all pairs."""

import math
import random
from collections import Counter

import pytest

from plumbline.llm import queries
from plumbline.llm.search import quantise, top_k
from tests.compare import assert_same_table, rows
from tests.llm.corpus import run_sql, with_conflicting_columns

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force_top_k(query_vectors, corpus, k):
    def dot_product(left, right):
        weights = Counter()
        for term, weight in zip(*left[1:]):
            weights[term] += weight
        return sum(weights[term] * weight for term, weight in zip(*right[1:]))

    ranked = (
        (
            query[0],
            sorted(
                (-dot_product(query, row), row[0])
                for row in corpus
                if row[0] != query[0]
            ),
        )
        for query in query_vectors
    )
    return sorted(
        (query_id, rank, match_id, -neg_score)
        for query_id, matches in ranked
        for rank, (neg_score, match_id) in enumerate(matches[:k], 1)
    )


@pytest.mark.parametrize(
    ("terms", "largest"),
    [(6, 2), (400, 300), (12, 10**8)],
    ids=["tied", "sparse", "wide"],
)
def test_top_k_matches_brute_force_across_block_sizes(spark, terms, largest):
    rng = random.Random(terms)
    corpus = [
        (
            vec_id,
            rng.choices(range(terms), k=size),
            [rng.randint(-largest, largest) for _ in range(size)],
        )
        for vec_id, size in enumerate(rng.choices(range(9), k=240))
    ]
    corpus += [(vec_id, *corpus[3][1:]) for vec_id in range(300, 400)] + corpus[1:3]
    query_vectors = corpus[:330:3]
    input_dfs = [
        with_conflicting_columns(spark.createDataFrame(vectors, SPARSE_VECTOR_SCHEMA))
        for vectors in (query_vectors, corpus)
    ]
    assert rows(
        top_k(*input_dfs, k=7, block_rows=40 if terms < 10 else 400)
    ) == brute_force_top_k(query_vectors, corpus, 7)


def test_duplicate_queries_and_skewed_ids_return_full_top_k(spark):
    corpus = [(vec_id, [0], [vec_id]) for vec_id in range(1, 30)] + [
        (50, [0], [26])
    ] * 200
    corpus += [(60, [0], [-weight]) for weight in range(100)]
    query_vectors = [(1, [0], [1]), (70, [0], [-1])]
    input_dfs = [
        spark.createDataFrame(vectors, SPARSE_VECTOR_SCHEMA)
        for vectors in (query_vectors * 3, corpus)
    ]
    assert rows(top_k(*input_dfs, k=7, block_rows=40)) == brute_force_top_k(
        query_vectors, corpus, 7
    )


def test_quantise_drops_invalid_vectors_and_floors_components(spark):
    vectors = [
        [0.5, -0.001, 0.01],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [1.0],
    ]
    embeddings_df = spark.createDataFrame(
        [*enumerate(vectors), (None, [1.0])], "vec_id long, embedding array<float>"
    )
    sparse_df = quantise(with_conflicting_columns(embeddings_df))
    assert rows(sparse_df) == [(0, [0, 1], [32, -1]), (5, [], []), (6, [0], [64])]
    assert rows(top_k(sparse_df.filter("id = 0"), sparse_df)) == [
        (0, 1, 6, 2048),
        (0, 2, 5, 0),
    ]


def test_skips_null_entries_and_clips_scores_to_int64(spark):
    corpus = [
        (1, [0], [2**62]),
        (2, [0], [2**62]),
        (3, [0, None, 4], [-1, 5, None]),
        (4, None, None),
        (None, [0], [1]),
    ]
    df = spark.createDataFrame(corpus, SPARSE_VECTOR_SCHEMA)
    assert rows(top_k(df.filter("id = 1"), df)) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 0),
        (1, 3, 3, -(2**62)),
    ]


def test_empty_queries_or_corpus_return_no_rows(spark):
    non_empty_df = spark.createDataFrame([(1, [0], [1])], SPARSE_VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], SPARSE_VECTOR_SCHEMA)
    assert (
        rows(top_k(non_empty_df, empty_df)) == rows(top_k(empty_df, non_empty_df)) == []
    )


def test_nearest_vectors_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.nearest_vectors(spark, sample_dir),
        run_sql(queries.NEAREST_VECTORS_SQL, sample_dir),
    )
