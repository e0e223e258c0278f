"""Tests for the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import itertools
from collections import Counter

import numpy as np
import pytest

from plumbline.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from plumbline.llm.lsh_forest import LshForestConfig, TrieIndex
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_helpers import reference_connected_components

LONG = generate_text("long", 120_000)
SHARED = generate_text("shared", 60)
NUMBERED = [f"w{n}" for n in range(54)]
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(edited(generate_text("family", 150), n, n % 5) for n in range(90)),
    *(f"{SHARED} {generate_text(n, n * 3)}" for n in range(25)),
    *(" ".join(words("chain", 400)[10 * n : 10 * n + 150]) for n in range(20)),
    *["Many COPIES of one short text", "many copies  of\none short text"] * 40,
    # 50, 40 and 39 shingles: similarity to the first is exactly at the threshold for the second, below it for the third.
    *(" ".join(NUMBERED[:size]) for size in (54, 44, 43)),
    LONG,
    edited(LONG, "long", 900),
]


def shingles(text):
    tokens = (text or "").lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
    ) - {()}


@pytest.fixture(scope="module")
def links():
    shingle_sets = list(map(shingles, TEXTS))
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
    }
    similarities = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize(
    "forest",
    [LshForestConfig(), LshForestConfig(block_shingles=2000)],
    ids=["whole subtrees", "split subtrees"],
)
def test_pairs_and_clusters_match_brute_force(spark, links, forest):
    join = JaccardJoin(with_conflicting_columns(documents(spark, TEXTS)), forest)
    roots = reference_connected_components(links)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    exact_roots = reference_connected_components(
        [pair for pair, similarity in links.items() if similarity == 1]
    )
    assert rows(join.classes()) == [
        (n, roots.get(n, n), degrees[n], exact_roots.get(n, n))
        for n in range(len(TEXTS))
    ]
    assert rows(join.duplicates()) == [
        (n, root) for n, root in sorted(roots.items()) if n != root or n in exact_roots
    ]
    assert rows(join.pairs()) == [
        (*pair, similarity)
        for pair, similarity in links.items()
        if all(exact_roots.get(doc_id, doc_id) == doc_id for doc_id in pair)
    ]


def test_recall_at_threshold_meets_target():
    config = LshForestConfig(target_recall=0.9, trees=8, depth=10)
    num_pairs = 2000
    shingle_hashes = np.random.default_rng(0).integers(
        2**63, size=(num_pairs, 100), dtype=np.uint64
    )
    signatures = np.repeat(
        config.sign([*shingle_hashes[:, :90], *shingle_hashes[:, 10:]]),
        config.trees,
        axis=0,
    )
    doc_ids, tree_ids = np.divmod(np.arange(len(signatures)), config.trees)
    index = TrieIndex(config, np.zeros_like(doc_ids), tree_ids, signatures)
    candidates = index.candidates(
        index.prefixes_for_recall(), np.zeros_like(doc_ids), np.full_like(doc_ids, 90)
    )
    pairs = [
        tuple(sorted(pair))
        for left, right in candidates
        for pair in zip(doc_ids[left], doc_ids[right])
    ]
    assert len(set(pairs)) == len(pairs) and all(
        right_id == left_id + num_pairs for left_id, right_id in pairs
    )
    assert 0.9 * num_pairs <= len(pairs) < num_pairs


def test_dense_buckets_use_shorter_prefixes():
    config = LshForestConfig()
    signatures = config.sign(
        config.shingle_sets(["alone", *["one of two"] * 2, *["one of many"] * 100])
    )
    zeros = np.zeros(len(signatures), int)
    singleton_prefix, pair_prefix, dense_prefix = TrieIndex(
        config, zeros, zeros, signatures
    ).prefixes_for_recall()[[0, 1, 3]]
    assert singleton_prefix > pair_prefix > dense_prefix == config.shortest_prefix


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(threshold=0.3, trees=4)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text("kept", 200)
    records = [
        (4, text),
        (4, text),
        (9, edited(text, 1, 1)),
        (5, None),
        (6, None),
        (None, text),
        (7, generate_text(7, 50)),
    ]
    doc_ids, texts = zip(*records)
    df = with_conflicting_columns(documents(spark, texts, doc_id=doc_ids))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (4,), (5,), (6,), (7,)]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()
