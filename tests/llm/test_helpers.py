"""Tests for shared operator utilities: batching, word hashing and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.batches import slice_by_weight, rebatch_by_key
from plumbline.llm.components import connected_components, find_local_roots
from plumbline.llm.lsh_forest import LshForestConfig
from tests.compare import rows


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_slice_by_weight_respects_limit_and_isolates_oversized_items():
    assert list(slice_by_weight(np.array([2, 3, 9, 1, 1, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 7))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched_keys = [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(rebatched_keys, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched_keys) == len(set(keys))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé😀 \n ", max_size=25), min_size=2, max_size=4))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    def extract_shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}

    hashed_sets = [
        set(hashes.tolist())
        for hashes in LshForestConfig(shingle_words=3).shingle_sets(texts)
    ]
    reference_sets = list(map(extract_shingles, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )
    assert (
        rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_find_local_roots_matches_reference(edges):
    expected = reference_connected_components(edges)
    assert find_local_roots(20, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(20)
    ]
