"""Tests for sharding against a sequential reference implementation."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from plumbline.llm import queries
from plumbline.llm.sharding import assign_shards, stored_size, write_shards
from tests.compare import assert_same_table, get_query_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("uncoalesced")
TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n, n % 37 * 5) for n in range(300))]


def reference_shard_assignments(texts, num_shards):
    sizes = [len((text or "").encode()) + 16 for text in texts]
    offset, next_slot, assignments = 0, Counter(), []
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((offset, size, shard, next_slot[shard]))
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    return assignments


def test_shards_are_contiguous_and_balanced_under_any_partitioning(spark):
    sharded_df = assign_shards(
        documents(spark, TEXTS).repartition(5), 7, stored_size("text")
    )
    actual = rows(sharded_df, "doc_id", "text", "byte_offset", "size", "shard", "slot")
    assert actual == [
        (n, TEXTS[n], *assignment)
        for n, assignment in enumerate(reference_shard_assignments(TEXTS, 7))
    ]
    shard_sizes = [
        sum(row[3] for row in actual if row[4] == shard) for shard in range(7)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 7) <= max(row[3] for row in actual)
        for size in shard_sizes
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_query_plan(sharded_df))


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    sharded_df = assign_shards(
        documents(spark, ["same"] * 400, doc_id=[None] * 100 + [3] * 300),
        8,
        stored_size("text"),
    )
    assert rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(8) for slot in range(50)
    ]


def test_oversized_document_leaves_adjacent_shards_empty(spark):
    texts = ["a", "b" * 3_000_000, "c"]
    assert rows(
        assign_shards(documents(spark, texts), 5, stored_size("text")), "shard"
    ) == [(0,), (2,), (4,)]


def test_handles_conflicting_columns_and_empty_input(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, ["a", "b"])), 2, stored_size("text")
    )
    assert rows(sharded_df, "shard", "size", "part", "row") == [
        (0, 17, "extra", "extra"),
        (1, 17, "extra", "extra"),
    ]
    assert assign_shards(documents(spark, []), 2, stored_size("text")).isEmpty()


def test_written_shards_read_back_in_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, TEXTS), 3, stored_size("text")),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == TEXTS


def test_document_shards_query_matches_reference_sql(spark, sample_dir):
    actual_df = queries.document_shards(spark, sample_dir).select(
        "doc_id", "size", "shard", "slot"
    )
    assert_same_table(actual_df, run_sql(queries.DOCUMENT_PLACES_SQL, sample_dir))
