"""Tests for atomic table writes and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plumbline import runtime
from plumbline.sources.folders import Folder
from plumbline.sources.warehouse import MissingInputError
from tests.build import create_df
from tests.compare import get_query_plan, rows


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingInputError, match="facts"):
        warehouse.table("facts").read()


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    initial_df = table.replace(spark.range(1))
    for _ in range(5):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert (rows(initial_df), rows(table.read())) == ([(0,)], [(5,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert rows(table.read()) == [(0,), (1,)]


def test_replace_partitions_overwrites_only_listed_partitions_even_with_no_rows(
    spark, warehouse
):
    def make_df(n, *partitions):
        return create_df(
            spark,
            "part string, n int",
            [{"part": partition, "n": n} for partition in partitions],
        )

    table = warehouse.table("parts")
    table.replace_partitions(
        make_df(1, "01", "a/b=%20 c", "z"), "part", ["01", "a/b=%20 c", "z"]
    )
    table.replace_partitions(make_df(2, "a/b=%20 c"), "part", ["a/b=%20 c", "z"])
    assert rows(table.read()) == [("01", 1), ("a/b=%20 c", 2)]
    assert rows(table.read(["01", "z"])) == [("01", 1)]


def test_only_unreferenced_folders_are_superseded_and_none_are_deleted(
    spark, warehouse
):
    candidate = warehouse.table("candidate")
    published = warehouse.table("published")
    candidate.replace(spark.range(1))
    published.adopt(candidate)
    candidate.replace(spark.range(2))
    unpublished_path = candidate.parts()["all"]
    candidate.replace(spark.range(3))
    assert published.read().count() == 1
    assert warehouse.superseded_folders() == [unpublished_path]
    assert Path(unpublished_path).exists()


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.write_note("1.json", "second")
    assert folder.read_note("1.json") == "first é"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert runtime.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "/shared/"}), "x"
    ).startswith("/shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(make_cluster_session({}), "x")


def test_lookup_is_broadcast_only_below_size_limit(spark):
    assert "broadcast" in get_query_plan(
        runtime.broadcast_if_small(spark.range(10), limit_bytes=1000), "extended"
    )
    assert "broadcast" not in get_query_plan(
        runtime.broadcast_if_small(spark.range(1000), limit_bytes=1000), "extended"
    )
