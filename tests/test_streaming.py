"""Tests that streaming results are unaffected by out-of-order data and job restarts."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbline.queries import streams
from plumbline.schemas import FACTS_SCHEMA
from plumbline.sources import snapshots
from plumbline.sources.inputs import Inputs
from plumbline.streaming import facts, feeds, raw
from plumbline.streaming.sinks import MAX_LAYERS, LayeredTable
from tests import awkward, build
from tests.compare import (
    assert_same_table,
    get_query_plan,
    rows,
    run_sql,
    count_shuffled_rows,
    task_sizes,
)
from tests.faults import stopping_after_commit, stopping_before_commit

CATALOGUE_TABLES = ("countries", "indicators", "series_pairs")


class BatchFeeder:
    """Write the edge-case tables as streaming input, in random row order and split into three batches."""

    def __init__(self, spark, input_dir):
        self.inputs = Inputs(spark, str(input_dir))
        self.tables = {
            name: random.Random(3).sample(data, len(data))
            for name, data in awkward.tables().items()
        }
        for name in CATALOGUE_TABLES:
            self.write(name, self.tables.pop(name), "all")

    def deliver(self, batch_index):
        for name, records in self.tables.items():
            self.write(name, records[batch_index::3], batch_index)

    def stream(self, name):
        return (
            feeds.build_fact_stream(self.inputs)
            if name == "facts"
            else feeds.watch(self.inputs, name)
        )

    def write(self, name, records, file_stem):
        table_dir = Path(self.inputs.path(name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            build.create_arrow_table(name, records), table_dir / f"{file_stem}.parquet"
        )


@pytest.fixture
def arrivals(spark, tmp_path):
    return BatchFeeder(spark, tmp_path / "inputs")


@pytest.mark.parametrize(
    ("job_type", "catalogue", "stream", "stopping", "statement"),
    [
        (
            raw.FetchHealth,
            [],
            "api_responses",
            stopping_after_commit,
            "STREAM_FETCH_HEALTH_SQL",
        ),
        (
            raw.PageAssembly,
            [],
            "api_responses",
            stopping_after_commit,
            "STREAM_PAGE_ASSEMBLY_SQL",
        ),
        (
            facts.NewValues,
            [],
            "who_rows",
            stopping_after_commit,
            "STREAM_NEW_VALUES_SQL",
        ),
        (
            facts.FactUpsert,
            [],
            "facts",
            stopping_after_commit,
            "STREAM_FACT_UPSERT_SQL",
        ),
        (
            facts.WindowGaps,
            ["series_pairs"],
            "facts",
            stopping_before_commit,
            "STREAM_WINDOW_GAPS_SQL",
        ),
        (
            facts.WindowGaps,
            ["series_pairs"],
            "facts",
            stopping_after_commit,
            "STREAM_WINDOW_GAPS_SQL",
        ),
        (
            facts.QualityMonitor,
            ["indicators"],
            "facts",
            stopping_before_commit,
            "STREAM_QUALITY_MONITOR_SQL",
        ),
        (
            facts.QualityMonitor,
            ["indicators"],
            "facts",
            stopping_after_commit,
            "STREAM_QUALITY_MONITOR_SQL",
        ),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    arrivals, warehouse, job_type, catalogue, stream, stopping, statement
):
    job = job_type(warehouse, *map(arrivals.inputs.read, catalogue))
    arrivals.deliver(0)
    job.catch_up(arrivals.stream(stream))
    arrivals.deliver(1)
    with stopping(job.name), pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(arrivals.stream(stream))
    arrivals.deliver(2)
    result_df = job.catch_up(arrivals.stream(stream))
    assert_same_table(
        result_df, run_sql(getattr(streams, statement), arrivals.inputs.folder)
    )


def test_flattener_recovers_from_lost_checkpoint_commit_and_quarantines_corrupt_files(
    arrivals, warehouse
):
    job = raw.SnapshotFlattener(warehouse)
    for batch_index in (0, 1):
        arrivals.deliver(batch_index)
        job.catch_up(arrivals.stream("snapshot_files"))
    # Simulate a crash after writing the second batch but before committing it to the checkpoint.
    for commit_file in Path(warehouse.path(f"checkpoints/{job.name}/commits")).glob(
        "*1*"
    ):
        commit_file.unlink()
    arrivals.deliver(2)
    result_df = job.catch_up(arrivals.stream("snapshot_files"))
    assert_same_table(
        result_df, run_sql(streams.STREAM_SNAPSHOT_FLATTEN_SQL, arrivals.inputs.folder)
    )
    assert_same_table(
        job.broken_files(),
        snapshots.broken_files(
            snapshots.filter_json_files(arrivals.inputs.snapshot_files)
        ),
    )


def test_replay_emits_all_rows_across_multiple_batches(awkward_inputs, tmp_path):
    stream = feeds.replay(awkward_inputs, "who_rows")
    sizes = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert (
        len(sizes) == feeds.REPLAY_BATCHES
        and sum(sizes) == awkward_inputs.who_rows.count()
    )


def create_facts_df(spark, records):
    return build.create_df(spark, f"run_date string, {FACTS_SCHEMA}", records)


def count_written_rows(warehouse, name):
    """Count the rows written to a table across all versions."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.path(name)).rglob("*.parquet")
    )


def test_upsert_writes_only_incoming_rows(spark, warehouse):
    job = facts.FactUpsert(warehouse)
    for batch_id, count in enumerate([3000, 30]):
        records = [
            build.estimate(
                "AAA", 2000, batch_id, indicator=str(n), run_date=str(batch_id)
            )
            for n in range(count)
        ]
        job.merge(job.prepare(create_facts_df(spark, records)), batch_id)
    assert count_written_rows(warehouse, job.name) == 3030
    assert rows(job.result().groupBy("value").count()) == [(0, 2970), (1, 30)]


def test_revised_estimate_rewrites_only_gaps_in_affected_windows(arrivals, warehouse):
    job = facts.WindowGaps(warehouse, arrivals.inputs.series_pairs)
    arrivals.write(
        "who_rows", [build.who_row(year=year) for year in range(1990, 2020)], "first"
    )
    arrivals.write(
        "dhs_rows",
        [build.dhs_row(year=year) for year in (2000, 2004, 2010, 2015)],
        "first",
    )
    job.catch_up(arrivals.stream("facts"))
    arrivals.write(
        "who_rows",
        [build.who_row(year=2000, value=150.0, run_date="2025-02-01")],
        "revision",
    )
    gaps = rows(job.catch_up(arrivals.stream("facts")), "survey_year", "who_window")
    assert (
        gaps == [(2000, 110), (2004, 110), (2010, 100), (2015, 100)]
        and count_written_rows(warehouse, job.name) == 4 + 2
    )


def test_window_gaps_limit_shuffled_rows_and_do_not_rewrite_adjacent_gaps(
    spark, arrivals, warehouse
):
    job = facts.WindowGaps(warehouse, arrivals.inputs.series_pairs)
    arrivals.write(
        "who_rows", [build.who_row(year=year) for year in range(1020, 2020)], "first"
    )
    arrivals.write(
        "dhs_rows", [build.dhs_row(year=year) for year in range(2000, 2020)], "first"
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: job.catch_up(arrivals.stream("facts")))
        < 200
    )
    arrivals.write(
        "who_rows",
        [build.who_row(year=2008, value=150.0, run_date="2025-02-01")],
        "revision",
    )
    gaps = rows(job.catch_up(arrivals.stream("facts")), "survey_year", "who_window")
    assert gaps == [
        (year, 110 if 2008 <= year <= 2012 else 100) for year in range(2000, 2020)
    ]
    assert count_written_rows(warehouse, job.name) == 20 + 5


def test_window_gaps_handle_null_keys_duplicate_pairs_and_extreme_years(
    spark, arrivals, warehouse
):
    # Synthetic data: years around zero and at both int32 limits, plus invalid pairs.
    int_min = -(2**31)
    int_max = 2**31 - 1
    pair = build.PAIRS[0]
    pairs = [
        pair,
        pair,
        pair | {"pair_id": None},
        pair | {"pair_id": 2, "who_indicator": None},
    ]
    years = [
        *range(int_min, int_min + 5),
        *range(-5, 2),
        *range(int_max - 4, int_max + 1),
        None,
    ]
    invalid_overrides = [
        {"value": float("nan")},
        {"value": None},
        {"country_iso3": None, "value": 1.0},
    ]
    invalid_updates = [
        build.who_row(year=0, run_date="2025-02-01", **overrides)
        for overrides in invalid_overrides
    ]
    arrivals.write(
        "who_rows",
        [build.who_row(year=year) for year in years] * 2 + invalid_updates,
        "all",
    )
    arrivals.write("dhs_rows", [build.dhs_row(year=year) for year in years] * 2, "all")
    gaps_df = facts.WindowGaps(
        warehouse, build.create_df(spark, "series_pairs", pairs)
    ).catch_up(arrivals.stream("facts"))
    assert rows(gaps_df) == [
        (1, "AAA", year, 110, 100, 10) for year in (int_min + 4, -1, 0, 1, int_max)
    ]


def test_compaction_limits_layer_count_without_rewriting_large_layer(spark, warehouse):
    table = warehouse.table("numbers")
    layered_table = LayeredTable(table, lambda df: df.distinct())
    layered_table.add(spark.range(100_000), 0)
    for batch_id in range(1, 3 * MAX_LAYERS):
        layered_table.add(spark.range(-batch_id, 1, numPartitions=1), batch_id)
        assert len(table.parts()) <= MAX_LAYERS
    assert (
        layered_table.read().count() == 100_000 + 3 * MAX_LAYERS - 1
        and count_written_rows(warehouse, "numbers") < 101_000
    )


def test_quality_monitor_state_is_pruned_by_run_date_and_survives_compaction(
    spark, warehouse
):
    job = facts.QualityMonitor(warehouse, build.catalogue(spark)[1])

    def make_batch(run):
        return job.prepare(
            create_facts_df(spark, [build.estimate("AAA", 2000, 1.0, run_date=run)])
        )

    for batch_id in range(MAX_LAYERS + 2):
        job.merge(make_batch(f"run{batch_id % 9}"), batch_id)
    assert rows(
        job.result().filter("NOT passed"), "run_date", "n_facts", "duplicate_keys"
    ) == [("run0", 2, 1)]
    assert len(warehouse.table(f"{job.name}_keys").parts()) < MAX_LAYERS
    assert re.search(
        r"PartitionFilters: .*run_date#\d+ = run1",
        get_query_plan(job.increments(make_batch("run1"), 99)),
    )


def test_quality_monitor_limits_partition_size_for_large_batch(
    spark, warehouse, rows_per_task
):
    job = facts.QualityMonitor(warehouse, build.catalogue(spark)[1])
    records = [
        build.estimate("AAA", 2000, 1.0, indicator=str(i), run_date="1")
        for i in range(1200)
    ]
    batch_df = job.prepare(create_facts_df(spark, records))
    sizes = task_sizes(job.increments(batch_df, 0))
    assert sum(sizes) == 1200 and max(sizes) < 2 * rows_per_task
    job.merge(batch_df, 0)
    # Keys from the previous batch now make up half of each task's input rows.
    assert max(task_sizes(job.increments(batch_df, 1))) < rows_per_task
    job.merge(batch_df, 1)
    assert rows(job.result(), "n_facts", "duplicate_keys") == [(2400, 1200)]


def test_window_gaps_batch_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, rows_per_task
):
    n_rows = 5 * rows_per_task * spark.sparkContext.defaultParallelism
    estimates = [
        build.who_row(year=1990 + n % 30, value=1.0 + n, run_date=str(n // 30))
        for n in range(n_rows)
    ]
    tables = dict(
        zip(CATALOGUE_TABLES, (build.COUNTRIES, build.INDICATORS, build.PAIRS))
    )
    tables |= {
        "who_rows": estimates,
        "dhs_rows": [build.dhs_row(year=year) for year in (2000, 2010)],
    }
    input_dir = build.write_inputs(tmp_path, tables)
    batch_ids = []
    original_merge = facts.WindowGaps.merge

    def merge_spy(job, batch_df, batch_id):
        batch_ids.append(batch_id)
        original_merge(job, batch_df, batch_id)

    monkeypatch.setattr(facts.WindowGaps, "merge", merge_spy)
    gaps_df = streams.stream_window_gaps(spark, input_dir)
    assert len(batch_ids) == 5 and gaps_df.count() == 2
    assert_same_table(gaps_df, run_sql(streams.STREAM_WINDOW_GAPS_SQL, input_dir))
