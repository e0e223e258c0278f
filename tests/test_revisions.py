"""Tests for revision tracking, using a small dataset with hand-computed expected results."""

import re

import pytest
from pyspark.sql import functions as F

from plumbline.operators import intervals, progress, revisions
from plumbline.operators.align import align
from plumbline.runtime import BROADCAST_BYTES
from plumbline.schemas import FACTS_SCHEMA
from tests.build import (
    FIVE_YEAR_RECALL,
    PAIRS,
    catalogue,
    dhs_row,
    estimate,
    create_df,
    survey,
    who_row,
)
from tests.compare import get_query_plan, rows, task_sizes

# Values for two years across runs 1 to 6. Run 3 skipped the indicator, and run 4 has a duplicate key.
VALUES_BY_YEAR_AND_RUN = {
    2000: {"1": [10.0], "2": [10.0], "4": [10.0], "6": [10.0]},
    2001: {"2": [20.0], "4": [5.0, 25.0], "5": [20.0], "6": [30.0]},
}


@pytest.fixture
def facts(spark):
    records = [
        estimate("AAA", year, value, run_date=run)
        for year, runs in VALUES_BY_YEAR_AND_RUN.items()
        for run, values in runs.items()
        for value in values
    ]
    return create_df(
        spark,
        f"run_date string, {FACTS_SCHEMA}",
        [*records, estimate("AAA", None, 1.0, run_date="3")],
    )


def test_change_feed_excludes_initial_and_skipped_runs(facts):
    assert rows(
        revisions.change_feed(facts),
        "year",
        "previous_run",
        "run_date",
        "change",
        "old_value",
    ) == [
        (2000, "4", "5", "withdrawn", 10.0),
        (2000, "5", "6", "added", None),
        (2001, "1", "2", "added", None),
        (2001, "2", "4", "revised", 20.0),
        (2001, "4", "5", "revised", 25.0),
        (2001, "5", "6", "revised", 20.0),
    ]


def test_restored_value_creates_new_version(facts):
    assert rows(
        revisions.version_history(facts),
        "year",
        "version",
        "value",
        "valid_from",
        "valid_to",
    ) == [
        (2000, 1, 10.0, "1", "5"),
        (2000, 2, 10.0, "6", None),
        (2001, 1, 20.0, "2", "4"),
        (2001, 2, 25.0, "4", "5"),
        (2001, 3, 20.0, "5", "6"),
        (2001, 4, 30.0, "6", None),
    ]


def test_revision_summary_compares_only_first_and_last_runs(facts):
    assert rows(revisions.summarise_revisions_by_era(facts)) == [
        ("deaths", "2000s", 2, 1, 25.0, 50.0)
    ]


def test_as_of_selects_latest_run_per_indicator_even_with_null_values(spark):
    runs = [
        ("deaths", "1", 1.0),
        ("deaths", "2", None),
        ("deaths", "3", 3.0),
        ("cover", "1", 4.0),
        ("new", "3", 5.0),
    ]
    staged_df = create_df(
        spark,
        "who_rows",
        [
            who_row(indicator=name, run_date=run, value=value)
            for name, run, value in runs
        ],
    )
    assert rows(
        revisions.get_staged_rows_as_of(staged_df, "2"), "indicator", "run_date"
    ) == [("cover", "1"), ("deaths", "2")]


def test_gap_drift_is_decomposed_by_cause(spark):
    def make_facts(country, run, survey_value, estimates=(100.0,) * 5):
        estimate_rows = [
            estimate(country, 2000 + n, value, run_date=run)
            for n, value in enumerate(estimates)
        ]
        return [*estimate_rows, survey(country, 2004, survey_value, run_date=run)]

    varying = [90.0, 110.0, 100.0, 100.0, 100.0]
    records = [
        *make_facts("gone", "1", 140.0),
        *make_facts("new", "2", 90.0),
        *make_facts("corrected", "1", 100.0)
        + make_facts("corrected", "2", 120.0, varying),
        *make_facts("same mean", "1", 100.0)
        + make_facts("same mean", "2", 100.0, varying),
        *make_facts("reordered", "1", 100.0, varying)
        + make_facts("reordered", "2", 100.0, varying[::-1]),
    ]
    tables = create_df(spark, f"run_date string, {FACTS_SCHEMA}", records), create_df(
        spark, "series_pairs", PAIRS
    )
    alignment = align(*tables, by=["run_date"])
    assert rows(
        progress.gap_drift(alignment), "cause", "n", "points", "pct_before", "pct_after"
    ) == [
        ("entered", 1, -5.0, 10.0, 2.5),
        ("estimate_revised", 1, 0.0, 10.0, 2.5),
        ("left", 1, -7.5, 10.0, 2.5),
        ("survey_revised", 1, 5.0, 10.0, 2.5),
    ]


def test_interval_overlap_breaks_ties_by_widest_interval(spark):
    bounds = [(99.0, 101.0), (96.0, 104.0), (200.0, 0.0)]
    who = [
        who_row(year=year, value_low=low, value_high=high)
        for year in range(1995, 2010)
        for low, high in bounds
    ]
    surveys = [
        (2001, 110, "tight"),
        (2002, 110, "tight"),
        (2002, 110, "loose"),
        (2003, 90, "tight"),
        (2004, 9, None),
    ]
    dhs = [
        dhs_row(year=year, value=value, survey_id=name) for year, value, name in surveys
    ]
    base_row = {
        "indicator": "deaths_dhs",
        "characteristic": "Total",
        "recall_period": FIVE_YEAR_RECALL,
    }
    errors = [
        base_row | {"survey_id": name, "std_error": e}
        for name, e in (("tight", 1), ("loose", 5), (None, 1))
    ]
    tables = (
        create_df(spark, "who_rows", who),
        create_df(spark, "dhs_rows", dhs),
        create_df(spark, "sampling_errors", errors),
    )
    result_df = intervals.compare_uncertainty_intervals(
        *tables, *catalogue(spark), create_df(spark, "series_pairs", PAIRS)
    )
    assert rows(result_df, "survey_year", "who_high", "verdict") == [
        (2001, 104, "higher"),
        (2002, 104, "overlap"),
        (2003, 104, "lower"),
        (2004, 104, "unknown"),
    ]


@pytest.fixture
def many_series(spark):
    records = [
        estimate(str(i), 2000, float(run), run_date=run)
        for i in range(1000)
        for run in "12"
    ]
    return create_df(spark, f"run_date string, {FACTS_SCHEMA}", records)


def test_full_and_incremental_history_builds_limit_partition_size(
    many_series, rows_per_task
):
    run1_df, run2_df = (many_series.filter(many_series.run_date == run) for run in "12")
    rebuilt_df = revisions.version_history(many_series)
    incremental_df = revisions.extend_history(
        revisions.version_history(run1_df),
        revisions.fingerprint_deliveries(run1_df),
        run2_df,
    )
    for sizes in map(task_sizes, (rebuilt_df, incremental_df)):
        assert sum(sizes) == 2000 and max(sizes) < 2 * rows_per_task
    assert rows(incremental_df) == rows(rebuilt_df)


def test_large_change_feed_is_repartitioned_before_aggregation(
    many_series, rows_per_task
):
    feed_df = revisions.change_feed(many_series)
    plan = get_query_plan(feed_df, "simple")
    assert plan.rindex("partial_max") < plan.index("Exchange hashpartitioning")
    assert max(task_sizes(feed_df)) < rows_per_task
    assert rows(feed_df.groupBy("change", "old_value", "new_value").count()) == [
        ("revised", 1, 2, 1000)
    ]


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [(revisions.change_feed, 1000), (revisions.version_history, 2000)],
)
def test_timeline_above_broadcast_limit_is_joined_in_small_partitions(
    many_series, rows_per_task, configure, operator, n_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Pad synthetic indicator names so the 2,000 (indicator, run) pairs exceed the broadcast limit.
    padded_name = F.rpad("country_iso3", BROADCAST_BYTES // 2000, "x")
    result_df = operator(many_series.withColumn("indicator", padded_name)).select(
        "year"
    )
    assert len(result_df.collect()) == n_rows
    plan = get_query_plan(result_df, "simple")
    assert "SortMergeJoin" not in plan
    partition_counts = re.findall(
        r"hashpartitioning\(source#\d+, indicator#\d+, run_date#\d+, (\d+)\)", plan
    )
    assert partition_counts and min(map(int, partition_counts)) >= 2000 / rows_per_task


def test_change_feed_and_history_are_unchanged_without_broadcast(
    facts, configure, monkeypatch
):
    expected_feed = rows(revisions.change_feed(facts))
    expected_history = rows(revisions.version_history(facts))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("plumbline.runtime.BROADCAST_BYTES", 0)
    assert rows(revisions.change_feed(facts)) == expected_feed
    initial_df = facts.filter(facts.run_date < "4")
    new_df = facts.filter(facts.run_date >= "4")
    incremental_df = revisions.extend_history(
        revisions.version_history(initial_df),
        revisions.fingerprint_deliveries(initial_df),
        new_df,
    )
    assert rows(incremental_df) == expected_history
