"""Tests that gap drift detects every revision while shuffling few rows. All test data is synthetic."""

import math
import re

import pytest

from plumbline.operators import progress
from plumbline.operators.align import align
from plumbline.runtime import prefilter_by_join_keys
from plumbline.schemas import FACTS_SCHEMA
from tests.build import PAIRS, estimate, create_df, survey
from tests.compare import get_query_plan, rows, count_shuffled_rows

YEARS = range(2008, 2013)


def place(
    country,
    run_date,
    estimates=(100.0,) * 5,
    years=YEARS,
    surveys=(110.0,),
    **overrides,
):
    estimate_rows = [
        estimate(country, year, value, run_date=run_date, **overrides)
        for year, value in zip(years, estimates)
    ]
    return estimate_rows + [
        survey(country, 2012, value, run_date=run_date) for value in surveys
    ]


def align_by_run(spark, facts, pairs=PAIRS):
    facts_df = create_df(spark, f"run_date string, {FACTS_SCHEMA}", facts)
    return align(facts_df, create_df(spark, "series_pairs", pairs), by=["run_date"])


@pytest.fixture(params=["as set", "crowded, with one bucket"])
def limits(request, monkeypatch):
    if request.param != "as set":
        monkeypatch.setattr("plumbline.runtime.ROWS_PER_TASK", 1)
        monkeypatch.setattr("plumbline.runtime.KEY_BUCKETS", 1)


def test_shuffles_fewer_than_one_row_per_two_estimates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    years = range(1980, 2020)
    facts = [
        fact
        for n in range(50)
        for run_date in "12"
        for fact in place(str(n), run_date, [float(run_date)] * 40, years)
    ]
    facts += place("repeated year", "2", years=[2012] * 5)
    alignment, causes = align_by_run(spark, facts), []
    assert (
        count_shuffled_rows(
            spark,
            lambda: causes.extend(rows(progress.gap_drift(alignment), "cause", "n")),
        )
        < 2000
    )
    assert causes == [("entered", 1), ("estimate_revised", 50)]


def test_windows_with_duplicate_years_are_compared_value_by_value(spark, limits):
    years_with_duplicates = [2008, 2012, 2012, 2012, 2012]
    facts = [
        *place("AAA", "1", [100.0, 80.0, 95.0, 105.0, 120.0]),
        *place("AAA", "2", [100.0, 120.0, 105.0, 95.0, 80.0], years_with_duplicates),
        # The count, sum, minimum and maximum of the duplicated year are unchanged.
        *place("AAA", "3", [100.0, 120.0, 110.0, 90.0, 80.0], years_with_duplicates),
        *place("AAA", "4", [80.0, 90.0, 100.0, 110.0, 120.0]),
    ]
    drift_df = progress.gap_drift(align_by_run(spark, facts))
    assert rows(drift_df, "run_date", "cause", "n", "points") == [
        ("3", "estimate_revised", 1, 0.0)
    ]


def test_edge_case_rows_and_duplicate_pairs_are_not_reported_as_revisions(
    spark, limits
):
    facts = [
        *place("zero", "1", [0.0, 1.0, 2.0, 3.0, 4.0], surveys=[5.0, 6.0]),
        *place(
            "zero",
            "2",
            [-0.0, 1.0, 2.0, 3.0, 4.0],
            surveys=[5.0, 6.0, 6.0, None, math.inf],
        ),
        *place(
            "zero",
            "3",
            [0.0, 1.0, 2.0, 3.0, 4.0, math.nan, 7.0],
            [*YEARS, 2012, None],
            surveys=[5.0, 6.0],
        ),
        *place("back", "1") + place("back", "3", [90.0] * 5) + place("back", None),
        *place(None, "1") + place(None, "2", [90.0] * 5),
    ]
    pairs = [
        *PAIRS,
        *PAIRS,
        PAIRS[0] | {"pair_id": None},
        PAIRS[0] | {"pair_id": 2, "who_indicator": None},
    ]
    drift_df = progress.gap_drift(align_by_run(spark, facts, pairs))
    assert rows(drift_df, "run_date", "pair_id", "cause", "n") == [
        ("2", 1, "left", 1),
        ("3", 1, "entered", 1),
    ]


def test_indicators_that_share_a_pair_id_are_compared_together(spark, limits):
    values_by_run = {"1": (100.0, 90.0), "2": (90.0, 100.0), "3": (90.0, 80.0)}
    facts = [
        fact
        for run_date, (deaths, cover) in values_by_run.items()
        for fact in place("AAA", run_date, [deaths] * 5)
        + place("AAA", run_date, [cover] * 5, indicator="cover")
    ]
    drift_df = progress.gap_drift(
        align_by_run(spark, facts, [*PAIRS, PAIRS[0] | {"who_indicator": "cover"}])
    )
    assert rows(drift_df, "run_date", "cause", "n") == [("3", "estimate_revised", 1)]


def test_series_detected_as_skewed_uses_skew_join(spark, configure, rows_per_task):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    assert (
        not align_by_run(spark, place("AAA", "1", surveys=range(rows_per_task)))
        .measured()
        .crowded
    )
    corrected_df = (
        align_by_run(spark, place("AAA", "1", surveys=range(20_000)))
        .measured()
        .corrected()
        .select("pct")
    )
    assert len(corrected_df.collect()) == 20_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) .*block_start",
        get_query_plan(corrected_df, "simple"),
    )


def test_join_key_prefilter_keeps_all_matches_regardless_of_bucket_count(
    spark, monkeypatch
):
    input_df = spark.range(1000)
    keys_df = spark.range(0, 1000, 100)
    assert rows(prefilter_by_join_keys(input_df, keys_df, ["id"])) == rows(keys_df)
    monkeypatch.setattr("plumbline.runtime.KEY_BUCKETS", 16)
    assert (
        set(rows(keys_df))
        < set(rows(prefilter_by_join_keys(input_df, keys_df, ["id"])))
        < set(rows(input_df))
    )
