"""Tests for shuffle volume and edge cases in uncertainty interval comparisons. All test data is synthetic."""

import math

import pytest

from plumbline.operators import intervals
from tests.build import FIVE_YEAR_RECALL, PAIRS, catalogue, dhs_row, create_df, who_row
from tests.compare import rows, count_shuffled_rows

SAMPLING_ERROR_ROW = {
    "indicator": "deaths_dhs",
    "survey_id": "AA2003",
    "characteristic": "Total",
    "recall_period": FIVE_YEAR_RECALL,
}


def who_rows_with_bounds(years, **overrides):
    return [
        who_row(year=year, value_low=95.0, value_high=105.0) | overrides
        for year in years
    ]


def compute_verdicts(spark, who_rows, dhs_rows, sampling_errors=(), pairs=PAIRS):
    input_dfs = (
        create_df(spark, "who_rows", who_rows),
        create_df(spark, "dhs_rows", dhs_rows),
        create_df(spark, "sampling_errors", sampling_errors),
    )
    gaps_df = intervals.compare_uncertainty_intervals(
        *input_dfs, *catalogue(spark), create_df(spark, "series_pairs", pairs)
    )
    return rows(
        gaps_df,
        "pair_id",
        "survey_year",
        "dhs_low",
        "who_window",
        "who_high",
        "verdict",
    )


@pytest.mark.parametrize(("indicator", "times"), [("cover", 0), ("deaths", 1)])
def test_unpaired_estimates_skip_shuffle_and_out_of_window_estimates_shuffle_once(
    spark, indicator, times
):
    who_rows = who_rows_with_bounds(range(1999, 2004)) + who_rows_with_bounds(
        range(1000), indicator=indicator
    )
    verdicts = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: verdicts.extend(compute_verdicts(spark, who_rows, [dhs_row()])),
        )
        < 1000 * times + 100
    )
    assert verdicts == [(1, 2003, None, 100, 105, "unknown")]


@pytest.mark.parametrize("one_bucket", [False, True])
def test_verdicts_handle_null_keys_duplicates_and_extreme_years(
    spark, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr("plumbline.runtime.KEY_BUCKETS", 1)
    min_year, max_year = -(2**31), 2**31 - 1
    who_rows = [
        *who_rows_with_bounds(
            [*range(1999, 2005), *range(max_year - 4, max_year + 1), min_year, None]
        )
        * 2,
        *who_rows_with_bounds([2003], value=math.nan, run_date="2025-02-01"),
        *who_rows_with_bounds(
            [2004], value=150.0, value_low=None, run_date="2025-02-01"
        ),
        *who_rows_with_bounds([2005], country_iso3=None)
        + who_rows_with_bounds([2005], indicator=None)
        + who_rows_with_bounds([2005], indicator="cover"),
    ]
    dhs_rows = [dhs_row(year=year) for year in (2003, 2003, 2004, 2005, min_year, None)]
    dhs_rows += [
        dhs_row(year=max_year, survey_id=None),
        dhs_row(indicator="stunting", recall_period=""),
    ]
    sampling_errors = [
        SAMPLING_ERROR_ROW | {"std_error": std_error}
        for std_error in (-0.0, None, math.inf)
    ]
    sampling_errors += [SAMPLING_ERROR_ROW | {"survey_id": None, "std_error": 9.0}]
    pairs = [
        *PAIRS,
        *PAIRS,
        PAIRS[0] | {"pair_id": None},
        PAIRS[0] | {"pair_id": 2, "who_indicator": None},
    ]
    gaps = [
        (2003, 110, 100, 105, "higher"),
        (2004, 110, 110, None, "unknown"),
        (max_year, None, 100, 105, "unknown"),
    ]
    expected = [(None, *gap) for gap in gaps] + [
        (1, *gap) for gap in gaps for _ in range(2)
    ]
    assert (
        compute_verdicts(spark, who_rows, dhs_rows, sampling_errors, pairs) == expected
    )
