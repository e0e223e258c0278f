"""Boundary tests for series and staging diagnostics."""

import math

import pytest

from plumbline.operators import breakdowns, losses, series
from tests import build
from tests.build import dhs_row, estimate, create_df, who_row
from tests.compare import rows


def create_annual_facts(spark, values_by_year: dict):
    return create_df(
        spark,
        "stored_facts",
        [estimate("AAA", year, value) for year, value in values_by_year.items()],
    )


def test_missing_year_ranges_are_bounded_by_valid_years_with_finite_values(spark):
    facts_df = create_annual_facts(
        spark,
        {0: 1.0, 2000: 1.0, 2001: math.nan, 2003: 1.0, 2004: 0.0, 2006: 1.0, 9999: 1.0},
    )
    assert rows(
        series.find_missing_year_ranges(facts_df), "from_year", "to_year", "n_years"
    ) == [(2001, 2002, 2), (2005, 2005, 1)]


def test_spike_requires_more_than_threefold_change_from_both_adjacent_years(spark):
    facts_df = create_annual_facts(
        spark,
        dict(
            enumerate([10.0, 30.0, 10.0, 31.0, 10.0, 1.0, 10.0, 99.0, None, 10.0], 2000)
        ),
    )
    assert rows(series.detect_spikes(facts_df), "year", "direction") == [
        (2003, "up"),
        (2005, "down"),
    ]


def test_exponential_decline_is_fitted_exactly(spark):
    trends_df = series.fit_trends(
        create_annual_facts(
            spark, {year: 80 * 0.97 ** (year - 2000) for year in (2000, 2003, 2010)}
        )
    )
    assert rows(trends_df, "yearly_factor", "fitted_last", "scatter_factor") == [
        pytest.approx((0.97, 80 * 0.97**10, 1))
    ]


def test_countries_with_equal_latest_values_share_a_rank(spark):
    records = [
        ("AAA", 1990, 9.0),
        ("AAA", 2000, 1.0),
        ("AAA", 2004, 3.0),
        ("BBB", 2010, 3.0),
        ("CCC", 2010, 2.0),
    ]
    latest_df = series.latest_values(
        create_df(spark, "stored_facts", [estimate(*record) for record in records])
    )
    assert rows(latest_df, "country_iso3", "change_per_year", "country_rank") == [
        ("AAA", 0.5, 1),
        ("BBB", None, 1),
        ("CCC", None, 3),
    ]


def test_total_is_inconsistent_only_strictly_outside_range_of_complete_breakdown(spark):
    values_by_year = {
        2000: (13.0, 10.0, 12.0),
        2001: (12.0, 10.0, 12.0),
        2002: (13.0, 10.0, None),
    }
    staged_rows = [
        who_row(year=year, sex_dimension=sex, value=value)
        for year, values in values_by_year.items()
        for sex, value in zip(("SEX_BTSX", "SEX_MLE", "SEX_FMLE"), values)
    ]
    inconsistent_df = breakdowns.find_inconsistent_totals(
        create_df(spark, "who_rows", staged_rows)
    )
    assert rows(inconsistent_df, "year", "breakdown", "member_min", "member_max") == [
        (2000, "sex", 10.0, 12.0)
    ]


def test_duplicate_keys_are_labelled_with_first_matching_cause(spark):
    who_rows = [
        who_row(year=1),
        who_row(year=1, dim2="", value=1.0),
        who_row(year=2),
        who_row(year=2, value=1.0),
    ]
    who_rows += [who_row(year=None, value=math.nan)] * 2
    staging_dfs = create_df(spark, "who_rows", who_rows), create_df(
        spark, "dhs_rows", [dhs_row(), dhs_row(survey_id=None)]
    )
    assert rows(
        losses.diagnose_duplicate_keys(*staging_dfs, *build.catalogue(spark)),
        "year",
        "n_values",
        "cause",
    ) == [
        (None, 1, "repeat"),
        (1, 2, "dim2_breakdown"),
        (2, 2, "conflicting_values"),
        (2003, 1, "second_survey"),
    ]


def test_volume_is_compared_with_last_non_empty_run(spark):
    staged_rows = [
        who_row(run_date=run_date) for run_date in "1" * 10 + "2" * 8 + "4" * 6
    ] + [who_row(indicator="x", run_date="3")]
    input_dfs = (
        create_df(spark, "who_rows", staged_rows),
        create_df(spark, "dhs_rows", []),
        build.catalogue(spark)[1],
    )
    alerts_df = losses.detect_volume_anomalies(*input_dfs).filter(
        "indicator_name = 'deaths'"
    )
    assert rows(alerts_df, "run_date", "previous_rows", "status") == [
        ("1", None, "first"),
        ("2", 10, "ok"),
        ("3", 8, "missing"),
        ("4", 8, "shrunk"),
    ]
