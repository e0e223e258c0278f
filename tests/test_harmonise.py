"""Tests for harmonisation rules and data quality checks, varying one field at a time."""

import math

import pytest
from pyspark.sql import functions as F

from plumbline.operators import quality
from plumbline.operators.harmonise import harmonise, get_latest_staged_rows
from tests import build
from tests.build import dhs_row, estimate, create_df, who_row
from tests.compare import rows


@pytest.fixture
def facts_of(spark):
    def harmonise_rows(who_rows=(), dhs_rows=()):
        return harmonise(
            create_df(spark, "who_rows", who_rows),
            create_df(spark, "dhs_rows", dhs_rows),
            *build.catalogue(spark)
        )

    return harmonise_rows


def test_keeps_totals_that_would_fail_quality_checks(facts_of):
    who_rows = [who_row(sex_dimension=None), who_row(dim3=None), who_row(dim2="x")]
    who_rows += [who_row(year=None), who_row(value=math.nan)]
    dhs_rows = [
        dhs_row(),
        dhs_row(survey_id="second"),
        dhs_row(indicator="stunting", recall_period=""),
        dhs_row(year=None),
    ]
    assert facts_of(who_rows, dhs_rows).count() == len(who_rows) + len(dhs_rows)


def test_drops_rows_other_than_national_totals(facts_of):
    who_rows = [
        *(who_row(sex_dimension=sex) for sex in ("SEX_MLE", "", "sex_btsx")),
        *(who_row(spatial_type=level) for level in ("REGION", None)),
        *(who_row(country_iso3=code) for code in ("ZZZ", "aaa", "AAA ", None)),
        who_row(dim3="WEALTHQUINTILE_WQ1"),
        who_row(value=None),
    ]
    dhs_rows = [
        *(dhs_row(characteristic=label) for label in ("Urban", "total", None)),
        *(
            dhs_row(indicator=name, recall_period=None)
            for name in ("stunting", "unruled")
        ),
        *(
            dhs_row(indicator=name, recall_period="")
            for name in ("unruled", "unlisted")
        ),
        dhs_row(recall_period=build.TEN_YEAR_RECALL),
        dhs_row(country_dhs="ZZ"),
        dhs_row(value=None),
    ]
    assert rows(facts_of(who_rows, dhs_rows)) == []


def test_both_sources_take_country_code_and_name_from_crosswalk(facts_of):
    assert rows(
        facts_of([who_row(value_low=90.0, value_high=120.0)], [dhs_row()]).drop(
            "run_date"
        )
    ) == [
        (
            "AAA",
            "Aland",
            2003,
            "deaths",
            "WHO",
            100.0,
            90.0,
            120.0,
            None,
            build.INGESTED_AT,
        ),
        (
            "AAA",
            "Aland",
            2003,
            "deaths_dhs",
            "DHS",
            110.0,
            None,
            None,
            build.FIVE_YEAR_RECALL,
            build.INGESTED_AT,
        ),
    ]


def test_source_missing_from_latest_run_does_not_fall_back_to_older_run(spark):
    who_df = create_df(
        spark, "who_rows", [who_row(), who_row(run_date="2025-01-13", value=1.0)]
    )
    who_df, dhs_df = get_latest_staged_rows(
        who_df, create_df(spark, "dhs_rows", [dhs_row()])
    )
    assert (rows(who_df, "value"), rows(dhs_df)) == ([(1.0,)], [])


@pytest.mark.parametrize(
    ("facts", "expected"),
    [
        ([], {}),
        ([estimate("AAA", 2000, 201.0)], {}),
        ([estimate("AAA", 2000, 1.0)] * 3, {quality.UNIQUE_KEY_CHECK: 1}),
        ([estimate("AAA", 2000, None, indicator="cover")], {quality.HAS_VALUE.name: 1}),
        ([estimate(None, 2000, 1.0)], {quality.HAS_COUNTRY.name: 1}),
        (
            [estimate("AAA", None, 1.0)] * 2,
            {quality.HAS_YEAR.name: 2, quality.UNIQUE_KEY_CHECK: 1},
        ),
        (
            [estimate("AAA", year, 1.0) for year in (1929, 1930, 2030, 2031)],
            {quality.YEAR_RANGE.name: 2},
        ),
        (
            [
                estimate(str(value), 2000, value, indicator="cover")
                for value in (-0.1, 0.0, 100.0, 100.1, math.nan)
            ],
            {quality.PERCENT_RANGE.name: 3},
        ),
    ],
)
def test_each_check_fails_only_on_its_own_violations(spark, facts, expected):
    report = rows(
        quality.check_facts(
            create_df(spark, "stored_facts", facts), build.catalogue(spark)[1]
        )
    )
    assert len(report) == 6
    assert {
        name: failures for name, failures, passed in report if not passed
    } == expected


def test_supports_custom_checks(spark):
    checks = [
        *quality.ROW_CHECKS,
        quality.RowCheck("no negative values", "negative", lambda: F.col("value") < 0),
    ]
    input_dfs = (
        create_df(spark, "stored_facts", [estimate("AAA", 1800, -1.0)]),
        build.catalogue(spark)[1],
    )
    assert ("no negative values", 1, False) in rows(
        quality.check_facts(*input_dfs, checks)
    )
    assert rows(quality.add_failure_reasons(*input_dfs, checks), "reasons") == [
        ("year_range,negative",)
    ]
