"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from plumbline.operators import gaps
from plumbline.operators.align import align
from plumbline.operators.harmonise import get_latest_staged_rows
from plumbline.queries import all_queries
from plumbline.queries.comparison import align_stored_facts
from plumbline.sources.inputs import Inputs
from tests.build import PAIRS, estimate, create_df, survey
from tests.compare import get_query_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "harmonise_and_compare",
        "gap_shift_sweep",
        "window_length_sweep",
        "explain_gap_drift",
    ],
)
def test_core_queries_avoid_python_udfs_and_non_equi_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan(name))


def test_discrepancy_report_avoids_python_udfs_and_non_equi_joins(spark, sample_dir):
    report_df = gaps.discrepancy_report(align_stored_facts(spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", get_query_plan(report_df)
    )


@pytest.mark.parametrize("name", ["suggest_series_pairs"])
def test_python_udf_queries_use_arrow_and_equi_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "check_value_not_null",
        "check_country_not_null",
        "check_year_not_null",
        "check_year_range",
    ],
)
def test_catalogue_independent_checks_have_no_joins(plan, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Join" not in plan(name)


def test_harmonisation_does_not_shuffle(plan):
    assert "hashpartitioning" not in plan("fact_table")


def test_alignment_pushes_down_source_filter_and_prunes_columns(plan):
    plan_text = plan("gap_windowed")
    assert "EqualTo(source,DHS)" in plan_text and "EqualTo(source,WHO)" in plan_text
    assert not re.search("value_low|ingested_at|recall_period", plan_text)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_unpaired_estimates_are_filtered_before_aggregation(
    spark, sample_dir, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan_text = get_query_plan(
        all_queries()["gap_windowed"](spark, sample_dir), "simple"
    )
    assert plan_text.index("LeftSemi") > plan_text.index("partial_count(if ((age")


def test_largest_gaps_applies_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 6, Partial", plan("largest_gaps"))


def test_latest_run_filter_is_pushed_down_to_scan(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    assert all(
        "EqualTo(run_date," in get_query_plan(df)
        for df in get_latest_staged_rows(inputs.who_rows, inputs.dhs_rows)
    )


def test_skewed_survey_year_triggers_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    facts = [estimate("AAA", year, 1.0) for year in range(2000, 2005)] + [
        survey("AAA", 2004, n) for n in range(20_000)
    ]
    alignment = align(
        create_df(spark, "stored_facts", facts), create_df(spark, "series_pairs", PAIRS)
    )
    corrected_df = alignment.corrected().select("pct")
    assert len(corrected_df.collect()) == 20_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) .*block_start",
        get_query_plan(corrected_df, "simple"),
    )
