"""Queries that build, validate and publish the fact table."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import gaps
from plumbline.operators.align import align
from plumbline.operators.harmonise import harmonise, get_latest_staged_rows
from plumbline.plans import backfill, refresh, transform, upkeep
from plumbline.queries import shared_sql as sql
from plumbline.sources.inputs import Inputs, open_inputs
from plumbline.sources.snapshots import FileSnapshots
from plumbline.sources.warehouse import Warehouse


def build_facts_by_run(inputs: Inputs) -> DataFrame:
    """Build the facts for every run in the staged archive, keeping the `run_date` column."""
    return harmonise(
        inputs.who_rows, inputs.dhs_rows, inputs.countries, inputs.indicators
    )


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unvalidated WHO and DHS facts for every staged run."""
    return build_facts_by_run(open_inputs(spark, data_dir))


FACT_TABLE_SQL = (
    f"WITH {sql.RUN_FACTS_CTE} SELECT run_date, {sql.FACT_COLUMNS} FROM run_facts"
)


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on the latest staged run and return its facts, even if they fail validation."""
    inputs = open_inputs(spark, data_dir)
    staged = get_latest_staged_rows(inputs.who_rows, inputs.dhs_rows)
    return transform.build_facts(
        *staged, inputs.countries, inputs.indicators, Warehouse.in_scratch(spark)
    ).result


BUILD_FACT_TABLE_SQL = f"""
WITH {sql.RUN_FACTS_CTE}, {sql.RUNS_CTE}
SELECT {sql.FACT_COLUMNS} FROM run_facts WHERE run_date = (SELECT max(run_date) FROM runs)"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks on the stored facts."""
    inputs = open_inputs(spark, data_dir)
    return transform.run_quality_gate(
        inputs.stored_facts, inputs.indicators, Warehouse.in_scratch(spark)
    ).result


QUALITY_GATE_SQL = f"""
SELECT *, failures = 0 AS passed FROM (
    SELECT 'no duplicate country-year-indicator-source' AS check_name, count(*) FILTER (copy = 2) AS failures
    FROM (SELECT row_number() OVER (PARTITION BY country_iso3, year, indicator, source) AS copy FROM stored_facts)
    UNION ALL SELECT 'no null values', count(*) - count(value) FROM stored_facts
    UNION ALL SELECT 'no null countries', count(*) - count(country_iso3) FROM stored_facts
    UNION ALL SELECT 'no null years', count(*) - count(year) FROM stored_facts
    UNION ALL SELECT 'years within a sane range', count(*) FILTER (year NOT BETWEEN 1930 AND 2030) FROM stored_facts
    UNION ALL SELECT 'percentage indicators between 0 and 100', count(*) FROM stored_facts WHERE {sql.IS_BAD_PERCENT}
)"""


def quarantine_bad_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored facts into valid and invalid rows, and return the invalid rows with their failure reasons."""
    inputs = open_inputs(spark, data_dir)
    return upkeep.quarantine(
        inputs.stored_facts, inputs.indicators, Warehouse.in_scratch(spark)
    ).result


QUARANTINE_BAD_FACTS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN count(*) OVER (PARTITION BY country_iso3, year, indicator, source) > 1 THEN 'duplicate_key' END,
    CASE WHEN value IS NULL THEN 'null_value' END,
    CASE WHEN country_iso3 IS NULL THEN 'null_country' END,
    CASE WHEN year IS NULL THEN 'null_year' END,
    CASE WHEN year NOT BETWEEN 1930 AND 2030 THEN 'year_range' END,
    CASE WHEN {sql.IS_BAD_PERCENT} THEN 'percent_range' END) AS reasons
FROM stored_facts QUALIFY reasons <> ''"""


def publish_last_good_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all staged runs, publish the latest that passes, and return the last good run as of each run date."""
    inputs = open_inputs(spark, data_dir)
    tables = inputs.who_rows, inputs.dhs_rows, inputs.countries, inputs.indicators
    return transform.publish_last_good_run(*tables, Warehouse.in_scratch(spark)).result


PUBLISH_LAST_GOOD_RUN_SQL = f"""
WITH {sql.RUN_FACTS_CTE}, {sql.RUNS_CTE},
checked AS (
    SELECT run_date, count(*) AS n_facts,
           (count(*) > count(DISTINCT (country_iso3, year, indicator, source)))::INT
           + (count(*) > count(value))::INT + (count(*) > count(country_iso3))::INT + (count(*) > count(year))::INT
           + (count(*) FILTER (year NOT BETWEEN 1930 AND 2030) > 0)::INT
           + (count(*) FILTER ({sql.IS_BAD_PERCENT}) > 0)::INT AS failed_checks
    FROM run_facts GROUP BY run_date
),
judged AS (
    SELECT run_date, coalesce(n_facts, 0) AS n_facts, coalesce(failed_checks, 0) AS failed_checks,
           coalesce(failed_checks, 0) = 0 AS passed
    FROM runs LEFT JOIN checked USING (run_date)
)
SELECT judged.*, good.run_date AS published_run, good.n_facts AS published_facts
FROM judged ASOF LEFT JOIN (SELECT * FROM judged WHERE passed) good ON judged.run_date >= good.run_date"""


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, load, transform and quality checks on the response log, and return the candidate facts."""
    inputs = open_inputs(spark, data_dir)
    tables = inputs.api_responses, inputs.countries, inputs.indicators
    return refresh.refresh(*tables, Warehouse.in_scratch(spark)).result


WEEKLY_REFRESH_SQL = f"""
WITH RECURSIVE {sql.LANDED_CTE},
elements AS (
    SELECT run_date, source AS folder, indicator_name AS indicator, ingested_at, element
    FROM landed WHERE run_date = (SELECT max(run_date) FROM manifest WHERE succeeded)
),
{sql.STAGED_CTE}, {sql.run_facts("staged_who", "staged_dhs")}
SELECT {sql.FACT_COLUMNS} FROM run_facts"""


def rebuild_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun load and transform for every retained snapshot, and return the facts for all runs."""
    inputs = open_inputs(spark, data_dir)
    tables = FileSnapshots(inputs.snapshot_files), inputs.countries, inputs.indicators
    return backfill.backfill(*tables, Warehouse.in_scratch(spark)).result


REBUILD_FROM_SNAPSHOTS_SQL = f"""
WITH {sql.ELEMENTS_CTE}, {sql.STAGED_CTE}, {sql.run_facts("staged_who", "staged_dhs")}
SELECT run_date, {sql.FACT_COLUMNS} FROM run_facts"""


def harmonise_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise the staged rows and compute the main result: the corrected gap per run, pair and era."""
    inputs = open_inputs(spark, data_dir)
    alignment = align(build_facts_by_run(inputs), inputs.series_pairs, by=["run_date"])
    return gaps.summarise_by_era(alignment.corrected(), by=["run_date"]).drop(
        "position"
    )


HARMONISE_AND_COMPARE_SQL = f"""
WITH {sql.RUN_FACTS_CTE},
surveys AS (
    SELECT DISTINCT run_date, pair_id, who_indicator AS indicator, country_iso3, year::BIGINT AS survey_year,
           value AS dhs_value
    FROM run_facts JOIN series_pairs ON source = 'DHS' AND dhs_indicator = run_facts.indicator WHERE isfinite(value)
),
windowed AS (
    SELECT surveys.*, avg(value) AS who_window FROM surveys JOIN run_facts USING (run_date, indicator, country_iso3)
    WHERE source = 'WHO' AND isfinite(value) AND survey_year - year BETWEEN 0 AND 4
    GROUP BY ALL HAVING count(*) = 5
)
SELECT run_date, pair_id, {sql.era("survey_year")} AS era, count(*) AS n,
       {sql.rounded("avg(" + sql.pct("dhs_value", "who_window") + ")")} AS mean_pct
FROM windowed GROUP BY ALL"""
