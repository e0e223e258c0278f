"""Queries that profile the staged tables and measure the effect of the harmonisation rules."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import breakdowns, losses, profiling
from plumbline.queries import shared_sql as sql
from plumbline.sources.inputs import open_inputs


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per run and stored facts per source, with a total for each table."""
    inputs = open_inputs(spark, data_dir)
    group_cols = {
        "who_rows": "run_date",
        "dhs_rows": "run_date",
        "stored_facts": "source",
    }
    return profiling.count_rows_by_table(
        {name: (inputs.read(name), group_col) for name, group_col in group_cols.items()}
    )


TABLE_ROW_COUNTS_SQL = """
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY group_value NULLS FIRST)::INT AS position,
       group_value, n_rows
FROM (
    SELECT 'who_rows' AS table_name, run_date AS group_value, count(*) AS n_rows
    FROM who_rows GROUP BY ROLLUP (run_date)
    UNION ALL SELECT 'dhs_rows', run_date, count(*) FROM dhs_rows GROUP BY ROLLUP (run_date)
    UNION ALL SELECT 'stored_facts', source, count(*) FROM stored_facts GROUP BY ROLLUP (source)
)"""


def profile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile WHO dimension values per indicator and flag those that pass the filters."""
    return profiling.dimensions(open_inputs(spark, data_dir).who_rows)


PROFILE_DIMENSIONS_SQL = f"""
SELECT run_date, indicator, dimension, dim_type, dim_value, count(*) AS n_rows,
       count(DISTINCT (country_iso3, year)) FILTER (country_iso3 IS NOT NULL AND year IS NOT NULL)
           AS n_country_years, kept
FROM (
    SELECT *, 'sex' AS dimension, NULL::TEXT AS dim_type, sex_dimension AS dim_value, {sql.IS_SEX_TOTAL} AS kept
    FROM who_rows
    UNION ALL SELECT *, 'dim2', dim2_type, dim2, true FROM who_rows
    UNION ALL SELECT *, 'dim3', dim3_type, dim3, {sql.IS_WEALTH_TOTAL} FROM who_rows
) GROUP BY ALL"""


def profile_rows_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile WHO row counts per country-year before and after the breakdown filters."""
    return profiling.rows_per_country_year(open_inputs(spark, data_dir).who_rows)


PROFILE_ROWS_PER_COUNTRY_YEAR_SQL = f"""
SELECT *, count(*) AS n_cells FROM (
    SELECT run_date, indicator, count(*) AS rows_before,
           count(*) FILTER ({sql.IS_SEX_TOTAL} AND {sql.IS_WEALTH_TOTAL}) AS rows_after
    FROM who_rows WHERE spatial_type = 'COUNTRY' AND country_iso3 IS NOT NULL AND year IS NOT NULL
    GROUP BY run_date, indicator, country_iso3, year
) GROUP BY ALL"""


def profile_recall_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each DHS indicator's recall periods by the number of surveys they cover."""
    inputs = open_inputs(spark, data_dir)
    return profiling.recall_coverage(inputs.dhs_rows, inputs.indicators)


PROFILE_RECALL_COVERAGE_SQL = """
SELECT run_date, indicator, recall_period, count(DISTINCT survey_id) AS n_surveys, min(year) AS first_year,
       max(year) AS last_year,
       dense_rank() OVER (PARTITION BY run_date, indicator ORDER BY n_surveys DESC)::INT AS coverage_rank,
       coalesce(recall_period = recall_kept, false) AS is_kept
FROM dhs_rows LEFT JOIN indicators ON indicator_name = indicator
GROUP BY run_date, indicator, recall_period, recall_kept"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of staged values per run and indicator."""
    inputs = open_inputs(spark, data_dir)
    return profiling.profile_value_quantiles(inputs.who_rows, inputs.dhs_rows)


def approx_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of indicators, indicator-years and observations per country code."""
    inputs = open_inputs(spark, data_dir)
    return profiling.profile_country_coverage(inputs.who_rows, inputs.dhs_rows)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that are kept and those dropped by each filter rule."""
    inputs = open_inputs(spark, data_dir)
    return losses.count_rows_by_filter_rule(
        inputs.who_rows, inputs.dhs_rows, inputs.countries, inputs.indicators
    )


FILTER_FUNNEL_SQL = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT run_date, 'WHO' AS source, indicator,
           CASE WHEN spatial_type IS DISTINCT FROM 'COUNTRY' THEN 'not_country'
                WHEN (country_iso3 IN (SELECT country_iso3 FROM countries)) IS NOT TRUE THEN 'unknown_country'
                WHEN sex_dimension <> 'SEX_BTSX' THEN 'sex_breakdown'
                WHEN dim3 <> 'WEALTHQUINTILE_TOTL' THEN 'dim3_breakdown'
                WHEN value IS NULL THEN 'no_value' ELSE 'kept' END AS outcome
    FROM who_rows
    UNION ALL
    SELECT run_date, 'DHS', indicator,
           CASE WHEN (country_dhs IN (SELECT country_dhs FROM countries)) IS NOT TRUE THEN 'unknown_country'
                WHEN characteristic IS DISTINCT FROM 'Total' THEN 'subgroup'
                WHEN recall_kept IS NULL THEN 'no_rule'
                WHEN recall_period IS DISTINCT FROM recall_kept THEN 'other_recall'
                WHEN value IS NULL THEN 'no_value' ELSE 'kept' END
    FROM dhs_rows LEFT JOIN indicators ON indicator_name = indicator
) GROUP BY ALL"""


def unmapped_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes missing from the crosswalk, with dropped row counts and the likely ISO3 match."""
    inputs = open_inputs(spark, data_dir)
    return losses.find_unmapped_country_codes(
        inputs.who_rows, inputs.dhs_rows, inputs.countries
    )


UNMAPPED_COUNTRY_CODES_SQL = """
WITH known AS (
    SELECT 'WHO' AS source, country_iso3 AS code, country_iso3 FROM countries
    UNION ALL SELECT 'DHS', country_dhs, country_iso3 FROM countries
),
used AS (
    SELECT 'WHO' AS source, country_iso3 AS code, indicator, run_date FROM who_rows WHERE spatial_type = 'COUNTRY'
    UNION ALL SELECT 'DHS', country_dhs, indicator, run_date FROM dhs_rows
)
SELECT source, code, count(*) AS n_rows, count(DISTINCT indicator) AS n_indicators, min(run_date) AS first_run,
       max(run_date) AS last_run,
       (SELECT min(country_iso3) FROM known WHERE known.source = used.source AND known.code =
            translate(trim(used.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS likely_iso3
FROM used ANTI JOIN known USING (source, code) GROUP BY source, code"""


def duplicate_key_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the cause of each duplicate fact key."""
    inputs = open_inputs(spark, data_dir)
    return losses.diagnose_duplicate_keys(
        inputs.who_rows, inputs.dhs_rows, inputs.countries, inputs.indicators
    )


DUPLICATE_KEY_CAUSES_SQL = f"""
WITH {sql.RUN_FACTS_CTE}
SELECT run_date, country_iso3, year, indicator, source, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       CASE WHEN count(DISTINCT [dim2]) > 1 THEN 'dim2_breakdown'
            WHEN count(DISTINCT [survey_id]) > 1 THEN 'second_survey'
            WHEN n_values > 1 THEN 'conflicting_values' ELSE 'repeat' END AS cause
FROM run_facts GROUP BY run_date, country_iso3, year, indicator, source HAVING n_rows > 1"""


def run_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalogued indicator's row count across runs to detect silent data loss."""
    inputs = open_inputs(spark, data_dir)
    return losses.detect_volume_anomalies(
        inputs.who_rows, inputs.dhs_rows, inputs.indicators
    )


RUN_VOLUME_ALERTS_SQL = """
WITH counts AS (
    SELECT 'who' AS source, indicator AS indicator_name, run_date, count(*) AS n FROM who_rows GROUP BY ALL
    UNION ALL SELECT 'dhs', indicator, run_date, count(*) FROM dhs_rows GROUP BY ALL
)
SELECT indicator_name, run_date, source, coalesce(n, 0) AS n_rows,
       lag(n IGNORE NULLS) OVER (PARTITION BY indicator_name ORDER BY run_date) AS previous_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN previous_rows IS NULL THEN 'first'
            WHEN 5 * n < 4 * previous_rows THEN 'shrunk' ELSE 'ok' END AS status
FROM indicators JOIN (SELECT DISTINCT source, run_date FROM counts) USING (source)
LEFT JOIN counts USING (source, indicator_name, run_date)"""


def breakdown_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find WHO totals that lie outside the range of their own sex or wealth breakdown."""
    return breakdowns.find_inconsistent_totals(open_inputs(spark, data_dir).who_rows)


BREAKDOWN_CONSISTENCY_SQL = f"""
WITH labelled AS (
    SELECT struct_pack(run_date, indicator, country_iso3, year, dim2) AS cell, value,
           CASE WHEN {sql.IS_SEX_TOTAL} AND {sql.IS_WEALTH_TOTAL} THEN 'total'
                WHEN {sql.IS_WEALTH_TOTAL} AND sex_dimension IN ('SEX_MLE', 'SEX_FMLE') THEN 'sex'
                WHEN {sql.IS_SEX_TOTAL} AND regexp_full_match(dim3, 'WEALTHQUINTILE_WQ[1-5]') THEN 'wealth'
           END AS breakdown,
           if(breakdown = 'sex', sex_dimension, dim3) AS member
    FROM who_rows WHERE country_iso3 IS NOT NULL AND year IS NOT NULL AND isfinite(value)
),
totals AS (SELECT cell, max(value) AS total_value FROM labelled WHERE breakdown = 'total' GROUP BY ALL),
ranges AS (
    SELECT cell, breakdown, min(value) AS member_min, max(value) AS member_max
    FROM (SELECT cell, breakdown, member, max(value) AS value FROM labelled WHERE breakdown <> 'total' GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = if(breakdown = 'sex', 2, 5)
)
SELECT unnest(cell), breakdown, total_value, member_min, member_max FROM totals JOIN ranges USING (cell)
WHERE total_value < member_min OR total_value > member_max"""


def wealth_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the poorest and richest wealth quintiles."""
    inputs = open_inputs(spark, data_dir)
    return breakdowns.compute_wealth_gap(inputs.who_rows, inputs.countries)


WEALTH_GAP_SQL = f"""
SELECT run_date, indicator, country_iso3, year, max(value) FILTER (dim3 = 'WEALTHQUINTILE_WQ1') AS poorest,
       max(value) FILTER (dim3 = 'WEALTHQUINTILE_WQ5') AS richest,
       max(value) FILTER (dim3 = 'WEALTHQUINTILE_TOTL') AS national,
       poorest - richest AS diff, poorest / nullif(richest, 0) AS ratio
FROM who_rows SEMI JOIN countries USING (country_iso3)
WHERE spatial_type = 'COUNTRY' AND {sql.IS_SEX_TOTAL} AND year IS NOT NULL AND isfinite(value)
GROUP BY run_date, indicator, country_iso3, year HAVING diff IS NOT NULL"""
