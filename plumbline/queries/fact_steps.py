"""Individual transform, validation and alignment steps, each applied to a full table, for debugging results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.numeric import round_one_decimal
from plumbline.functions.periods import ERAS
from plumbline.operators import align, gaps, harmonise, profiling, quality
from plumbline.operators.align import SURVEY_KEY
from plumbline.queries import shared_sql as sql
from plumbline.queries.comparison import align_stored_facts
from plumbline.queries.facts import QUALITY_GATE_SQL, build_facts_by_run
from plumbline.sources.inputs import Inputs, open_inputs
from plumbline.sources.warehouse import Warehouse


def filter_country_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-level staged WHO rows, excluding regional aggregates."""
    return open_inputs(spark, data_dir).who_rows.filter(harmonise.is_country_level())


FILTER_COUNTRY_LEVEL_SQL = "SELECT * FROM who_rows WHERE spatial_type = 'COUNTRY'"


def filter_sex_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged WHO rows that cover both sexes or have no breakdown by sex."""
    return open_inputs(spark, data_dir).who_rows.filter(harmonise.is_sex_total())


FILTER_SEX_TOTAL_SQL = f"SELECT * FROM who_rows WHERE {sql.IS_SEX_TOTAL}"


def filter_wealth_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged WHO rows that cover all wealth bands or have no third breakdown dimension."""
    return open_inputs(spark, data_dir).who_rows.filter(harmonise.is_wealth_total())


FILTER_WEALTH_TOTAL_SQL = f"SELECT * FROM who_rows WHERE {sql.IS_WEALTH_TOTAL}"


def filter_has_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows from both sources that have a non-null value."""
    inputs = open_inputs(spark, data_dir)
    return profiling.union_staging_tables(inputs.who_rows, inputs.dhs_rows).filter(
        harmonise.has_value()
    )


FILTER_HAS_VALUE_SQL = """
SELECT * FROM (
    SELECT run_date, 'WHO' AS source, indicator, country_iso3 AS code, year, value FROM who_rows
    UNION ALL SELECT run_date, 'DHS', indicator, country_dhs, year, value FROM dhs_rows
) WHERE value IS NOT NULL"""


def filter_survey_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged DHS rows for the whole sample, excluding subgroups."""
    return open_inputs(spark, data_dir).dhs_rows.filter(harmonise.is_whole_sample())


FILTER_SURVEY_TOTAL_SQL = "SELECT * FROM dhs_rows WHERE characteristic = 'Total'"


def filter_recall_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged DHS rows that match their indicator's recall period in the catalogue."""
    inputs = open_inputs(spark, data_dir)
    return harmonise.filter_recall_period(inputs.dhs_rows, inputs.indicators)


FILTER_RECALL_RULE_SQL = """
SELECT * FROM dhs_rows SEMI JOIN indicators ON indicator_name = indicator AND recall_kept = recall_period"""


def join_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the staged WHO rows to the country crosswalk to add the country name."""
    inputs = open_inputs(spark, data_dir)
    return harmonise.join_country(inputs.who_rows, inputs.countries)


JOIN_COUNTRY_SQL = """
SELECT country_iso3, who_rows.* EXCLUDE (country_iso3), country_name
FROM who_rows JOIN countries USING (country_iso3)"""


def join_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the staged DHS rows to the country crosswalk to look up the ISO3 code and country name."""
    inputs = open_inputs(spark, data_dir)
    return harmonise.join_crosswalk(inputs.dhs_rows, inputs.countries)


JOIN_CROSSWALK_SQL = """
SELECT country_dhs, dhs_rows.* EXCLUDE (country_dhs, country_name), country_iso3, countries.country_name
FROM dhs_rows JOIN countries USING (country_dhs)"""


def conform_who(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged WHO rows for catalogued countries to the fact schema, without further filtering."""
    return harmonise.conform_who(join_country(spark, data_dir))


CONFORM_WHO_SQL = f"""
SELECT run_date, {sql.FACT_COLUMNS}
FROM (SELECT *, 'WHO' AS source, NULL::TEXT AS recall_period FROM ({JOIN_COUNTRY_SQL}))"""


def conform_dhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged DHS rows for catalogued countries to the fact schema, without further filtering."""
    return harmonise.conform_dhs(join_crosswalk(spark, data_dir))


CONFORM_DHS_SQL = f"""
SELECT run_date, {sql.FACT_COLUMNS}
FROM (SELECT *, 'DHS' AS source, NULL::DOUBLE AS value_low, NULL::DOUBLE AS value_high FROM ({JOIN_CROSSWALK_SQL}))"""


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country crosswalk with each country's WHO and DHS fact counts across all runs."""
    inputs = open_inputs(spark, data_dir)
    return profiling.count_facts_by_country(
        inputs.countries, build_facts_by_run(inputs)
    )


DIM_COUNTRY_SQL = f"""
WITH {sql.RUN_FACTS_CTE}
SELECT countries.*, count(*) FILTER (source = 'WHO') AS n_who_facts, count(*) FILTER (source = 'DHS') AS n_dhs_facts
FROM countries LEFT JOIN run_facts USING (country_iso3) GROUP BY ALL"""


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored facts as a warehouse table, and read them back."""
    return (
        Warehouse.in_scratch(spark)
        .table("facts")
        .replace(open_inputs(spark, data_dir).stored_facts)
    )


TABLE_REPLACE_SQL = "SELECT * FROM stored_facts"


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts built from the staged archive, in total and per source."""
    return profiling.count_rows_by_group(
        build_facts_by_run(open_inputs(spark, data_dir)), "source"
    )


ROW_COUNTS_SQL = f"""
WITH {sql.RUN_FACTS_CTE}
SELECT row_number() OVER (ORDER BY source NULLS FIRST)::INT AS position, source AS group_value, count(*) AS n_rows
FROM run_facts GROUP BY ROLLUP (source)"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys in the stored facts."""
    return quality.find_duplicate_keys(open_inputs(spark, data_dir).stored_facts).agg(
        F.count("*").alias("failures")
    )


def _count_failures(inputs: Inputs, check: quality.RowCheck) -> DataFrame:
    flagged = quality.flag_failures(inputs.stored_facts, inputs.indicators, [check])
    return flagged.agg(F.count_if(check.reason).alias("failures"))


def check_value_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored facts with a null value."""
    return _count_failures(open_inputs(spark, data_dir), quality.HAS_VALUE)


def check_country_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored facts with a null country."""
    return _count_failures(open_inputs(spark, data_dir), quality.HAS_COUNTRY)


def check_year_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored facts with a null year."""
    return _count_failures(open_inputs(spark, data_dir), quality.HAS_YEAR)


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored facts with an out-of-range year."""
    return _count_failures(open_inputs(spark, data_dir), quality.YEAR_RANGE)


def check_percent_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored percentages outside the range 0 to 100."""
    return _count_failures(open_inputs(spark, data_dir), quality.PERCENT_RANGE)


_FAILURES_SQL_PREFIX = (
    f"SELECT failures FROM ({QUALITY_GATE_SQL}) WHERE check_name LIKE"
)
CHECK_UNIQUE_KEY_SQL = f"{_FAILURES_SQL_PREFIX} 'no duplicate %'"
CHECK_VALUE_NOT_NULL_SQL = f"{_FAILURES_SQL_PREFIX} 'no null values'"
CHECK_COUNTRY_NOT_NULL_SQL = f"{_FAILURES_SQL_PREFIX} 'no null countries'"
CHECK_YEAR_NOT_NULL_SQL = f"{_FAILURES_SQL_PREFIX} 'no null years'"
CHECK_YEAR_RANGE_SQL = f"{_FAILURES_SQL_PREFIX} 'years within %'"
CHECK_PERCENT_RANGE_SQL = f"{_FAILURES_SQL_PREFIX} 'percentage %'"


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored DHS and WHO observations that belong to a series pair."""
    alignment = align_stored_facts(spark, data_dir)
    dhs = alignment.surveys.join(
        alignment.pairs, "dhs_indicator", "left_semi"
    ).selectExpr(
        "'DHS' AS source",
        "dhs_indicator AS indicator",
        "country_iso3",
        "survey_year AS year",
        "dhs_value AS value",
    )
    who = alignment.estimates.join(
        alignment.pairs, "who_indicator", "left_semi"
    ).selectExpr(
        "'WHO' AS source",
        "who_indicator AS indicator",
        "country_iso3",
        "year",
        "who_value AS value",
    )
    return dhs.unionByName(who)


SELECT_SERIES_SQL = f"""
WITH {sql.OBSERVED_CTE}
SELECT source, indicator, country_iso3, year, value FROM observed
WHERE (source = 'DHS' AND indicator IN (SELECT dhs_indicator FROM series_pairs))
   OR (source = 'WHO' AND indicator IN (SELECT who_indicator FROM series_pairs))"""


def align_shifted(
    spark: SparkSession, data_dir: str, *, shift_years: int = align.WINDOW_YEARS // 2
) -> DataFrame:
    """Join survey values to estimates at the given shift, which defaults to the window midpoint."""
    matches = align_stored_facts(spark, data_dir).shifted(shift_years)
    return matches.select(*SURVEY_KEY, "estimate_year", "dhs_value", "who_value")


ALIGN_SHIFTED_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, country_iso3, survey_year, year::INT AS estimate_year, dhs_value, who_value
FROM shifted WHERE shift_years = 2"""


def align_same_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the survey and estimate rows per survey key (pair, country, year) in a same-year join."""
    survey_windows = align_stored_facts(
        spark, data_dir, window_years=1
    ).occasion_windows()
    return survey_windows.filter(F.col("n_estimates") > 0).select(
        *SURVEY_KEY, "n_surveys", "n_estimates"
    )


ALIGN_SAME_YEAR_SQL = f"""
WITH {sql.PAIR_INPUTS_CTE}
SELECT pair_id, country_iso3, survey_year, n_surveys, n_estimates
FROM (SELECT pair_id, country_iso3, survey_year, count(*) AS n_surveys FROM surveys GROUP BY ALL)
JOIN (SELECT pair_id, country_iso3, year, count(*) AS n_estimates FROM estimates GROUP BY ALL)
     USING (pair_id, country_iso3)
WHERE survey_year = year"""


def align_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the estimate rows and distinct years in each survey key's five-year window, even if incomplete."""
    return (
        align_stored_facts(spark, data_dir)
        .occasion_windows()
        .select(*SURVEY_KEY, "n_estimates", "n_years")
    )


_OCCASION_WINDOWS_CTE = f"""{sql.PAIR_INPUTS_CTE},
occasion_windows AS (
    SELECT o.*, count(year) AS n_estimates, count(DISTINCT year)::INT AS n_years, avg(who_value) AS who_window
    FROM (SELECT DISTINCT pair_id, country_iso3, survey_year FROM surveys) o
    LEFT JOIN estimates e
           ON e.pair_id = o.pair_id AND e.country_iso3 = o.country_iso3 AND survey_year - year BETWEEN 0 AND 4
    GROUP BY ALL
)"""

ALIGN_WINDOW_SQL = (
    f"WITH {_OCCASION_WINDOWS_CTE} SELECT * EXCLUDE (who_window) FROM occasion_windows"
)


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean estimate for each complete window."""
    survey_windows = align_stored_facts(spark, data_dir).occasion_windows()
    return survey_windows.filter(align.is_complete_window()).select(
        *SURVEY_KEY, "who_window"
    )


WINDOW_MEAN_SQL = f"""
WITH {_OCCASION_WINDOWS_CTE} SELECT * EXCLUDE (n_estimates, n_years) FROM occasion_windows WHERE n_estimates = 5"""


def pair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected gap's direction and its signed and absolute percentages, rounded for reporting."""
    return (
        align_stored_facts(spark, data_dir)
        .corrected()
        .select(
            *SURVEY_KEY,
            round_one_decimal("pct").alias("pct"),
            round_one_decimal(F.abs("pct")).alias("abs_pct"),
            "is_higher",
        )
    )


PAIR_GAPS_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, country_iso3, survey_year, {sql.rounded("pct")} AS pct, {sql.rounded("abs(pct)")} AS abs_pct,
       diff > 0 AS is_higher
FROM corrected"""


def era_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored fact's key with the era label for its year."""
    facts = open_inputs(spark, data_dir).stored_facts
    return facts.select(
        "country_iso3", "year", "indicator", "source", ERAS.label("year")
    )


ERA_BUCKET_SQL = f"SELECT country_iso3, year, indicator, source, {sql.era('year')} AS era FROM stored_facts"


def sort_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pair's eras by earliest survey year, the order used in reports."""
    return gaps.summarise_by_era(
        align_stored_facts(spark, data_dir).corrected()
    ).select("pair_id", "position", "era")


SORT_GROUPS_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, row_number() OVER (PARTITION BY pair_id ORDER BY min(survey_year))::INT AS position, era
FROM corrected GROUP BY pair_id, era"""
