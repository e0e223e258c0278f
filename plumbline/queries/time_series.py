"""Queries on individual time series in the stored fact table."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import matching, series
from plumbline.plans import upkeep
from plumbline.queries import shared_sql as sql
from plumbline.sources.inputs import open_inputs
from plumbline.sources.warehouse import Warehouse


def series_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing years within each annual series."""
    return series.find_missing_year_ranges(open_inputs(spark, data_dir).stored_facts)


SERIES_HOLES_SQL = f"""
WITH {sql.YEARLY_CTE}
SELECT indicator, country_iso3, year + 1 AS from_year,
       lead(year) OVER (PARTITION BY indicator, country_iso3 ORDER BY year) - 1 AS to_year,
       to_year - year AS n_years
FROM yearly WHERE source = 'WHO' AND year BETWEEN 1930 AND 2030 QUALIFY n_years > 0"""


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect annual estimates that are outliers relative to both adjacent years."""
    return series.detect_spikes(open_inputs(spark, data_dir).stored_facts)


VALUE_SPIKES_SQL = f"""
WITH {sql.YEARLY_CTE},
annual AS (SELECT * FROM yearly WHERE source = 'WHO' AND value > 0)
SELECT indicator, country_iso3, now.year, now.value, earlier.value AS value_before, later.value AS value_after,
       CASE WHEN now.value > 3 * earlier.value AND now.value > 3 * later.value THEN 'up'
            WHEN 3 * now.value < earlier.value AND 3 * now.value < later.value THEN 'down' END AS direction
FROM annual now JOIN annual earlier USING (indicator, country_iso3) JOIN annual later USING (indicator, country_iso3)
WHERE earlier.year = now.year::BIGINT - 1 AND later.year = now.year::BIGINT + 1 AND direction IS NOT NULL"""


def latest_value_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard mart with each country's latest value, recent change and rank."""
    return upkeep.build_mart(
        open_inputs(spark, data_dir).stored_facts, Warehouse.in_scratch(spark)
    ).result


LATEST_VALUE_MART_SQL = f"""
WITH {sql.YEARLY_CTE},
newest AS (
    SELECT *, lag(year) OVER series AS previous_year, lag(value) OVER series AS previous_value
    FROM yearly WHERE year BETWEEN 1930 AND 2030
    WINDOW series AS (PARTITION BY indicator, source, country_iso3 ORDER BY year)
    QUALIFY lead(year) OVER series IS NULL
)
SELECT *, (value - previous_value) / (year - previous_year) AS change_per_year,
       rank() OVER (PARTITION BY indicator, source ORDER BY value DESC)::INT AS country_rank
FROM newest"""


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' annual rate of change, which determines the gap caused by misaligned time periods."""
    return series.fit_trends(open_inputs(spark, data_dir).stored_facts)


FIT_SERIES_TRENDS_SQL = f"""
WITH {sql.YEARLY_CTE},
fitted AS (
    SELECT *, regr_slope(ln(value), year) OVER series AS slope,
           regr_intercept(ln(value), year) OVER series + slope * year AS fitted
    FROM yearly WHERE year BETWEEN 1930 AND 2030 AND value > 0
    WINDOW series AS (PARTITION BY indicator, source, country_iso3)
)
SELECT indicator, source, country_iso3, count(*)::INT AS n_years, min(year) AS first_year, max(year) AS last_year,
       exp(max(slope)) AS yearly_factor, exp(arg_max(fitted, year)) AS fitted_last,
       exp(sqrt(avg((ln(value) - fitted) ** 2))) AS scatter_factor
FROM fitted GROUP BY ALL HAVING count(*) >= 3"""


def backtest_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2021 to 2023 from earlier years and compare with the published values."""
    return series.backtest_forecast(open_inputs(spark, data_dir).stored_facts)


def cluster_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the annual series for 2000 to 2019 into four clusters by shape."""
    return series.cluster_shapes(open_inputs(spark, data_dir).stored_facts)


def suggest_series_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pairs of equivalent DHS and WHO indicators based on the similarity of their values."""
    inputs = open_inputs(spark, data_dir)
    return matching.flag_existing_pairs(
        matching.suggest_pairs(inputs.stored_facts), inputs.series_pairs
    )


SUGGEST_SERIES_PAIRS_SQL = f"""
WITH {sql.YEARLY_CTE},
positive AS (SELECT *, count(*) OVER (PARTITION BY source, indicator) AS n FROM yearly WHERE value > 0)
SELECT dhs.indicator AS dhs_indicator, who.indicator AS who_indicator, count(*) AS n_shared,
       avg(abs(ln(dhs.value / who.value))) AS distance,
       (dhs.indicator, who.indicator) IN (SELECT (p.dhs_indicator, p.who_indicator) FROM series_pairs p) AS is_listed
FROM positive dhs JOIN positive who USING (country_iso3, year) WHERE dhs.source = 'DHS' AND who.source = 'WHO'
GROUP BY dhs.indicator, who.indicator HAVING n_shared >= 10 AND 2 * n_shared >= max(dhs.n) AND distance <= 0.2"""
