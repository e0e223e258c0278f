"""Statistics and models of the survey-to-estimate gaps that remain after correction."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import (
    attribution,
    effects,
    gap_models,
    gap_patterns,
    intervals,
    robust,
    uncertainty,
)
from plumbline.queries import shared_sql as sql
from plumbline.queries.comparison import align_stored_facts
from plumbline.queries.facts import build_facts_by_run
from plumbline.sources.inputs import open_inputs


def shared_outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outlier gaps by pair, year and direction, flagging those shared by multiple countries."""
    return gap_patterns.find_shared_outlier_years(
        align_stored_facts(spark, data_dir).corrected()
    )


SHARED_OUTLIER_YEARS_SQL = f"""
WITH {sql.ALIGNED_CTE},
surveyed AS (SELECT pair_id, survey_year, count(DISTINCT country_iso3) AS n_surveyed FROM corrected GROUP BY ALL)
SELECT pair_id, survey_year, if(pct > 0, 'higher', 'lower') AS direction,
       count(DISTINCT country_iso3) AS n_countries,
       string_agg(DISTINCT country_iso3, ',' ORDER BY country_iso3) AS country_list,
       n_surveyed, avg(pct) AS mean_pct, count(DISTINCT country_iso3) > 1 AS is_shared
FROM corrected JOIN surveyed USING (pair_id, survey_year) WHERE abs(pct) >= 15 GROUP BY ALL"""


def gap_country_era_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gaps across all pairs by country and era, with subtotals."""
    return gap_patterns.summarise_by_country_and_era(
        align_stored_facts(spark, data_dir).corrected()
    )


GAP_COUNTRY_ERA_TOTALS_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT ['country_era', 'country', 'era', 'all'][grouping(country_iso3, era) + 1] AS level, country_iso3, era,
       count(*) AS n, count(DISTINCT pair_id) AS n_pairs, avg(pct) AS mean_pct, median(pct) AS median_pct
FROM corrected WHERE pct IS NOT NULL GROUP BY CUBE (country_iso3, era) HAVING count(*) > 0"""


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate gap quantiles per era across all pairs."""
    return gap_patterns.compute_gap_quantiles(
        align_stored_facts(spark, data_dir).corrected()
    )


def gap_sign_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided sign test on each pair's corrected gaps."""
    alignment = align_stored_facts(spark, data_dir)
    return uncertainty.sign_test(alignment.corrected(), alignment.pairs)


GAP_SIGN_TEST_SQL = f"""
WITH {sql.ALIGNED_CTE},
signs AS (
    SELECT pair_id, count(*) FILTER (diff > 1e-9) AS n_higher, count(*) FILTER (diff < -1e-9) AS n_lower,
           count(*) FILTER (abs(diff) <= 1e-9) AS n_tied, n_higher + n_lower AS n
    FROM series_pairs LEFT JOIN corrected USING (pair_id) GROUP BY pair_id
),
tails AS (
    SELECT * EXCLUDE (k), 2 * sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))) AS tails
    FROM (SELECT *, unnest(range(least(n_higher, n_lower) + 1)) AS k FROM signs) GROUP BY ALL
)
SELECT pair_id, n_higher, n_lower, n_tied,
       CASE WHEN n = 0 THEN NULL WHEN tails < 1e-300 THEN 0 ELSE least(tails, 1) END AS p_value
FROM tails"""


def gap_within_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surveys below, inside and above the model's uncertainty bounds, per pair and era."""
    return uncertainty.summarise_bounds_coverage(align_stored_facts(spark, data_dir))


GAP_WITHIN_BOUNDS_SQL = f"""
WITH {sql.ALIGNED_CTE},
placed AS (
    SELECT pair_id, era, CASE WHEN n_bounded IS DISTINCT FROM 5 THEN 'unbounded'
                              WHEN low - dhs_value > 1e-9 THEN 'below'
                              WHEN dhs_value - high > 1e-9 THEN 'above' ELSE 'inside' END AS place
    FROM corrected
)
SELECT pair_id, era, count(*) FILTER (place = 'unbounded') AS n_unbounded, count(*) FILTER (place = 'below') AS n_below,
       count(*) FILTER (place = 'inside') AS n_inside, count(*) FILTER (place = 'above') AS n_above
FROM placed GROUP BY ALL"""


def bootstrap_gap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the standard error and confidence interval of each pair's mean gap."""
    return uncertainty.bootstrap_mean(align_stored_facts(spark, data_dir).corrected())


def robust_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-robust mean gap for each pair."""
    return robust.compute_robust_mean(align_stored_facts(spark, data_dir).corrected())


def clip_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify outlier gaps by iterative clipping."""
    return robust.clip_outliers(align_stored_facts(spark, data_dir).corrected())


def gap_country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the gap into pair, country and year effects."""
    return effects.fit_country_year_effects(
        align_stored_facts(spark, data_dir).corrected()
    )


def fit_effective_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many years each pair's surveys lag its model estimates."""
    return gap_models.estimate_effective_lag(align_stored_facts(spark, data_dir))


FIT_EFFECTIVE_LAG_SQL = f"""
WITH {sql.ALIGNED_CTE},
points AS (
    SELECT pair_id, max(dhs_value) AS a, max(who_value) FILTER (shift_years = 0) AS b,
           max(who_value) FILTER (shift_years = 4) AS c, 100 * (a - b) / b AS gap, 25 * (c - b) / b AS decline
    FROM shifted GROUP BY pair_id, country_iso3, survey_year HAVING b > 0 AND c IS NOT NULL
)
SELECT pair_id, count(*) AS n,
       CASE WHEN n >= 3 AND count(DISTINCT decline) > 1 THEN regr_slope(gap, decline) END AS lag_years,
       CASE WHEN lag_years IS NOT NULL THEN regr_intercept(gap, decline) END AS bias_pct
FROM points GROUP BY pair_id"""


def fit_source_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of surveys on aligned estimates per pair, with leave-one-country-out validation."""
    return gap_models.source_calibration(
        align_stored_facts(spark, data_dir).corrected()
    )


FIT_SOURCE_CALIBRATION_SQL = f"""
WITH {sql.ALIGNED_CTE},
points AS (
    SELECT pair_id, country_iso3, who_window, ln(who_window) AS x, ln(dhs_value) AS y
    FROM corrected WHERE dhs_value > 0 AND who_window > 0
),
fits_without AS (
    SELECT pair_id, held.country_iso3, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM (SELECT DISTINCT pair_id, country_iso3 FROM points) held JOIN points USING (pair_id)
    WHERE held.country_iso3 <> points.country_iso3 GROUP BY ALL HAVING count(DISTINCT who_window) > 1
)
SELECT pair_id, count(*) AS n, count(DISTINCT country_iso3) AS n_countries,
       CASE WHEN count(DISTINCT who_window) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(y, x) END AS intercept,
       sqrt(avg((y - a - b * x) ** 2)) AS holdout_rmse
FROM points LEFT JOIN fits_without USING (pair_id, country_iso3) GROUP BY pair_id"""


def predict_large_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-sample probability that a survey value exceeds the model estimate by more than 10%."""
    return gap_models.predict_large_gaps(align_stored_facts(spark, data_dir))


def attribute_remaining_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the remaining gap to model smoothing, ongoing revision and survey error, per pair and era."""
    inputs = open_inputs(spark, data_dir)
    return attribution.attribute_remaining_gap(
        build_facts_by_run(inputs), inputs.series_pairs
    )


ATTRIBUTE_REMAINING_GAP_SQL = f"""
WITH {sql.RUN_FACTS_CTE},
occasions AS (
    SELECT run_date, pair_id, who_indicator AS indicator, country_iso3, year::BIGINT AS survey_year, avg(value) AS a
    FROM run_facts JOIN series_pairs ON source = 'DHS' AND dhs_indicator = run_facts.indicator
    WHERE isfinite(value) GROUP BY ALL
),
windowed AS (
    SELECT occasions.*, avg(value) AS b FROM occasions JOIN run_facts USING (run_date, indicator, country_iso3)
    WHERE source = 'WHO' AND isfinite(value) AND survey_year - year BETWEEN 0 AND 4
    GROUP BY ALL HAVING count(*) = 5
),
newest AS (
    SELECT pair_id, country_iso3, survey_year, {sql.pct("arg_max(a, run_date)", "arg_max(b, run_date)")} AS gap,
           100 * (max(b) - min(b)) / arg_max(b, run_date) AS revised
    FROM windowed GROUP BY ALL HAVING gap IS NOT NULL
),
traces AS (
    SELECT pair_id, {sql.era("survey_year")} AS era, count(*) AS n, avg(gap * gap) AS total,
           least(avg(revised * revised), total) AS revision,
           least(greatest(avg(gap * previous), 0), total - revision) AS smoothing
    FROM (SELECT *, lag(gap) OVER (PARTITION BY pair_id, country_iso3 ORDER BY survey_year) AS previous FROM newest)
    GROUP BY pair_id, era
)
SELECT pair_id, era, n, sqrt(total) AS rms_pct, 100 * smoothing / nullif(total, 0) AS smoothing_share,
       100 * revision / nullif(total, 0) AS revision_share,
       100 * (total - revision - smoothing) / nullif(total, 0) AS survey_error_share
FROM traces"""


def gaps_beyond_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WHO and DHS uncertainty intervals for each current corrected gap, and whether they overlap."""
    inputs = open_inputs(spark, data_dir)
    catalogue = inputs.countries, inputs.indicators, inputs.series_pairs
    return intervals.compare_uncertainty_intervals(
        inputs.who_rows, inputs.dhs_rows, inputs.sampling_errors, *catalogue
    )


GAPS_BEYOND_UNCERTAINTY_SQL = f"""
WITH {sql.RUN_FACTS_CTE},
standing AS (
    SELECT *, isfinite(value_low) AND isfinite(value_high) AND value_low <= value_high AS is_usable
    FROM run_facts WHERE year IS NOT NULL AND isfinite(value)
    QUALIFY rank() OVER (PARTITION BY country_iso3, year, indicator, source ORDER BY run_date DESC, value DESC) = 1
),
surveys AS (
    SELECT indicator AS dhs_indicator, country_iso3, year AS survey_year, value AS dhs_value,
           max(std_error) FILTER (isfinite(std_error) AND std_error >= 0) AS error
    FROM standing LEFT JOIN sampling_errors USING (indicator, survey_id, characteristic, recall_period)
    WHERE source = 'DHS' GROUP BY ALL
),
estimates AS (
    SELECT indicator AS who_indicator, country_iso3, year, value,
           if(is_usable, value_low, NULL) AS low, if(is_usable, value_high, NULL) AS high
    FROM standing WHERE source = 'WHO'
    QUALIFY row_number() OVER (PARTITION BY indicator, country_iso3, year ORDER BY high - low DESC, high DESC) = 1
),
intervals AS (
    SELECT pair_id, country_iso3, survey_year, dhs_value, dhs_value - 1.96 * error AS dhs_low,
           dhs_value + 1.96 * error AS dhs_high, avg(value) AS who_window,
           if(count(low) = 5, avg(low), NULL) AS who_low, if(count(low) = 5, avg(high), NULL) AS who_high
    FROM series_pairs JOIN surveys USING (dhs_indicator) JOIN estimates USING (who_indicator, country_iso3)
    WHERE survey_year::BIGINT - year BETWEEN 0 AND 4 GROUP BY ALL HAVING count(*) = 5
)
SELECT *, CASE WHEN dhs_low IS NULL OR who_low IS NULL THEN 'unknown' WHEN dhs_low - who_high > 1e-9 THEN 'higher'
               WHEN who_low - dhs_high > 1e-9 THEN 'lower' ELSE 'overlap' END AS verdict
FROM intervals"""
