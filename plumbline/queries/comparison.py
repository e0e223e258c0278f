"""Queries that measure WHO/DHS gaps in the stored fact table and the share explained by time misalignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import evidence, gaps, progress, sensitivity
from plumbline.operators.align import SURVEY_COLUMNS, WINDOW_YEARS, Alignment, align
from plumbline.plans import report
from plumbline.queries import shared_sql as sql
from plumbline.sources.inputs import open_inputs
from plumbline.sources.warehouse import Warehouse


def align_stored_facts(
    spark: SparkSession, data_dir: str, window_years: int = WINDOW_YEARS
) -> Alignment:
    """Align the stored facts for every series pair."""
    inputs = open_inputs(spark, data_dir)
    return align(inputs.stored_facts, inputs.series_pairs, window_years)


def same_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each survey to the same-year estimate and compute the naive gap."""
    matches = align_stored_facts(spark, data_dir).same_year()
    return matches.select(*SURVEY_COLUMNS, "who_value", "diff", "pct", "is_higher")


SAME_YEAR_PAIRS_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, country_iso3, country_name, survey_year, era, dhs_value, who_value, diff, pct,
       dhs_value > who_value AS is_higher
FROM shifted WHERE shift_years = 0"""


def shift_aligned_pairs(
    spark: SparkSession, data_dir: str, *, shifts: Sequence[int] = range(WINDOW_YEARS)
) -> DataFrame:
    """Join each survey to the estimates from `shifts` years earlier (0 to 4 by default) and compute each gap."""
    id_cols = [
        "pair_id",
        "shift_years",
        "country_iso3",
        "country_name",
        "survey_year",
        "estimate_year",
    ]
    return (
        align_stored_facts(spark, data_dir)
        .shifted(*shifts)
        .select(*id_cols, "dhs_value", "who_value", "diff", "pct")
    )


SHIFT_ALIGNED_PAIRS_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, shift_years, country_iso3, country_name, survey_year, year::INT AS estimate_year, dhs_value, who_value,
       diff, pct
FROM shifted"""


def window_aligned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each survey to the mean estimate over its five-year window and compute the corrected gap."""
    return (
        align_stored_facts(spark, data_dir)
        .corrected()
        .select(*SURVEY_COLUMNS, "who_window", "diff", "pct")
    )


WINDOW_ALIGNED_PAIRS_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, country_iso3, country_name, survey_year, era, dhs_value, who_window, diff, pct FROM corrected"""


def gap_shift_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pair's gap with surveys matched to the estimates from zero to four years earlier."""
    return gaps.sweep_shifts(align_stored_facts(spark, data_dir))


GAP_SHIFT_SWEEP_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, shift_years, {sql.GAP_SUMMARY_COLUMNS}
FROM (SELECT pair_id, unnest([0, 1, 2, 3, 4]) AS shift_years FROM series_pairs)
LEFT JOIN shifted USING (pair_id, shift_years) GROUP BY ALL"""


def gap_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pair's gap with surveys matched to same-year estimates."""
    return gaps.summarise_shift(align_stored_facts(spark, data_dir), 0).drop(
        "shift_years"
    )


GAP_NAIVE_SQL = (
    f"SELECT * EXCLUDE (shift_years) FROM ({GAP_SHIFT_SWEEP_SQL}) WHERE shift_years = 0"
)


def gap_shifted(
    spark: SparkSession, data_dir: str, *, shift_years: int = WINDOW_YEARS // 2
) -> DataFrame:
    """Summarise each pair's gap at the given shift, which defaults to the midpoint of the survey window."""
    return gaps.summarise_shift(align_stored_facts(spark, data_dir), shift_years)


GAP_SHIFTED_SQL = f"SELECT * FROM ({GAP_SHIFT_SWEEP_SQL}) WHERE shift_years = 2"


def gap_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pair's gap with estimates averaged over each survey's window."""
    alignment = align_stored_facts(spark, data_dir)
    return gaps.summarise_corrected_gaps(alignment.corrected(), alignment.pairs)


GAP_WINDOWED_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, {sql.GAP_SUMMARY_COLUMNS} FROM series_pairs LEFT JOIN corrected USING (pair_id) GROUP BY ALL"""


def gap_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pair's corrected gap by era, in chronological order."""
    return gaps.summarise_by_era(align_stored_facts(spark, data_dir).corrected())


GAP_BY_ERA_SQL = f"""
WITH {sql.ALIGNED_CTE}
SELECT pair_id, era, row_number() OVER (PARTITION BY pair_id ORDER BY min(survey_year))::INT AS position,
       count(*) AS n, {sql.rounded("avg(pct)")} AS mean_pct
FROM corrected GROUP BY pair_id, era"""


def largest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six largest corrected gaps for each pair."""
    return gaps.largest(align_stored_facts(spark, data_dir).corrected())


LARGEST_GAPS_SQL = f"""
WITH {sql.ALIGNED_CTE},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pair_id
        ORDER BY abs(pct) DESC, country_iso3, survey_year, dhs_value, country_name NULLS FIRST)::INT AS position
    FROM corrected WHERE pct IS NOT NULL
)
SELECT pair_id, position, country_iso3, country_name, survey_year, {sql.rounded("dhs_value")} AS dhs_value,
       {sql.rounded("who_window")} AS who_window, {sql.rounded("pct")} AS pct
FROM ranked WHERE position <= 6"""


def gap_era_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the naive and corrected gaps per pair and era."""
    return gaps.compare_gaps_by_era(align_stored_facts(spark, data_dir))


_BOTH_METHODS_CTE = f"""{sql.ALIGNED_CTE},
both_methods AS (
    SELECT pair_id, era, true AS is_naive, pct FROM shifted WHERE shift_years = 0
    UNION ALL SELECT pair_id, era, false, pct FROM corrected
)"""

GAP_ERA_BEFORE_AFTER_SQL = f"""
WITH {_BOTH_METHODS_CTE}
SELECT pair_id, era, count(*) FILTER (is_naive) AS naive_n, {sql.rounded("avg(pct) FILTER (is_naive)")} AS naive_pct,
       count(*) FILTER (NOT is_naive) AS corrected_n,
       {sql.rounded("avg(pct) FILTER (NOT is_naive)")} AS corrected_pct
FROM both_methods GROUP BY ALL"""


def gap_share_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each pair's naive gap explained by the window correction."""
    return gaps.compute_share_explained(align_stored_facts(spark, data_dir))


GAP_SHARE_EXPLAINED_SQL = f"""
WITH {_BOTH_METHODS_CTE}
SELECT pair_id, avg(pct) FILTER (is_naive) AS naive_pct, avg(pct) FILTER (NOT is_naive) AS corrected_pct,
       100 * (naive_pct - corrected_pct) / nullif(naive_pct, 0) AS share_pct
FROM series_pairs LEFT JOIN both_methods USING (pair_id) GROUP BY pair_id"""


def gap_zero_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shift at which each pair's mean gap changes sign."""
    return gaps.find_zero_crossing(align_stored_facts(spark, data_dir))


GAP_ZERO_CROSSING_SQL = f"""
WITH {sql.ALIGNED_CTE},
means AS (SELECT pair_id, shift_years, avg(pct) AS gap FROM shifted GROUP BY ALL)
SELECT a.pair_id, a.shift_years AS shift_before, a.gap AS pct_before, b.gap AS pct_after,
       a.shift_years + a.gap / (a.gap - b.gap) AS crossing
FROM means a JOIN means b ON a.pair_id = b.pair_id AND b.shift_years = a.shift_years + 1
WHERE a.gap <> b.gap AND a.gap * b.gap <= 0
QUALIFY row_number() OVER (PARTITION BY a.pair_id ORDER BY a.shift_years) = 1"""


def discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report per pair: naive, shifted, corrected, per-era and largest remaining gaps."""
    inputs = open_inputs(spark, data_dir)
    return report.report(
        inputs.stored_facts, inputs.series_pairs, Warehouse.in_scratch(spark)
    ).result


DISCREPANCY_REPORT_SQL = f"""
SELECT pair_id, section, position, label, n, mean_diff, mean_pct, dhs_higher, survey_year, dhs_value, who_window
FROM (
    SELECT *, 'naive' AS section, 1 AS position FROM ({GAP_NAIVE_SQL})
    UNION ALL BY NAME
    SELECT *, 'shift' AS section, shift_years + 1 AS position, shift_years::TEXT AS label
    FROM ({GAP_SHIFT_SWEEP_SQL})
    UNION ALL BY NAME SELECT *, 'window' AS section, 1 AS position FROM ({GAP_WINDOWED_SQL})
    UNION ALL BY NAME SELECT *, 'era' AS section, era AS label FROM ({GAP_BY_ERA_SQL})
    UNION ALL BY NAME
    SELECT *, 'largest' AS section, country_name AS label, pct AS mean_pct FROM ({LARGEST_GAPS_SQL})
)"""


def pairs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surveys and matches per pair and country to show where coverage is sparse."""
    return evidence.summarise_coverage_by_country(align_stored_facts(spark, data_dir))


_SURVEY_WINDOWS_CTE = f"""{sql.PAIR_INPUTS_CTE},
survey_windows AS (
    SELECT s.*, count(year) AS n_modelled, count(*) FILTER (year = survey_year) AS n_same_year,
           count(*) FILTER (survey_year - year BETWEEN 0 AND 4) AS n_estimates,
           count(DISTINCT year) FILTER (survey_year - year BETWEEN 0 AND 4)::INT AS n_years
    FROM (SELECT DISTINCT * FROM surveys) s LEFT JOIN estimates USING (pair_id, country_iso3) GROUP BY ALL
)"""

PAIRS_BY_COUNTRY_SQL = f"""
WITH {_SURVEY_WINDOWS_CTE}
SELECT pair_id, country_iso3, count(*) AS n_surveys, count(*) FILTER (n_same_year > 0) AS n_same_year,
       count(*) FILTER (n_estimates = 5) AS n_windowed, min(survey_year) FILTER (n_estimates = 5) AS first_year,
       max(survey_year) FILTER (n_estimates = 5) AS last_year
FROM survey_windows GROUP BY pair_id, country_iso3"""


def unmatched_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surveys excluded by the window correction, with the reason for each."""
    return evidence.find_unmatched_surveys(align_stored_facts(spark, data_dir))


UNMATCHED_SURVEYS_SQL = f"""
WITH {_SURVEY_WINDOWS_CTE}
SELECT DISTINCT pair_id, country_iso3, survey_year, n_estimates, n_years,
       CASE WHEN n_modelled = 0 THEN 'no_series' WHEN n_estimates = 0 THEN 'no_overlap'
            WHEN n_estimates < 5 THEN 'partial' ELSE 'repeated_estimates' END AS reason
FROM survey_windows WHERE n_estimates <> 5"""


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's corrected gap for window lengths of one to ten years."""
    inputs = open_inputs(spark, data_dir)
    return sensitivity.window_length_sweep(inputs.stored_facts, inputs.series_pairs)


WINDOW_LENGTH_SWEEP_SQL = f"""
WITH {sql.PAIR_INPUTS_CTE},
lengths AS (SELECT pair_id, unnest(range(1, 11))::INT AS window_years FROM series_pairs),
windowed AS (
    SELECT s.*, window_years, avg(who_value) AS who_window
    FROM (SELECT DISTINCT * FROM surveys) s JOIN lengths USING (pair_id) JOIN estimates USING (pair_id, country_iso3)
    WHERE survey_year - year BETWEEN 0 AND window_years - 1
    GROUP BY ALL HAVING count(*) = window_years
)
SELECT pair_id, window_years, count(dhs_value) AS n, avg({sql.pct("dhs_value", "who_window")}) AS mean_pct,
       avg(abs({sql.pct("dhs_value", "who_window")})) AS mean_abs_pct
FROM lengths LEFT JOIN windowed USING (pair_id, window_years) GROUP BY ALL"""


def recall_choice_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive and corrected gaps for each reported recall period, per run and pair."""
    inputs = open_inputs(spark, data_dir)
    return sensitivity.compare_recall_periods(
        inputs.who_rows, inputs.dhs_rows, inputs.countries, inputs.series_pairs
    )


RECALL_CHOICE_SENSITIVITY_SQL = f"""
WITH {sql.RUN_FACTS_CTE},
recalled AS (
    SELECT DISTINCT run_date, pair_id, who_indicator AS indicator, country_iso3, year::BIGINT AS survey_year,
           recall_years, value AS dhs_value
    FROM dhs_rows JOIN countries USING (country_dhs) JOIN series_pairs ON dhs_indicator = dhs_rows.indicator
    JOIN (VALUES ('Two', 2), ('Three', 3), ('Five', 5), ('Ten', 10)) recalls(word, recall_years)
      ON recall_period = word || ' years preceding the survey'
    WHERE characteristic = 'Total' AND isfinite(value)
),
windowed AS (
    SELECT recalled.*, avg(value) AS who_window, arg_max(value, year) AS who_value
    FROM recalled JOIN run_facts USING (run_date, indicator, country_iso3)
    WHERE source = 'WHO' AND isfinite(value) AND survey_year - year BETWEEN 0 AND recall_years - 1
    GROUP BY ALL HAVING count(*) = recall_years AND count(DISTINCT year) = recall_years
)
SELECT run_date, pair_id, recall_years, count(*) AS n, avg({sql.pct("dhs_value", "who_value")}) AS naive_pct,
       avg({sql.pct("dhs_value", "who_window")}) AS corrected_pct
FROM windowed GROUP BY ALL"""


def gap_by_survey_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise corrected gaps by era and by years since the country's previous survey."""
    return sensitivity.summarise_gaps_by_survey_spacing(
        align_stored_facts(spark, data_dir)
    )


GAP_BY_SURVEY_SPACING_SQL = f"""
WITH {sql.ALIGNED_CTE},
spaced AS (
    SELECT era, pct, survey_year - (
        SELECT max(s.survey_year) FROM surveys s
        WHERE s.pair_id = c.pair_id AND s.country_iso3 = c.country_iso3
          AND s.survey_year >= 1930 AND s.survey_year < c.survey_year) AS spacing_years
    FROM corrected c
)
SELECT era, spacing_years, count(*) AS n, avg(pct) AS mean_pct, avg(abs(pct)) AS mean_abs_pct
FROM spaced WHERE pct IS NOT NULL AND spacing_years IS NOT NULL GROUP BY ALL"""


def progress_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's change between consecutive surveys per source, and flag conflicting trends."""
    return progress.compare_progress_by_source(
        align_stored_facts(spark, data_dir).corrected()
    )


PROGRESS_BY_SOURCE_SQL = f"""
WITH {sql.ALIGNED_CTE},
kept AS (
    SELECT pair_id, country_iso3, survey_year, max(dhs_value) AS a, max(who_window) AS b
    FROM corrected WHERE dhs_value > 0 AND who_window > 0 GROUP BY ALL
),
changes AS (
    SELECT later.pair_id, later.country_iso3, earlier.survey_year AS from_year, later.survey_year AS to_year,
           {sql.pct("later.a", "earlier.a")} AS dhs, {sql.pct("later.b", "earlier.b")} AS who
    FROM kept later ASOF JOIN kept earlier
      ON later.pair_id = earlier.pair_id AND later.country_iso3 = earlier.country_iso3
     AND later.survey_year > earlier.survey_year
)
SELECT * EXCLUDE (dhs, who), if(abs(dhs) <= 1e-9, 0, dhs) AS dhs_change, if(abs(who) <= 1e-9, 0, who) AS who_change,
       CASE sign(dhs_change) * sign(who_change) WHEN 0 THEN 'flat' WHEN 1 THEN 'agree' ELSE 'conflict' END AS verdict
FROM changes"""
