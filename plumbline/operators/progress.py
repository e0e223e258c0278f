"""Measure change over time: country trends between surveys, and drift in the mean gap between runs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import percent_gap
from plumbline.operators.align import SURVEY_KEY, Alignment
from plumbline.operators.uncertainty import TIE_TOLERANCE
from plumbline.runtime import prefilter_by_join_keys, materialise

_WINDOW_KEY = [*SURVEY_KEY, "run_date", "who_indicator"]


def compare_progress_by_source(corrected_gaps: DataFrame) -> DataFrame:
    """Compare the DHS and WHO percentage changes between each country's consecutive surveys.

    The `verdict` is 'agree' or 'conflict' depending on their directions, or 'flat' if either shows no change.
    Only positive values are used, taking the maximum when a year has several surveys.
    """
    year_window = Window.partitionBy("pair_id", "country_iso3").orderBy("survey_year")

    def pct_change(value_col: str) -> Column:
        pct = percent_gap(F.col(value_col), F.lag(value_col).over(year_window))
        return F.when(F.abs(pct) <= TIE_TOLERANCE, 0.0).otherwise(pct)

    sign_product = F.signum("dhs_change") * F.signum("who_change")
    return (
        corrected_gaps.filter((F.col("dhs_value") > 0) & (F.col("who_window") > 0))
        .groupBy(*SURVEY_KEY)
        .agg(
            F.max("dhs_value").alias("dhs_value"),
            F.max("who_window").alias("who_window"),
        )
        .select(
            "pair_id",
            "country_iso3",
            F.lag("survey_year").over(year_window).alias("from_year"),
            F.col("survey_year").alias("to_year"),
            pct_change("dhs_value").alias("dhs_change"),
            pct_change("who_window").alias("who_change"),
        )
        .filter(F.isnotnull("from_year"))
        .withColumn(
            "verdict",
            F.when(sign_product == 0, "flat")
            .when(sign_product > 0, "agree")
            .otherwise("conflict"),
        )
    )


def gap_drift(alignment: Alignment) -> DataFrame:
    """Break down the change in each pair's mean corrected gap between consecutive runs by cause.

    Requires an alignment by `run_date`. A country-year's cause is the first that applies of 'entered', 'left',
    'survey_revised' and 'estimate_revised'. Within a comparison, `points` sums to the total change.
    """
    run_key = ["pair_id", "run_date"]
    country_year_key = ["country_iso3", "survey_year"]
    alignment = alignment.measured()
    history = alignment.history(
        of=alignment.grouped_surveys("dhs_value"), windows_per_block=2
    )
    gaps = alignment.corrected(history).filter(F.isnotnull("pct"))
    # A window's yearly sums equal its individual estimates unless a year has duplicates.
    estimates = F.when(F.col("n_years") == F.col("n_estimates"), F.col("sums")).alias(
        "estimates"
    )
    gaps = materialise(
        gaps.select(
            *run_key, *country_year_key, "who_indicator", "dhs_value", "pct", estimates
        )
    )

    run_window = Window.partitionBy("pair_id").orderBy("run_date")
    lag_exprs = {
        "previous_run": F.lag("run_date").over(run_window),
        "pct_before": F.lag("pct_after").over(run_window),
    }
    mean_gaps = gaps.groupBy(*run_key).agg(
        F.avg("pct").alias("pct_after"), F.count("*").alias("n_after")
    )
    comparisons = materialise(
        mean_gaps.withColumns(lag_exprs).filter(F.isnotnull("previous_run"))
    )
    # A run's surveys get sign +1 in the comparison with the previous run and -1 in the comparison with the next.
    signed_runs = comparisons.selectExpr(
        "pair_id",
        "run_date AS later_run",
        "stack(2, run_date, 1, previous_run, -1) AS (run_date, sign)",
    )

    sign = F.col("sign")
    cause = (
        F.when(F.min("lowest") > 0, "entered")
        .when(F.max("highest") < 0, "left")
        .when(F.bool_or(F.col("net") != 0), "survey_revised")
        .when(F.bool_or("is_revised"), "estimate_revised")
    )
    return (
        gaps.join(signed_runs, run_key)
        .groupBy(
            "pair_id",
            F.col("later_run").alias("run_date"),
            *country_year_key,
            "dhs_value"
        )
        .agg(
            F.sum(sign).alias("net"),
            F.min(sign).alias("lowest"),
            F.max(sign).alias("highest"),
            F.sum(sign * F.col("pct")).alias("net_pct"),
        )
        .unionByName(_find_revised_windows(alignment, gaps), allowMissingColumns=True)
        .groupBy(*run_key, *country_year_key)
        .agg(
            cause.alias("cause"),
            F.sum("net").alias("net"),
            F.sum("net_pct").alias("net_pct"),
        )
        .filter(F.isnotnull("cause"))
        .groupBy(*run_key, "cause")
        .agg(
            F.count("*").alias("n"),
            F.sum("net").alias("net"),
            F.sum("net_pct").alias("net_pct"),
        )
        .join(comparisons, run_key)
        .withColumn(
            "points",
            (F.col("net_pct") - F.col("net") * F.col("pct_before")) / F.col("n_after"),
        )
        .select(
            "run_date",
            "pair_id",
            "cause",
            "previous_run",
            "n",
            "points",
            "pct_before",
            "pct_after",
        )
    )


def _find_revised_windows(alignment: Alignment, gaps: DataFrame) -> DataFrame:
    """Return the survey keys and runs whose sorted estimates differ from that key's previous run in `gaps`."""
    windows = _fill_missing_estimates(alignment, gaps.select(*_WINDOW_KEY, "estimates"))
    if not alignment.crowded:
        # Repartition up front so the aggregation and the window function share one shuffle.
        windows = windows.repartition("pair_id", "country_iso3")
    # Surveys with the same survey key have the same window of estimates, so deduplicate before flattening.
    estimates = F.flatten(
        F.collect_set(F.struct("who_indicator", "estimates"))["estimates"]
    )
    previous_estimates = F.lag("estimates").over(
        Window.partitionBy(*SURVEY_KEY).orderBy("run_date")
    )
    return (
        windows.groupBy(*SURVEY_KEY, "run_date")
        .agg(F.sort_array(estimates).alias("estimates"))
        .select(
            *SURVEY_KEY,
            "run_date",
            (F.col("estimates") != previous_estimates).alias("is_revised")
        )
        .filter("is_revised")
    )


def _fill_missing_estimates(alignment: Alignment, windows: DataFrame) -> DataFrame:
    """Fill in null `estimates` for complete windows, looking up only the affected runs and series."""
    missing_keys = windows.filter(F.isnull("estimates")).select(*_WINDOW_KEY).distinct()
    run_dates = [
        row.run_date for row in missing_keys.select("run_date").distinct().collect()
    ]
    run_estimates = alignment.estimates.filter(F.col("run_date").isin(run_dates))
    candidates = prefilter_by_join_keys(
        run_estimates, missing_keys, ["run_date", "who_indicator", "country_iso3"]
    )
    matched_estimates = replace(alignment, estimates=candidates).window_estimates(
        missing_keys
    )
    filled_windows = matched_estimates.groupBy(*_WINDOW_KEY).agg(
        F.collect_list("who_value").alias("estimates")
    )
    return windows.filter(F.isnotnull("estimates")).unionByName(filled_windows)
