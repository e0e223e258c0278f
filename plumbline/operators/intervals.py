"""Compare gaps between the latest values against the uncertainty reported by both sources."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import is_finite
from plumbline.operators.align import SURVEY_KEY, Alignment, align, is_valid_observation
from plumbline.operators.harmonise import (
    WHOLE_SAMPLE,
    build_dhs_facts,
    filter_recall_period,
    build_who_facts,
)
from plumbline.operators.uncertainty import TIE_TOLERANCE, add_mean_bounds
from plumbline.runtime import prefilter_by_join_keys, materialise

# Half-width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = 1.96

# Fact key within one source. Rows are shuffled in this order, which keeps a series' years adjacent for better compression.
_OBSERVATION_KEY = ["indicator", "country_iso3", "year"]


def compare_uncertainty_intervals(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    sampling_errors: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Compare the survey's 95% interval with the model's mean bounds for each corrected gap between latest values.

    The `verdict` is 'higher' or 'lower' if the survey's interval lies entirely above or below the model's, 'overlap'
    otherwise, and 'unknown' if either interval is missing. Ties between latest rows resolve to the widest uncertainty.
    """

    def prefilter_to_paired_indicators(df: DataFrame, indicator_col: str) -> DataFrame:
        return prefilter_by_join_keys(
            df, pairs.select(F.col(indicator_col).alias("indicator")), ["indicator"]
        )

    surveys = build_dhs_facts(
        filter_recall_period(dhs_rows, indicators), countries, keep=["survey_id"]
    )
    surveys = _with_standard_errors(
        prefilter_to_paired_indicators(surveys, "dhs_indicator"),
        prefilter_to_paired_indicators(sampling_errors, "dhs_indicator"),
    )
    surveys = materialise(_get_latest_values(surveys, F.col("std_error"))).withColumn(
        "source", F.lit("DHS")
    )

    low = F.col("value_low")
    high = F.col("value_high")
    has_valid_bounds = is_finite(low) & is_finite(high) & (low <= high)
    bounds = {"width": high - low, "value_high": high, "value_low": low}
    valid_bounds = [
        F.when(has_valid_bounds, bound).alias(name) for name, bound in bounds.items()
    ]
    estimates = prefilter_to_paired_indicators(
        build_who_facts(who_rows, countries), "who_indicator"
    )
    estimates = _get_latest_values(estimates, *valid_bounds).withColumn(
        "source", F.lit("WHO")
    )

    placeholder_cols = dict.fromkeys(
        ["country_name", "recall_period"], F.lit(None).cast("string")
    )
    facts = surveys.unionByName(estimates, allowMissingColumns=True).withColumns(
        placeholder_cols
    )
    alignment = _filter_to_survey_windows(align(facts, pairs, keep=["std_error"]))
    gaps = add_mean_bounds(
        alignment, of=alignment.grouped_surveys("dhs_value", "std_error")
    )

    value = F.col("dhs_value")
    margin = _Z_SCORE_95 * F.col("std_error")
    verdict = (
        F.when(F.isnull("dhs_low") | F.isnull("who_low"), "unknown")
        .when(F.col("dhs_low") - F.col("who_high") > TIE_TOLERANCE, "higher")
        .when(F.col("who_low") - F.col("dhs_high") > TIE_TOLERANCE, "lower")
        .otherwise("overlap")
    )
    intervals = {"dhs_low": value - margin, "dhs_high": value + margin}
    intervals |= {"who_low": F.col("low"), "who_high": F.col("high")}
    return gaps.withColumns(intervals).select(
        *SURVEY_KEY,
        "dhs_value",
        "dhs_low",
        "dhs_high",
        "who_window",
        "who_low",
        "who_high",
        verdict.alias("verdict")
    )


def _with_standard_errors(surveys: DataFrame, sampling_errors: DataFrame) -> DataFrame:
    join_keys = ["indicator", "survey_id", "recall_period"]
    std_error = F.col("std_error")
    valid_errors = sampling_errors.filter(
        (F.col("characteristic") == WHOLE_SAMPLE)
        & is_finite(std_error)
        & (std_error >= 0)
    )
    return surveys.join(
        valid_errors.groupBy(*join_keys).agg(F.max(std_error).alias("std_error")),
        join_keys,
        "left",
    )


def _get_latest_values(facts_by_run: DataFrame, *uncertainty_cols: Column) -> DataFrame:
    """Return each key's value from the latest run that has it, with the largest uncertainty reported for that value."""
    latest = F.max(F.struct("run_date", "value", *uncertainty_cols)).alias("newest")
    return (
        facts_by_run.filter(is_valid_observation())
        .groupBy(*_OBSERVATION_KEY)
        .agg(latest)
        .select(*_OBSERVATION_KEY, "newest.*")
    )


def _filter_to_survey_windows(alignment: Alignment) -> Alignment:
    """Filter the latest estimates (one row per series and year) to the survey windows and repartition by series.

    If a series stayed split across partitions by year, nearly every estimate would shuffle two wide block summaries.
    """
    series_key = ["who_indicator", "country_iso3"]
    required_years = alignment.window_years_of(
        alignment.surveys.join(alignment.pairs, "dhs_indicator")
    )
    # Use a sort-merge join: the estimates are already partitioned by this key, and `required_years` is too large to broadcast.
    estimates = alignment.estimates.join(
        required_years.hint("merge"), [*series_key, "year"], "left_semi"
    )
    return replace(alignment, estimates=estimates.repartition(*series_key))
