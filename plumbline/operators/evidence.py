"""Report survey coverage and the surveys excluded from a comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.align import SURVEY_KEY, Alignment, is_complete_window


def summarise_coverage_by_country(alignment: Alignment) -> DataFrame:
    """Count distinct surveys per pair and country: in total, with a same-year estimate and with a complete window."""
    complete_window_year = F.when(is_complete_window(), F.col("survey_year"))
    return (
        alignment.windows()
        .groupBy("pair_id", "country_iso3")
        .agg(
            F.count("*").alias("n_surveys"),
            F.count_if(F.col("counts")[0] > 0).alias("n_same_year"),
            F.count(complete_window_year).alias("n_windowed"),
            F.min(complete_window_year).alias("first_year"),
            F.max(complete_window_year).alias("last_year"),
        )
    )


def find_unmatched_surveys(alignment: Alignment) -> DataFrame:
    """Return the survey keys without a complete window, each with a `reason`."""
    modelled_series = (
        alignment.estimates.select("who_indicator", "country_iso3")
        .distinct()
        .join(alignment.pairs, "who_indicator")
        .select("pair_id", "country_iso3", F.lit(True).alias("is_modelled"))
    )
    reason = (
        F.when(F.isnull("is_modelled"), "no_series")
        .when(F.col("n_estimates") == 0, "no_overlap")
        .when(F.col("n_estimates") < F.col("window_years"), "partial")
        .otherwise("repeated_estimates")
    )
    return (
        alignment.occasion_windows()
        .filter(~is_complete_window())
        .join(modelled_series, ["pair_id", "country_iso3"], "left")
        .select(*SURVEY_KEY, "n_estimates", "n_years", reason.alias("reason"))
    )
