"""Sensitivity of the corrected gap to its underlying assumptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import percent_gap
from plumbline.functions.periods import MIN_VALID_YEAR
from plumbline.operators.align import Alignment, align
from plumbline.operators.harmonise import build_dhs_facts, build_who_facts

# Maps each DHS recall period label to its length in years.
RECALL_YEARS = {
    "Two years preceding the survey": 2,
    "Three years preceding the survey": 3,
    "Five years preceding the survey": 5,
    "Ten years preceding the survey": 10,
}


def window_length_sweep(
    facts_df: DataFrame, pairs: DataFrame, max_window_years: int = 10
) -> DataFrame:
    """Compute each pair's corrected gap for every window length up to `max_window_years`, using a single join."""
    alignment = align(facts_df, pairs, max_window_years)
    lengths = F.explode(F.sequence(F.lit(1), F.lit(max_window_years)))
    pair_windows_df = pairs.select("pair_id", lengths.alias("window_years"))
    return (
        alignment.corrected(
            alignment.history().withColumn("length", lengths), F.col("length")
        )
        .unionByName(pair_windows_df, allowMissingColumns=True)
        .groupBy("pair_id", "window_years")
        .agg(
            F.count("dhs_value").alias("n"),
            F.avg("pct").alias("mean_pct"),
            F.avg(F.abs("pct")).alias("mean_abs_pct"),
        )
    )


def compare_recall_periods(
    who_df: DataFrame, dhs_df: DataFrame, countries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute the naive and corrected gaps per run, pair and reported recall period.

    Takes staged rows because the fact table keeps only one period. Each period uses a window of the same
    length, which must have exactly one estimate in every year.
    """
    recall_df = dhs_df.filter(F.col("recall_period").isin(*RECALL_YEARS))
    facts_df = build_who_facts(who_df, countries).unionByName(
        build_dhs_facts(recall_df, countries)
    )
    alignment = align(facts_df, pairs, max(RECALL_YEARS.values()), by=["run_date"])
    history_df = alignment.history(
        of=alignment.grouped_surveys("recall_period", "dhs_value")
    )
    years_by_label = F.map_from_arrays(
        F.lit(list(RECALL_YEARS)), F.lit(list(RECALL_YEARS.values()))
    )
    return (
        alignment.corrected(history_df, length=years_by_label[F.col("recall_period")])
        .filter(F.col("n_years") == F.col("window_years"))
        .groupBy("run_date", "pair_id", F.col("window_years").alias("recall_years"))
        .agg(
            F.count("*").alias("n"),
            F.avg(percent_gap(F.col("dhs_value"), F.col("sums")[0])).alias("naive_pct"),
            F.avg("pct").alias("corrected_pct"),
        )
    )


def summarise_gaps_by_survey_spacing(alignment: Alignment) -> DataFrame:
    """Aggregate corrected gaps across all pairs by era and years since the country's previous survey.

    The model has less data when surveys are far apart, so larger gaps after long intervals suggest smoothing.
    """
    series_key = ["dhs_indicator", "country_iso3"]
    previous_year = F.lag("survey_year").over(
        Window.partitionBy(*series_key).orderBy("survey_year")
    )
    spacing_df = (
        alignment.surveys.filter(F.col("survey_year") >= MIN_VALID_YEAR)
        .select(*series_key, "survey_year")
        .distinct()
        .withColumn("spacing_years", F.col("survey_year") - previous_year)
    )
    return (
        alignment.corrected()
        .join(spacing_df, [*series_key, "survey_year"])
        .filter(F.isnotnull("pct") & F.isnotnull("spacing_years"))
        .groupBy("era", "spacing_years")
        .agg(
            F.count("*").alias("n"),
            F.avg("pct").alias("mean_pct"),
            F.avg(F.abs("pct")).alias("mean_abs_pct"),
        )
    )
