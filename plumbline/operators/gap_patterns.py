"""Summarise the distribution of corrected gaps by country, era and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.large_groups import MAX_ROWS_PER_TASK, exact_median
from plumbline.operators.sketches import approx_percentiles
from plumbline.runtime import materialise

OUTLIER_PCT = 15.0


def find_shared_outlier_years(
    corrected: DataFrame, threshold: float = OUTLIER_PCT
) -> DataFrame:
    """List the countries whose absolute gap is at least `threshold` percent, per pair, year and direction.

    Several countries deviating in the same direction in one year suggest a common cause, not sampling noise.
    """
    pct = F.col("pct")
    outliers = {
        "higher": F.when(pct >= threshold, pct),
        "lower": F.when(pct <= -threshold, pct),
    }
    country_totals = corrected.groupBy("pair_id", "survey_year", "country_iso3").agg(
        *(F.sum(gap).alias(f"{direction}_sum") for direction, gap in outliers.items()),
        *(F.count(gap).alias(f"{direction}_n") for direction, gap in outliers.items()),
    )
    direction_aggregates = [
        F.struct(
            F.lit(direction).alias("direction"),
            F.collect_list(
                F.when(F.col(f"{direction}_n") > 0, F.col("country_iso3"))
            ).alias("codes"),
            F.try_divide(F.sum(f"{direction}_sum"), F.sum(f"{direction}_n")).alias(
                "mean_pct"
            ),
        )
        for direction in outliers
    ]
    n_countries = F.array_size("codes").cast("bigint")
    return (
        country_totals.groupBy("pair_id", "survey_year")
        .agg(
            F.count("*").alias("n_surveyed"),
            F.array(*direction_aggregates).alias("directions"),
        )
        .select("*", F.inline("directions"))
        .filter(n_countries > 0)
        .select(
            "pair_id",
            "survey_year",
            "direction",
            n_countries.alias("n_countries"),
            F.array_join(F.sort_array("codes"), ",").alias("country_list"),
            "n_surveyed",
            "mean_pct",
            (n_countries > 1).alias("is_shared"),
        )
    )


def summarise_by_country_and_era(
    corrected: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the mean and exact median gap across all pairs by country and era, by each alone, and overall."""
    gaps = materialise(
        corrected.filter(F.isnotnull("pct")).select(
            "pair_id", "country_iso3", "era", "pct"
        )
    )
    country = F.col("country_iso3")
    era = F.col("era")
    null_key = F.lit(None).cast("string")
    grouping_sets = {
        "country_era": (country, era),
        "country": (country, null_key),
        "era": (null_key, era),
        "all": (null_key, null_key),
    }
    group_keys = [
        F.struct(
            F.lit(level).alias("level"),
            country_key.alias("country_iso3"),
            era_key.alias("era"),
        )
        for level, (country_key, era_key) in grouping_sets.items()
    ]
    exploded = gaps.select(
        F.explode(F.array(*group_keys)).alias("group"), "pair_id", "pct"
    )
    means = exploded.groupBy("group").agg(
        F.count("*").alias("n"),
        F.count_distinct("pair_id").alias("n_pairs"),
        F.avg("pct").alias("mean_pct"),
    )
    medians = exact_median(exploded, "group", F.col("pct"), task_rows)
    return means.join(medians, "group").select(
        "group.*", "n", "n_pairs", "mean_pct", F.col("median").alias("median_pct")
    )


def compute_gap_quantiles(
    corrected: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate gap percentiles per era across all pairs."""
    gaps = corrected.select("era", F.col("pct").alias("gap_pct")).filter(
        F.isnotnull("gap_pct")
    )
    return approx_percentiles(gaps, ["era"], "gap_pct", percentiles)
