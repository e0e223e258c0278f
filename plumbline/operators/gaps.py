"""Measure the gaps between surveys and estimates, before and after their periods are aligned.

A gap summary has the columns `n`, `mean_diff`, `mean_pct` and `dhs_higher`. `mean_pct` is a mean of ratios,
not a ratio of means, and excludes matches whose estimate is zero. Arguments named `corrected` take the result of
`Alignment.corrected`.

Matching surveys to single years is a many-to-many join when both sides have duplicate keys. To avoid the
fan-out, totals are derived from each year's counts, sums, minima and maxima.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import round_one_decimal, percent_gap
from plumbline.operators.align import SURVEY_KEY, Alignment, is_complete_window
from plumbline.operators.large_groups import count_greater_pairs
from plumbline.runtime import materialise_lookup, materialise

TOP_GAP_COUNT = 6
SUMMARY_COLUMNS = ["n", "mean_diff", "mean_pct", "dhs_higher"]
SECTIONS = ["naive", "shift", "window", "era", "largest"]

_MATCH_AGGREGATES = ("minima", "maxima", "nonzero_counts", "inverse_sums")


def sweep_shifts(alignment: Alignment) -> DataFrame:
    """Summarise gaps per pair and `shift_years`, matching surveys to estimates from that many years earlier.

    Shifts range from 0, the naive comparison, to `window_years - 1`.
    """
    return _aggregate_shift_gaps(
        alignment, materialise(alignment.history(*_MATCH_AGGREGATES))
    )


def summarise_shift(alignment: Alignment, shift_years: int) -> DataFrame:
    """Return the `sweep_shifts` rows for one shift, which may be any integer, without computing other shifts."""
    return sweep_shifts(alignment.at_shift(shift_years)).withColumn(
        "shift_years", F.lit(shift_years)
    )


def summarise_corrected_gaps(corrected: DataFrame, pairs: DataFrame) -> DataFrame:
    """Summarise the corrected gaps for every pair, including pairs with no gaps."""
    return (
        corrected.unionByName(pairs.select("pair_id"), allowMissingColumns=True)
        .groupBy("pair_id")
        .agg(
            F.count("dhs_value").alias("n"),
            round_one_decimal(F.avg("diff")).alias("mean_diff"),
            round_one_decimal(F.avg("pct")).alias("mean_pct"),
            F.sum(F.col("is_higher").cast("int")).alias("dhs_higher"),
        )
    )


def summarise_by_era(corrected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean corrected gap per pair and non-empty era; `position` orders a pair's eras chronologically."""
    eras = corrected.groupBy(*by, "pair_id", "era").agg(
        F.min("survey_year").alias("first_year"),
        F.count("*").alias("n"),
        round_one_decimal(F.avg("pct")).alias("mean_pct"),
    )
    position = F.row_number().over(
        Window.partitionBy(*by, "pair_id").orderBy("first_year")
    )
    return eras.select(
        *by, "pair_id", "era", position.alias("position"), "n", "mean_pct"
    )


def largest(corrected: DataFrame, limit: int = TOP_GAP_COUNT) -> DataFrame:
    """Return each pair's top `limit` corrected gaps by absolute percentage, with deterministic tie-breaking.

    Spark also applies the limit before the shuffle, so each task shuffles few rows even for a large pair.
    """
    rank_window = Window.partitionBy("pair_id").orderBy(
        F.abs("pct").desc(), "country_iso3", "survey_year", "dhs_value", "country_name"
    )
    rounded_cols = [
        round_one_decimal(name).alias(name)
        for name in ("dhs_value", "who_window", "pct")
    ]
    return (
        corrected.filter(F.isnotnull("pct"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .select(
            "pair_id",
            "position",
            "country_iso3",
            "country_name",
            "survey_year",
            *rounded_cols
        )
    )


def compare_gaps_by_era(alignment: Alignment) -> DataFrame:
    """Return the naive and corrected mean gaps per pair and era."""
    comparison = (
        _combine_naive_and_corrected(alignment)
        .groupBy("pair_id", "era")
        .agg(*_naive_and_corrected_aggregates())
    )
    return comparison.withColumns(
        {name: round_one_decimal(name) for name in ("naive_pct", "corrected_pct")}
    )


def compute_share_explained(alignment: Alignment) -> DataFrame:
    """Compute the percentage of each pair's naive gap removed by correction. It can be negative or above 100."""
    naive = F.col("naive_pct")
    corrected = F.col("corrected_pct")
    return (
        _combine_naive_and_corrected(alignment)
        .unionByName(alignment.pairs.select("pair_id"), allowMissingColumns=True)
        .groupBy("pair_id")
        .agg(*_naive_and_corrected_aggregates())
        .select(
            "pair_id",
            naive,
            corrected,
            F.try_divide(100 * (naive - corrected), naive).alias("share_pct"),
        )
    )


def find_zero_crossing(alignment: Alignment) -> DataFrame:
    """Interpolate the shift at which each pair's mean gap first changes sign, omitting pairs with no crossing.

    A crossing near half the window means that the naive gap is an artefact of alignment.
    """
    next_shift_window = (
        Window.partitionBy("pair_id").orderBy("shift_before").rangeBetween(1, 1)
    )
    pct_before = F.col("pct_before")
    pct_after = F.col("pct_after")
    return (
        alignment.history(*_MATCH_AGGREGATES)
        .withColumn("shift_before", _explode_shifts(alignment))
        .select("pair_id", "shift_before", *_match_totals(F.col("shift_before")))
        .groupBy("pair_id", "shift_before")
        .agg(_mean_pct().alias("pct_before"))
        .withColumn("pct_after", F.max(pct_before).over(next_shift_window))
        .filter((pct_before != pct_after) & (pct_before * pct_after <= 0))
        .groupBy("pair_id")
        .agg(F.min(F.struct("shift_before", pct_before, pct_after)).alias("first"))
        .select("pair_id", "first.*")
        .withColumn(
            "crossing", F.col("shift_before") + pct_before / (pct_before - pct_after)
        )
    )


def discrepancy_report(alignment: Alignment, limit: int = TOP_GAP_COUNT) -> DataFrame:
    """Build the full comparison as one table, with every pair's rows for each of the `SECTIONS`."""
    history = materialise(alignment.history(*_MATCH_AGGREGATES))
    corrected = alignment.corrected(history)
    shift = F.col("shift_years")
    sweep = _aggregate_shift_gaps(alignment, history).withColumn(
        "section",
        F.explode(
            F.when(shift == 0, F.lit(["naive", "shift"])).otherwise(F.lit(["shift"]))
        ),
    )
    sections = [
        sweep.withColumns(
            {
                "position": shift + 1,
                "label": F.when(F.col("section") == "shift", shift.cast("string")),
            }
        ),
        summarise_corrected_gaps(corrected, alignment.pairs).withColumns(
            {"section": F.lit("window"), "position": F.lit(1)}
        ),
        summarise_by_era(corrected).withColumns(
            {"section": F.lit("era"), "label": F.col("era")}
        ),
        largest(corrected, limit).withColumns(
            {
                "section": F.lit("largest"),
                "label": F.col("country_name"),
                "mean_pct": F.col("pct"),
            }
        ),
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    return report.select(
        "pair_id",
        "section",
        "position",
        "label",
        *SUMMARY_COLUMNS,
        "survey_year",
        "dhs_value",
        "who_window"
    )


def _explode_shifts(alignment: Alignment) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(alignment.window_years - 1)))


def _aggregate_shift_gaps(alignment: Alignment, history: DataFrame) -> DataFrame:
    shift = F.col("shift_years")
    matches = (
        history.withColumn("shift_years", _explode_shifts(alignment))
        .filter(F.col("counts")[shift] > 0)
        .select("*", *_match_totals(shift), _count_higher_from_bounds(shift))
    )
    unresolved = matches.filter(F.isnull("wins"))
    if not unresolved.isEmpty():
        matches = matches.unionByName(
            _count_higher_from_rows(unresolved, alignment.estimates),
            allowMissingColumns=True,
        )
    all_pair_shifts = alignment.pairs.select(
        "pair_id", _explode_shifts(alignment).alias("shift_years")
    )
    return (
        matches.unionByName(all_pair_shifts, allowMissingColumns=True)
        .groupBy("pair_id", "shift_years")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n"),
            round_one_decimal(F.sum("diff_sum") / F.sum("n")).alias("mean_diff"),
            round_one_decimal(_mean_pct()).alias("mean_pct"),
            F.sum("wins").alias("dhs_higher"),
        )
    )


def _match_totals(shift: Column | int) -> list[Column]:
    """Return totals over all matches between a survey's rows, including duplicates, and estimates `shift` years earlier."""
    n_surveys = F.col("n_surveys")
    survey_value = F.col("dhs_value")
    count, total, min_estimate, max_estimate, nonzero_count, inverse_sum = (
        F.col(name)[shift] for name in ("counts", "sums", *_MATCH_AGGREGATES)
    )
    general_pct_sum = 100 * (survey_value * inverse_sum - nonzero_count)
    # The direct formula is exactly zero when the survey equals the only estimate; the general one can have rounding error.
    pct_sum = F.when(
        min_estimate == max_estimate,
        nonzero_count * percent_gap(survey_value, min_estimate),
    ).otherwise(general_pct_sum)
    return [
        (n_surveys * count).alias("n"),
        (n_surveys * (count * survey_value - total)).alias("diff_sum"),
        (n_surveys * nonzero_count).alias("pct_n"),
        (n_surveys * pct_sum).alias("pct_sum"),
    ]


def _mean_pct() -> Column:
    return F.try_divide(F.sum("pct_sum"), F.sum("pct_n"))


def _count_higher_from_bounds(shift: Column) -> Column:
    """Count matches where the survey exceeds the estimate; null if the year's min and max are inconclusive."""
    survey_value = F.col("dhs_value")
    count, min_estimate, max_estimate = (
        F.col(name)[shift] for name in ("counts", "minima", "maxima")
    )
    n_lower_estimates = (
        F.when(survey_value <= min_estimate, 0)
        .when(survey_value > max_estimate, count)
        .when(count == 2, 1)
    )
    return (F.col("n_surveys") * n_lower_estimates).alias("wins")


def _count_higher_from_rows(unresolved: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute `wins` from individual estimate rows, for surveys within the range of three or more estimates."""
    keys = [*SURVEY_KEY, "shift_years"]
    estimate_years = unresolved.select(
        *keys,
        "who_indicator",
        (F.col("survey_year") - F.col("shift_years")).alias("year")
    )
    matched_estimates = estimates.join(
        materialise_lookup(estimate_years.distinct()),
        ["who_indicator", "country_iso3", "year"],
    )
    value_counts = unresolved.selectExpr(
        *keys, "dhs_value AS value", "n_surveys AS n_left", "0 AS n_right"
    ).unionByName(
        matched_estimates.selectExpr(
            *keys, "who_value AS value", "0 AS n_left", "1 AS n_right"
        )
    )
    return count_greater_pairs(value_counts, keys)


def _combine_naive_and_corrected(alignment: Alignment) -> DataFrame:
    """Return the same-year match totals and complete-window mean for each distinct survey that has either."""
    return (
        alignment.windows(alignment.history(*_MATCH_AGGREGATES))
        .filter(is_complete_window() | (F.col("counts")[0] > 0))
        .withColumn("who_window", F.when(is_complete_window(), F.col("who_window")))
        .select(
            "pair_id",
            alignment.eras.label("survey_year"),
            *_match_totals(0),
            "dhs_value",
            "who_window"
        )
    )


def _naive_and_corrected_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("n")).alias("naive_n"),
        _mean_pct().alias("naive_pct"),
        F.count("who_window").alias("corrected_n"),
        F.avg(percent_gap(F.col("dhs_value"), F.col("who_window"))).alias(
            "corrected_pct"
        ),
    ]
