"""Outlier-robust statistics for survey gaps.

Both statistics are iterative. Pairs whose gaps fit in a single task are computed locally, with one shuffle
for all of them. Larger pairs get the same result using one Spark aggregation per iteration.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import clamp
from plumbline.operators.large_groups import (
    MAX_ROWS_PER_TASK,
    exact_median,
    split_by_group_size,
)
from plumbline.runtime import materialise

# The factor that scales the median absolute deviation (MAD) to a normal standard deviation, and the
# threshold at which the Huber location has 95% efficiency relative to the mean on normal data.
MAD_SCALE_FACTOR = 1.4826
HUBER_THRESHOLD = 1.345

CLIP_DEVIATIONS = 3.0

_HUBER_TOLERANCE = 1e-11


def compute_robust_mean(
    corrected_df: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the median gap, `spread` (scaled MAD) and Huber location for each pair."""
    gaps_df = materialise(
        corrected_df.where(F.isnotnull("pct")).select("pair_id", "pct")
    )
    small_df, large_df = split_by_group_size(gaps_df, "pair_id", task_rows)

    @F.pandas_udf("n bigint, median_pct double, spread double, robust_pct double")
    def location_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_estimate_location, groups),
            columns=["n", "median_pct", "spread", "robust_pct"],
        )

    stats_df = (
        _collect_sorted_gaps(small_df)
        .select("pair_id", location_udf("gaps").alias("fit"))
        .select("pair_id", "fit.*")
    )
    return (
        stats_df
        if large_df is None
        else stats_df.unionByName(_estimate_location_distributed(large_df, task_rows))
    )


def clip_outliers(
    corrected_df: DataFrame,
    n_sigma: float = CLIP_DEVIATIONS,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return the gaps removed by iterative sigma clipping, with the iteration number in `removed_in`.

    Each iteration drops values more than `n_sigma` sample standard deviations from the mean of the
    remaining gaps, so large outliers cannot mask smaller ones. Clipping stops when nothing is removed.
    """
    columns = [
        "pair_id",
        "country_iso3",
        "country_name",
        "survey_year",
        "dhs_value",
        "pct",
    ]
    gaps_df = materialise(corrected_df.where(F.isnotnull("pct")).select(*columns))
    small_df, large_df = split_by_group_size(
        gaps_df.select("pair_id", "pct"), "pair_id", task_rows
    )

    @F.pandas_udf("array<struct<low: double, high: double>>")
    def clip_bounds_udf(groups: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_clip_bounds(values, n_sigma) for values in groups], dtype=object
        )

    bounds_df = _collect_sorted_gaps(small_df).select(
        "pair_id", clip_bounds_udf("gaps").alias("fences")
    )
    if large_df is not None:
        bounds_df = bounds_df.unionByName(
            _compute_clip_bounds_distributed(large_df, n_sigma)
        )
    is_outlier = F.transform(
        "fences", lambda bounds: ~F.col("pct").between(bounds["low"], bounds["high"])
    )
    return (
        gaps_df.join(bounds_df, "pair_id")
        .select(
            *columns, F.array_position(is_outlier, True).cast("int").alias("removed_in")
        )
        .where(F.col("removed_in") > 0)
    )


def _collect_sorted_gaps(gaps_df: DataFrame) -> DataFrame:
    return gaps_df.groupBy("pair_id").agg(
        F.sort_array(F.collect_list("pct")).alias("gaps")
    )


def _estimate_location(values: np.ndarray) -> tuple[int, float, float, float]:
    """Return the count, median, scaled MAD and Huber location of a sorted array."""
    median = np.median(values)
    spread = MAD_SCALE_FACTOR * np.median(np.abs(values - median))
    if spread == 0:
        return len(values), median, spread, median
    # The root is within one threshold of the median, so clipping scores at twice the threshold does not move it.
    # The sum of Huber's psi function is linear between the knots where a score starts or stops being clipped.
    scores = np.clip(
        (values - median) / spread, -2 * HUBER_THRESHOLD, 2 * HUBER_THRESHOLD
    )
    knots = np.unique(
        np.concatenate([scores - HUBER_THRESHOLD, scores + HUBER_THRESHOLD])
    )
    start, stop = np.searchsorted(
        scores, [knots - HUBER_THRESHOLD, knots + HUBER_THRESHOLD]
    )
    cumsum = np.concatenate([[0.0], np.cumsum(scores)])
    psi_sums = (
        cumsum[stop]
        - cumsum[start]
        - (stop - start) * knots
        + HUBER_THRESHOLD * (len(scores) - stop - start)
    )
    return (
        len(values),
        median,
        spread,
        median + spread * np.interp(0.0, -psi_sums, knots),
    )


def _estimate_location_distributed(gaps_df: DataFrame, task_rows: int) -> DataFrame:
    """Compute the distributed equivalent of `_estimate_location`.

    Uses Newton's method on standardised gaps, falling back to bisection when a step would leave the bracket.
    """
    medians_df = exact_median(
        gaps_df, "pair_id", F.col("pct"), task_rows
    ).withColumnRenamed("median", "median_pct")
    medians_df = materialise(medians_df)
    deviation = F.col("pct") - F.col("median_pct")
    mad_df = exact_median(
        gaps_df.join(medians_df, "pair_id"), "pair_id", F.abs(deviation), task_rows
    )
    active_df = medians_df.join(mad_df, "pair_id").select(
        "pair_id",
        "median_pct",
        (MAD_SCALE_FACTOR * F.col("median")).alias("spread"),
        F.lit(0.0).alias("guess"),
        F.lit(-HUBER_THRESHOLD).alias("low"),
        F.lit(HUBER_THRESHOLD).alias("high"),
    )
    state_columns = active_df.columns
    estimate, low, high, mean_psi = map(F.col, ("guess", "low", "high", "pull"))
    residual = F.zeroifnull(F.try_divide(deviation, "spread")) - estimate
    newton_estimate = estimate + F.try_divide(mean_psi, "unclipped_share")
    has_converged = (F.abs(mean_psi) <= _HUBER_TOLERANCE) | (
        high - low <= _HUBER_TOLERANCE
    )
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        iteration_df = materialise(
            gaps_df.join(active_df, "pair_id")
            .groupBy(*state_columns)
            .agg(
                F.count("*").alias("n"),
                F.avg(clamp(residual, -HUBER_THRESHOLD, HUBER_THRESHOLD)).alias("pull"),
                F.avg((F.abs(residual) <= HUBER_THRESHOLD).cast("int")).alias(
                    "unclipped_share"
                ),
            )
        )
        converged_dfs.append(iteration_df.where(has_converged))
        active_df = (
            iteration_df.where(~has_converged)
            .withColumns(
                {
                    "low": _if_else(mean_psi > 0, estimate, low),
                    "high": _if_else(mean_psi > 0, high, estimate),
                }
            )
            .withColumn(
                "guess",
                _if_else(
                    (newton_estimate > low) & (newton_estimate < high),
                    newton_estimate,
                    (low + high) / 2,
                ),
            )
            .select(*state_columns)
        )
    location = (F.col("median_pct") + F.col("spread") * estimate).alias("robust_pct")
    return reduce(DataFrame.unionByName, converged_dfs).select(
        "pair_id", "n", "median_pct", "spread", location
    )


def _if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    return F.when(condition, then).otherwise(otherwise)


def _compute_clip_bounds(values: np.ndarray, n_sigma: float) -> list[dict[str, float]]:
    """Return the bounds of each clipping iteration that removes at least one value. `values` must be sorted."""
    bounds = []
    while len(values) > 1 and values[0] < values[-1]:
        mean = values.mean()
        margin = n_sigma * values.std(ddof=1)
        is_outlier = (values < mean - margin) | (values > mean + margin)
        if not is_outlier.any():
            break
        bounds.append({"low": mean - margin, "high": mean + margin})
        values = values[~is_outlier]
    return bounds


def _compute_clip_bounds_distributed(gaps_df: DataFrame, n_sigma: float) -> DataFrame:
    """Compute the distributed equivalent of `_compute_clip_bounds`.

    Each iteration runs one aggregation over the gaps within all previous bounds.
    """
    pct = F.col("pct")
    low = F.col("low")
    high = F.col("high")
    empty_bounds = F.array().cast("array<struct<low: double, high: double>>")
    active_df = gaps_df.select("pair_id").distinct().withColumn("fences", empty_bounds)
    tightest_bounds = {
        "floor": F.array_max("fences.low"),
        "ceiling": F.array_min("fences.high"),
    }
    inlier_pct = F.when(
        F.isnull("floor") | pct.between(F.col("floor"), F.col("ceiling")), pct
    )
    margin = n_sigma * F.stddev_samp(inlier_pct)
    min_pct = F.col("least")
    max_pct = F.col("greatest")
    has_outliers = (
        (min_pct < max_pct) & (low <= high) & ((min_pct < low) | (max_pct > high))
    ).eqNullSafe(True)
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        iteration_df = materialise(
            gaps_df.join(active_df.withColumns(tightest_bounds), "pair_id")
            .groupBy("pair_id", "fences")
            .agg(
                (F.avg(inlier_pct) - margin).alias("low"),
                (F.avg(inlier_pct) + margin).alias("high"),
                F.min(inlier_pct).alias("least"),
                F.max(inlier_pct).alias("greatest"),
            )
        )
        converged_dfs.append(
            iteration_df.where(~has_outliers).select("pair_id", "fences")
        )
        active_df = iteration_df.where(has_outliers).select(
            "pair_id", F.array_append("fences", F.struct(low, high)).alias("fences")
        )
    return reduce(DataFrame.unionByName, converged_dfs)
