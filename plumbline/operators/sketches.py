"""Approximate aggregations with bounded state, regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Percentiles have a relative rank error of at most 0.1%; distinct counts have a standard error of 0.8%.
PERCENTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and `percentile`, with the exact non-null count `n` and the approximate value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.percentile_approx(value_column, probabilities, PERCENTILE_ACCURACY),
    )
    return (
        df.groupBy(*keys)
        .agg(F.count(value_column).alias("n"), quantiles.alias("quantiles"))
        .select(*keys, "n", F.explode("quantiles").alias("percentile", value_column))
        .select(*keys, "percentile", "n", value_column)
    )


def approx_distinct(hash_column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values in a hash column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(hash_column, DISTINCT_SKETCH_BITS))
