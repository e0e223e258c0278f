"""Exact order statistics and ranking for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import clamp
from plumbline.runtime import materialise

# Maximum number of rows from one group that a task should hold in memory.
MAX_ROWS_PER_TASK = 250_000

_PIVOT_QUANTILES = [step / 32 for step in range(1, 32)]


def split_by_group_size(
    df: DataFrame, key: str, task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most `task_rows` and larger groups. The second result is None if none are larger."""
    large_keys = df.groupBy(key).count().filter(F.col("count") > task_rows)
    if large_keys.isEmpty():
        return df, None
    large_keys = materialise(large_keys)
    return df.join(large_keys, key, "left_anti"), materialise(
        df.join(large_keys, key, "left_semi")
    )


def exact_median(
    df: DataFrame, key: str, value: Column, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the exact `median` per key, averaging the middle two values for even counts. Scans `df` several times.

    Spark's built-in median collects a group's distinct values in one task. Oversized groups are reduced
    first by clamping their values to a range around the median, which leaves the median unchanged.
    """
    weighted_values = df.select(
        key, value.alias("value"), F.lit(1).cast("bigint").alias("weight")
    )
    while True:
        small_groups, large_groups = split_by_group_size(
            weighted_values, key, max(task_rows, len(_PIVOT_QUANTILES))
        )
        if large_groups is None:
            return weighted_values.groupBy(key).agg(
                F.percentile("value", 0.5, F.col("weight")).alias("median")
            )
        weighted_values = materialise(
            small_groups.unionByName(_clamp_to_median_range(large_groups, key))
        )


def _clamp_to_median_range(weighted_values: DataFrame, key: str) -> DataFrame:
    """Bucket each group by approximate quantiles, locate the median's buckets by exact counts, and clamp to their range."""
    pivots = weighted_values.groupBy(key).agg(
        F.percentile_approx("value", _PIVOT_QUANTILES, 1000).alias("pivots")
    )
    bucket_index = F.array_size(
        F.filter("pivots", lambda pivot: pivot < F.col("value"))
    )
    group_window = Window.partitionBy(key)
    cumulative_weight = F.col("through")
    half_weight = F.col("total") / 2
    median_bounds = (
        weighted_values.join(pivots, key)
        .groupBy(key, bucket_index.alias("slice"))
        .agg(
            F.sum("weight").alias("weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("through", F.sum("weight").over(group_window.orderBy("slice")))
        .withColumn("total", F.sum("weight").over(group_window))
        .filter(
            (cumulative_weight >= half_weight)
            & (cumulative_weight - F.col("weight") <= half_weight)
        )
        .groupBy(key)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    clamped = clamp(F.col("value"), F.col("low"), F.col("high")).alias("value")
    return (
        weighted_values.join(median_bounds, key)
        .groupBy(key, clamped)
        .agg(F.sum("weight").alias("weight"))
    )


def count_greater_pairs(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `wins` per group: the number of (left, right) pairs in which the left value is greater.

    `value_counts` holds a `value` and its frequency on each side, `n_left` and `n_right`. To avoid a cross
    join, values are range-partitioned and pairs are counted within each partition, then across partitions.
    """
    count_aggregates = [
        F.sum("n_left").alias("n_left"),
        F.sum("n_right").alias("n_right"),
    ]

    def accumulate_counts(
        df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        n_right_below = F.sum("n_right").over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        ) - F.col("n_right")
        pair_counts = df.withColumn(
            "wins", F.col("wins") + F.col("n_left") * n_right_below
        )
        return pair_counts.groupBy(*group_cols).agg(
            *count_aggregates, F.sum("wins").alias("wins")
        )

    distinct_values = value_counts.groupBy(*keys, "value").agg(
        *count_aggregates, F.lit(0).alias("wins")
    )
    partitioned = distinct_values.repartitionByRange(*keys, "value").withColumn(
        "range", F.spark_partition_id()
    )
    return accumulate_counts(
        accumulate_counts(partitioned, [*keys, "range"], "value"), keys, "range"
    ).select(*keys, "wins")


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number, `position`, without sorting the whole table in a single task."""
    partitioned = materialise(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
    return add_global_position(partitioned, "range", order_cols).drop("range")


def add_global_position(
    df: DataFrame, partition_col: str, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a global `position` to rows that are already split into ordered partitions or files."""
    rows_before = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets = (
        df.groupBy(partition_col)
        .count()
        .select(partition_col, rows_before.alias("offset"))
    )
    numbered = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(partition_col).orderBy(*order_cols)),
    )
    with_offsets = numbered.join(offsets, partition_col, "left")
    return with_offsets.withColumn(
        "position", F.col("position") + F.col("offset")
    ).drop("offset")
