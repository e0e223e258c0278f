"""Distributed prefix sums (running totals) that avoid moving the whole table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    bucket_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry of `values`, grouped by the `within` columns.

    Rows are ordered by `bucket_col`, which splits them into buckets that each fit in a task, and then by `order_by`.
    The running total of the bucket sums gives each bucket's offset, which is added to the running total within it.
    `df` is read twice, so it must be materialised or deterministic. `bucket_col` and `within` must not contain nulls.
    """
    bucket_keys = [*within, bucket_col]
    preceding_buckets = (
        Window.partitionBy(*within)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals_df = df.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets_df = totals_df.select(
        *bucket_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_buckets)).alias(name)
            for name in values
        )
    )
    return df.join(offsets_df, bucket_keys).withColumns(
        {
            name: F.col(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
            for name, value in values.items()
        }
    )
