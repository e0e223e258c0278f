"""Numeric column expressions for indicator values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and +/-infinity, and null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def percent_gap(value: Column, baseline: Column) -> Column:
    """Return the signed percentage difference of `value` relative to `baseline`, or null if the baseline is zero."""
    return F.try_divide(100.0 * (value - baseline), baseline)


def round_one_decimal(value: Column | str) -> Column:
    """Round to the reporting precision of one decimal place, with ties rounded away from zero."""
    return F.round(value, 1)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [low, high]. Null bounds are ignored."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def array_sum(values: Column) -> Column:
    """Sum the non-null doubles of an array, in array order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    index = (F.array_size(values) - 1) * quantile
    lower = F.get(values, F.floor(index).cast("int"))
    upper = F.get(values, F.ceil(index).cast("int"))
    return lower + (upper - lower) * (index - F.floor(index))


def table_checksum(*columns: str) -> Column:
    """Return an order-independent aggregate checksum that changes when a row is inserted, deleted or updated."""
    # Spark's hash skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
    return F.concat_ws(":", F.count("*"), F.sum(row_hash))
