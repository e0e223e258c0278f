"""Split rows into contiguous shards of similar size using global prefix sums. Uses only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.prefix_sums import with_prefix_sums
from plumbline.llm.tables import stored
from plumbline.runtime import get_cpu_bound_partition_count

ROW_OVERHEAD_BYTES = 16
_SHARD_COLUMNS = ("size", "byte_offset", "shard", "slot")


def stored_size(text: Column | str) -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Order rows by `order_by` and assign them to `num_shards` equal ranges of cumulative size.

    Adds `size`, `byte_offset` (the total size of all preceding rows), `shard` and `slot` (a consecutive 0-based index
    within the shard), replacing input columns with those names. Each row goes to the shard containing its midpoint,
    so a shard differs from the target size by at most the largest row, and only a row larger than the target can
    leave a shard empty.

    Null keys sort first, and a null or non-positive size counts as 1. Ties are broken by a hash of the whole
    row, so the result does not depend on the input partitioning. Duplicate rows each get a slot, and rows sharing
    a key or text are distributed across tasks and shards without skew. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("key"),
        size.cast("long").alias("size"),
    )
    sized_df = keyed_df.withColumns(
        {
            "size": F.greatest("size", F.lit(1)),
            "tie": F.xxhash64(F.col("row").cast("string")),
        }
    )
    # The serial number only breaks ties between identical rows. Materialise it first so a task retry cannot change it.
    numbered_df = stored(
        sized_df.withColumn("serial", F.monotonically_increasing_id()), "shard-rows"
    )
    sort_keys = ["key", "tie", "serial"]
    repartitioned_df = numbered_df.repartitionByRange(
        get_cpu_bound_partition_count(df.sparkSession), *sort_keys
    )
    staged_df = stored(
        repartitioned_df.withColumn("part", F.spark_partition_id()), "shard-parts"
    )

    total_size = staged_df.agg(F.sum("size")).first()[0] or 1
    twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(20, 0)")
    sharded_df = with_prefix_sums(
        staged_df,
        {"byte_offset": F.col("size"), "position": F.lit(1)},
        "part",
        sort_keys,
    ).withColumn(
        "shard",
        F.call_function("div", twice_midpoint * num_shards, F.lit(2 * total_size)).cast(
            "int"
        ),
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    indexed_df = sharded_df.join(F.broadcast(shard_starts_df), "shard").withColumn(
        "slot", F.col("position") - F.col("first_position")
    )
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in _SHARD_COLUMNS
    )
    return indexed_df.select(*passthrough_cols, *_SHARD_COLUMNS)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
