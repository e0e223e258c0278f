"""Session setup, join and partitioning helpers, and shared checkpoint storage for recovery from executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 * 2**20
# A task needs at most a few hundred megabytes to group or sort this many fact rows.
ROWS_PER_TASK = 500_000
# Broadcasting the bucket IDs takes about 10 MB when every bucket is in use.
KEY_BUCKETS = 2**18

# These settings improve performance and stability; they do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Response bodies and snapshot envelopes can reach 1 MB each, and a column batch must stay below 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Enough to keep one sketch per country code in memory; with more groups Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Without this, JSON documents with duplicate keys are parsed a second time in Python.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# When processing whole documents, a Python worker holds several copies of each Arrow batch (64 MB by default).
DOCUMENT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. Master and sizing come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("plumbline")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any `settings` not already set. They are not reverted because DataFrames are evaluated lazily."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast `df` if its estimated size is within `limit_bytes`; otherwise the join shuffles as usual.

    Spark cannot predict the output size of an aggregation, and would shuffle the larger side of the join before
    that size is known. Estimating the size evaluates `df` one extra time.
    """
    return F.broadcast(df) if _estimate_size_in_bytes(df) <= limit_bytes else df


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup that is too expensive to compute twice, then apply `broadcast_if_small`."""
    return broadcast_if_small(materialise(df))


def prefilter_by_join_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df`, without shuffling it, before a join with `other_df`. The types of `keys` must match.

    Only the keys' hash bucket IDs are broadcast, so at most `KEY_BUCKETS` values. All matching rows are kept.
    Hash collisions cause false positives, which increase with the size of `other_df`; the join must drop those.
    """
    bucket = F.pmod(F.xxhash64(*keys), KEY_BUCKETS).alias("key_bucket")
    buckets_df = F.broadcast(other_df.select(bucket).distinct())
    return (
        df.select("*", bucket)
        .join(buckets_df, "key_bucket", "left_semi")
        .drop("key_bucket")
    )


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages with small inputs, which Spark would coalesce into one task."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and limits each task to about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def fits_one_task(n_rows: int) -> bool:
    """Return whether a group of `n_rows` rows is small enough for a single task."""
    return n_rows <= ROWS_PER_TASK


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition about `n_rows` rows into fixed-size partitions before a grouping whose keys include `keys`.

    Intended for aggregations with nearly as many groups as rows. By default, Spark would hold all groups of an input
    split in memory, then size the downstream tasks by compressed bytes, greatly underestimating their memory use.
    """
    return df.repartition(estimate_partition_count(df.sparkSession, n_rows), *keys)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join about `n_rows` rows to a smaller `lookup_df` without sorting. The lookup is evaluated twice.

    If the lookup is too large to broadcast, use a shuffle hash join with fixed-size partitions. By default, Spark
    would use a sort-merge join with a fixed number of partitions, each of which grows with the input.
    """
    if _estimate_size_in_bytes(lookup_df) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return repartition_by_keys(df, keys, n_rows).join(
        repartition_by_keys(lookup_df, keys, n_rows).hint("shuffle_hash"),
        list(keys),
        how,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to avoid idle cores, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _estimate_size_in_bytes(df: DataFrame) -> int:
    row_bytes = F.octet_length(F.concat_ws("", *df.columns)) + 8 * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plumbline-"))
    return sc.getCheckpointDir()
