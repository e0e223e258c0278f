"""Helpers for reading corpus tables, splitting training and held-out rows, and materialising intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.runtime import new_scratch_path

# Spark's defaults suit narrow rows. When rows contain whole documents, a task holds several copies of a 64 MB batch.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_text_settings(spark: SparkSession) -> None:
    """Apply any `TEXT_SETTINGS` that are not already set on the session. They do not affect query results."""
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`. As the entry point for queries, this also calls `apply_text_settings`."""
    apply_text_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet in the shared scratch space and read it back.

    This truncates the lineage, survives executor loss, and enables column pruning in later steps.
    """
    scratch_path = new_scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    ).parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with arbitrarily skewed keys to a lookup table with one row per key.

    Spark splits a hot key across tasks only if both sides come directly from a shuffle, which is not the case after
    an aggregation on the same keys. Wrapping the join keys in a struct forces a separate shuffle on each side.
    """
    wrapped_df = lookup_df.withColumn("hot_key", F.struct(*join_keys)).drop(*join_keys)
    return skewed_df.join(
        wrapped_df, F.struct(*join_keys) == F.col("hot_key"), how
    ).drop("hot_key")


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% split that is held out from all training. False for a null id."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
