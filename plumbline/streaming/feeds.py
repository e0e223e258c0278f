"""Read input tables as streams using their declared schemas."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline import schemas
from plumbline.operators.harmonise import harmonise
from plumbline.runtime import (
    run_concurrently,
    new_scratch_path,
    estimate_partition_count,
)
from plumbline.sources.inputs import Inputs

REPLAY_BATCHES = 3
_FILES_PER_REPLAYED_BATCH = 6


def watch(inputs: Inputs, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream existing and newly arriving Parquet files from an input table's folder."""
    reader = inputs.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        inputs.path(name)
    )


def replay(inputs: Inputs, name: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay all rows of an archived table, unchanged, as a stream of several micro-batches.

    A file stream advances by whole files. A table with enough files is read in place; otherwise it is first
    rewritten into more files in the scratch space.
    """
    df = inputs.read(name)
    n_files = len(df.inputFiles())
    if n_files < batches:
        inputs = Inputs(inputs.spark, new_scratch_path(inputs.spark, "replay"))
        rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_REPLAYED_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(inputs.path(name))
        n_files = len(inputs.read(name).inputFiles())
    return watch(inputs, name, math.ceil(n_files / batches))


def paced_replay(inputs: Inputs, name: str) -> DataFrame:
    """Replay a table with about one partition per core in each batch, so batch size stays bounded as the table grows.

    Intended for jobs with keyed state, which sort each batch using a partition count fixed at query start.
    """
    n_partitions = estimate_partition_count(inputs.spark, inputs.read(name).count())
    return replay(
        inputs,
        name,
        max(
            REPLAY_BATCHES,
            math.ceil(n_partitions / inputs.spark.sparkContext.defaultParallelism),
        ),
    )


def build_fact_stream(
    inputs: Inputs, read_stream: Callable[[Inputs, str], DataFrame] = watch
) -> DataFrame:
    """Stream both staged tables with `read_stream` and harmonise them into facts with their `run_date`."""
    staged_streams = run_concurrently(
        inputs.spark,
        lambda: read_stream(inputs, "who_rows"),
        lambda: read_stream(inputs, "dhs_rows"),
    )
    return harmonise(*staged_streams, inputs.countries, inputs.indicators)
