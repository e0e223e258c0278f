"""Base classes for streaming jobs.

No job uses a watermark: publishers revise old figures and files arrive days late, so late rows must not be dropped.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.sinks import LayeredTable

# State is never evicted, so use RocksDB to let it grow beyond the heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its result and checkpoint in the warehouse."""

    name: ClassVar[str]
    warehouse: Warehouse

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        The query polls for new input every `trigger_interval`, such as "5 minutes". Without an interval, it
        processes all available input and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).trigger(**trigger)
        # A query copies the session config when it starts, so the defaults can be unset right afterwards.
        conf = self.warehouse.spark.conf
        cores = self.warehouse.spark.sparkContext.defaultParallelism
        defaults = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}
        missing_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in missing_keys:
                conf.set(key, defaults[key])
            return writer.start(
                checkpointLocation=self.warehouse.path(f"checkpoints/{self.name}")
            )
        finally:
            for key in missing_keys:
                conf.unset(key)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


@dataclass(frozen=True)
class MergeStreamJob(StreamJob):
    """A job that merges each micro-batch into warehouse tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Implementations must be idempotent."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the data `merge` needs. Only filters and projections applied here are pushed down to the scan."""
        return stream

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )


@dataclass(frozen=True)
class LayeredStreamJob(MergeStreamJob):
    """A job backed by a single `LayeredTable`, so each micro-batch writes only its own rows."""

    def resolve(self, df: DataFrame) -> DataFrame:
        """Reduce the rows of one or more batches to the current records."""
        return df

    def layers(self) -> LayeredTable:
        return LayeredTable(self.warehouse.table(self.name), self.resolve)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.layers().add(self.resolve(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.layers().read()
