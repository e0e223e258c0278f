"""Streaming jobs over the raw layer: incoming snapshot files and the response log of a run in progress."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plumbline import schemas
from plumbline.operators import staging
from plumbline.sources import responses, snapshots
from plumbline.streaming.job import LayeredStreamJob, StreamJob


@dataclass(frozen=True)
class SnapshotFlattener(StreamJob):
    """Flatten snapshot files as they arrive, appending each raw row exactly once, partitioned by run date.

    A malformed file is written as a single row in a separate partition. This quarantines it in the same commit
    as the valid rows and avoids parsing any file twice.
    """

    name = "flat_rows"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        raw_df = snapshots.extract_rows_with_defects(
            snapshots.filter_json_files(stream)
        )
        raw_df = raw_df.withColumn("verdict", F.ifnull("defect", F.lit("ok")))
        flat_df = staging.flatten(
            raw_df, by=["verdict", "file_path", "row_pos", "run_date"]
        )
        sink = flat_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(self.name)
        )
        return sink.partitionBy("verdict", "run_date")

    def result(self) -> DataFrame:
        valid_df = self._stored().filter(F.col("verdict") == "ok")
        return valid_df.select(
            "file_path", "row_pos", "run_date", *staging.FLAT_COLUMNS
        )

    def broken_files(self) -> DataFrame:
        quarantined_df = self._stored().filter(F.col("verdict") != "ok")
        return quarantined_df.select(
            "run_date", "file_path", F.col("verdict").alias("defect")
        )

    def _stored(self) -> DataFrame:
        schema = f"verdict string, file_path string, row_pos int, run_date string, {schemas.FLAT_ROWS_SCHEMA}"
        return self.warehouse.spark.read.schema(schema).parquet(
            self.warehouse.path(self.name)
        )


@dataclass(frozen=True)
class FetchHealth(StreamJob):
    """Count attempts, retries, timeouts and errors per publisher and time window, deduplicated by response ID.

    Response bodies are reduced to flags before any shuffle. The report has one row per publisher and
    window, so it is small enough to overwrite after every micro-batch.
    """

    name = "fetch_health"
    window: str = "10 minutes"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_error = F.col("status") >= responses.FIRST_ERROR_STATUS
        flags = {
            "n_retries": F.col("attempt") > 1,
            "n_timeouts": F.isnull("status"),
            "n_http_errors": is_error,
            "n_bad_bodies": ~is_error & F.isnull("payload"),
        }
        health_df = (
            responses.parse_bodies(stream)
            .withColumns({**flags, "n_bytes": F.zeroifnull(F.octet_length("body"))})
            .select("response_id", "source", "received_at", *flags, "n_bytes")
            .dropDuplicates(["response_id"])
            .groupBy("source", F.window("received_at", self.window))
            .agg(
                F.count("*").alias("n_attempts"),
                *(F.count_if(name).alias(name) for name in flags),
                F.sum("n_bytes").alias("n_bytes"),
            )
            .select(
                "source",
                F.col("window.start").alias("window_start"),
                "n_attempts",
                *flags,
                "n_bytes",
            )
        )
        return health_df.writeStream.outputMode("complete").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name).read()

    def _store(self, report_df: DataFrame, batch_id: int) -> None:
        self.warehouse.table(self.name).replace(report_df, part=str(batch_id))


@dataclass(frozen=True)
class PageAssembly(LayeredStreamJob):
    """Track paginated DHS fetches, whose pages may arrive out of order, and report when each is complete.

    Stores the best response so far for each page, without its body. Completion is derived from these responses
    using the same rules as the ingest job.
    """

    name = "page_answers"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return responses.summarise_responses(stream.filter(F.col("source") == "dhs"))

    def resolve(self, df: DataFrame) -> DataFrame:
        return responses.deduplicate_responses(df)

    def result(self) -> DataFrame:
        fetches_df = responses.summarise_fetches(self.layers().read())
        return fetches_df.select(
            "run_started_at",
            "indicator_code",
            "pages",
            "n_rows",
            F.when(~F.col("succeeded"), F.col("end_page")).alias("waiting_for"),
            F.when(F.col("succeeded"), F.col("last_received_at")).alias("completed_at"),
        )
