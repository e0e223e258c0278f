"""Raw snapshots stored as rows, written by the ingest job and read by the load job.

Each ingest appends one batch (a *landing*) to the `raw_rows` table, partitioned by run date and source. The
`raw_manifest` table maps each run date and indicator to the landing that holds its rows, and is updated only
after they are written. A rerun therefore overwrites only its own indicators, even with an empty result, and an
interrupted run has no visible effect, all without needing a directory per indicator.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import raw_json
from plumbline.functions.numeric import table_checksum
from plumbline.functions.periods import utc_date, utc_iso
from plumbline.sources import responses
from plumbline.sources.snapshots import Snapshots, sample_positions, expected_path, lot
from plumbline.sources.warehouse import Warehouse

SNAPSHOT_KEY = ["run_date", "indicator_name"]
_PAGE_KEY = [*SNAPSHOT_KEY, "source", "page"]
MANIFEST_COLUMNS = [
    "run_date",
    "source",
    "indicator_code",
    "indicator_name",
    "status",
    "row_count",
    "pages",
    "ingested_at",
]


def build_manifest(responses_df: DataFrame, indicators_df: DataFrame) -> DataFrame:
    """Build a manifest with the latest successful fetch per UTC date and catalogued indicator fetched that day.

    `status` is 'landed', 'empty' or, if no fetch succeeded that day, 'failed'. `run_started_at` is the start time
    of the selected fetch. `last_tried_at` is the start time of the day's last fetch, successful or not.
    """
    catalogue_df = indicators_df.select("source", "indicator_code", "indicator_name")
    fetch_details = F.struct(
        "run_started_at",
        F.col("n_rows").alias("row_count"),
        "pages",
        "ingested_at",
        "end_pages",
    )
    status = (
        F.when(F.col("row_count") > 0, "landed")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("failed")
    )
    return (
        responses.summarise_fetches(responses_df)
        .join(catalogue_df, ["source", "indicator_code"])
        .groupBy(utc_date("run_started_at").alias("run_date"), *catalogue_df.columns)
        .agg(
            F.max(F.when(F.col("succeeded"), fetch_details)).alias("chosen"),
            F.max("run_started_at").alias("last_tried_at"),
        )
        .select("*", "chosen.*")
        .withColumn("status", status)
        .select(*MANIFEST_COLUMNS, "run_started_at", "last_tried_at", "end_pages")
    )


def last_fetch_failed() -> Column:
    """Return a predicate for manifest entries whose last fetch of the day failed, even if an earlier one landed."""
    return ~F.col("last_tried_at").eqNullSafe(F.col("run_started_at"))


def get_landing_rows(
    log_df: DataFrame, responses_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return the unmodified rows of the fetches in the manifest, with lineage columns."""
    lineage_cols = [
        "run_date",
        "source",
        "indicator_code",
        "indicator_name",
        "ingested_at",
        "row_count",
    ]
    formatted_df = manifest_df.withColumn("ingested_at", utc_iso("ingested_at"))
    return responses.extract_fetched_rows(log_df, responses_df, formatted_df).select(
        *lineage_cols, "page", "row_pos", "row_json"
    )


class LandedSnapshots(Snapshots):
    """Snapshots stored in a warehouse's landing tables."""

    def __init__(self, warehouse: Warehouse):
        self._rows = warehouse.table("raw_rows")
        self._manifest = warehouse.table("raw_manifest")

    def land(self, manifest_df: DataFrame, raw_df: DataFrame) -> None:
        """Write the rows, then upsert the manifest, keeping the latest successful fetch per date and indicator."""
        landing_id = uuid.uuid4().hex
        self._rows.put(
            landing_id,
            raw_df.withColumn("landing", F.lit(landing_id)),
            ["run_date", "source"],
        )
        entries_df = manifest_df.drop("end_pages").withColumn(
            "landing", F.lit(landing_id)
        )
        if self._manifest.exists():
            entries_df = _get_latest_entries(entries_df.unionByName(self.manifest()))
        self._manifest.replace(entries_df)

    def manifest(self) -> DataFrame:
        return self._manifest.read()

    def read(self, run_dates: Sequence[str] | None = None) -> DataFrame:
        """Read the current raw rows as unparsed JSON, optionally filtered to `run_dates`."""
        date_filter = (
            F.lit(True)
            if run_dates is None
            else F.col("run_date").isin(list(run_dates))
        )
        manifest_df = (
            self.manifest().filter(date_filter).select(*SNAPSHOT_KEY, "landing")
        )
        landing_ids = [
            row.landing for row in manifest_df.select("landing").distinct().collect()
        ]
        raw_df = self._rows.read(landing_ids).filter(date_filter)
        if len(landing_ids) > 1:
            raw_df = raw_df.join(manifest_df, manifest_df.columns, "left_semi").select(
                *raw_df.columns
            )
        return raw_df.drop("landing")

    def run_dates(self) -> list[str]:
        return sorted(
            row.run_date
            for row in self._landed().select("run_date").distinct().collect()
        )

    def rows_to_stage(
        self, source: str, run_dates: Sequence[str] | None = None
    ) -> DataFrame:
        return _parse_landed_rows(
            self.read(run_dates).filter(F.col("source") == source)
        )

    def rows_as_sent(self, source: str | None = None) -> DataFrame:
        raw_df = (
            self.read().filter(F.col("source") == source) if source else self.read()
        )
        return _add_row_positions(raw_df, _compute_page_offsets(raw_df).drop("count"))

    def drawn_rows(self, size: int, seed: int) -> DataFrame:
        # A snapshot's sample is a subset of its per-page samples, so only those rows need sorting.
        raw_df = self.read()
        offset = F.col("offset")
        snapshot_window = Window.partitionBy("file_path")
        positions = sample_positions(offset + 1, offset + F.col("count"), size, seed)
        pages_df = (
            _compute_page_offsets(raw_df)
            .withColumn("file_path", _file_path())
            .withColumn("places", positions)
        )
        return (
            _add_row_positions(raw_df, pages_df.drop("count", "file_path"))
            .filter(F.array_contains("places", F.col("row_pos")))
            .withColumn(
                "rank",
                F.row_number().over(snapshot_window.orderBy(lot("row_pos", seed))),
            )
            .filter(F.col("rank") <= size)
            .withColumn("pick", F.row_number().over(snapshot_window.orderBy("row_pos")))
            .drop("places", "rank")
        )

    def deliveries(self) -> DataFrame:
        return self._landed().select(
            "run_date",
            _file_path().alias("file_path"),
            F.col("row_count").alias("n_rows"),
        )

    def fingerprints(self) -> dict[str, str]:
        return dict(
            self._landed()
            .groupBy("run_date")
            .agg(table_checksum("indicator_name", "landing"))
            .collect()
        )

    def unreadable(self, run_dates: Sequence[str]) -> None:
        return None

    def rows_to_export(self, run_date: str) -> DataFrame:
        return _parse_landed_rows(self.read([run_date])).selectExpr(
            "*", "string(NULL) AS defect"
        )

    def _landed(self) -> DataFrame:
        return self.manifest().filter(F.col("status") != "failed")


def _file_path() -> Column:
    """Return the path a snapshot would have as a file, which serves as its identifier."""
    return F.concat_ws("/", F.lit("raw"), "run_date", expected_path())


def _compute_page_offsets(raw_df: DataFrame) -> DataFrame:
    """Compute each page's row `count` and `offset`, the number of preceding rows in its snapshot."""
    running_total = F.sum("count").over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy("page")
    )
    return (
        raw_df.groupBy(*_PAGE_KEY)
        .count()
        .withColumn("offset", running_total - F.col("count"))
    )


def _add_row_positions(raw_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Number rows across all pages of their snapshot, using the offsets from `_compute_page_offsets`."""
    position_cols = {
        "file_path": _file_path(),
        "row_pos": (F.col("offset") + F.col("row_pos")).cast("int"),
    }
    numbered_df = raw_df.join(pages_df, _PAGE_KEY).withColumns(position_cols)
    return numbered_df.withColumnRenamed("row_count", "n_rows").drop("page", "offset")


def _parse_landed_rows(raw_df: DataFrame) -> DataFrame:
    # Within an indicator, the page number replaces the file path for identifying and ordering rows.
    return raw_json.parse_value(raw_df, "row_json", "row").withColumn(
        "file_path", F.col("page")
    )


def _get_latest_entries(entries_df: DataFrame) -> DataFrame:
    # A failed entry has a null start time, which sorts first, so it never overwrites a successful one.
    entry_struct = F.struct(
        "run_started_at",
        *entries_df.drop(*SNAPSHOT_KEY, "run_started_at", "last_tried_at").columns
    )
    return (
        entries_df.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(entry_struct).alias("entry"),
            F.max("last_tried_at").alias("last_tried_at"),
        )
        .select("*", "entry.*")
        .select(*entries_df.columns)
    )
