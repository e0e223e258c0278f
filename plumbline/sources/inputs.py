"""Read query input tables with their declared schemas from an archive directory or a warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.operators.staging import stage_raw_rows
from plumbline.sources.folders import Folder
from plumbline.sources.landing import LandedSnapshots
from plumbline.sources.snapshots import FileSnapshots, Snapshots
from plumbline.sources.warehouse import RUN_LOG, MissingInputError, Warehouse

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Inputs:
    """Reader for the catalogue and archived pipeline stages, each stored as `<name>.parquet` in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingInputError(
                f"Input table {name} is missing: there is no {self.path(name)}."
            )
        return self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
            self.path(name)
        )

    @property
    def countries(self) -> DataFrame:
        """The crosswalk between WHO and DHS country codes."""
        return self.read("countries")

    @property
    def indicators(self) -> DataFrame:
        """The indicators to fetch, with their recall rule and whether they are percentages."""
        return self.read("indicators")

    @property
    def series_pairs(self) -> DataFrame:
        """The mapping between equivalent DHS and WHO indicators."""
        return self.read("series_pairs")

    @property
    def api_responses(self) -> DataFrame:
        """The log of HTTP attempts, including response bodies."""
        return self._documents("api_responses", "response_id")

    @property
    def snapshot_files(self) -> DataFrame:
        """The raw snapshot files, one row per file."""
        return self._documents("snapshot_files", "file_path")

    @property
    def snapshots(self) -> Snapshots:
        """The raw snapshots from all runs."""
        return FileSnapshots(self.snapshot_files)

    @property
    def who_rows(self) -> DataFrame:
        """Unfiltered staged WHO rows from all runs."""
        return self.read("who_rows")

    @property
    def dhs_rows(self) -> DataFrame:
        """Unfiltered staged DHS rows from all runs."""
        return self.read("dhs_rows")

    @property
    def stored_facts(self) -> DataFrame:
        """The existing fact table, which may never have passed its data quality checks."""
        return self.read("stored_facts")

    @property
    def sampling_errors(self) -> DataFrame:
        """The standard errors of DHS estimates, copied from the survey reports."""
        return self.read("sampling_errors")

    def _documents(self, name: str, partition_key: str) -> DataFrame:
        """Read a table of JSON documents, repartitioning it if its input splits would leave most cores idle.

        JSON compresses well, so even a small split can be expensive to parse. Large tables are not shuffled.
        """
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            Folder(self.spark, self.path(name)).size()
            <= parallelism * _MIN_SPLIT_BYTES / 2
        )
        return df.repartition(parallelism, partition_key) if is_small else df


@dataclass(frozen=True)
class WarehouseInputs(Inputs):
    """Reader for input tables written to a warehouse by the jobs. Staged rows are parsed from the landed snapshots."""

    def read(self, name: str) -> DataFrame:
        if name in ("who_rows", "dhs_rows"):
            source = name.removesuffix("_rows")
            return stage_raw_rows(
                self.snapshots.rows_to_stage(source), source, by=["run_date"]
            )
        return (
            Warehouse(self.spark, self.folder)
            .table("facts" if name == "stored_facts" else name)
            .read()
        )

    @property
    def snapshots(self) -> Snapshots:
        return LandedSnapshots(Warehouse(self.spark, self.folder))

    def _documents(self, name: str, partition_key: str) -> DataFrame:
        return self.read(name)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open the input tables in `data_dir`, treating it as a warehouse if it contains a run log."""
    return (WarehouseInputs if Folder(spark, data_dir).has(RUN_LOG) else Inputs)(
        spark, data_dir
    )
