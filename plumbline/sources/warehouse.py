"""Output tables stored as plain Parquet folders with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between leaves no table, and a table
cannot be rebuilt from itself. Here every write goes to a new folder and becomes visible when a small
commit manifest references it:

    <table>/write=<id>/...parquet
    <table>/_commits/<number>.json

Nothing is ever deleted; `Warehouse.superseded_folders` lists what a retention policy may remove.
Each table is meant to have one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.runtime import apply_default_settings, new_scratch_path
from plumbline.sources.folders import Folder

RUN_LOG = "run_log"

# With a single file writer, a task must first sort all of its rows, uncompressed, by output partition.
# With concurrent writers, it sorts only the rows that remain once it has seen this many partitions.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class MissingInputError(FileNotFoundError):
    """Raised when the expected output of an upstream job does not exist."""


@dataclass(frozen=True)
class Table:
    """A table made of named parts, each stored in one folder and atomically replaceable."""

    spark: SparkSession
    root: str
    name: str

    def exists(self) -> bool:
        return self._last_commit() > 0

    def parts(self) -> dict[str, str]:
        """Return the current folder of each part."""
        relative_paths = self._head()["parts"] if self.exists() else {}
        return {
            part: f"{self.root}/{folder}" for part, folder in relative_paths.items()
        }

    def schema(self) -> StructType:
        return StructType.fromJson(self._head()["schema"])

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the current version of the table, or only the given parts. Later writes do not affect the result."""
        manifest = self._head()
        part_names = manifest["parts"] if parts is None else map(str, parts)
        folders = [
            manifest["parts"][name] for name in part_names if name in manifest["parts"]
        ]
        schema = StructType.fromJson(manifest["schema"])
        source_table = folders[0].partition("/")[0] if folders else self.name
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{source_table}"
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), part: str = "all"
    ) -> DataFrame:
        """Overwrite the whole table and return its new contents."""
        self.commit(df.schema, {part: self._write(df, partition_by)})
        return self.read()

    def put(
        self,
        part: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        instead_of: Sequence[str] = (),
    ) -> DataFrame:
        """Add or overwrite one part, drop the parts in `instead_of`, and return the new part's contents."""
        retained_parts = {
            name: folder
            for name, folder in self.parts().items()
            if name not in instead_of
        }
        self.commit(df.schema, retained_parts | {part: self._write(df, partition_by)})
        return self.read([part])

    def replace_partitions(
        self, df: DataFrame, partition_col: str, values: Iterable[object]
    ) -> None:
        """Write one part per value of `partition_col`, replacing those in `values` even if they have no new rows."""
        replaced_parts = set(map(str, values))
        parts = {
            part: folder
            for part, folder in self.parts().items()
            if part not in replaced_parts
        }
        output_path = self._write(df, [partition_col])
        for name in Folder(self.spark, output_path).subfolders():
            parts[unquote(name.partition("=")[2])] = f"{output_path}/{name}"
        self.commit(df.schema, parts)

    def forget(self, parts: Iterable[str]) -> None:
        """Drop the given parts from the table without deleting their files."""
        current_parts = self.parts()
        parts_to_drop = set(parts)
        if parts_to_drop & set(current_parts):
            self.commit(
                self.schema(),
                {
                    part: folder
                    for part, folder in current_parts.items()
                    if part not in parts_to_drop
                },
            )

    def adopt(self, other: "Table") -> None:
        """Make this table a shallow clone of another table in the same warehouse. No data is copied."""
        self.commit(other.schema(), other.parts())

    def new_folder(self) -> str:
        """Return a unique path for the next write. Readers do not see it until it is committed."""
        return f"{self.root}/{self.name}/write=w{uuid.uuid4().hex}"

    def commit(self, schema: StructType, parts: dict[str, str]) -> None:
        """Write a commit manifest that points readers to the given folders."""
        relative_paths = {
            part: folder.removeprefix(f"{self.root}/") for part, folder in parts.items()
        }
        manifest = json.dumps({"schema": schema.jsonValue(), "parts": relative_paths})
        self._commits().write_note(f"{self._last_commit() + 1}.json", manifest)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        if partition_by:
            apply_default_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS)
        folder = self.new_folder()
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.root}/{self.name}/_commits")

    def _last_commit(self) -> int:
        """Find the latest commit number by exponential search. Commits are numbered from 1 without gaps."""
        commits, version, step = self._commits(), 0, 1
        while step:
            if commits.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _head(self) -> dict:
        version = self._last_commit()
        if not version:
            raise MissingInputError(
                f"Table {self.name} has not been written to {self.root} yet."
            )
        return json.loads(self._commits().read_note(f"{version}.json"))


class Warehouse:
    """The root folder for a deployment's tables, stream checkpoints and run log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, for one-off runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        return Table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def superseded_folders(self) -> list[str]:
        """List data folders that no table references. Call while no job is writing, or its output is listed too."""
        tables = Folder(self.spark, self.root).subfolders()
        referenced_paths = {
            f"{folder}/"
            for name in tables
            for folder in self.table(name).parts().values()
        }
        data_folders = [
            f"{self.path(name)}/{folder}"
            for name in tables
            for folder in Folder(self.spark, self.path(name)).subfolders()
            if folder.startswith("write=")
        ]
        return [
            folder
            for folder in data_folders
            if not any(part.startswith(f"{folder}/") for part in referenced_paths)
        ]
