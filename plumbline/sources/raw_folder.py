"""Load a folder of snapshot files as a table, listing and reading them on the executors.

Spark's built-in file sources would list every path in one process, skip empty files and names that start with `_` or
`.`, and fail on a name with a colon.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline import schemas
from plumbline.runtime import get_cpu_bound_partition_count, materialise
from plumbline.sources.folders import Folder, resolve_executor_filesystem
from plumbline.sources.snapshots import FileSnapshots, filter_by_run_dates
from plumbline.sources.warehouse import MissingInputError

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)
# A run folder and its direct subfolders are listed level by level; anything deeper is listed recursively.
_LISTING_DEPTH = 3


class FolderSnapshots(FileSnapshots):
    """All snapshots under a raw folder, or only the latest. Only the runs that a job requests are read.

    Every direct subfolder is a run, unless its name starts with `_` or `.`.
    """

    def __init__(self, spark: SparkSession, raw_folder: str, latest_only: bool = False):
        folder = Folder(spark, raw_folder)
        runs = [name for name in folder.subfolders() if not name.startswith(("_", "."))]
        if not runs:
            raise MissingInputError(
                f"{raw_folder} holds no run. Ingest a snapshot first."
            )
        self._uri = folder.uri
        super().__init__(
            _list_files(spark, folder.uri, runs[-1:] if latest_only else runs)
        )

    def files(self, run_dates: list[str] | None = None) -> DataFrame:
        uri = self._uri
        listing = filter_by_run_dates(self._listing, run_dates)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_executor_filesystem(uri)
            for file in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                with filesystem.open_input_stream(
                    _resolve_path(root, file["file_path"][0].as_py()), compression=None
                ) as stream:
                    yield file.append_column(
                        "content", pa.array([stream.read().decode(errors="replace")])
                    )

        repartitioned = listing.repartition(
            get_cpu_bound_partition_count(listing.sparkSession), "file_path"
        )
        return repartitioned.mapInArrow(read_files, schemas.SNAPSHOT_FILES_SCHEMA)


def _list_files(spark: SparkSession, uri: str, runs: list[str]) -> DataFrame:
    """Return (file_path, modified_at) for every file in the given run folders, with paths prefixed by `raw/`."""

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_executor_filesystem(uri)
            for batch in batches:
                yield batch.filter(batch["is_file"])
                for folder in (
                    entry["file_path"]
                    for entry in batch.to_pylist()
                    if not entry["is_file"]
                ):
                    file_infos = filesystem.get_file_info(
                        fs.FileSelector(
                            _resolve_path(root, folder), recursive=recursive
                        )
                    )
                    paths = [
                        f"raw{entry.path.removeprefix(root)}" for entry in file_infos
                    ]
                    yield pa.record_batch(
                        [
                            paths,
                            [e.mtime for e in file_infos],
                            [e.is_file for e in file_infos],
                        ],
                        batch.schema,
                    )

        return entries.repartition(
            get_cpu_bound_partition_count(spark), "file_path"
        ).mapInArrow(expand_partition, from_arrow_schema(_LISTING_SCHEMA))

    folders = [{"file_path": f"raw/{run}", "is_file": False} for run in runs]
    entries = spark.createDataFrame(pa.Table.from_pylist(folders, _LISTING_SCHEMA))
    for level in range(1, _LISTING_DEPTH + 1):
        entries = expand_folders(entries, recursive=level == _LISTING_DEPTH)
    return materialise(entries.where("is_file").drop("is_file"))


def _resolve_path(root: str, file_path: str) -> str:
    return root + file_path.removeprefix("raw")
