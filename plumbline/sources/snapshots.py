"""Raw snapshots stored as `raw/<run date>/<source>/<indicator>.json`, with one JSON envelope per file.

All functions operate on a table of `(file_path, modified_at, content)`, whether it comes from a filesystem,
an archive table or a stream. Filter on the path first; parsing the envelopes is the expensive step.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import raw_json
from plumbline.functions.numeric import table_checksum
from plumbline.schemas import PUBLISHERS
from plumbline.sources.warehouse import MissingInputError

ENVELOPE_STRING_FIELDS = ["source", "indicator_code", "indicator_name", "ingested_at"]


class Snapshots(ABC):
    """Storage-independent interface to dated raw snapshots. Records have a VARIANT `row` and its provenance."""

    @abstractmethod
    def run_dates(self) -> list[str]:
        """Return the available run dates, oldest first."""

    @abstractmethod
    def rows_to_stage(
        self, source: str, run_dates: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one publisher's raw rows for the given runs, or for all runs by default."""

    @abstractmethod
    def rows_as_sent(self, source: str | None = None) -> DataFrame:
        """Return one publisher's staging input rows, or all rows, as the raw string `row_json`.

        Each row includes its delivery's `file_path` and `n_rows`, and its own `row_pos` within that delivery.
        """

    @abstractmethod
    def drawn_rows(self, sample_size: int, seed: int) -> DataFrame:
        """Sample each delivery's `rows_as_sent` by lowest `lot` hash, numbering the sample in row order as `pick`."""

    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Return (run_date, file_path, n_rows) for every delivery, including empty ones."""

    @abstractmethod
    def fingerprints(self) -> dict[str, str]:
        """Return a fingerprint for each run that changes when its content does."""

    @abstractmethod
    def unreadable(self, run_dates: Sequence[str]) -> DataFrame | None:
        """Return the invalid files that `rows_to_stage` skips, or None if this snapshot type cannot have any."""

    @abstractmethod
    def rows_to_export(self, run_date: str) -> DataFrame:
        """Return every raw row of a run, regardless of path, plus a row with a `defect` for each invalid file."""

    def newest(self) -> str:
        """Return the latest run date across all sources. Missing data is never backfilled from older runs."""
        run_dates = self.run_dates()
        if not run_dates:
            raise MissingInputError(
                "There is no run among the raw snapshots. Ingest one first."
            )
        return run_dates[-1]


class FileSnapshots(Snapshots):
    """Snapshots backed by a table of envelope files."""

    def __init__(self, files: DataFrame):
        self._listing = files

    def files(self, run_dates: Sequence[str] | None = None) -> DataFrame:
        """Return the files of the given runs, or all files by default."""
        return filter_by_run_dates(self._listing, run_dates)

    def run_dates(self) -> list[str]:
        runs = self._listing.select(run_date().alias("run_date")).dropna().distinct()
        return sorted(row.run_date for row in runs.collect())

    def rows_to_stage(
        self, source: str, run_dates: Sequence[str] | None = None
    ) -> DataFrame:
        return raw_rows(filter_staging_files(self.files(run_dates), source))

    def rows_as_sent(self, source: str | None = None) -> DataFrame:
        return extract_raw_json_rows(
            filter_staging_files(self.files(), source)
            if source
            else self.files().filter(is_json_file())
        )

    def drawn_rows(self, sample_size: int, seed: int) -> DataFrame:
        def get_row_at(position: Column) -> Column:
            return F.struct(
                position.alias("row_pos"),
                F.element_at("texts", position).alias("row_json"),
            )

        non_empty_files = _count_envelope_rows(
            self.files().filter(is_json_file())
        ).filter(F.col("n_rows") > 0)
        sampled_rows = F.transform(
            sample_positions(F.lit(1), F.col("n_rows"), sample_size, seed), get_row_at
        )
        return (
            non_empty_files.withColumn(
                "texts", raw_json.extract_raw_elements("content", F.lit("rows"))
            )
            .select(
                "file_path", "n_rows", F.posexplode(sampled_rows).alias("pick", "drawn")
            )
            .select("file_path", "n_rows", (F.col("pick") + 1).alias("pick"), "drawn.*")
        )

    def deliveries(self) -> DataFrame:
        return _count_envelope_rows(filter_json_files(self.files())).select(
            "run_date", "file_path", "n_rows"
        )

    def fingerprints(self) -> dict[str, str]:
        checksums = (
            self.files()
            .groupBy(run_date().alias("run_date"))
            .agg(table_checksum("file_path", "content"))
        )
        return dict(checksums.dropna(subset="run_date").collect())

    def unreadable(self, run_dates: Sequence[str]) -> DataFrame:
        return broken_files(filter_staging_files(self.files(run_dates)))

    def rows_to_export(self, run_date: str) -> DataFrame:
        return extract_rows_with_defects(filter_json_files(self.files([run_date])))


def run_date() -> Column:
    """Extract the run folder name from a file path of any depth; null if the file is not in a run folder."""
    return F.nullif(F.regexp_extract("file_path", r"\Araw/([^/]+)/", 1), F.lit(""))


def source_folder() -> Column:
    """Return 'who' or 'dhs' for a JSON file directly in that publisher's folder of a run, otherwise null."""
    pattern = rf"\Araw/[^/]+/({'|'.join(PUBLISHERS)})/[^/]*\.json\z"
    return F.nullif(F.regexp_extract("file_path", pattern, 1), F.lit(""))


def path_in_run() -> Column:
    """Return a file's path relative to its run folder."""
    return F.regexp_extract("file_path", r"(?s)\Araw/[^/]+/(.*)\z", 1)


def expected_path() -> Column:
    """Build the expected file path for a `source` and `indicator_name`, relative to the run folder."""
    return F.concat("source", F.lit("/"), "indicator_name", F.lit(".json"))


def lot(position: Column | str, seed: int) -> Column:
    """Return a deterministic sampling hash for a row position in the delivery `file_path`."""
    return F.xxhash64(F.lit(seed), "file_path", position)


def sample_positions(
    first: Column, last: Column, sample_size: int, seed: int
) -> Column:
    """Sample positions by lowest `lot` hash from the non-empty range `first` to `last`, in ascending order."""
    positions = F.sequence(first.cast("int"), last.cast("int"))
    hashed_positions = F.transform(
        positions, lambda pos: F.struct(lot(pos, seed).alias("lot"), pos.alias("place"))
    )
    return F.sort_array(
        F.slice(F.sort_array(hashed_positions), 1, max(sample_size, 0))["place"]
    )


def is_json_file() -> Column:
    return F.col("file_path").endswith(".json")


def filter_json_files(files: DataFrame) -> DataFrame:
    """Keep the JSON files of all runs, at any depth."""
    return files.filter(is_json_file() & run_date().isNotNull())


def filter_staging_files(files: DataFrame, *sources: str) -> DataFrame:
    """Keep the files that feed the staging tables of the given publishers, by default both."""
    return files.filter(source_folder().isin(*(sources or PUBLISHERS)))


def latest_run_date(files: DataFrame) -> str | None:
    """Return the name of the latest run folder that contains a file. Only paths are read."""
    return files.agg(F.max(run_date())).first()[0]


def filter_latest_run(files: DataFrame) -> DataFrame:
    """Keep the files of the latest run. The result is empty if there are no runs."""
    latest = latest_run_date(files)
    return filter_by_run_dates(files, [latest] if latest else [])


def filter_by_run_dates(files: DataFrame, run_dates: Sequence[str] | None) -> DataFrame:
    """Keep the files of the given runs, or all files for None. Matches path prefixes to allow predicate pushdown."""
    if run_dates is None:
        return files
    predicates = (F.col("file_path").startswith(f"raw/{date}/") for date in run_dates)
    return files.filter(reduce(or_, predicates, F.lit(False)))


def parse_envelopes(
    files: DataFrame, array_type: str = raw_json.VARIANT_ARRAY_TYPE
) -> DataFrame:
    """Add each file's run date, source folder, envelope fields and `defect` ('malformed', 'incomplete' or null)."""
    envelope = F.col("envelope")
    parsed = raw_json.parse_object(
        files,
        "content",
        "envelope",
        [*ENVELOPE_STRING_FIELDS, "row_count"],
        ["rows"],
        array_type,
    )
    parsed = parsed.withColumns(
        {
            "run_date": run_date(),
            "source_folder": source_folder(),
            **{
                name: raw_json.string_or_null(envelope[name])
                for name in ENVELOPE_STRING_FIELDS
            },
            "row_count": raw_json.number_or_null(envelope["row_count"]),
            "rows": envelope["rows"],
        }
    )
    is_incomplete = (
        F.isnull("indicator_name") | F.isnull("ingested_at") | F.isnull("rows")
    )
    defect = F.when(envelope.isNull(), "malformed").when(is_incomplete, "incomplete")
    return parsed.withColumn("defect", defect).drop("envelope")


def raw_rows(files: DataFrame) -> DataFrame:
    """Explode each valid envelope into one VARIANT `row` per element, keeping the envelope fields."""
    valid_envelopes = parse_envelopes(files).filter(F.isnull("defect"))
    return raw_json.explode_elements(valid_envelopes, F.col("rows")).drop(
        "content", "rows", "defect"
    )


def extract_raw_json_rows(files: DataFrame) -> DataFrame:
    """Return `raw_rows` with each element's original text as `row_json` instead of `row`, plus its file's `n_rows`."""
    raw_elements = raw_json.extract_raw_elements("content", F.lit("rows"))
    return raw_json.explode_elements(
        _count_envelope_rows(files), raw_elements, "row_json"
    ).drop("content")


def extract_rows_with_defects(files: DataFrame) -> DataFrame:
    """Return `raw_rows` plus one row with a `defect` for each invalid file, in a single pass."""
    elements = F.when(F.isnull("defect"), F.col("rows")).otherwise(
        F.array(F.lit(None).cast("variant"))
    )
    return raw_json.explode_elements(parse_envelopes(files), elements).drop(
        "content", "rows"
    )


def broken_files(files: DataFrame) -> DataFrame:
    """Return the files that `raw_rows` skips, with their defect."""
    return filter_defective_files(
        parse_envelopes(files, raw_json.EMPTY_STRUCT_ARRAY_TYPE)
    )


def filter_defective_files(parsed: DataFrame) -> DataFrame:
    """Select the invalid files from parsed envelopes or their exploded rows."""
    return parsed.filter(F.isnotnull("defect")).select(
        "run_date", "file_path", "defect"
    )


def _count_envelope_rows(files: DataFrame) -> DataFrame:
    """Return the valid envelopes with their row count as `n_rows`."""
    valid_envelopes = parse_envelopes(files, raw_json.EMPTY_STRUCT_ARRAY_TYPE).filter(
        F.isnull("defect")
    )
    return valid_envelopes.withColumn(
        "n_rows", F.array_size("rows").cast("bigint")
    ).drop("rows", "defect")
