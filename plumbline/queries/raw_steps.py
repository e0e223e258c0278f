"""Individual ingest, load and export steps, each run on the full archive to help debug incorrect values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import periods, raw_json
from plumbline.operators import staging
from plumbline.operators.large_groups import with_global_row_number
from plumbline.queries import shared_sql as sql
from plumbline.runtime import materialise
from plumbline.sources import csv_extract, snapshots
from plumbline.sources.inputs import Inputs, open_inputs
from plumbline.sources.warehouse import Warehouse

_RAW_ROW_KEY = ["file_path", "row_pos"]


def provenance_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC run date and ISO ingestion timestamp for each logged response."""
    return (
        open_inputs(spark, data_dir)
        .read("api_responses")
        .select(
            "response_id",
            periods.utc_date("run_started_at").alias("run_date"),
            periods.utc_iso("received_at").alias("ingested_at"),
        )
    )


PROVENANCE_STAMP_SQL = """
SELECT response_id, strftime(make_timestamp(epoch_us(run_started_at)), '%Y-%m-%d') AS run_date,
       strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at
FROM api_responses"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot files from the latest run."""
    files = open_inputs(spark, data_dir).read("snapshot_files")
    return snapshots.filter_latest_run(files).select(
        snapshots.run_date().alias("run_date"), "file_path"
    )


LATEST_SNAPSHOT_SQL = f"WITH {sql.ENVELOPES_CTE} SELECT run_date, file_path FROM envelopes WHERE is_latest"


def scan_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that staging reads from each run's source folders, with their provenance."""
    rows = snapshots.extract_raw_json_rows(
        snapshots.filter_staging_files(open_inputs(spark, data_dir).snapshot_files)
    )
    return rows.select(
        "run_date", "source_folder", "indicator_name", "ingested_at", "row_json"
    )


SCAN_ENVELOPES_SQL = f"""
WITH {sql.ELEMENTS_CTE}
SELECT run_date, folder AS source_folder, indicator AS indicator_name, ingested_at, element::TEXT AS row_json
FROM elements WHERE folder IS NOT NULL"""


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's envelope string fields, returning null for missing, non-string or unparseable values."""
    envelopes = snapshots.parse_envelopes(
        open_inputs(spark, data_dir).snapshot_files, raw_json.EMPTY_STRUCT_ARRAY_TYPE
    )
    return envelopes.select("file_path", *snapshots.ENVELOPE_STRING_FIELDS)


JSON_FIELDS_SQL = f"""
WITH {sql.ENVELOPES_CTE}
SELECT file_path, source, indicator_code, indicator AS indicator_name, ingested_at FROM envelopes"""


def _select_raw_and_typed(inputs: Inputs, column: str) -> DataFrame:
    field = next(
        field for field in staging.WHO_STAGING_FIELDS if field.column == column
    )
    rows = staging.add_typed_columns(
        snapshots.raw_rows(
            snapshots.filter_staging_files(inputs.snapshot_files, "who")
        ),
        [field],
    )
    return rows.select(
        *_RAW_ROW_KEY,
        raw_json.get_field("row", field.raw_name, "string").alias("raw"),
        column,
    )


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw WHO value to double and flag whether the raw field was non-null."""
    typed = _select_raw_and_typed(open_inputs(spark, data_dir), "value")
    return typed.select(*_RAW_ROW_KEY, F.isnotnull("raw").alias("was_sent"), "value")


COERCE_DOUBLE_SQL = f"""
WITH {sql.ELEMENTS_CTE}
SELECT file_path, row_pos, (element ->> '$.NumericValue') IS NOT NULL AS was_sent,
       {sql.cast_double("NumericValue")} AS value
FROM elements WHERE folder = 'who'"""


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw WHO year to integer and flag whether the raw field was non-null."""
    typed = _select_raw_and_typed(open_inputs(spark, data_dir), "year")
    return typed.select(*_RAW_ROW_KEY, F.isnotnull("raw").alias("was_sent"), "year")


COERCE_INT_SQL = f"""
WITH {sql.ELEMENTS_CTE}
SELECT file_path, row_pos, (element ->> '$.TimeDim') IS NOT NULL AS was_sent, {sql.cast_year("TimeDim")} AS year
FROM elements WHERE folder = 'who'"""


def _flatten_files(files: DataFrame) -> DataFrame:
    return staging.flatten(
        snapshots.raw_rows(snapshots.filter_json_files(files)), by=_RAW_ROW_KEY
    )


def flatten_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw rows from all runs, keeping each row's file path and position."""
    return _flatten_files(open_inputs(spark, data_dir).snapshot_files)


FLATTEN_RAW_SQL = (
    f"WITH {sql.FLAT_CTE} SELECT * EXCLUDE (run_date, is_latest) FROM flat"
)


def flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all WHO and DHS files from the latest run into one table, keeping duplicates."""
    return _flatten_files(
        snapshots.filter_latest_run(open_inputs(spark, data_dir).snapshot_files)
    ).drop(*_RAW_ROW_KEY)


FLAT_EXTRACT_SQL = f"""
WITH {sql.FLAT_CTE}
SELECT * EXCLUDE (file_path, row_pos, run_date, is_latest) FROM flat WHERE is_latest"""


def sort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each position in the sorted extract to its source file and row."""
    flat = materialise(
        _flatten_files(
            snapshots.filter_latest_run(open_inputs(spark, data_dir).snapshot_files)
        )
    )
    return with_global_row_number(flat, csv_extract.extract_sort_columns()).select(
        "position", *_RAW_ROW_KEY
    )


SORT_EXTRACT_SQL = f"""
WITH {sql.FLAT_CTE}
SELECT row_number() OVER (ORDER BY {sql.EXTRACT_ORDER}) AS position, file_path, row_pos FROM flat WHERE is_latest"""


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened rows from all runs as CSV and read them back."""
    table = Warehouse.in_scratch(spark).table("extract")
    csv_extract.write_extract(materialise(flatten_raw(spark, data_dir)), table)
    return csv_extract.read_extract(table)


SINK_CSV_SQL = f"""
WITH {sql.FLAT_CTE}
SELECT row_number() OVER (ORDER BY {sql.EXTRACT_ORDER}) AS position, source, nullif(indicator, '') AS indicator,
       nullif(country, '') AS country, year, nullif(breakdown, '') AS breakdown, value, low, high
FROM flat"""
