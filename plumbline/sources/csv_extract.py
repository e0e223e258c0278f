"""Read and write the flat CSV extract: UTF-8 part files with headers, named in sort order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.large_groups import add_global_position
from plumbline.operators.staging import FLAT_COLUMNS
from plumbline.sources.warehouse import Table

# Keeps each file, including its header, within the spreadsheet row limit.
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them and preserve whitespace; Spark defaults to backslashes and trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def extract_sort_columns() -> list[Column]:
    """Return sort keys that keep related rows adjacent. A null country sorts as 'None' and a null year as 0."""
    sort_keys = [
        F.col("source"),
        F.col("indicator"),
        F.ifnull("country", F.lit("None")),
        F.zeroifnull("year"),
    ]
    return [*sort_keys, F.col("file_path"), F.col("row_pos")]


def write_extract(
    flat_df: DataFrame,
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    byte_order_mark: bool = False,
) -> str:
    """Overwrite the extract with the sorted rows and return the output directory.

    If `byte_order_mark` is set, each file starts with a BOM so spreadsheet programs recognise it as UTF-8.
    """
    sorted_df = flat_df.orderBy(*extract_sort_columns()).select(*FLAT_COLUMNS)
    output_df = (
        sorted_df.withColumnRenamed(FLAT_COLUMNS[0], f"\ufeff{FLAT_COLUMNS[0]}")
        if byte_order_mark
        else sorted_df
    )
    output_dir = table.new_folder()
    output_df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    ).csv(output_dir)
    table.commit(sorted_df.schema, {"csv": output_dir})
    return output_dir


def read_extract(table: Table) -> DataFrame:
    """Read the extract and add each row's global `position` across the part files."""
    reader = table.spark.read.schema(table.schema()).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    file_name = F.col("_metadata.file_name")
    file_indices = [
        F.regexp_extract(file_name, r"^part-(\d+)-.*-c(\d+)\.csv", group).cast("int")
        for group in (1, 2)
    ]
    # Multi-line CSV files are not splittable, so IDs increase in line order within each file.
    lines_df = reader.csv(table.parts()["csv"]).select(
        "*",
        F.struct(*file_indices).alias("file"),
        F.monotonically_increasing_id().alias("line"),
    )
    return add_global_position(lines_df, "file", ["line"]).select(
        "position", *FLAT_COLUMNS
    )
