"""Load one raw snapshot into the typed staging tables `stg_who` and `stg_dhs` without dropping rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.staging import stage_raw_rows
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import run_concurrently
from plumbline.sources.raw_folder import FolderSnapshots
from plumbline.sources.snapshots import Snapshots
from plumbline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_folder(raw_folder: str, warehouse: Warehouse) -> Outcome:
    """Run `load` on a folder of envelope files."""
    return load(
        FolderSnapshots(warehouse.spark, raw_folder, latest_only=True), warehouse
    )


def load(
    snapshots: Snapshots, warehouse: Warehouse, run_date: str | None = None
) -> Outcome:
    """Overwrite both staging tables from one run (the latest by default) and return row counts per indicator.

    Unreadable files are recorded in the `load_broken_files` table and fail the run.
    """
    run_dates = [snapshots.newest() if run_date is None else run_date]

    def stage_source(source: str) -> DataFrame:
        name = f"stg_{source}"
        staged = warehouse.table(name).replace(
            stage_raw_rows(snapshots.rows_to_stage(source, run_dates), source)
        )
        if staged.isEmpty():
            logger.warning("The snapshot has no %s rows, so %s is empty.", source, name)
        return staged.select(
            F.lit(name).alias("table_name"), "indicator", "year", "value"
        )

    who_rows, dhs_rows, problems = run_concurrently(
        warehouse.spark,
        lambda: stage_source("who"),
        lambda: stage_source("dhs"),
        lambda: report_unreadable_files(
            snapshots.unreadable(run_dates), warehouse, "load"
        ),
    )
    counts = (
        who_rows.unionByName(dhs_rows)
        .groupBy("table_name", "indicator")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("year").alias("n_with_year"),
            F.count("value").alias("n_with_value"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return finish_job(warehouse, "load", counts, problems)


def read_staging_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the WHO and DHS staging tables written by the last load."""
    return warehouse.table("stg_who").read(), warehouse.table("stg_dhs").read()


def report_unreadable_files(
    unreadable_files: DataFrame | None, warehouse: Warehouse, job: str
) -> list[str]:
    """Record unreadable files in `<job>_broken_files` and return an error message if there are any."""
    table = warehouse.table(f"{job}_broken_files")
    n_unreadable = (
        0 if unreadable_files is None else table.replace(unreadable_files).count()
    )
    return (
        [f"{n_unreadable} files are broken; table {table.name} lists them"]
        if n_unreadable
        else []
    )
