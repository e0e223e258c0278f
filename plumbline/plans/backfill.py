"""Backfill: rerun load and transform on retained snapshots without refetching, e.g. after a rule change.

`backfill_facts`, `backfill_broken_files` and `backfill_checks` are partitioned by run. A run's checks are written
last, with a fingerprint of its snapshot, the catalogue and the library version. Runs with a matching fingerprint
are skipped, so a restart resumes with the remaining runs and a changed rule or file triggers a rebuild.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plumbline
from plumbline.functions.numeric import table_checksum
from plumbline.operators import quality
from plumbline.operators.harmonise import harmonise
from plumbline.operators.staging import stage_raw_rows
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import run_concurrently
from plumbline.schemas import PUBLISHERS
from plumbline.sources.snapshots import Snapshots
from plumbline.sources.warehouse import Warehouse


def backfill(
    snapshots: Snapshots,
    countries: DataFrame,
    indicators: DataFrame,
    warehouse: Warehouse,
    redo: Collection[str] = (),
    runs_per_step: int = 8,
) -> Outcome:
    """Build facts for missing or stale runs and those in `redo`. The job result contains the facts of all runs.

    A larger `runs_per_step` launches fewer Spark jobs; a smaller one repeats less work after an interruption.
    """
    facts_table, broken_files_table, checks_table = (
        warehouse.table(f"backfill_{name}")
        for name in ("facts", "broken_files", "checks")
    )
    snapshot_fingerprints, *catalogue_fingerprints = run_concurrently(
        warehouse.spark,
        snapshots.fingerprints,
        lambda: _compute_table_fingerprint(countries),
        lambda: _compute_table_fingerprint(indicators),
    )
    expected_fingerprints = {
        run: " ".join([plumbline.__version__, *catalogue_fingerprints, fingerprint])
        for run, fingerprint in snapshot_fingerprints.items()
    }

    def write_facts(runs: list[str]) -> None:
        staged_dfs = (
            stage_raw_rows(
                snapshots.rows_to_stage(source, runs), source, by=["run_date"]
            )
            for source in PUBLISHERS
        )
        facts_table.replace_partitions(
            harmonise(*staged_dfs, countries, indicators), "run_date", runs
        )

    def record_broken_files(runs: list[str]) -> None:
        if (unreadable_df := snapshots.unreadable(runs)) is not None:
            broken_files_table.replace_partitions(unreadable_df, "run_date", runs)

    def process_batch(runs: list[str]) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: write_facts(runs),
            lambda: record_broken_files(runs),
        )
        fingerprint_rows = [(run, expected_fingerprints[run]) for run in runs]
        fingerprints_df = warehouse.spark.createDataFrame(
            fingerprint_rows, "run_date string, built_from string"
        )
        report_df = quality.check_runs(
            facts_table.read(runs), indicators, fingerprints_df.select("run_date")
        )
        checks_table.replace_partitions(
            report_df.join(fingerprints_df, "run_date"), "run_date", runs
        )

    stored_fingerprints = (
        dict(checks_table.read().select("run_date", "built_from").distinct().collect())
        if checks_table.exists()
        else {}
    )
    pending_runs = sorted(
        run
        for run in expected_fingerprints
        if run in redo or stored_fingerprints.get(run) != expected_fingerprints[run]
    )
    checks_table.forget(pending_runs)
    for start in range(0, len(pending_runs), runs_per_step):
        process_batch(pending_runs[start : start + runs_per_step])
    if not checks_table.exists():
        process_batch([])

    problem_counts = {
        f"checks failed; table {checks_table.name} lists them": checks_table.read()
        .filter(~F.col("passed"))
        .count(),
        f"files are broken; table {broken_files_table.name} lists them": (
            broken_files_table.read().count() if broken_files_table.exists() else 0
        ),
    }
    return finish_job(
        warehouse,
        "backfill",
        facts_table.read(),
        [f"{n} {message}" for message, n in problem_counts.items() if n],
    )


def _compute_table_fingerprint(df: DataFrame) -> str:
    return df.agg(table_checksum(*df.columns)).first()[0]
