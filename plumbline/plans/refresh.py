"""Run the scheduled end-to-end refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.plans import ingest, load, transform
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.sources.landing import LandedSnapshots, last_fetch_failed
from plumbline.sources.warehouse import Warehouse


def refresh(
    response_log: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    warehouse: Warehouse,
) -> Outcome:
    """Run ingest, load, transform and quality checks, and return the latest snapshot's candidate facts.

    Each stage reads the previous stage's tables and overwrites its own atomically, so an interrupted job
    can safely be rerun. A failed check, or a failed fetch on or after the snapshot date,
    fails the run and leaves the published facts unchanged.
    """
    ingest.ingest(response_log, indicators, warehouse)
    landed = LandedSnapshots(warehouse)
    # If no fetch has ever succeeded, the empty date matches no data rows and all failed fetches.
    run_date = max(landed.run_dates(), default="")
    n_failed = (
        landed.manifest()
        .filter((F.col("run_date") >= run_date) & last_fetch_failed())
        .count()
    )
    load.load(landed, warehouse, run_date)
    staged = load.read_staging_tables(warehouse)
    outcome = transform.build_facts(
        *staged,
        countries,
        indicators,
        warehouse,
        ingest.describe_fetch_failures(n_failed)
    )
    problems = (
        ["nothing was published; the transform stage says why"]
        if outcome.failed
        else []
    )
    return finish_job(warehouse, "refresh", outcome.result, problems)
