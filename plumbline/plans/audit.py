"""Audit raw snapshots for contents, schema drift and type coercion losses, without modifying them."""

from pyspark.sql import DataFrame

from plumbline.operators import raw_audit
from plumbline.plans import ingest, raw_copies
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import run_concurrently
from plumbline.sources.landing import LandedSnapshots
from plumbline.sources.snapshots import Snapshots
from plumbline.sources.warehouse import Warehouse


def audit(
    snapshots: Snapshots,
    countries: DataFrame,
    indicators: DataFrame,
    warehouse: Warehouse,
) -> Outcome:
    """Overwrite `catalogue_freshness`, `raw_schema_drift`, `coercion_losses` and `inspection_sample`.

    The job result is a summary per run and catalogued indicator, also written to `delivery_report`.
    """
    drift_df, losses_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("raw_schema_drift").replace(
            raw_audit.schema_drift(snapshots)
        ),
        lambda: warehouse.table("coercion_losses").replace(
            raw_audit.coercion_losses(snapshots)
        ),
        lambda: warehouse.table("catalogue_freshness").replace(
            raw_audit.catalogue_freshness(snapshots, indicators)
        ),
        lambda: warehouse.table("inspection_sample").replace(
            raw_audit.inspection_sample(snapshots)
        ),
    )
    report_df = raw_audit.delivery_report(
        snapshots, drift_df, losses_df, countries, indicators
    )
    return finish_job(
        warehouse, "audit", warehouse.table("delivery_report").replace(report_df)
    )


def ingest_and_audit(
    log_df: DataFrame, countries: DataFrame, indicators: DataFrame, warehouse: Warehouse
) -> Outcome:
    """Ingest a response log, audit the landed snapshots and export the latest run for use in a spreadsheet.

    A failed fetch fails the job, but the audit report is still returned as the result.
    """
    ingest_outcome = ingest.ingest(log_df, indicators, warehouse)
    snapshots = LandedSnapshots(warehouse)
    steps = [lambda: audit(snapshots, countries, indicators, warehouse)]
    if snapshots.run_dates():
        steps.append(
            lambda: raw_copies.export(snapshots, warehouse, byte_order_mark=True)
        )
    audit_outcome, *_ = run_concurrently(warehouse.spark, *steps)
    return finish_job(
        warehouse, "ingest_and_audit", audit_outcome.result, ingest_outcome.problems
    )
