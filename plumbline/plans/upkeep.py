"""Table maintenance jobs that run separately from the weekly refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators import quality, revisions, series
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import materialise_lookup, materialise, run_concurrently
from plumbline.schemas import FACT_COLUMNS
from plumbline.sources.warehouse import Warehouse


def quarantine(
    facts: DataFrame, indicators: DataFrame, warehouse: Warehouse
) -> Outcome:
    """Write valid rows to `clean_facts` and invalid rows to `quarantined_facts`, and return the invalid rows."""
    flagged = quality.add_failure_reasons(facts, indicators)
    quarantined, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("quarantined_facts").replace(
            flagged.filter(F.isnotnull("reasons"))
        ),
        lambda: warehouse.table("clean_facts").replace(
            flagged.filter(F.isnull("reasons")).drop("reasons")
        ),
    )
    return finish_job(warehouse, "quarantine", quarantined)


def merge(incoming: DataFrame, warehouse: Warehouse, start_from: DataFrame) -> Outcome:
    """Upsert facts into `merged_facts` and return each key's row with its merge action.

    The table is initialised from `start_from` and retains keys missing from `incoming`. Rows that
    cannot be merged are added to `rejected_facts` before the target is overwritten, so none are lost.
    """
    target = warehouse.table("merged_facts")
    rejects_table = warehouse.table("rejected_facts")
    stored = (
        target.read()
        if target.exists()
        else target.replace(start_from.select(*FACT_COLUMNS))
    )
    rejected = revisions.get_merge_rejects(stored, incoming)
    if rejects_table.exists():
        existing_rejects = rejects_table.read()
        rejected = existing_rejects.unionByName(rejected.exceptAll(existing_rejects))
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: materialise(revisions.merge_facts(stored, incoming)),
        lambda: rejects_table.replace(rejected),
    )
    target.replace(merged.drop("action"))
    return finish_job(warehouse, "merge", merged)


def record_history(facts_by_run: DataFrame, warehouse: Warehouse) -> Outcome:
    """Add runs to `fact_history` in any order, creating the table if needed, and return the full history.

    `fact_history_runs` tracks processed deliveries, so a run that is resubmitted unchanged is skipped.
    """
    history_table = warehouse.table("fact_history")
    runs_table = warehouse.table("fact_history_runs")
    incoming = materialise(revisions.fingerprint_deliveries(facts_by_run))
    recorded = runs_table.read() if runs_table.exists() else incoming.limit(0)
    if history_table.exists():
        pending = facts_by_run.join(
            materialise_lookup(incoming.subtract(recorded)),
            revisions.DELIVERY_KEY,
            "left_semi",
        )
        history = history_table.replace(
            revisions.extend_history(history_table.read(), recorded, pending)
        )
    else:
        history = history_table.replace(revisions.version_history(facts_by_run))
    runs_table.replace(
        incoming.unionByName(
            recorded.join(incoming, revisions.DELIVERY_KEY, "left_anti")
        )
    )
    return finish_job(warehouse, "history", history)


def build_mart(facts: DataFrame, warehouse: Warehouse) -> Outcome:
    """Overwrite and return the `latest_values` dashboard table."""
    return finish_job(
        warehouse,
        "mart",
        warehouse.table("latest_values").replace(series.latest_values(facts)),
    )
