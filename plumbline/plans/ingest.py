"""Ingest publisher responses unchanged into dated raw snapshots, so downstream steps never need to refetch."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import materialise, run_concurrently
from plumbline.schemas import PUBLISHERS
from plumbline.sources import landing, responses
from plumbline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MAX_NAMES_IN_WARNING = 10


def ingest(
    log_df: DataFrame,
    indicators: DataFrame,
    warehouse: Warehouse,
    sources: Sequence[str] = PUBLISHERS,
) -> Outcome:
    """Land the given publishers' catalogued indicators from a response log. The job result is the manifest.

    A failed fetch writes no rows and fails the job, unless a later fetch on the same day succeeded.
    """
    if not set(sources) <= set(PUBLISHERS):
        raise ValueError(f"Sources must be among {PUBLISHERS}.")
    log_df = log_df.filter(F.col("source").isin(*sources))
    pages_df = responses.page_answers(log_df)
    manifest_df = materialise(landing.build_manifest(pages_df, indicators))
    _, problems = run_concurrently(
        warehouse.spark,
        lambda: landing.LandedSnapshots(warehouse).land(
            manifest_df, landing.get_landing_rows(log_df, pages_df, manifest_df)
        ),
        lambda: _report_manifest(manifest_df),
    )
    return finish_job(
        warehouse, "ingest", manifest_df.select(*landing.MANIFEST_COLUMNS), problems
    )


def _report_manifest(manifest_df: DataFrame) -> list[str]:
    """Log the total row count and any empty indicators, and return the fetch failure messages."""
    is_empty = F.col("status") == "empty"
    n_rows, n_empty, n_failed = manifest_df.agg(
        F.sum("row_count"),
        F.count_if(is_empty),
        F.count_if(landing.last_fetch_failed()),
    ).first()
    logger.info("The fetches delivered %d rows in total.", n_rows or 0)
    if n_empty:
        empty_sample = (
            manifest_df.filter(is_empty)
            .select(*landing.SNAPSHOT_KEY)
            .head(_MAX_NAMES_IN_WARNING)
        )
        names = ", ".join(f"{name} ({run_date})" for run_date, name in empty_sample)
        logger.warning(
            "%d indicators came back without rows; their codes may be wrong: %s",
            n_empty,
            names,
        )
    return describe_fetch_failures(n_failed)


def describe_fetch_failures(n_failed: int) -> list[str]:
    return (
        [f"{n_failed} fetches failed; table raw_manifest lists them"]
        if n_failed
        else []
    )


def read_publisher(
    log_df: DataFrame, countries: DataFrame, source: str, warehouse: Warehouse
) -> Outcome:
    """Read one publisher's raw rows for the catalogued countries directly from a response log.

    The `<source>_fetch_problems` table lists failed fetches (no rows, because a page had no successful response)
    and truncated fetches (an empty page before the last page). Only failed fetches fail the job.
    """
    log_df = log_df.filter(F.col("source") == source)
    pages_df = responses.page_answers(log_df)
    fetches_df = materialise(responses.summarise_fetches(pages_df))
    problem = F.when(~F.col("succeeded"), "unanswered").when(
        F.col("ended_early"), "ended_early"
    )
    fetch_status_df = fetches_df.select(
        *responses.FETCH_KEY, F.col("end_page").alias("page"), problem.alias("problem")
    )
    table_name = f"{source}_fetch_problems"
    problems_df = warehouse.table(table_name).replace(
        fetch_status_df.filter(F.isnotnull("problem"))
    )
    counts = dict(problems_df.groupBy("problem").count().collect())
    if "ended_early" in counts:
        logger.warning(
            "%d fetches met an empty page before the last; table %s lists them",
            counts["ended_early"],
            table_name,
        )
    problems = (
        [f"{counts['unanswered']} fetches failed; table {table_name} lists them"]
        if "unanswered" in counts
        else []
    )

    raw_df = responses.with_parsed_rows(
        responses.extract_fetched_rows(log_df, pages_df, fetches_df.filter("succeeded"))
    )
    raw_df = responses.filter_catalogued_countries(raw_df, countries, source)
    columns = [
        "run_started_at",
        "indicator_code",
        "page",
        "row_pos",
        "row_id",
        responses.COUNTRY_COLUMN[source],
    ]
    return finish_job(
        warehouse, f"read_{source}", raw_df.select(*columns, "row_json"), problems
    )
