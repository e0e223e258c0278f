"""Transform staged rows into candidate facts and publish them only if all quality checks pass.

`candidate_facts` always holds the latest build, for debugging. `facts` holds the last successful build.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators import quality
from plumbline.operators.harmonise import harmonise, run_dates, get_staged_rows_for_run
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import run_concurrently
from plumbline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def build_facts(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    warehouse: Warehouse,
    upstream_problems: Sequence[str] = (),
) -> Outcome:
    """Harmonise, validate and publish one run's staged rows, and return the candidate facts.

    Nothing is published if a check fails or an upstream stage reported problems.
    """
    candidate_table = warehouse.table("candidate_facts")
    facts = candidate_table.replace(
        harmonise(who_rows, dhs_rows, countries, indicators)
    )
    check_outcome, counts_by_source, _ = run_concurrently(
        warehouse.spark,
        lambda: _run_checks(facts, indicators, warehouse),
        lambda: dict(sorted(facts.groupBy("source").count().collect())),
        lambda: warehouse.table("dim_country").replace(countries),
    )
    logger.info("Built %d facts: %s", sum(counts_by_source.values()), counts_by_source)
    problems = [*upstream_problems, *check_outcome.problems]
    if not problems:
        warehouse.table("facts").adopt(candidate_table)
    return finish_job(warehouse, "transform", facts, problems)


def run_quality_gate(
    facts: DataFrame, indicators: DataFrame, warehouse: Warehouse
) -> Outcome:
    """Run all quality checks on a fact table, then write and return the report. Any failed check fails the run."""
    check_outcome = _run_checks(facts, indicators, warehouse)
    return finish_job(warehouse, "check", check_outcome.result, check_outcome.problems)


def publish_last_good_run(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    warehouse: Warehouse,
) -> Outcome:
    """Validate every run in a staged archive and publish the latest one that passes.

    The result shows which run would have been published as of each run date. All runs are validated in one pass,
    and only the latest passing run's facts are written. The job fails if that is not the latest run.
    """
    facts = harmonise(who_rows, dhs_rows, countries, indicators)
    checks = warehouse.table("run_checks").replace(
        quality.check_runs(facts, indicators, run_dates(who_rows, dhs_rows))
    )
    last_good = F.max(F.when(F.col("passed"), F.struct("run_date", "n_facts"))).over(
        Window.orderBy("run_date")
    )
    runs = (
        checks.groupBy("run_date", "n_facts")
        .agg(
            F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
            F.bool_and("passed").alias("passed"),
        )
        .withColumns(
            {
                "published_run": last_good["run_date"],
                "published_facts": last_good["n_facts"],
            }
        )
    )
    latest_run, published_run = runs.agg(
        F.max("run_date"), F.max("published_run")
    ).first()
    if published_run is not None:
        valid_facts = harmonise(
            *get_staged_rows_for_run(who_rows, dhs_rows, published_run),
            countries,
            indicators,
        )
        warehouse.table("facts").replace(valid_facts)
        logger.info("Published the facts of %s.", published_run)
    problems = (
        []
        if latest_run == published_run
        else [f"run {latest_run} failed its checks; table run_checks says how"]
    )
    return finish_job(warehouse, "publish", runs, problems)


def _run_checks(
    facts: DataFrame, indicators: DataFrame, warehouse: Warehouse
) -> Outcome:
    report = warehouse.table("check_report").replace(
        quality.check_facts(facts, indicators)
    )
    checks = report.collect()
    for check in checks:
        logger.info(
            "Check '%s': %s", check.check_name, "passed" if check.passed else "failed"
        )
    problems = [
        f"check '{check.check_name}' has {check.failures} failures"
        for check in checks
        if not check.passed
    ]
    return Outcome(report, tuple(problems))
