"""Data quality checks for the fact table: one key uniqueness check and five row-level checks."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.periods import is_valid_year
from plumbline.runtime import materialise_lookup
from plumbline.schemas import FACT_KEY


class RowCheck(NamedTuple):
    """A row-level check, defined by its report name, quarantine reason code and failure predicate.

    If `needs_catalogue` is set, the predicate can also reference the indicator's `is_percent` column.
    """

    name: str
    reason: str
    fails: Callable[[], Column]
    needs_catalogue: bool = False


UNIQUE_KEY_CHECK = "no duplicate country-year-indicator-source"
DUPLICATE_KEY = "duplicate_key"

HAS_VALUE = RowCheck("no null values", "null_value", lambda: F.isnull("value"))
HAS_COUNTRY = RowCheck(
    "no null countries", "null_country", lambda: F.isnull("country_iso3")
)
HAS_YEAR = RowCheck("no null years", "null_year", lambda: F.isnull("year"))
YEAR_RANGE = RowCheck(
    "years within a sane range", "year_range", lambda: ~is_valid_year()
)
PERCENT_RANGE = RowCheck(
    "percentage indicators between 0 and 100",
    "percent_range",
    lambda: F.col("is_percent") & ~F.col("value").between(0, 100),
    needs_catalogue=True,
)
ROW_CHECKS = (HAS_VALUE, HAS_COUNTRY, HAS_YEAR, YEAR_RANGE, PERCENT_RANGE)


def flag_failures(
    facts: DataFrame, indicators: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Add a boolean column per row check, named after its reason code, that is true for failing rows."""
    percent_indicators = indicators.filter("is_percent").select(
        F.col("indicator_name").alias("indicator"), "is_percent"
    )
    failure_flags = [check.fails().alias(check.reason) for check in checks]
    enriched = (
        facts.join(percent_indicators, "indicator", "left")
        if any(check.needs_catalogue for check in checks)
        else facts
    )
    return enriched.select(*facts.columns, *failure_flags)


def check_facts(
    facts: DataFrame, indicators: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Run all checks in a single pass and return one row per check with its `failures` count.

    The uniqueness check counts duplicate keys, not rows.
    """
    totals = _count_failures_by_key(facts, indicators, [], checks).agg(
        *_failure_total_exprs(checks)
    )
    return _build_check_report(totals, [], checks)


def check_runs(
    facts: DataFrame,
    indicators: DataFrame,
    runs: DataFrame,
    checks: Sequence[RowCheck] = ROW_CHECKS,
) -> DataFrame:
    """Return the `check_facts` report and `n_facts` for each `run_date` in `runs`. A run without facts passes."""
    totals = (
        _count_failures_by_key(facts, indicators, ["run_date"], checks)
        .groupBy("run_date")
        .agg(*_failure_total_exprs(checks))
    )
    return _build_check_report(
        runs.join(totals, "run_date", "left"), ["run_date", "n_facts"], checks
    )


def find_duplicate_keys(
    facts: DataFrame, key_cols: Sequence[str] = tuple(FACT_KEY)
) -> DataFrame:
    """Return the keys that occur more than once, treating nulls as equal."""
    return (
        facts.groupBy(*key_cols)
        .agg(_fact_count_expr())
        .filter(F.col("n_facts") > 1)
        .drop("n_facts")
    )


def flag_duplicates(
    facts: DataFrame, key_cols: Sequence[str] = tuple(FACT_KEY)
) -> DataFrame:
    """Add `is_repeated`, which is true for every row with a duplicate key."""
    duplicate_keys = materialise_lookup(find_duplicate_keys(facts, key_cols)).select(
        F.struct(*key_cols).alias("repeated")
    )
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col("repeated")[name]) for name in key_cols)
    )
    return (
        facts.join(duplicate_keys, join_condition, "left")
        .withColumn("is_repeated", F.isnotnull("repeated"))
        .drop("repeated")
    )


def add_failure_reasons(
    facts: DataFrame, indicators: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Add `reasons`: the comma-separated reason codes of the checks a row fails, or null if it passes them all."""
    flagged = flag_failures(
        flag_duplicates(facts), indicators, checks
    ).withColumnRenamed("is_repeated", DUPLICATE_KEY)
    reasons = [DUPLICATE_KEY, *(check.reason for check in checks)]
    joined_reasons = F.concat_ws(
        ",", *(F.when(F.col(reason), reason) for reason in reasons)
    )
    return flagged.select(
        *facts.columns, F.nullif(joined_reasons, F.lit("")).alias("reasons")
    )


def _count_failures_by_key(
    facts: DataFrame,
    indicators: DataFrame,
    group_cols: list[str],
    checks: Sequence[RowCheck],
) -> DataFrame:
    failure_counts = [F.count_if(check.reason).alias(check.reason) for check in checks]
    return (
        flag_failures(facts, indicators, checks)
        .groupBy(*group_cols, *FACT_KEY)
        .agg(_fact_count_expr(), *failure_counts)
    )


def _fact_count_expr() -> Column:
    return F.count("*").alias("n_facts")


def _failure_total_exprs(checks: Sequence[RowCheck]) -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ["n_facts", *(check.reason for check in checks)]
    ]
    return [F.count_if(F.col("n_facts") > 1).alias(DUPLICATE_KEY), *sums]


def _build_check_report(
    totals: DataFrame, id_cols: list[str], checks: Sequence[RowCheck]
) -> DataFrame:
    names_by_reason = {DUPLICATE_KEY: UNIQUE_KEY_CHECK} | {
        check.reason: check.name for check in checks
    }
    failure_counts = [
        F.col(reason).alias(name) for reason, name in names_by_reason.items()
    ]
    report = totals.fillna(0).unpivot(id_cols, failure_counts, "check_name", "failures")
    return report.withColumn("passed", F.col("failures") == 0)
