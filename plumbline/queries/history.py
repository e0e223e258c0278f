"""Queries for fact upserts, version history and revisions across runs."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import progress, revisions
from plumbline.operators.align import align
from plumbline.operators.harmonise import (
    harmonise,
    get_latest_staged_rows,
    build_who_facts,
)
from plumbline.plans import upkeep
from plumbline.queries import shared_sql as sql
from plumbline.queries.facts import build_facts_by_run
from plumbline.schemas import FACT_KEY
from plumbline.sources.inputs import open_inputs
from plumbline.sources.warehouse import Warehouse

AS_OF_DATE = "2025-02-25"


def merge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest run into a copy of the stored facts, and return the merge action for each key."""
    inputs = open_inputs(spark, data_dir)
    incoming = harmonise(
        *get_latest_staged_rows(inputs.who_rows, inputs.dhs_rows),
        inputs.countries,
        inputs.indicators,
    )
    merged = upkeep.merge(
        incoming, Warehouse.in_scratch(spark), start_from=inputs.stored_facts
    )
    return merged.result.select(*FACT_KEY, "value", "ingested_at", "action")


MERGE_FACTS_SQL = f"""
WITH {sql.RUN_FACTS_CTE}, {sql.RUNS_CTE},
standing AS (
    SELECT * FROM (
        SELECT {sql.FACT_COLUMNS}, false AS is_new FROM stored_facts
        UNION ALL SELECT {sql.FACT_COLUMNS}, true FROM run_facts WHERE run_date = (SELECT max(run_date) FROM runs))
    WHERE country_iso3 IS NOT NULL AND year IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY is_new, country_iso3, year, indicator, source ORDER BY value DESC, ingested_at DESC) = 1
)
SELECT country_iso3, year, indicator, source, coalesce(incoming.value, target.value) AS value,
       if(incoming.value = target.value, target.ingested_at, coalesce(incoming.ingested_at, target.ingested_at))
           AS ingested_at,
       CASE WHEN target.value IS NULL THEN 'insert' WHEN incoming.value IS NULL THEN 'kept'
            WHEN incoming.value = target.value THEN 'unchanged' ELSE 'update' END AS action
FROM (FROM standing WHERE is_new) incoming
FULL JOIN (FROM standing WHERE NOT is_new) target USING (country_iso3, year, indicator, source)"""


def run_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts added, revised or withdrawn between consecutive runs."""
    return revisions.change_feed(build_facts_by_run(open_inputs(spark, data_dir)))


# Expand each key to all runs of its indicator, even where absent, and keep rows that differ from the previous run.
_CHANGES_CTE = f"""{sql.RUN_VALUES_CTE},
changes AS (
    SELECT run_date, country_iso3, year, indicator, source, lag(run_date) OVER timeline AS previous_run,
           lag(value) OVER timeline AS old_value, value AS new_value
    FROM (SELECT DISTINCT country_iso3, year, indicator, source FROM run_values)
    JOIN (SELECT DISTINCT indicator, source, run_date FROM run_values) USING (indicator, source)
    LEFT JOIN run_values USING (run_date, country_iso3, year, indicator, source)
    WINDOW timeline AS (PARTITION BY country_iso3, year, indicator, source ORDER BY run_date)
    QUALIFY old_value IS DISTINCT FROM new_value
)"""

RUN_CHANGE_FEED_SQL = f"""
WITH {_CHANGES_CTE}
SELECT run_date, country_iso3, year, indicator, source, previous_run,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       old_value, new_value
FROM changes WHERE previous_run IS NOT NULL"""


def fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each fact with its validity interval (SCD Type 2)."""
    return upkeep.record_history(
        build_facts_by_run(open_inputs(spark, data_dir)), Warehouse.in_scratch(spark)
    ).result


FACT_VERSION_HISTORY_SQL = f"""
WITH {_CHANGES_CTE}
SELECT country_iso3, year, indicator, source, count(new_value) OVER timeline::INT AS version, new_value AS value,
       run_date AS valid_from, lead(run_date) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY country_iso3, year, indicator, source ORDER BY run_date)
QUALIFY new_value IS NOT NULL"""


def facts_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts from each indicator's latest run on or before `AS_OF_DATE`."""
    inputs = open_inputs(spark, data_dir)
    staged = (
        revisions.get_staged_rows_as_of(df, AS_OF_DATE)
        for df in (inputs.who_rows, inputs.dhs_rows)
    )
    return harmonise(*staged, inputs.countries, inputs.indicators)


FACTS_AS_OF_DATE_SQL = f"""
WITH who_then AS (
    FROM who_rows WHERE run_date <= '{AS_OF_DATE}' QUALIFY run_date = max(run_date) OVER (PARTITION BY indicator)
),
dhs_then AS (
    FROM dhs_rows WHERE run_date <= '{AS_OF_DATE}' QUALIFY run_date = max(run_date) OVER (PARTITION BY indicator)
),
{sql.run_facts("who_then", "dhs_then")}
SELECT run_date, {sql.FACT_COLUMNS} FROM run_facts"""


def revision_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revisions to WHO estimates by indicator and era."""
    inputs = open_inputs(spark, data_dir)
    return revisions.summarise_revisions_by_era(
        build_who_facts(inputs.who_rows, inputs.countries)
    )


REVISION_BY_ERA_SQL = f"""
WITH {sql.RUN_VALUES_CTE},
figures AS (
    SELECT indicator, year, arg_min(value, run_date) AS oldest, arg_max(value, run_date) AS newest,
           abs({sql.pct("newest", "oldest")}) AS revision
    FROM run_values WHERE source = 'WHO' GROUP BY indicator, country_iso3, year HAVING count(*) > 1
)
SELECT indicator, {sql.era("year")} AS era, count(*) AS n_figures, count(*) FILTER (oldest <> newest) AS n_revised,
       avg(revision) AS mean_abs_pct, max(revision) AS max_abs_pct
FROM figures GROUP BY ALL"""


def explain_gap_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute run-to-run drift in each pair's mean corrected gap to added or removed surveys and revised values."""
    inputs = open_inputs(spark, data_dir)
    return progress.gap_drift(
        align(build_facts_by_run(inputs), inputs.series_pairs, by=["run_date"])
    )


EXPLAIN_GAP_DRIFT_SQL = f"""
WITH {sql.RUN_FACTS_CTE},
surveys AS (
    SELECT DISTINCT run_date, pair_id, who_indicator AS indicator, country_iso3, year::BIGINT AS survey_year, value AS a
    FROM run_facts JOIN series_pairs ON source = 'DHS' AND dhs_indicator = run_facts.indicator WHERE isfinite(value)
),
windowed AS (
    SELECT surveys.*, list(value ORDER BY value) AS estimates, avg(value) AS b
    FROM surveys JOIN run_facts USING (run_date, indicator, country_iso3)
    WHERE source = 'WHO' AND isfinite(value) AND survey_year - year BETWEEN 0 AND 4
    GROUP BY ALL HAVING count(*) = 5 AND b <> 0
),
places AS (
    SELECT run_date, pair_id, country_iso3, survey_year, estimates, list(a ORDER BY a) AS figures, count(*) AS k,
           sum({sql.pct("a", "b")}) AS total
    FROM windowed GROUP BY ALL
),
comparisons AS (
    SELECT run_date, pair_id, sum(k) AS n_after, sum(total) / sum(k) AS pct_after,
           lag(run_date) OVER runs AS previous_run, lag(sum(total) / sum(k)) OVER runs AS pct_before
    FROM places GROUP BY run_date, pair_id WINDOW runs AS (PARTITION BY pair_id ORDER BY run_date)
    QUALIFY previous_run IS NOT NULL
),
compared AS (
    SELECT comparisons.*, country_iso3, survey_year,
           any_value(places) FILTER (places.run_date = comparisons.run_date) AS later,
           any_value(places) FILTER (places.run_date = previous_run) AS earlier
    FROM comparisons JOIN places
      ON places.pair_id = comparisons.pair_id AND places.run_date IN (comparisons.run_date, previous_run)
    GROUP BY ALL
)
SELECT run_date, pair_id,
       CASE WHEN earlier IS NULL THEN 'entered' WHEN later IS NULL THEN 'left'
            WHEN later.figures <> earlier.figures THEN 'survey_revised'
            WHEN later.estimates <> earlier.estimates THEN 'estimate_revised' END AS cause,
       previous_run, count(*) AS n,
       sum((coalesce(later.total - later.k * pct_before, 0) - coalesce(earlier.total - earlier.k * pct_before, 0))
           / n_after) AS points,
       pct_before, pct_after
FROM compared WHERE cause IS NOT NULL GROUP BY ALL"""
