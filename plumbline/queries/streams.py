"""Queries that replay the archived tables through the streaming jobs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.queries import shared_sql as sql
from plumbline.sources.inputs import open_inputs
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.facts import FactUpsert, NewValues, QualityMonitor, WindowGaps
from plumbline.streaming.feeds import build_fact_stream, paced_replay, replay
from plumbline.streaming.raw import FetchHealth, PageAssembly, SnapshotFlattener


def stream_snapshot_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw row exactly once as its snapshot file arrives."""
    return SnapshotFlattener(Warehouse.in_scratch(spark)).catch_up(
        replay(open_inputs(spark, data_dir), "snapshot_files")
    )


STREAM_SNAPSHOT_FLATTEN_SQL = (
    f"WITH {sql.FLAT_CTE} SELECT * EXCLUDE (is_latest) FROM flat"
)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, errors and retries per publisher in ten-minute tumbling windows."""
    return FetchHealth(Warehouse.in_scratch(spark)).catch_up(
        replay(open_inputs(spark, data_dir), "api_responses")
    )


STREAM_FETCH_HEALTH_SQL = r"""
SELECT source, to_timestamp(floor(epoch_us(received_at) / 600e6) * 600) AS window_start, count(*) AS n_attempts,
       count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (status IS NULL) AS n_timeouts,
       count(*) FILTER (status >= 400) AS n_http_errors,
       count(*) FILTER (status < 400 AND (json_valid(body) AND regexp_matches(body, '^\s*\{')) IS NOT TRUE)
           AS n_bad_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL"""


def stream_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completion time or pending page of each paginated DHS fetch."""
    return PageAssembly(Warehouse.in_scratch(spark)).catch_up(
        replay(open_inputs(spark, data_dir), "api_responses")
    )


STREAM_PAGE_ASSEMBLY_SQL = f"""
WITH RECURSIVE {sql.FETCHES_CTE}
SELECT run_started_at, indicator_code, pages, n_rows, CASE WHEN NOT succeeded THEN end_page END AS waiting_for,
       CASE WHEN succeeded THEN last_received_at END AS completed_at
FROM fetches WHERE source = 'dhs'"""


def stream_new_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate WHO observations across runs."""
    return NewValues(Warehouse.in_scratch(spark)).catch_up(
        replay(open_inputs(spark, data_dir), "who_rows")
    )


STREAM_NEW_VALUES_SQL = (
    "SELECT DISTINCT * EXCLUDE (ingested_at, run_date) FROM who_rows"
)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert facts and return the latest value for every key seen in any run."""
    return FactUpsert(Warehouse.in_scratch(spark)).catch_up(
        build_fact_stream(open_inputs(spark, data_dir), replay)
    )


STREAM_FACT_UPSERT_SQL = f"""
WITH {sql.RUN_VALUES_CTE}
SELECT country_iso3, year, indicator, source, arg_max(value, run_date) AS value, max(run_date) AS run_date
FROM run_values GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per run and publisher."""
    inputs = open_inputs(spark, data_dir)
    return QualityMonitor(Warehouse.in_scratch(spark), inputs.indicators).catch_up(
        build_fact_stream(inputs, replay)
    )


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.RUN_FACTS_CTE}
SELECT run_date, source, count(*) AS n_facts, count(*) FILTER (copy = 2) AS duplicate_keys,
       count(*) - count(year) AS null_years, count(*) FILTER (year NOT BETWEEN 1930 AND 2030) AS bad_years,
       count(*) FILTER (is_bad_percent) AS bad_percents,
       duplicate_keys + null_years + bad_years + bad_percents = 0 AS passed
FROM (SELECT *, {sql.IS_BAD_PERCENT} AS is_bad_percent,
             row_number() OVER (PARTITION BY run_date, country_iso3, year, indicator, source) AS copy
      FROM run_facts)
GROUP BY run_date, source"""


def stream_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each current DHS value and the trailing five-year average of current WHO values."""
    inputs = open_inputs(spark, data_dir)
    return WindowGaps(Warehouse.in_scratch(spark), inputs.series_pairs).catch_up(
        build_fact_stream(inputs, paced_replay)
    )


STREAM_WINDOW_GAPS_SQL = f"""
WITH standing AS ({STREAM_FACT_UPSERT_SQL})
SELECT pair_id, dhs.country_iso3, dhs.year AS survey_year, dhs.value AS dhs_value, avg(who.value) AS who_window,
       {sql.pct("dhs_value", "who_window")} AS pct
FROM series_pairs
JOIN standing dhs ON dhs.source = 'DHS' AND dhs.indicator = dhs_indicator
JOIN standing who ON who.source = 'WHO' AND who.indicator = who_indicator AND who.country_iso3 = dhs.country_iso3
WHERE dhs.year::BIGINT - who.year BETWEEN 0 AND 4
GROUP BY pair_id, dhs.country_iso3, dhs.year, dhs.value HAVING count(*) = 5"""
