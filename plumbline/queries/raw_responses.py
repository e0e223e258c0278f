"""Queries that read, audit and ingest the API response log."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import raw_audit
from plumbline.plans import audit, ingest
from plumbline.queries import shared_sql as sql
from plumbline.queries.raw_files import TYPED_FIELDS
from plumbline.sources import landing, responses
from plumbline.sources.inputs import open_inputs
from plumbline.sources.warehouse import Warehouse


def read_who_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw WHO rows for the catalogued countries and report failed fetches."""
    inputs = open_inputs(spark, data_dir)
    outcome = ingest.read_publisher(
        inputs.api_responses, inputs.countries, "who", Warehouse.in_scratch(spark)
    )
    return outcome.result.drop("page")


READ_WHO_RESPONSES_SQL = f"""
WITH RECURSIVE {sql.FETCHES_CTE}
SELECT run_started_at, indicator_code, row_pos, {sql.json_integer("element", "Id")} AS row_id,
       {sql.json_text("element", "SpatialDim")} AS country_iso3, element::TEXT AS row_json
FROM fetched WHERE source = 'who' AND country_iso3 IN (SELECT c.country_iso3 FROM countries c)"""


def read_dhs_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw DHS rows for the catalogued countries, deduplicating pages and reporting failed or truncated fetches."""
    inputs = open_inputs(spark, data_dir)
    return ingest.read_publisher(
        inputs.api_responses, inputs.countries, "dhs", Warehouse.in_scratch(spark)
    ).result


READ_DHS_PAGES_SQL = f"""
WITH RECURSIVE {sql.FETCHES_CTE}
SELECT run_started_at, indicator_code, page, row_pos, {sql.json_integer("element", "DataId")} AS row_id,
       {sql.json_text("element", "DHS_CountryCode")} AS country_dhs, element::TEXT AS row_json
FROM fetched WHERE source = 'dhs' AND country_dhs IN (SELECT c.country_dhs FROM countries c)"""


def fetch_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fetch, flagging those that silently dropped or duplicated rows."""
    return raw_audit.fetch_losses(open_inputs(spark, data_dir).api_responses)


FETCH_LOSS_AUDIT_SQL = f"""
WITH RECURSIVE {sql.FETCHES_CTE},
ids AS (
    SELECT run_started_at, source, indicator_code, count(DISTINCT if(source = 'who',
           {sql.json_integer("element", "Id")}, {sql.json_integer("element", "DataId")})) AS ids
    FROM fetched GROUP BY ALL
)
SELECT run_started_at, source, indicator_code, CASE WHEN succeeded THEN n_rows END AS n_rows,
       CASE WHEN succeeded THEN coalesce(ids, 0) END AS n_ids,
       CASE WHEN succeeded THEN {sql.json_integer("first_page", "RecordCount")} END AS promised,
       CASE WHEN NOT succeeded THEN 'failed'
            WHEN n_rows < promised OR {sql.json_text("first_page", "@odata.nextLink")} IS NOT NULL THEN 'short'
            WHEN n_ids < n_rows THEN 'repeated' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS finding
FROM fetches LEFT JOIN ids USING (run_started_at, source, indicator_code)"""


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the response log and return its manifest."""
    inputs = open_inputs(spark, data_dir)
    return ingest.ingest(
        inputs.api_responses, inputs.indicators, Warehouse.in_scratch(spark)
    ).result


INGEST_SNAPSHOT_SQL = f"""
WITH RECURSIVE {sql.LANDED_CTE}
SELECT run_date, source, indicator_code, indicator_name,
       CASE WHEN NOT succeeded THEN 'failed' WHEN n_rows = 0 THEN 'empty' ELSE 'landed' END AS status,
       CASE WHEN succeeded THEN n_rows END AS row_count, CASE WHEN succeeded THEN pages END AS pages,
       CASE WHEN succeeded THEN ingested_at END AS ingested_at
FROM manifest"""


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest job, returning the selected fetch and its row count per run date and indicator."""
    inputs = open_inputs(spark, data_dir)
    manifest = landing.build_manifest(
        responses.page_answers(inputs.api_responses), inputs.indicators
    )
    return manifest.select(
        "run_date", "source", "indicator_name", "run_started_at", "row_count"
    )


INGEST_MANIFEST_SQL = f"""
WITH RECURSIVE {sql.LANDED_CTE}
SELECT run_date, source, indicator_name, CASE WHEN succeeded THEN run_started_at END AS run_started_at,
       CASE WHEN succeeded THEN n_rows END AS row_count
FROM manifest"""


def sink_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and read back the landed raw rows with their provenance."""
    inputs = open_inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    ingest.ingest(inputs.api_responses, inputs.indicators, warehouse)
    return landing.LandedSnapshots(warehouse).read()


SINK_RAW_SNAPSHOT_SQL = f"""
WITH RECURSIVE {sql.LANDED_CTE}
SELECT run_date, source, indicator_code, indicator_name, ingested_at, row_count, page, row_pos,
       element::TEXT AS row_json
FROM landed"""


def ingest_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the response log, audit and export the output, and return a report per run date and indicator."""
    inputs = open_inputs(spark, data_dir)
    tables = inputs.api_responses, inputs.countries, inputs.indicators
    return audit.ingest_and_audit(*tables, Warehouse.in_scratch(spark)).result


INGEST_AND_AUDIT_SQL = f"""
WITH RECURSIVE {sql.LANDED_CTE},
elements AS (SELECT *, source AS folder, indicator_name AS indicator FROM landed),
{sql.STAGED_CTE}, {sql.run_facts("staged_who", "staged_dhs")},
fields AS (
    SELECT run_date, source, indicator_name, page, row_pos, unnest(json_keys(element)) AS field_name,
           unnest(json_type(element, '$.*')) AS kind
    FROM landed WHERE json_type(element) = 'OBJECT'
),
drifted AS (
    SELECT run_date, indicator_name, count(DISTINCT (page, row_pos)) AS n_drifted FROM (
        FROM fields
        QUALIFY run_date = min(run_date) OVER (PARTITION BY source, field_name, {sql.json_kind("kind")})
            AND run_date > min(run_date) OVER (PARTITION BY source))
    GROUP BY ALL
),
lost AS (
    SELECT run_date, indicator AS indicator_name, count(*) FILTER (raw IS NOT NULL AND typed IS NULL) AS n_lost
    FROM ({TYPED_FIELDS}) GROUP BY ALL
),
kept AS (SELECT run_date, indicator AS indicator_name, count(*) AS n_kept FROM run_facts GROUP BY ALL),
arrived AS (SELECT run_date, indicator_name, n_rows AS n FROM manifest WHERE succeeded),
report AS (
    SELECT *, max(CASE WHEN n > 0 THEN run_date END) OVER (PARTITION BY indicator_name ORDER BY run_date) AS filled
    FROM (FROM indicators, (SELECT DISTINCT run_date FROM arrived))
    LEFT JOIN arrived USING (run_date, indicator_name) LEFT JOIN lost USING (run_date, indicator_name)
    LEFT JOIN drifted USING (run_date, indicator_name) LEFT JOIN kept USING (run_date, indicator_name)
)
SELECT run_date, indicator_name, source,
       CASE WHEN n > 0 THEN 'fresh' WHEN n = 0 THEN 'empty' WHEN filled IS NOT NULL THEN 'stale' ELSE 'never' END
           AS status,
       filled AS last_filled_run, coalesce(n, 0) AS n_rows, coalesce(n_lost, 0) AS n_lost,
       coalesce(n_drifted, 0) AS n_drifted, coalesce(n_kept, 0) AS n_kept
FROM report"""
