"""Fetch the indicator catalogue from the live publisher APIs into a response log.

Requests are sent from executors and every attempt is logged, so downstream stages treat live and recorded
runs identically. Each batch of requests is persisted before the next is planned from it: first page 1 of
every query, then the remaining pages reported by the responses. A restart with the same start time requests
only the pages that are still missing.
"""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.operators.large_groups import with_global_row_number
from plumbline.runtime import DOCUMENT_SETTINGS, materialise, apply_default_settings
from plumbline.schemas import PUBLISHERS
from plumbline.sources import responses
from plumbline.sources.responses import PAGINATION_KEY
from plumbline.sources.warehouse import Table

# Public API endpoints, with defaults for page size, retry delay, timeout and concurrency.
WHO_URL = "https://ghoapi.azureedge.net/api"
DHS_URL = "https://api.dhsprogram.com/rest/dhs"
PAGE_ROWS = 1000
PAUSE_SECONDS = 5
TIMEOUT_SECONDS = 60
CONNECTIONS = 8

# Country codes are sent in the URL. This limit keeps it below the 2,000 characters that every server accepts.
COUNTRIES_PER_REQUEST = 50
# Maximum pages per query in one batch, whatever the reported page count; later batches fetch the rest.
PAGES_PER_BATCH = 500

# Takes a URL and a timeout; returns the status and the body, or raises OSError if no response is received.
Transport = Callable[[str, float], tuple[int, str]]

_ATTEMPT_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("indicator_code", pa.string()),
        ("country_group", pa.int32()),
        ("page", pa.int32()),
        ("attempt", pa.int32()),
        ("received_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)
_REQUEST_KEY = ["source", "indicator_code", "country_group", "page"]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. This is the default transport."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class Publishers:
    """API endpoints and request settings. `connections` is the maximum number of concurrent requests."""

    who_url: str = WHO_URL
    dhs_url: str = DHS_URL
    pause_seconds: float = PAUSE_SECONDS
    timeout_seconds: float = TIMEOUT_SECONDS
    connections: int = CONNECTIONS
    countries_per_request: int = COUNTRIES_PER_REQUEST
    transport: Transport = http_get

    def url(
        self, source: str, indicator_code: str, page: int, country_codes: list[str]
    ) -> str:
        """Build the URL for one page. Countries are filtered server-side to keep responses small."""
        if source == "who":
            country_filter = " or ".join(
                "SpatialDim eq '{}'".format(code.replace("'", "''"))
                for code in country_codes
            )
            return f"{self.who_url}/{quote(indicator_code, safe='')}?$filter={quote(country_filter)}"
        query = {"indicatorIds": indicator_code, "countryIds": ",".join(country_codes)}
        return f"{self.dhs_url}/data?{urlencode(query)}&f=json&perpage={PAGE_ROWS}&page={page}"

    def attempts(self, url: str) -> Iterator[dict]:
        """Request `url` until the response is valid or retries are exhausted, yielding every attempt."""
        for attempt in range(1, responses.MAX_ATTEMPTS + 1):
            if attempt > 1:
                time.sleep(self.pause_seconds)
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, http.client.HTTPException):
                status = body = None
            yield {
                "attempt": attempt,
                "received_at": datetime.now(timezone.utc),
                "status": status,
                "body": body,
            }
            if _is_valid_response(status, body):
                return


def fetch_catalogue(
    indicators: DataFrame,
    countries: DataFrame,
    log_table: Table,
    started_at: datetime,
    config: Publishers = Publishers(),
) -> DataFrame:
    """Fetch every indicator for the given countries, append this run's attempts to `log_table`, and return them."""
    if countries.isEmpty():
        raise ValueError("A request must name at least one country.")
    country_groups = _build_country_groups(countries, config.countries_per_request)
    run_id = started_at.astimezone(timezone.utc).isoformat()
    batch_parts = [part for part in log_table.parts() if part.startswith(f"{run_id} ")]

    def send_batch(requests: DataFrame) -> None:
        batch_parts.append(f"{run_id} wave {len(batch_parts) + 1}")
        log_table.put(
            batch_parts[-1],
            _send_requests(
                requests.join(country_groups, ["source", "country_group"]),
                started_at,
                config,
            ),
        )

    if not batch_parts:
        queries = (
            indicators.select("source", "indicator_code")
            .distinct()
            .join(country_groups.drop("codes"), "source")
        )
        send_batch(queries.withColumn("page", F.lit(1)))
    while not (requests := _get_pending_pages(log_table.read(batch_parts))).isEmpty():
        send_batch(requests)
    return log_table.read(batch_parts)


def _build_country_groups(countries: DataFrame, group_size: int) -> DataFrame:
    """Split the crosswalk into groups of at most `group_size`, as (source, country_group, codes) per publisher."""
    numbered = with_global_row_number(
        countries, list(responses.COUNTRY_COLUMN.values())
    )
    grouped = numbered.groupBy(
        F.floor((F.col("position") - 1) / group_size).cast("int").alias("country_group")
    ).agg(
        *(
            F.sort_array(F.collect_list(name)).alias(source)
            for source, name in responses.COUNTRY_COLUMN.items()
        )
    )
    return materialise(
        grouped.unpivot("country_group", list(PUBLISHERS), "source", "codes")
    )


def _get_pending_pages(run_log: DataFrame) -> DataFrame:
    """Return the pages to fetch for each paginated query whose next page has not been requested yet."""
    queries = responses.summarise_fetches(
        responses.page_answers(run_log.where(F.col("source") == "dhs")),
        by=PAGINATION_KEY,
    )
    first_page = F.col("end_page")
    last_page = F.ceil(
        F.least("announced_pages", first_page + PAGES_PER_BATCH - 1)
    ).cast("int")
    pending = queries.where(first_page > F.col("last_requested"))
    return pending.withColumn(
        "page", F.explode(F.sequence(first_page, last_page))
    ).select(*_REQUEST_KEY)


def _send_requests(
    requests: DataFrame, started_at: datetime, config: Publishers
) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                url = config.url(
                    request["source"],
                    request["indicator_code"],
                    request["page"],
                    request["codes"],
                )
                log_rows = [request | attempt for attempt in config.attempts(url)]
                yield pa.RecordBatch.from_pylist(log_rows, _ATTEMPT_SCHEMA)

    apply_default_settings(requests.sparkSession, DOCUMENT_SETTINGS)
    repartitioned = requests.repartition(config.connections, *_REQUEST_KEY)
    attempts = repartitioned.mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
    )
    run_attempts = attempts.select(F.lit(started_at).alias("run_started_at"), "*")
    return run_attempts.select(
        F.xxhash64(*PAGINATION_KEY, "page", "attempt").alias("response_id"), "*"
    )


def _is_valid_response(status: int | None, body: str | None) -> bool:
    if status is None or status >= responses.FIRST_ERROR_STATUS or body is None:
        return False
    try:
        # Python would accept NaN and Infinity, which are not valid JSON; int() rejects them.
        return isinstance(json.loads(body, parse_constant=int), dict)
    except ValueError:
        return False
