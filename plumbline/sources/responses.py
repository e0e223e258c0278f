"""From a log of HTTP attempts to the rows that each fetch delivered.

A *fetch* asks one publisher for one indicator in one run. A page's *answer* is its first usable response.
Page 1 is always needed, and a DHS page that has rows and announces more makes the next one needed. A fetch
fails if a needed page has no answer. A live fetch for many countries asks for them in groups, and logs the
`country_group`, from 0. Each group is then a *chain* of pages by these rules, and the fetch needs them all.

Which pages count is worked out on a few numbers per page. Only then are the chosen bodies unpacked, each
on its own, so even the largest fetch is never gathered in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import raw_json
from plumbline.runtime import (
    broadcast_if_small,
    get_cpu_bound_partition_count,
    materialise,
)
from plumbline.schemas import PUBLISHERS

FETCH_KEY = ["run_started_at", "source", "indicator_code"]
PAGINATION_KEY = [*FETCH_KEY, "country_group"]
MAX_ATTEMPTS = 3
FIRST_ERROR_STATUS = 400

# Where each publisher puts its rows, and which fields of a row identify it and its country.
ROWS_FIELD = {"who": "value", "dhs": "Data"}
ID_FIELD = {"who": "Id", "dhs": "DataId"}
COUNTRY_FIELD = {"who": "SpatialDim", "dhs": "DHS_CountryCode"}
COUNTRY_COLUMN = {"who": "country_iso3", "dhs": "country_dhs"}


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add `payload`: the body's paging fields and its rows, unread; null unless it is one JSON object."""
    values = ["TotalPages", "RecordCount", "@odata.nextLink"]
    arrays = list(ROWS_FIELD.values())
    return raw_json.parse_object(
        responses, "body", "payload", values, arrays, raw_json.EMPTY_STRUCT_ARRAY_TYPE
    )


def summarise_responses(responses: DataFrame) -> DataFrame:
    """Reduce each response to its fetch, its page and a small `answer`, which is null if it is unusable."""
    payload = F.col("payload")
    is_usable = (
        (F.col("attempt") <= MAX_ATTEMPTS)
        & (F.col("status") < FIRST_ERROR_STATUS)
        & payload.isNotNull()
    )
    answer = F.struct(
        "attempt",
        "response_id",
        "received_at",
        F.coalesce(F.array_size(_payload_rows()), F.lit(0)).alias("n_rows"),
        raw_json.number_or_null(payload["TotalPages"]).alias("total_pages"),
        raw_json.integer_or_null(payload["RecordCount"]).alias("promised"),
        raw_json.string_or_null(payload["@odata.nextLink"])
        .isNotNull()
        .alias("has_next_link"),
    )
    parsed = parse_bodies(responses.filter(F.col("source").isin(*PUBLISHERS)))
    group = F.col("country_group") if "country_group" in responses.columns else F.lit(0)
    described = parsed.withColumns(
        {"country_group": F.zeroifnull(group), "answer": F.when(is_usable, answer)}
    )
    return described.select(*PAGINATION_KEY, "page", "answer")


def deduplicate_responses(described: DataFrame) -> DataFrame:
    """One row per requested page with its first answer. Applying it to its own output changes nothing."""
    return described.groupBy(*PAGINATION_KEY, "page").agg(
        F.min("answer").alias("answer")
    )


def page_answers(responses: DataFrame) -> DataFrame:
    """The `first_answers` of a whole log, computed once because everything else is derived from them."""
    return materialise(deduplicate_responses(summarise_responses(responses)))


def summarise_fetches(
    answers: DataFrame, by: Sequence[str] = tuple(FETCH_KEY)
) -> DataFrame:
    """One row per fetch, or per chain: whether it `succeeded`, its `end_page`, and what it read up to there.

    `ended_early` marks an empty page before the announced last one. `ingested_at` is when the last page was
    answered, `last_received_at` when the slowest was. `end_pages` has the end of each of its chains.
    """
    page, answer = F.col("page"), F.col("answer")
    first, last = (F.when(page == number, answer) for number in (1, F.col("end_page")))
    read = F.when(page.between(1, F.col("end_page")), answer)
    return (
        answers.join(_find_end_pages(answers), PAGINATION_KEY)
        .groupBy(*by)
        .agg(
            F.bool_and("succeeded").alias("succeeded"),
            F.coalesce(
                F.min(F.when(~F.col("succeeded"), F.col("end_page"))), F.max("end_page")
            ).alias("end_page"),
            F.sort_array(F.collect_set(F.struct("country_group", "end_page")))[
                "end_page"
            ].alias("end_pages"),
            F.count(read).cast("int").alias("pages"),
            F.zeroifnull(F.sum(read["n_rows"])).alias("n_rows"),
            F.try_sum(first["promised"]).alias("promised"),
            F.bool_or(first["has_next_link"]).alias("has_next_link"),
            (F.count_if(last.isNotNull() & _has_more_pages()) > 0).alias("ended_early"),
            F.max(read["total_pages"]).alias("announced_pages"),
            F.max(page).alias("last_requested"),
            F.max(last["received_at"]).alias("ingested_at"),
            F.max(read["received_at"]).alias("last_received_at"),
        )
    )


def extract_fetched_rows(
    responses: DataFrame, answers: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Each element that the given successful fetches read, as the text `row_json`, with those fetches' columns.

    Pages are numbered through all chains of a fetch. Only the chosen bodies are shuffled, to drop copies of their
    log rows, as long as their ids are few enough to broadcast.
    """
    page = F.col("page")
    group = F.col("country_group")
    earlier_pages = F.aggregate(
        F.slice("end_pages", 1, group), F.lit(0), lambda total, pages: total + pages
    )
    chosen = materialise(
        answers.select(*PAGINATION_KEY, "page", "answer.response_id")
        .join(fetches, FETCH_KEY)
        .filter(page.between(1, F.get("end_pages", group)))
        .withColumn("page", page + earlier_pages)
        .drop("country_group", "end_pages")
    )
    bodies = responses.filter(F.col("status") < FIRST_ERROR_STATUS).select(
        "response_id", "body"
    )
    # Compressed bodies look small enough to broadcast, or for one task, long after they have ceased to be.
    picked = (
        bodies.join(
            broadcast_if_small(chosen.select("response_id")), "response_id", "left_semi"
        )
        .repartition(
            get_cpu_bound_partition_count(responses.sparkSession), "response_id"
        )
        .dropDuplicates(["response_id"])
        .hint("merge")
        .join(chosen, "response_id")
    )
    texts = raw_json.extract_raw_elements(
        "body", _by_source({source: F.lit(name) for source, name in ROWS_FIELD.items()})
    )
    return raw_json.explode_elements(picked, texts, "row_json").drop("body")


def with_parsed_rows(rows: DataFrame) -> DataFrame:
    """Add to `fetched_rows` the VARIANT `row` and the publisher's `row_id`."""
    row_id = _by_source(
        {source: raw_json.get_field("row", name) for source, name in ID_FIELD.items()}
    )
    return raw_json.parse_value(rows, "row_json", "row").withColumn(
        "row_id", raw_json.integer_or_null(row_id)
    )


def filter_catalogued_countries(
    rows: DataFrame, countries: DataFrame, source: str
) -> DataFrame:
    """Keep one publisher's raw rows whose country code is in the crosswalk, and add that code."""
    code = COUNTRY_COLUMN[source]
    coded = rows.withColumn(
        code,
        raw_json.evaluate_once(
            raw_json.string_or_null(raw_json.get_field("row", COUNTRY_FIELD[source]))
        ),
    )
    return coded.join(countries.select(code), code, "left_semi")


def _find_end_pages(answers: DataFrame) -> DataFrame:
    """A chain ends at the lowest page that does not lead on to another, and succeeds if that is answered.

    Only page 1, a requested page or the page after one can be the end, so these candidates are grouped
    instead of walking the chain.
    """
    page = F.col("page").cast("bigint")
    leads_on = ((F.col("answer.n_rows") > 0) & _has_more_pages()).eqNullSafe(True)
    is_own = F.col("candidate") == page
    return (
        answers.withColumn("candidate", F.explode(F.array(F.lit(1), page, page + 1)))
        .filter(F.col("candidate") >= 1)
        .groupBy(*PAGINATION_KEY, "candidate")
        .agg(
            F.bool_or(is_own & F.isnotnull("answer")).alias("answered"),
            F.bool_or(is_own & leads_on).alias("leads"),
        )
        .filter(~F.col("leads"))
        .groupBy(*PAGINATION_KEY)
        .agg(
            F.min("candidate").cast("int").alias("end_page"),
            F.min_by("answered", "candidate").alias("succeeded"),
        )
    )


def _by_source(choices: dict[str, Column]) -> Column:
    return F.when(F.col("source") == "who", choices["who"]).otherwise(choices["dhs"])


def _payload_rows() -> Column:
    return _by_source(
        {source: F.col("payload")[name] for source, name in ROWS_FIELD.items()}
    )


def _has_more_pages() -> Column:
    return (F.col("source") == "dhs") & (F.col("answer.total_pages") > F.col("page"))
