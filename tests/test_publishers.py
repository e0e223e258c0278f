"""Tests for live API fetching, using stub publishers that never access the network."""

import io
import json
import re
import urllib.error
import urllib.request
from urllib.parse import parse_qs, urlsplit

import pytest

from plumbline import catalogue
from plumbline.plans.ingest import ingest
from plumbline.sources import publishers, responses
from plumbline.sources.landing import LandedSnapshots
from plumbline.sources.publishers import Publishers, fetch_catalogue
from tests import build
from tests.compare import rows


def test_request_urls_include_country_filter_and_page_size():
    who_url = urlsplit(Publishers().url("who", "A/1", 1, ["AAA", "B'B"]))
    assert who_url.path.endswith("/A%2F1")
    assert parse_qs(who_url.query) == {
        "$filter": ["SpatialDim eq 'AAA' or SpatialDim eq 'B''B'"]
    }
    assert parse_qs(
        urlsplit(Publishers().url("dhs", "B_2", 3, ["AA", "BB"])).query
    ) == {
        "indicatorIds": ["B_2"],
        "countryIds": ["AA,BB"],
        "f": ["json"],
        "perpage": ["1000"],
        "page": ["3"],
    }


@pytest.mark.parametrize(
    ("script", "statuses"),
    [
        ([(200, "{}")], [200]),
        ([(200, '{"value": NaN}'), (200, "{}")], [200, 200]),
        ([None, (200, '{"cut off'), (200, "{}")], [None, 200, 200]),
        ([(503, "{}"), (200, "[]"), (429, ""), (200, "{}")], [503, 200, 429]),
    ],
)
def test_retry_policy_allows_three_attempts_with_5s_delay_and_60s_timeout(
    monkeypatch, script, statuses
):
    delays, stub_responses = [], iter(script)
    monkeypatch.setattr(publishers.time, "sleep", delays.append)

    def transport(url, timeout):
        assert timeout == 60
        if response := next(stub_responses):
            return response
        raise TimeoutError

    assert [
        attempt["status"]
        for attempt in Publishers(transport=transport).attempts("anywhere")
    ] == statuses
    assert delays == [5] * (len(statuses) - 1)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url,
            429,
            "Too Many Requests",
            None,
            io.BytesIO("plus tard, désolé".encode()),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert publishers.http_get("https://publisher.invalid", 1) == (
        429,
        "plus tard, désolé",
    )


def test_fetches_each_page_once_and_does_not_refetch_on_restart(spark, warehouse):
    def transport(url, timeout):
        query = parse_qs(urlsplit(url).query)
        if "page" not in query:
            return (
                (500, "")
                if "COVER" in url
                else (200, json.dumps({"value": [{"Id": 1}]}))
            )
        code = query["indicatorIds"][0]
        page = int(query["page"][0])
        if (code, page) == ("STUNTING", 2):
            raise ConnectionResetError
        # The DEATHS_DHS page count increases during pagination.
        total_pages = {
            "DEATHS_DHS": 3 if page < 3 else 5,
            "STUNTING": 3,
            "UNRULED": None,
        }[code]
        return 200, json.dumps({"TotalPages": total_pages, "Data": [{"DataId": page}]})

    countries, indicators = build.catalogue(spark)
    fetch_args = indicators, countries, warehouse.table("log"), build.RUN_STARTED_AT
    log_df = fetch_catalogue(
        *fetch_args, Publishers(pause_seconds=0, transport=transport)
    )
    fetches_df = responses.summarise_fetches(responses.page_answers(log_df))
    assert rows(fetches_df, "indicator_code", "succeeded", "end_page") == [
        ("COVER", False, 1),
        ("DEATHS", True, 1),
        ("DEATHS_DHS", True, 5),
        ("STUNTING", False, 2),
        ("UNRULED", True, 1),
    ]
    assert log_df.select("response_id").distinct().count() == log_df.count() == 15
    assert rows(fetch_catalogue(*fetch_args, Publishers(transport=None))) == rows(
        log_df
    )


def test_large_crosswalk_is_fetched_in_batches_that_must_all_succeed(spark, warehouse):
    def transport(url, timeout):
        assert len(url) < 2200
        query = parse_qs(urlsplit(url).query)
        if "page" not in query:
            codes = re.findall("'(.*?)'", query["$filter"][0])
            return (
                (500, "")
                if "COVER" in url and "W0777" in codes
                else (200, json.dumps({"value": codes}))
            )
        codes = query["countryIds"][0].split(",")
        page = int(query["page"][0])
        return 200, json.dumps(
            {"TotalPages": 2, "Data": codes[25 * page - 25 : 25 * page]}
        )

    records = [
        {"country_iso3": f"W{n:04}", "country_dhs": f"D{n:04}"} for n in range(1500)
    ]
    countries = build.create_df(spark, "countries", records)
    indicators = build.create_df(spark, "indicators", build.INDICATORS[:3])
    config = Publishers(pause_seconds=0, transport=transport)
    log_df = fetch_catalogue(
        indicators, countries, warehouse.table("log"), build.RUN_STARTED_AT, config
    )
    assert rows(
        ingest(log_df, indicators, warehouse).result,
        "indicator_name",
        "status",
        "row_count",
        "pages",
    ) == [
        ("cover", "failed", None, None),
        ("deaths", "landed", 1500, 30),
        ("deaths_dhs", "landed", 1500, 60),
    ]
    landed_rows = rows(
        LandedSnapshots(warehouse).rows_as_sent("dhs"), "row_pos", "row_json"
    )
    assert landed_rows == [(n + 1, f'"D{n:04}"') for n in range(1500)]


def test_seed_catalogue_is_consistent(spark):
    tables = catalogue.create_seed_tables(spark)
    assert [
        tables[name].count() for name in ("countries", "indicators", "series_pairs")
    ] == [6, 12, 1]
    sources = {name: source for name, source, *_ in catalogue.INDICATORS}
    assert all(
        (sources[dhs], sources[who]) == ("dhs", "who")
        for _, dhs, who in catalogue.SERIES_PAIRS
    )
    assert all(
        (recall is None) == (source == "who")
        for _, source, _, recall, _ in catalogue.INDICATORS
    )
