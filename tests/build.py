"""Builders for small test inputs. All countries, codes and figures are synthetic."""

import itertools
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas

FIVE_YEAR_RECALL = "Five years preceding the survey"
TEN_YEAR_RECALL = "Ten years preceding the survey"
INGESTED_AT = "2025-01-06T05:00:00+00:00"
RUN_STARTED_AT = datetime(2025, 1, 6, 5, tzinfo=timezone.utc)

COUNTRIES = [
    {"country_iso3": "AAA", "country_dhs": "AA", "country_name": "Aland"},
    {"country_iso3": "BBB", "country_dhs": "BB", "country_name": 'Béland, "North"'},
    {"country_iso3": "CCC", "country_dhs": "CC", "country_name": "Côte d'Cland"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_response_ids = itertools.count(1)


def create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or a DDL string. Missing keys become null."""
    columns = [
        column.split()
        for column in schemas.INPUT_SCHEMAS.get(schema, schema).split(",")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def create_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_inputs(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in schemas.INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def indicator(
    name: str, source: str, recall_period: str | None = None, is_percent: bool = False
) -> dict:
    identifiers = {
        "indicator_name": name,
        "source": source,
        "indicator_code": name.upper(),
    }
    return identifiers | {"recall_kept": recall_period, "is_percent": is_percent}


INDICATORS = [
    indicator("deaths", "who"),
    indicator("cover", "who", is_percent=True),
    indicator("deaths_dhs", "dhs", FIVE_YEAR_RECALL),
    indicator("stunting", "dhs", "", is_percent=True),
    indicator("unruled", "dhs"),
]
PAIRS = [{"pair_id": 1, "dhs_indicator": "deaths_dhs", "who_indicator": "deaths"}]


def catalogue(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return create_df(spark, "countries", COUNTRIES), create_df(
        spark, "indicators", INDICATORS
    )


def estimate(
    country: str | None, year: int | None, value: float | None, **changes
) -> dict:
    key = {
        "country_iso3": country,
        "country_name": country,
        "year": year,
        "indicator": "deaths",
        "source": "WHO",
    }
    return key | {"value": value, "ingested_at": INGESTED_AT} | changes


def survey(
    country: str | None, year: int | None, value: float | None, **changes
) -> dict:
    return (
        estimate(
            country,
            year,
            value,
            indicator="deaths_dhs",
            source="DHS",
            recall_period=FIVE_YEAR_RECALL,
        )
        | changes
    )


def who_row(**changes) -> dict:
    key = {
        "indicator": "deaths",
        "country_iso3": "AAA",
        "spatial_type": "COUNTRY",
        "year": 2003,
    }
    total = {"sex_dimension": "SEX_BTSX", "dim3": "WEALTHQUINTILE_TOTL", "value": 100.0}
    return (
        key | total | {"ingested_at": INGESTED_AT, "run_date": "2025-01-06"} | changes
    )


def dhs_row(**changes) -> dict:
    key = {
        "indicator": "deaths_dhs",
        "country_dhs": "AA",
        "country_name": "ALAND",
        "year": 2003,
    }
    total = {
        "survey_id": "AA2003",
        "characteristic": "Total",
        "recall_period": FIVE_YEAR_RECALL,
        "value": 110.0,
    }
    return (
        key | total | {"ingested_at": INGESTED_AT, "run_date": "2025-01-06"} | changes
    )


def raw_who(number: int, **changes) -> dict:
    key = {
        "Id": number,
        "SpatialDimType": "COUNTRY",
        "SpatialDim": "AAA",
        "TimeDim": 2000 + number,
    }
    return (
        key
        | {"Dim1": "SEX_BTSX", "NumericValue": 100.5 - number, "Value": "display text"}
        | changes
    )


def raw_dhs(number: int, **changes) -> dict:
    key = {
        "DataId": number,
        "DHS_CountryCode": "AA",
        "CountryName": "ALAND",
        "SurveyYear": 2000 + number,
    }
    return (
        key
        | {
            "CharacteristicLabel": "Total",
            "ByVariableLabel": FIVE_YEAR_RECALL,
            "Value": 110.5 - number,
        }
        | changes
    )


def response(source: str, code: str, body: object, **changes) -> dict:
    """Build a response log record. A body that is neither a string nor None is serialised as JSON."""
    response_id = next(_response_ids)
    started_at = changes.get("run_started_at", RUN_STARTED_AT)
    request = {
        "response_id": response_id,
        "run_started_at": started_at,
        "source": source,
        "indicator_code": code,
        "page": 1,
    }
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    result = {
        "attempt": 1,
        "received_at": started_at + timedelta(seconds=61 * response_id),
        "status": 200,
        "body": text,
    }
    return request | result | changes


def dhs_page(code: str, page: int, total_pages: object, rows: list, **changes) -> dict:
    return response(
        "dhs", code, {"TotalPages": total_pages, "Data": rows}, page=page, **changes
    )


def snapshot_file(path: str, rows: object, **changes) -> dict:
    """Build the snapshot file `raw/<path>`. Envelope metadata is derived from the path unless overridden."""
    _, source, *_, name = path.split("/")
    name = name.partition(".")[0]
    envelope = {
        "source": source,
        "indicator_code": name.upper(),
        "indicator_name": name,
        "ingested_at": INGESTED_AT,
    }
    envelope |= {"row_count": len(rows or []), "rows": rows} | changes
    return text_file(f"raw/{path}", json.dumps(envelope, indent=2))


def text_file(file_path: str, content: str) -> dict:
    return {"file_path": file_path, "modified_at": RUN_STARTED_AT, "content": content}


def write_files(base_dir: Path, files: list[dict]) -> None:
    for file in files:
        path = base_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
