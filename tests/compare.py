"""Helpers for comparing results, ignoring row order, JSON formatting and floating-point error."""

import contextlib
import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable
from decimal import Context, Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import schemas


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema (column names, order and types) and the same rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"Column {name} is null in other rows."
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                index
                for index, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    collected = frame.select(*columns or frame.columns).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [_sort_key(value) for value in row]
    )


def task_sizes(frame: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the DataFrame's final stage."""
    return list(
        Counter(
            row.task
            for row in frame.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def get_query_plan(frame: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


def get_recent_plans(spark: SparkSession, limit: int = 20) -> list[str]:
    """Return the physical plans of the latest SQL executions. Useful for writes, which have no DataFrame to explain."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(limit)
    )
    return [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by all jobs an action triggers, including checkpoint jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _normalise_table(table: pa.Table) -> pa.Table:
    if "row_json" in table.column_names:
        json_strings = pa.array(
            map(_canonical_json, table["row_json"].to_pylist()), pa.string()
        )
        table = table.drop_columns("row_json").append_column("row_json", json_strings)
    # Round float columns and sort by them last, so that floating-point error cannot change the row order.
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.round(pc.multiply(table[name], 1e7)) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _canonical_json(text: str) -> str:
    """Canonicalise a JSON string, parsing numbers as decimals so that precision loss is detected."""

    def parse_number(token: str) -> dict:
        return {"number": str(Decimal(token).normalize(Context(prec=len(token))))}

    return json.dumps(
        json.loads(text, parse_int=parse_number, parse_float=parse_number),
        sort_keys=True,
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, value)
