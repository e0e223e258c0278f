"""Tests for the CLI commands, the warehouse tables they share and their exit codes."""

import json

import pytest

from plumbline import cli
from tests import build
from tests.build import dhs_page, raw_dhs, raw_who, response
from tests.compare import rows


@pytest.fixture
def command(warehouse):
    return lambda input_dir, *args: cli.main(
        [*args, "--inputs", input_dir, "--warehouse", warehouse.root]
    )


def test_pipeline_runs_end_to_end_from_responses_to_report(
    command, warehouse, tmp_path, capsys
):
    estimates = [raw_who(i) for i in range(5)]
    responses = [
        response("who", "DEATHS", {"value": estimates}),
        dhs_page("DEATHS_DHS", 1, 1, [raw_dhs(4)]),
    ]
    catalogue = {
        "countries": build.COUNTRIES,
        "indicators": build.INDICATORS,
        "series_pairs": build.PAIRS,
    }
    input_dir = build.write_inputs(tmp_path, catalogue | {"api_responses": responses})
    assert command(input_dir, "ingest", "--archived") == 0
    stages = ["load", "transform", "check", "report"]
    for name in (
        *stages,
        "export",
        "mart",
        "quarantine",
        "merge",
        "backfill",
        "history",
    ):
        assert command(input_dir, name) == 0
    report_df = (
        warehouse.table("discrepancy_report")
        .read()
        .filter("section IN ('naive', 'window')")
    )
    assert rows(report_df, "section", "mean_diff") == [("naive", 10), ("window", 8)]
    assert warehouse.table("fact_history").read().count() == 6
    assert "ALAND" in capsys.readouterr().out
    assert cli.main(["match", "1", "7", "--warehouse", warehouse.root]) == 0
    assert rows(
        warehouse.table("shifted_pairs").read(), "shift_years", "who_value"
    ) == [(1, 97.5)]


def test_raw_jobs_read_snapshot_files_from_raw_folder(
    command, warehouse, awkward_dir, tmp_path
):
    build.write_files(
        tmp_path,
        [build.snapshot_file(f"{date}/who/deaths.json", [raw_who(1)]) for date in "ab"],
    )
    expected = [
        ("load", "stg_who", 1),
        ("compact", "raw_archive", 2),
        ("backfill", "backfill_facts", 2),
    ]
    for name, table, n_rows in expected:
        assert command(awkward_dir, name, "--raw-folder", str(tmp_path / "raw")) == 0
        assert warehouse.table(table).read().count() == n_rows


def test_failed_check_exits_with_code_one_and_prints_report(
    command, awkward_dir, capsys
):
    assert command(awkward_dir, "check", "--archived") == 1
    assert "no null years" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["load", "transform", "report", "export", "backfill", "publish"]
)
def test_missing_input_exits_with_code_two(command, tmp_path, name):
    assert command(str(tmp_path), name) == 2


def test_default_catalogue_is_used_only_without_inputs_option(
    spark, command, warehouse, tmp_path
):
    warehouse.table("facts").replace(build.create_df(spark, "stored_facts", []))
    assert cli.main(["check", "--warehouse", warehouse.root]) == 0
    assert command(str(tmp_path / "mistyped"), "check") == 2


def test_query_result_is_written_to_warehouse(command, warehouse, awkward_dir):
    assert command(awkward_dir, "query", "series_holes") == 0
    assert not warehouse.table("answer_series_holes").read().isEmpty()


@pytest.mark.parametrize(
    ("name", "table"), [("new-values", "new_values"), ("gaps", "window_gaps")]
)
def test_stream_processes_input_directories(
    command, warehouse, awkward_inputs, tmp_path, name, table
):
    for source in ("who_rows", "dhs_rows", "countries", "indicators", "series_pairs"):
        awkward_inputs.read(source).write.parquet(str(tmp_path / f"{source}.parquet"))
    assert command(str(tmp_path), "stream", name) == 0
    assert not warehouse.table(table).read().isEmpty()
