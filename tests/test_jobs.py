"""Tests for batch job outputs and their handling of reruns, bad data and interruptions."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from plumbline.operators import quality, revisions
from plumbline.plans import (
    audit,
    backfill,
    ingest,
    lineage,
    load,
    refresh,
    transform,
    upkeep,
)
from plumbline.queries.facts import build_facts_by_run
from plumbline.sources.landing import LandedSnapshots
from plumbline.sources.snapshots import FileSnapshots
from plumbline.sources.warehouse import RUN_LOG
from tests import build
from tests.build import (
    dhs_page,
    estimate,
    create_df,
    raw_dhs,
    raw_who,
    response,
    snapshot_file,
    text_file,
    who_row,
)
from tests.compare import assert_same_table, rows
from tests.faults import Stop, stopping_before_commit

EVENING = build.RUN_STARTED_AT + timedelta(hours=15)
NEXT_WEEK = build.RUN_STARTED_AT + timedelta(days=7)
GOOD_RUN = [
    response("who", "DEATHS", {"value": [raw_who(1, Novel=None), raw_who(2)]}),
    dhs_page("DEATHS_DHS", 1, 2, [raw_dhs(1)]),
    dhs_page("DEATHS_DHS", 2, 2, [raw_dhs(2)]),
]


@pytest.fixture
def land(spark, warehouse):
    def run_ingest(responses, **options):
        return ingest.ingest(
            create_df(spark, "api_responses", responses),
            build.catalogue(spark)[1],
            warehouse,
            **options,
        )

    return run_ingest


@pytest.fixture
def run_refresh(spark, warehouse):
    return lambda responses: refresh.refresh(
        create_df(spark, "api_responses", responses), *build.catalogue(spark), warehouse
    )


def test_ingest_writes_selected_source_unchanged_with_provenance(land, warehouse):
    who_response = GOOD_RUN[0] | {
        "received_at": build.RUN_STARTED_AT + timedelta(days=1, microseconds=50)
    }
    assert not land([who_response, *GOOD_RUN[1:]], sources=["who"]).failed
    landed_df = LandedSnapshots(warehouse).read(["2025-01-06"])
    expected = [list(raw_who(1, Novel=None).items()), list(raw_who(2).items())]
    assert [
        list(json.loads(row_json).items())
        for _, row_json in rows(landed_df, "row_pos", "row_json")
    ] == expected
    assert set(
        rows(
            landed_df,
            "source",
            "indicator_code",
            "indicator_name",
            "ingested_at",
            "row_count",
        )
    ) == {("who", "DEATHS", "deaths", "2025-01-07T05:00:00.000050+00:00", 2)}


def test_same_day_rerun_overwrites_only_its_own_indicators_even_when_empty(
    land, warehouse, caplog
):
    land(GOOD_RUN)
    assert rows(
        land([response("who", "DEATHS", {}, run_started_at=EVENING)]).result, "status"
    ) == [("empty",)]
    assert "without rows" in caplog.text and "deaths (2025-01-06)" in caplog.text
    # Replaying the earlier run must not restore the overwritten rows or duplicate the others.
    land(GOOD_RUN)
    assert rows(LandedSnapshots(warehouse).read(), "indicator_name", "page") == [
        ("deaths_dhs", 1),
        ("deaths_dhs", 2),
    ]


def test_failed_fetch_writes_no_rows_and_is_logged_as_failed_run(
    spark, land, warehouse
):
    land(GOOD_RUN)
    rows_before = rows(LandedSnapshots(warehouse).read())
    outcome = land([dhs_page("DEATHS_DHS", 1, 2, [raw_dhs(9)], run_started_at=EVENING)])
    assert outcome.failed and rows(outcome.result, "status", "row_count") == [
        ("failed", None)
    ]
    assert rows(LandedSnapshots(warehouse).read()) == rows_before
    run_log_df = spark.read.json(warehouse.path(RUN_LOG))
    assert [status for _, status in rows(run_log_df, "finished_at", "status")] == [
        "succeeded",
        "failed",
    ]


def test_read_publisher_reports_incomplete_fetches(awkward_inputs, warehouse):
    assert ingest.read_publisher(
        awkward_inputs.api_responses, awkward_inputs.countries, "dhs", warehouse
    ).failed
    assert rows(
        warehouse.table("dhs_fetch_problems").read(),
        "indicator_code",
        "page",
        "problem",
    ) == [
        ("STUNTING", 2, "ended_early"),
        ("UNRULED", 1, "unanswered"),
        ("UNRULED", 2, "unanswered"),
    ]


def test_load_overwrites_both_staging_tables_from_latest_snapshot_only(
    tmp_path, warehouse, caplog
):
    build.write_files(
        tmp_path, [snapshot_file("2025-01-06/dhs/deaths_dhs.json", [raw_dhs(1)])]
    )
    assert not load.load_folder(str(tmp_path / "raw"), warehouse).failed
    dhs_schema = load.read_staging_tables(warehouse)[1].schema

    newer_files = [
        snapshot_file("2025-01-13/who/deaths.json", [raw_who(1)] * 2),
        text_file("raw/2025-01-13/who/x.json", ""),
    ]
    build.write_files(tmp_path, newer_files)
    outcome = load.load_folder(str(tmp_path / "raw"), warehouse)
    assert outcome.failed and rows(outcome.result) == [
        ("stg_who", "deaths", 2, 2, 2, 2001, 2001)
    ]
    assert (
        "stg_dhs is empty" in caplog.text
        and load.read_staging_tables(warehouse)[1].schema == dhs_schema
    )
    assert rows(warehouse.table("load_broken_files").read(), "file_path") == [
        ("raw/2025-01-13/who/x.json",)
    ]


@pytest.mark.parametrize(
    "bad_run",
    [
        [response("who", "DEATHS", {"value": [raw_who(1), raw_who(1)]})],
        [
            response("who", "DEATHS", {"value": [raw_who(1)]}),
            response("who", "COVER", "", status=500),
        ],
        [response("who", "DEATHS", "", status=500)],
    ],
    ids=["failed check", "one failed fetch", "only failed fetches"],
)
def test_failed_refresh_preserves_published_facts(run_refresh, warehouse, bad_run):
    good_outcome = run_refresh(GOOD_RUN)
    bad_outcome = run_refresh(
        [attempt | {"run_started_at": NEXT_WEEK} for attempt in bad_run]
    )
    assert (
        not good_outcome.failed
        and bad_outcome.failed
        and not bad_outcome.result.isEmpty()
    )
    assert rows(warehouse.table("facts").read()) == rows(good_outcome.result)


def test_refresh_fails_when_same_day_rerun_fails(run_refresh):
    run_refresh(GOOD_RUN)
    assert run_refresh(
        [response("who", "DEATHS", "", status=500, run_started_at=EVENING)]
    ).failed


def test_refresh_recovers_from_interruption_at_each_stage(run_refresh, warehouse):
    for table in ("raw_manifest", "stg_dhs", "check_report"):
        with stopping_before_commit(table), pytest.raises(Stop):
            run_refresh(GOOD_RUN)
        assert not warehouse.table("facts").exists()
    assert not run_refresh(GOOD_RUN).failed
    assert rows(warehouse.table("facts").read(), "source", "year", "value") == [
        ("DHS", 2001, 109.5),
        ("DHS", 2002, 108.5),
        ("WHO", 2001, 99.5),
        ("WHO", 2002, 98.5),
    ]


def test_last_passing_run_remains_published(spark, warehouse):
    staged_rows = [
        who_row(run_date="1", value=1.0),
        who_row(run_date="2", value=2.0),
        who_row(run_date="3", year=None),
    ]
    archive_dfs = create_df(spark, "who_rows", staged_rows), create_df(
        spark, "dhs_rows", []
    )
    outcome = transform.publish_last_good_run(
        *archive_dfs, *build.catalogue(spark), warehouse
    )
    assert outcome.failed and rows(outcome.result, "run_date", "published_run") == [
        ("1", "1"),
        ("2", "2"),
        ("3", "2"),
    ]
    assert rows(warehouse.table("facts").read(), "value") == [(2.0,)]
    assert warehouse.table("run_checks").read().count() == 3 * 6


def test_backfill_resumes_after_interruption_and_reprocesses_only_changed_or_requested_runs(
    spark, warehouse
):
    def run_backfill(*values, **options):
        files = [
            snapshot_file(f"{day}/who/deaths.json", [raw_who(1, NumericValue=x)])
            for day, x in zip("ab", values)
        ]
        snapshots = FileSnapshots(create_df(spark, "snapshot_files", files))
        partitions_before = warehouse.table("backfill_facts").parts()
        outcome = backfill.backfill(
            snapshots, *build.catalogue(spark), warehouse, **options
        )
        assert rows(outcome.result, "run_date", "value") == list(zip("ab", values))
        return [
            date
            for date, path in warehouse.table("backfill_facts").parts().items()
            if path != partitions_before[date]
        ]

    with stopping_before_commit("backfill_checks", after=1), pytest.raises(Stop):
        run_backfill(1, 1, runs_per_step=1)
    assert (
        run_backfill(1, 1),
        run_backfill(2, 1),
        run_backfill(2, 1, redo=["b"]),
        run_backfill(2, 1),
    ) == (["b"], ["a"], ["b"], [])
    assert warehouse.table("backfill_checks").read().count() == 2 * 6


def test_backfill_recomputes_facts_after_rule_change(spark, warehouse):
    raw_rows = [raw_dhs(1), raw_dhs(2, ByVariableLabel=build.TEN_YEAR_RECALL)]
    snapshots = FileSnapshots(
        create_df(
            spark, "snapshot_files", [snapshot_file("a/dhs/deaths_dhs.json", raw_rows)]
        )
    )
    countries_df, indicators_df = build.catalogue(spark)
    for recall, expected_years in (
        (build.FIVE_YEAR_RECALL, [(2001,)]),
        (build.TEN_YEAR_RECALL, [(2002,)]),
        (None, []),
    ):
        rules_df = indicators_df.withColumn("recall_kept", F.lit(recall).cast("string"))
        assert (
            rows(
                backfill.backfill(snapshots, countries_df, rules_df, warehouse).result,
                "year",
            )
            == expected_years
        )


def test_ingest_preserves_numeric_literals_exactly(land, warehouse):
    json_rows = [
        '{"Id": 1,  "NumericValue": 12.345678901234567891, "High": 1e400, "Low": -0.0}',
        '"\\ud800"',
        "null",
    ]
    land(
        [
            response(
                "who",
                "DEATHS",
                f'{{"value": [], "value": [ {" , ".join(json_rows)} ] }}',
            )
        ]
    )
    assert rows(LandedSnapshots(warehouse).read(), "row_pos", "row_json") == list(
        enumerate(json_rows, 1)
    )


def test_gap_lineage_includes_five_estimates_and_all_duplicate_survey_rows(
    spark, warehouse
):
    estimates = [raw_who(9, Dim1="SEX_MLE"), *map(raw_who, range(6))]
    files = [
        snapshot_file("a/who/deaths.json", estimates),
        snapshot_file("a/dhs/deaths_dhs.json", [raw_dhs(2), raw_dhs(4), raw_dhs(4)]),
        snapshot_file("b/dhs/deaths_dhs.json", [raw_dhs(4)]),
        text_file("raw/b/who/deaths.json", ""),
    ]
    inputs = FileSnapshots(create_df(spark, "snapshot_files", files)), *build.catalogue(
        spark
    )
    outcome = lineage.trace(
        *inputs, create_df(spark, "series_pairs", build.PAIRS), warehouse
    )
    assert rows(outcome.result, "run_date", "role", "row_pos", "year") == [
        *(("a", "estimate", i + 2, 2000 + i) for i in range(5)),
        ("a", "survey", 2, 2004),
        ("a", "survey", 3, 2004),
    ]
    lineage_rows = rows(
        outcome.result.filter("role = 'estimate'"), "row_pos", "row_json"
    )
    assert [json.loads(row_json) for _, row_json in lineage_rows] == estimates[1:6]
    assert outcome.failed and rows(
        warehouse.table("trace_broken_files").read(), "run_date"
    ) == [("b",)]


def test_quarantine_splits_facts_and_clean_rows_pass_checks(awkward_inputs, warehouse):
    facts_df = awkward_inputs.stored_facts
    indicators_df = awkward_inputs.indicators
    quarantined_df = upkeep.quarantine(facts_df, indicators_df, warehouse).result
    clean_df = warehouse.table("clean_facts").read()
    assert_same_table(clean_df.unionByName(quarantined_df.drop("reasons")), facts_df)
    assert set(rows(quality.check_facts(clean_df, indicators_df), "passed")) == {
        (True,)
    }


def test_merge_is_atomic_and_idempotent(spark, warehouse):
    stored_facts = [
        estimate("AAA", year, 1.0, value_low=0.5) for year in (2000, 2001, 2002, None)
    ]
    changes = [(2001, 1.0), (2002, 2.0), (2002, 3.0), (2003, 4.0), (2004, None)]
    stored_facts = create_df(spark, "stored_facts", stored_facts)
    incoming_df = create_df(
        spark, "stored_facts", [estimate("AAA", *change) for change in changes]
    )
    target_table = warehouse.table("merged_facts")
    rejected_table = warehouse.table("rejected_facts")

    with stopping_before_commit("merged_facts", after=1), pytest.raises(Stop):
        upkeep.merge(incoming_df, warehouse, stored_facts)
    assert_same_table(target_table.read(), stored_facts)

    merged_df = upkeep.merge(incoming_df, warehouse, stored_facts).result
    assert rows(merged_df, "year", "value", "value_low", "action") == [
        (2000, 1.0, 0.5, "kept"),
        (2001, 1.0, 0.5, "unchanged"),
        (2002, 3.0, None, "update"),
        (2003, 4.0, None, "insert"),
    ]
    assert set(
        rows(upkeep.merge(incoming_df, warehouse, stored_facts).result, "action")
    ) == {("kept",), ("unchanged",)}
    assert_same_table(target_table.read(), merged_df.drop("action"))
    assert rows(rejected_table.read(), "side", "year") == [
        ("incoming", 2004),
        ("stored", None),
    ]


def test_incremental_history_matches_full_rebuild(awkward_inputs, warehouse):
    facts_df = build_facts_by_run(awkward_inputs)
    run_date = F.col("run_date")
    for batch_filter in (
        run_date < "2025-02-17",
        run_date.between("2025-02-17", "2025-02-24"),
        run_date == "2025-03-03",
        run_date >= "2025-02-10",
    ):
        history_df = upkeep.record_history(
            facts_df.filter(batch_filter), warehouse
        ).result
    assert_same_table(history_df, revisions.version_history(facts_df))


def test_history_with_late_arriving_and_corrected_runs_matches_full_rebuild(
    awkward_inputs, warehouse
):
    facts_df = build_facts_by_run(awkward_inputs)
    run_date = F.col("run_date")
    uncorrected_df = facts_df.withColumn(
        "value", F.when(run_date == "2025-02-24", 1.0).otherwise(F.col("value"))
    )
    upkeep.record_history(uncorrected_df.filter(run_date != "2025-02-10"), warehouse)
    history_df = upkeep.record_history(
        facts_df.filter(run_date.isin("2025-02-10", "2025-02-24")), warehouse
    ).result
    assert_same_table(history_df, revisions.version_history(facts_df))
