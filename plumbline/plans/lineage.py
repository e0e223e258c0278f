"""Row-level lineage: trace each corrected gap to its raw source rows so that published results are auditable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import raw_json
from plumbline.operators.align import SURVEY_KEY, align, is_valid_observation
from plumbline.operators.harmonise import harmonise
from plumbline.operators.staging import stage_raw_rows
from plumbline.plans.load import report_unreadable_files
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.runtime import materialise, run_concurrently
from plumbline.schemas import PUBLISHERS
from plumbline.sources.snapshots import Snapshots
from plumbline.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = ["file_path", "row_pos", "row_json"]
_GAP_COLUMNS = ["run_date", *SURVEY_KEY, "dhs_value", "pct"]


def trace(
    snapshots: Snapshots,
    countries: DataFrame,
    indicators: DataFrame,
    pairs: DataFrame,
    warehouse: Warehouse,
) -> Outcome:
    """Overwrite `gap_evidence` (the job result) with one row per run, gap and source row, including its raw JSON.

    A row's `role` is 'survey' or 'estimate'. The table is partitioned by run and sorted by pair, so a lookup for one
    gap can skip unrelated data. Unreadable files are listed in `trace_broken_files` and fail the job.
    """

    def write_evidence() -> DataFrame:
        evidence_df = _get_gap_inputs(
            _build_facts_with_lineage(snapshots, countries, indicators, pairs), pairs
        )
        sort_columns = ["run_date", *SURVEY_KEY, "dhs_value"]
        sorted_df = evidence_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return warehouse.table("gap_evidence").replace(
            sorted_df, partition_by=["run_date"]
        )

    result_df, problems = run_concurrently(
        warehouse.spark,
        write_evidence,
        lambda: report_unreadable_files(
            snapshots.unreadable(snapshots.run_dates()), warehouse, "trace"
        ),
    )
    return finish_job(warehouse, "trace", result_df, problems)


def _build_facts_with_lineage(
    snapshots: Snapshots, countries: DataFrame, indicators: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return valid observations of the paired indicators across all runs, with their lineage columns."""

    def stage_source(source: str) -> DataFrame:
        indicator_names_df = pairs.select(
            F.col(f"{source}_indicator").alias("indicator_name")
        )
        paired_df = snapshots.rows_as_sent(source).join(
            indicator_names_df, "indicator_name", "left_semi"
        )
        return stage_raw_rows(
            raw_json.parse_value(paired_df, "row_json", "row"),
            source,
            by=["run_date", *_LINEAGE_COLUMNS],
        )

    return materialise(
        harmonise(
            *map(stage_source, PUBLISHERS), countries, indicators, keep=_LINEAGE_COLUMNS
        ).filter(is_valid_observation())
    )


def _get_gap_inputs(facts_df: DataFrame, pairs: DataFrame) -> DataFrame:
    alignment = align(
        facts_df, pairs, by=["run_date"], keep=[*_LINEAGE_COLUMNS, "ingested_at"]
    )
    corrected_df = alignment.corrected(
        alignment.history(of=alignment.grouped_surveys("dhs_value"))
    )
    gaps_df = materialise(
        corrected_df.select(*_GAP_COLUMNS, "dhs_indicator", "who_indicator")
    )
    surveys_df = gaps_df.join(
        alignment.surveys,
        ["run_date", "dhs_indicator", "country_iso3", "survey_year", "dhs_value"],
    )

    def select_evidence(
        df: DataFrame, role: str, year_column: str, value_column: str
    ) -> DataFrame:
        exprs = [
            f"'{role}' AS role",
            "file_path",
            "row_pos",
            f"{year_column} AS year",
            f"{value_column} AS value",
        ]
        return df.selectExpr(*_GAP_COLUMNS, *exprs, "ingested_at", "row_json")

    return select_evidence(
        surveys_df, "survey", "survey_year", "dhs_value"
    ).unionByName(
        select_evidence(
            alignment.window_estimates(gaps_df), "estimate", "year", "who_value"
        )
    )
