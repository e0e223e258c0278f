"""Streaming jobs over staged rows and the facts derived from them by `harmonise`, which also supports streams."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import percent_gap
from plumbline.operators import quality, revisions
from plumbline.operators.align import SURVEY_KEY, WINDOW_YEARS, is_valid_observation
from plumbline.runtime import repartition_by_keys
from plumbline.schemas import FACT_KEY
from plumbline.streaming.job import LayeredStreamJob, MergeStreamJob
from plumbline.streaming.sinks import LayeredTable

_RUN_KEY = [*FACT_KEY, "run_date"]
_RUN_SERIES = ["country_iso3", "indicator", "source", "run_date"]
_COUNTED_CHECKS = {
    "null_years": quality.HAS_YEAR,
    "bad_years": quality.YEAR_RANGE,
    "bad_percents": quality.PERCENT_RANGE,
}
_FAILURES = ["duplicate_keys", *_COUNTED_CHECKS]


@dataclass(frozen=True)
class NewValues(LayeredStreamJob):
    """Deduplicate staged WHO values across runs, each of which resends the full history.

    Previously emitted values are keys in Spark's state store, so each batch looks up only its own keys.
    """

    name = "new_values"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # The state store compares keys bitwise, so normalise signed zeros and NaNs.
        double_cols = [name for name, dtype in stream.dtypes if dtype == "double"]
        normalised_cols = {
            name: F.nanvl(F.col(name) + 0.0, F.lit(math.nan)) for name in double_cols
        }
        return (
            stream.drop("ingested_at", "run_date")
            .withColumns(normalised_cols)
            .dropDuplicates()
        )


@dataclass(frozen=True)
class FactUpsert(LayeredStreamJob):
    """Upsert the value from the latest run for each fact key. Late rows from older runs do not overwrite it."""

    name = "current_facts"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_observation()).select(
            *FACT_KEY, "value", "run_date"
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        return revisions.get_latest_values(df)


@dataclass(frozen=True)
class WindowGaps(LayeredStreamJob):
    """Incrementally update the corrected gaps as surveys, estimates and revisions arrive.

    As in `align`, years are bucketed into blocks. For each block, Spark's state store holds the latest survey value per
    year and the latest estimates in those years' windows. An estimate is therefore assigned to at most two blocks
    rather than to every window that contains it. Each batch writes only the gaps of the windows it updated.
    """

    name = "window_gaps"
    pairs: DataFrame
    window_years: int = WINDOW_YEARS

    def prepare(self, stream: DataFrame) -> DataFrame:
        renamed_pairs = self.pairs.withColumnsRenamed(
            {"dhs_indicator": "DHS", "who_indicator": "WHO"}
        )
        pair_lookup = renamed_pairs.unpivot(
            "pair_id", ["DHS", "WHO"], "source", "indicator"
        )
        window_years = self.window_years
        block_years = 2 * self.window_years
        is_survey = F.col("source") == "DHS"
        block_start = F.col("block") * block_years
        year = F.col("year").cast("bigint")
        year_offset = F.col("place")
        # A value belongs to the windows that end in its year or up to `max_lag` years later.
        max_lag = F.when(is_survey, 0).otherwise(window_years - 1)

        def get_latest_value(condition: Column) -> Column:
            return F.max(F.when(condition, F.struct("run_date", "value")))["value"]

        def aggregate_window(end_offset: int) -> Column:
            total = sum(
                get_latest_value(~is_survey & (year_offset == end_offset - lag))
                for lag in reversed(range(window_years))
            )
            return F.struct(
                (block_start + end_offset).try_cast("int").alias("survey_year"),
                get_latest_value(is_survey & (year_offset == end_offset)).alias(
                    "dhs_value"
                ),
                (total / window_years).alias("who_window"),
                F.max(
                    F.when(
                        year_offset.between(end_offset - max_lag, end_offset),
                        F.col("batch_time"),
                    )
                ).alias("touched_at"),
            )

        # In a streaming query, `current_timestamp` is constant within a micro-batch.
        return (
            stream.filter(is_valid_observation())
            .join(pair_lookup, ["source", "indicator"])
            .withColumn(
                "block",
                F.explode(
                    F.sequence(
                        F.floor(year / block_years),
                        F.floor((year + max_lag) / block_years),
                    )
                ),
            )
            .withColumns(
                {"place": year - block_start, "batch_time": F.current_timestamp()}
            )
            .groupBy("pair_id", "country_iso3", "block")
            .agg(F.array(*map(aggregate_window, range(block_years))).alias("windows"))
            .select("pair_id", "country_iso3", F.inline("windows"))
            .filter(F.col("touched_at") >= F.current_timestamp())
            .drop("touched_at")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.layers().add(
            batch.dropna().withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        latest = df.groupBy(*SURVEY_KEY).agg(
            F.max(F.struct("batch_id", "dhs_value", "who_window")).alias("newest")
        )
        return latest.select(
            *SURVEY_KEY, "newest.dhs_value", "newest.who_window", "newest.batch_id"
        )

    def result(self) -> DataFrame:
        gaps = self.layers().read().drop("batch_id")
        return gaps.withColumn(
            "pct", percent_gap(F.col("dhs_value"), F.col("who_window"))
        )


@dataclass(frozen=True)
class QualityMonitor(MergeStreamJob):
    """Update each run's data quality counts as its facts arrive.

    A state table, partitioned by run, stores counts per key to detect duplicates across batches. Each batch adds
    its increments to the report, which is stored under the batch ID to make retries idempotent.
    """

    name = "quality_monitor"
    indicators: DataFrame

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged = quality.flag_failures(
            stream, self.indicators, list(_COUNTED_CHECKS.values())
        )
        failure_counts = [
            F.col(check.reason).cast("bigint").alias(name)
            for name, check in _COUNTED_CHECKS.items()
        ]
        return flagged.select(*_RUN_KEY, F.lit(1).alias("n_facts"), *failure_counts)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        report = self.warehouse.table(self.name)
        if str(batch_id) in report.parts():
            return
        counts = self._ledger().add(self.increments(batch, batch_id), batch_id)
        if report.exists():
            counts = counts.unionByName(report.read(), allowMissingColumns=True)
        totals = counts.groupBy("run_date", "source").agg(*_sums("n_facts", *_FAILURES))
        report.replace(
            totals.withColumn("passed", F.greatest(*_FAILURES) == 0), part=str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name).read()

    def increments(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's counts per key. `duplicate_keys` is 1 in the batch where the key is first duplicated."""
        n_earlier = F.col("n_earlier")
        n_facts = F.col("n_facts")
        counts = batch.withColumn("n_earlier", F.lit(0))
        counts_by_run = dict(batch.groupBy("run_date").count().collect())
        n_rows = sum(counts_by_run.values())
        if (previous_state := self._ledger().before(batch_id)) is not None:
            previous_counts = previous_state.filter(
                F.col("run_date").isin(list(counts_by_run))
            ).selectExpr(*_RUN_KEY, "n_facts AS n_earlier")
            counts = counts.unionByName(previous_counts, allowMissingColumns=True)
            n_rows += previous_counts.count()
        return (
            repartition_by_keys(counts, _RUN_SERIES, n_rows)
            .groupBy(*_RUN_KEY)
            .agg(*_sums("n_earlier", "n_facts", *_COUNTED_CHECKS))
            .filter(n_facts > 0)
            .withColumn(
                "duplicate_keys",
                ((n_earlier < 2) & (n_earlier + n_facts >= 2)).cast("bigint"),
            )
            .select(*_RUN_KEY, "n_facts", *_FAILURES)
        )

    def _ledger(self) -> LayeredTable:
        def sum_by_key(counts: DataFrame) -> DataFrame:
            return (
                repartition_by_keys(counts, _RUN_SERIES, counts.count())
                .groupBy(*_RUN_KEY)
                .agg(*_sums("n_facts", *_FAILURES))
            )

        return LayeredTable(
            self.warehouse.table(f"{self.name}_keys"),
            sum_by_key,
            partition_by=["run_date"],
        )


def _sums(*columns: str) -> list[Column]:
    return [F.zeroifnull(F.sum(column)).alias(column) for column in columns]
