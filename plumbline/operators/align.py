"""Align DHS surveys with WHO estimates.

WHO publishes one modelled estimate per year, while a DHS figure covers the years before its fieldwork.
For a declining series, joining the two on year produces a spurious gap. Averaging the estimates over the
survey's reference period removes it.

This requires a range join on year. To turn it into an equi-join, years are bucketed into blocks at least as long
as the window. Each series' estimates are pre-aggregated into one row per block, with enough lookback for every
survey in that block. Each survey then joins to a single fixed-size row, even if estimates are duplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import array_sum, is_finite, percent_gap
from plumbline.functions.periods import ERAS, Eras
from plumbline.runtime import fits_one_task

WINDOW_YEARS = 5

# Identifies a survey occasion: a year in which a country was surveyed for the DHS indicator of a series pair.
SURVEY_KEY = ["pair_id", "country_iso3", "survey_year"]
SURVEY_COLUMNS = [
    "pair_id",
    "country_iso3",
    "country_name",
    "survey_year",
    "era",
    "dhs_value",
]

# Available aggregates over one year's estimate rows, as (SQL function, argument).
YEARLY_AGGREGATES = {
    "counts": ("count", "who_value"),
    "sums": ("sum", "who_value"),
    "minima": ("min", "who_value"),
    "maxima": ("max", "who_value"),
    "nonzero_counts": ("count_if", "who_value != 0"),
    "inverse_sums": ("sum", "try_divide(1, who_value)"),
    "bounded_counts": (
        "count_if",
        "double('-inf') < value_low AND value_low <= value_high AND value_high < double('inf')",
    ),
    "low_sums": ("sum", "value_low"),
    "high_sums": ("sum", "value_high"),
}


def is_valid_observation() -> Column:
    """True for a fact row with a country, a year and a finite value."""
    return (
        F.isnotnull("country_iso3")
        & F.isnotnull("year")
        & F.isnotnull("value")
        & is_finite("value")
    )


def is_complete_window() -> Column:
    """True for a window with as many estimate rows as years. A partial window would reintroduce the bias."""
    return F.col("n_estimates") == F.col("window_years")


@dataclass(frozen=True)
class Alignment:
    """Surveys, estimates and the series pairs that link them, with methods for joining them.

    `crowded` flags skew: a series may match too many surveys for one task. Skew is assumed until `measured` checks.
    """

    pairs: DataFrame
    surveys: DataFrame
    estimates: DataFrame
    window_years: int
    by: tuple[str, ...]
    eras: Eras
    crowded: bool = True

    def measured(self) -> "Alignment":
        """Eagerly count surveys per series to detect skew, so the extra shuffles are skipped when not needed."""
        counts = (
            self.surveys.groupBy("dhs_indicator", "country_iso3")
            .count()
            .join(self.pairs, "dhs_indicator")
        )
        series_counts = counts.groupBy("who_indicator", "country_iso3").agg(
            F.sum("count").alias("n_surveys")
        )
        return replace(
            self,
            crowded=not fits_one_task(
                series_counts.agg(F.max("n_surveys")).first()[0] or 0
            ),
        )

    def same_year(self) -> DataFrame:
        """Join each survey row to all estimate rows for the same year and add the naive gap."""
        estimates = self.estimates.withColumnRenamed("year", "survey_year")
        matches = self.surveys.join(self.pairs, "dhs_indicator").join(
            estimates, [*self.by, "who_indicator", "country_iso3", "survey_year"]
        )
        return self._with_gap(matches, "who_value")

    def shifted(self, *shift_years: int) -> DataFrame:
        """For each of `shift_years`, join each survey row to all estimate rows from that many years earlier."""
        shifts = F.explode(F.lit(sorted(set(shift_years))).cast("array<int>"))
        surveys = self.surveys.join(self.pairs, "dhs_indicator").withColumn(
            "shift_years", shifts
        )
        matches = surveys.withColumn(
            "estimate_year", F.try_subtract("survey_year", "shift_years")
        ).join(
            self.estimates.withColumnRenamed("year", "estimate_year"),
            [*self.by, "who_indicator", "country_iso3", "estimate_year"],
        )
        return self._with_gap(matches, "who_value")

    def at_shift(self, shift_years: int) -> "Alignment":
        """Return an alignment with a one-year window located `shift_years` before each survey."""
        shifted_estimates = self.estimates.withColumn(
            "year", F.col("year").cast("bigint") + shift_years
        )
        return replace(self, estimates=shifted_estimates, window_years=1)

    def window_estimates(self, surveys: DataFrame) -> DataFrame:
        """Join each row to all estimate rows in its window. Requires `who_indicator` and `survey_year` columns."""
        return self.window_years_of(surveys).join(
            self.estimates, [*self.by, "who_indicator", "country_iso3", "year"]
        )

    def window_years_of(self, surveys: DataFrame) -> DataFrame:
        """Explode each row into one row per `year` in the window ending at its `survey_year`."""
        exploded = surveys.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(self.window_years - 1)))
        )
        return exploded.withColumn("year", F.try_subtract("survey_year", "age")).drop(
            "age"
        )

    def corrected(
        self, history: DataFrame | None = None, length: Column | None = None
    ) -> DataFrame:
        """Filter `windows` to complete windows and add the corrected gap."""
        return self._with_gap(
            self.windows(history, length).filter(is_complete_window()), "who_window"
        )

    def windows(
        self, history: DataFrame | None = None, length: Column | None = None
    ) -> DataFrame:
        """Add window statistics to `history`, which defaults to the history of the distinct surveys.

        The statistics are the row count `n_estimates`, the distinct year count `n_years` and the mean
        `who_window`. Pass `length` to shorten the window per row.
        """
        history = self.history() if history is None else history
        length = F.lit(self.window_years) if length is None else length
        counts = F.slice(F.coalesce("counts", F.array()), 1, length)
        n_estimates = F.aggregate(
            counts, F.lit(0).cast("bigint"), lambda total, count: total + count
        )
        window_stats = F.struct(
            length.alias("window_years"),
            n_estimates.alias("n_estimates"),
            F.array_size(F.array_remove(counts, 0)).alias("n_years"),
            # Sum in year order so the mean is bit-for-bit identical under any partitioning.
            F.try_divide(
                array_sum(F.reverse(F.slice("sums", 1, length))), n_estimates
            ).alias("who_window"),
        )
        # A generator evaluates the struct once; predicate pushdown would otherwise duplicate it in the join condition.
        return history.select("*", F.inline(F.array(window_stats)))

    def occasion_windows(self) -> DataFrame:
        """Return `windows` with one row per survey occasion (`SURVEY_KEY`), regardless of its number of surveys."""
        return self.windows(self.history(of=self.grouped_surveys()))

    def history(
        self,
        *extra_aggregates: str,
        of: DataFrame | None = None,
        windows_per_block: int = 1,
    ) -> DataFrame:
        """Return the estimate history per pair and distinct survey, or per row of the custom survey grouping `of`.

        Adds array columns for `counts`, `sums` and any `extra_aggregates` from `YEARLY_AGGREGATES`. Element k
        aggregates the estimates from k years before the survey. The arrays are null if the block has no estimates.
        Raising `windows_per_block` duplicates fewer estimates across blocks but needs more aggregate expressions.
        """
        surveys = (
            self.grouped_surveys("country_name", "dhs_value") if of is None else of
        )
        aggregate_names = ("counts", "sums", *extra_aggregates)
        window_years = self.window_years
        series_key = ["country_iso3", "who_indicator", *self.by]
        block_years = windows_per_block * window_years

        def aggregate_by_age(function: str, argument: str) -> Column:
            expressions = (
                f"{function}(IF(age = {age}, {argument}, NULL))"
                for age in range(block_years + window_years - 1)
            )
            return F.expr(f"array({', '.join(expressions)})")

        last_survey_year = f"bigint(year) + {window_years - 1}"
        blocks = (
            self.estimates.join(self.pairs, "who_indicator", "left_semi")
            .selectExpr(
                "*",
                f"explode(sequence(floor(year / {block_years}), floor(({last_survey_year}) / {block_years}))) AS block",
            )
            .selectExpr("*", f"(block + 1) * {block_years} - 1 - year AS age")
            .groupBy(*series_key, "block")
            .agg(
                *(
                    aggregate_by_age(*YEARLY_AGGREGATES[name]).alias(name)
                    for name in aggregate_names
                )
            )
        )
        bucketed_surveys = surveys.join(self.pairs, "dhs_indicator").selectExpr(
            "*", f"floor(survey_year / {block_years}) AS block"
        )
        block_key = "block"
        if self.crowded:
            # Joining on a derived key forces a second shuffle of the blocks, which Spark needs in order to
            # split a skewed partition when one block has very many surveys.
            block_key = "block_start"
            bucketed_surveys, blocks = (
                df.withColumn(block_key, F.col("block") * block_years).drop("block")
                for df in (bucketed_surveys, blocks)
            )
        slice_args = f"{block_years} - pmod(survey_year, {block_years}), {window_years}"
        return bucketed_surveys.join(
            blocks.hint("merge"), [*series_key, block_key], "left"
        ).withColumns(
            {name: F.expr(f"slice({name}, {slice_args})") for name in aggregate_names}
        )

    def grouped_surveys(self, *columns: str) -> DataFrame:
        """Group surveys by indicator, country, year and `columns`, with their count, mean and maximum."""
        grouped = self.surveys.groupBy(
            *self.by, "dhs_indicator", "country_iso3", "survey_year", *columns
        )
        return grouped.agg(
            F.count("*").alias("n_surveys"),
            F.avg("dhs_value").alias("survey_mean"),
            F.max("dhs_value").alias("survey_max"),
        )

    def _with_gap(self, df: DataFrame, baseline_column: str) -> DataFrame:
        survey = F.col("dhs_value")
        estimate = F.col(baseline_column)
        return df.select(
            "*",
            self.eras.label("survey_year"),
            (survey - estimate).alias("diff"),
            percent_gap(survey, estimate).alias("pct"),
            (survey > estimate).alias("is_higher"),
        )


def align(
    facts: DataFrame,
    pairs: DataFrame,
    window_years: int = WINDOW_YEARS,
    by: Sequence[str] = (),
    eras: Eras = ERAS,
    keep: Sequence[str] = (),
) -> Alignment:
    """Split facts into surveys and estimates, retaining the `keep` columns in both. `by` lists extra join keys."""
    if window_years < 1:
        raise ValueError("A window spans at least one year.")
    survey_columns = [
        "indicator AS dhs_indicator",
        "year AS survey_year",
        "value AS dhs_value",
        "recall_period",
    ]
    estimate_columns = [
        "indicator AS who_indicator",
        "year",
        "value AS who_value",
        "value_low",
        "value_high",
    ]
    dhs, who = (
        facts.filter((F.col("source") == source) & is_valid_observation())
        for source in ("DHS", "WHO")
    )
    surveys = dhs.selectExpr(
        *by, "country_iso3", "country_name", *survey_columns, *keep
    )
    estimates = who.selectExpr(*by, "country_iso3", *estimate_columns, *keep)
    return Alignment(pairs, surveys, estimates, window_years, tuple(by), eras)
