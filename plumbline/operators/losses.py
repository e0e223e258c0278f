"""Audit the staged rows dropped during harmonisation and the facts with duplicate keys."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators import harmonise
from plumbline.operators.profiling import union_staging_tables
from plumbline.operators.quality import flag_duplicates
from plumbline.runtime import materialise
from plumbline.schemas import FACT_KEY


def count_rows_by_filter_rule(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Count staged rows by outcome: 'kept', or the first harmonisation rule that drops the row."""

    def flag_known_countries(df: DataFrame, code_col: str) -> DataFrame:
        return df.join(
            countries.select(code_col, F.lit(True).alias("is_known")).distinct(),
            code_col,
            "left",
        )

    who_outcome = (
        F.when(~harmonise.is_country_level(), "not_country")
        .when(F.isnull("is_known"), "unknown_country")
        .when(~harmonise.is_sex_total(), "sex_breakdown")
        .when(~harmonise.is_wealth_total(), "dim3_breakdown")
    )
    dhs_outcome = (
        F.when(F.isnull("is_known"), "unknown_country")
        .when(~harmonise.is_whole_sample(), "subgroup")
        .when(F.isnull("recall_kept"), "no_rule")
        .when(~F.col("recall_period").eqNullSafe(F.col("recall_kept")), "other_recall")
    )
    recall_rules = indicators.select(
        F.col("indicator_name").alias("indicator"), "recall_kept"
    )
    who, dhs = (
        df.select(
            "run_date",
            F.lit(source).alias("source"),
            "indicator",
            outcome.when(~harmonise.has_value(), "no_value")
            .otherwise("kept")
            .alias("outcome"),
        )
        for source, df, outcome in (
            ("WHO", flag_known_countries(who_rows, "country_iso3"), who_outcome),
            (
                "DHS",
                flag_known_countries(dhs_rows, "country_dhs").join(
                    recall_rules, "indicator", "left"
                ),
                dhs_outcome,
            ),
        )
    )
    return who.unionByName(dhs).groupBy(*who.columns).agg(F.count("*").alias("n_rows"))


def find_unmapped_country_codes(
    who_rows: DataFrame, dhs_rows: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the country codes missing from the crosswalk, with counts of the affected rows and indicators.

    `likely_iso3` is the country that the code matches once trimmed and upper-cased, if any.
    """
    known_codes = (
        countries.select(
            F.col("country_iso3").alias("WHO"),
            F.col("country_dhs").alias("DHS"),
            "country_iso3",
        )
        .unpivot("country_iso3", ["WHO", "DHS"], "source", "code")
        .groupBy("source", "code")
        .agg(F.min("country_iso3").alias("likely_iso3"))
    )
    return (
        union_staging_tables(who_rows.filter(harmonise.is_country_level()), dhs_rows)
        .join(known_codes, ["source", "code"], "left_anti")
        .groupBy("source", "code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("indicator").alias("n_indicators"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
        .withColumn(
            "tidied",
            F.translate(F.trim("code"), string.ascii_lowercase, string.ascii_uppercase),
        )
        .join(
            known_codes.withColumnRenamed("code", "tidied"),
            ["source", "tidied"],
            "left",
        )
        .drop("tidied")
    )


def diagnose_duplicate_keys(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Return each fact key that is duplicated within a run, with its `cause`.

    Harmonisation does not filter on WHO's `dim2` or DHS's `survey_id`, so rows that differ there can share a key.
    Any other duplicates either have conflicting values or repeat the same value.
    """
    facts = harmonise.harmonise(
        who_rows.withColumn("untested", F.col("dim2")),
        dhs_rows.withColumn("untested", F.col("survey_id")),
        countries,
        indicators,
        keep=["untested"],
    )
    key_cols = ["run_date", *FACT_KEY]
    has_variants = F.col("n_variants") > 1
    cause = (
        F.when(has_variants & (F.col("source") == "WHO"), "dim2_breakdown")
        .when(has_variants, "second_survey")
        .when(F.col("n_values") > 1, "conflicting_values")
        .otherwise("repeat")
    )
    return (
        flag_duplicates(facts, key_cols)
        .filter("is_repeated")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            # count_distinct skips nulls, so wrap the column in a struct to count null as a value.
            F.count_distinct(F.struct("untested")).alias("n_variants"),
        )
        .select(*key_cols, "n_rows", "n_values", cause.alias("cause"))
    )


def detect_volume_anomalies(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    indicators: DataFrame,
    min_volume_pct: int = 80,
) -> DataFrame:
    """Compare each catalogued indicator's row count in every run of its source with its previous non-empty run."""
    counts = materialise(
        union_staging_tables(who_rows, dhs_rows)
        .groupBy(
            F.lower("source").alias("source"),
            F.col("indicator").alias("indicator_name"),
            "run_date",
        )
        .agg(F.count("*").alias("n_rows"))
    )
    # Two rows, one per source, so it is safe to broadcast.
    runs_by_source = counts.groupBy("source").agg(
        F.collect_set("run_date").alias("runs")
    )
    n_rows = F.col("n_rows")
    prior_runs_window = (
        Window.partitionBy("indicator_name")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(n_rows == 0, "missing")
        .when(F.isnull("previous_rows"), "first")
        .when(100 * n_rows < min_volume_pct * F.col("previous_rows"), "shrunk")
        .otherwise("ok")
    )
    return (
        indicators.join(F.broadcast(runs_by_source), "source")
        .select("indicator_name", F.explode("runs").alias("run_date"), "source")
        .join(counts, ["indicator_name", "run_date", "source"], "left")
        .fillna(0, ["n_rows"])
        .withColumn(
            "previous_rows",
            F.last(F.nullifzero(n_rows), ignorenulls=True).over(prior_runs_window),
        )
        .withColumn("status", status)
    )
