"""Data profiling of the staging tables, used to choose the harmonisation rules."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import is_finite
from plumbline.operators.harmonise import (
    is_country_level,
    is_sex_total,
    is_wealth_total,
)
from plumbline.operators.sketches import approx_distinct, approx_percentiles


def union_staging_tables(who_rows: DataFrame, dhs_rows: DataFrame) -> DataFrame:
    """Union the staging tables on their common columns, adding `source` and the source-specific country `code`."""

    def select_common_columns(df: DataFrame, source: str, code_col: str) -> DataFrame:
        return df.select(
            "run_date",
            F.lit(source).alias("source"),
            "indicator",
            F.col(code_col).alias("code"),
            "year",
            "value",
        )

    return select_common_columns(who_rows, "WHO", "country_iso3").unionByName(
        select_common_columns(dhs_rows, "DHS", "country_dhs")
    )


def count_rows_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Return the total row count and the count per `group_value`, numbered in that order by `position`.

    The total row is present even if the table is empty.
    """
    counts = df.groupBy(F.col(group_col).alias("group_value")).agg(
        F.count("*").alias("n_rows")
    )
    rollup_counts = counts.rollup("group_value").agg(
        F.grouping_id().alias("level"), F.sum("n_rows").alias("n_rows")
    )
    zero_total = df.sparkSession.range(1).select(
        F.lit(1).alias("level"), F.lit(0).alias("n_rows")
    )
    position = F.row_number().over(Window.orderBy(F.desc("level"), "group_value"))
    return (
        rollup_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "group_value")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(position.alias("position"), "group_value", "n_rows")
    )


def count_rows_by_table(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Apply `count_rows_by_group` to each table in a mapping of name to (DataFrame, grouping column)."""
    counts = [
        count_rows_by_group(*table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def dimensions(who_rows: DataFrame) -> DataFrame:
    """Count rows and country-years per indicator and dimension value, flagging the values the fact filters keep."""

    def build_dimension_struct(
        name: str, dim_type: Column, value_col: str, is_kept: Column
    ) -> Column:
        return F.struct(F.lit(name), dim_type, value_col, is_kept).cast(
            "struct<dimension: string, dim_type: string, dim_value: string, kept: boolean>"
        )

    dimension_structs = F.array(
        build_dimension_struct("sex", F.lit(None), "sex_dimension", is_sex_total()),
        build_dimension_struct("dim2", F.col("dim2_type"), "dim2", F.lit(True)),
        build_dimension_struct("dim3", F.col("dim3_type"), "dim3", is_wealth_total()),
    )
    # Pack each country's years into 64-bit bitmaps so the distinct count shuffles series, not individual observations.
    year_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("year", 64))
    series_cols = ["run_date", "indicator", "country_iso3", "year_block"]
    dimension_cols = ["dimension", "dim_type", "dim_value"]
    return (
        who_rows.withColumn("year_block", F.shiftright("year", 6))
        .groupBy(
            *series_cols, "sex_dimension", "dim2_type", "dim2", "dim3_type", "dim3"
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_or(F.when(F.isnotnull("country_iso3"), year_bit)).alias("years"),
        )
        .select(*series_cols, F.inline(dimension_structs), "n_rows", "years")
        .groupBy(*series_cols, *dimension_cols, "kept")
        .agg(F.sum("n_rows").alias("n_rows"), F.bit_or("years").alias("years"))
        .groupBy("run_date", "indicator", *dimension_cols, "kept")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.zeroifnull(F.sum(F.bit_count("years"))).alias("n_country_years"),
        )
        .select(
            "run_date",
            "indicator",
            *dimension_cols,
            "n_rows",
            "n_country_years",
            "kept",
        )
    )


def rows_per_country_year(who_rows: DataFrame) -> DataFrame:
    """Return the distribution of row counts per country-year, before and after the breakdown filters.

    Zero rows after filtering means the total is missing; more than one means it would be double-counted.
    """
    return (
        who_rows.filter(
            is_country_level() & F.isnotnull("country_iso3") & F.isnotnull("year")
        )
        .groupBy("run_date", "indicator", "country_iso3", "year")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_sex_total() & is_wealth_total()).alias("rows_after"),
        )
        .groupBy("run_date", "indicator", "rows_before", "rows_after")
        .agg(F.count("*").alias("n_cells"))
    )


def recall_coverage(dhs_rows: DataFrame, indicators: DataFrame) -> DataFrame:
    """Rank each indicator's recall periods by survey count and flag the one its recall rule keeps."""
    recall_rules = indicators.select(
        F.col("indicator_name").alias("indicator"), "recall_kept"
    )
    coverage_window = Window.partitionBy("run_date", "indicator").orderBy(
        F.desc("n_surveys")
    )
    return (
        dhs_rows.groupBy("run_date", "indicator", "recall_period")
        .agg(
            F.count_distinct("survey_id").alias("n_surveys"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .join(recall_rules, "indicator", "left")
        .select(
            "run_date",
            "indicator",
            "recall_period",
            "n_surveys",
            "first_year",
            "last_year",
            F.dense_rank().over(coverage_window).alias("coverage_rank"),
            (F.col("recall_period") == F.col("recall_kept"))
            .eqNullSafe(True)
            .alias("is_kept"),
        )
    )


def profile_value_quantiles(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of the finite values per run and indicator.

    A change of unit shows up as a shift in every percentile.
    """
    finite_rows = union_staging_tables(who_rows, dhs_rows).filter(is_finite("value"))
    return approx_percentiles(
        finite_rows, ["run_date", "source", "indicator"], "value", percentiles
    )


def profile_country_coverage(who_rows: DataFrame, dhs_rows: DataFrame) -> DataFrame:
    """Count rows and approximate distinct indicators, indicator-years and observations per country code."""
    has_year = F.isnotnull("year")
    hash_exprs = {
        "n_indicators": F.xxhash64("indicator"),
        "n_indicator_years": F.when(has_year, F.xxhash64("indicator", "year")),
        "n_figures": F.when(
            has_year & is_finite("value"), F.xxhash64("indicator", "year", "value")
        ),
    }
    return (
        union_staging_tables(who_rows, dhs_rows)
        .filter(F.isnotnull("code"))
        .withColumns(hash_exprs)
        .groupBy("code", "source")
        .agg(
            F.count("*").alias("n_rows"),
            *(approx_distinct(name).alias(name) for name in hash_exprs),
        )
        .select("source", "code", "n_rows", *hash_exprs)
    )


def count_facts_by_country(countries: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each country's WHO and DHS fact counts to the crosswalk."""
    count_exprs = {
        f"n_{source.lower()}_facts": F.count_if(F.col("source") == source)
        for source in ("WHO", "DHS")
    }
    fact_counts = facts.groupBy("country_iso3").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return countries.join(fact_counts, "country_iso3", "left").fillna(
        0, list(count_exprs)
    )
