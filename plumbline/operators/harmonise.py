"""Transform staged WHO and DHS rows into a single fact table of national values.

Duplicate keys, null years and NaN pass through intentionally so the data quality checks can detect them.
`run_date` is preserved when present, so a whole archive can be harmonised in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.schemas import FACT_COLUMNS

# Source labels that identify national totals.
COUNTRY_LEVEL = "COUNTRY"
BOTH_SEXES = "SEX_BTSX"
ALL_WEALTH_BANDS = "WEALTHQUINTILE_TOTL"
WHOLE_SAMPLE = "Total"

# WHO labels for the subgroups of those totals; wealth quintiles are ordered from poorest to richest.
SEXES = ("SEX_MLE", "SEX_FMLE")
WEALTH_BANDS = tuple(f"WEALTHQUINTILE_WQ{band}" for band in range(1, 6))


def is_country_level() -> Column:
    """Match country-level rows. WHO stores countries and regions in the same column."""
    return F.col("spatial_type").eqNullSafe(COUNTRY_LEVEL)


def is_total(column: str, total_label: str) -> Column:
    """Match the total of a breakdown. Null also matches because it means there is no breakdown."""
    return F.isnull(column) | (F.col(column) == total_label)


def is_sex_total() -> Column:
    """Match the total for both sexes. Including the per-sex rows would double-count the population."""
    return is_total("sex_dimension", BOTH_SEXES)


def is_wealth_total() -> Column:
    """Match the total across wealth quintiles. Any other `dim3` value is a subgroup, regardless of its type label."""
    return is_total("dim3", ALL_WEALTH_BANDS)


def is_whole_sample() -> Column:
    """Match whole-sample rows. DHS always labels its totals, so null does not match."""
    return F.col("characteristic").eqNullSafe(WHOLE_SAMPLE)


def has_value() -> Column:
    """Match rows with a non-null value, including NaN."""
    return F.isnotnull("value")


def filter_recall_period(dhs_rows: DataFrame, indicators: DataFrame) -> DataFrame:
    """Filter to the recall period configured per indicator in the catalogue, dropping indicators without one."""
    recall_periods = indicators.select(
        F.col("indicator_name").alias("indicator"),
        F.col("recall_kept").alias("recall_period"),
    )
    return dhs_rows.join(
        recall_periods, ["indicator", "recall_period"], "left_semi"
    ).select(*dhs_rows.columns)


def join_country(who_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country name and drop rows whose ISO3 code is not in the crosswalk."""
    return who_rows.join(
        countries.select("country_iso3", "country_name"), "country_iso3"
    )


def join_crosswalk(dhs_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ISO3 code, standardise the country name, and drop rows with an unknown DHS country code."""
    crosswalk = countries.select("country_dhs", "country_iso3", "country_name")
    return dhs_rows.drop("country_name").join(crosswalk, "country_dhs")


def conform_who(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the output of `join_country` to the fact schema. Estimates have no recall period."""
    return _to_fact_schema(
        df, keep, source=F.lit("WHO"), recall_period=F.lit(None).cast("string")
    )


def conform_dhs(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the output of `join_crosswalk` to the fact schema. Surveys are published without bounds."""
    null_bound = F.lit(None).cast("double")
    return _to_fact_schema(
        df, keep, source=F.lit("DHS"), value_low=null_bound, value_high=null_bound
    )


def build_who_facts(
    who_rows: DataFrame, countries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from WHO's national totals for the catalogued countries."""
    totals = who_rows.filter(
        is_country_level() & is_sex_total() & is_wealth_total() & has_value()
    )
    return conform_who(join_country(totals, countries), keep)


def build_dhs_facts(
    dhs_rows: DataFrame, countries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from DHS's national totals for the catalogued countries, without filtering by recall period."""
    return conform_dhs(
        join_crosswalk(dhs_rows.filter(is_whole_sample() & has_value()), countries),
        keep,
    )


def harmonise(
    who_rows: DataFrame,
    dhs_rows: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union the WHO and DHS facts, appending any extra columns listed in `keep`.

    No shuffle is needed as long as the catalogue is small enough for Spark to broadcast.
    """
    surveys = build_dhs_facts(
        filter_recall_period(dhs_rows, indicators), countries, keep
    )
    return build_who_facts(who_rows, countries, keep).unionByName(surveys)


def run_dates(who_rows: DataFrame, dhs_rows: DataFrame) -> DataFrame:
    """Return the distinct run dates with staged rows from either source."""
    return who_rows.select("run_date").union(dhs_rows.select("run_date")).distinct()


def get_latest_staged_rows(
    who_rows: DataFrame, dhs_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows of the latest run. A source skipped by that run yields an empty DataFrame."""
    latest = run_dates(who_rows, dhs_rows).orderBy(F.desc("run_date")).first()
    return get_staged_rows_for_run(
        who_rows, dhs_rows, latest.run_date if latest else None
    )


def get_staged_rows_for_run(
    who_rows: DataFrame, dhs_rows: DataFrame, run_date: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows of one run. Filtering on a literal date lets Spark prune other runs from the scans."""
    is_target_run = F.col("run_date") == F.lit(run_date)
    return who_rows.filter(is_target_run).drop("run_date"), dhs_rows.filter(
        is_target_run
    ).drop("run_date")


def _to_fact_schema(
    df: DataFrame, keep: Sequence[str], **constants: Column
) -> DataFrame:
    run_cols = ["run_date"] if "run_date" in df.columns else []
    return df.withColumns(constants).select(*run_cols, *FACT_COLUMNS, *keep)
