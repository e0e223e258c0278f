"""Analysis of WHO's sex and wealth breakdowns, which are staged but excluded from the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators import harmonise
from plumbline.operators.align import is_valid_observation
from plumbline.runtime import repartition_by_keys

_SERIES_KEY = ["run_date", "indicator", "country_iso3"]
_SERIES_YEAR_KEY = [*_SERIES_KEY, "year"]
# A row's category is encoded as its index in this list, so the string labels are not shuffled.
_BREAKDOWN_CATEGORIES = ["total", *harmonise.SEXES, *harmonise.WEALTH_BANDS]


def find_inconsistent_totals(who_rows: DataFrame) -> DataFrame:
    """Return totals outside the range of their complete sex or wealth breakdown, which is impossible for an average."""
    is_sex_total = harmonise.is_sex_total()
    is_wealth_total = harmonise.is_wealth_total()
    category_conditions = [
        is_sex_total & is_wealth_total,
        *(
            is_wealth_total & (F.col("sex_dimension") == label)
            for label in harmonise.SEXES
        ),
        *(is_sex_total & (F.col("dim3") == label) for label in harmonise.WEALTH_BANDS),
    ]
    category_index = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(category_conditions)
        )
    )
    categorised = who_rows.filter(
        is_valid_observation() & category_index.isNotNull()
    ).select(*_SERIES_YEAR_KEY, "dim2", category_index.alias("part"), "value")

    def get_category_value(label: str) -> Column:
        return _max_value_where(F.col("part") == _BREAKDOWN_CATEGORIES.index(label))

    def build_breakdown_range(name: str, labels: Sequence[str]) -> Column:
        members = [get_category_value(label) for label in labels]
        is_complete = F.least(*(member.isNotNull() for member in members))
        bounds = [
            F.least(*members).alias("member_min"),
            F.greatest(*members).alias("member_max"),
        ]
        return F.when(is_complete, F.struct(F.lit(name).alias("breakdown"), *bounds))

    breakdowns = F.array(
        build_breakdown_range("sex", harmonise.SEXES),
        build_breakdown_range("wealth", harmonise.WEALTH_BANDS),
    )
    return (
        repartition_by_keys(categorised, _SERIES_KEY, who_rows.count())
        .groupBy(*_SERIES_YEAR_KEY, "dim2")
        .agg(
            get_category_value("total").alias("total_value"),
            breakdowns.alias("breakdowns"),
        )
        .select("*", F.inline("breakdowns"))
        .filter(~F.col("total_value").between(F.col("member_min"), F.col("member_max")))
        .select(
            *_SERIES_YEAR_KEY,
            "dim2",
            "breakdown",
            "total_value",
            "member_min",
            "member_max"
        )
    )


def compute_wealth_gap(who_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Compare the poorest and richest quintiles where both are reported, and include the national value."""
    bands = {
        "poorest": harmonise.WEALTH_BANDS[0],
        "richest": harmonise.WEALTH_BANDS[-1],
        "national": harmonise.ALL_WEALTH_BANDS,
    }
    is_in_scope = (
        harmonise.is_country_level()
        & harmonise.is_sex_total()
        & F.col("dim3").isin(*bands.values())
    )
    return (
        who_rows.filter(is_in_scope & is_valid_observation())
        .join(countries, "country_iso3", "left_semi")
        .groupBy(*_SERIES_YEAR_KEY)
        .agg(
            *(
                _max_value_where(F.col("dim3") == label).alias(name)
                for name, label in bands.items()
            )
        )
        .dropna(subset=["poorest", "richest"])
        .withColumns(
            {
                "diff": F.col("poorest") - F.col("richest"),
                "ratio": F.try_divide("poorest", "richest"),
            }
        )
    )


def _max_value_where(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("value")))
