"""Cast raw rows to typed staging columns. No rows are dropped: missing fields and failed casts become null."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import raw_json


class Field(NamedTuple):
    """Mapping from a raw field to a staging column and its type: 'string', 'int' or 'double'."""

    column: str
    raw_name: str
    data_type: str = "string"


# WHO's `Value` is display text; the number is in `NumericValue`. The meaning of `Dim2` and `Dim3` varies
# by indicator, so their type labels are staged with them.
WHO_STAGING_FIELDS = (
    Field("country_iso3", "SpatialDim"),
    Field("spatial_type", "SpatialDimType"),
    Field("year", "TimeDim", "int"),
    Field("sex_dimension", "Dim1"),
    Field("dim2_type", "Dim2Type"),
    Field("dim2", "Dim2"),
    Field("dim3_type", "Dim3Type"),
    Field("dim3", "Dim3"),
    Field("value", "NumericValue", "double"),
    Field("value_low", "Low", "double"),
    Field("value_high", "High", "double"),
)

# DHS returns one value per recall period, identified by `ByVariableLabel`.
DHS_STAGING_FIELDS = (
    Field("country_dhs", "DHS_CountryCode"),
    Field("country_name", "CountryName"),
    Field("year", "SurveyYear", "int"),
    Field("survey_id", "SurveyId"),
    Field("characteristic", "CharacteristicLabel"),
    Field("recall_period", "ByVariableLabel"),
    Field("value", "Value", "double"),
)

FIELDS_BY_SOURCE = {"who": WHO_STAGING_FIELDS, "dhs": DHS_STAGING_FIELDS}

# Maps each flat extract column to its (WHO, DHS) staging columns.
FLAT_COLUMN_MAPPING = {
    "country": ("country_iso3", "country_name"),
    "year": ("year", "year"),
    "breakdown": ("sex_dimension", "characteristic"),
    "value": ("value", "value"),
    "low": ("value_low", None),
    "high": ("value_high", None),
}
FLAT_COLUMNS = ["source", "indicator", *FLAT_COLUMN_MAPPING]


def add_typed_columns(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed column per field, reading the VARIANT column `row` only once."""
    return (
        _extract_fields(raw_df, fields)
        .withColumns({field.column: _cast_field(field) for field in fields})
        .drop("picked")
    )


def stage_raw_rows(raw_df: DataFrame, source: str, by: Sequence[str] = ()) -> DataFrame:
    """Convert one publisher's raw rows to its staging schema, appending the `by` columns."""
    fields = FIELDS_BY_SOURCE[source]
    return add_typed_columns(raw_df, fields).select(
        F.col("indicator_name").alias("indicator"),
        *(field.column for field in fields),
        "ingested_at",
        *by,
    )


def flatten(raw_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project raw WHO and DHS rows to the eight flat extract columns, prepending the `by` columns.

    The schema is determined by the envelope, not the directory. Any source other than 'who' is read as DHS.
    """
    who_fields, dhs_fields = (
        {field.column: field for field in fields}
        for fields in (WHO_STAGING_FIELDS, DHS_STAGING_FIELDS)
    )
    field_pairs = {
        name: (who_fields[who_col], dhs_fields.get(dhs_col))
        for name, (who_col, dhs_col) in FLAT_COLUMN_MAPPING.items()
    }
    is_who = F.col("source") == "who"
    return _extract_fields(
        raw_df, [field for pair in field_pairs.values() for field in pair if field]
    ).select(
        *by,
        F.when(is_who, "WHO").otherwise("DHS").alias("source"),
        F.col("indicator_name").alias("indicator"),
        *(
            F.when(is_who, _cast_field(who_field))
            .otherwise(_cast_field(dhs_field) if dhs_field else None)
            .alias(name)
            for name, (who_field, dhs_field) in field_pairs.items()
        ),
    )


def _extract_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    fields_ddl = ", ".join(
        f"`{f.raw_name}`: {'int' if f.data_type == 'int' else 'string'}" for f in fields
    )
    extracted = F.try_variant_get("row", "$", f"struct<{fields_ddl}>")
    return raw_df.withColumn("picked", raw_json.evaluate_once(extracted))


def _cast_field(field: Field) -> Column:
    extracted = F.col("picked")[field.raw_name]
    if field.data_type == "double":
        return raw_json.lenient_double(
            extracted, raw_json.get_field("row", field.raw_name)
        )
    return extracted
