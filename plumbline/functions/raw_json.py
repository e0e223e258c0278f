"""Strict parsing and lenient type casting of publisher JSON.

Values are stored as VARIANT to preserve each token's JSON type, which affects casting: the number 2003.7
becomes the year 2003, while the string "2003.7" is not a valid year.

Parsing runs in the JVM, except for the few documents that Spark's parser rejects. Spark limits the size of
documents, strings, field names and numbers, so rejected documents fall back to a Python parser, which splits the
valid ones into fragments that Spark accepts.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from plumbline.functions import json_text
from plumbline.runtime import DOCUMENT_SETTINGS, apply_default_settings

# Array types for an explicit schema: keep full elements, or skip their contents when only the count is needed.
VARIANT_ARRAY_TYPE = "array<variant>"
EMPTY_STRUCT_ARRAY_TYPE = "array<struct<>>"

_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
_END_SENTINEL = "plumbline: end of document"
_NUMERIC_PATTERN = (
    r"(?i)\A\s*+[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\s*+\z"
)
_NAN_PATTERN = r"(?i)\A\s*+[+-]?nan\s*+\z"

# Fallback parser output: objects are stored as members, strings as decoded text, and other values as raw tokens.
_LEAF_TYPE = pa.struct({"token": pa.string(), "text": pa.string()})
_NODE_TYPE = pa.struct(
    {"leaf": _LEAF_TYPE, "members": pa.map_(pa.string(), _LEAF_TYPE)}
)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, so that predicate pushdown cannot duplicate it."""
    return F.explode(F.array(expression))


def parse_object(
    df: DataFrame,
    json_col: str,
    output_col: str,
    value_fields: Sequence[str],
    array_fields: Sequence[str],
    array_type: str = VARIANT_ARRAY_TYPE,
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, which is null unless the input is exactly one JSON object.

    `value_fields` are read as VARIANT and `array_fields` as `array_type`. An array field with a non-array value becomes
    null without affecting the other fields. Duplicate keys keep the last value.
    """
    field_types = {
        **dict.fromkeys(value_fields, "variant"),
        **dict.fromkeys(array_fields, array_type),
    }
    schema = "struct<{}>".format(
        ", ".join(f"`{key}`: {data_type}" for key, data_type in field_types.items())
    )
    arrow_type = pa.struct(
        {
            **dict.fromkeys(value_fields, _NODE_TYPE),
            **dict.fromkeys(array_fields, pa.list_(_NODE_TYPE)),
        }
    )

    def parse_fields(token: str) -> dict | None:
        if token[0] != "{":
            return None
        members = json_text.members(token)
        raw_arrays = {
            key: items
            for key in array_fields
            if (items := json_text.split_array(members.get(key))) is not None
        }
        parse_element = (
            _parse_node if array_type == VARIANT_ARRAY_TYPE else lambda _: None
        )
        parsed_arrays = {
            key: list(map(parse_element, items)) for key, items in raw_arrays.items()
        }
        return parsed_arrays | {
            key: _parse_node(members[key]) for key in value_fields if key in members
        }

    def build_struct(parsed: Column) -> Column:
        convert_element = (
            _node_to_variant
            if array_type == VARIANT_ARRAY_TYPE
            else lambda _: F.struct()
        )
        array_cols = [
            F.transform(parsed[key], convert_element).alias(key) for key in array_fields
        ]
        return F.struct(
            *(_node_to_variant(parsed[key]).alias(key) for key in value_fields),
            *array_cols,
        )

    return _parse_with_fallback(
        df,
        json_col,
        output_col,
        schema,
        _make_fallback_parser(parse_fields, arrow_type),
        build_struct,
    )


def parse_value(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into the VARIANT `output_col`, which is null unless the input is exactly one JSON value."""
    return _parse_with_fallback(
        df,
        json_col,
        output_col,
        "variant",
        _make_fallback_parser(_parse_node, _NODE_TYPE),
        _node_to_variant,
    )


def extract_raw_elements(json_col: Column | str, array_field: Column) -> Column:
    """Extract the raw text of each element of `array_field` from a valid JSON object.

    Spark's built-in functions would round-trip numbers through doubles, which loses precision.
    """

    @F.arrow_udf("array<string>")
    def extract_elements(texts: pa.Array, fields: pa.Array) -> pa.Array:
        documents = (text.as_py() for text in texts)
        elements = (
            text and json_text.split_array_field(text, name)
            for text, name in zip(documents, fields.to_pylist())
        )
        return pa.array(elements, pa.list_(pa.string()), size=len(texts))

    return extract_elements(F.make_valid_utf8(json_col), array_field)


def explode_elements(
    df: DataFrame, elements: Column, output_col: str = "row"
) -> DataFrame:
    """Explode an array into `output_col`, adding each element's 1-based position as `row_pos`."""
    return df.select(
        "*", F.posexplode(elements).alias("row_pos", output_col)
    ).withColumn("row_pos", F.col("row_pos") + 1)


def get_field(value: Column | str, name: str, data_type: str = "variant") -> Column:
    """Return a top-level field by case-sensitive name, or null if it is missing or cannot be cast to `data_type`."""
    return F.try_variant_get(value, f'$["{name}"]', data_type)


def is_object(value: Column | str) -> Column:
    """Return whether the VARIANT is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )[spark_type]


def string_or_null(value: Column) -> Column:
    """Return the VARIANT as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def integer_or_null(value: Column) -> Column:
    """Return the VARIANT as a bigint if it is a JSON integer, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def number_or_null(value: Column) -> Column:
    """Return the VARIANT as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def lenient_double(text: Column, value: Column) -> Column:
    """Cast a number, boolean or numeric string (optionally whitespace-padded) to double; otherwise return null.

    `text` is the VARIANT `value` as a string. Validating it first rejects Java literals that a plain
    cast accepts, such as "1.5d". `value` is only used to distinguish true from "true".
    """
    return (
        F.when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double"))
        .when(text.rlike(_NAN_PATTERN), math.nan)
        .when(text.isin("true", "false"), value.try_cast("double"))
    )


def _parse_with_fallback(
    df: DataFrame,
    json_col: str,
    output_col: str,
    schema: str,
    fallback_parser: Callable[[Column], Column],
    convert_fallback: Callable[[Column], Column],
) -> DataFrame:
    apply_default_settings(df.sparkSession, DOCUMENT_SETTINGS)
    # Spark's parser ignores content after the first value. Wrap the input in an array with a sentinel to detect it.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", schema))

    def apply_fallback(fallback: Column) -> Column:
        return F.when(fallback.isNull(), F.col(output_col)).otherwise(
            convert_fallback(fallback)
        )

    parsed_df = df.withColumn(
        output_col, F.explode(F.transform(F.array(wrapped), unwrap))
    )
    rejected_json = F.when(F.isnull(output_col), F.make_valid_utf8(json_col))
    return parsed_df.withColumn(
        output_col,
        F.explode(F.transform(F.array(fallback_parser(rejected_json)), apply_fallback)),
    )


def _make_fallback_parser(
    parse_token: Callable[[str], dict | None], arrow_type: pa.DataType
) -> Callable[[Column], Column]:
    @F.arrow_udf(from_arrow_type(arrow_type))
    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        tokens = (
            text and json_text.extract_single_value(text) for text in texts.to_pylist()
        )
        return pa.array(
            [parse_token(token) if token else None for token in tokens], arrow_type
        )

    return parse_batch


def _parse_node(token: str) -> dict:
    def parse_leaf(value: str) -> dict:
        return (
            {"text": json_text.decode_token(value)}
            if value[0] == '"'
            else {"token": value}
        )

    if token[0] != "{":
        return {"leaf": parse_leaf(token)}
    return {
        "members": [
            (name, parse_leaf(value))
            for name, value in json_text.members(token).items()
        ]
    }


def _node_to_variant(part: Column) -> Column:
    """Convert a `_NODE_TYPE` value to VARIANT. Tokens that still exceed Spark's limits are kept as strings."""

    def leaf_to_variant(leaf: Column) -> Column:
        return F.coalesce(
            F.try_parse_json(leaf["token"]),
            F.coalesce(leaf["text"], leaf["token"]).cast("variant"),
        )

    members = F.to_variant_object(
        F.transform_values(part["members"], lambda _, leaf: leaf_to_variant(leaf))
    )
    return F.coalesce(members, leaf_to_variant(part["leaf"]))
