"""Strict JSON parsing built on Spark's VARIANT type.

``from_json`` coerces between types (a number into a string field, a quoted ``"NaN"`` into a double), and
one invalid element can null out an entire array. These helpers parse a document once and extract a value
only if it has the expected JSON type. Mismatches become null without affecting other values.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from feedmill.functions.codes import translate
from feedmill.functions.missing import finite_or_null
from feedmill.functions.text_forms import TEMPORAL_FORMATS, format_text, parse_text
from feedmill.functions.types import let, spark_type
from feedmill.session import JSON_ALLOW_DUPLICATES_KEY

# Expected JSON structure: a type name, a dict of field shapes (object), or a list of one element shape (array).
Shape = str | Mapping[str, "Shape"] | list["Shape"]

# Map Spark's inferred variant types to JSON types.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
}


def check_duplicate_key_config(spark: SparkSession) -> None:
    """Warn if duplicate JSON key handling is not configured. Spark only exposes it as a session setting."""
    if spark.conf.get(JSON_ALLOW_DUPLICATES_KEY, None) is None:
        warnings.warn(
            f"JSON with a repeated key counts as malformed unless {JSON_ALLOW_DUPLICATES_KEY} is true",
            stacklevel=3,
        )


def parse_json_strict(text: Column) -> Column:
    """Parse a string into a variant, returning null unless it contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in
    a two-element array with its own hash as the second element. Trailing content invalidates the array,
    and the hash prevents the input from spoofing the wrapper.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    ).try_cast("array<variant>")
    return let(
        wrapped,
        lambda pair: F.when(
            (F.size(pair) == 2) & (F.get(pair, 1).try_cast("string") == checksum),
            pair[0],
        ),
    )


def is_object(value: Column) -> Column:
    return value.try_cast("struct<_:variant>").isNotNull()


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null if the value is not an array."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Return the fields of a JSON object as a map of variants, or null if the value is not an object."""
    return value.try_cast("map<string,variant>")


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, number or null."""
    return translate(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0),
        _JSON_TYPES,
        F.lit("null"),
    )


def get_object_field(value: Column, key: str) -> Column:
    """Return the JSON object field that exactly matches ``key``, or null if it is missing."""
    quote = "'" if '"' in key else '"'
    return F.try_variant_get(value, f"$[{quote}{key}{quote}]", "variant")


def cast_variant(value: Column, shape: Shape) -> Column:
    """Cast a variant to the Spark type described by ``shape``. Objects become structs and lists become arrays."""
    if isinstance(shape, Mapping):
        return F.struct(
            *[
                cast_variant(get_object_field(value, key), field_shape).alias(key)
                for key, field_shape in shape.items()
            ]
        )
    if isinstance(shape, list):
        return F.transform(
            get_array_elements(value), lambda element: cast_variant(element, shape[0])
        )
    if shape.endswith("[]"):
        return cast_variant(value, [shape[:-2]])
    data_type = spark_type(shape)
    variant_type = F.schema_of_variant(value)
    if _is_quoted(shape):
        return parse_text(
            F.when(variant_type == "STRING", value.try_cast("string")), shape
        )
    if isinstance(data_type, BooleanType):
        return F.when(variant_type == "BOOLEAN", value.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(variant_type == "BIGINT", value.try_cast(data_type))
    number = value.try_cast(data_type)
    is_number = F.substring_index(variant_type, "(", 1).isin(
        "BIGINT", "DOUBLE", "DECIMAL"
    )
    return F.when(
        is_number,
        number if isinstance(data_type, DecimalType) else finite_or_null(number),
    )


def shape_to_spark_type(shape: Shape) -> DataType:
    """Return the Spark type that :func:`cast_variant` produces for ``shape``."""
    if isinstance(shape, Mapping):
        return StructType(
            [
                StructField(key, shape_to_spark_type(field_shape))
                for key, field_shape in shape.items()
            ]
        )
    return (
        ArrayType(shape_to_spark_type(shape[0]))
        if isinstance(shape, list)
        else spark_type(shape)
    )


def format_json_object(field_specs: Mapping[str, tuple[Column, str]]) -> Column:
    """Serialize ``{key: (value, type name)}`` as compact JSON, keeping nulls and formatting temporal values as strings."""

    def format_value(value: Column, type_name: str) -> Column:
        if type_name.endswith("[]"):
            return F.transform(
                value, lambda element: format_value(element, type_name[:-2])
            )
        return format_text(value, type_name) if _is_quoted(type_name) else value

    fields = [
        format_value(value, type_name).alias(key)
        for key, (value, type_name) in field_specs.items()
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _is_quoted(type_name: str) -> bool:
    return type_name.upper() in (*TEMPORAL_FORMATS, "STRING", "SYMBOL", "UUID", "BLOB")
