"""Schema type names and their mappings to Spark and Arrow types.

A schema is a list of ``(name, type name)`` pairs or an equivalent dict. Every loader can report its schema
and accept an edited version. Spark has microsecond precision, so NANOTIME and NANOTIMESTAMP are stored as
64-bit nanosecond counts. MONTH is stored as the first day of the month, and the other time-of-day types
as intervals since midnight.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

Schema = Mapping[str, str] | Iterable[tuple[str, str]]

# Order matters: when several names map to the same Spark type, type_name() returns the first.
SPARK_TYPES: dict[str, DataType] = {
    "BOOL": BooleanType(),
    "CHAR": ByteType(),
    "SHORT": ShortType(),
    "INT": IntegerType(),
    "LONG": LongType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "SYMBOL": StringType(),
    "UUID": StringType(),
    "BLOB": BinaryType(),
    "DATE": DateType(),
    "MONTH": DateType(),
    "TIME": DayTimeIntervalType(),
    "MINUTE": DayTimeIntervalType(),
    "SECOND": DayTimeIntervalType(),
    "TIMESTAMP": TimestampNTZType(),
    "DATETIME": TimestampNTZType(),
    "NANOTIME": LongType(),
    "NANOTIMESTAMP": LongType(),
}

# Map Arrow types to schema type names. Unsigned integers widen to the next signed type, up to LONG.
_ARROW_TYPES = {
    "bool": "BOOL",
    "int8": "CHAR",
    "uint8": "SHORT",
    "int16": "SHORT",
    "uint16": "INT",
    "int32": "INT",
    "uint32": "LONG",
    "int64": "LONG",
    "uint64": "LONG",
    "float": "FLOAT",
    "double": "DOUBLE",
    "string": "STRING",
    "large_string": "STRING",
    "string_view": "STRING",
    "date32[day]": "DATE",
    "timestamp[ms]": "TIMESTAMP",
    "timestamp[ns]": "NANOTIMESTAMP",
    "time32[s]": "SECOND",
    "time32[ms]": "TIME",
    "time64[ns]": "NANOTIME",
}
_ARROW_TYPES_WIDENED = {
    "halffloat": "FLOAT",
    "date64[ms]": "TIMESTAMP",
    "time64[us]": "TIME",
}

_DECIMAL = re.compile(r"DECIMAL\((\d+), ?(\d+)\)")
_COMPATIBLE_TYPE_GROUPS = (
    (BooleanType, NumericType),
    (DateType, TimestampType, TimestampNTZType),
    (StringType, BinaryType),
)
_NANOS_PER_UNIT = {"s": 10**9, "ms": 10**6, "us": 10**3, "ns": 1}


def column(name: str) -> Column:
    """Reference a top-level column, escaping any dots or backticks in its name."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, even if ``body`` references it multiple times."""
    return F.transform(F.array(value), body)[0]


def spark_type(name: str) -> DataType:
    """Return the Spark type for a type name such as ``LONG``, ``DOUBLE[]`` or ``DECIMAL(18,3)``."""
    name = name.upper()
    if name.endswith("[]"):
        return ArrayType(spark_type(name[:-2]))
    if decimal_match := _DECIMAL.fullmatch(name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    if name not in SPARK_TYPES:
        raise ValueError(
            f"unsupported type {name!r}; use one of {', '.join(SPARK_TYPES)}"
        )
    return SPARK_TYPES[name]


def struct_type(schema: Schema) -> StructType:
    return StructType(
        [
            StructField(name, spark_type(column_type))
            for name, column_type in dict(schema).items()
        ]
    )


def type_name(data_type: DataType) -> str:
    """Return the schema type name for a Spark type, falling back to its uppercase Spark name."""
    if isinstance(data_type, ArrayType):
        return type_name(data_type.elementType) + "[]"
    matching_names = (
        name
        for name, candidate_type in SPARK_TYPES.items()
        if candidate_type == data_type
    )
    return next(matching_names, data_type.simpleString().upper())


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a schema as a DataFrame of column names and types."""
    rows = [(field.name, type_name(field.dataType)) for field in schema]
    return spark.createDataFrame(rows, "name string, type string")


def can_convert(source_type: DataType, target_type: DataType) -> bool:
    """Check whether a cast is allowed: within a compatible type group, or from an atomic type to string."""
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return can_convert(source_type.elementType, target_type.elementType)
    if source_type == target_type or (
        isinstance(source_type, AtomicType) and isinstance(target_type, StringType)
    ):
        return True
    return any(
        isinstance(source_type, group) and isinstance(target_type, group)
        for group in _COMPATIBLE_TYPE_GROUPS
    )


def select_and_cast(
    df: DataFrame, columns: Iterable[str] | None = None, overrides: Schema = ()
) -> DataFrame:
    """Select columns and apply type overrides, rejecting unknown columns and unsupported casts before reading data."""
    source_types = {field.name: field.dataType for field in df.schema}
    column_names = list(source_types if columns is None else columns)
    target_types = {
        name: spark_type(column_type) for name, column_type in dict(overrides).items()
    }
    if unknown_columns := [
        name for name in column_names if name not in source_types
    ] + [name for name in target_types if name not in column_names]:
        raise ValueError(
            f"unknown columns {unknown_columns}; the source has {list(source_types)}"
        )
    for name, data_type in target_types.items():
        if not can_convert(source_types[name], data_type):
            raise TypeError(
                f"column {name} is {type_name(source_types[name])} and cannot load as {type_name(data_type)}"
            )
    return df.select(
        *[
            column(name).cast(target_types.get(name, source_types[name])).alias(name)
            for name in column_names
        ]
    )


def validate_schema(actual: StructType, expected: StructType, target_name: str) -> None:
    """Raise ``TypeError`` if column names, order or types differ from the schema that ``target_name`` expects."""
    if actual.simpleString() != expected.simpleString():
        raise TypeError(
            f"{target_name} expects {expected.simpleString()} but got {actual.simpleString()}"
        )


def arrow_type_name(arrow_type: pa.DataType) -> str:
    """Return the schema type name for an Arrow type, or VOID if there is no mapping."""
    if pa.types.is_dictionary(arrow_type):
        return arrow_type_name(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        arrow_type = pa.timestamp(arrow_type.unit)
    return _ARROW_TYPES.get(str(arrow_type), "VOID")


def arrow_to_spark_type(arrow_type: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type, falling back to Spark's default mapping for unlisted types."""
    if pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type):
        return ArrayType(arrow_to_spark_type(arrow_type.value_type))
    name = _ARROW_TYPES_WIDENED.get(str(arrow_type)) or arrow_type_name(arrow_type)
    return (
        from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
        if name == "VOID"
        else spark_type(name)
    )


def convert_arrow(
    values: pa.Array | pa.ChunkedArray, target_type: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    """Cast an Arrow array to a Spark-compatible type.

    Unsigned values outside the signed 64-bit range become null. Temporal values are converted to
    nanoseconds when cast to a 64-bit integer, and floored to microseconds when cast to a timestamp or interval.
    """
    source_type = values.type
    if source_type == target_type:
        return values
    if pa.types.is_dictionary(source_type):
        return convert_arrow(values.cast(source_type.value_type), target_type)
    if source_type == pa.uint64() and target_type == pa.int64():
        signed = values.cast(target_type, safe=False)
        return pc.if_else(pc.less(signed, 0), None, signed)
    is_temporal = (
        pa.types.is_timestamp(source_type)
        or pa.types.is_time(source_type)
        or pa.types.is_duration(source_type)
    )
    if is_temporal and (
        target_type == pa.int64()
        or pa.types.is_timestamp(target_type)
        or pa.types.is_duration(target_type)
    ):
        ticks = (
            values.cast(pa.int32()) if pa.types.is_time32(source_type) else values
        ).cast(pa.int64())
        if target_type == pa.int64():
            return pc.multiply_checked(ticks, _NANOS_PER_UNIT[source_type.unit])
        if source_type.unit != "ns":
            return pc.multiply_checked(
                ticks, _NANOS_PER_UNIT[source_type.unit] // 1000
            ).cast(target_type)
        truncated_micros = pc.divide(ticks, 1000)
        return pc.subtract(
            truncated_micros,
            pc.less(ticks, pc.multiply(truncated_micros, 1000)).cast(pa.int64()),
        ).cast(target_type)
    return values.cast(target_type, safe=not pa.types.is_floating(target_type))
