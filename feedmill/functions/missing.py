"""Opt-in conversion of other data stores' missing-value sentinels to nulls."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    LongType,
    ShortType,
)

from feedmill.functions.types import column

# Data stores without null support use the minimum value of the column's type as a sentinel.
NULL_SENTINELS = {
    ByteType(): -(2**7),
    ShortType(): -(2**15),
    IntegerType(): -(2**31),
    LongType(): -(2**63),
    FloatType(): float(np.finfo(np.float32).min),
    DoubleType(): float(np.finfo(np.float64).min),
}


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sentinel_to_null(value: Column, data_type: DataType) -> Column:
    """Replace the type's null sentinel, NaN and infinite values with null, including inside arrays."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: sentinel_to_null(element, data_type.elementType)
        )
    if data_type not in NULL_SENTINELS:
        return value
    finite_value = (
        finite_or_null(value) if isinstance(data_type, FractionalType) else value
    )
    return F.when(value != NULL_SENTINELS[data_type], finite_value)


def sentinels_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`sentinel_to_null` to the given columns, or to all columns by default."""
    column_names = df.columns if columns is None else columns
    return df.withColumns(
        {
            name: sentinel_to_null(column(name), df.schema[name].dataType)
            for name in column_names
        }
    )
