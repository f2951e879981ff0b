"""Numeric series stored as segments: arrays of bounded size, each with its offset in the series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from feedmill.functions.temporal import integer_divide
from feedmill.plans.blocks import block_bits
from feedmill.plans.scans import number_rows
from feedmill.plans.storage import materialize

# Takes a matrix of equal-length series, one per row. Returns each output field as a matrix or one row to broadcast.
Kernel = Callable[[np.ndarray], Mapping[str, np.ndarray]]


def task_bits(df: DataFrame) -> int:
    """Return log2 of the number of values a task processes at once.

    This is four times the block size, because a value is much smaller than a row.
    """
    return block_bits(df) + 2


@dataclass(frozen=True)
class Series:
    """A collection of series identified by ``keys``.

    Each row of ``segments`` has the key columns, the total series ``length``, and the ``values`` from ``offset`` on.
    """

    segments: DataFrame
    keys: Sequence[str]

    @classmethod
    def from_arrays(cls, df: DataFrame, keys: Sequence[str], values_col: str) -> Series:
        """Build one series from each non-empty array in ``values_col``."""
        metadata_cols = [
            F.size(values_col).cast("bigint").alias("length"),
            F.lit(0).cast("bigint").alias("offset"),
        ]
        return cls(
            df.where(F.size(values_col) > 0).select(
                *keys, *metadata_cols, F.col(values_col).alias("values")
            ),
            keys,
        )

    @classmethod
    def from_points(cls, points: DataFrame, keys: Sequence[str]) -> Series:
        """Build series from rows in the format returned by :meth:`points`."""
        values = F.sort_array(F.collect_list(F.struct("position", "value")))[
            "value"
        ].alias("values")
        blocks = points.groupBy(
            *keys, "length", F.shiftright("position", block_bits(points)).alias("block")
        )
        return cls(
            blocks.agg(F.min("position").alias("offset"), values).drop("block"), keys
        )

    @classmethod
    def from_rows(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
    ) -> Series:
        """Build series from one value per row. Keys must be non-null and ``order`` must be unique within each key."""
        lengths = materialize(
            df.groupBy(*keys).agg(F.count("*").alias("length")), "lengths"
        )
        numbered = number_rows(df, keys, order, "position").select(
            *keys, "position", F.col(value_col).alias("value")
        )
        return cls.from_points(numbered.join(lengths, list(keys)), keys).materialized()

    def points(self) -> DataFrame:
        """Explode the series into one row per value, with the keys, ``length``, ``position`` and ``value``."""
        exploded = self.segments.select(
            *self.keys,
            "length",
            "offset",
            F.posexplode("values").alias("index", "value"),
        )
        return exploded.select(
            *self.keys,
            "length",
            (F.col("offset") + F.col("index")).alias("position"),
            "value",
        )

    def materialized(self) -> Series:
        return Series(materialize(self.segments, "segments"), self.keys)

    def union(self, other: Series) -> Series:
        return Series(self.segments.unionByName(other.segments), self.keys)

    def mapped(self, kernel: Kernel, output_schema: str) -> Series:
        """Apply ``kernel`` to each segment's values using :func:`map_arrays`."""
        return Series(
            self.segments.withColumn(
                "values", map_arrays(F.col("values"), kernel, output_schema)
            ),
            self.keys,
        )

    def zipped(self, other: Series) -> Series:
        """Zip equal-length series element-wise into structs with ``first`` and ``second`` fields."""
        width = 1 << block_bits(self.segments)
        first = self.aligned(width).segments.withColumnRenamed("values", "first")
        second = other.aligned(width).segments.withColumnRenamed("values", "second")
        # Force a sort-merge join: the planner underestimates array sizes and might otherwise broadcast one side.
        joined = first.hint("merge").join(second, [*self.keys, "length", "offset"])
        return Series(
            joined.withColumn("values", F.arrays_zip("first", "second")).drop(
                "first", "second"
            ),
            self.keys,
        )

    def cut(self, width: Column | int) -> DataFrame:
        """Split the segments at every multiple of ``width``."""
        offset = F.col("offset")
        chunk_id = F.col("_number")
        chunk_ids = F.sequence(
            integer_divide(offset, width),
            integer_divide(offset + F.size("values") - 1, width),
        )
        start = F.greatest(chunk_id * width, offset)
        values = F.slice(
            "values",
            (start - offset + 1).cast("int"),
            ((chunk_id + 1) * width - start).cast("int"),
        )
        exploded = self.segments.withColumn("_number", F.explode(chunk_ids))
        return exploded.select(
            *self.keys, "length", start.alias("offset"), values.alias("values")
        )

    def aligned(self, width: int) -> Series:
        """Rechunk the series into segments that start at multiples of ``width``. Only arrays are shuffled."""
        start = (integer_divide(F.col("offset"), width) * width).alias("start")
        chunks = (
            self.cut(width)
            .groupBy(*self.keys, "length", start)
            .agg(concat_values_ordered_by("offset").alias("values"))
        )
        return Series(chunks.withColumnRenamed("start", "offset"), self.keys)

    def split_by_length(self) -> tuple[Series, Series | None]:
        """Split into series that fit in a task, as one segment each, and longer series (``None`` if there are none)."""
        max_length = 1 << task_bits(self.segments)
        is_short = F.col("length") <= max_length
        short = Series(self.segments.where(is_short), self.keys)
        long = Series(self.segments.where(~is_short), self.keys)
        return short.aligned(max_length), None if long.segments.isEmpty() else long


def concat_values_ordered_by(order_col: str) -> Column:
    """Return an aggregate that concatenates the ``values`` of a bounded group of segments, sorted by ``order_col``."""
    return F.flatten(
        F.sort_array(F.collect_list(F.struct(order_col, "values")))["values"]
    )


def map_arrays(values: Column, kernel: Kernel, output_schema: str) -> Column:
    """Apply a NumPy kernel to an array column, returning an array of structs with the fields in ``output_schema``.

    Arrays of equal length are batched into one kernel call, so millions of short series need few Python
    calls. Elements of type ``struct<re, im>`` are passed to the kernel as complex numbers.
    """
    element_type = StructType.fromDDL(output_schema)
    arrow_fields = list(to_arrow_type(element_type))

    @F.arrow_udf(ArrayType(element_type))
    def apply_kernel(arrays: pa.Array) -> pa.Array:
        input_offsets = arrays.offsets.to_numpy()
        flat_values = to_numpy_array(arrays.values)
        length_order = np.argsort(np.diff(input_offsets), kind="stable")
        lengths, group_starts = np.unique(
            np.diff(input_offsets)[length_order], return_index=True
        )
        results = [pa.array([], pa.list_(pa.struct(arrow_fields)))]
        for length, row_idx in zip(lengths, np.split(length_order, group_starts[1:])):
            outputs = kernel(
                flat_values[input_offsets[row_idx, None] + np.arange(length)]
            )
            width = np.shape(outputs[arrow_fields[0].name])[-1]
            columns = [
                pa.array(
                    np.broadcast_to(outputs[field.name], (len(row_idx), width)).ravel(),
                    field.type,
                )
                for field in arrow_fields
            ]
            offsets = np.arange(len(row_idx) + 1, dtype=np.int32) * width
            results.append(
                pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(columns, fields=arrow_fields)
                )
            )
        return pa.concat_arrays(results).take(np.argsort(length_order))

    # Mark as nondeterministic, or Spark would push down a filter inferred from a later explode and run the kernel twice.
    return apply_kernel.asNondeterministic()(values)


def to_numpy_array(elements: pa.Array) -> np.ndarray:
    """Convert real elements to doubles and ``struct<re, im>`` elements to complex numbers."""
    if pa.types.is_struct(elements.type):
        return to_numpy_array(elements.field("re")) + 1j * to_numpy_array(
            elements.field("im")
        )
    return elements.to_numpy(zero_copy_only=False).astype(np.float64)
