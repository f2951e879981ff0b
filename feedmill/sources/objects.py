"""Read object stores as tables of ``object_key``, ``modified_at`` and ``content``, and decode objects in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.temporal import from_nanos
from feedmill.plans.arrow_groups import coalesce_batches
from feedmill.plans.isolation import ChildProcess, ChildProcessCrash
from feedmill.plans.parallelism import spread
from feedmill.plans.scans import number_rows
from feedmill.plans.storage import SharedPath, cached
from feedmill.sinks.partitioned import Table, Transform
from feedmill.sources.listing import file_content, list_files

# A batch of rows from one object. Values are equal-length arrays, or scalars that are repeated for every row.
Piece = Mapping[str, Any]

NO_CONTENT_ERROR = "the object has no content"

_BATCH_ROWS = 1 << 15
_BATCH_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10


class UnreadableObjectError(Exception):
    """Raised when an object's content is malformed. The failure is reported and other objects are still processed."""


@contextmanager
def parsing() -> Iterator[None]:
    """Re-raise any exception as :class:`UnreadableObjectError`, since corrupt input can cause any error type.

    Keep storage and network I/O outside this context.
    """
    try:
        yield
    except UnreadableObjectError:
        raise
    except Exception as error:
        raise UnreadableObjectError(f"{type(error).__name__}: {error}") from error


@dataclass(frozen=True)
class DecodeResult:
    """Decoded rows, plus one row with a non-null ``error`` for each unreadable object."""

    outcomes: DataFrame

    def rows(self) -> DataFrame:
        return self.outcomes.where(F.col("error").isNull()).drop("error")

    def failures(self) -> DataFrame:
        return self.outcomes.where(F.col("error").isNotNull()).select(
            "object_key", "error"
        )

    def save(
        self, table: Table, failure_table: Table, transform: Transform | None = None
    ) -> Table:
        """Write rows and failures, decoding the objects only once."""
        with cached(self.outcomes):
            table.append(self.rows(), transform)
            failure_table.append(self.failures().hint("rebalance"))
        return table


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under a bucket or directory. Content is fetched only if a query uses it, after filtering."""
    root = SharedPath(spark, root).qualified().rstrip("/") + "/"
    files = list_files(spark, root)
    key = F.col("object_key")
    cost_bytes = (
        files.agg(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    repartitioned = files.repartition(
        max(spark.sparkContext.defaultParallelism, cost_bytes // _TASK_BYTES), key
    )
    modified_at = from_nanos(F.col("modified_ns"))
    return repartitioned.select(
        key, modified_at.alias("modified_at"), file_content(root, key).alias("content")
    )


def filter_by_suffix(objects: DataFrame, *suffixes: str) -> DataFrame:
    has_suffix = F.lit(False)
    for suffix in suffixes:
        has_suffix |= F.col("object_key").endswith(suffix)
    return objects.where(has_suffix)


def list_objects(
    objects: DataFrame, prefix: str = "", offset: int = 0, length: int = 100
) -> DataFrame:
    """List objects under a prefix with their size, MD5 hash and requested byte range, numbered from 1 in key order."""
    if offset < 0 or length < 0:
        raise ValueError("offset and length must not be negative")
    listing = objects.where(F.col("object_key").startswith(prefix)).select(
        "object_key",
        "modified_at",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("etag"),
        F.substring("content", offset + 1, length).alias("range_bytes"),
    )
    numbered = number_rows(listing, [], ["object_key"], "place")
    return numbered.select(
        "object_key", (F.col("place") + 1).alias("list_index"), *listing.columns[1:]
    )


def decode_objects(
    objects: DataFrame,
    decode: Callable[[str, bytes], Iterable[Piece]],
    schema: StructType | str,
    isolated: bool = False,
) -> DecodeResult:
    """Run ``decode(key, content)`` for each object on the executors and stream the resulting row batches.

    Batches yielded before an :class:`UnreadableObjectError` are kept. Missing columns are filled with null.
    Set ``isolated`` for native decoders to run them in a subprocess, where a crash fails only the current object.
    """
    row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType(
        [
            *StructType.fromDDL("object_key string, error string"),
            *row_schema.toNullable(),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_object(key: str, content: bytes | None) -> Iterator[pa.RecordBatch]:
        try:
            if content is None:
                raise UnreadableObjectError(NO_CONTENT_ERROR)
            for row_batch in decode(key, content):
                yield from _to_arrow_table(
                    {"object_key": key, **row_batch}, arrow_schema
                ).to_batches(_BATCH_ROWS)
        except UnreadableObjectError as error:
            yield from build_error_batches(key, str(error))

    def build_error_batches(key: str, error: str) -> list[pa.RecordBatch]:
        return _to_arrow_table(
            {"object_key": key, "error": error}, arrow_schema
        ).to_batches()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(
            ChildProcess(lambda *args: list(decode_object(*args)))
        ) as decode_in_subprocess:
            for key, content in (
                pair for batch in batches for pair in zip(*batch.columns)
            ):
                try:
                    yield from (decode_in_subprocess if isolated else decode_object)(
                        key.as_py(), content.as_py()
                    )
                except ChildProcessCrash as crash:
                    yield from build_error_batches(
                        key.as_py(), f"the decoder crashed: {crash}"
                    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(decode_batches(batches), _BATCH_BYTES)

    return DecodeResult(
        spread(objects.select("object_key", "content")).mapInArrow(
            decode_partition, output_schema
        )
    )


def _to_arrow_table(row_batch: Piece, schema: pa.Schema) -> pa.Table:
    array_types = (list, np.ndarray, pa.Array, pa.ChunkedArray)
    length = next(
        (
            len(values)
            for values in row_batch.values()
            if isinstance(values, array_types)
        ),
        1,
    )
    columns = []
    for field in schema:
        values = row_batch.get(field.name)
        if isinstance(values, (list, np.ndarray)):
            values = pa.array(values, field.type)
        columns.append(
            values
            if isinstance(values, array_types)
            else pa.repeat(pa.scalar(values, field.type), length)
        )
    return pa.Table.from_arrays(columns, schema=schema)
