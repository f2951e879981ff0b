"""Batch writes to key-value stores: plain values, hashes and lists.

Spark computes the store's final state first, so each key is sent once however many updates it had.
Every entry carries a version (or a position, for lists) that makes writes idempotent and
order-independent. Tasks can therefore write in parallel, and retries and reruns have no further effect.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedmill.plans.scans import number_rows
from feedmill.plans.skew import HotKeys, get_latest_per_key, lookup
from feedmill.plans.storage import SharedPath
from feedmill.sinks.task_files import atomic_file

DEFAULT_BATCH_SIZE = 10_000


class KeyValueClient(Protocol):
    """A per-task connection to a store. It receives Arrow batches with the columns listed below.

    ``version`` is a struct compared field by field. An entry only overwrites one with a lower or equal version.
    """

    def set_values(self, batch: pa.RecordBatch) -> None:
        """Upsert values from the columns ``key``, ``value`` and ``version``."""

    def set_fields(self, batch: pa.RecordBatch) -> None:
        """Upsert hash fields from the columns ``key``, ``field``, ``value`` and ``version``."""

    def put_items(self, batch: pa.RecordBatch) -> None:
        """Write list items from the columns ``key``, ``position`` and ``value``."""

    def close(self) -> None:
        """Flush all received entries to durable storage."""


ClientFactory = Callable[[], KeyValueClient]


def batch_set(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    connect: ClientFactory,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> int:
    """Set each key to its latest non-null value by ``order``. All ``order`` columns are sent as the version.

    Returns the number of entries sent, as do :func:`batch_hash_set` and :func:`batch_push`.
    """
    _require_text(df, key, value)
    entries = df.select(
        F.col(key).alias("key"),
        F.col(value).alias("value"),
        F.struct(*order).alias("order"),
    )
    return _send_batches(
        _get_latest_entries(entries, ["key"]), connect, "set_values", batch_size
    )


def batch_hash_set(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    order: Sequence[str],
    connect: ClientFactory,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> int:
    """Set ``fields`` in each key's hash to their latest non-null values. Nulls never overwrite existing values."""
    _require_text(df, key)
    keyed_df = df.select(
        F.col(key).alias("key"), F.struct(*order).alias("order"), *fields
    )
    entries = keyed_df.unpivot(["key", "order"], list(fields), "field", "value")
    return _send_batches(
        _get_latest_entries(entries, ["key", "field"]),
        connect,
        "set_fields",
        batch_size,
    )


def batch_push(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    connect: ClientFactory,
    batch_size: int = DEFAULT_BATCH_SIZE,
    lengths: DataFrame | None = None,
) -> int:
    """Append non-null values to each key's list, sorted by ``order``.

    ``lengths`` provides the ``key`` and current ``length`` of existing lists.
    """
    _require_text(df, key, value)
    items = df.select(
        F.col(key).alias("key"), F.col(value).alias("value"), *order
    ).dropna(subset=["key", "value"])
    numbered_df = number_rows(items, ["key"], order, "position")
    if lengths is not None:
        numbered_df = lookup(numbered_df, lengths, HotKeys(items, ["key"]))
        numbered_df = numbered_df.withColumn(
            "position", F.col("position") + F.coalesce("length", F.lit(0))
        )
    return _send_batches(
        numbered_df.select("key", "position", "value"), connect, "put_items", batch_size
    )


@dataclass(frozen=True)
class FileStore:
    """A key-value store backed by Parquet files in a shared directory, for staging or testing writes.

    The read methods return only the first field of each version, whose type is ``version_type``.
    """

    folder: str

    def connect(self) -> KeyValueClient:
        return _FileClient(self.folder)

    def values(
        self, spark: SparkSession, version_type: str = "timestamp_ntz"
    ) -> DataFrame:
        return self._newest(
            spark,
            "values",
            f"key string, value string, version {version_type}",
            ["key"],
            ["version"],
        )

    def fields(
        self, spark: SparkSession, value_type: str, version_type: str = "timestamp_ntz"
    ) -> DataFrame:
        schema = f"key string, field string, value {value_type}, version {version_type}"
        return self._newest(spark, "fields", schema, ["key", "field"], ["version"])

    def items(self, spark: SparkSession) -> DataFrame:
        return self._newest(
            spark,
            "items",
            "key string, position bigint, value string",
            ["key", "position"],
            [],
        )

    def lengths(self, spark: SparkSession) -> DataFrame:
        return self.items(spark).groupBy("key").agg(F.count("*").alias("length"))

    def _newest(
        self,
        spark: SparkSession,
        entry_type: str,
        schema: str,
        keys: list[str],
        order: list[str],
    ) -> DataFrame:
        if not SharedPath(spark, f"{self.folder}/{entry_type}").exists():
            return spark.createDataFrame([], schema)
        latest_df = get_latest_per_key(
            spark.read.parquet(f"{self.folder}/{entry_type}"),
            keys,
            [*order, "written_ns"],
        ).drop("written_ns")
        return latest_df.withColumns(
            {
                name: F.col(name)[latest_df.schema[name].dataType.names[0]]
                for name in order
            }
        )


class _FileClient:
    FILE_BYTES = 64 << 20

    def __init__(self, folder: str):
        self._folder = folder
        self._waiting: dict[str, list[pa.RecordBatch]] = {}
        self._waiting_bytes = 0

    def set_values(self, batch: pa.RecordBatch) -> None:
        self._take("values", batch)

    def set_fields(self, batch: pa.RecordBatch) -> None:
        self._take("fields", batch)

    def put_items(self, batch: pa.RecordBatch) -> None:
        self._take("items", batch)

    def close(self) -> None:
        for entry_type, batches in self._waiting.items():
            table = pa.Table.from_batches(batches)
            with atomic_file(
                f"{self._folder}/{entry_type}/{uuid.uuid4().hex}.parquet"
            ) as file:
                pq.write_table(
                    table.append_column(
                        "written_ns", pa.repeat(time.time_ns(), table.num_rows)
                    ),
                    file,
                )
        self._waiting, self._waiting_bytes = {}, 0

    def _take(self, entry_type: str, batch: pa.RecordBatch) -> None:
        self._waiting.setdefault(entry_type, []).append(batch)
        self._waiting_bytes += batch.nbytes
        if self._waiting_bytes > self.FILE_BYTES:
            self.close()


def _require_text(df: DataFrame, *names: str) -> None:
    for name in names:
        if not isinstance(df.schema[name].dataType, StringType):
            raise TypeError(
                f"column {name} must be text, not {df.schema[name].dataType.simpleString()}"
            )


def _get_latest_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    latest_df = get_latest_per_key(
        entries.dropna(subset=["key", "value"]), keys, ["order"]
    )
    return latest_df.select(*keys, "value", F.col("order").alias("version"))


def _send_batches(
    entries: DataFrame, connect: ClientFactory, operation: str, batch_size: int
) -> int:
    if batch_size < 1:
        raise ValueError("the batch size must be positive")

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, sent_count = connect(), 0
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    getattr(client, operation)(batch.slice(start, batch_size))
                sent_count += batch.num_rows
        finally:
            client.close()
        yield pa.record_batch({"sent": [sent_count]})

    return (
        entries.mapInArrow(send_partition, "sent bigint").agg(F.sum("sent")).first()[0]
        or 0
    )
