"""Publish a stream to a message log."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.types import column, validate_schema, struct_type
from feedmill.plans.scans import number_rows
from feedmill.plans.storage import materialize
from feedmill.sinks.publish import to_log_entries
from feedmill.sources.message_log import PARTITION_KEY
from feedmill.streaming.numbered import DeduplicatingStreamJob

# Serializes ``{column name: (value, type name)}`` to a payload, like :func:`feedmill.sinks.publish.encode`.
Formatter = Callable[[Mapping[str, tuple[Column, str]]], Column]


class StreamPublisher(DeduplicatingStreamJob):
    """Append each distinct row of a stream to ``log`` as one message, exactly once across restarts.

    Rows must have exactly the columns in ``schema`` and are identified by the ``line`` key and ``seq_col``. Offsets
    start at 0 for each topic and partition, neither of which may be null. Each batch is numbered in parallel, ordered
    by key and sequence number, and shifted by each partition's previous end offset.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        schema: Mapping[str, str],
        line: Sequence[str],
        seq_col: str = "seq",
        *,
        topic: Column,
        partition: Column,
        key: Column,
        formatter: Formatter,
    ):
        validate_schema(stream.schema, struct_type(schema), "the publisher")
        super().__init__(stream, folder, line, seq_col)
        self._order = [*line, seq_col]
        self._message = {
            "topic": F.coalesce(topic, F.raise_error("a message needs a topic")),
            "msg_partition": F.coalesce(
                partition.cast("bigint"), F.raise_error("a message needs a partition")
            ),
            "msg_key": key.cast("string"),
            "payload": formatter(
                {name: (column(name), type_name) for name, type_name in schema.items()}
            ),
        }
        empty_messages = self.empty_batch().withColumns(
            {**self._message, "msg_offset": F.lit(0)}
        )
        self.log = self.batch_table("log", to_log_entries(empty_messages).schema)
        self._ends = self.keyed_table(
            "ends",
            "topic string, msg_partition bigint, end_offset bigint",
            PARTITION_KEY,
        )

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.withColumns(self._message).select(
            *dict.fromkeys([*self._message, *self._order])
        )
        numbered = number_rows(
            messages,
            PARTITION_KEY,
            [name for name in self._order if name not in PARTITION_KEY],
            "_place",
        )
        offset = F.col("_place")
        if self._ends.has_batch(batch_id - 1):
            end_offsets = materialize(
                self._ends.lookup(messages, before=batch_id), "partition-ends"
            )
            numbered = numbered.join(end_offsets, PARTITION_KEY, "left")
            offset = offset + F.coalesce("end_offset", F.lit(0))
        self.log.append_batch(
            to_log_entries(numbered.withColumn("msg_offset", offset)), batch_id
        )
        by_partition = self.log.read_batch(batch_id).groupBy(*PARTITION_KEY)
        self._ends.upsert(
            by_partition.agg((F.max("msg_offset") + 1).alias("end_offset")), batch_id
        )
