"""Split ordered rows into batches bounded by size or timeout, or into equal-sized chunks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedmill.functions.temporal import integer_divide, to_micros
from feedmill.plans.scans import number_rows
from feedmill.plans.sequential import SequentialFunction, apply_sequential
from feedmill.sources.message_log import MESSAGE_ID_COLUMNS, PARTITION_KEY


class _OpenBatch(NamedTuple):
    number: int
    opened_at: int
    room: int


@dataclass(frozen=True)
class _BatchRule:
    """Assigns batch numbers by size and timeout. Each boundary depends on the previous one, across the whole log.

    A batch carried over from an earlier block takes fewer than ``size`` of the next block's messages. A block's first
    new batch therefore has only ``size`` possible start offsets, and evaluating each one summarises the block exactly.
    """

    size: int
    timeout: int

    def run(
        self, batch: _OpenBatch, times: np.ndarray
    ) -> tuple[np.ndarray, _OpenBatch]:
        next_starts = self._successors(times).tolist()
        start = self._joining(batch, times)
        start_flags = np.zeros(len(times), dtype=np.int64)
        while start < len(times):
            start_flags[start], last_start, start = 1, start, next_starts[start]
        batch_numbers = batch.number + start_flags.cumsum()
        if not start_flags.any():
            return batch_numbers, batch._replace(room=batch.room - len(times))
        return batch_numbers, _OpenBatch(
            batch_numbers[-1], times[last_start], self.size - (len(times) - last_start)
        )

    def summarize(self, times: np.ndarray) -> tuple[np.ndarray, ...]:
        indices = np.arange(len(times))
        next_starts = self._successors(times)
        last_starts = np.where(next_starts < len(times), next_starts, indices)
        jump_counts = (last_starts != indices).astype(np.int64)
        while (last_starts[last_starts] != last_starts).any():
            jump_counts = jump_counts + jump_counts[last_starts]
            last_starts = last_starts[last_starts]
        last_starts = last_starts[: self.size]
        return (
            times[: self.size].copy(),
            jump_counts[: self.size] + 1,
            times[last_starts],
            self.size - (len(times) - last_starts),
        )

    def advance(self, batch: _OpenBatch, summary: tuple[np.ndarray, ...]) -> _OpenBatch:
        first_times, batch_counts, last_opened_at, remaining_capacity = summary
        start = self._joining(batch, first_times)
        if start == len(first_times):
            return batch._replace(room=batch.room - start)
        return _OpenBatch(
            batch.number + batch_counts[start],
            last_opened_at[start],
            remaining_capacity[start],
        )

    def _successors(self, times: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.arange(len(times)) + self.size,
            np.searchsorted(times, times + self.timeout),
        )

    def _joining(self, batch: _OpenBatch, times: np.ndarray) -> int:
        return int(
            min(batch.room, np.searchsorted(times, batch.opened_at + self.timeout))
        )


def split_into_batches(
    messages: DataFrame, size: int, timeout_ms: int, workers: int
) -> DataFrame:
    """Group each partition's messages into batches and return one row per batch.

    A batch holds at most ``size`` distinct messages, all sent within ``timeout_ms`` of its first message.
    ``slice_sizes`` lists the message counts when the batch is split across ``workers``.
    """
    if min(size, timeout_ms, workers) < 1:
        raise ValueError("batch size, timeout and number of workers must be positive")
    rule = _BatchRule(size, timeout_ms * 1000)
    assign_batches = SequentialFunction(
        rule.run, _OpenBatch(-1, 0, 0), rule.summarize, rule.advance
    )
    order = ["sent_at", "msg_offset"]
    message_times = messages.select(*MESSAGE_ID_COLUMNS, "sent_at").withColumn(
        "micros", to_micros(F.col("sent_at"))
    )
    output_field = StructField("batch_no", LongType())
    numbered = apply_sequential(
        message_times,
        PARTITION_KEY,
        order,
        assign_batches,
        ["micros"],
        output_field,
        distinct=True,
    )
    batches = numbered.groupBy(*PARTITION_KEY, "batch_no").agg(
        F.min(F.struct(*order)).alias("first"),
        F.max(F.struct(*order)).alias("last"),
        F.count("*").cast("int").alias("message_count"),
    )
    message_count = F.col("message_count")
    slice_size = integer_divide(message_count + workers - 1, workers).cast("int")
    return batches.select(
        *PARTITION_KEY,
        "batch_no",
        F.col("first.msg_offset").alias("first_offset"),
        F.col("last.msg_offset").alias("last_offset"),
        F.col("first.sent_at").alias("opened_at"),
        message_count,
        F.transform(
            F.sequence(message_count, F.lit(1), -slice_size),
            lambda remaining: F.least(remaining, slice_size),
        ).alias("slice_sizes"),
    )


def select_row_range(
    df: DataFrame,
    order: Sequence[str],
    start_row: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Select a range of rows by position and add a zero-based ``row_no``. ``order`` must be a unique sort key."""
    if start_row < 0 or (row_count is not None and row_count < 0):
        raise ValueError("the start row and the number of rows must not be negative")
    numbered = number_rows(df, [], order, "row_no").filter(F.col("row_no") >= start_row)
    return (
        numbered
        if row_count is None
        else numbered.filter(F.col("row_no") < start_row + row_count)
    )


def split_into_chunks(
    df: DataFrame,
    key: str,
    *,
    chunk_rows: int | None = None,
    chunk_count: int | None = None,
    start_row: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Compute chunk boundaries for a dataset ordered by a unique key, by chunk size, chunk count, or both.

    Each chunk records its inclusive key range, so :func:`read_chunk` can read it without renumbering the rows.
    """
    split_options = [
        option for option in (chunk_rows, chunk_count) if option is not None
    ]
    if not split_options or min(split_options) < 1:
        raise ValueError(
            "give a positive chunk size, a positive number of chunks, or both"
        )
    numbered = select_row_range(df.select(key), [key], start_row, row_count)
    chunk_sizes = {"size": chunk_rows} if chunk_rows else {}
    if chunk_count:
        available_rows = df.count() - start_row
        chunk_sizes["count"] = max(
            -(
                -(
                    available_rows
                    if row_count is None
                    else min(available_rows, row_count)
                )
                // chunk_count
            ),
            1,
        )
    offset = F.col("row_no") - start_row
    chunk_no_by_mode = F.create_map(
        *[
            expr
            for mode, size in chunk_sizes.items()
            for expr in (F.lit(mode), integer_divide(offset, size))
        ]
    )
    return (
        numbered.select(
            "*", F.explode(chunk_no_by_mode).alias("split_mode", "chunk_no")
        )
        .groupBy("split_mode", "chunk_no")
        .agg(
            F.min("row_no").alias("first_row"),
            F.count("*").alias("row_count"),
            F.min(key).alias(f"first_{key}"),
            F.max(key).alias(f"last_{key}"),
        )
    )


def read_chunk(df: DataFrame, key: str, chunk: Row) -> DataFrame:
    """Read one chunk from :func:`split_into_chunks`, using a key range filter that supports predicate pushdown."""
    return df.filter(F.col(key).between(chunk[f"first_{key}"], chunk[f"last_{key}"]))
