"""Helpers for processing many groups in one Arrow batch, which is much cheaper than one call per group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_TARGET_BATCH_BYTES = 8 << 20
_MAX_BUFFERED_BATCHES = 4096


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into non-empty batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes or len(buffer) >= _MAX_BUFFERED_BATCHES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_batches(
    batches: Iterable[pa.RecordBatch], list_column: str, target_elements: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``target_elements`` elements in ``list_column``.

    The lists must be non-null. Rows are never split.
    """
    for batch in filter(len, batches):
        lengths = batch[list_column].value_lengths().to_numpy()
        offsets = np.flatnonzero(
            np.diff((lengths.cumsum() - lengths) // target_elements, prepend=-1)
        )
        yield from (batch[start:end] for start, end in pairwise([*offsets, len(batch)]))


def to_sorted_batch(table: pa.Table, columns: Sequence[str]) -> pa.RecordBatch:
    """Convert a non-empty table to a single batch sorted in Spark's ascending order (nulls first)."""
    sort_keys = [(name, "ascending") for name in columns]
    return pa.concat_batches(table.to_batches()).sort_by(
        sort_keys, null_placement="at_start"
    )


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose keys differ from the previous row's (null-safe)."""
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def with_group_starts(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch of a sorted stream with its :func:`group_start_mask`, computed across batch boundaries."""
    last_row = []
    for batch in filter(len, batches):
        yield batch, group_start_mask(pa.concat_batches([*last_row, batch]), keys)[
            len(last_row) :
        ]
        last_row = [batch[-1:]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split values into lists that start at the given offsets."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def list_element_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position in that list. The lists must be non-null."""
    return run_element_indices(lists.value_lengths().to_numpy())


def run_element_indices(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position in that run, given the lengths of consecutive runs."""
    run_idx = np.arange(len(run_lengths)).repeat(run_lengths)
    return (
        run_idx,
        np.arange(len(run_idx)) - (run_lengths.cumsum() - run_lengths)[run_idx],
    )
