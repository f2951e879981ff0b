"""Tests for merging packed samples into one array per sensor and block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from feedmill.plans.arrow_groups import to_list_array
from feedmill.signals.pieces import _merge_block_rows

TIMES = 10_000 * np.arange(30_000)


def measure_merge_peak_bytes(num_blocks):
    """Merge a single batch, verify the output and return the peak traced memory in bytes.

    Each block has five input rows, and each row holds the maximum amplitude at every fifth timestamp.
    """
    blocks = np.arange(num_blocks).repeat(5)
    offsets = len(TIMES) * np.arange(len(blocks))
    phases = np.arange(len(blocks))[:, None] + np.arange(len(TIMES))
    batch = pa.record_batch(
        {
            "sid": ["N.A..HHZ"] * len(blocks),
            "block": blocks,
            "micros": to_list_array(((blocks[:, None] << 29) + TIMES).ravel(), offsets),
            "amplitude": to_list_array((blocks[:, None] - phases % 5).ravel(), offsets),
        }
    )
    tracemalloc.start()
    try:
        rows = (
            row
            for merged_batch in _merge_block_rows(iter([batch]))
            for row in merged_batch.to_struct_array()
        )
        for block, row in zip(range(num_blocks), rows, strict=True):
            assert row["block"].as_py() == block
            assert np.array_equal(row["micros"].values, (block << 29) + TIMES)
            assert np.array_equal(row["amplitude"].values, np.full(len(TIMES), block))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_merge_peak_memory_does_not_scale_with_batch_size():
    assert measure_merge_peak_bytes(32) < 1.5 * measure_merge_peak_bytes(4)
