"""Group timestamped samples into *pieces*: arrays of evenly spaced amplitudes within one time block.

A sample is four bytes, far less than the per-row overhead. Each task therefore deduplicates its input and
packs it into one array per sensor and block, so only those arrays are shuffled. After the shuffle, the same
step merges them in batches of bounded size, so memory use does not grow with the length of a series or the
number of duplicate timestamps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.temporal import to_micros
from feedmill.plans.arrow_groups import (
    to_list_array,
    coalesce_batches,
    list_element_indices,
    split_batches,
)

_SENSOR_BLOCK_KEYS = ["sid", "block"]
_MERGE_BATCH_SIZE = 1 << 18


def split_into_pieces(samples: DataFrame, step: int, span_bits: int) -> DataFrame:
    """Split non-null samples into pieces, deduplicating by ``sid`` and time and keeping the maximum amplitude.

    A block spans ``2 ** span_bits`` microseconds. Each piece has a ``start``, ``end``, ``size``, sample offset
    (``place_in_block``), the ``gap`` since the previous sample in the block, and its ``values``.
    """
    values_type = f"array<{dict(samples.dtypes)['amplitude']}>"
    packed_schema = (
        f"sid string, block bigint, micros array<bigint>, amplitude {values_type}"
    )
    metadata_fields = ", ".join(
        f"{name} bigint" for name in ("start", "end", "size", "place_in_block", "gap")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_pack_samples, coalesce_batches(batches))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pieces(blocks, step)
            for blocks in _merge_block_rows(batches)
            if blocks.num_rows
        )

    micros = to_micros(F.col("ts"))
    return (
        samples.select(
            "sid",
            F.shiftright(micros, span_bits).alias("block"),
            micros.alias("micros"),
            "amplitude",
        )
        .mapInArrow(pack, packed_schema)
        .repartition(*_SENSOR_BLOCK_KEYS)
        .sortWithinPartitions(*_SENSOR_BLOCK_KEYS)
        .mapInArrow(
            merge, f"sid string, block bigint, {metadata_fields}, values {values_type}"
        )
    )


def _pack_samples(samples: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate samples and pack them into one row of time-sorted arrays per sensor and block.

    The input order of sensors is preserved.
    """
    sensor = samples["sid"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    block, micros, amplitude = (
        samples[name].to_numpy() for name in ("block", "micros", "amplitude")
    )
    order = np.lexsort([micros, sensor])
    group_starts = np.flatnonzero(
        np.append(True, np.diff(sensor[order]) | np.diff(micros[order]))
    )
    unique_idx = order[group_starts]
    max_amplitudes = np.maximum.reduceat(amplitude[order], group_starts)
    block_starts = np.flatnonzero(
        np.append(True, np.diff(sensor[unique_idx]) | np.diff(block[unique_idx]))
    )
    arrays = [
        to_list_array(values, block_starts)
        for values in (micros[unique_idx], max_amplitudes)
    ]
    return pa.record_batch(
        [
            *samples.select(_SENSOR_BLOCK_KEYS).take(unique_idx[block_starts]).columns,
            *arrays,
        ],
        samples.schema.names,
    )


def _merge_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows from :func:`_pack_samples` into a single row per sensor and block."""
    pending = []
    # A batch of arrays can hold millions of samples, and sorting takes about 100 bytes per sample.
    for batch in split_batches(batches, "micros", _MERGE_BATCH_SIZE):
        combined = pa.concat_batches([*pending, batch])
        sample_keys = combined.select(_SENSOR_BLOCK_KEYS).take(
            combined["micros"].value_parent_indices()
        )
        columns = [
            *sample_keys.columns,
            combined["micros"].flatten(),
            combined["amplitude"].flatten(),
        ]
        merged = _pack_samples(pa.record_batch(columns, combined.schema.names))
        yield merged[:-1]
        pending = [merged[-1:].cast(batch.schema)]
    yield from pending


def _pieces(blocks: pa.RecordBatch, step: int) -> pa.RecordBatch:
    micros, (block_idx, sample_idx) = blocks[
        "micros"
    ].flatten().to_numpy(), list_element_indices(blocks["micros"])
    gap = np.diff(micros, prepend=0)
    piece_starts = np.flatnonzero((sample_idx == 0) | (gap != step))
    sizes = np.diff(piece_starts, append=len(micros))
    return pa.record_batch(
        {
            **{
                name: blocks[name].take(block_idx[piece_starts])
                for name in _SENSOR_BLOCK_KEYS
            },
            "start": micros[piece_starts],
            "end": micros[piece_starts + sizes - 1],
            "size": sizes,
            "place_in_block": sample_idx[piece_starts],
            "gap": pa.array(gap[piece_starts], mask=sample_idx[piece_starts] == 0),
            "values": to_list_array(blocks["amplitude"].flatten(), piece_starts),
        }
    )
