"""Bucketed shuffle for numeric records too small and numerous for one Spark row each, such as corpus n-grams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedmill.llm.texts import find_run_starts
from feedmill.plans.arrow_groups import coalesce_batches

PACKET_SCHEMA = "route long, parcel binary"


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles records in *packets*: one compressed blob per batch and destination, stored as a single Spark row.

    A batch is split into at most ``fan_out`` packets; otherwise packets would shrink to single records as the corpus
    grows. With more buckets than that, packets are first shuffled to bucket ranges, then merged and split again.
    """

    count: int
    fields: tuple[tuple[str, str], ...]
    fan_out: int = 4096

    def pack(self, bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``PACKET_SCHEMA`` rows, routed by bucket ids from 0 to ``count - 1``."""
        records = np.empty(len(bucket), self._record)
        for name, values in {"bucket": bucket, **columns}.items():
            records[name] = values
        return self._cut(records, math.ceil(self.count / self.fan_out))

    def apply(
        self,
        packets: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the records of each non-empty bucket, in the format returned by :meth:`unpack`."""
        buckets = self.routed(packets).groupBy("route")
        return buckets.applyInArrow(
            lambda group: pa.table(func(self.unpack(group))), schema
        )

    def routed(self, packets: DataFrame) -> DataFrame:
        """Shuffle and split packets until each packet's ``route`` is the bucket id of its records."""
        width = math.ceil(self.count / self.fan_out)
        while width > 1:
            width = math.ceil(width / self.fan_out)
            shuffled = packets.repartition("route").sortWithinPartitions("route")
            packets = shuffled.mapInArrow(
                partial(self._forward, width=width), PACKET_SCHEMA
            )
        return packets

    def unpack(self, packets: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decompress packets into a structured array.

        A bucket's records from a single :meth:`pack` call stay contiguous and in their original order.
        """
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self._record.itemsize
        chunks = [
            np.frombuffer(decompress(packet), np.uint8).reshape(record_size, -1)
            for packet in packets["parcel"].to_pylist()
        ]
        return (
            np.concatenate([chunk.T.copy() for chunk in chunks])
            .view(self._record)
            .ravel()
        )

    @property
    def _record(self) -> np.dtype:
        return np.dtype([("bucket", "<u4"), *self.fields])

    def _forward(
        self, batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._cut(self.unpack(batch), width) for batch in coalesce_batches(batches)
        )

    def _cut(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        routes = records["bucket"] // width
        if (routes[1:] < routes[:-1]).any():
            order = np.argsort(
                routes.astype(np.min_scalar_type(self.count // width)), kind="stable"
            )
            routes = routes[order]
            records = records.take(order)
        starts = find_run_starts(routes)
        # Transpose to group bytes by their offset in the record, so small and similar numbers compress very well.
        byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
        compress = zstandard.ZstdCompressor(level=1).compress
        packets = [
            compress(chunk.T.ravel()) for chunk in np.split(byte_matrix, starts)[1:]
        ]
        return pa.record_batch(
            {
                "route": routes[starts].astype(np.int64),
                "parcel": pa.array(packets, pa.binary()),
            }
        )
