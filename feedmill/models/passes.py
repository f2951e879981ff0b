"""Iterative passes over cached training data, each aggregating a few small arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.plans.storage import cached

_FAN_IN = 32
_ROWS_PER_MATRIX = 2048


class RowMatrices:
    """Rows of doubles, cached on the executors as small dense matrices."""

    def __init__(self, matrices: DataFrame, width: int):
        self._matrices, self._width = matrices, width
        self._partitions = matrices.rdd.getNumPartitions()

    def total(self, map_func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``map_func`` to each matrix and sum the vectors, using tree aggregation to limit each task's fan-in."""
        width = self._width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_vectors(
                map_func(values.reshape(-1, width))
                for values in _deserialize_vectors(batches)
            )

        partial_sums = self._matrices.mapInArrow(sum_partition, "values binary")
        num_partitions = self._partitions
        while num_partitions > _FAN_IN:
            num_partitions = -(-num_partitions // _FAN_IN)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                lambda batches: _sum_vectors(_deserialize_vectors(batches)),
                "values binary",
            )
        return sum(_deserialize_vectors(partial_sums.toArrow().to_batches()))


@contextmanager
def row_matrices(rows: DataFrame) -> Iterator[RowMatrices]:
    def serialize_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([values.to_numpy() for values in batch.columns])
            blocks = [
                matrix[start : start + _ROWS_PER_MATRIX]
                for start in range(0, len(matrix), _ROWS_PER_MATRIX)
            ]
            yield pa.record_batch(
                {"values": pa.array([block.tobytes() for block in blocks], pa.binary())}
            )

    with cached(rows.mapInArrow(serialize_matrices, "values binary")) as matrices:
        yield RowMatrices(matrices, len(rows.columns))


def _deserialize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(values.as_py()) for batch in batches for values in batch["values"]
    )


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"values": [total.tobytes()]})
