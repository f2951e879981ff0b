"""Stateful, order-dependent Python functions over groups of any size.

A sequential function carries state from row to row, which window functions cannot express. If it can
also summarise a block's effect on an incoming state, large groups run in parallel: each block is
summarised, the few summaries per group are folded in order to get each block's starting state, and
then all blocks run independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from feedmill.plans.arrow_groups import coalesce_batches, with_group_starts
from feedmill.plans.blocks import BLOCK, SampledBlocks, WholeGroupBlocks
from feedmill.plans.skew import order_keys_for_sort

# A block's starting state. Set only on the seed row, which sorts first in its block; null on data rows.
_SEED = "_seed"

# Column holding the pickled state passed from one call to the next.
STATE = "_state"


@dataclass(frozen=True)
class SequentialFunction:
    """An order-dependent function over NumPy columns.

    ``run(state, *columns)`` returns one value per row and the state after the last row.
    ``summarize(*columns)`` and ``advance(state, summary)`` are optional; together they must produce the
    same state as ``run``. States and summaries must be small and picklable.
    """

    run: Callable[..., tuple[Any, Any]]
    initial: Any = None
    summarize: Callable[..., Any] | None = None
    advance: Callable[[Any, Any], Any] | None = None


def apply_sequential(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: SequentialFunction,
    input_cols: Sequence[str],
    output_field: StructField,
    distinct: bool = False,
    states: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_field`` by applying ``func`` to the ``input_cols`` of each group, sorted by ``order``.

    Other columns pass through Arrow unchanged, bit for bit. With ``distinct``, rows are deduplicated on keys
    and order. Tasks hold one batch in memory at a time. If ``func`` does not define both ``summarize`` and
    ``advance``, each group is streamed through a single task.

    If ``states`` (a DataFrame of keys and ``STATE``) is given, groups resume from those states and the result includes
    ``STATE``. It holds the state after the row for each group's last row and a few others, and is null elsewhere.
    """
    if not order:
        raise ValueError("a sequential function needs an order")
    blocks = (
        SampledBlocks(df, keys, order)
        if func.summarize and func.advance
        else WholeGroupBlocks()
    )
    arrow_field = pa.field(output_field.name, to_arrow_type(output_field.dataType))
    bound_func = _BoundFunction(
        func,
        order_keys_for_sort(keys),
        list(order),
        list(input_cols),
        arrow_field,
        distinct,
        states is not None,
    )
    blocked_df = blocks.assign(
        df.distinct() if distinct and blocks.has_crowded_place else df
    )
    blocked_df = blocked_df.withColumn(_SEED, F.lit(None).cast("binary"))
    seed_dfs, fields = [], [*df.schema, output_field]
    if states is not None:
        # State rows have null ordering columns, so they are assigned to the first block of their group.
        states = blocks.assign(
            df.limit(0).unionByName(states.withColumnRenamed(STATE, _SEED), True)
        )
        seed_dfs.append(
            states.where(~blocks.is_split()) if blocks.splits_groups else states
        )
        fields.append(StructField(STATE, BinaryType()))
    if blocks.splits_groups:
        initial_states_df = (
            blocked_df.limit(0) if states is None else states.where(blocks.is_split())
        )
        seed_dfs.append(
            _compute_seed_states(
                blocked_df.where(blocks.is_split()), initial_states_df, bound_func
            )
        )
    for seed_df in seed_dfs:
        blocked_df = blocked_df.unionByName(seed_df, allowMissingColumns=True)
    return _repartition_and_sort(blocked_df, bound_func).mapInArrow(
        bound_func.run, StructType(fields)
    )


def _repartition_and_sort(df: DataFrame, bound_func: _BoundFunction) -> DataFrame:
    return df.repartition(*bound_func.cell).sortWithinPartitions(
        *bound_func.cell, F.isnull(_SEED), *bound_func.order
    )


def _compute_seed_states(
    split_df: DataFrame, initial_states_df: DataFrame, bound_func: _BoundFunction
) -> DataFrame:
    projected_df = split_df.select(
        *dict.fromkeys(
            [*bound_func.cell, _SEED, *bound_func.order, *bound_func.arguments]
        )
    )
    block_key_ddl = split_df.select(*bound_func.cell).schema.toDDL()
    summaries_df = _repartition_and_sort(projected_df, bound_func).mapInArrow(
        bound_func.summarize, f"{block_key_ddl}, piece_no bigint, summary binary"
    )
    summaries_df = summaries_df.unionByName(
        initial_states_df.select(*bound_func.cell, _SEED), allowMissingColumns=True
    )
    sorted_df = summaries_df.repartition(
        F.struct(*bound_func.keys)
    ).sortWithinPartitions(*bound_func.cell, "piece_no")
    return sorted_df.mapInArrow(bound_func.chain, f"{block_key_ddl}, {_SEED} binary")


@dataclass(frozen=True)
class _BoundFunction:
    """A sequential function bound to its columns. The methods run on executors and expect sorted batches."""

    function: SequentialFunction
    keys: list[str]
    order: list[str]
    arguments: list[str]
    output: pa.Field
    distinct: bool
    gives_states: bool

    @property
    def cell(self) -> list[str]:
        """The key columns that identify one block of one group."""
        return [*self.keys, BLOCK]

    def summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one summary row per block per batch."""
        for batch_index, (batch, _, starts) in enumerate(
            self._pieces(coalesce_batches(batches))
        ):
            columns = self._inputs(batch)
            spans = pairwise([*starts, batch.num_rows])
            summaries = [
                self.function.summarize(*[values[start:stop] for values in columns])
                for start, stop in spans
            ]
            block_keys = (
                batch.select(self.cell)
                .take(starts)
                .append_column("piece_no", pa.repeat(batch_index, len(starts)))
            )
            yield block_keys.append_column(
                "summary", pa.array(map(cloudpickle.dumps, summaries))
            )

    def chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's starting state by folding its group's summaries over the saved or initial state."""
        state, prev_block = None, None
        for batch, is_group_start in with_group_starts(batches, self.keys):
            seeds = []
            columns = batch.select([BLOCK, _SEED, "summary"]).to_pydict().values()
            for is_new_group, block, saved_state, summary in zip(
                is_group_start, *columns
            ):
                if is_new_group:
                    state = (
                        cloudpickle.loads(saved_state)
                        if saved_state
                        else self.function.initial
                    )
                    prev_block = None
                if saved_state:
                    seeds.append(None)
                    continue
                seeds.append(None if block == prev_block else cloudpickle.dumps(state))
                state = self.function.advance(state, cloudpickle.loads(summary))
                prev_block = block
            seed_batch = batch.select(self.cell).append_column(
                _SEED, pa.array(seeds, pa.binary())
            )
            yield seed_batch.filter(seed_batch[_SEED].is_valid())

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the output column to the data rows. Each block starts from its seed, or else the initial state."""
        state = None
        for batch, is_block_start, starts in self._pieces(batches):
            is_data_row = batch[_SEED].is_null().to_numpy(zero_copy_only=False)
            rows = batch.drop_columns([BLOCK, _SEED]).filter(is_data_row)
            row_offsets = np.append(0, is_data_row.cumsum())
            columns, outputs = self._inputs(rows), [pa.array([], self.output.type)]
            states = [None] * rows.num_rows
            for start, (row_start, row_stop) in zip(
                starts, pairwise(row_offsets[[*starts, -1]].tolist())
            ):
                if is_block_start[start]:
                    state = (
                        self.function.initial
                        if is_data_row[start]
                        else cloudpickle.loads(batch[_SEED][start].as_py())
                    )
                if row_start < row_stop:
                    results, state = self.function.run(
                        state, *[values[row_start:row_stop] for values in columns]
                    )
                    outputs.append(pa.array(results, self.output.type))
                    states[row_stop - 1] = (
                        cloudpickle.dumps(state) if self.gives_states else None
                    )
            rows = rows.append_column(self.output, pa.concat_arrays(outputs))
            yield (
                rows.append_column(STATE, pa.array(states, pa.binary()))
                if self.gives_states
                else rows
            )

    def _pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[int]]]:
        """Yield each batch (deduplicated if ``distinct``), its block-start mask and its per-block slice offsets."""
        if self.distinct:
            flagged_batches = with_group_starts(
                batches, [*self.cell, _SEED, *self.order]
            )
            batches = (batch.filter(is_first) for batch, is_first in flagged_batches)
        for batch, is_block_start in with_group_starts(batches, self.cell):
            yield batch, is_block_start, np.union1d(
                0, np.flatnonzero(is_block_start)
            ).tolist()

    def _inputs(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch[name].to_numpy(zero_copy_only=False) for name in self.arguments]
