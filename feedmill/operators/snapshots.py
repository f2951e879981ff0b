"""Order book depth snapshots over time.

The top levels depend on the state of the whole book, which a window function cannot track. Books are
therefore split into time blocks, Spark computes each block's opening levels, and all blocks are replayed
in parallel. Within a block, each level state is valid for a span of timestamps, and a snapshot consists of
the best-priced states covering its timestamp. This takes a few vectorized operations, regardless of the
number of books in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.depth import (
    BOOK_KEYS,
    DEFAULT_DEPTH,
    LEVEL_KEYS,
    validate_depth,
    level_deltas,
    compute_net_changes,
)
from feedmill.plans.arrow_groups import group_start_mask, to_sorted_batch
from feedmill.plans.blocks import BLOCK, SampledBlocks
from feedmill.plans.skew import order_keys_for_sort
from feedmill.plans.storage import materialize

_SNAPSHOT_KEYS = [*BOOK_KEYS, "packed_time"]
_BOOK_BLOCK_KEYS = [*order_keys_for_sort(BOOK_KEYS), BLOCK]
_CHANGE_COLUMNS = ["qty_change", "count_change"]
_ARRAY_COLUMNS = [
    "bid_prices",
    "bid_qtys",
    "bid_counts",
    "ask_prices",
    "ask_qtys",
    "ask_counts",
]
_END_OF_DAY = 2**31 - 1


def build_depth_snapshots(steps: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return the top ``depth`` bid and ask levels at every exchange time at which they change."""
    validate_depth(depth)
    return _replay_deltas(level_deltas(steps), depth)


def compute_best_quotes(steps: DataFrame) -> DataFrame:
    """Return the best bid and offer at every exchange time at which their prices or quantities change."""
    qty_deltas = level_deltas(steps).withColumn("count_change", F.lit(0).cast("bigint"))
    quote_columns = [
        F.get(f"{name}s", 0).alias(name)
        for name in ("bid_price", "bid_qty", "ask_price", "ask_qty")
    ]
    return _replay_deltas(qty_deltas, 1).select(*_SNAPSHOT_KEYS, *quote_columns)


def _replay_deltas(deltas: DataFrame, depth: int) -> DataFrame:
    deltas = materialize(deltas, "level-deltas")
    blocks = SampledBlocks(deltas, BOOK_KEYS, ["packed_time"])
    # A timestamp cannot be split across blocks, so pre-aggregate to one delta per level if any is hot (e.g. an auction).
    changes = blocks.assign(
        compute_net_changes(deltas, "packed_time")
        if blocks.has_crowded_place
        else deltas
    )
    if blocks.splits_groups:
        opening_levels = _get_block_opening_levels(
            deltas.filter(blocks.is_split()), blocks
        )
        changes = changes.unionByName(opening_levels, allowMissingColumns=True)
    schema = ", ".join(
        [
            deltas.select(*_SNAPSHOT_KEYS).schema.toDDL(),
            *[f"{name} array<bigint>" for name in _ARRAY_COLUMNS],
        ]
    )
    sorted_changes = changes.repartition(*_BOOK_BLOCK_KEYS).sortWithinPartitions(
        *_BOOK_BLOCK_KEYS, "packed_time"
    )
    return sorted_changes.mapInArrow(
        lambda batches: _replay_batches(batches, depth), schema
    )


def _get_block_opening_levels(deltas: DataFrame, blocks: SampledBlocks) -> DataFrame:
    """Return the levels in the book at the start of each block, as changes without a timestamp."""
    block_changes = compute_net_changes(blocks.assign(deltas), BLOCK).withColumnRenamed(
        BLOCK, "changed_in"
    )
    with_last_block = blocks.assign(
        block_changes.withColumn("packed_time", F.lit(_END_OF_DAY))
    )
    level_window = Window.partitionBy(*LEVEL_KEYS).orderBy("changed_in")
    active_levels = with_last_block.select(
        *LEVEL_KEYS,
        (F.col("changed_in") + 1).alias("since"),
        F.coalesce(F.lead("changed_in").over(level_window), F.col(BLOCK)).alias(
            "until"
        ),
        F.sum("qty_change").over(level_window).alias("qty_change"),
        F.sum("count_change").over(level_window).alias("count_change"),
    ).filter((F.col("qty_change") > 0) & (F.col("since") <= F.col("until")))
    return active_levels.withColumn(
        BLOCK, F.explode(F.sequence("since", "until"))
    ).drop("since", "until")


def _replay_batches(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield snapshots from sorted batches of changes.

    A batch's last timestamp may continue in the next batch, so its changes are carried over along with
    the book's prior levels.
    """
    carryover = []
    for batch in filter(len, batches):
        changes = pa.concat_batches([*carryover, batch])
        last_book_start, last_time_start = (
            np.flatnonzero(group_start_mask(changes, keys))[-1]
            for keys in (_BOOK_BLOCK_KEYS, [*_BOOK_BLOCK_KEYS, "packed_time"])
        )
        if last_time_start:
            yield _build_snapshot_batch(changes[:last_time_start], depth)
        carryover = [
            _compact_changes(
                changes[last_book_start:], last_time_start - last_book_start
            )
        ]
    yield from (
        _build_snapshot_batch(changes, depth) for changes in filter(len, carryover)
    )


def _compact_changes(changes: pa.RecordBatch, replayed_count: int) -> pa.RecordBatch:
    """Sum one book's changes per level and timestamp, after nulling the timestamps of the first ``replayed_count`` rows."""
    times = pc.if_else(
        np.arange(changes.num_rows) >= replayed_count, changes["packed_time"], None
    )
    table = pa.table(
        changes.drop_columns("packed_time").append_column("packed_time", times)
    )
    groups = table.group_by([*LEVEL_KEYS, BLOCK, "packed_time"], use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in _CHANGE_COLUMNS])
    sums = (
        sums.rename_columns({f"{name}_sum": name for name in _CHANGE_COLUMNS})
        .select(changes.schema.names)
        .cast(changes.schema)
    )
    sorted_sums = to_sorted_batch(sums, ["packed_time"])
    return sorted_sums.filter(
        pc.or_(*[pc.not_equal(sorted_sums[name], 0) for name in _CHANGE_COLUMNS])
    )


def _build_snapshot_batch(changes: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Build snapshots from sorted changes. Opening levels form a snapshot with a null timestamp, which is never emitted."""
    is_book_start = group_start_mask(changes, _BOOK_BLOCK_KEYS)
    is_snapshot_start = is_book_start | group_start_mask(changes, ["packed_time"])
    snapshot_keys = changes.select(_SNAPSHOT_KEYS).filter(is_snapshot_start)
    snapshot_idx = is_snapshot_start.cumsum() - 1
    book_end = np.append(snapshot_idx[is_book_start], snapshot_keys.num_rows)[
        is_book_start.cumsum()
    ]

    is_sell = changes["is_sell"].to_numpy(zero_copy_only=False)
    values = np.stack(
        [changes[name].to_numpy() for name in ("price", *_CHANGE_COLUMNS)]
    )
    values[0, ~is_sell] *= -1
    has_changed = np.zeros(snapshot_keys.num_rows, dtype=bool)
    fields = []
    for side_mask in (~is_sell, is_sell):
        states, starts, ends = _compute_level_states(
            values[:, side_mask], snapshot_idx[side_mask], book_end[side_mask]
        )
        top_spans = _find_first_covering_spans(
            starts, ends, snapshot_keys.num_rows, depth
        )
        for field in np.pad(np.abs(states), [(0, 0), (0, 1)]):
            top_values = field[top_spans]
            field_changed = (top_values != np.roll(top_values, 1, axis=0)).any(axis=1)
            has_changed |= np.where(
                is_book_start[is_snapshot_start], top_values.any(axis=1), field_changed
            )
            fields.append(top_values)

    emit_mask = has_changed & snapshot_keys["packed_time"].is_valid().to_numpy(
        zero_copy_only=False
    )
    arrays = [_strip_padding(field[emit_mask]) for field in fields]
    return pa.record_batch(
        [*snapshot_keys.filter(emit_mask).columns, *arrays],
        names=[*_SNAPSHOT_KEYS, *_ARRAY_COLUMNS],
    )


def _compute_level_states(
    values: np.ndarray, snapshot_idx: np.ndarray, book_end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the level's price, quantity and count after each change, and the span of snapshots they are valid for.

    Changes must be in time order, with prices signed so that lower is better. The returned states are
    sorted best price first within each book.
    """
    level_order = np.lexsort([values[0], book_end])
    values = values[:, level_order]
    starts = snapshot_idx[level_order]
    book_end = book_end[level_order]
    is_level_start = (np.diff(values[0], prepend=0) != 0) | (
        np.diff(book_end, prepend=0) != 0
    )
    running_totals = values[1:].cumsum(axis=1)
    values[1:] = (
        running_totals
        - (running_totals - values[1:])[:, is_level_start][
            :, is_level_start.cumsum() - 1
        ]
    )
    ends = np.where(np.roll(is_level_start, -1), book_end, np.roll(starts, -1))
    is_active = (values[1] > 0) & (starts < ends)
    return values[:, is_active], starts[is_active], ends[is_active]


def _find_first_covering_spans(
    starts: np.ndarray, ends: np.ndarray, snapshot_count: int, depth: int
) -> np.ndarray:
    """Return the lowest ``depth`` indices of the spans covering each snapshot, padded with the span count.

    Builds a segment tree one layer at a time. The bottom-up pass assigns each span to the few nodes that
    exactly cover it. The top-down pass keeps the lowest span indices from each node and its parent.
    """
    padding = len(starts)
    spans = np.arange(len(starts))
    layers = []
    while len(spans):
        left, right = starts & 1 == 1, ends & 1 == 1
        nodes = np.append(starts[left], ends[right] - 1)
        node_spans = np.append(spans[left], spans[right])
        layers.append(np.divmod(np.sort(nodes * padding + node_spans), padding))
        starts, ends = (starts + 1) >> 1, ends >> 1
        spans, starts, ends = (
            spans[starts < ends],
            starts[starts < ends],
            ends[starts < ends],
        )
    top_spans = np.full(
        ((snapshot_count >> len(layers)) + 1, depth), padding, dtype=np.int32
    )
    for nodes, node_spans in reversed(layers):
        top_spans = top_spans.repeat(2, axis=0)
        is_node_start = np.diff(nodes, prepend=-1) != 0
        offsets = np.flatnonzero(is_node_start)
        row_idx = is_node_start.cumsum() - 1
        rank = np.arange(len(nodes)) - offsets[row_idx]
        layer_spans = np.full((len(offsets), depth), padding, dtype=np.int32)
        layer_spans[row_idx[rank < depth], rank[rank < depth]] = node_spans[
            rank < depth
        ]
        top_spans[nodes[offsets]] = np.sort(
            np.hstack([top_spans[nodes[offsets]], layer_spans]), axis=1
        )[:, :depth]
    return top_spans[:snapshot_count]


def _strip_padding(rows: np.ndarray) -> pa.Array:
    is_present = rows > 0
    return pa.ListArray.from_arrays(
        np.append(0, is_present.sum(axis=1).cumsum()).astype(np.int32), rows[is_present]
    )
