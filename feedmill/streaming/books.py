"""Streaming jobs that track order status and order book depth.

A late tick can change the meaning of every subsequent tick for its order, so storing only the current
status is not enough. These jobs store the ticks, partitioned by trade date, and each micro-batch replays
only the affected orders using the batch operator's logic. An order does not have to fit in one state store
entry, deduplication needs no separate state, and the result is independent of arrival order.

An order with ``fold_after`` or more stored ticks, such as a placeholder ID, is also aggregated into a
single-row state snapshot. Later batches resume from the snapshot and read the order's history only when
a tick falls within the range the snapshot already covers.
"""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.depth import LEVEL_KEYS, level_deltas, compute_net_changes
from feedmill.operators.order_folds import (
    aggregate_order_states,
    filter_resumable_states,
    build_seed_events,
)
from feedmill.operators.order_life import (
    ORDER,
    get_latest_steps,
    build_order_events,
    compute_order_steps,
)
from feedmill.operators.ticks import PRICE_PRECISION
from feedmill.plans.pruning import prune_by_bounds, prune_by_ranges, prune_values
from feedmill.plans.storage import materialize
from feedmill.streaming.job import StreamJob
from feedmill.streaming.tables import WARM_UP_BATCH_ID, BatchTable

# Maintaining state snapshots adds a few seconds per batch, so it is only worthwhile for orders with long histories.
FOLD_THRESHOLD = 100_000

_LEVEL_SCHEMA = "trade_date int, symbol string, is_sell boolean, price bigint, aggregate_qty bigint, order_count bigint"
_STATUS_SCHEMA = (
    "trade_date int, order_id bigint, symbol string, status string, cond_bits int, price bigint, "
    "quantity bigint, filled_quantity bigint, cost double"
)


class _OrderReplay(StreamJob):
    rereads_batch = False

    def __init__(
        self, orders: DataFrame, trades: DataFrame, folder: str, fold_after: int
    ):
        super().__init__(build_order_events(orders, trades), folder)
        self._events = self.history(
            "events",
            self.stream.schema,
            sort_by=["order_id"],
            partition_by=["trade_date"],
        )
        self._folds = BatchTable(self.spark, f"{folder}/folds")
        self._fold_after = fold_after

    def _record(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Persist a batch and return its stored rows and its orders' prior events (None for the first batch)."""
        self._events.append_batch(batch, batch_id)
        incoming = self._events.recent.read_batch(batch_id)
        if self._events.is_first(batch_id):
            return incoming, None
        if (
            self._folds.has_batch(batch_id - 1)
            and not (snapshots := self._folds.read_batch(batch_id - 1)).isEmpty()
        ):
            return incoming, self._resume(snapshots, incoming, batch_id)
        prior = _read_order_events(incoming, self._events.read(before=batch_id))
        if not (hot_keys := self._long_orders(prior)).isEmpty():
            self._folds.append_batch(
                aggregate_order_states(
                    _united(incoming, prior).join(hot_keys, ORDER, "left_semi")
                ),
                batch_id,
            )
        return incoming, prior

    def _resume(
        self, snapshots: DataFrame, incoming: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return prior events, substituting seed events for orders whose snapshots are still valid.

        Snapshots for the batch's trade dates are updated or carried forward.
        """
        resumable = materialize(
            filter_resumable_states(snapshots, incoming), "resumed-orders"
        )
        to_replay = incoming.join(resumable, ORDER, "left_anti")
        skippable = resumable.join(to_replay, "order_id", "left_anti")
        stored = _read_order_events(
            to_replay,
            prune_values(self._events.read(before=batch_id), skippable, "order_id"),
        )
        prior = _united(stored, build_seed_events(resumable))
        hot_keys = self._long_orders(stored).union(resumable.select(*ORDER))
        updated = aggregate_order_states(
            _united(incoming, prior).join(hot_keys, ORDER, "left_semi"), resumable
        )
        trade_dates = incoming.select("trade_date").distinct()
        unchanged = snapshots.join(incoming, ORDER, "left_anti").join(
            trade_dates, "trade_date", "left_semi"
        )
        self._folds.append_batch(updated.unionByName(unchanged), batch_id)
        self._folds.discard_batches([batch_id - 2])
        return prior

    def _long_orders(self, events: DataFrame) -> DataFrame:
        return (
            events.groupBy(*ORDER)
            .count()
            .filter(F.col("count") >= self._fold_after)
            .select(*ORDER)
        )


class OrderTracker(_OrderReplay):
    """Track each order's ``status``, filled quantity and cost, correcting them when ticks arrive late."""

    def __init__(
        self,
        orders: DataFrame,
        trades: DataFrame,
        folder: str,
        price_precision: int = PRICE_PRECISION,
        fold_after: int = FOLD_THRESHOLD,
    ):
        super().__init__(orders, trades, folder, fold_after)
        self._price_precision = price_precision
        self.status = self.keyed_table("status", _STATUS_SCHEMA, ORDER, indexed=False)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming, prior = self._record(batch, batch_id)
        events = incoming if prior is None else _united(incoming, prior)
        self.status.upsert(
            get_latest_steps(compute_order_steps(events, self._price_precision)),
            batch_id,
        )


class DepthTracker(_OrderReplay):
    """Track the ``depth`` at every price level and append each batch's changed levels to ``changes``."""

    def __init__(
        self,
        orders: DataFrame,
        trades: DataFrame,
        folder: str,
        fold_after: int = FOLD_THRESHOLD,
    ):
        super().__init__(orders, trades, folder, fold_after)
        self.depth = self.keyed_table("depth", _LEVEL_SCHEMA, LEVEL_KEYS)
        self.changes = self.batch_table("changes", _LEVEL_SCHEMA)

    def warm_up(self, orders: DataFrame, trades: DataFrame) -> Self:
        """Initialize the order books from historical ticks without publishing changes. This method is idempotent."""
        if not self.depth.has_batch(WARM_UP_BATCH_ID):
            if any(
                batch_id != WARM_UP_BATCH_ID
                for batch_id in self._events.recent.batches()
            ):
                raise RuntimeError("warm up before the stream first starts")
            self.process(build_order_events(orders, trades), WARM_UP_BATCH_ID)
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        net_changes = materialize(
            compute_net_changes(self._deltas(*self._record(batch, batch_id))),
            "level-changes",
        )
        levels = net_changes.join(
            self.depth.lookup(net_changes, before=batch_id), LEVEL_KEYS, "left"
        ).select(
            *LEVEL_KEYS,
            (F.coalesce("aggregate_qty", F.lit(0)) + F.col("qty_change")).alias(
                "aggregate_qty"
            ),
            (F.coalesce("order_count", F.lit(0)) + F.col("count_change")).alias(
                "order_count"
            ),
        )
        self.depth.upsert(levels, batch_id, removed=F.col("order_count") == 0)
        if batch_id != WARM_UP_BATCH_ID:
            self.changes.append_batch(self.depth.changed_by(batch_id), batch_id)

    @staticmethod
    def _deltas(batch: DataFrame, prior: DataFrame | None) -> DataFrame:
        """Return depth deltas: the affected orders' current contribution to the book minus their previous one."""
        if prior is None:
            return level_deltas(compute_order_steps(batch))
        signed_prior = prior.withColumn("sign", F.explode(F.lit([1, -1])))
        histories = _united(batch.withColumn("sign", F.lit(1)), signed_prior)
        return level_deltas(
            compute_order_steps(histories, apart=["sign"]), F.col("sign")
        )


def _read_order_events(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Read the given orders' events, pruning partitions by trade date and pages of the sorted files by order ID."""
    pruned = prune_by_bounds(history, orders, ["trade_date"])
    return materialize(
        prune_by_ranges(pruned, orders, "order_id").join(orders, ORDER, "left_semi"),
        "earlier-events",
    )


def _united(events: DataFrame, other_events: DataFrame) -> DataFrame:
    return events.unionByName(other_events, allowMissingColumns=True)
