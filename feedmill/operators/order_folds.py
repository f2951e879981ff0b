"""Aggregate each order's history into a single state row from which replay can resume.

A state row holds the order's latest state (all null if it has not opened) and ``through``, the last feed position that
state depends on: the terminal tick, or otherwise the latest tick seen. At most three synthetic seed events reproduce
the state, so incremental replay can reuse the rules in :mod:`feedmill.operators.order_life`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.codes import ADD, CANCEL, MODIFY
from feedmill.operators.order_life import (
    EVENT_ORDER,
    FILL,
    IMMUTABLE_COLUMNS,
    ORDER,
    WORTH_COLUMN,
    get_latest_steps,
    compute_order_steps,
)

_STATE_COLUMNS = [
    "op",
    "price",
    "quantity",
    "filled_quantity",
    "cost",
    *IMMUTABLE_COLUMNS,
]
_MIN_FEED_POSITION = {
    "packed_time": -(1 << 31),
    "market_code": -(1 << 31),
    "channel": -(1 << 63),
}


def aggregate_order_states(
    events: DataFrame, prior_states: DataFrame | None = None
) -> DataFrame:
    """Return one state row per order. ``events`` must include the :func:`build_seed_events` of any ``prior_states``."""
    steps = compute_order_steps(events, price_precision=0).withColumn(
        "position", _position()
    )
    latest_steps = get_latest_steps(
        steps, [*_STATE_COLUMNS, "open_quantity", "position"]
    )
    states = (
        events.groupBy(*ORDER)
        .agg(F.max(_position()).alias("seen"))
        .join(latest_steps, ORDER, "left")
    )
    through = F.when(F.col("open_quantity") == 0, F.col("position")).otherwise(
        F.col("seen")
    )
    if prior_states is not None:
        states = states.join(prior_states.select(*ORDER, "through"), ORDER, "left")
        through = F.greatest(through, "through")
    return states.select(*ORDER, through.alias("through"), *_STATE_COLUMNS)


def filter_resumable_states(states: DataFrame, events: DataFrame) -> DataFrame:
    """Return states that have new events and no late ones. For an unopened order, only adds count as late."""
    has_effect = F.col("has_opened") | (F.col("op") == ADD)
    matched_events = events.join(
        states.select(*ORDER, "through", F.col("op").isNotNull().alias("has_opened")),
        ORDER,
    )
    orders = matched_events.groupBy(*ORDER).agg(
        F.bool_or(has_effect & (_position() <= F.col("through"))).alias("is_upset")
    )
    return states.join(orders.filter("not is_upset"), ORDER, "left_semi")


def build_seed_events(states: DataFrame) -> DataFrame:
    """Build events that restore each state ahead of all ticks: an add, a combined fill, and a last modify or cancel."""
    op, filled = F.col("op"), F.col("filled_quantity")
    ops = F.array_compact(
        F.array(
            F.lit(ADD), F.when(filled > 0, FILL), F.when(op.isin(MODIFY, CANCEL), op)
        )
    )
    events = states.filter(op.isNotNull()).select(
        *states.drop("op").columns, F.posexplode(ops).alias("seq", "op")
    )
    return events.select(
        *ORDER,
        *[F.lit(value).alias(name) for name, value in _MIN_FEED_POSITION.items()],
        F.col("seq").cast("bigint"),
        "op",
        "price",
        F.when(op == FILL, filled).otherwise(F.col("quantity")).alias("quantity"),
        F.when(op == FILL, F.col("cost")).alias(WORTH_COLUMN),
        *IMMUTABLE_COLUMNS,
    )


def _position() -> Column:
    return F.struct(*EVENT_ORDER)
