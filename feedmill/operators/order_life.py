"""Reconstruct order lifecycles from adds, modifies, cancels and fills. This is not a matching engine.

Orders are keyed by trading day and order id, and their events are applied in feed order:

* the first valid add opens the order and fixes its symbol, conditions and expiry;
* a modify sets the price and total quantity, provided that quantity exceeds the filled quantity;
* a trade increases the filled quantity of each order it references;
* a cancel or a complete fill closes the order, and later events are ignored.

No state machine is needed, because each rule depends only on running aggregates over the rows that passed
the earlier rules. The plan is four windows over one shuffle and one sort, entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.codes import (
    ADD,
    CANCEL,
    CONDITION_BITS,
    MODIFY,
    has_any_condition,
)
from feedmill.functions.temporal import from_micros, packed_datetime_to_micros
from feedmill.operators.ticks import FEED_ORDER, PRICE_PRECISION, TICK_KEYS
from feedmill.plans.blocks import (
    BlockStrategy,
    SampledBlocks,
    WholeGroupBlocks,
    block_bits,
)
from feedmill.plans.scans import (
    RunningAggregate,
    last_non_null,
    previous_value,
    running_count,
    running_sum,
    prefix_scan,
)
from feedmill.plans.skew import (
    HotKeys,
    get_earliest_per_key,
    get_latest_per_key,
    lookup,
)
from feedmill.plans.storage import materialize
from feedmill.sinks.partitioned import Table

ORDER = ["trade_date", "order_id"]
STATUS_COLUMNS = [
    "symbol",
    "status",
    "cond_bits",
    "price",
    "quantity",
    "filled_quantity",
    "cost",
]

# Fills use a fourth op code, which also sorts them after an order row with the same sequence number.
FILL = 3
EVENT_ORDER = [*FEED_ORDER, "op"]
IMMUTABLE_COLUMNS = ["symbol", "cond_bits", "expired_time"]

# Optional event column: the total cost of a fill that aggregates several fills at different prices.
WORTH_COLUMN = "worth"


def build_order_events(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Return one event per order and tick that could affect it. Supports streaming and does not deduplicate."""
    op = F.col("op")
    instructions = orders.filter(
        _is_valid_add() | ((op == MODIFY) & _has_valid_terms()) | (op == CANCEL)
    ).select(
        *ORDER,
        *EVENT_ORDER,
        "price",
        "quantity",
        *[F.when(op == ADD, F.col(name)).alias(name) for name in IMMUTABLE_COLUMNS],
    )
    fills = (
        trades.filter(F.col("quantity") > 0)
        .withColumn("order_id", F.explode(F.array("buy_order_id", "sell_order_id")))
        .filter(F.col("order_id").isNotNull())
        .select(*ORDER, *FEED_ORDER, F.lit(FILL).alias("op"), "price", "quantity")
    )
    return instructions.unionByName(fills, allowMissingColumns=True)


def compute_order_steps(
    events: DataFrame, price_precision: int = PRICE_PRECISION, apart: Sequence[str] = ()
) -> DataFrame:
    """Compute the order state after each event from :func:`build_order_events` that takes effect.

    Besides the status columns, each step has ``event_no``, ``is_sell``, ``open_quantity`` (0 once closed),
    ``price_before``, ``open_before`` and ``placed``, the feed position of the latest add or modify.
    Hot keys, such as placeholder ids, follow the same rules but are processed in blocks to limit skew.
    ``apart`` lists additional partition columns; each partition is replayed as a separate history.
    """
    if price_precision < 0:
        raise ValueError("the price precision must not be negative")
    hot_keys = HotKeys(events, ORDER)
    keys = [*apart, *ORDER]
    regular_events, skewed_events = hot_keys.split(events)
    steps = _apply_lifecycle_rules(regular_events, keys, WholeGroupBlocks())
    if hot_keys:
        skewed_events = materialize(skewed_events.distinct(), "crowded-orders")
        steps = steps.unionByName(
            _apply_lifecycle_rules(
                skewed_events, keys, SampledBlocks(skewed_events, keys, EVENT_ORDER)
            )
        )
    op = F.col("op")
    status = (
        F.when(op == ADD, "Accepted")
        .when(op == MODIFY, "Modified")
        .when(op == CANCEL, "Cancelled")
        .when(F.col("open_quantity") == 0, "Filled")
        .otherwise("PartialFilled")
    )
    return steps.withColumns(
        {
            "status": status,
            "event_no": F.col("event_no").cast("int"),
            "cost": F.col("cost") / 10.0**price_precision,
            "is_sell": ~has_any_condition(F.col("cond_bits"), "is_buy"),
        }
    )


def get_latest_steps(
    steps: DataFrame, columns: Sequence[str] = STATUS_COLUMNS
) -> DataFrame:
    """Return the given columns from each order's latest step, reusing the partitioning of ``steps``."""
    return get_latest_per_key(
        steps.select(*ORDER, "event_no", *columns), ORDER, ["event_no"]
    ).drop("event_no")


def get_open_orders(steps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return orders that are still open, with their ``open_quantity`` and the given columns."""
    return get_latest_steps(steps, [*columns, "open_quantity"]).filter(
        F.col("open_quantity") > 0
    )


def build_order_histories(steps: DataFrame) -> DataFrame:
    """Collect each order's states and times into ordered arrays. Long histories are pre-aggregated by block."""
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("event_no", "status", "packed_time"))
    ).alias("steps")
    by_block = steps.groupBy(
        *ORDER, "symbol", F.shiftright("event_no", block_bits(steps))
    )
    by_order = by_block.agg(
        sorted_steps, F.min("open_quantity").alias("least_open")
    ).groupBy(*ORDER, "symbol")
    history = F.flatten(F.sort_array(F.collect_list("steps")))
    is_open = (F.min("least_open") > 0).alias("is_open")
    return by_order.agg(
        history["status"].alias("states"),
        history["packed_time"].alias("packed_times"),
        is_open,
    )


def find_overdue_orders(steps: DataFrame, close_time: int) -> DataFrame:
    """Return open orders that expire before ``close_time``, a packed time on their trading day."""
    expiry = F.col("expired_time")
    expiring = steps.filter(
        (expiry > 0)
        & (expiry < packed_datetime_to_micros(F.col("trade_date"), F.lit(close_time)))
    )
    overdue = get_open_orders(expiring, ["symbol", "expired_time"])
    return overdue.select(
        *ORDER, "symbol", from_micros(expiry).alias("expired_at"), "open_quantity"
    )


def write_state_log(
    orders: DataFrame,
    trades: DataFrame,
    log_table: Table,
    unknown_ops_table: Table,
    *,
    price_precision: int = PRICE_PRECISION,
    column_mapping: Mapping[str, str] | None = None,
) -> Table:
    """Append order state changes to ``log_table`` and rows with an unknown op to ``unknown_ops_table``.

    ``column_mapping`` maps source column names to the names this module expects.
    """
    orders, trades = (
        feed.withColumnsRenamed(dict(column_mapping or {})) for feed in (orders, trades)
    )
    steps = compute_order_steps(build_order_events(orders, trades), price_precision)
    unknown_ops_table.append(
        orders.filter(~F.col("op").between(ADD, CANCEL)).distinct()
    )
    value_columns = [
        "symbol",
        "status",
        "cond_bits",
        "quantity",
        "filled_quantity",
        "cost",
    ]
    return log_table.append(
        steps.select(*ORDER, "event_no", "packed_time", *value_columns)
    )


def decode_new_orders(orders: DataFrame) -> DataFrame:
    """Decode the condition flags of each distinct add and mark whether it passes input validation."""
    cond_bits = F.col("cond_bits")
    needs_threshold = has_any_condition(
        cond_bits, "stop_loss", "take_profit", "trailing_stop"
    )
    is_valid = (
        _is_valid_add()
        & (F.coalesce("expired_time", F.lit(0)) >= 0)
        & (~needs_threshold | (F.col("threshold_price") > 0))
    )
    decoded = orders.filter(F.col("op") == ADD).select(
        *TICK_KEYS,
        "order_id",
        "cond_bits",
        F.col("price").eqNullSafe(0).alias("at_market"),
        F.coalesce(is_valid, F.lit(False)).alias("is_valid"),
    )
    flags = [has_any_condition(cond_bits, name).alias(name) for name in CONDITION_BITS]
    return decoded.distinct().select(
        *TICK_KEYS, "order_id", *flags, "at_market", "is_valid"
    )


def match_fills(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Left-join each side of every distinct trade to the add that opened its order."""

    def unpivot_sides(df: DataFrame) -> DataFrame:
        sides = F.stack(
            F.lit(2),
            F.lit(False),
            F.col("buy_order_id"),
            F.lit(True),
            F.col("sell_order_id"),
        )
        fill_columns = [
            F.col("price").alias("fill_price"),
            F.col("quantity").alias("fill_quantity"),
        ]
        return df.select(*TICK_KEYS, sides.alias("is_sell", "order_id"), *fill_columns)

    trades = trades.select(
        *TICK_KEYS, "buy_order_id", "sell_order_id", "price", "quantity"
    )
    adds = orders.filter(_is_valid_add()).select(
        *ORDER, *FEED_ORDER, "price", "quantity"
    )
    first_adds = get_earliest_per_key(adds, ORDER, FEED_ORDER).select(
        *ORDER,
        F.col("price").alias("order_price"),
        F.col("quantity").alias("order_quantity"),
        F.col("packed_time").alias("order_time"),
    )
    fills = unpivot_sides(trades.distinct())
    joined = lookup(fills, first_adds, HotKeys(unpivot_sides(trades), ORDER))
    is_matched = F.col("order_time").isNotNull().alias("matched")
    return joined.select(
        *fills.columns, is_matched, "order_price", "order_quantity", "order_time"
    )


def _has_valid_terms() -> Column:
    return (F.col("price") >= 0) & (F.col("quantity") > 0)


def _is_valid_add() -> Column:
    return (F.col("op") == ADD) & F.col("symbol").isNotNull() & _has_valid_terms()


def _apply_lifecycle_rules(
    events: DataFrame, keys: Sequence[str], block_strategy: BlockStrategy
) -> DataFrame:
    def add_running_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        scanned = prefix_scan(df, keys, EVENT_ORDER, block_strategy, **aggregates)
        return (
            materialize(scanned, "crowded-orders")
            if block_strategy.splits_groups
            else scanned
        )

    op = F.col("op")
    price = F.col("price")
    quantity = F.col("quantity")
    filled = F.col("filled_quantity")
    position = F.struct(*EVENT_ORDER)
    notional = price.cast("double") * quantity
    if WORTH_COLUMN in events.columns:
        notional = F.coalesce(WORTH_COLUMN, notional)

    opened = add_running_aggregates(
        events, adds=running_count(op == ADD), before=previous_value(position)
    ).filter(
        ~position.eqNullSafe(F.col("before"))
        & F.when(op == ADD, F.col("adds") == 1).otherwise(F.col("adds") > 0)
    )
    accepted = add_running_aggregates(
        opened.drop("adds", "before"),
        filled_quantity=running_sum(F.when(op == FILL, quantity).otherwise(0)),
        cost=running_sum(F.when(op == FILL, notional).otherwise(0.0)),
        **{name: last_non_null(name) for name in IMMUTABLE_COLUMNS},
    ).filter((op != MODIFY) | (quantity > filled))

    is_add_or_modify = op.isin(ADD, MODIFY)
    priced = add_running_aggregates(
        accepted,
        price=last_non_null(F.when(is_add_or_modify, price)),
        quantity=last_non_null(F.when(is_add_or_modify, quantity)),
        placed=last_non_null(F.when(is_add_or_modify, F.struct(*FEED_ORDER))),
    ).withColumn(
        "open_quantity",
        F.when((op == CANCEL) | (filled >= quantity), 0).otherwise(quantity - filled),
    )

    is_terminal = F.col("open_quantity") == 0
    numbered = add_running_aggregates(
        priced,
        endings=running_count(is_terminal),
        event_no=running_count(),
        price_before=previous_value(price),
        open_before=previous_value("open_quantity"),
    )
    return numbered.filter(F.col("endings") == is_terminal.cast("int")).drop("endings")
