"""Order-book depth computed from order state transitions (steps).

A *price level* aggregates the visible open orders (priced and not hidden) for one day, symbol, side and price.
Each step applies a signed delta to one or two levels. Deltas can be summed in any order, so closing
depth is a simple aggregation, and depth over time is a running sum that can be split into time blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.codes import has_any_condition
from feedmill.operators.ticks import FEED_ORDER
from feedmill.plans.blocks import SampledBlocks
from feedmill.plans.scans import running_sum, prefix_scan
from feedmill.plans.storage import materialize

BOOK_KEYS = ["trade_date", "symbol"]
SIDE_KEYS = [*BOOK_KEYS, "is_sell"]
LEVEL_KEYS = [*SIDE_KEYS, "price"]
DEFAULT_DEPTH = 10


def level_deltas(steps: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute each step's price level deltas, multiplied by ``sign``. Only a price change affects two levels."""
    price = F.col("price")
    prev_price = F.coalesce("price_before", "price")
    open_qty = F.col("open_quantity")
    prev_open_qty = F.coalesce("open_before", F.lit(0))
    price_changed = price != prev_price

    def build_delta(
        level_price: Column, added_qty: Column, removed_qty: Column
    ) -> Column:
        count_change = (added_qty > 0).cast("bigint") - (removed_qty > 0).cast("bigint")
        changes = (sign * (added_qty - removed_qty)).alias("qty_change"), (
            sign * count_change
        ).alias("count_change")
        return F.struct(level_price.alias("price"), *changes)

    deltas = F.array(
        build_delta(price, open_qty, F.when(price_changed, 0).otherwise(prev_open_qty)),
        build_delta(
            prev_price, F.lit(0), F.when(price_changed, prev_open_qty).otherwise(0)
        ),
    )
    return (
        steps.filter(~has_any_condition(F.col("cond_bits"), "hidden"))
        .select(*SIDE_KEYS, "packed_time", F.inline(deltas))
        .filter((F.col("price") > 0) & (F.col("qty_change") != 0))
    )


def compute_net_changes(deltas: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum deltas by price level and ``extra_keys``, dropping groups with no net change."""
    return (
        deltas.groupBy(*LEVEL_KEYS, *extra_keys)
        .agg(
            F.sum("qty_change").alias("qty_change"),
            F.sum("count_change").alias("count_change"),
        )
        .filter((F.col("qty_change") != 0) | (F.col("count_change") != 0))
    )


def get_closing_levels(steps: DataFrame) -> DataFrame:
    """Return the price levels that still have open orders at the end of the day."""
    totals = compute_net_changes(level_deltas(steps))
    return totals.withColumnsRenamed(
        {"qty_change": "aggregate_qty", "count_change": "order_count"}
    )


def get_best_levels(levels: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return the top ``depth`` levels per side, with a zero-based ``level_no``.

    Spark also applies the limit before the shuffle.
    """
    validate_depth(depth)
    side_window = Window.partitionBy(*SIDE_KEYS).orderBy(
        F.when(F.col("is_sell"), F.col("price")).otherwise(-F.col("price"))
    )
    ranked = levels.withColumn("level_no", F.row_number().over(side_window)).filter(
        F.col("level_no") <= depth
    )
    return ranked.withColumn("level_no", F.col("level_no") - 1)


def get_last_trade_prices(trades: DataFrame) -> DataFrame:
    """Return the last trade price for each order book."""
    valid_trades = trades.filter((F.col("quantity") > 0) & F.col("symbol").isNotNull())
    return valid_trades.groupBy(*BOOK_KEYS).agg(
        F.max_by("price", F.struct(*FEED_ORDER)).alias("market_price")
    )


def level_changes(steps: DataFrame) -> DataFrame:
    """Build the incremental depth feed: each level's net change per exchange timestamp, with its updated totals."""
    deltas = materialize(level_deltas(steps), "level-deltas")
    totals = prefix_scan(
        compute_net_changes(deltas, "packed_time"),
        LEVEL_KEYS,
        ["packed_time"],
        SampledBlocks(deltas, LEVEL_KEYS, ["packed_time"]),
        aggregate_qty=running_sum("qty_change"),
        order_count=running_sum("count_change"),
    )
    return totals.select(
        *LEVEL_KEYS,
        "packed_time",
        "aggregate_qty",
        "order_count",
        "qty_change",
        "count_change",
    )


def validate_depth(depth: int) -> None:
    if depth < 0:
        raise ValueError(f"the book depth must not be negative, not {depth}")
