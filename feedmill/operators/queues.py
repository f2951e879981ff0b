"""Rank resting orders by price-time priority and detect crossing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.depth import BOOK_KEYS, SIDE_KEYS
from feedmill.operators.order_life import ORDER, get_open_orders
from feedmill.plans.blocks import SampledBlocks
from feedmill.plans.scans import running_count, running_min, running_sum, prefix_scan
from feedmill.plans.storage import materialize

_MARKET_PRICE_SENTINEL = 2**63 - 1


def compute_queue_positions(steps: DataFrame) -> DataFrame:
    """Compute each open order's rank on its side of the book and the quantity ahead of it.

    Market orders rank first, then limit orders by best price. Ties go to the order placed or last modified earlier.
    """
    price = F.col("price")
    priority = (
        F.when(price == 0, -_MARKET_PRICE_SENTINEL)
        .when(F.col("is_sell"), price)
        .otherwise(-price)
    )
    resting_orders = get_open_orders(
        steps, ["symbol", "is_sell", "price", "placed"]
    ).withColumn("priority", priority)
    resting_orders = materialize(resting_orders, "resting-orders")
    sort_keys = ["priority", "placed"]
    ranked = prefix_scan(
        resting_orders,
        SIDE_KEYS,
        sort_keys,
        SampledBlocks(resting_orders, SIDE_KEYS, sort_keys),
        queue_rank=running_count(),
        queued=running_sum("open_quantity"),
    )
    quantity_ahead = (F.col("queued") - F.col("open_quantity")).alias("quantity_ahead")
    return ranked.select(
        *ORDER,
        "symbol",
        "is_sell",
        "price",
        "open_quantity",
        "queue_rank",
        quantity_ahead,
    )


def find_crossing_buys(steps: DataFrame) -> DataFrame:
    """Return open buys that cross open sells, with the count, total quantity and lowest price of those sells.

    Joining buys to sells would be quadratic. Sorting both sides by price, with sells first on ties,
    puts each buy after exactly the sells it crosses, so running aggregates are sufficient.
    """
    price, is_sell = F.col("price"), F.col("is_sell")
    resting_orders = get_open_orders(steps, ["symbol", "is_sell", "price"]).withColumns(
        {
            "reach": F.when(~is_sell & (price == 0), _MARKET_PRICE_SENTINEL).otherwise(
                price
            ),
            "is_buy": ~is_sell,
        }
    )
    resting_orders = materialize(resting_orders, "resting-orders")
    sort_keys = ["reach", "is_buy", "order_id"]
    totals = prefix_scan(
        resting_orders,
        BOOK_KEYS,
        sort_keys,
        SampledBlocks(resting_orders, BOOK_KEYS, sort_keys),
        sell_count=running_count(is_sell),
        sell_quantity=running_sum(F.when(is_sell, F.col("open_quantity"))),
        lowest_sell_price=running_min(F.when(is_sell, price)),
    )
    crossing_buys = totals.filter(F.col("is_buy") & (F.col("sell_count") > 0))
    sell_columns = ["sell_count", "sell_quantity", "lowest_sell_price"]
    return crossing_buys.select(
        *ORDER, "symbol", "price", "open_quantity", *sell_columns
    )
