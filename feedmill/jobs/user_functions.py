"""Jobs that apply user-defined functions to trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.registry import FunctionRegistry
from feedmill.functions.temporal import packed_time_to_millis
from feedmill.operators.ticks import FEED_ORDER, TICK_KEYS
from feedmill.sources.tables import read_table

DESK_MANIFEST = {
    "module": "feedmill.jobs.desk_functions",
    "functions": [
        {
            "name": "minute_of_day",
            "kind": "scalar",
            "min_args": 1,
            "max_args": 1,
            "returns": "INT",
        },
        {
            "name": "median_by_volume",
            "kind": "aggregate",
            "min_args": 2,
            "max_args": 2,
            "returns": "LONG",
        },
        {
            "name": "moving_average",
            "kind": "sequential",
            "min_args": 1,
            "max_args": 1,
            "returns": "DOUBLE",
        },
    ],
}


def user_aggregate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars per symbol, using the trading desk's UDAF for the volume-weighted median price."""
    registry = FunctionRegistry(DESK_MANIFEST)
    is_valid = (
        F.col("symbol").isNotNull()
        & (F.col("quantity") > 0)
        & packed_time_to_millis(F.col("packed_time")).isNotNull()
    )
    trades = read_table(spark, data_dir, "tick_trades").filter(is_valid)
    trades = trades.select(
        *TICK_KEYS, "symbol", "packed_time", "price", "quantity"
    ).distinct()
    bar_keys = ["trade_date", "symbol", "minute_of_day"]
    # Pre-aggregate by price so the UDAF receives one row per price level, regardless of the trade count.
    price_levels = (
        trades.withColumn(
            "minute_of_day", registry.scalar("minute_of_day", "packed_time")
        )
        .groupBy(*bar_keys, "price")
        .agg(F.count("*").alias("trades"), F.sum("quantity").alias("traded"))
    )
    return price_levels.groupBy(*bar_keys).agg(
        F.sum("trades").alias("trade_count"),
        F.sum("traded").alias("volume"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        registry.aggregate("median_by_volume", "price", "traded").alias("median_price"),
    )


def user_sequential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's intraday moving average price, computed by the trading desk's UDF."""
    passthrough_columns = [*TICK_KEYS, "symbol", "price", "buy_order_id", "received_at"]
    trades = read_table(spark, data_dir, "tick_trades").filter(
        F.col("symbol").isNotNull()
    )
    trades_with_average = FunctionRegistry(DESK_MANIFEST).sequential(
        "moving_average",
        trades.select(*passthrough_columns, "packed_time"),
        "price",
        output="average_price",
        keys=["trade_date", "symbol"],
        order=FEED_ORDER,
        distinct=True,
    )
    return trades_with_average.drop("packed_time")
