"""Captured exchange feeds: merging, numbering and monitoring order and trade ticks.

A *line* is a market's channel on one trading day; its orders and trades share one ``seq`` sequence.
Captures contain exact duplicate rows, so operators project the columns they need and then
deduplicate, which drops duplicates on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import codes
from feedmill.functions.encodings import decode_charset
from feedmill.functions.temporal import (
    timestamp_ntz_literal,
    packed_datetime_to_micros,
    parse_packed_timestamp,
    to_micros,
)
from feedmill.operators.sequences import find_missing_ranges, bit_mask, word_index
from feedmill.plans.blocks import SampledBlocks
from feedmill.plans.scans import with_running_distinct_count, running_count, prefix_scan
from feedmill.plans.storage import materialize

CHANNEL_KEYS = ["market_code", "channel"]
LINE_KEYS = [*CHANNEL_KEYS, "trade_date"]
TICK_KEYS = [*LINE_KEYS, "seq"]
FEED_ORDER = ["packed_time", "market_code", "channel", "seq"]
ARRIVAL_ORDER = ["received_at", "trade_date", "seq"]
CHANNEL_DAY_KEYS = [*CHANNEL_KEYS, "arrival_day"]

PRICE_PRECISION = 3

_PERCENTILE_ACCURACY = 5000
_SKETCH_BITS = 14


def unit_price(price: Column, precision: int = PRICE_PRECISION) -> Column:
    """Convert a fixed-point price to an exact decimal."""
    return (price.cast("decimal(19,0)") * Decimal(1).scaleb(-precision)).cast(
        f"decimal({19 + precision},{precision})"
    )


def trade_amount(
    price: Column, quantity: Column, precision: int = PRICE_PRECISION
) -> Column:
    return (unit_price(price, precision) * quantity).cast(f"decimal(38,{precision})")


def union_feeds(
    orders: DataFrame, trades: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both feeds, adding ``msg_type`` to identify the source."""
    return orders.select(*columns, F.lit("order").alias("msg_type")).unionByName(
        trades.select(*columns, F.lit("trade").alias("msg_type"))
    )


def merge_feeds(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Merge orders and trades into one schema with normalized sides. Supports streaming and does not deduplicate."""
    is_buy = codes.has_any_condition(F.col("cond_bits"), "is_buy")
    orders = orders.withColumns(
        {
            "side": F.when(is_buy, codes.BUY).otherwise(codes.SELL),
            "buy_order_id": F.when(is_buy, F.col("order_id")),
            "sell_order_id": F.when(~is_buy, F.col("order_id")),
        }
    )
    trades = trades.withColumns(
        {"op": F.lit(None).cast("int"), "side": codes.initiator_side(F.col("bs_flag"))}
    )
    fields = [
        "symbol",
        "packed_time",
        "op",
        "side",
        "buy_order_id",
        "sell_order_id",
        "price",
        "quantity",
    ]
    return union_feeds(orders, trades, [*TICK_KEYS, *fields]).select(
        *TICK_KEYS, "msg_type", *fields
    )


def find_gaps(ticks: DataFrame) -> DataFrame:
    """Return the sequence gaps of every line, with the earliest receive time of the tick following each gap."""
    gaps = materialize(find_missing_ranges(ticks, LINE_KEYS, "seq"), "gaps")
    successors = ticks.filter(F.col("seq") >= 1).select(
        *LINE_KEYS, (F.col("seq") - 1).alias("last_missing"), "received_at"
    )
    return (
        successors.join(gaps, [*LINE_KEYS, "last_missing"])
        .groupBy(*gaps.columns)
        .agg(F.min("received_at").alias("next_received_at"))
    )


def with_daily_index(ticks: DataFrame, start: str, distinct: bool = True) -> DataFrame:
    """Number ticks from 0 per channel and ``arrival_day``; those received before ``start`` get null.

    Ticks are deduplicated by default. Pass ``distinct=False`` if the input is known to have no duplicates.
    """
    is_counted = F.col("received_at") >= timestamp_ntz_literal(start)
    dated_ticks = ticks.withColumn("arrival_day", F.col("received_at").cast("date"))
    if distinct:
        indexed_ticks = with_running_distinct_count(
            dated_ticks,
            CHANNEL_DAY_KEYS,
            ARRIVAL_ORDER,
            ["trade_date", "seq"],
            "daily_index",
            is_counted,
        )
    else:
        blocks = SampledBlocks(dated_ticks, CHANNEL_DAY_KEYS, ARRIVAL_ORDER)
        indexed_ticks = prefix_scan(
            dated_ticks,
            CHANNEL_DAY_KEYS,
            ARRIVAL_ORDER,
            blocks,
            daily_index=running_count(is_counted),
        )
    return indexed_ticks.withColumn(
        "daily_index", F.when(is_counted, F.col("daily_index") - 1)
    )


def latency_micros() -> Column:
    """Return the microseconds from a tick's exchange time to its receive time, or null if the exchange time is invalid."""
    return to_micros(F.col("received_at")) - packed_datetime_to_micros(
        F.col("trade_date"), F.col("packed_time")
    )


def summarize_latency(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact count, min, max and mean latency per line, and approximate percentiles from a mergeable sketch."""
    latency = F.col("latency")
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = (
        ticks.select(*LINE_KEYS, latency_micros().alias("latency"))
        .groupBy(*LINE_KEYS)
        .agg(
            F.count(latency).alias("tick_count"),
            F.min(latency).alias("min_us"),
            F.max(latency).alias("max_us"),
            F.try_divide(
                F.sum(latency.cast("decimal(18,0)")).cast("double"), F.count(latency)
            ).alias("mean_us"),
            F.percentile_approx(latency, quantiles, _PERCENTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    percentile_columns = {
        f"p{percentile}_us": F.col("percentiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return (
        summary.filter(F.col("tick_count") > 0)
        .withColumns(percentile_columns)
        .drop("percentiles")
    )


def with_latency(ticks: DataFrame) -> DataFrame:
    """Add each tick's exchange ``event_time`` and ``latency_us``. Supports streaming."""
    event_time = parse_packed_timestamp(F.col("trade_date"), F.col("packed_time"))
    return ticks.withColumns({"event_time": event_time, "latency_us": latency_micros()})


def compute_capture_status(ticks: DataFrame) -> DataFrame:
    """Return the row count, duplicate count, and first and last receive time per ``msg_type``, market and day.

    Distinct ticks are counted exactly using bitmaps of their sequence numbers, so raw ticks are never shuffled.
    """
    word_stats = ticks.groupBy("msg_type", *LINE_KEYS, word_index(F.col("seq"))).agg(
        F.count("*").alias("rows"),
        F.bit_count(F.bit_or(bit_mask(F.col("seq")))).alias("ticks"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    return word_stats.groupBy(
        "msg_type",
        codes.market_name(F.col("market_code")).alias("market"),
        "trade_date",
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("ticks")).alias("repeat_count"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )


def compute_coverage(orders: DataFrame) -> DataFrame:
    """Count captured rows per market and day, with approximate distinct symbol and order counts (about 1% error)."""

    def estimate_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS))

    # The HLL sketch ignores empty strings, so hash the symbols first.
    symbol_hash = F.when(F.col("symbol").isNotNull(), F.xxhash64("symbol"))
    return orders.groupBy("market_code", "trade_date").agg(
        F.count("*").alias("row_count"),
        estimate_distinct(symbol_hash).alias("symbol_count"),
        estimate_distinct(F.col("order_id")).alias("order_count"),
    )


def decode_code_list(securities: DataFrame, kinds: Sequence[str] = ()) -> DataFrame:
    """Return the listed securities, optionally filtered by ``kinds``, with GBK names decoded and padding stripped."""
    name = F.regexp_replace(decode_charset(F.col("name_gbk"), "gbk"), r"[\x00 ]+\z", "")
    filtered_securities = (
        securities.filter(F.col("kind").isin(*kinds)) if kinds else securities
    )
    return filtered_securities.select("market", "symbol", "kind", name.alias("name"))


def summarize_activity_by_code(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute the trade count and volume per market and symbol, left-joined to the code list."""
    trade_stats = (
        trades.filter(F.col("symbol").isNotNull())
        .select(*TICK_KEYS, "symbol", "quantity")
        .distinct()
        .groupBy("market_code", "symbol")
        .agg(F.count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
        .withColumn("market", codes.market_name(F.col("market_code")))
    )
    enriched_stats = trade_stats.join(
        decode_code_list(securities).withColumn("listed", F.lit(True)),
        ["market", "symbol"],
        "left",
    )
    is_listed = F.coalesce("listed", F.lit(False)).alias("listed")
    return enriched_stats.select(
        "market", "symbol", is_listed, "kind", "name", "trade_count", "volume"
    )
