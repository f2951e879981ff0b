"""Data quality checks and summaries for a captured exchange feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import sequences, summaries, ticks
from feedmill.sources.tables import read_table

# Ticks received before this time belong to the first day's warm-up period.
SESSION_START = "2024-03-04 09:30:00"


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tick_orders"), read_table(
        spark, data_dir, "tick_trades"
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers, so their retransmission can be requested."""
    return ticks.find_gaps(_read_tick_receipts(spark, data_dir))


def sequence_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's merged ticks up to its first sequence gap; this prefix is safe to replay."""
    merged = ticks.merge_feeds(*read_feeds(spark, data_dir))
    return sequences.get_contiguous_prefix(merged, ticks.LINE_KEYS, "seq").distinct()


def daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index order ticks by arrival within each channel and day, as a live subscriber would."""
    order_ticks = read_table(spark, data_dir, "tick_orders").select(
        *ticks.TICK_KEYS, "received_at"
    )
    return ticks.with_daily_index(order_ticks, SESSION_START).drop("arrival_day")


def tick_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's exchange time and latency, for investigating high tail latency."""
    return ticks.with_latency(_read_tick_receipts(spark, data_dir).distinct()).drop(
        "packed_time"
    )


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exchange-to-capture latency quantiles per channel and day."""
    return ticks.summarize_latency(_read_tick_receipts(spark, data_dir).distinct())


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicate counts, and first and last receive times per feed, market and day."""
    return ticks.compute_capture_status(_read_tick_receipts(spark, data_dir))


def feed_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order feed's daily volume and coverage, to detect inactive markets."""
    return ticks.compute_coverage(read_table(spark, data_dir, "tick_orders"))


def code_list_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading per security code with its listed name, exposing codes missing from the code list."""
    return ticks.summarize_activity_by_code(
        read_table(spark, data_dir, "tick_trades"),
        read_table(spark, data_dir, "securities"),
    )


def price_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max trade price and quantity per symbol and day."""
    trades = read_table(spark, data_dir, "tick_trades").filter(
        F.col("symbol").isNotNull()
    )
    return summaries.minmax(trades, ["trade_date", "symbol"], ["price", "quantity"])


def top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 trades by notional value."""
    amount = ticks.trade_amount(F.col("price"), F.col("quantity")).alias("amount")
    trades = read_table(spark, data_dir, "tick_trades").select(
        *ticks.TICK_KEYS, "symbol", amount
    )
    return summaries.rank_top_distinct(
        trades, [F.desc("amount"), "trade_date", "market_code", "channel", "seq"], 100
    )


def _read_tick_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.union_feeds(
        *read_feeds(spark, data_dir), [*ticks.TICK_KEYS, "packed_time", "received_at"]
    )
