"""Jobs that reconstruct order states and order book depth from a captured feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.jobs.feeds import read_feeds
from feedmill.operators import depth, order_life, queues, snapshots
from feedmill.plans.storage import new_scratch_path
from feedmill.sinks.partitioned import Table
from feedmill.sources.tables import read_table

MARKET_CLOSE = 15_00_00_000


def order_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table with one row per order state transition."""
    output_dir = new_scratch_path(spark, "order-state-log")
    state_log = Table(spark, f"{output_dir}/states")
    unknown_ops = Table(spark, f"{output_dir}/unknown_ops")
    return order_life.write_state_log(
        *read_feeds(spark, data_dir), state_log, unknown_ops
    ).read()


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's final status, filled quantity and cost, to backfill the live status table."""
    return order_life.get_latest_steps(_build_order_steps(*read_feeds(spark, data_dir)))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's state history with transition times."""
    return order_life.build_order_histories(
        _build_order_steps(*read_feeds(spark, data_dir))
    )


def order_flags_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the condition bit flags of new orders and validate their fields."""
    return order_life.decode_new_orders(read_table(spark, data_dir, "tick_orders"))


def order_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that should have expired but are still open at market close."""
    return order_life.find_overdue_orders(
        _build_order_steps(*read_feeds(spark, data_dir)), MARKET_CLOSE
    )


def fill_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both sides of each trade to their orders, exposing fills whose order is missing."""
    return order_life.match_fills(*read_feeds(spark, data_dir))


def book_depth_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten price levels per side at end of day, with the last trade price."""
    orders, trades = read_feeds(spark, data_dir)
    best_levels = depth.get_best_levels(
        depth.get_closing_levels(_build_order_steps(orders, trades))
    )
    joined = best_levels.join(
        depth.get_last_trade_prices(trades), depth.BOOK_KEYS, "left"
    )
    return joined.select(
        *depth.SIDE_KEYS,
        "level_no",
        "price",
        "aggregate_qty",
        "order_count",
        "market_price",
    )


def book_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental depth feed: every price level update, with running totals."""
    return depth.level_changes(_build_order_steps(*read_feeds(spark, data_dir)))


def book_depth_replay(
    spark: SparkSession, data_dir: str, book_depth: int = depth.DEFAULT_DEPTH
) -> DataFrame:
    """Write a snapshot of each book's top price levels for every time at which they changed."""
    depth_snapshots = snapshots.build_depth_snapshots(
        _build_order_steps(*read_feeds(spark, data_dir)), book_depth
    )
    return (
        Table(spark, new_scratch_path(spark, "book-depth"))
        .append(depth_snapshots)
        .read()
    )


def bbo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a symbol's best bid or best offer."""
    return snapshots.compute_best_quotes(
        _build_order_steps(*read_feeds(spark, data_dir))
    )


def price_time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day queue position of each resting order."""
    return queues.compute_queue_positions(
        _build_order_steps(*read_feeds(spark, data_dir))
    )


def crossed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resting buys that cross resting sells, which indicates missing ticks or pending market orders."""
    return queues.find_crossing_buys(_build_order_steps(*read_feeds(spark, data_dir)))


def _build_order_steps(orders: DataFrame, trades: DataFrame) -> DataFrame:
    return order_life.compute_order_steps(order_life.build_order_events(orders, trades))
