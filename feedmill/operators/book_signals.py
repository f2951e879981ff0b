"""Order-book snapshot features, labelled with the direction of the next price move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.depth import BOOK_KEYS
from feedmill.plans.blocks import SampledBlocks
from feedmill.plans.scans import last_non_null, previous_value, prefix_scan
from feedmill.plans.storage import materialize

FEATURES = [
    "spread_bps",
    "top_imbalance",
    "depth_imbalance",
    "count_imbalance",
    "gap_imbalance",
    "last_move_bps",
]


def build_labelled_features(snapshots: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each two-sided snapshot, labelled by whether the mid price ``rises`` on its next change.

    Features use only the current and previous snapshots. The label is null if the price never changes again.
    """
    bid, ask = (
        F.get(prices, 0).cast("double") for prices in ("bid_prices", "ask_prices")
    )
    mid = F.col("mid_price")
    time = F.col("packed_time")
    two_sided = snapshots.filter(bid.isNotNull() & ask.isNotNull()).withColumn(
        "mid_price", (bid + ask) / 2
    )
    features = two_sided.select(
        *BOOK_KEYS,
        time,
        mid,
        (1e4 * (ask - bid) / mid).alias("spread_bps"),
        _imbalance(F.get("bid_qtys", 0), F.get("ask_qtys", 0)).alias("top_imbalance"),
        _imbalance(_array_sum("bid_qtys"), _array_sum("ask_qtys")).alias(
            "depth_imbalance"
        ),
        _imbalance(_array_sum("bid_counts"), _array_sum("ask_counts")).alias(
            "count_imbalance"
        ),
        _imbalance(F.get("ask_prices", 1) - ask, bid - F.get("bid_prices", 1)).alias(
            "gap_imbalance"
        ),
    )
    features = materialize(features, "book-shapes")
    moves = prefix_scan(
        features,
        BOOK_KEYS,
        ["packed_time"],
        SampledBlocks(features, BOOK_KEYS, ["packed_time"]),
        mid_before=previous_value(mid),
    )
    moves = moves.withColumn(
        "last_move_bps", 1e4 * (mid / F.col("mid_before") - 1)
    ).drop("mid_before")

    # Insert a marker row just before each price move, so a reverse-time scan backfills its direction onto earlier rows.
    move_bps = F.col("last_move_bps")
    reverse_time = -2 * time.cast("bigint")
    row_and_marker = F.array(
        F.struct(reverse_time, F.lit(None).cast("int")),
        F.struct(reverse_time + 1, (move_bps > 0).cast("int")),
    )
    with_markers = moves.select(
        "*",
        F.inline(
            F.slice(row_and_marker, 1, F.when(move_bps != 0, 2).otherwise(1))
        ).alias("countdown", "rose"),
    )
    reverse_blocks = SampledBlocks(
        features.withColumn("countdown", reverse_time), BOOK_KEYS, ["countdown"]
    )
    labelled = prefix_scan(
        with_markers,
        BOOK_KEYS,
        ["countdown"],
        reverse_blocks,
        rises=last_non_null("rose"),
    )
    return labelled.filter(F.col("rose").isNull()).drop("countdown", "rose")


def _array_sum(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def _imbalance(bids: Column, asks: Column) -> Column:
    return F.try_divide(bids - asks, bids + asks)
