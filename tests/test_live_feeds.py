"""Tests for input scan counts and edge cases in the streaming feed jobs. All ticks are synthetic."""

import pytest

from feedmill.operators import sequences
from feedmill.sources.tables import stream_files
from feedmill.streaming.feeds import FeedRouter, SequenceGuard, Subscription
from tests.support import assert_same_rows

TRADE_DATE = 20240102
INPUT_SCHEMA = (
    "market_code int, channel bigint, trade_date int, seq bigint, symbol string"
)
DEFAULT_COLUMN_EXPRS = [
    *[
        "93000000 packed_time",
        "timestamp_ntz'2024-01-02' received_at",
        "5L price",
        "7L quantity",
    ],
    *[
        "1L order_id",
        "0 op",
        "1 cond_bits",
        "1L buy_order_id",
        "2L sell_order_id",
        "66 bs_flag",
    ],
]


class FeedHarness:
    """Order and trade streams that tests populate one micro-batch at a time."""

    def __init__(self, spark, root):
        self._spark = spark
        self._root = root
        self.folder = f"{root}/job"
        schema = self._ticks([]).schema
        self.streams = {
            name: stream_files(spark, f"{root}/{name}", schema)
            for name in ("order", "trade")
        }

    def run(self, job, orders=(), trades=()):
        """Process the ticks as one micro-batch and return the number of input rows read from the streams."""
        for name, rows in zip(self.streams, (orders, trades)):
            self._ticks(rows).coalesce(1).write.mode("append").parquet(
                f"{self._root}/{name}"
            )
        query = job.start()
        query.awaitTermination()
        return sum(progress["numInputRows"] for progress in query.recentProgress)

    def _ticks(self, rows):
        return self._spark.createDataFrame(list(rows), INPUT_SCHEMA).selectExpr(
            "*", *DEFAULT_COLUMN_EXPRS
        )


@pytest.fixture
def feeds(spark, tmp_path):
    for name in ("order", "trade"):
        (tmp_path / name).mkdir()
    return FeedHarness(spark, tmp_path)


def ticks(*sequence_numbers, market=1, channel=1, day=TRADE_DATE, symbol="600000"):
    return [(market, channel, day, seq, symbol) for seq in sequence_numbers]


def test_sequence_guard_reads_first_batch_once(feeds):
    guard = SequenceGuard(*feeds.streams.values(), feeds.folder)
    assert feeds.run(guard, ticks(1, 2, 2, 5), ticks(3, 6)) == 6


def test_sequence_guard_builds_presence_bitmap_once_per_batch(feeds, monkeypatch):
    guard = SequenceGuard(*feeds.streams.values(), feeds.folder)
    original_presence, calls = sequences.presence, []
    monkeypatch.setattr(
        sequences,
        "presence",
        lambda *args: calls.append(args) or original_presence(*args),
    )
    feeds.run(guard, ticks(1, 3))
    feeds.run(guard, ticks(2))
    assert len(calls) == 2
    assert_same_rows(guard.status.read(), [(1, 1, TRADE_DATE, 3, 3, 0, 0, False)])


def test_sequence_guard_handles_null_keys_shared_seqs_duplicates_and_empty_batches(
    feeds,
):
    guard = SequenceGuard(*feeds.streams.values(), feeds.folder)
    invalid_ticks = (
        ticks(None, 0, -1)
        + ticks(1, market=None)
        + ticks(1, channel=None)
        + ticks(1, day=None)
    )
    feeds.run(
        guard, ticks(1, 1, 3, 128) + ticks(4, symbol=None) + invalid_ticks, ticks(1)
    )
    blocked_status = [(1, 1, TRADE_DATE, 1, 128, 3, 124, True)]
    assert_same_rows(guard.status.read(), blocked_status)
    for orders, trades in [
        ([], []),
        (ticks(1, 128) + invalid_ticks, []),
        ([], ticks(3)),
    ]:
        feeds.run(guard, orders, trades)
        assert_same_rows(guard.status.read(), blocked_status)
    feeds.run(guard, ticks(2, 3), ticks(2, channel=2))
    assert_same_rows(
        guard.status.read(),
        [
            (1, 1, TRADE_DATE, 4, 128, 1, 123, True),
            (1, 2, TRADE_DATE, 0, 2, 1, 1, True),
        ],
    )
    expected_released = [(seq, "order") for seq in (1, 2, 3, 4)] + [
        (1, "trade"),
        (3, "trade"),
    ]
    assert_same_rows(guard.released.read().select("seq", "msg_type"), expected_released)


def test_router_reads_each_feed_once_per_batch(spark, feeds):
    symbols = {"sh": spark.createDataFrame([("600000",)], "code string"), "sz": None}
    subscriptions = [
        Subscription(data_type, market, symbols[market])
        for data_type in feeds.streams
        for market in symbols
    ]
    router = FeedRouter(feeds.streams, feeds.folder, subscriptions)
    assert (
        feeds.run(
            router, ticks(1, 2) + ticks(1, market=2), ticks(3) + ticks(2, market=2)
        )
        == 5
    )
    assert feeds.run(router, ticks(2, 4), ticks(3, market=2)) == 3


def test_routes_do_not_rescan_deduplication_state(feeds):
    input_files = []

    def record_input_files(df):
        input_files.extend(df.inputFiles())
        return df

    router = FeedRouter(
        feeds.streams,
        feeds.folder,
        [Subscription("order", "sh", transform=record_input_files)],
    )
    feeds.run(router, ticks(1))
    feeds.run(router, ticks(1, 2))
    assert_same_rows(router.tables["order", "sh"].read().select("seq"), [(1,), (2,)])
    assert input_files and not [
        path for path in input_files if f"{feeds.folder}/seen" in path
    ]


def test_subscriptions_filter_by_market_and_symbol(spark, feeds):
    codes_df = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    symbols = {
        ("order", "sh"): codes_df,
        ("trade", "sz"): ["b"],
        ("order", "sz"): None,
        ("trade", "sh"): [],
    }
    router = FeedRouter(
        feeds.streams,
        feeds.folder,
        [Subscription(*route, codes) for route, codes in symbols.items()],
    )
    seq_symbol_pairs = list(enumerate(["a", "b", None, "", "A"], 1))
    rows = [
        (market, 1, TRADE_DATE, seq, symbol)
        for market in (1, 2, 3, None)
        for seq, symbol in seq_symbol_pairs
    ]
    # Ticks with a null key column are deduplicated only within their own batch.
    rows += ticks(8, channel=None, symbol="a") + ticks(9, day=None, symbol="a")
    for batch in (rows * 2 + ticks(None, None, symbol="a"), [], rows):
        feeds.run(router, batch, batch)
    expected = {
        ("order", "sh"): [(1, "a"), (None, "a")] + [(8, "a"), (9, "a")] * 2,
        ("order", "sz"): seq_symbol_pairs,
        ("trade", "sh"): [],
        ("trade", "sz"): [(2, "b")],
    }
    for route, table in router.tables.items():
        routed_df = table.read().select("data_type", "market", "seq", "symbol")
        assert_same_rows(routed_df, [(*route, *tick) for tick in expected[route]])
