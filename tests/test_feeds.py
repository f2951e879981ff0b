"""Tests for feed monitoring, order output options, batch boundaries and the function registry."""

import json
import random
from datetime import datetime, timedelta

import pytest

from feedmill.functions.registry import FunctionRegistry
from feedmill.jobs import feeds
from feedmill.jobs.user_functions import DESK_MANIFEST
from feedmill.operators import depth, order_life, summaries, ticks
from feedmill.operators.batching import split_into_batches
from feedmill.sinks.partitioned import Table
from feedmill.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, hostile_dir):
    exact_sql = """SELECT market_code, trade_date, count(*), count(DISTINCT symbol), count(DISTINCT order_id)
               FROM tick_orders"""
    for input_dir in (data_dir, hostile_dir):
        expected_rows = sorted(
            to_sorted_tuples(run_sql(f"{exact_sql} GROUP BY ALL", input_dir))
        )
        for actual, expected in zip(
            sorted(to_sorted_tuples(feeds.feed_distinct_counts(spark, input_dir))),
            expected_rows,
            strict=True,
        ):
            assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
                expected[3:], rel=0.05, abs=2
            )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    columns = [
        "1 market_code",
        "1 trade_date",
        "id order_id",
        "string(id % 50000) symbol",
    ]
    orders_df = spark.range(2_000_000).selectExpr(*columns)
    assert ticks.compute_coverage(orders_df).first()[3:] == pytest.approx(
        (50_000, 2_000_000), rel=0.05
    )


def test_code_list_activity_matches_reference_sql(spark, data_dir, hostile_dir):
    def decode_name(name_gbk):
        try:
            return None if name_gbk is None else name_gbk.decode("gbk").rstrip("\0 ")
        except UnicodeDecodeError:
            return None

    sql = """SELECT market, symbol, sym_id IS NOT NULL, kind, name_gbk, count(*), sum(quantity)::BIGINT
             FROM (SELECT DISTINCT *, coalesce(['sh', 'sz'][market_code], market_code::VARCHAR) AS market
                   FROM tick_trades)
             LEFT JOIN securities USING (market, symbol) WHERE symbol IS NOT NULL GROUP BY ALL"""
    for input_dir in (data_dir, hostile_dir):
        expected = [
            (*row[:4], decode_name(row[4]), *row[5:])
            for row in to_sorted_tuples(run_sql(sql, input_dir))
        ]
        assert_same_rows(feeds.code_list_activity(spark, input_dir), expected)


def test_minmax_without_grouping_keys(spark):
    df = spark.createDataFrame([(12,), (3,), (None,), (4,)], "n int")
    assert to_sorted_tuples(summaries.minmax(df, [], ["n"])) == [(3, 12)]
    with pytest.raises(ValueError):
        summaries.minmax(df, [], [])


def test_state_log_applies_column_mapping_and_price_precision(spark, tmp_path):
    base_ddl = (
        "market_code int, channel bigint, trade_date int, packed_time int, seq bigint"
    )
    order_events = [(0, 100), (7, 1), (1, 30), (1, 80), (2, None), (2, None)]
    orders_df = spark.createDataFrame(
        [
            (1, 1, 1, 0, 2 * seq, 5, "A", 1, 0, op, 10, quantity)
            for seq, (op, quantity) in enumerate(order_events)
        ],
        f"{base_ddl}, id bigint, symbol string, cond_bits int, expired_time bigint, op int, price bigint, qty bigint",
    )
    trades_df = spark.createDataFrame(
        [(1, 1, 1, 0, 1, 5, 5, 10, 30)],
        f"{base_ddl}, buy_order_id bigint, sell_order_id bigint, price bigint, qty bigint",
    )
    log = Table(spark, f"{tmp_path}/log")
    unknown_ops = Table(spark, f"{tmp_path}/unknown")
    mapping = {"id": "order_id", "qty": "quantity"}
    order_life.write_state_log(
        orders_df,
        trades_df,
        log,
        unknown_ops,
        price_precision=1,
        column_mapping=mapping,
    )
    assert to_sorted_tuples(
        log.read().select("event_no", "status", "quantity", "filled_quantity", "cost")
    ) == [
        (1, "Accepted", 100, 0, 0.0),
        (2, "PartialFilled", 100, 30, 30.0),
        (3, "Modified", 80, 30, 30.0),
        (4, "Cancelled", 80, 30, 30.0),
    ]
    assert to_sorted_tuples(unknown_ops.read().select("op")) == [(7,)]


def test_rejects_negative_book_depth(spark):
    with pytest.raises(ValueError, match="depth"):
        depth.get_best_levels(spark.range(1), -1)


@pytest.mark.parametrize("size", [1, 3, 50])
def test_batch_boundaries_are_consistent_across_blocks(spark, tiny_blocks, size):
    rng = random.Random(size)
    times_ms = sorted(rng.randrange(3000) for _ in range(400))
    batches = []
    for offset, sent_ms in enumerate(times_ms):
        if (
            not batches
            or len(batches[-1]) == size
            or sent_ms - times_ms[batches[-1][0]] >= 7 * size
        ):
            batches.append([])
        batches[-1].append(offset)
    log_df = spark.createDataFrame(
        [
            ("t", 0, offset, datetime(2024, 1, 1) + timedelta(milliseconds=sent_ms))
            for offset, sent_ms in enumerate(times_ms)
        ],
        "topic string, msg_partition bigint, msg_offset bigint, sent_at timestamp_ntz",
    )
    boundaries_df = split_into_batches(log_df, size, 7 * size, workers=2).select(
        "batch_no", "first_offset", "last_offset"
    )
    assert_same_rows(
        boundaries_df,
        [(batch_no, batch[0], batch[-1]) for batch_no, batch in enumerate(batches)],
    )


def test_registry_loads_module_not_installed_on_executors(spark, tmp_path, monkeypatch):
    (tmp_path / "my_functions.py").write_text(
        "class Scaler:\n    def times(self, x, by=2):\n        return x * by\n\nscaler = Scaler()\n\n"
        "def peak(state, x):\n    import numpy\n"
        "    peaks = numpy.maximum.accumulate(x).clip(state)\n    return peaks, peaks[-1]\n"
    )
    function_specs = [
        {
            "name": "times",
            "attribute": "scaler.times",
            "kind": "scalar",
            "min_args": 1,
            "max_args": 2,
            "returns": "LONG",
        },
        {
            "name": "peak",
            "kind": "sequential",
            "min_args": 1,
            "max_args": 1,
            "returns": "LONG",
        },
    ]
    (tmp_path / "manifest.json").write_text(
        json.dumps({"module": "my_functions", "functions": function_specs})
    )
    monkeypatch.syspath_prepend(tmp_path)
    registry = FunctionRegistry.from_file(tmp_path / "manifest.json")
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9)], "n int, x bigint")
    peaks_df = registry.sequential("peak", df, "x", output="peak", order=["n"])
    assert to_sorted_tuples(peaks_df.select("n", registry.scalar("times", "peak"))) == [
        (1, 10),
        (2, 10),
        (3, 18),
    ]
    registry.register_for_sql(spark)
    assert to_sorted_tuples(
        spark.sql("SELECT times(x, 3) FROM VALUES (2), (NULL) t(x)")
    ) == [(6,), (None,)]


def test_registry_rejects_calls_that_violate_manifest(spark):
    registry = FunctionRegistry(DESK_MANIFEST)
    for args in (["a"], ["a", "b", "c"]):
        with pytest.raises(TypeError, match="arguments"):
            registry.aggregate("median_by_volume", *args)
    with pytest.raises(TypeError, match="not scalar"):
        registry.scalar("moving_average", "a")
    with pytest.raises(ValueError, match="order"):
        registry.sequential("moving_average", spark.range(1), "id", output="average")
