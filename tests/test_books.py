"""Tests that compare depth snapshots with a sequential order book replay."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from feedmill.operators.snapshots import build_depth_snapshots
from feedmill.session import session_settings
from tests.support import assert_same_rows

STEP_SCHEMA = (
    "trade_date int, symbol string, packed_time int, is_sell boolean, cond_bits int, "
    "price bigint, open_quantity bigint, price_before bigint, open_before bigint"
)


def random_steps():
    """Generate steps for a deep, active book, a single-timestamp book, a one-sided book and many tiny books."""
    rng, steps = random.Random(5), []
    for symbol in (
        ["deep"] * 400 + ["auction"] * 60 + ["bids"] * 9 + [str(i) for i in range(30)]
    ):
        is_sell = symbol != "bids" and rng.random() < 0.5
        prev_state = (None, None)
        times = (
            [7] * 3 if symbol == "auction" else sorted(rng.choices(range(-5, 700), k=3))
        )
        for time, open_quantity in zip(
            times[: rng.randint(1, 3)], [rng.randint(2, 9), 1, 0]
        ):
            price = (
                prev_state[0]
                if prev_state[0] and rng.random() < 0.7
                else rng.randint(1, 60)
            )
            steps.append(
                (1, symbol, time, is_sell, 0, price, open_quantity, *prev_state)
            )
            prev_state = (price, open_quantity)
    return steps


def replay_steps(steps, depth):
    quantities = defaultdict(Counter)
    counts = defaultdict(Counter)
    last_snapshots = defaultdict(lambda: [[]] * 6)
    for (trade_date, symbol, time), group in groupby(
        sorted(steps, key=lambda step: step[:3]), lambda step: step[:3]
    ):
        for *_, is_sell, _, price, open_quantity, price_before, open_before in group:
            for level, quantity, sign in [
                (price, open_quantity, 1),
                (price_before, open_before, -1),
            ]:
                if quantity:
                    quantities[symbol, is_sell][level] += sign * quantity
                    counts[symbol, is_sell][level] += sign
        snapshot = []
        for is_sell in (False, True):
            prices = sorted(+quantities[symbol, is_sell], reverse=not is_sell)[:depth]
            snapshot += [
                prices,
                *(
                    [totals[symbol, is_sell][price] for price in prices]
                    for totals in (quantities, counts)
                ),
            ]
        if snapshot != last_snapshots[symbol]:
            last_snapshots[symbol] = snapshot
            yield trade_date, symbol, time, *snapshot


@pytest.mark.parametrize("depth", [0, 3, 100])
def test_snapshots_match_sequential_replay(spark, any_block_size, depth):
    steps = random_steps()
    assert_same_rows(
        build_depth_snapshots(spark.createDataFrame(steps, STEP_SCHEMA), depth),
        list(replay_steps(steps, depth)),
    )


def test_books_and_timestamp_groups_can_span_arrow_batches(spark, any_block_size):
    steps = random_steps()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            build_depth_snapshots(spark.createDataFrame(steps, STEP_SCHEMA), 3),
            list(replay_steps(steps, 3)),
        )
