"""Tests that incremental order state aggregation matches a full recompute from the event history."""

import random

from feedmill.functions.codes import ADD, CANCEL, MODIFY
from feedmill.operators.order_folds import (
    aggregate_order_states,
    filter_resumable_states,
    build_seed_events,
)
from feedmill.operators.order_life import FILL, ORDER
from feedmill.plans.storage import materialize
from tests.support import assert_same_rows

EVENT_SCHEMA = (
    "trade_date int, order_id bigint, packed_time int, market_code int, channel bigint, seq bigint, op int, "
    "price bigint, quantity bigint, symbol string, cond_bits int, expired_time bigint, is_early boolean"
)
NUM_ORDERS = 600


def random_events():
    """Yield order events, marking most of those before a random cutoff as early and adding some late duplicates."""
    rng = random.Random(1)
    for order_id in range(NUM_ORDERS):
        cutoff = rng.randint(1, 7)
        for seq in range(8):
            (op,) = rng.choices([ADD, MODIFY, CANCEL, FILL], [5, 3, 1, 6])
            price_and_quantity = rng.randint(0, 9), rng.randint(
                1, 12 if op == FILL else 30
            )
            static_fields = (f"s{seq}", seq, None) if op == ADD else (None, None, None)
            event = (
                20240304,
                order_id,
                93000000,
                1,
                1,
                seq,
                op,
                *price_and_quantity,
                *static_fields,
            )
            yield (*event, seq < cutoff and rng.random() > 0.07)
            if rng.random() < 0.03:
                yield (*event, False)


def test_incremental_aggregation_matches_full_recompute(spark):
    events_df = materialize(spark.createDataFrame(random_events(), EVENT_SCHEMA))
    early_df, late_df = (
        events_df.filter(predicate).drop("is_early")
        for predicate in ("is_early", "not is_early")
    )
    resumable_df = materialize(
        filter_resumable_states(materialize(aggregate_order_states(early_df)), late_df)
    )
    last_ops = [state.op for state in resumable_df.collect()]
    assert (
        set(last_ops) == {None, ADD, MODIFY, CANCEL, FILL}
        and NUM_ORDERS / 2 < len(last_ops) < NUM_ORDERS * 0.9
    )

    incremental_df = late_df.join(resumable_df, ORDER, "left_semi").unionByName(
        build_seed_events(resumable_df), allowMissingColumns=True
    )
    expected_df = aggregate_order_states(events_df.drop("is_early")).join(
        resumable_df, ORDER, "left_semi"
    )
    assert_same_rows(aggregate_order_states(incremental_df, resumable_df), expected_df)
