"""Streaming jobs for exchange feeds: subscription routing, merging, in-order release and daily indexing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import codes
from feedmill.functions.temporal import timestamp_ntz_literal, parse_packed_timestamp
from feedmill.operators import sequences
from feedmill.operators.ticks import (
    CHANNEL_KEYS,
    CHANNEL_DAY_KEYS,
    LINE_KEYS,
    TICK_KEYS,
    merge_feeds,
    with_daily_index,
)
from feedmill.plans.pruning import prune_by_bounds
from feedmill.plans.storage import cached, materialize
from feedmill.sinks.partitioned import Transform
from feedmill.streaming.numbered import DeduplicatingStreamJob, SequenceTracker

_MERGED_SEQUENCE_KEY = [*LINE_KEYS, "msg_type"]
_ROUTED_SEQUENCE_KEY = ["data_type", "market", "channel", "trade_date"]
_ROUTED_TICK_KEY = [*_ROUTED_SEQUENCE_KEY, "seq"]


@dataclass(frozen=True)
class Subscription:
    """A subscription to one data type and market. ``symbols`` is a list, a one-column DataFrame, or None for all."""

    data_type: str
    market: str
    symbols: Sequence[str] | DataFrame | None = None
    transform: Transform | None = None

    def of_symbols(self, df: DataFrame, exempt: Column | bool = False) -> DataFrame:
        """Return the rows that match a subscribed symbol or satisfy ``exempt``."""
        if self.symbols is None:
            return df
        symbols = (
            self.symbols.toDF("symbol")
            if isinstance(self.symbols, DataFrame)
            else list(self.symbols)
        )
        return df.filter(F.col("symbol").isin(symbols) | exempt)

    def transformed(self, df: DataFrame) -> DataFrame:
        return self.transform(df) if self.transform else df


def index_by_route(
    subscriptions: Sequence[Subscription], data_types: Sequence[str]
) -> dict[tuple[str, str], Subscription]:
    """Index subscriptions by (data type, market), validating that both are known."""
    for sub in subscriptions:
        codes.market_code(sub.market)
        if sub.data_type not in data_types:
            raise ValueError(
                f"unknown data type {sub.data_type!r}; use one of {', '.join(data_types)}"
            )
    routes = {(sub.data_type, sub.market): sub for sub in subscriptions}
    if not subscriptions or len(routes) < len(subscriptions):
        raise ValueError(
            "subscribe to at least one data type and market, and to each only once"
        )
    return routes


class FeedRouter(DeduplicatingStreamJob):
    """Decode subscribed ticks from ``feeds`` (streams keyed by data type) into ``tables``, one per type and market."""

    # Routes are disjoint, so the feeds are read once and cached, and each route deduplicates its own subset.
    rereads_batch = True
    rereads_fresh = False
    splits_fresh = True

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        folder: str,
        subscriptions: Sequence[Subscription],
    ):
        self._routes = index_by_route(subscriptions, list(feeds))
        data_types = dict.fromkeys(sub.data_type for sub in subscriptions)
        subscribed = reduce(
            DataFrame.unionByName,
            [self._select(feeds[name], name) for name in data_types],
        )
        super().__init__(subscribed, folder, _ROUTED_SEQUENCE_KEY)
        self.tables = {
            route: self.batch_table(
                "_".join(route), self._decode(self.empty_batch(), route).schema
            )
            for route in self._routes
        }

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        for route, table in self.tables.items():
            table.append_batch(self._decode(batch, route), batch_id)

    def _select(self, feed: DataFrame, data_type: str) -> DataFrame:
        """Select the ticks for all of a feed's subscriptions in a single scan."""
        code_col = F.col("market_code")
        subs_by_code = {
            codes.market_code(sub.market): sub
            for sub in self._routes.values()
            if sub.data_type == data_type
        }
        ticks = feed.filter(code_col.isin(list(subs_by_code)))
        for market_code, sub in subs_by_code.items():
            ticks = sub.of_symbols(ticks, exempt=code_col != market_code)
        routed = ticks.withColumns(
            {"data_type": F.lit(data_type), "market": codes.market_name(code_col)}
        )
        return routed.select(
            *_ROUTED_TICK_KEY,
            "symbol",
            "packed_time",
            "price",
            "quantity",
            "received_at",
        )

    def _decode(self, batch: DataFrame, route: tuple[str, str]) -> DataFrame:
        sub = self._routes[route]
        ticks = batch.filter(
            (F.col("data_type") == sub.data_type) & (F.col("market") == sub.market)
        ).select(
            *_ROUTED_TICK_KEY,
            "symbol",
            codes.security_code(F.col("symbol")).alias("security_code"),
            parse_packed_timestamp(F.col("trade_date"), F.col("packed_time")).alias(
                "event_time"
            ),
            "price",
            "quantity",
            "received_at",
        )
        return sub.transformed(ticks)


class FeedMerger(DeduplicatingStreamJob):
    """Write orders and trades to ``ticks``, partitioned by channel with each file in sequence."""

    rereads_fresh = False

    def __init__(self, orders: DataFrame, trades: DataFrame, folder: str):
        super().__init__(merge_feeds(orders, trades), folder, _MERGED_SEQUENCE_KEY)
        sort_cols = ["trade_date", "seq", "msg_type"]
        self.ticks = self.batch_table(
            "ticks", self.stream.schema, partition_by=CHANNEL_KEYS, sort_by=sort_cols
        )

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        self.ticks.append_batch(batch, batch_id)


class SequenceGuard(DeduplicatingStreamJob):
    """Append a tick to ``released`` once all lower sequence numbers on its feed line have arrived.

    ``status`` tracks each line (market, channel and trade date). Ticks after a gap are written once to a buffer table.
    Each batch incrementally updates only the lines it contains, and reads the data buffered after a gap only when it
    supplies the first missing sequence number.
    """

    def __init__(self, orders: DataFrame, trades: DataFrame, folder: str):
        ticks = merge_feeds(orders, trades).filter(F.col("seq") >= 1)
        super().__init__(ticks, folder, _MERGED_SEQUENCE_KEY)
        key_ddl = "market_code int, channel bigint, trade_date int"
        metrics_ddl = "released_through bigint, highest_seq bigint, held_count bigint, missing_count bigint"
        self.status = self.keyed_table(
            "status", f"{key_ddl}, {metrics_ddl}, blocked boolean", LINE_KEYS
        )
        self.released = self.batch_table(
            "released", ticks.schema, sort_by=[*TICK_KEYS, "msg_type"]
        )
        self._parked = self.history(
            "parked", ticks.schema, sort_by=["seq"], partition_by=["trade_date"]
        )
        self._numbers = SequenceTracker(self, "numbers", LINE_KEYS, "seq")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._seen.words.is_first(batch_id):
            # The first batch needs no history lookup, so record sequence numbers from the ticks that are cached anyway.
            with cached(batch.distinct()) as ticks:
                self.process_fresh(
                    self._seen.admit(ticks, batch_id, distinct=False), batch_id
                )
        else:
            super().process(batch, batch_id)

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        seq = F.col("seq")
        released_seq = F.col("released_through")
        prev_released_seq = F.col("settled")
        bitmap = self._numbers.admit_words(self._seen.noted_by(batch_id), batch_id)
        prev_status = self.status.lookup(
            self._numbers.noted_by(batch_id), before=batch_id
        ).select(
            *LINE_KEYS,
            released_seq.alias("settled"),
            (released_seq + F.col("held_count")).alias("present"),
            F.col("highest_seq").alias("highest"),
        )
        bitmap = bitmap.join(prev_status, LINE_KEYS, "left").fillna(
            0, ["settled", "present", "highest"]
        )
        bitmap = materialize(bitmap, "new-numbers")
        may_fill_gap = (F.col("highest") > F.col("present")) & (F.col("mask") != 0)
        unblocked = bitmap.filter(
            may_fill_gap & (sequences.lowest_number() == prev_released_seq + 1)
        ).select(*LINE_KEYS, "settled")
        min_released_seq = unblocked.agg(F.min("settled")).first()[0]
        self._advance(bitmap, unblocked, min_released_seq, batch_id)

        release_bounds = self.status.changed_by(batch_id).select(
            *LINE_KEYS, released_seq
        )
        incoming = batch.join(release_bounds, LINE_KEYS)
        released = incoming.filter(seq <= released_seq).select(*batch.columns)
        if min_released_seq is not None:
            unblocked = unblocked.join(release_bounds, LINE_KEYS)
            bounds = unblocked.select(
                "trade_date",
                F.explode(F.array(prev_released_seq + 1, released_seq)).alias("seq"),
            )
            buffered = prune_by_bounds(
                self._parked.read(before=batch_id), bounds, bounds.columns
            ).join(unblocked, LINE_KEYS)
            released = released.unionByName(
                buffered.filter(
                    (seq > prev_released_seq) & (seq <= released_seq)
                ).select(*batch.columns)
            )
        self.released.append_batch(released, batch_id)
        self._parked.append_batch(
            incoming.filter(seq > released_seq).select(*batch.columns), batch_id
        )

    def _advance(
        self,
        bitmap: DataFrame,
        unblocked: DataFrame,
        min_released_seq: int | None,
        batch_id: int,
    ) -> None:
        """Update ``status`` from the bitmap of new sequence numbers. Only unblocked lines need earlier bitmaps."""
        candidate_words = bitmap.select(*LINE_KEYS, "settled", "word", "mask")
        if min_released_seq is not None:
            prev_words = prune_by_bounds(
                self._numbers.words.read(before=batch_id), unblocked, ["trade_date"]
            )
            prev_words = prev_words.filter(
                F.col("word") >= sequences.word_index(F.lit(min_released_seq))
            )
            candidate_words = candidate_words.unionByName(
                prev_words.join(unblocked, LINE_KEYS)
            )
        totals = bitmap.groupBy(*LINE_KEYS).agg(
            (F.max("present") + F.sum(F.bit_count("mask"))).alias("present"),
            F.max(F.greatest("highest", sequences.highest_number())).alias(
                "highest_seq"
            ),
        )
        line_status = (
            sequences.compute_continuity(candidate_words, LINE_KEYS)
            .select(*LINE_KEYS, "released_through")
            .join(totals, LINE_KEYS)
        )
        held_count = F.col("present") - F.col("released_through")
        missing_count = F.col("highest_seq") - F.col("present")
        metrics = {
            "held_count": held_count,
            "missing_count": missing_count,
            "blocked": missing_count > 0,
        }
        self.status.upsert(line_status.withColumns(metrics).drop("present"), batch_id)


class DailyIndexer(DeduplicatingStreamJob):
    """Append ticks to ``numbered`` with a running index per channel and day, counted from ``start``.

    The stream must be ordered by receive time. Each batch is indexed in parallel and offset by a
    counter per channel and day, so a written index is never changed or reused.
    """

    def __init__(self, ticks: DataFrame, folder: str, start: str):
        super().__init__(ticks, folder, LINE_KEYS)
        self._start = start
        self.numbered = self.batch_table(
            "numbered", ticks.withColumn("daily_index", F.lit(0).cast("bigint")).schema
        )
        counter_schema = (
            "market_code int, channel bigint, arrival_day date, counted bigint"
        )
        self._counters = self.keyed_table("counters", counter_schema, CHANNEL_DAY_KEYS)

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        arrival_day = F.col("received_at").cast("date").alias("arrival_day")
        prev_count = F.coalesce("counted", F.lit(0))
        counters = self._counters.lookup(
            batch.select(*CHANNEL_KEYS, arrival_day), before=batch_id
        )
        indexed = with_daily_index(batch, self._start, distinct=False).join(
            counters, CHANNEL_DAY_KEYS, "left"
        )
        daily_index = (F.col("daily_index") + prev_count).alias("daily_index")
        self.numbered.append_batch(
            indexed.select(*batch.columns, daily_index), batch_id
        )

        ticks_since_start = batch.filter(
            F.col("received_at") >= timestamp_ntz_literal(self._start)
        )
        totals = (
            ticks_since_start.groupBy(*CHANNEL_KEYS, arrival_day)
            .count()
            .join(counters, CHANNEL_DAY_KEYS, "left")
        )
        self._counters.upsert(
            totals.select(
                *CHANNEL_DAY_KEYS, (F.col("count") + prev_count).alias("counted")
            ),
            batch_id,
        )
