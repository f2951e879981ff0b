"""Subscriptions to quote snapshots with their price ladders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions import codes
from feedmill.functions.missing import sentinels_to_null
from feedmill.functions.temporal import datenum_to_timestamp
from feedmill.functions.types import validate_schema
from feedmill.sources.feed_schemas import (
    SNAPSHOT_METRIC_FIELDS,
    SNAPSHOT_TYPES,
    feed_schema,
)
from feedmill.streaming.feeds import Subscription, index_by_route
from feedmill.streaming.job import StreamJob


class SnapshotRouter(StreamJob):
    """Decode the subscribed ``snapshots`` into ``tables``, one per data type and market.

    ``securities`` maps each ``sym_id`` to its symbol, market and kind, which determines the data type. Snapshots with
    no matching security are dropped. Missing-value sentinels become nulls, including inside the price ladders.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        securities: DataFrame,
        folder: str,
        subscriptions: Sequence[Subscription],
    ):
        self._routes = index_by_route(
            subscriptions, sorted(set(SNAPSHOT_TYPES.values()))
        )
        data_type = codes.translate(F.col("kind"), SNAPSHOT_TYPES, F.lit(None)).alias(
            "data_type"
        )
        enriched = snapshots.join(
            securities.select("sym_id", "symbol", "market", data_type), "sym_id"
        )
        timestamped = enriched.withColumn(
            "quoted_at", datenum_to_timestamp(F.col("datenum"))
        )
        super().__init__(
            sentinels_to_null(timestamped, SNAPSHOT_METRIC_FIELDS).select(
                *feed_schema("snapshot").names
            ),
            folder,
        )
        self.tables = {}
        for route, sub in self._routes.items():
            validate_schema(
                self.stream.schema,
                feed_schema(sub.data_type),
                f"a {sub.data_type} table",
            )
            self.tables[route] = self.batch_table(
                "_".join(route), _select(self.empty_batch(), sub).schema
            )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        for route, table in self.tables.items():
            table.append_batch(_select(batch, self._routes[route]), batch_id)


def _select(snapshots: DataFrame, sub: Subscription) -> DataFrame:
    routed = snapshots.filter(
        (F.col("data_type") == sub.data_type) & (F.col("market") == sub.market)
    )
    return sub.transformed(sub.of_symbols(routed).select(*snapshots.columns))
