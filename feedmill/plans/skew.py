"""Keyed operations that tolerate data skew, where a few keys account for much of the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.plans.storage import materialize
from feedmill.session import get_block_rows

MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 16
_OVERFETCH_FACTOR = 4


class HotKeys:
    """Keys whose row count exceeds the block size, estimated from a small sample.

    The estimate only selects which plan a key uses; both give exact results. At most the ``MAX_HOT_KEYS``
    most frequent keys are kept, to bound the broadcast size; any other key has a negligible share of the rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        spark = df.sparkSession
        block_rows = get_block_rows(spark)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / block_rows)
        hot_keys_df = (
            df.select(*keys)
            .sample(fraction, seed=1)
            .groupBy(*keys)
            .agg(F.count("*").alias("_sampled"))
            .filter(F.col("_sampled") > block_rows * fraction)
            .orderBy(F.desc("_sampled"))
            .limit(MAX_HOT_KEYS)
            .select(*keys)
        )
        arrow_table = hot_keys_df.toArrow()
        self.keys = list(keys)
        self._table = (
            spark.createDataFrame(arrow_table, hot_keys_df.schema)
            if arrow_table.num_rows
            else None
        )

    def __bool__(self) -> bool:
        return self._table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, without a shuffle."""
        if self._table is None:
            return df, df.limit(0)
        hot_keys_df = F.broadcast(
            self._table.toDF(*[f"_hot_{key}" for key in self.keys])
        )
        join_condition = reduce(
            and_, [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self.keys]
        )
        return df.join(hot_keys_df, join_condition, "left_anti"), df.join(
            hot_keys_df, join_condition, "left_semi"
        )


def lookup(df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Left-join a lookup table with one row per key, using a broadcast join for hot keys.

    Adaptive query execution splits skewed joins only when both sides come directly from a shuffle, which
    is not the case when ``lookup_df`` is an aggregate.
    """
    if not hot_keys:
        return df.join(lookup_df, hot_keys.keys, "left")
    regular_df, hot_df = hot_keys.split(df)
    _, hot_lookup_df = hot_keys.split(lookup_df)
    return regular_df.join(lookup_df, hot_keys.keys, "left").unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), hot_keys.keys, "left")
    )


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys for faster sorting, since Spark's sort mostly compares the first key."""
    return list(reversed(keys))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    return _select_row_per_key(df, keys, order, F.max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row per key."""
    return _select_row_per_key(df, keys, order, F.min_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    selected_df = df.groupBy(*order_keys_for_sort(keys)).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def take_first_distinct(
    df: DataFrame, order: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` distinct rows by ``order``, which must be a total order.

    Deduplicating first would shuffle the whole table, so a per-task top-N heap overfetches candidates without
    a shuffle. The whole table is deduplicated only if too few of the candidates are distinct.
    """
    if num_rows < 0:
        raise ValueError("the number of rows must not be negative")
    top_df = materialize(
        df.orderBy(*order).limit(num_rows * _OVERFETCH_FACTOR).distinct(), "leading"
    )
    candidates_df = top_df if top_df.count() >= num_rows else df.distinct()
    return candidates_df.orderBy(*order).limit(num_rows)
