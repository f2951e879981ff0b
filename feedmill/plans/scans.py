"""Running aggregates (prefix scans) over ordered groups of any size.

A plain window processes an entire group in one task, so this module splits large groups into blocks.
Each block is reduced to a partial aggregate, a window over the partial aggregates computes the
running value of all preceding blocks, and that value is prepended to the block as a seed row.
The data rows are shuffled once, by group and block, with no joins or broadcasts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedmill.plans.blocks import BLOCK, BlockStrategy, SampledBlocks
from feedmill.plans.skew import order_keys_for_sort

_IS_ROW = "_is_row"
_IS_COPY = "_is_copy"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by an input expression, a per-block aggregate and a window function.

    ``ignores_copies`` is true if duplicate rows do not affect the per-block aggregate.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    accumulate: Callable[[Column, WindowSpec, int], Column]
    ignores_copies: bool = False


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _make_cumulative(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec, int], Column]:
    return lambda value, window, end: agg_func(value).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def running_sum(value: Column | str) -> RunningAggregate:
    """Compute the sum up to and including the current row."""
    return RunningAggregate(
        _to_column(value), lambda values, _: F.sum(values), _make_cumulative(F.sum)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count rows up to and including the current row, optionally only those matching ``condition``."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Compute the maximum up to and including the current row."""
    return RunningAggregate(
        _to_column(value),
        lambda values, _: F.max(values),
        _make_cumulative(F.max),
        ignores_copies=True,
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Compute the minimum up to and including the current row."""
    return RunningAggregate(
        _to_column(value),
        lambda values, _: F.min(values),
        _make_cumulative(F.min),
        ignores_copies=True,
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Forward-fill with the last non-null value up to and including the current row."""
    return RunningAggregate(
        _to_column(value),
        lambda values, order: F.max_by(values, F.when(values.isNotNull(), order)),
        _make_cumulative(lambda values: F.last(values, ignorenulls=True)),
        ignores_copies=True,
    )


def previous_value(value: Column | str) -> RunningAggregate:
    """Get the previous row's value, or null for the first row of a group."""
    return RunningAggregate(
        _to_column(value),
        F.max_by,
        lambda values, window, _: F.lag(values).over(window),
    )


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockStrategy,
    /,
    distinct: bool = False,
    **outputs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of ``keys``, in ascending ``order``.

    ``order`` should be unique within a group, and non-null if it is a single column. With ``distinct``, rows are
    deduplicated on keys and order. This needs no extra shuffle, except to aggregate split groups, which
    :func:`with_running_distinct_count` avoids. If ``blocks`` splits no group, this is a plain window.
    """
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)

    def aggregate_blocks(split_df: DataFrame) -> DataFrame:
        if distinct and not all(agg.ignores_copies for agg in outputs.values()):
            split_df = split_df.select(*keys, BLOCK, *order, *outputs).distinct()
        partial_aggs = [
            agg.summarize(F.col(name), sort_key).alias(name)
            for name, agg in outputs.items()
        ]
        return split_df.groupBy(*keys, BLOCK).agg(*partial_aggs)

    return _prefix_scan(df, keys, order, blocks, distinct, outputs, aggregate_blocks)


def with_running_distinct_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    id_cols: Sequence[str],
    name: str,
    condition: Column,
) -> DataFrame:
    """Deduplicate rows and add a per-group running count of those matching ``condition``, shuffling the rows once.

    ``id_cols`` must uniquely identify a row within its group and end with a dense integer column, so that each
    block's distinct rows can be counted with 64-bit bitmaps.
    """
    *id_prefix, dense_id = map(F.col, id_cols)
    bit_index = F.coalesce(dense_id, F.lit(0)).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    def aggregate_blocks(split_df: DataFrame) -> DataFrame:
        bitmap_buckets = split_df.groupBy(
            *keys, BLOCK, *id_prefix, F.shiftright(dense_id, 6)
        )
        counts_df = bitmap_buckets.agg(
            F.bit_count(F.bit_or(F.when(condition, bit_mask))).alias(name)
        )
        return counts_df.groupBy(*keys, BLOCK).agg(F.sum(name).alias(name))

    return _prefix_scan(
        df,
        keys,
        order,
        SampledBlocks(df, keys, order),
        True,
        {name: running_count(condition)},
        aggregate_blocks,
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockStrategy,
    distinct: bool,
    outputs: dict[str, RunningAggregate],
    aggregate_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if distinct and blocks.has_crowded_place:
        return prefix_scan(df.distinct(), keys, order, blocks, **outputs)
    values_df = df.withColumns({name: agg.value for name, agg in outputs.items()})
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)

    def build_running_columns(window: WindowSpec, end: int) -> dict[str, Column]:
        return {
            name: agg.accumulate(F.col(name), window, end)
            for name, agg in outputs.items()
        }

    def apply_window(scan_df: DataFrame, window: WindowSpec) -> DataFrame:
        if distinct:
            scan_df = scan_df.withColumn(
                _IS_COPY,
                sort_key.eqNullSafe(F.lag(sort_key).over(window)) & F.col(_IS_ROW),
            )
            scan_df = scan_df.filter(~F.col(_IS_COPY))
        return (
            scan_df.withColumns(build_running_columns(window, Window.currentRow))
            .filter(_IS_ROW)
            .drop(BLOCK, _IS_ROW, _IS_COPY)
        )

    values_df = values_df.withColumn(_IS_ROW, F.lit(True))
    if not blocks.splits_groups:
        return apply_window(
            values_df, Window.partitionBy(*order_keys_for_sort(keys)).orderBy(*order)
        )

    blocked_df = blocks.assign(values_df)
    seeds_df = (
        aggregate_blocks(blocked_df.filter(blocks.is_split()))
        .withColumns(
            build_running_columns(Window.partitionBy(*keys).orderBy(BLOCK), -1)
        )
        .withColumn(_IS_ROW, F.lit(False))
    )
    block_window = Window.partitionBy(BLOCK, *keys).orderBy(_IS_ROW, *order)
    return apply_window(
        blocked_df.unionByName(seeds_df, allowMissingColumns=True), block_window
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    distinct: bool = False,
) -> DataFrame:
    """Add consecutive, zero-based 64-bit row numbers per group. See :func:`prefix_scan` for ``distinct``."""
    if distinct and isinstance(df.schema[order[-1]].dataType, IntegralType):
        numbered_df = with_running_distinct_count(
            df, keys, order, order, name, F.lit(True)
        )
    else:
        numbered_df = prefix_scan(
            df,
            keys,
            order,
            SampledBlocks(df, keys, order),
            distinct,
            **{name: running_count()},
        )
    return numbered_df.withColumn(name, F.col(name) - 1)
