"""Pushdown filters derived from a small table that let a large table's scan skip partitions, row groups and pages."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parquet skips data at page granularity, so tables used for key lookups are written with small pages.
LOOKUP_PAGE_ROWS = 128

MAX_RANGES = 256
_MAX_CELLS = 1 << 14


def prune_by_bounds(
    history: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter ``history`` to rows between the batch's min and max of each column."""
    if not columns:
        return history
    bounds = batch.agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in columns]
    ).first()
    for name in columns:
        history = history.filter(F.col(name).between(*bounds[name]))
    return history


def prune_by_ranges(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``history`` to at most ``MAX_RANGES`` ranges covering the batch's values of a non-null integer column.

    The widest gaps between those values are excluded, so a few outliers add a few pages to the scan
    rather than every page in between.
    """
    for shift in range(0, 64, 8):
        buckets = batch.groupBy(F.shiftright(F.col(column).cast("bigint"), shift)).agg(
            F.min(column), F.max(column)
        )
        bounds = sorted(
            (low, high) for _, low, high in buckets.limit(_MAX_CELLS + 1).collect()
        )
        if len(bounds) <= _MAX_CELLS:
            break
    if not bounds:
        return history.limit(0)
    gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
    split_indices = sorted(
        i for i in nlargest(MAX_RANGES - 1, gaps, key=gaps.get) if gaps[i] > 1
    )
    if 2 * sum(gaps[i] for i in split_indices) < bounds[-1][1] - bounds[0][0]:
        # A long predicate that prunes little costs more than it saves, so fall back to a single range.
        split_indices = []
    ranges = [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(bounds)])
    ]
    return history.filter(
        " OR ".join(
            f"(`{column}` >= {low} AND `{column}` <= {high})" for low, high in ranges
        )
    )


def prune_values(history: DataFrame, excluded_df: DataFrame, column: str) -> DataFrame:
    """Exclude from the scan up to ``MAX_RANGES`` values of a non-null integer column, each of which may fill many pages.

    Values beyond that limit are not filtered out, so use this only for rows that a later join drops anyway.
    """
    values = [
        value
        for (value,) in excluded_df.select(column)
        .distinct()
        .limit(MAX_RANGES)
        .collect()
    ]
    return history.filter(
        " AND ".join(f"`{column}` <> {value}" for value in values) or "true"
    )
