"""Min/max and top-N summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.plans.skew import take_first_distinct


def minmax(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``min_<column>`` and ``max_<column>`` per group, or over the whole table if ``keys`` is empty."""
    if not columns:
        raise ValueError("minmax takes columns, not a whole table")
    pairs = [
        (F.min(name).alias(f"min_{name}"), F.max(name).alias(f"max_{name}"))
        for name in columns
    ]
    return df.groupBy(*keys).agg(*[aggregate for pair in pairs for aggregate in pair])


def rank_top_distinct(
    df: DataFrame, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` distinct rows in a total order, with their 1-based rank in ``place``."""
    top_df = take_first_distinct(df, order, count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), *df.columns
    )
