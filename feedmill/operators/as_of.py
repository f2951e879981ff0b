"""As-of (point-in-time) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.blocks import SampledBlocks
from feedmill.plans.scans import last_non_null, prefix_scan


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tiebreaker: str,
    identity: Sequence[str],
) -> DataFrame:
    """Left-join each row to the latest ``right`` row with the same ``keys`` and ``right_time <= left_time``.

    Timestamp ties are resolved by the highest ``tiebreaker``. Null join keys and timestamps never match. Left rows
    are deduplicated on ``identity``. Both sides are unioned and sorted within time blocks, which avoids a pairwise
    join and splits a hot key across tasks.
    """
    right_values = F.struct(
        *[name for name in right.columns if name not in keys]
    ).alias("_fact")
    tagged_right = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_asks"),
        F.col(tiebreaker).alias("_serial"),
        right_values,
    )
    tagged_left = left.withColumns({"_time": F.col(left_time), "_asks": F.lit(True)})
    unioned = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    order = [
        "_time",
        "_asks",
        "_serial",
        *[name for name in identity if name not in keys],
    ]
    filled = prefix_scan(
        unioned,
        keys,
        order,
        SampledBlocks(unioned, keys, order),
        distinct=True,
        _fact=last_non_null("_fact"),
    )
    return filled.filter("_asks").select(*left.columns, "_fact.*")
