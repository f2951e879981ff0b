"""Join helpers for corpus tables that avoid shuffling all texts or sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.plans.skew import MAX_HOT_KEYS
from feedmill.session import get_block_rows

MAX_BITMAP_WORDS = 1 << 21


def flag_candidate_rows(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Add a ``suspect`` flag for rows whose key may be in ``lookup_keys``, without shuffling ``df``.

    The keys are broadcast as a bitmap of at most ``MAX_BITMAP_WORDS`` 64-bit words, regardless of their count. There
    are no false negatives, but false positives increase as the bitmap fills, so callers must verify the flagged rows.
    """
    position = F.pmod(F.xxhash64(key), F.lit(MAX_BITMAP_WORDS * 64))
    word_index = F.shiftright(position, 6)
    bit_index = (position % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined.select(
        *df.columns,
        (F.bit_get(F.coalesce("_bits", F.lit(0)), bit_index) == 1).alias("suspect"),
    )


def skew_join_groups(
    df: DataFrame, groups: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Left-join ``df`` to a materialized table that has one row per key and the key's row count in ``size_col``.

    Up to ``MAX_HOT_KEYS`` groups larger than a block use a broadcast join, so their rows are not shuffled.
    """
    large_groups = groups.filter(F.col(size_col) > get_block_rows(df.sparkSession))
    hot_groups = F.broadcast(
        large_groups.orderBy(F.desc(size_col), key).limit(MAX_HOT_KEYS)
    )
    return (
        df.join(hot_groups, key, "left_anti")
        .join(groups, key, "left")
        .unionByName(df.join(hot_groups, key))
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_cols: tuple[str, str],
    condition: Column,
) -> DataFrame:
    """Run a salted many-to-many join in which no task compares more than about one block of pairs per key.

    Both sides must carry each key's left and right row counts in ``size_cols``. A key's cross product is
    split into tiles: each row is hashed to a salt for its own side and replicated across the other side's salts.
    """
    tile_size = get_block_rows(left.sparkSession) ** 0.5
    num_salts = [F.ceil(F.col(size_col) / tile_size) for size_col in size_cols]
    salt_cols = ["_left_stripe", "_right_stripe"]

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        salted = df.withColumn(
            salt_cols[side], F.pmod(F.xxhash64(*df.columns), num_salts[side])
        )
        return salted.withColumn(
            salt_cols[1 - side],
            F.explode(F.sequence(F.lit(0), num_salts[1 - side] - 1)),
        ).drop(*size_cols)

    return (
        add_salts(left, 0)
        .join(add_salts(right, 1), [*keys, *salt_cols])
        .filter(condition)
        .drop(*salt_cols)
    )
