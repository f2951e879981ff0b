"""Track sequence numbers and detect gaps.

Sequence numbers are dense, so they are first aggregated into a bitmap of 64-bit words, one bit per number.
This deduplicates them and reduces shuffle size by up to 64x before any sorting is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.plans.blocks import NumberedBlocks
from feedmill.plans.scans import previous_value, prefix_scan
from feedmill.plans.storage import materialize

_FULL_MASK = -1


def word_index(number: Column) -> Column:
    return F.shiftright(number.cast("bigint"), 6)


def bit_mask(number: Column) -> Column:
    """Return the single-bit mask for ``number`` within its bitmap word."""
    return _shift_left(1, number)


def bits_below(mask: Column, number: Column) -> Column:
    """Keep only the bits of ``mask`` below the bit position of ``number``."""
    return mask.bitwiseAND(F.bitwise_not(_shift_left(_FULL_MASK, number)))


def presence(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Build a bitmap with one row per key and ``word``, whose ``mask`` has a bit set for each number present."""
    by_word = rows.groupBy(*keys, word_index(F.col(number)).alias("word"))
    return by_word.agg(F.bit_or(bit_mask(F.col(number))).alias("mask"))


def lowest_number() -> Column:
    """Return the lowest sequence number in a :func:`presence` bitmap row."""
    return F.col("word") * 64 + _lowest_unset_bit(F.bitwise_not("mask"))


def highest_number() -> Column:
    """Return the highest sequence number in a :func:`presence` bitmap row."""
    return F.col("word") * 64 + _highest_bit(F.col("mask"))


def filter_not_in_bitmap(
    rows: DataFrame, words: DataFrame, keys: Sequence[str], number: str
) -> DataFrame:
    """Return rows whose sequence number is not set in the :func:`presence` bitmap ``words``."""
    joined = rows.withColumn("word", word_index(F.col(number))).join(
        words, [*keys, "word"], "left"
    )
    is_absent = F.coalesce("mask", F.lit(0)).bitwiseAND(bit_mask(F.col(number))) == 0
    return joined.filter(is_absent).select(*rows.columns)


def find_missing_ranges(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Return one row per contiguous gap between 1 and each key's highest sequence number."""
    words = presence(rows.filter(F.col(number) >= 1), keys, number)
    mask, base = F.col("mask"), F.col("word") * 64
    with_previous = prefix_scan(
        words,
        keys,
        ["word"],
        NumberedBlocks("word"),
        before=previous_value(highest_number()),
    )
    previous_max = F.coalesce("before", F.lit(0))
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    start_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get(run_starts, bit) == 1
    )
    lower_bits = bits_below(mask, F.col("bit"))
    return (
        with_previous.filter((mask != _FULL_MASK) | (previous_max != base - 1))
        .withColumn("bit", F.explode(start_bits))
        .select(
            *keys,
            (
                F.when(lower_bits != 0, base + _highest_bit(lower_bits)).otherwise(
                    previous_max
                )
                + 1
            ).alias("first_missing"),
            (base + F.col("bit") - 1).alias("last_missing"),
        )
        .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1)
        .filter(F.col("missing_count") > 0)
    )


def compute_continuity(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the end of each key's contiguous prefix and count the present and missing numbers after it.

    ``words`` is a :func:`presence` bitmap plus a ``settled`` column, the number up to which the sequence
    is known to be complete; words entirely below it may be omitted. The bitmap is padded with empty
    words wherever a gap could start, so the first missing number is the lowest unset bit across all words.
    """
    settled = F.col("settled")
    word = F.col("word")
    mask = F.col("mask")
    candidates = F.array(
        F.struct(word.alias("word"), mask.alias("mask")),
        F.struct((word + 1).alias("word"), F.lit(0).cast("bigint").alias("mask")),
        F.struct(
            word_index(settled + 1).alias("word"), F.lit(0).cast("bigint").alias("mask")
        ),
    )
    pending_words = (
        words.select(*keys, settled, F.inline(candidates))
        .filter(word >= word_index(settled + 1))
        .groupBy(*keys, "settled", "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    settled_mask = F.when(
        word == word_index(settled + 1), bits_below(F.lit(_FULL_MASK), settled + 1)
    ).otherwise(0)
    present_mask = mask.bitwiseOR(settled_mask)
    new_mask = mask.bitwiseAND(F.bitwise_not(settled_mask))
    base = F.try_multiply(word, F.lit(64))
    totals = pending_words.groupBy(*keys, "settled").agg(
        (
            F.min(
                F.when(
                    present_mask != _FULL_MASK, base + _lowest_unset_bit(present_mask)
                )
            )
            - 1
        ).alias("released_through"),
        F.max(F.when(new_mask != 0, base + _highest_bit(new_mask))).alias("highest"),
        F.sum(F.bit_count(new_mask)).alias("present"),
    )
    highest_seq = F.coalesce("highest", "settled")
    present_count = settled + F.col("present")
    return totals.select(
        *keys,
        "released_through",
        highest_seq.alias("highest_seq"),
        (present_count - F.col("released_through")).alias("held_count"),
        (highest_seq - present_count).alias("missing_count"),
        (highest_seq > present_count).alias("blocked"),
    )


def compute_sequence_status(
    rows: DataFrame, keys: Sequence[str], number: str
) -> DataFrame:
    """Run :func:`compute_continuity` on a full capture whose sequence numbers start at 1."""
    words = presence(rows.filter(F.col(number) >= 1), keys, number)
    return compute_continuity(
        words.withColumn("settled", F.lit(0).cast("bigint")), keys
    )


def get_contiguous_prefix(
    rows: DataFrame, keys: Sequence[str], number: str
) -> DataFrame:
    """Return the rows before each key's first sequence gap."""
    prefix_ends = materialize(
        compute_sequence_status(rows, keys, number).select(*keys, "released_through"),
        "sequence-reach",
    )
    return (
        rows.join(prefix_ends, list(keys))
        .filter(F.col(number).between(1, F.col("released_through")))
        .select(*rows.columns)
    )


def _shift_left(value: int, number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(value).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def _highest_bit(mask: Column) -> Column:
    return F.length(F.bin(mask)) - 1


def _lowest_unset_bit(mask: Column) -> Column:
    return F.instr(F.reverse(F.lpad(F.bin(mask), 64, "0")), "0") - 1
