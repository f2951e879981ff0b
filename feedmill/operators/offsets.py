"""Message log offsets: partition watermarks, consumer group lag, and resuming from committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators import sequences
from feedmill.plans.blocks import NumberedBlocks
from feedmill.plans.scans import last_non_null, running_sum, prefix_scan
from feedmill.plans.storage import materialize
from feedmill.sources.message_log import PARTITION_KEY

GROUP_PARTITION_KEYS = ["group_name", *PARTITION_KEY]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest non-negative ``committed_offset`` per group and partition, even after a rewind."""
    valid_commit_id = F.when(F.col("next_offset") >= 0, F.col("commit_id"))
    return commits.groupBy(*GROUP_PARTITION_KEYS).agg(
        F.max_by("next_offset", valid_commit_id).alias("committed_offset")
    )


def read_assigned(messages: DataFrame, assignment: DataFrame) -> DataFrame:
    """Read each assigned partition's distinct messages from ``committed_offset``, or from the start if it is null."""
    start_offsets = materialize(
        assignment.select(*PARTITION_KEY, "committed_offset"), "assignment"
    )
    start = F.col("committed_offset")
    pending = messages.join(start_offsets, PARTITION_KEY).filter(
        start.isNull() | (F.col("msg_offset") >= start)
    )
    return pending.select(*messages.columns).distinct()


def build_partition_catalog(messages: DataFrame) -> DataFrame:
    """Return the low and high watermarks and distinct message count for each topic partition."""
    return _compute_watermarks(
        sequences.presence(messages, PARTITION_KEY, "msg_offset")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the offset lag and actual pending message count per consumer group and partition.

    Joining groups to messages would duplicate the log for each group. Instead, committed offsets are
    unioned and sorted with the log's offset bitmap, and a running sum counts the messages before each one.
    """
    bitmap = materialize(
        sequences.presence(messages, PARTITION_KEY, "msg_offset"), "offset-words"
    )
    committed = F.col("committed_offset")
    word = F.col("word")
    mask = F.col("mask")
    group_offsets = get_committed_offsets(commits).withColumn(
        "word", sequences.word_index(F.coalesce(committed, F.lit(0)))
    )
    combined = bitmap.unionByName(group_offsets, allowMissingColumns=True).withColumn(
        "is_position", mask.isNull()
    )
    running_counts = prefix_scan(
        combined,
        PARTITION_KEY,
        ["word", "is_position"],
        NumberedBlocks("word"),
        through_word=running_sum(F.bit_count(mask)),
        nearest=last_non_null(F.when(mask.isNotNull(), F.struct(word, mask))),
    ).filter("is_position")
    word_mask = F.when(F.col("nearest.word") == word, F.col("nearest.mask")).otherwise(
        0
    )
    consumed_count = (
        F.coalesce("through_word", F.lit(0))
        - F.bit_count(word_mask)
        + F.bit_count(sequences.bits_below(word_mask, committed))
    )
    low = F.col("low_offset")
    high = F.col("high_offset")
    return running_counts.join(
        _compute_watermarks(bitmap), PARTITION_KEY, "left"
    ).select(
        *GROUP_PARTITION_KEYS,
        low,
        high,
        committed,
        F.when(
            high.isNotNull(), F.greatest(high - F.greatest(committed, low), F.lit(0))
        ).alias("offset_lag"),
        (
            F.coalesce("message_count", F.lit(0)) - F.coalesce(consumed_count, F.lit(0))
        ).alias("pending_count"),
    )


def _compute_watermarks(bitmap: DataFrame) -> DataFrame:
    return bitmap.groupBy(*PARTITION_KEY).agg(
        F.min(sequences.lowest_number()).alias("low_offset"),
        (F.max(sequences.highest_number()) + 1).alias("high_offset"),
        F.sum(F.bit_count("mask")).alias("message_count"),
    )
