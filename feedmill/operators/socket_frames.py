"""Reassembly of byte streams from captured socket reads.

A *frame* is the data delivered by one connection: a head chunk and the consecutively numbered chunks
that follow it on the same link, up to the next head or a sequence gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.encodings import split_binary_lines, decode_utf8
from feedmill.plans.blocks import BLOCK, NumberedBlocks
from feedmill.plans.scans import (
    RunningAggregate,
    last_non_null,
    running_count,
    running_sum,
    prefix_scan,
)

CHUNK_KEYS = ["link_id", "chunk_no"]
FRAME_KEYS = ["link_id", "head_chunk_no"]

_CHUNK_WEIGHT = 16


def reassemble_frames(chunks: DataFrame) -> DataFrame:
    """Return one row per frame with all of its bytes.

    Chunks are concatenated per block first, so a single task only merges the few blocks of a long frame.
    For connections too large to fit in one value, use :func:`extract_text_records`.
    """

    def merge_parts(parts: DataFrame, *extra_keys: Column) -> DataFrame:
        return parts.groupBy(*FRAME_KEYS, *extra_keys).agg(
            F.sum("chunk_count").alias("chunk_count"),
            F.sum(F.length("frame_bytes")).alias("size_bytes"),
            _concat_in_chunk_order("frame_bytes").alias("frame_bytes"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.min("chunk_no").alias("chunk_no"),
        )

    framed_chunks = assign_frames(
        mark_frame_heads(chunks).select(*CHUNK_KEYS, "opens", "chunk", "received_at")
    )
    parts = framed_chunks.filter(F.col("frame").isNotNull()).select(
        *CHUNK_KEYS,
        "frame.head_chunk_no",
        F.lit(1).alias("chunk_count"),
        F.col("chunk").alias("frame_bytes"),
        *[
            F.col("received_at").alias(f"{prefix}_received_at")
            for prefix in ("first", "last")
        ],
    )
    blocks = NumberedBlocks("chunk_no", _CHUNK_WEIGHT).assign(parts)
    return merge_parts(merge_parts(blocks, F.col(BLOCK))).drop("chunk_no")


def extract_text_records(chunks: DataFrame) -> DataFrame:
    """Return the non-empty lines of all frames. Fragments are concatenated per line, never into a whole frame."""
    return get_complete_records(
        split_frame_lines(assign_frames_with_line_counts(mark_frame_heads(chunks)))
    )


def mark_frame_heads(chunks: DataFrame) -> DataFrame:
    """Add an ``opens`` struct to each head chunk, holding its chunk number and the frame's initial record count."""
    initial_state = F.struct(
        F.col("chunk_no").alias("head_chunk_no"),
        F.lit(0).cast("bigint").alias("records"),
    )
    return chunks.withColumn("opens", F.when(F.col("is_head"), initial_state))


def assign_frames(chunks: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    """Deduplicate chunks and add ``frame``: the ``opens`` value of the frame's head, or null outside any frame.

    Each chunk also emits a placeholder for the next chunk number. A placeholder with no matching chunk
    marks a gap, so frames can be assigned by forward-filling the most recent head or gap.
    """
    candidates = chunks.select(
        "link_id",
        F.posexplode(F.array("chunk_no", F.col("chunk_no") + 1)).alias(
            "ahead", "chunk_no"
        ),
        F.struct(*[name for name in chunks.columns if name not in CHUNK_KEYS]).alias(
            "content"
        ),
    )
    content = F.any_value(
        F.when(F.col("ahead") == 0, F.col("content")), ignoreNulls=True
    )
    slots = candidates.groupBy(*CHUNK_KEYS).agg(content.alias("content"))
    slots = slots.select(
        *CHUNK_KEYS, "content.*", F.col("content").isNull().alias("is_break")
    )
    boundary = F.when(F.col("is_break") | F.col("opens").isNotNull(), F.struct("opens"))
    blocks = NumberedBlocks("chunk_no", _CHUNK_WEIGHT)
    framed_slots = prefix_scan(
        slots,
        ["link_id"],
        ["chunk_no"],
        blocks,
        frame=last_non_null(boundary),
        **aggregates,
    )
    return (
        framed_slots.filter(~F.col("is_break"))
        .withColumn("frame", F.col("frame.opens"))
        .drop("is_break")
    )


def assign_frames_with_line_counts(chunks: DataFrame) -> DataFrame:
    """Apply :func:`assign_frames` and add ``line_ends``, the link's running LF count up to and including each chunk."""
    newline_count = F.regexp_count(F.decode("chunk", "ISO-8859-1"), F.lit("\n"))
    return assign_frames(
        chunks.select(*CHUNK_KEYS, "opens", "chunk"),
        line_ends=running_sum(newline_count),
    )


def split_frame_lines(framed_chunks: DataFrame) -> DataFrame:
    """Split each frame into lines with a running count of ``records``. A frame's last line is unterminated."""
    fragments = (
        framed_chunks.filter(F.col("frame").isNotNull())
        .withColumn("pieces", split_binary_lines(F.col("chunk")))
        .select(
            *CHUNK_KEYS, "frame", "line_ends", F.size("pieces").alias("count"), "pieces"
        )
        .select("*", F.posexplode_outer("pieces").alias("place", "piece"))
        .withColumn("pieces_after", F.col("count") - 1 - F.col("place"))
    )
    lines = fragments.groupBy(
        "link_id",
        "frame",
        (F.col("line_ends") - F.col("pieces_after")).alias("line_no"),
    ).agg(
        _concat_in_chunk_order("piece").alias("line"),
        F.max("chunk_no").alias("end_chunk_no"),
        (F.max("pieces_after") > 0).alias("is_finished"),
    )
    is_record = F.col("is_finished") & ~F.col("line").isin(b"", b"\r")
    lines = lines.withColumns(
        {"head_chunk_no": F.col("frame.head_chunk_no"), "is_record": is_record}
    )
    numbered_lines = prefix_scan(
        lines,
        FRAME_KEYS,
        ["line_no"],
        NumberedBlocks("line_no"),
        records=running_count(is_record),
    )
    return numbered_lines.withColumn(
        "records", F.col("records") + F.col("frame.records")
    ).drop("frame", "line_no")


def get_complete_records(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    content = F.when(
        line.substr(-1, 1) == F.lit(b"\r"), line.substr(F.lit(1), F.length(line) - 1)
    ).otherwise(line)
    return lines.filter("is_record").select(
        *FRAME_KEYS,
        (F.col("records") - 1).alias("record_no"),
        decode_utf8(content).alias("record_text"),
        "end_chunk_no",
    )


def get_partial_line_chunks(lines: DataFrame) -> DataFrame:
    """Return each frame's unterminated bytes as a head chunk, so the frame can resume when later chunks arrive.

    A frame immediately followed by the next head cannot resume and is excluded.
    """
    partial_chunks = lines.filter(~F.col("is_finished")).select(
        "link_id",
        F.col("end_chunk_no").alias("chunk_no"),
        F.struct("head_chunk_no", "records").alias("opens"),
        F.col("line").alias("chunk"),
    )
    head_predecessors = partial_chunks.select(
        "link_id", (F.col("opens.head_chunk_no") - 1).alias("chunk_no")
    )
    return partial_chunks.join(head_predecessors, CHUNK_KEYS, "left_anti")


def _concat_in_chunk_order(column: str) -> Column:
    return F.expr(f"listagg({column}) WITHIN GROUP (ORDER BY chunk_no)")
