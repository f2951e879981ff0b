"""Reassemble text records from a live stream of socket reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators import socket_frames
from feedmill.operators.socket_frames import CHUNK_KEYS
from feedmill.plans.pruning import prune_by_ranges
from feedmill.plans.storage import cached, materialize
from feedmill.streaming.numbered import DeduplicatingStreamJob

_BUFFER_COLUMNS = [*CHUNK_KEYS, "opens", "chunk"]
_RECORD_SCHEMA = "link_id bigint, head_chunk_no bigint, record_no bigint, record_text string, end_chunk_no bigint"


class SocketRecordAssembler(DeduplicatingStreamJob):
    """Append each line to ``records`` once all chunks from its frame head to the end of the line have arrived.

    Each batch buffers two things, writing each once: chunks not yet contiguous with a frame head, and the trailing
    partial line of each frame it extended. These are reread only when an adjacent chunk arrives. Both are stored as
    ordinary chunks, so a batch uses the same plan as a full capture, and a high-volume link is split across tasks.
    """

    # New chunks are materialized instead of cached, which keeps plans that reference them repeatedly small.
    rereads_fresh = False

    def __init__(self, chunks: DataFrame, folder: str):
        super().__init__(
            socket_frames.mark_frame_heads(chunks).select(*_BUFFER_COLUMNS),
            folder,
            ["link_id"],
            "chunk_no",
        )
        self.records = self.batch_table("records", _RECORD_SCHEMA)
        self.parked = self.history("parked", self.stream.schema, sort_by=["chunk_no"])

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        chunks = new_chunks = materialize(batch, "socket-chunks")
        if not self.parked.is_first(batch_id):
            chunks = new_chunks.unionByName(
                _read_buffered_chunks(self.parked.read(before=batch_id), new_chunks)
            )
        with cached(
            socket_frames.assign_frames_with_line_counts(chunks)
        ) as framed, cached(socket_frames.split_frame_lines(framed)) as lines:
            unassigned = (
                framed.filter(F.col("frame").isNull())
                .join(new_chunks, CHUNK_KEYS, "left_semi")
                .select(*_BUFFER_COLUMNS)
            )
            self.records.append_batch(
                socket_frames.get_complete_records(lines), batch_id
            )
            self.parked.append_batch(
                unassigned.unionByName(socket_frames.get_partial_line_chunks(lines)),
                batch_id,
            )


def _read_buffered_chunks(buffered: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Return the partial lines that ``new_chunks`` continue, and the chunks buffered after any gap they fill."""
    chunk_no = F.col("chunk_no")
    is_partial_line = F.col("opens").isNotNull()
    neighbors = F.stack(
        F.lit(2), chunk_no - 1, F.lit(True), chunk_no + 1, F.lit(False)
    ).alias("chunk_no", "is_line")
    neighbor_keys = new_chunks.select("link_id", neighbors)
    candidates = prune_by_ranges(buffered, neighbor_keys, "chunk_no").withColumn(
        "is_line", is_partial_line
    )
    adjacent = materialize(
        candidates.join(neighbor_keys, neighbor_keys.columns, "left_semi").select(
            *_BUFFER_COLUMNS
        ),
        "touched-chunks",
    )
    partial_lines = adjacent.filter(is_partial_line)
    resume_points = (
        adjacent.filter(~is_partial_line)
        .groupBy("link_id")
        .agg(F.min(chunk_no).alias("first"))
    )
    min_chunk_no = resume_points.agg(F.min("first")).first()[0]
    if min_chunk_no is None:
        return partial_lines
    after_gap = (
        buffered.filter(~is_partial_line & (chunk_no >= min_chunk_no))
        .join(resume_points, "link_id")
        .filter(chunk_no >= F.col("first"))
    )
    return materialize(
        partial_lines.unionByName(
            after_gap.drop("first").join(partial_lines, CHUNK_KEYS, "left_anti")
        ),
        "recalled-chunks",
    )
