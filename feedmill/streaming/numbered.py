"""Deduplicate sequence-numbered streams (ticks, messages, socket reads) whose duplicates can be arbitrarily late.

``dropDuplicates`` would keep a state entry for every row ever seen, with a partition count fixed on the first run.
Sequence numbers and offsets are dense, so these jobs store one bit per row instead, in a bitmap table of 64-bit words.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators import sequences
from feedmill.plans.pruning import prune_by_bounds, prune_by_ranges
from feedmill.plans.storage import cached, materialize
from feedmill.streaming.job import StreamJob


class SequenceTracker:
    """Track the ``seq_col`` values seen per ``line`` key, partitioned by ``trade_date`` if it is part of the key."""

    def __init__(self, job: StreamJob, name: str, line: Sequence[str], seq_col: str):
        self._line = list(line)
        self._number = seq_col
        self._word = [*line, "word"]
        self._day = [col_name for col_name in line if col_name == "trade_date"]
        schema = sequences.presence(job.empty_batch(), line, seq_col).schema
        self.words = job.history(name, schema, sort_by=["word"], partition_by=self._day)

    def admit(
        self,
        df: DataFrame,
        batch_id: int,
        distinct: bool = True,
        in_parts: bool = False,
    ) -> DataFrame:
        """Record a batch's sequence numbers and return the distinct rows whose number is not in an earlier batch.

        Disable ``distinct`` if the batch is known to contain no duplicates. Set ``in_parts`` if the result will be read
        in several subsets; this materializes the history lookup so that it runs only once.
        """
        self.words.append_batch(
            sequences.presence(df, self._line, self._number), batch_id
        )
        df = df.distinct() if distinct else df
        if self.words.is_first(batch_id):
            return df
        prev_bitmap = self._earlier(batch_id)
        prev_bitmap = (
            materialize(prev_bitmap, "earlier-numbers") if in_parts else prev_bitmap
        )
        return sequences.filter_not_in_bitmap(df, prev_bitmap, self._line, self._number)

    def admit_words(self, bitmap: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`admit`, but for bitmap input. Words with no new bits are returned with a zero mask."""
        self.words.append_batch(self._united(bitmap), batch_id)
        batch_bitmap = self.noted_by(batch_id)
        if self.words.is_first(batch_id):
            return batch_bitmap
        prev_bitmap = self._earlier(batch_id).withColumnRenamed("mask", "known")
        new_bits = F.col("mask").bitwiseAND(
            F.bitwise_not(F.coalesce("known", F.lit(0)))
        )
        return batch_bitmap.join(prev_bitmap, self._word, "left").select(
            *self._word, new_bits.alias("mask")
        )

    def noted_by(self, batch_id: int) -> DataFrame:
        """Return the bitmap of all sequence numbers in a batch, including those seen before."""
        return self.words.recent.read_batch(batch_id)

    def _earlier(self, batch_id: int) -> DataFrame:
        """Return the merged bitmap of earlier batches, restricted to the words in this batch."""
        batch_bitmap = self.noted_by(batch_id)
        candidates = prune_by_ranges(
            prune_by_bounds(self.words.read(before=batch_id), batch_bitmap, self._day),
            batch_bitmap,
            "word",
        )
        return self._united(candidates.join(batch_bitmap, self._word, "left_semi"))

    def _united(self, bitmap: DataFrame) -> DataFrame:
        return bitmap.groupBy(*self._word).agg(F.bit_or("mask").alias("mask"))


class DeduplicatingStreamJob(StreamJob):
    """A job that processes each row once. Rows with the same ``line`` key and ``seq_col`` must be exact duplicates."""

    # The raw batch is a plain scan, which is cheaper to repeat than to cache.
    rereads_batch = False

    # Whether :meth:`process_fresh` reads its input more than once.
    rereads_fresh = True

    # Whether :meth:`process_fresh` reads its input as several disjoint subsets.
    splits_fresh = False

    def __init__(
        self, stream: DataFrame, folder: str, line: Sequence[str], seq_col: str = "seq"
    ):
        super().__init__(stream, folder)
        self._seen = SequenceTracker(self, "seen", line, seq_col)

    @abstractmethod
    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        """Process the distinct rows not seen in any earlier batch and write the output."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = self._seen.admit(batch, batch_id, in_parts=self.splits_fresh)
        with cached(deduplicated) if self.rereads_fresh else nullcontext():
            self.process_fresh(deduplicated, batch_id)
