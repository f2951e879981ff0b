"""Idempotent output and state tables for micro-batches.

After a failure, Spark replays the last micro-batch with the same id. Each batch therefore has its own
directory, which is written only once and becomes visible when its commit marker exists. Stateful jobs read
these tables as they were *before* the current batch, so a retry sees the same state as the first attempt.
Batch ids are consecutive, so a batch can compute the few directories it needs without listing them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feedmill.functions.types import column
from feedmill.plans.pruning import LOOKUP_PAGE_ROWS, prune_by_ranges
from feedmill.plans.skew import get_latest_per_key
from feedmill.plans.storage import SharedPath
from feedmill.sinks.partitioned import Table, Transform

# Batch id used to load historical rows into a job before its first micro-batch.
WARM_UP_BATCH_ID = -1

_BATCH_ID_COLUMN = "batch_id"
_COMMIT_MARKER = "_COMMITTED"
_KEY_HASH = "key_hash"
_VERSION = "written_by"
_REMOVED = "is_removed"


class BatchTable(Table):
    """An append-only table with one ``batch_id=N`` partition per micro-batch."""

    def batches(self) -> list[int]:
        names = SharedPath(self.spark, self.path).children()
        batch_ids = sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_BATCH_ID_COLUMN}=")
        )
        return batch_ids[:-1] + list(filter(self.has_batch, batch_ids[-1:]))

    def has_batch(self, batch_id: int) -> bool:
        return self._marker(batch_id).exists()

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch is already committed.

        Directory renames are not atomic on object stores. A ready marker therefore records the completed staging
        directory first, so that a retry can finish the move. It is published as the commit marker in the last step.
        """
        self.declare(df.schema)
        if self.has_batch(batch_id):
            return
        ready_marker = SharedPath(self.spark, f"{self.path}/_ready-{batch_id}")
        if not ready_marker.exists():
            ready_marker.write_text(self._write_draft(df))
        staging_dir = SharedPath(self.spark, f"{self.path}/{ready_marker.read_text()}")
        staging_dir.move_to(SharedPath(self.spark, self._folder(batch_id)))
        ready_marker.publish_as(self._marker(batch_id))

    def read(self) -> DataFrame:
        schema = self.schema()
        df = self.spark.read.schema(
            StructType([*schema]).add(_BATCH_ID_COLUMN, LongType())
        ).parquet(self.path)
        return df.filter(
            F.col(_BATCH_ID_COLUMN) <= max(self.batches(), default=None)
        ).select(*map(column, schema.names))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, skipping uncommitted ones. Only their directories are listed."""
        schema = self.schema()
        batch_dirs = [
            self._folder(batch_id) for batch_id in batch_ids if self.has_batch(batch_id)
        ]
        if not batch_dirs:
            return empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )
        return df.select(*map(column, schema.names))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_batches([batch_id])

    def discard_batches(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches, skipping any that this application did not write."""
        for batch_id in batch_ids:
            SharedPath(self.spark, self._folder(batch_id)).discard()

    def _write_draft(self, df: DataFrame) -> str:
        name = f"_draft-{uuid.uuid4().hex}"
        staging_dir = SharedPath(self.spark, f"{self.path}/{name}").claim()
        try:
            self.write_files(df, staging_dir.qualified())
        except Exception:
            staging_dir.discard()
            raise
        return name

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_ID_COLUMN}={batch_id}"

    def _marker(self, batch_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}")


class HistoryTable:
    """An append-only table with tiered compaction, which every batch writes to and reads earlier batches from.

    Every ``fan_in`` batches are compacted into one at the next level, applying ``condense``, and so on recursively.
    Reading the history therefore opens a few dozen directories, however long the job has run. With ``tidy``, compacted
    source directories are deleted one compaction later, so that retries and concurrent readers keep their input.
    """

    def __init__(
        self,
        base_table: BatchTable,
        fan_in: int = 8,
        tidy: bool = False,
        condense: Transform | None = None,
    ):
        self.recent = base_table
        self._fan_in = fan_in
        self._tidy = tidy
        self._condense = condense

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        self.recent.append_batch(df, batch_id)
        level, count = 0, batch_id + 1
        while count > 0 and count % self._fan_in == 0:
            first_id = count - self._fan_in
            compacted_df = self._merged(
                self._level(level).read_batches(range(first_id, count))
            )
            self._level(level + 1).append_batch(compacted_df, first_id // self._fan_in)
            if self._tidy and first_id:
                self._level(level).discard_batches(
                    range(first_id - self._fan_in, first_id)
                )
            level, count = level + 1, count // self._fan_in

    def is_first(self, batch_id: int) -> bool:
        return not self.recent.has_batch(batch_id - 1)

    def read(self, before: int) -> DataFrame:
        """Read all batches with an id lower than ``before``."""
        dfs = [self.recent.read_batches(range(WARM_UP_BATCH_ID, min(before, 0)))]
        level, count = 0, before
        while count > 0:
            dfs += self._parts(level, range(count - count % self._fan_in, count))
            level, count = level + 1, count // self._fan_in
        return reduce(DataFrame.unionByName, dfs)

    def _parts(self, level: int, batch_ids: range) -> Iterator[DataFrame]:
        """Read the given batches of a level, falling back to the level below where compaction is incomplete."""
        committed_ids = list(filter(self._level(level).has_batch, batch_ids))
        if committed_ids:
            yield self._level(level).read_batches(committed_ids)
        for batch_id in sorted(set(batch_ids) - set(committed_ids)):
            if level == 0:
                raise LookupError(
                    f"table {self.recent.path} does not hold batch {batch_id} by itself"
                )
            yield from self._parts(
                level - 1, range(batch_id * self._fan_in, (batch_id + 1) * self._fan_in)
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        df = self._condense(df) if self._condense else df
        layout_cols = [*self.recent.partition_by, *self.recent.sort_by]
        return (
            df.repartitionByRange(*dict.fromkeys([*layout_cols, *df.columns]))
            if layout_cols
            else df.hint("rebalance")
        )

    def _level(self, level: int) -> BatchTable:
        return (
            replace(self.recent, path=f"{self.recent.path}_merged_{level}")
            if level
            else self.recent
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only the keys it changed, readers select the latest version per key, and versions are compacted
    ``compact_every`` at a time as in a :class:`HistoryTable`. No batch rewrites the table. With ``indexed``, files
    are sorted by key hash, so that :meth:`lookup` reads only the pages that may contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 8,
        *,
        indexed: bool = True,
        tidy: bool = False,
    ):
        self.keys = list(keys)
        layout_options = (
            {"sort_by": [_KEY_HASH], "page_rows": LOOKUP_PAGE_ROWS} if indexed else {}
        )
        self._changes = BatchTable(spark, f"{path}/changes", **layout_options)
        self._versions = HistoryTable(
            self._changes, compact_every, tidy, condense=self._newest
        )
        self._key_hash = F.xxhash64(*keys) if indexed else F.lit(0).cast("bigint")

    def declare(self, schema: StructType) -> None:
        metadata_schema = StructType.fromDDL(
            f"{_KEY_HASH} bigint, {_VERSION} bigint, {_REMOVED} boolean"
        )
        self._changes.declare(StructType([*schema, *metadata_schema]))

    def upsert(
        self, df: DataFrame, batch_id: int, removed: Column | None = None
    ) -> None:
        """Insert or replace rows, one per key. Rows matching ``removed`` become tombstones that delete their key."""
        removed = F.lit(False) if removed is None else removed
        metadata_cols = {
            _KEY_HASH: self._key_hash,
            _VERSION: F.lit(batch_id).cast("bigint"),
            _REMOVED: removed,
        }
        self._versions.append_batch(df.withColumns(metadata_cols), batch_id)

    def has_batch(self, batch_id: int) -> bool:
        return self._changes.has_batch(batch_id)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, including tombstones."""
        return self._changes.read_batch(batch_id).drop(_KEY_HASH, _VERSION, _REMOVED)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        if before is None:
            before = max(self._changes.batches(), default=WARM_UP_BATCH_ID) + 1
        return self._current(self._versions.read(before), before)

    def lookup(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Look up the keys of ``lookup_df`` in the snapshot preceding batch ``before``. Reads ``lookup_df`` twice."""
        versions_df = self._versions.read(before)
        if self._versions.is_first(before):
            return self._current(versions_df, before)
        keys = lookup_df.select(
            self._key_hash.alias(_KEY_HASH), F.struct(*self.keys).alias("_key")
        )
        pruned_df = prune_by_ranges(versions_df, keys, _KEY_HASH)
        matched_df = pruned_df.join(
            keys.select("_key").distinct(),
            F.struct(*self.keys) == F.col("_key"),
            "left_semi",
        )
        return self._current(matched_df, before)

    def _current(self, versions_df: DataFrame, before: int) -> DataFrame:
        if before + self.has_batch(WARM_UP_BATCH_ID) > 1:
            versions_df = self._newest(versions_df)
        return versions_df.filter(~F.col(_REMOVED)).drop(_KEY_HASH, _VERSION, _REMOVED)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_per_key(versions_df, self.keys, [_VERSION])


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
