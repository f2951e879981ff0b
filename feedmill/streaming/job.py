"""Base class for checkpointed streaming jobs, and a registry to start, stop and resume them by name."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmill.plans.pruning import LOOKUP_PAGE_ROWS
from feedmill.plans.storage import cached, scratch_scope
from feedmill.session import session_settings
from feedmill.streaming.tables import (
    BatchTable,
    HistoryTable,
    KeyedTable,
    empty_dataframe,
)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that updates the tables in ``folder`` with each micro-batch.

    Spark commits a batch only after :meth:`process` returns, and table writes are idempotent per batch,
    so a job recreated on the same folder resumes exactly where the previous one stopped.
    """

    # Whether :meth:`process` reads its batch more than once, making it worth caching.
    rereads_batch = True

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    def start(
        self, name: str | None = None, throttle: str | None = None
    ) -> StreamingQuery:
        """Start with trigger interval ``throttle`` (e.g. ``"5 seconds"``); if unset, process the backlog and stop."""
        writer = self.stream.writeStream.foreachBatch(self._run_batch)
        writer = (
            writer.trigger(processingTime=throttle)
            if throttle
            else writer.trigger(availableNow=True)
        )
        writer = writer.queryName(name) if name else writer
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def run(
        self, throttle: str | None = None, retries: int = 0, retry_seconds: float = 5.0
    ) -> Self:
        """Call :meth:`start` and await termination, retrying from the checkpoint up to ``retries`` times on failure."""
        for retries_left in range(retries, -1, -1):
            try:
                self.start(throttle=throttle).awaitTermination()
                break
            except StreamingQueryException:
                if not retries_left:
                    raise
                time.sleep(retry_seconds)
        return self

    def batch_table(
        self, name: str, schema: StructType | str, **layout: Sequence[str] | int
    ) -> BatchTable:
        """Create a table for this job, or validate its schema if it already exists."""
        table = BatchTable(self.spark, f"{self.folder}/{name}", **layout)
        table.declare(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        return table

    def history(
        self,
        name: str,
        schema: StructType,
        sort_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> HistoryTable:
        """Return a history table for this job, optimized for filters on its partition and sort columns."""
        layout = {
            "partition_by": partition_by,
            "sort_by": sort_by,
            "page_rows": LOOKUP_PAGE_ROWS,
        }
        return HistoryTable(
            self.batch_table(name, schema, arrives_grouped=True, **layout), tidy=True
        )

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        indexed: bool = True,
    ) -> KeyedTable:
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, indexed=indexed, tidy=True
        )
        table.declare(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        return table

    def empty_batch(self) -> DataFrame:
        """Return an empty batch for deriving table schemas."""
        return empty_dataframe(self.spark, self.stream.schema)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # These are ordinary batch plans, so use the current cluster settings rather than those in the checkpoint.
        num_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS, None) or str(
            self.spark.sparkContext.defaultParallelism
        )
        settings = {
            "spark.sql.adaptive.enabled": "true",
            _SHUFFLE_PARTITIONS: num_partitions,
        }
        with session_settings(batch.sparkSession, settings), scratch_scope():
            with cached(batch) if self.rereads_batch else nullcontext():
                self.process(batch, batch_id)


class JobRegistry:
    """Manage an application's streaming jobs by name."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jobs: dict[str, tuple[StreamJob, str | None]] = {}
        self._queries: dict[str, StreamingQuery] = {}

    def start(
        self, name: str, job: StreamJob, throttle: str | None = "1 second"
    ) -> StreamingQuery:
        if name in self._jobs:
            raise ValueError(f"there already is a job named {name!r}")
        self._queries[name] = job.start(name, throttle)
        self._jobs[name] = (job, throttle)
        return self._queries[name]

    def stop(self, name: str) -> None:
        """Pause a job, preserving its checkpoint and tables."""
        self._query(name).stop()

    def resume(self, name: str) -> StreamingQuery:
        if not self._query(name).isActive:
            job, throttle = self._jobs[name]
            self._queries[name] = job.start(name, throttle)
        return self._queries[name]

    def cancel(self, name: str) -> None:
        """Stop and unregister a job so its name can be reused."""
        self.stop(name)
        del self._jobs[name], self._queries[name]

    def list(self) -> DataFrame:
        """Return one row per job with its folder, active status, last batch ID and terminating error, if any."""
        rows = []
        for name, query in self._queries.items():
            progress = query.lastProgress
            error = query.exception()
            batch_id = progress["batchId"] if progress is not None else None
            rows.append(
                (
                    name,
                    self._jobs[name][0].folder,
                    query.isActive,
                    batch_id,
                    error and str(error),
                )
            )
        schema = "name string, folder string, is_active boolean, last_batch bigint, error string"
        return self._spark.createDataFrame(rows, schema)

    def _query(self, name: str) -> StreamingQuery:
        if name not in self._queries:
            raise KeyError(f"there is no job named {name!r}")
        return self._queries[name]
