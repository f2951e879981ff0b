"""Message log subscriptions: ingestion, dead-letter queues, statistics and resumable consumer groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import offsets
from feedmill.operators.decoders import Decoder, with_failure_reason
from feedmill.operators.topics import topic_matches
from feedmill.plans.storage import cached, materialize
from feedmill.sinks.partitioned import Transform
from feedmill.sources.message_log import MESSAGE_ID_COLUMNS, PARTITION_KEY
from feedmill.streaming.numbered import DeduplicatingStreamJob
from feedmill.streaming.tables import BatchTable, KeyedTable

Handler = Callable[[DataFrame, int], None]

_OUTCOME_COLUMNS = [*MESSAGE_ID_COLUMNS, "sent_at", "reason"]


class MessageIngest(DeduplicatingStreamJob):
    """Decode messages from matching topics into ``rows`` and record decoding errors in ``failures``.

    Without a decoder, raw messages are passed through. If given, ``handler`` receives each batch and its ID instead of
    the ``rows`` table. After a failure, it may be called again with the same batch ID and rows.
    """

    rereads_fresh = False

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        topic_filter: str,
        decoder: Decoder | None = None,
        *,
        transform: Transform | None = None,
        handler: Handler | None = None,
    ):
        subscribed = messages.filter(topic_matches(F.col("topic"), topic_filter))
        required_cols = dict.fromkeys(
            [
                *MESSAGE_ID_COLUMNS,
                "sent_at",
                *(decoder.input_columns() if decoder else messages.columns),
            ]
        )
        super().__init__(
            subscribed.select(*required_cols), folder, PARTITION_KEY, "msg_offset"
        )
        self._decoder = decoder
        self._transform = transform
        checked = self._checked(self.empty_batch())
        self.rows = self.batch_table("rows", self._rows(checked).schema)
        self.failures = self.batch_table(
            "failures", checked.select(*_OUTCOME_COLUMNS).schema
        )
        self._handler = handler or self.rows.append_batch

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._checked(batch)) as checked:
            self._handler(self._rows(checked), batch_id)
            failed = checked.filter(F.col("reason").isNotNull()).select(
                *_OUTCOME_COLUMNS
            )
            self.failures.append_batch(failed.hint("rebalance"), batch_id)

    def failed_count(self) -> int:
        return self.failures.read().count()

    def last_error(self) -> str | None:
        """Return the error for the most recently sent message that failed."""
        return (
            self.failures.read()
            .agg(F.max_by("reason", F.struct("sent_at", *MESSAGE_ID_COLUMNS)))
            .first()[0]
        )

    def _checked(self, messages: DataFrame) -> DataFrame:
        if self._decoder is None:
            return messages.withColumn("reason", F.lit(None).cast("string"))
        return self._decoder.check(messages).drop(self._decoder.payload_column)

    def _rows(self, checked: DataFrame) -> DataFrame:
        records = (
            self._decoder.rows(checked, MESSAGE_ID_COLUMNS)
            if self._decoder
            else checked.drop("reason")
        )
        return self._transform(records) if self._transform else records


class DeadLetterQueue(DeduplicatingStreamJob):
    """Write messages rejected by their topic's decoder to ``letters``, in full and with the failure reason."""

    rereads_batch = True
    rereads_fresh = False

    def __init__(
        self, messages: DataFrame, folder: str, decoders: Mapping[str, Decoder]
    ):
        # Validate before deduplicating so that only failures are shuffled and tracked in state.
        super().__init__(
            with_failure_reason(messages, decoders).filter(F.col("reason").isNotNull()),
            folder,
            PARTITION_KEY,
            "msg_offset",
        )
        self.letters = self.batch_table("letters", self.stream.schema)

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        self.letters.append_batch(batch, batch_id)


class SubscriptionStats(DeduplicatingStreamJob):
    """Maintain per-topic counts, timestamps and the last error in ``status``, which can be queried at any time."""

    rereads_batch = True
    rereads_fresh = False

    def __init__(
        self, messages: DataFrame, folder: str, decoders: Mapping[str, Decoder]
    ):
        super().__init__(
            with_failure_reason(messages, decoders).select(*_OUTCOME_COLUMNS),
            folder,
            PARTITION_KEY,
            "msg_offset",
        )
        self.status = self.keyed_table(
            "status",
            _merge_stats(_to_partial_stats(self.empty_batch())).schema,
            ["topic"],
        )

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        batch_stats = materialize(
            _merge_stats(_to_partial_stats(batch)), "topic-totals"
        )
        self.status.upsert(
            _merge_stats(
                batch_stats.unionByName(
                    self.status.lookup(batch_stats, before=batch_id)
                )
            ),
            batch_id,
        )


class ConsumerGroup:
    """An incremental consumer that delivers pending messages on each run before committing their offsets.

    Partition assignments and initial offsets come from the broker's commits; its own ``commits`` take precedence.
    """

    def __init__(self, spark: SparkSession, folder: str, group_name: str):
        self.group_name = group_name
        self.delivered = BatchTable(spark, f"{folder}/delivered")
        self.commits = KeyedTable(spark, f"{folder}/commits", PARTITION_KEY)

    def resume(self, messages: DataFrame, broker_commits: DataFrame) -> DataFrame:
        """Deliver the pending messages and return them, read back from ``delivered``."""
        self.commits.declare(self._next_offsets(messages).schema)
        run_ids = self.delivered.batches()
        if run_ids and not self.commits.has_batch(run_ids[-1]):
            # The last run was interrupted between delivering and committing.
            self._commit(run_ids[-1])
        run_id = run_ids[-1] + 1 if run_ids else 0
        assignments = offsets.get_committed_offsets(
            broker_commits.filter(F.col("group_name") == self.group_name)
        )
        start_offsets = assignments.join(self.commits.read(), PARTITION_KEY, "left")
        start_offsets = start_offsets.withColumn(
            "committed_offset", F.coalesce("next_offset", "committed_offset")
        )
        self.delivered.append_batch(
            offsets.read_assigned(messages, start_offsets), run_id
        )
        self._commit(run_id)
        return self.delivered.read_batch(run_id)

    def _commit(self, run_id: int) -> None:
        self.commits.upsert(
            self._next_offsets(self.delivered.read_batch(run_id)), run_id
        )

    @staticmethod
    def _next_offsets(delivered: DataFrame) -> DataFrame:
        return delivered.groupBy(*PARTITION_KEY).agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        )


def _to_partial_stats(outcomes: DataFrame) -> DataFrame:
    """Convert each message to a partial aggregate of its topic's statistics."""
    is_failed = F.col("reason").isNotNull()
    return outcomes.select(
        "topic",
        F.lit(1).alias("processed_count"),
        is_failed.cast("int").alias("failed_count"),
        F.col("sent_at").alias("first_msg_time"),
        F.col("sent_at").alias("last_msg_time"),
        F.when(is_failed, F.col("sent_at")).alias("last_failed_time"),
        F.col("reason").alias("last_error"),
    )


def _merge_stats(partial_stats: DataFrame) -> DataFrame:
    latest_failure = F.max(F.struct("last_failed_time", "last_error"))
    return partial_stats.groupBy("topic").agg(
        F.sum("processed_count").alias("processed_count"),
        F.sum("failed_count").alias("failed_count"),
        F.min("first_msg_time").alias("first_msg_time"),
        F.max("last_msg_time").alias("last_msg_time"),
        latest_failure["last_failed_time"].alias("last_failed_time"),
        latest_failure["last_error"].alias("last_error"),
    )
