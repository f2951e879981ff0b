"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedmill.jobs import desk_functions, payloads
from feedmill.jobs.feeds import SESSION_START
from feedmill.jobs.learning import DEPLOYED_MODEL
from feedmill.jobs.sql import load_statement
from feedmill.operators.decoders import CsvDecoder
from feedmill.operators.parsers import FunctionDecoder
from feedmill.operators.ticks import ARRIVAL_ORDER, FEED_ORDER, LINE_KEYS, TICK_KEYS
from feedmill.sinks.publish import encode
from feedmill.sources.feed_schemas import CURRENT_VERSION, FEED_SCHEMAS
from feedmill.sources.tables import read_table, stream_files, table_path
from feedmill.streaming.books import DepthTracker
from feedmill.streaming.feeds import (
    DailyIndexer,
    FeedMerger,
    FeedRouter,
    SequenceGuard,
    Subscription,
)
from feedmill.streaming.job import JobRegistry
from feedmill.streaming.messages import (
    ConsumerGroup,
    DeadLetterQueue,
    MessageIngest,
    SubscriptionStats,
)
from feedmill.streaming.publishing import StreamPublisher
from feedmill.streaming.replay import replay_in_order
from feedmill.streaming.scoring import ModelScorer
from feedmill.streaming.sequential import SequentialRunner
from feedmill.streaming.snapshots import SnapshotRouter
from feedmill.streaming.tables import BatchTable, KeyedTable
from feedmill.streaming.tags import TagRouter, TagUpsert
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

NUM_BATCHES = 3
CSV_DECODER = payloads.TEXT_DECODERS[payloads.SENSOR_CSV_TOPICS]


class MicroBatchFeeder:
    """Feed unordered tables containing duplicates to a streaming job, one file per micro-batch."""

    def __init__(self, spark, data_dir, folder, monkeypatch):
        self._spark = spark
        self._data_dir = data_dir
        self._root = folder
        self._monkeypatch = monkeypatch
        self._tables = {}
        self.folder = f"{folder}/job"

    def stream(self, name, sort_by=()):
        table = pq.read_table(table_path(self._data_dir, name))
        self._tables[name] = (
            table.sort_by([(column, "ascending") for column in sort_by])
            if sort_by
            else table
        )
        (self._root / name).mkdir(exist_ok=True)
        schema = read_table(self._spark, self._data_dir, name).schema
        return stream_files(
            self._spark, str(self._root / name), schema, files_per_batch=1
        )

    def feeds(self):
        return self.stream("tick_orders"), self.stream("tick_trades")

    def deliver(self, *batch_ids):
        for name, table in self._tables.items():
            batch_size = table.num_rows // NUM_BATCHES + 1
            for batch_id in batch_ids:
                pq.write_table(
                    table.slice(batch_id * batch_size, batch_size),
                    self._root / name / f"{batch_id}.parquet",
                )
                os.utime(
                    self._root / name / f"{batch_id}.parquet",
                    (time.time() + batch_id,) * 2,
                )

    def run_with_a_crash(self, make_job, writes_before_crash=1):
        """Run the first batch, crash partway through the second batch's writes, then recover with a new job."""
        job = make_job()
        self.deliver(0)
        job.run()
        self.deliver(*range(1, NUM_BATCHES))
        append_batch = BatchTable.append_batch
        written_tables = []

        def append_then_crash(table, rows, batch_id):
            append_batch(table, rows, batch_id)
            written_tables.append(table)
            if len(written_tables) == writes_before_crash:
                raise OSError("the test cuts the power")

        with self._monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="cuts the power"
        ):
            patch.setattr(BatchTable, "append_batch", append_then_crash)
            job.run()
        return make_job().run()

    def expected(self, query_name, template="{}"):
        return run_sql(template.format(load_statement(query_name)), self._data_dir)


@pytest.fixture
def arrivals(spark, hostile_dir, tmp_path, monkeypatch):
    return MicroBatchFeeder(spark, hostile_dir, tmp_path, monkeypatch)


def test_csv_ingest(arrivals):
    log_df = arrivals.stream("broker_messages")
    job = arrivals.run_with_a_crash(
        lambda: MessageIngest(log_df, arrivals.folder, "plant/+/csv", CSV_DECODER), 2
    )
    assert_same_rows(job.rows.read(), arrivals.expected("stream_sensor_csv_ingest"))
    assert (
        job.failed_count()
        == arrivals.expected(
            "stream_dead_letters", "FROM ({}) WHERE topic LIKE '%csv'"
        ).num_rows
    )


@pytest.mark.parametrize(
    ("topics", "name"),
    [
        (payloads.SENSOR_JSON_TOPICS, "stream_sensor_json_ingest"),
        (payloads.BOND_DEPTH_TOPIC, "stream_nested_decode"),
    ],
)
def test_json_ingest(arrivals, topics, name):
    log_df = arrivals.stream("broker_messages")
    decoder = payloads.TEXT_DECODERS[topics]
    job = arrivals.run_with_a_crash(
        lambda: MessageIngest(log_df, arrivals.folder, topics, decoder),
        writes_before_crash=2,
    )
    expected = arrivals.expected(
        name, "SELECT COLUMNS(lambda name: name <> 'direction') FROM ({})"
    )
    assert_same_rows(job.rows.read().select(*expected.column_names), expected)


def test_custom_parser_receives_key_and_topic(arrivals):
    log_df = arrivals.stream("broker_messages")
    decoder = FunctionDecoder(payloads.index_log_words, payloads.LOG_WORDS_SCHEMA)
    job = arrivals.run_with_a_crash(
        lambda: MessageIngest(log_df, arrivals.folder, "plant/+/log", decoder), 2
    )
    assert_same_rows(job.rows.read(), arrivals.expected("stream_keyed_parse"))
    assert job.failed_count() > 0 and "has no text" in job.last_error()


def test_handler_receives_raw_messages_regardless_of_file_age(
    arrivals, hostile_dir, tmp_path
):
    received = []
    log_df = arrivals.stream("broker_messages")
    job = MessageIngest(
        log_df,
        arrivals.folder,
        "#",
        handler=lambda df, _: received.extend(to_sorted_tuples(df[log_df.columns])),
    )
    arrivals.deliver(0)
    job.run()
    arrivals.deliver(1, 2)
    os.utime(
        tmp_path / "broker_messages" / "1.parquet", (time.time() - 30 * 86_400,) * 2
    )
    job.run()
    assert_same_rows(
        received, run_sql("SELECT DISTINCT * FROM broker_messages", hostile_dir)
    )


def test_messages_are_deduplicated_before_shuffle_without_python_udfs(
    spark, tmp_path, capsys
):
    message_exprs = [
        "'t' topic",
        "0L msg_partition",
        "greatest(id, 49998) msg_offset",
        "timestamp_ntz'2024' sent_at",
    ]
    spark.range(0, 50_000, 1, 1).selectExpr(
        *message_exprs, "'7' payload"
    ).write.parquet(f"{tmp_path}/log")
    counts = []

    def handler(batch_df, _):
        batch_df.explain()
        counts.append(batch_df.count())

    log_df = stream_files(spark, f"{tmp_path}/log")
    MessageIngest(
        log_df, f"{tmp_path}/job", "t", CsvDecoder({"n": "INT"}), handler=handler
    ).run()
    plan = capsys.readouterr().out
    assert counts == [2] and "HashAggregate" in plan.rpartition("Exchange")[2]
    assert "Arrow" not in plan and "Python" not in plan


def test_failed_batch_is_redelivered_to_handler_with_same_batch_id(arrivals):
    calls = []

    def handler(batch_df, batch_id):
        calls.append((batch_id, to_sorted_tuples(batch_df)))
        if len(calls) == 2:
            raise OSError("the test drops the connection")

    log_df = arrivals.stream("broker_messages")
    job = MessageIngest(
        log_df, arrivals.folder, "plant/+/csv", CSV_DECODER, handler=handler
    )
    arrivals.deliver(*range(NUM_BATCHES))
    job.run(retries=1, retry_seconds=0)
    assert [batch_id for batch_id, _ in calls] == [0, 1, 1, 2] and calls[1] == calls[2]
    assert_same_rows(
        sum(dict(calls).values(), []), arrivals.expected("stream_sensor_csv_ingest")
    )


def test_dead_letter_queue(arrivals):
    log_df = arrivals.stream("broker_messages").drop("payload_bin")
    job = arrivals.run_with_a_crash(
        lambda: DeadLetterQueue(log_df, arrivals.folder, payloads.TEXT_DECODERS)
    )
    assert_same_rows(job.letters.read(), arrivals.expected("stream_dead_letters"))


def test_subscription_stats_count_retried_batch_once(arrivals):
    log_df = arrivals.stream("broker_messages")
    job = arrivals.run_with_a_crash(
        lambda: SubscriptionStats(log_df, arrivals.folder, payloads.TEXT_DECODERS), 2
    )
    assert_same_rows(job.status.read(), arrivals.expected("stream_subscription_stats"))


def test_subscription_stats_are_readable_throughout_job_lifecycle(spark, arrivals):
    job = SubscriptionStats(
        arrivals.stream("broker_messages"), arrivals.folder, payloads.TEXT_DECODERS
    )
    registry = JobRegistry(spark)
    arrivals.deliver(0)
    try:
        registry.start("stats", job, throttle="100 milliseconds").processAllAvailable()
        assert job.status.read().count() > 0 and registry.list().first().is_active
        registry.stop("stats")
        assert to_sorted_tuples(
            registry.list().select("name", "is_active", "error")
        ) == [("stats", False, None)]
        arrivals.deliver(1, 2)
        registry.resume("stats").processAllAvailable()
    finally:
        registry.cancel("stats")
    assert registry.list().isEmpty()
    assert_same_rows(job.status.read(), arrivals.expected("stream_subscription_stats"))


def test_tag_routing(spark, hostile_dir, arrivals):
    readings_df = arrivals.stream("tag_readings")
    job = arrivals.run_with_a_crash(
        lambda: TagRouter(readings_df, arrivals.folder), writes_before_crash=2
    )
    assert_same_rows(job.accepted(), arrivals.expected("stream_tag_subscribe"))
    input_count = read_table(spark, hostile_dir, "tag_readings").count()
    assert job.accepted().count() + job.rejected.read().count() == input_count


def test_tag_upsert(arrivals):
    updates_df = arrivals.stream("tag_readings")
    job = arrivals.run_with_a_crash(lambda: TagUpsert(updates_df, arrivals.folder))
    assert_same_rows(job.current.read(), arrivals.expected("stream_tag_upsert"))
    rejection_reasons = {
        reason for (reason,) in job.refused.read().select("problem").collect()
    }
    assert rejection_reasons == {"unknown_type", "wrong_type", "no_time", "no_value"}


def test_feed_routing(arrivals):
    feeds = dict(zip(("order", "trade"), arrivals.feeds()))
    subscriptions = [
        Subscription("order", "sh", ["000001"]),
        Subscription("trade", "sz", transform=lambda df: df.drop("price")),
    ]
    job = arrivals.run_with_a_crash(
        lambda: FeedRouter(feeds, arrivals.folder, subscriptions)
    )
    for (data_type, market), columns in zip(job.tables, ["*", "* EXCLUDE (price)"]):
        template = f"SELECT {columns} FROM ({{}}) WHERE data_type = '{data_type}' AND market = '{market}'"
        assert_same_rows(
            job.tables[data_type, market].read(),
            arrivals.expected("stream_feed_subscribe", template),
        )
    with pytest.raises(TypeError, match="expects"):
        FeedRouter(feeds, arrivals.folder, [Subscription("trade", "sz")])
    for invalid_subscription in (
        Subscription("quote", "sh"),
        Subscription("order", "hk"),
    ):
        with pytest.raises(ValueError, match="unknown"):
            FeedRouter(feeds, arrivals.folder, [invalid_subscription])


def test_feed_merging(arrivals):
    job = arrivals.run_with_a_crash(
        lambda: FeedMerger(*arrivals.feeds(), arrivals.folder)
    )
    assert_same_rows(job.ticks.read(), arrivals.expected("stream_order_trade_merge"))
    files = Path(job.ticks.path).glob("batch_id=*/market_code=*/channel=*/*.parquet")
    file_tables = [pq.ParquetFile(file).read(["trade_date", "seq"]) for file in files]
    sort_keys = [("trade_date", "ascending"), ("seq", "ascending")]
    assert file_tables and all(
        table == table.sort_by(sort_keys) for table in file_tables
    )


def test_sequence_guard_emits_each_tick_once_without_gaps(arrivals):
    job = arrivals.run_with_a_crash(
        lambda: SequenceGuard(*arrivals.feeds(), arrivals.folder), writes_before_crash=3
    )
    assert_same_rows(job.status.read(), arrivals.expected("stream_sequence_guard"))
    assert_same_rows(job.released.read(), arrivals.expected("sequence_prefix"))
    grouped = job.released.read_batches([0, 1]).groupBy(
        "market_code", "channel", "trade_date"
    )
    assert all(
        count == max_seq
        for *_, count, max_seq in grouped.agg(
            F.count_distinct("seq"), F.max("seq")
        ).collect()
    )


def test_daily_index(arrivals):
    trades_df = arrivals.stream(
        "tick_trades", sort_by=["received_at", "trade_date", "seq"]
    )
    job = arrivals.run_with_a_crash(
        lambda: DailyIndexer(trades_df, arrivals.folder, SESSION_START),
        writes_before_crash=3,
    )
    expected = arrivals.expected("stream_daily_index")
    assert_same_rows(job.numbered.read().select(*expected.column_names), expected)


def test_stored_table_is_replayed_in_order_with_bounded_batches(
    spark, hostile_dir, arrivals
):
    trades_df = read_table(spark, hostile_dir, "tick_trades").select(
        *TICK_KEYS, "received_at"
    )
    rows_per_file = trades_df.count() // (2 * spark.sparkContext.defaultParallelism) + 1
    make_job = partial(DailyIndexer, folder=arrivals.folder, start=SESSION_START)
    job = replay_in_order(trades_df, ARRIVAL_ORDER, make_job, rows_per_file)
    assert job.numbered.batches() == [0, 1]
    assert_same_rows(job.numbered.read(), arrivals.expected("stream_daily_index"))


def test_small_table_is_replayed_in_multiple_batches(spark, hostile_dir, arrivals):
    trades_df = read_table(spark, hostile_dir, "tick_trades").select(
        *TICK_KEYS, "received_at"
    )
    job = replay_in_order(
        trades_df,
        ARRIVAL_ORDER,
        partial(DailyIndexer, folder=arrivals.folder, start=SESSION_START),
    )
    assert job.numbered.batches() == [0, 1]
    assert_same_rows(job.numbered.read(), arrivals.expected("stream_daily_index"))


def test_snapshot_routing(spark, hostile_dir, arrivals):
    make_router = partial(
        SnapshotRouter,
        arrivals.stream("quote_snapshots"),
        read_table(spark, hostile_dir, "securities"),
    )
    subscriptions = [
        Subscription("snapshot", "sh"),
        Subscription("fund_snapshot", "sz", ["159000"]),
    ]
    job = arrivals.run_with_a_crash(lambda: make_router(arrivals.folder, subscriptions))
    for (data_type, _), table in job.tables.items():
        expected = arrivals.expected(
            "stream_snapshot_subscribe", f"FROM ({{}}) WHERE data_type = '{data_type}'"
        )
        assert_same_rows(table.read(), expected)
        assert expected.num_rows > 0
    with pytest.raises(TypeError, match="expects"):
        make_router(
            arrivals.folder,
            [Subscription("snapshot", "sh", transform=lambda df: df.drop("phase"))],
        )
    for invalid_subscription in (
        Subscription("order", "sh"),
        Subscription("snapshot", "hk"),
    ):
        with pytest.raises(ValueError, match="unknown"):
            make_router(arrivals.folder, [invalid_subscription])


def test_publisher_assigns_unique_contiguous_offsets(arrivals):
    schema = FEED_SCHEMAS["trade"][CURRENT_VERSION]
    payload_fields = [
        "trade_date",
        "seq",
        "price",
        "quantity",
        "buy_order_id",
        "sell_order_id",
    ]
    make_publisher = partial(
        StreamPublisher,
        folder=arrivals.folder,
        schema=schema,
        line=LINE_KEYS,
        topic=F.concat(F.lit("trades/"), "market_code"),
        partition=F.col("channel"),
        key=F.col("symbol"),
        formatter=lambda values: encode(
            "json", {name: values[name] for name in payload_fields}
        ),
    )
    trades_df = arrivals.stream("tick_trades")
    log_df = arrivals.run_with_a_crash(
        lambda: make_publisher(trades_df.select(*schema)), writes_before_crash=2
    ).log.read()
    expected = arrivals.expected("shared/trade_messages")
    assert_same_rows(log_df.select(*expected.column_names), expected)
    offsets_by_sent_at = F.sort_array(
        F.collect_list(F.struct("sent_at", "msg_offset"))
    )["msg_offset"]
    for *_, offsets in (
        log_df.groupBy("topic", "msg_partition").agg(offsets_by_sent_at).collect()
    ):
        assert offsets == list(range(len(offsets)))
    with pytest.raises(TypeError, match="publisher"):
        make_publisher(trades_df)


def test_sequential_runner_recomputes_rows_after_late_trades(arrivals):
    trades_df = arrivals.stream("tick_trades", sort_by=["seq"]).filter(
        "symbol is not null"
    )
    output_field = StructField(
        "running", StructType.fromDDL("trade_no bigint, average_price double")
    )
    args = desk_functions.numbered_average, ["price"], output_field
    make_job = partial(
        SequentialRunner,
        trades_df,
        arrivals.folder,
        *args,
        keys=["trade_date", "symbol"],
        order=FEED_ORDER,
    )
    job = arrivals.run_with_a_crash(make_job, writes_before_crash=3)
    expected = arrivals.expected("stream_sequential_function")
    assert_same_rows(
        job.results.read().select("*", "running.*").select(*expected.column_names),
        expected,
    )
    assert (
        sum(job.results.changed_by(batch_id).count() for batch_id in range(NUM_BATCHES))
        > expected.num_rows
    )


def test_book_depth_warm_up_emits_no_changes(spark, hostile_dir, arrivals):
    history_dfs = [
        read_table(spark, hostile_dir, name).filter("seq % 4 = 0")
        for name in ("tick_orders", "tick_trades")
    ]
    stream_dfs = [feed.filter("seq % 4 <> 0") for feed in arrivals.feeds()]
    job = arrivals.run_with_a_crash(
        lambda: DepthTracker(*stream_dfs, arrivals.folder).warm_up(*history_dfs),
        writes_before_crash=2,
    )
    assert job.depth.read(before=0).count() > 0 and job.changes.batches() == list(
        range(NUM_BATCHES)
    )
    assert job.changes.read().filter("order_count = 0").count() > 0
    assert_same_rows(job.depth.read(), arrivals.expected("stream_book_depth"))


def test_order_compaction_preserves_book_depth(arrivals):
    feeds = [
        arrivals.stream(name, sort_by=FEED_ORDER)
        for name in ("tick_orders", "tick_trades")
    ]
    job = arrivals.run_with_a_crash(
        lambda: DepthTracker(*feeds, arrivals.folder, fold_after=1)
    )
    assert BatchTable(job.spark, f"{arrivals.folder}/folds").batches() == [1, 2]
    assert_same_rows(job.depth.read(), arrivals.expected("stream_book_depth"))


def test_model_scoring(arrivals):
    features_df = arrivals.stream("factor_rows")
    job = arrivals.run_with_a_crash(
        lambda: ModelScorer(features_df, arrivals.folder, DEPLOYED_MODEL, ["sample_id"])
    )
    assert_same_rows(job.predictions.read(), arrivals.expected("stream_model_scoring"))
    with pytest.raises(ValueError, match="f8"):
        ModelScorer(
            features_df.drop("f8"), arrivals.folder, DEPLOYED_MODEL, ["sample_id"]
        )


def test_consumer_does_not_redeliver_after_lost_offset_commit(
    spark, hostile_dir, tmp_path, monkeypatch
):
    log_df, commits_df = (
        read_table(spark, hostile_dir, name)
        for name in ("broker_messages", "consumer_commits")
    )
    group = ConsumerGroup(spark, str(tmp_path), "archiver")
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda *_: None)
        group.resume(log_df.filter("msg_offset < 150"), commits_df)
    assert group.resume(log_df, commits_df).count() > 0
    assert group.resume(log_df, commits_df).isEmpty()
    assert_same_rows(
        group.delivered.read(), run_sql(load_statement("consumer_resume"), hostile_dir)
    )
