"""Streaming jobs that run until all available input is processed. Each returns its final output table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedmill.functions.codes import enum_name
from feedmill.functions.temporal import timestamp_ntz_literal
from feedmill.jobs import desk_functions, payloads
from feedmill.jobs.feeds import SESSION_START, read_feeds
from feedmill.operators.parsers import FunctionDecoder
from feedmill.operators.ticks import (
    ARRIVAL_ORDER,
    FEED_ORDER,
    LINE_KEYS,
    TICK_KEYS,
    decode_code_list,
)
from feedmill.plans.storage import new_scratch_path
from feedmill.session import allow_duplicate_json_keys
from feedmill.sinks.partitioned import Transform
from feedmill.sinks.publish import encode
from feedmill.sources.feed_schemas import CURRENT_VERSION, FEED_SCHEMAS
from feedmill.sources.message_log import MESSAGE_ID_COLUMNS
from feedmill.sources.tables import read_table, stream_table
from feedmill.streaming.books import DepthTracker, OrderTracker
from feedmill.streaming.feeds import (
    DailyIndexer,
    FeedMerger,
    FeedRouter,
    SequenceGuard,
    Subscription,
)
from feedmill.streaming.messages import (
    DeadLetterQueue,
    MessageIngest,
    SubscriptionStats,
)
from feedmill.streaming.publishing import StreamPublisher
from feedmill.streaming.replay import replay_in_order
from feedmill.streaming.sequential import SequentialRunner
from feedmill.streaming.snapshots import SnapshotRouter
from feedmill.streaming.sockets import SocketRecordAssembler
from feedmill.streaming.tags import TagRouter, TagUpsert


def stream_sensor_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed sensor rows from the plants' CSV topics, deduplicating messages."""
    return _ingest(spark, data_dir, payloads.SENSOR_CSV_TOPICS)


def stream_sensor_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed sensor rows from the plants' JSON topics, deduplicating messages."""
    return _ingest(spark, data_dir, payloads.SENSOR_JSON_TOPICS)


def stream_nested_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested bond depth messages into one row per dealer quote."""

    def decode_directions(quotes: DataFrame) -> DataFrame:
        return quotes.drop("topic").withColumn(
            "direction", enum_name(F.col("direction"), payloads.DIRECTIONS)
        )

    return _ingest(spark, data_dir, payloads.BOND_DEPTH_TOPIC, decode_directions)


def stream_keyed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index device log messages by word, using a parser that receives each payload with its key and topic."""
    messages = stream_table(spark, data_dir, "broker_messages")
    decoder = FunctionDecoder(payloads.index_log_words, payloads.LOG_WORDS_SCHEMA)
    return (
        MessageIngest(
            messages,
            new_scratch_path(spark, "log-words"),
            payloads.DEVICE_LOG_TOPICS,
            decoder,
        )
        .run()
        .rows.read()
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route text messages that no subscription could parse to a dead-letter queue, with the failure reason."""
    allow_duplicate_json_keys(spark)
    messages = stream_table(spark, data_dir, "broker_messages").drop("payload_bin")
    return (
        DeadLetterQueue(
            messages, new_scratch_path(spark, "dead-letters"), payloads.TEXT_DECODERS
        )
        .run()
        .letters.read()
    )


def stream_subscription_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track processed and failed message counts per topic, with timestamps and the last error."""
    allow_duplicate_json_keys(spark)
    messages = stream_table(spark, data_dir, "broker_messages")
    return (
        SubscriptionStats(
            messages, new_scratch_path(spark, "topic-status"), payloads.TEXT_DECODERS
        )
        .run()
        .status.read()
    )


def stream_socket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble text lines from socket chunks that may be split mid-line or mid-character."""
    chunks = stream_table(spark, data_dir, "socket_chunks")
    return (
        SocketRecordAssembler(chunks, new_scratch_path(spark, "socket-records"))
        .run()
        .records.read()
    )


def stream_tag_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tag readings to one typed table per value type."""
    return (
        TagRouter(
            stream_table(spark, data_dir, "tag_readings"),
            new_scratch_path(spark, "typed-tags"),
        )
        .run()
        .accepted()
    )


def stream_tag_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of tag writes to maintain each tag's current value."""
    tag_writes = stream_table(spark, data_dir, "tag_readings")
    return (
        TagUpsert(tag_writes, new_scratch_path(spark, "current-tags"))
        .run()
        .current.read()
    )


def stream_feed_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode orders and trades for listed ``sh`` stocks and all ``sz`` symbols into one table per type and market."""
    feeds = dict(zip(("order", "trade"), _stream_feeds(spark, data_dir)))
    is_sh_stock = (F.col("market") == "sh") & (F.col("kind") == "stock")
    symbols = {
        "sh": read_table(spark, data_dir, "securities")
        .filter(is_sh_stock)
        .select("symbol"),
        "sz": None,
    }
    subscriptions = [
        Subscription(data_type, market, symbols[market])
        for data_type in feeds
        for market in symbols
    ]
    router = FeedRouter(
        feeds, new_scratch_path(spark, "subscribed-ticks"), subscriptions
    ).run()
    return reduce(
        DataFrame.unionByName, [table.read() for table in router.tables.values()]
    )


def stream_snapshot_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route quote snapshots for all stocks, all bonds and the listed ETFs to one table per data type and market."""
    securities = read_table(spark, data_dir, "securities")
    etfs = decode_code_list(securities, ["etf"]).select("symbol")
    symbols = {"snapshot": None, "bond_snapshot": None, "fund_snapshot": etfs}
    subscriptions = [
        Subscription(data_type, market, symbols[data_type])
        for data_type in symbols
        for market in ("sh", "sz")
    ]
    snapshots = stream_table(spark, data_dir, "quote_snapshots")
    router = SnapshotRouter(
        snapshots,
        securities,
        new_scratch_path(spark, "subscribed-snapshots"),
        subscriptions,
    ).run()
    return reduce(
        DataFrame.unionByName, [table.read() for table in router.tables.values()]
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each live trade once as JSON, keyed by symbol, with a topic per market and a partition per channel."""
    schema = FEED_SCHEMAS["trade"][CURRENT_VERSION]
    payload_fields = [
        "trade_date",
        "seq",
        "price",
        "quantity",
        "buy_order_id",
        "sell_order_id",
    ]
    publisher = StreamPublisher(
        stream_table(spark, data_dir, "tick_trades").select(*schema),
        new_scratch_path(spark, "published-trades"),
        schema,
        LINE_KEYS,
        topic=F.concat_ws("/", F.lit("trades"), "market_code"),
        partition=F.col("channel"),
        key=F.col("symbol"),
        formatter=lambda values: encode(
            "json", {name: values[name] for name in payload_fields}
        ),
    )
    message_log = (
        publisher.run()
        .log.read()
        .withColumn("trade", F.from_json("payload", "trade_date int, seq bigint"))
    )
    return message_log.select(*MESSAGE_ID_COLUMNS, "msg_key", "payload", "trade.*")


def stream_sequential_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a trade number and the desk's moving average to live trades per symbol and day, correcting for late data."""
    passthrough_columns = [*TICK_KEYS, "symbol", "price", "buy_order_id", "received_at"]
    trades = stream_table(spark, data_dir, "tick_trades").filter(
        F.col("symbol").isNotNull()
    )
    runner = SequentialRunner(
        trades.select(*passthrough_columns, "packed_time"),
        new_scratch_path(spark, "averaged-trades"),
        desk_functions.numbered_average,
        ["price"],
        StructField(
            "running", StructType.fromDDL("trade_no bigint, average_price double")
        ),
        keys=["trade_date", "symbol"],
        order=FEED_ORDER,
    )
    return runner.run().results.read().select(*passthrough_columns, "running.*")


def stream_order_trade_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders and trades into a common schema and store them by channel."""
    return (
        FeedMerger(
            *_stream_feeds(spark, data_dir), new_scratch_path(spark, "merged-ticks")
        )
        .run()
        .ticks.read()
    )


def stream_sequence_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed line's in-order delivery progress and the ticks buffered after its first sequence gap."""
    return (
        SequenceGuard(
            *_stream_feeds(spark, data_dir), new_scratch_path(spark, "sequence-guard")
        )
        .run()
        .status.read()
    )


def stream_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index trades by arrival within each channel and day."""
    trades = read_table(spark, data_dir, "tick_trades").select(
        *TICK_KEYS, "received_at"
    )
    output_dir = new_scratch_path(spark, "numbered-trades")
    indexer = replay_in_order(
        trades,
        ARRIVAL_ORDER,
        lambda stream: DailyIndexer(stream, output_dir, SESSION_START),
    )
    return indexer.numbered.read()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current status, filled quantity and cost."""
    return (
        OrderTracker(
            *_stream_feeds(spark, data_dir), new_scratch_path(spark, "order-status")
        )
        .run()
        .status.read()
    )


def stream_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track live depth per price level, after initializing state from pre-session ticks without emitting updates."""
    is_live = F.col("received_at") >= timestamp_ntz_literal(SESSION_START)
    live_feeds = [feed.filter(is_live) for feed in _stream_feeds(spark, data_dir)]
    warm_up_feeds = [feed.filter(~is_live) for feed in read_feeds(spark, data_dir)]
    return (
        DepthTracker(*live_feeds, new_scratch_path(spark, "live-depth"))
        .warm_up(*warm_up_feeds)
        .run()
        .depth.read()
    )


def _ingest(
    spark: SparkSession, data_dir: str, topics: str, transform: Transform | None = None
) -> DataFrame:
    allow_duplicate_json_keys(spark)
    messages = stream_table(spark, data_dir, "broker_messages")
    job = MessageIngest(
        messages,
        new_scratch_path(spark, "ingest"),
        topics,
        payloads.TEXT_DECODERS[topics],
        transform=transform,
    )
    return job.run().rows.read()


def _stream_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "tick_orders"), stream_table(
        spark, data_dir, "tick_trades"
    )
