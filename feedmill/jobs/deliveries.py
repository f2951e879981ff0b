"""Jobs that export tables to message topics and key-value stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.jobs import payloads
from feedmill.operators.ticks import unit_price
from feedmill.operators.topics import topic_matches
from feedmill.plans.parallelism import spread
from feedmill.plans.storage import SharedPath, new_scratch_path
from feedmill.sinks import key_value
from feedmill.session import allow_duplicate_json_keys
from feedmill.sinks.arrow_messages import from_arrow_payloads, to_arrow_messages
from feedmill.sinks.partitioned import Table
from feedmill.sinks.publish import CsvPublisher, encode, publish, to_row_messages
from feedmill.sources.message_log import MESSAGE_ID_COLUMNS
from feedmill.sources.tables import read_table

TRADE_CSV_SCHEMA = {
    "trade_date": "INT",
    "seq": "LONG",
    "symbol": "SYMBOL",
    "price": "DECIMAL(22,3)",
    "quantity": "LONG",
}


def publish_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trades as CSV to one topic per channel, in batches of 100 rows per message."""
    topic = F.concat_ws("/", F.lit("trades"), "market_code", "channel")
    price = unit_price(F.col("price"))
    trades = read_table(spark, data_dir, "tick_trades").withColumns(
        {"topic": topic, "price": price}
    )
    publisher = CsvPublisher(
        TRADE_CSV_SCHEMA, formats={"price": "0.000"}, batch_size=100
    )
    messages = publisher.messages(
        trades.select("topic", *TRADE_CSV_SCHEMA), ["trade_date", "seq"], distinct=True
    )
    message_log = publish(
        messages, Table(spark, new_scratch_path(spark, "trade-log"))
    ).read()
    return message_log.select(
        "topic", F.col("msg_offset").alias("batch_no"), "row_count", "payload"
    )


def publish_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each tag reading as both a JSON object and a plain value, keyed by tag."""
    value_field = {"value": (F.col("value_text"), "STRING")}
    reading_fields = {
        "tag": (F.col("tag"), "STRING"),
        "time": (F.col("read_at"), "TIMESTAMP"),
        **value_field,
        "quality": (F.col("quality"), "INT"),
    }
    payload_by_topic = {
        "tags/json": encode("json", reading_fields),
        "tags/plain": encode("plain", value_field),
    }
    messages = to_row_messages(
        read_table(spark, data_dir, "tag_readings"),
        "reading_id",
        "tag",
        payload_by_topic,
    )
    message_log = publish(
        messages, Table(spark, new_scratch_path(spark, "tag-log")), keep_offsets=True
    ).read()
    return message_log.select(
        "topic", F.col("msg_offset").alias("reading_id"), "msg_key", "payload"
    )


def publish_arrow_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quotes as Arrow payloads, which preserve values and types, then decode them as a subscriber would."""
    quotes = read_table(spark, data_dir, "quote_snapshots")
    quotes_with_topic = quotes.withColumn(
        "topic", F.concat_ws("/", F.lit("quotes"), "sym_id")
    )
    messages = to_arrow_messages(
        quotes_with_topic, ["snap_id"], dictionary_columns=["phase"]
    )
    message_log = publish(messages, Table(spark, new_scratch_path(spark, "quote-log")))
    return from_arrow_payloads(message_log.read(), quotes.schema)


def kv_batch_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest payload for each message key to a key-value store."""
    store = _create_store(spark)
    messages = read_table(spark, data_dir, "broker_messages")
    key_value.batch_set(
        messages, "msg_key", "payload", ["sent_at", *MESSAGE_ID_COLUMNS], store.connect
    )
    return store.values(spark).toDF("store_key", "store_value", "set_at")


def kv_list_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each tag's values to a list in a key-value store, in arrival order."""
    store = _create_store(spark)
    readings = read_table(spark, data_dir, "tag_readings")
    key_value.batch_push(readings, "tag", "value_text", ["reading_id"], store.connect)
    return store.items(spark).toDF("list_key", "item_no", "item")


def sensor_latest_to_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each device's latest measurements from both sensor feeds to a hash in a key-value store."""
    allow_duplicate_json_keys(spark)
    messages = read_table(spark, data_dir, "broker_messages").select(
        *MESSAGE_ID_COLUMNS, "payload"
    )
    # No deduplication is needed: a redelivered message sets the same values, so the write is idempotent.
    csv_readings, json_readings = (
        payloads.TEXT_DECODERS[topics].decode(
            spread(messages.filter(topic_matches(F.col("topic"), topics))),
            MESSAGE_ID_COLUMNS,
        )
        for topics in (payloads.SENSOR_CSV_TOPICS, payloads.SENSOR_JSON_TOPICS)
    )
    readings = csv_readings.unionByName(json_readings).filter(F.col("ts").isNotNull())
    keyed_readings = readings.withColumn(
        "hash_key", F.concat(F.lit("sensor:"), F.col("hardware_id").cast("string"))
    )
    store = _create_store(spark)
    order_by = ["ts", *MESSAGE_ID_COLUMNS, "row_no"]
    key_value.batch_hash_set(
        keyed_readings,
        "hash_key",
        list(payloads.SENSOR_MEASURES),
        order_by,
        store.connect,
    )
    return store.fields(spark, "double").toDF(
        "hash_key", "field_name", "field_value", "measured_at"
    )


def _create_store(spark: SparkSession) -> key_value.FileStore:
    return key_value.FileStore(
        SharedPath(spark, new_scratch_path(spark, "store")).qualified()
    )
