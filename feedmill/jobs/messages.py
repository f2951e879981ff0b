"""Jobs that process a stored message log and captured socket reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.jobs import payloads
from feedmill.operators import batching, offsets, socket_frames, topics
from feedmill.operators.decoders import NestedJsonDecoder
from feedmill.operators.protobuf import ProtobufDecoder, parse_descriptor_set
from feedmill.plans.storage import cached, new_scratch_path
from feedmill.session import allow_duplicate_json_keys
from feedmill.sinks.partitioned import Table
from feedmill.sources.message_log import MESSAGE_ID_COLUMNS
from feedmill.sources.tables import read_table
from feedmill.streaming.messages import ConsumerGroup

SUBSCRIBED_FILTERS = [
    "plant/#",
    "plant/+/csv",
    "plant/velmor/+",
    "+/+/log",
    "market/+/depth",
    "market/status",
]

_PARTITION_OFFSET_COLUMNS = ["msg_partition", "msg_offset"]


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's topics and partitions with their watermarks and message counts."""
    return offsets.build_partition_catalog(
        read_table(spark, data_dir, "broker_messages")
    )


def offset_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    messages = read_table(spark, data_dir, "broker_messages")
    return offsets.compute_consumer_lag(
        messages, read_table(spark, data_dir, "consumer_commits")
    )


def consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered to the archiver group when it resumes from its committed offsets."""
    group = ConsumerGroup(spark, new_scratch_path(spark, "archiver"), "archiver")
    return group.resume(
        read_table(spark, data_dir, "broker_messages"),
        read_table(spark, data_dir, "consumer_commits"),
    )


def topic_filter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that match each wildcard subscription."""
    messages = read_table(spark, data_dir, "broker_messages").select(
        *MESSAGE_ID_COLUMNS, "msg_key", "sent_at"
    )
    return topics.fan_out(messages.distinct(), SUBSCRIBED_FILTERS)


def batch_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into batches that flush at 20 messages or one second, distributed across four workers."""
    return batching.split_into_batches(
        read_table(spark, data_dir, "broker_messages"),
        size=20,
        timeout_ms=1000,
        workers=4,
    )


def nested_flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each bond depth message into one row, with its levels and yields as array columns."""
    allow_duplicate_json_keys(spark)
    decoder = NestedJsonDecoder(
        payloads.BOND_DEPTH_SHAPE, ignored=["sender", "depth", "quotes"], as_arrays=True
    )
    flattened = decoder.decode(
        _distinct_payloads(spark, data_dir, payloads.BOND_DEPTH_TOPIC, "payload"),
        _PARTITION_OFFSET_COLUMNS,
    )
    return flattened.withColumnsRenamed(
        {name: f"{name}s" for name in ("direction", "rank", "price", "term", "rate")}
    )


def protobuf_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Protobuf tick messages into one row per item, writing malformed messages to a dead-letter table."""
    decoder = ProtobufDecoder(
        parse_descriptor_set(payloads.TICK_DESCRIPTORS),
        "Tick",
        positions={"items": "item_no"},
    )
    messages = _distinct_payloads(
        spark, data_dir, payloads.TICK_PROTO_TOPIC, "payload_bin"
    )
    output_dir = new_scratch_path(spark, "decoded-ticks")
    with cached(decoder.check(messages)) as checked:
        Table(spark, f"{output_dir}/malformed").append(decoder.failures(checked))
        return (
            Table(spark, f"{output_dir}/items")
            .append(decoder.rows(checked, _PARTITION_OFFSET_COLUMNS))
            .read()
        )


def frame_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the bytes of each captured connection in order."""
    return socket_frames.reassemble_frames(read_table(spark, data_dir, "socket_chunks"))


def socket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text lines from all captured connections, regardless of connection duration."""
    return socket_frames.extract_text_records(
        read_table(spark, data_dir, "socket_chunks")
    )


def _distinct_payloads(
    spark: SparkSession, data_dir: str, topic: str, payload_column: str
) -> DataFrame:
    messages = read_table(spark, data_dir, "broker_messages").filter(
        F.col("topic") == topic
    )
    return messages.select(*_PARTITION_OFFSET_COLUMNS, payload_column).distinct()
