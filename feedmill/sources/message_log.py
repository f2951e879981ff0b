"""Message log sources: a common schema for broker messages read from files or Kafka."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.encodings import decode_utf8
from feedmill.functions.temporal import from_micros
from feedmill.sources.tables import stream_files

PARTITION_KEY = ["topic", "msg_partition"]
MESSAGE_ID_COLUMNS = [*PARTITION_KEY, "msg_offset"]

LOG_SCHEMA = (
    "topic string, msg_partition bigint, msg_offset bigint, msg_key string, sent_at timestamp_ntz, "
    "payload string, payload_bin binary"
)


def stream_log(
    spark: SparkSession,
    path: str,
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a message log stored as Parquet files."""
    return stream_files(
        spark,
        path,
        LOG_SCHEMA,
        files_per_batch=files_per_batch,
        bytes_per_batch=bytes_per_batch,
    )


def stream_kafka(
    spark: SparkSession,
    options: Mapping[str, str],
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream Kafka topics in the message log schema. Requires Spark's Kafka connector and passes ``options`` to it."""
    reader = spark.readStream.format("kafka").options(**options)
    if messages_per_batch is not None:
        reader = reader.option("maxOffsetsPerTrigger", messages_per_batch)
    return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message log schema, with timestamps in UTC."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        decode_utf8(F.col("key")).alias("msg_key"),
        from_micros(F.unix_micros("timestamp")).alias("sent_at"),
        decode_utf8(F.col("value")).alias("payload"),
        F.col("value").alias("payload_bin"),
    )
