"""Message publishing: serialize rows, batch them into payloads and append them to a log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.json_values import format_json_object
from feedmill.functions.temporal import from_micros, integer_divide
from feedmill.functions.text_forms import format_text
from feedmill.functions.types import column, validate_schema, struct_type
from feedmill.plans.scans import number_rows
from feedmill.plans.storage import materialize
from feedmill.sinks.partitioned import Table

ENCODINGS = ("auto", "json", "plain")


@dataclass(frozen=True)
class CsvPublisher:
    """Serializes rows of a fixed schema as unquoted CSV, with ``batch_size`` rows per message.

    ``formats`` maps column names to :func:`format_text` patterns. Nulls become empty fields.
    """

    schema: Mapping[str, str]
    formats: Mapping[str, str] = field(default_factory=dict)
    delimiter: str = ","
    row_delimiter: str = ";"
    batch_size: int = 100

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("the batch size must be positive")
        if unknown := [name for name in self.formats if name not in self.schema]:
            raise ValueError(f"formats for unknown columns {unknown}")

    def line(self) -> Column:
        fields = [
            format_text(column(name), type_name, self.formats.get(name))
            for name, type_name in self.schema.items()
        ]
        return F.concat(
            F.array_join(F.array(*fields), self.delimiter, ""),
            F.lit(self.row_delimiter),
        )

    def messages(
        self, df: DataFrame, order: Sequence[str], distinct: bool = False
    ) -> DataFrame:
        """Batch rows (the schema's columns plus ``topic``) into messages. ``order`` must be unique per topic.

        With ``distinct``, rows are deduplicated on the topic and ``order`` columns.
        """
        validate_schema(
            df.drop("topic").schema, struct_type(self.schema), "the publisher"
        )
        numbered_df = number_rows(df, ["topic"], order, "_row_no", distinct)
        lines = F.sort_array(
            F.collect_list(F.struct("_row_no", self.line().alias("line")))
        )["line"]
        return numbered_df.groupBy(
            "topic",
            integer_divide(F.col("_row_no"), self.batch_size).alias("msg_offset"),
        ).agg(
            F.lit(None).cast("string").alias("msg_key"),
            F.array_join(lines, "").alias("payload"),
            F.count("*").cast("int").alias("row_count"),
        )


def encode(encoding: str, values: Mapping[str, tuple[Column, str]]) -> Column:
    """Encode ``{name: (value, type name)}`` as a JSON object or plain text; ``auto`` uses plain for a single value."""
    if encoding.lower() not in ENCODINGS:
        raise ValueError(
            f"unknown encoding {encoding!r}; use one of {', '.join(ENCODINGS)}"
        )
    if encoding.lower() == "json" or (encoding.lower() == "auto" and len(values) != 1):
        return format_json_object(values)
    if len(values) != 1:
        raise ValueError("the plain encoding takes exactly one value")
    return format_text(*next(iter(values.values())))


def to_row_messages(
    df: DataFrame, offset: str, key: str, payloads: Mapping[str, Column]
) -> DataFrame:
    """Build one keyed message per row and topic in ``payloads``, with offsets from the unique column ``offset``."""
    metadata = {
        "msg_offset": F.col(offset),
        "msg_key": F.col(key),
        "row_count": F.lit(1),
    }
    encoded_df = df.select(
        *[value.alias(name) for name, value in {**metadata, **payloads}.items()]
    )
    return encoded_df.unpivot(
        list(metadata), list(map(column, payloads)), "topic", "payload"
    )


def publish(messages: DataFrame, log: Table, keep_offsets: bool = False) -> Table:
    """Append messages to a log that subscribers can read, with the current UTC timestamp.

    Offsets continue from each topic's end offset, since subscribers would drop a reused one as a redelivery.
    Use ``keep_offsets`` when the offsets are IDs that are never reused.
    """
    if log.exists() and not keep_offsets:
        end_offsets = materialize(
            log.read().groupBy("topic").agg((F.max("msg_offset") + 1).alias("end")),
            "topic-ends",
        )
        offset = F.col("msg_offset") + F.coalesce("end", F.lit(0))
        messages = messages.join(end_offsets, "topic", "left").withColumn(
            "msg_offset", offset
        )
    return log.append(
        to_log_entries(messages.withColumn("msg_partition", F.lit(0)), "row_count")
    )


def to_log_entries(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert text or binary messages to the log schema plus ``extra_columns``, setting ``sent_at`` to now."""
    is_text = "payload" in messages.columns
    return messages.select(
        "topic",
        F.col("msg_partition").cast("bigint"),
        F.col("msg_offset").cast("bigint"),
        "msg_key",
        from_micros(F.unix_micros(F.current_timestamp())).alias("sent_at"),
        "payload" if is_text else F.lit(None).cast("string").alias("payload"),
        F.lit(None).cast("binary").alias("payload_bin") if is_text else "payload_bin",
        *extra_columns,
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that ``write.format("kafka")`` expects."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )
