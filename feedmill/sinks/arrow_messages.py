"""Convert DataFrames to and from Arrow IPC payloads, a lossless interchange format for columnar systems."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.temporal import integer_divide
from feedmill.functions.types import convert_arrow
from feedmill.plans.scans import number_rows


def to_arrow_messages(
    df: DataFrame,
    order: Sequence[str],
    batch_size: int = 8192,
    dictionary_columns: Sequence[str] = (),
) -> DataFrame:
    """Serialize the rows of each ``topic`` into messages of up to ``batch_size`` rows.

    ``df`` must have a ``topic`` column alongside its data columns. Rows are sorted by ``order``, which must be
    unique within a topic.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be positive")
    payload_columns = df.drop("topic").columns
    dictionary_positions = {
        name: payload_columns.index(name) for name in dictionary_columns
    }

    def build_message(group: pa.Table) -> pa.Table:
        payload = _serialize_payload(
            group.sort_by("_row_no").select(payload_columns), dictionary_positions
        )
        metadata = {"topic": group["topic"][:1], "msg_offset": group["_batch_no"][:1]}
        return pa.table(
            {
                **metadata,
                "payload_bin": [payload],
                "row_count": pa.array([len(group)], pa.int32()),
            }
        )

    numbered = number_rows(df, ["topic"], order, "_row_no")
    batches = numbered.withColumn(
        "_batch_no", integer_divide(F.col("_row_no"), batch_size)
    ).groupBy("topic", "_batch_no")
    messages = batches.applyInArrow(
        build_message,
        "topic string, msg_offset bigint, payload_bin binary, row_count int",
    )
    return messages.withColumn("msg_key", F.lit(None).cast("string"))


def to_arrow_payloads(
    df: DataFrame, batch_size: int = 8192, dictionary_columns: Sequence[str] = ()
) -> DataFrame:
    """Serialize rows into self-contained ``payload_bin`` values of at most ``batch_size`` rows, without a shuffle."""
    if batch_size < 1:
        raise ValueError("the batch size must be positive")
    dictionary_positions = {name: df.columns.index(name) for name in dictionary_columns}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := [
                batch.slice(start, batch_size)
                for start in range(0, batch.num_rows, batch_size)
            ]:
                payloads = [
                    _serialize_payload(chunk, dictionary_positions) for chunk in chunks
                ]
                yield pa.record_batch(
                    {"payload_bin": payloads, "row_count": list(map(len, chunks))}
                )

    return df.mapInArrow(encode, "payload_bin binary, row_count bigint")


def from_arrow_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize ``payload_bin`` values into rows with the columns and types of ``schema``."""
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["payload_bin"].drop_null()
        ):
            for decoded in pa.ipc.open_stream(payload.as_py()):
                yield pa.record_batch(
                    [
                        convert_arrow(decoded[field.name], field.type)
                        for field in arrow_schema
                    ],
                    schema=arrow_schema,
                )

    return messages.select("payload_bin").mapInArrow(decode, schema)


def _serialize_payload(
    data: pa.RecordBatch | pa.Table, dictionary_positions: dict[str, int]
) -> bytes:
    for name, position in dictionary_positions.items():
        data = data.set_column(position, name, data[name].dictionary_encode())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, data.schema) as writer:
        writer.write(data)
    return sink.getvalue().to_pybytes()
