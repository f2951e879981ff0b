"""Decode miniSEED objects into DataFrames of records and timestamped samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.temporal import from_micros
from feedmill.sources.objects import (
    DecodeResult,
    Piece,
    UnreadableObjectError,
    decode_objects,
)
from feedmill.sources.seismic_format import read_records, read_samples

_HEADER_FIELDS = {
    "record_no": "int",
    "byte_offset": "bigint",
    "record_length": "int",
    "encoding": "int",
    "sid": "string",
    "start_micros": "bigint",
    "sample_rate": "double",
    "sample_count": "int",
}
_RECORDS_PER_PIECE = 1024


def decode_records(objects: DataFrame, with_samples: bool = True) -> DecodeResult:
    """Decode objects into one row per record, optionally including ``samples``.

    Decoding of an object stops at its first invalid record, which is reported as a failure.
    """
    columns = _HEADER_FIELDS | ({"samples": "array<double>"} if with_samples else {})

    def decode(_key: str, content: bytes) -> Iterator[Piece]:
        record_numbers = count()
        for records in _iter_batches(read_records(content)):
            for samples in _iter_batches(
                read_samples(records) if with_samples else [None] * len(records)
            ):
                rows = [
                    (next(record_numbers), *record[:-1], values)
                    for record, values in zip(records, samples)
                ]
                yield dict(zip(columns, map(list, zip(*rows))))

    return decode_objects(
        objects,
        decode,
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
    )


def _iter_batches(items: Iterable) -> Iterator[list]:
    """Yield items in batches, flushing any partial batch before re-raising :class:`UnreadableObjectError`."""
    batch = []
    try:
        for item in items:
            batch.append(item)
            if len(batch) == _RECORDS_PER_PIECE:
                yield batch
                batch = []
    except UnreadableObjectError:
        yield from filter(None, [batch])
        raise
    yield from filter(None, [batch])


def sample_time(sample_no: Column) -> Column:
    """Return the timestamp of a sample within a record, rounded to the nearest microsecond."""
    elapsed_micros = F.floor(F.try_divide(sample_no * 1e6, F.col("sample_rate")) + 0.5)
    return from_micros(F.col("start_micros") + elapsed_micros)


def build_record_index(objects: DataFrame) -> DataFrame:
    """Return all record headers, each with the expected start time of the next record assuming no gap."""
    headers = decode_records(objects, with_samples=False).rows()
    headers = headers.withColumn("next_time", sample_time(F.col("sample_count")))
    timestamped = headers.withColumn("start_micros", from_micros(F.col("start_micros")))
    return timestamped.withColumnRenamed("start_micros", "start_time")


def timed_samples(records: DataFrame) -> DataFrame:
    """Explode decoded records into one timestamped row per sample."""
    samples = records.select(
        "*", F.posexplode("samples").alias("sample_no", "amplitude")
    )
    timestamp = sample_time(F.col("sample_no")).alias("ts")
    return samples.select(
        "object_key", "record_no", "sample_no", "sid", timestamp, "amplitude"
    )
