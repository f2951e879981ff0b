"""Bulk load delimited text from plain, gzip and zip objects. Loading is all-or-nothing for each object.

Python only decompresses the text and streams it in line-aligned chunks. Splitting, validation and
casting run as Spark expressions over those chunks, so a large object is parsed by many tasks.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum
from typing import IO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.encodings import decode_utf8
from feedmill.functions.text_forms import split_literal
from feedmill.functions.types import struct_type
from feedmill.operators.decoders import cast_fields
from feedmill.plans.storage import materialize
from feedmill.sinks.partitioned import Table, Transform
from feedmill.sources.archives import open_archive
from feedmill.sources.objects import (
    NO_CONTENT_ERROR,
    Piece,
    UnreadableObjectError,
    decode_objects,
    parsing,
)

MAX_SKIP_ROWS = 1024

_EMPTY_ARCHIVE_ERROR = "the archive holds no file"


class LoadError(IntEnum):
    """Error codes used in load reports."""

    NONE = 0
    NOT_PARSED = 2
    NOT_DOWNLOADED = 3
    NOT_UNPACKED = 4
    NO_FILE = 5


@dataclass(frozen=True)
class TextFormat:
    """Format options for unquoted, delimited UTF-8 text. The first ``skip_rows`` lines of each file are skipped."""

    schema: Mapping[str, str]
    delimiter: str = ","
    array_delimiter: str = "|"
    skip_rows: int = 0
    chunk_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        struct_type(self.schema)
        if not 0 <= self.skip_rows <= MAX_SKIP_ROWS:
            raise ValueError(f"skip_rows must be between 0 and {MAX_SKIP_ROWS}")
        if (
            not self.delimiter
            or not self.array_delimiter
            or self.delimiter == self.array_delimiter
        ):
            raise ValueError("field and array delimiters must be non-empty and differ")


def load_report(objects: DataFrame, text_format: TextFormat) -> DataFrame:
    """Dry-run a load and return each object's :class:`LoadError` code, error message and row count."""
    return _build_load_report(_validate_chunks(objects, text_format))


def load_text_objects(
    objects: DataFrame,
    text_format: TextFormat,
    table: Table,
    report_table: Table,
    *,
    keys: Sequence[str] | DataFrame | None = None,
    transform: Transform | None = None,
) -> Table:
    """Append the rows of all valid objects to ``table``, and one status row per object to ``report_table``.

    ``keys`` restricts the load to a list or single-column DataFrame of keys, for example to retry failed objects.
    Keys missing from the store are reported as ``NOT_DOWNLOADED``.
    """
    if keys is not None:
        objects = _select_requested_objects(objects, keys)
    chunks = materialize(_validate_chunks(objects, text_format), "text-chunks")
    fields = _number_lines(chunks).withColumn(
        "fields", split_literal(F.col("line"), text_format.delimiter)
    )
    typed_columns = cast_fields(
        F.col("fields"), text_format.schema, text_format.array_delimiter
    )
    table.append(
        fields.select("object_key", "file_no", "row_no", *typed_columns), transform
    )
    report_table.append(_build_load_report(chunks))
    return table


def _select_requested_objects(
    objects: DataFrame, keys: Sequence[str] | DataFrame
) -> DataFrame:
    if isinstance(keys, DataFrame):
        keys = keys.toDF("object_key")
        matched = objects.join(keys, "object_key", "left_semi")
    else:
        matched = objects.filter(F.col("object_key").isin(list(keys)))
        keys = objects.sparkSession.createDataFrame(zip(keys), "object_key string")
    return matched.unionByName(
        keys.subtract(objects.select("object_key")), allowMissingColumns=True
    )


def _number_lines(chunks: DataFrame) -> DataFrame:
    """Explode the chunks of valid objects into lines, numbered within each file by ``row_no``.

    The window functions process one metadata row per chunk. Only chunks of failed objects or with a nonzero
    row offset need the result, so when those are few, Spark broadcasts them and avoids shuffling the text.
    """
    file_key = ["object_key", "file_no"]
    chunk_key = ["object_key", "file_no", "chunk_no"]
    object_window = Window.partitionBy("object_key")
    file_window = Window.partitionBy(*file_key).orderBy("chunk_no")
    chunk_metadata = chunks.select(
        *chunk_key,
        (F.count("error_code").over(object_window) > 0).alias("failed"),
        (F.sum("line_count").over(file_window) - F.col("line_count")).alias(
            "first_row"
        ),
    )
    overrides = materialize(
        chunk_metadata.filter(F.col("failed") | (F.col("first_row") > 0)),
        "unusual-chunks",
    )
    valid = (
        chunks.join(overrides, chunk_key, "left")
        .fillna({"failed": False, "first_row": 0})
        .filter(~F.col("failed"))
    )
    lines = valid.select(
        *file_key, "first_row", F.posexplode("lines").alias("place", "line")
    )
    return lines.select(
        *file_key, (F.col("first_row") + F.col("place")).alias("row_no"), "line"
    )


def _validate_chunks(objects: DataFrame, text_format: TextFormat) -> DataFrame:
    def extract_chunks(key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            for file_no, file in enumerate(_open_files(key, content)):
                for chunk_no, text in enumerate(_read_chunks(file, text_format)):
                    yield {"file_no": file_no, "chunk_no": chunk_no, "text": text}

    chunks = decode_objects(
        objects, extract_chunks, "file_no int, chunk_no int, text binary"
    ).outcomes
    skip_rows = F.when(F.col("chunk_no") == 0, text_format.skip_rows).otherwise(0)
    all_lines = F.split(decode_utf8(F.col("text")), "\r?\n", -1)
    with_lines = chunks.withColumn(
        "lines", F.filter(all_lines, lambda line, i: (i >= skip_rows) & (line != ""))
    )
    lines = F.col("lines")
    error = F.col("error")
    width = len(text_format.schema)
    malformed = F.exists(
        lines, lambda line: F.size(split_literal(line, text_format.delimiter)) != width
    )
    parse_error = F.when(lines.isNull(), "a file is not UTF-8").when(
        malformed, f"a line does not have {width} fields"
    )
    error_code = (
        F.when(error == NO_CONTENT_ERROR, LoadError.NOT_DOWNLOADED.value)
        .when(error == _EMPTY_ARCHIVE_ERROR, LoadError.NO_FILE.value)
        .when(error.isNotNull(), LoadError.NOT_UNPACKED.value)
        .when(F.col("error_info").isNotNull(), LoadError.NOT_PARSED.value)
    )
    checked = with_lines.withColumns(
        {
            "error_info": F.coalesce(error, parse_error),
            "line_count": F.array_size(lines),
        }
    )
    return checked.withColumn("error_code", error_code).drop("text", "error")


def _build_load_report(chunks: DataFrame) -> DataFrame:
    # Decompression errors take precedence over parse errors and have higher codes, so take the maximum.
    max_error = F.max(F.struct("error_code", "error_info"))
    return chunks.groupBy("object_key").agg(
        F.coalesce(max_error["error_code"], F.lit(LoadError.NONE.value)).alias(
            "error_code"
        ),
        max_error["error_info"].alias("error_info"),
        F.when(max_error["error_code"].isNull(), F.sum("line_count"))
        .otherwise(0)
        .alias("rows_loaded"),
    )


def _open_files(key: str, content: bytes) -> Iterator[IO[bytes]]:
    if key.endswith((".zip", ".gz")) and not content:
        raise UnreadableObjectError("the packed object is empty")
    if key.endswith(".zip"):
        archive, entries = open_archive(content)
        if not entries:
            raise UnreadableObjectError(_EMPTY_ARCHIVE_ERROR)
        yield from map(archive.open, entries)
    else:
        yield (
            gzip.GzipFile(fileobj=io.BytesIO(content))
            if key.endswith(".gz")
            else io.BytesIO(content)
        )


def _read_chunks(file: IO[bytes], text_format: TextFormat) -> Iterator[bytes]:
    """Yield line-aligned chunks. The first chunk contains all header lines to skip and is yielded even if empty."""
    header = b"".join(file.readline() for _ in range(text_format.skip_rows))
    yield header + file.read(text_format.chunk_bytes) + file.readline()
    while text := file.read(text_format.chunk_bytes):
        yield text + file.readline()
