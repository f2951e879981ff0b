"""Exports to Parquet, ORC, Feather, MAT and compressed CSV. Exports never write to an existing directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import feather
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.functions.missing import NULL_SENTINELS
from feedmill.sinks.task_files import write_files
from feedmill.sources.containers import to_mat_bytes

PARQUET_COMPRESSIONS = ("snappy", "gzip", "zstd")
ORC_COMPRESSIONS = ("snappy", "zlib", "zstd")
FEATHER_COMPRESSIONS = ("uncompressed", "lz4", "zstd")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def save_parquet(rows: DataFrame, folder: str, compression: str = "snappy") -> None:
    rows.write.parquet(folder, compression=_checked(compression, PARQUET_COMPRESSIONS))


def save_orc(rows: DataFrame, folder: str, compression: str = "zstd") -> None:
    rows.write.orc(folder, compression=_checked(compression, ORC_COMPRESSIONS))


def save_gzip_csv(rows: DataFrame, folder: str) -> None:
    """Write gzipped RFC 4180 CSV with a header per file. Nulls become empty fields and empty strings ``""``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    rows.write.options(**_CSV_DIALECT, **whitespace_options).csv(
        folder, compression="gzip"
    )


def read_gzip_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`save_gzip_csv`."""
    # Empty fields are read as nullValue. Use a token that matches no real value, or empty strings become null too.
    options = {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**_CSV_DIALECT, **options).csv(folder)


def save_feather(
    rows: DataFrame,
    folder: str,
    compression: str = "zstd",
    level: int | None = None,
    dictionary_columns: Sequence[str] = (),
) -> None:
    """Write Feather V2 files, each with its own dictionaries so that it can be read independently."""
    compression = _checked(compression, FEATHER_COMPRESSIONS)
    if level is not None and not 1 <= level <= _max_compression_level(compression):
        raise ValueError(f"{compression} has no compression level {level}")
    if unknown := [name for name in dictionary_columns if name not in rows.columns]:
        raise ValueError(f"unknown dictionary columns {unknown}")

    def write_table(table: pa.Table, file: pa.NativeFile) -> None:
        for name in dictionary_columns:
            table = table.set_column(
                table.column_names.index(name), name, table[name].dictionary_encode()
            )
        feather.write_feather(table, file, compression, level)

    write_files(rows, folder, ".feather", write_table)


def to_mat_objects(
    rows: DataFrame, object_key: Column, order: Sequence[str]
) -> DataFrame:
    """Serialize numeric columns to one MAT file per ``object_key``. Each key's rows must fit in a single file.

    MAT does not support nulls, so they are written as their type's sentinel value.
    """
    if non_numeric := [
        field.name for field in rows.schema if field.dataType not in NULL_SENTINELS
    ]:
        raise TypeError(f"columns {non_numeric} are not numeric")
    sentinels = {field.name: NULL_SENTINELS[field.dataType] for field in rows.schema}

    def serialize_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in order])
        content = to_mat_bytes(
            {
                name: table[name].fill_null(sentinel).to_numpy()
                for name, sentinel in sentinels.items()
            }
        )
        return pa.table({"object_key": table["object_key"][:1], "content": [content]})

    grouped = rows.withColumn("object_key", object_key).groupBy("object_key")
    return grouped.applyInArrow(serialize_group, "object_key string, content binary")


def _checked(compression: str, supported: Sequence[str]) -> str:
    if compression.lower() not in supported:
        raise ValueError(
            f"unknown compression {compression!r}; use one of {', '.join(supported)}"
        )
    return compression.lower()


def _max_compression_level(compression: str) -> int:
    return (
        0
        if compression == "uncompressed"
        else pa.Codec.maximum_compression_level(compression)
    )
