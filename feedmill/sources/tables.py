"""Batch and streaming readers for named Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.plans.storage import SharedPath

BATCH_BYTES_PER_CORE = 256 << 20

# By default, Spark ignores files more than a week older than the newest one, which could skip backfilled files.
_NO_AGE_LIMIT = "1000000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream. If no batch size is set, each micro-batch reads all pending files."""
    if files_per_batch is not None and bytes_per_batch is not None:
        raise ValueError("give the batch size in files or in bytes, not both")
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).option(
        "maxFileAge", _NO_AGE_LIMIT
    )
    for option, size in (
        ("maxFilesPerTrigger", files_per_batch),
        ("maxBytesPerTrigger", bytes_per_batch),
    ):
        if size is not None:
            if size < 1:
                raise ValueError(f"the batch size must be positive, not {size}")
            reader = reader.option(option, size)
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so convert a single file's path to a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, scaling the micro-batch size with the cluster's default parallelism."""
    bytes_per_batch = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_files(
        spark, table_path(data_dir, name), bytes_per_batch=bytes_per_batch
    )
