"""Distributed file listing and reading for object stores. Spark's built-in reader skips empty and hidden files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.plans.arrow_groups import coalesce_batches
from feedmill.plans.storage import materialize
from feedmill.sinks.task_files import resolve_uri

_ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``object_key``, ``size_bytes`` and ``modified_ns`` of every file under ``root``.

    ``root`` must be a URI with a trailing slash. The tree is traversed breadth-first, with each level's
    directories distributed across tasks.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = resolve_uri(root)
        for folder in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            infos = file_system.get_file_info(fs.FileSelector(root_path + folder))
            rows = [
                (
                    f.path[len(root_path) :],
                    f.type == fs.FileType.Directory,
                    f.size,
                    f.mtime_ns,
                )
                for f in infos
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    levels = []
    folders = spark.range(1).select(F.lit("").alias("object_key"))
    while not folders.isEmpty():
        repartitioned = folders.repartition(spark.sparkContext.defaultParallelism)
        levels.append(
            materialize(
                repartitioned.mapInArrow(list_entries, _ENTRY_SCHEMA), "listing"
            )
        )
        folders = levels[-1].where("is_folder").select("object_key")
    return reduce(DataFrame.union, levels).where("not is_folder").drop("is_folder")


def file_content(root: str, object_key: Column) -> Column:
    """Return a listed file's bytes, or null if it no longer exists. Each task buffers only a few MB at a time."""

    @F.arrow_udf("binary")
    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, folder = resolve_uri(root)
        contents = (
            _read_content(file_system, folder + key)
            for keys in batches
            for key in keys.to_pylist()
        )
        return (batch["content"] for batch in coalesce_batches(contents))

    return fetch(object_key)


def _read_content(file_system: fs.FileSystem, path: str) -> pa.RecordBatch:
    try:
        with file_system.open_input_file(path) as file:
            content = file.read()
    except FileNotFoundError:
        content = None
    return pa.record_batch({"content": pa.array([content], pa.binary())})
