"""Read Parquet, ORC and Feather files from a file system, in full or by row and piece range.

A piece is a row group, stripe or record batch. Schemas are merged across files, and conflicting
column types raise an error.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from feedmill.functions.temporal import micros_to_interval
from feedmill.functions.types import (
    Schema,
    column,
    arrow_to_spark_type,
    select_and_cast,
    struct_type,
    type_name,
)
from feedmill.sinks.partitioned import Table, Transform
from feedmill.sinks.task_files import open_file
from feedmill.sources.columnar_formats import checked_slice, get_format

POSITION_COLUMNS = ["file_path", "piece_no", "row_no"]
MAX_SCHEMAS = 1000

_POSITION_SCHEMA = "file_path string, piece_no int, row_no bigint"
_PIECE_SCHEMA = (
    "file_path string, piece_no int, first_row bigint, skip bigint, take bigint"
)
_NANOSECOND_NAMES = {"timestamp[ns": "NANOTIMESTAMP", "time64[ns": "NANOTIME"}
_MICROS_PER_TICK = {pa.time32("ms"): 1000, pa.time64("us"): 1}


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Sequence[str] | None = None,
    overrides: Schema = (),
) -> DataFrame:
    """Read a file or directory, validating the selected columns and type overrides before scanning data."""
    return select_and_cast(
        _read_all(spark, path, file_format, columns)[0], columns, overrides
    )


def extract_schema(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the inferred column names and types, which can be edited and passed back as overrides."""
    df, arrow_types = _read_all(spark, path, file_format)

    def resolve_type_name(field: StructField) -> str:
        matches = (
            name
            for prefix, name in _NANOSECOND_NAMES.items()
            if str(arrow_types.get(field.name)).startswith(prefix)
        )
        return next(matches, type_name(field.dataType))

    return spark.createDataFrame(
        [(field.name, resolve_type_name(field)) for field in df.schema],
        "name string, type string",
    )


def bulk_load(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    file_format: str = "parquet",
    columns: Sequence[str] | None = None,
    overrides: Schema = (),
    transform: Transform | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> Table:
    """Read files, apply ``transform`` and append to a partitioned, sorted table, creating it if needed."""
    df = read_files(spark, source, file_format, columns, overrides)
    return Table(spark, target, partition_by, sort_by).append(df, transform)


def read_pieces(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str] | None = None,
    *,
    first_piece: int = 0,
    piece_count: int | None = None,
    start_row: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Read a range of pieces and rows from each file, adding ``file_path``, ``piece_no`` and ``row_no``.

    Pieces in range are listed on the executors and then repartitioned, so a very large file is read
    in parallel and pieces outside the range are skipped.
    """
    piece_slice = checked_slice(first_piece, piece_count)
    row_slice = checked_slice(start_row, row_count)
    return _ColumnarDataset(spark, path, file_format).rows(
        columns, piece_slice, row_slice
    )


def summarize_pieces(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str],
    summarize: Callable[[pa.Table], Mapping[str, Any]],
    output_schema: Schema,
) -> DataFrame:
    """Apply ``summarize`` to each non-empty piece on the executors, returning one row per piece.

    Each result includes the ``POSITION_COLUMNS`` of the piece's first row.
    """
    spark_schema = struct_type(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)
    dataset = _ColumnarDataset(spark, path, file_format)
    return dataset.map_pieces(
        columns,
        lambda piece: pa.Table.from_pylist([summarize(piece)], arrow_schema),
        spark_schema,
    )


def _read_all(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str] | None = None,
) -> tuple[DataFrame, dict[str, pa.DataType]]:
    """Return the files as a DataFrame, plus their Arrow types when Spark cannot infer the schema."""
    get_format(file_format)
    if file_format == "orc" or (
        file_format == "parquet" and not _has_unsupported_time_types(spark, path)
    ):
        return spark.read.format(file_format).option("mergeSchema", True).load(path), {}
    dataset = _ColumnarDataset(spark, path, file_format)
    if file_format == "feather":
        return (
            dataset.rows(columns, slice(None), slice(None)).drop(*POSITION_COLUMNS),
            dataset.stored,
        )
    # Spark cannot infer nanosecond or time-of-day types, but its native reader can scan the underlying integers.
    df = spark.read.schema(
        StructType([StructField(*pair) for pair in _scanned_types(dataset.stored)])
    ).parquet(path)
    time_scales = {
        name: _MICROS_PER_TICK[dtype]
        for name, dtype in dataset.stored.items()
        if dtype in _MICROS_PER_TICK
    }
    since_midnight = {
        name: micros_to_interval(column(name).cast("bigint") * scale)
        for name, scale in time_scales.items()
    }
    return df.withColumns(since_midnight), dataset.stored


def _has_unsupported_time_types(spark: SparkSession, path: str) -> bool:
    """Return whether the first Parquet file has nanosecond timestamp or time-of-day columns.

    If only later files contain these types, Spark rejects them on read.
    """
    files = spark.read.schema("_unused int").parquet(path)._jdf.inputFiles()
    apache = spark._jvm.org.apache
    if not len(files):
        return False
    first_path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), first_path
    )
    return bool(
        re.search(
            r"\((TIME\(|TIMESTAMP\(NANOS)",
            footer.getFileMetaData().getSchema().toString(),
        )
    )


def _scanned_types(
    arrow_types: Mapping[str, pa.DataType],
) -> Iterator[tuple[str, DataType]]:
    for name, arrow_type in arrow_types.items():
        if pa.types.is_time(arrow_type):
            yield name, IntegerType() if pa.types.is_time32(arrow_type) else LongType()
        elif pa.types.is_timestamp(arrow_type) and arrow_type.unit != "ns":
            yield name, from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
        else:
            yield name, (
                DecimalType(20, 0)
                if arrow_type == pa.uint64()
                else arrow_to_spark_type(arrow_type)
            )


class _ColumnarDataset:
    """Columnar files under a path. ``stored`` maps each column of their merged schema to its Arrow type."""

    def __init__(self, spark: SparkSession, path: str, file_format: str):
        self._open_as = reader_cls = get_format(file_format)
        self._paths = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
            .select("path")
        )

        def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
                with open_file(uri) as source:
                    schema = reader_cls(source).schema.remove_metadata()
                yield pa.record_batch(
                    {"path": [uri], "schema": [schema.serialize().to_pybytes()]}
                )

        schemas_df = (
            self._paths.mapInArrow(read_schemas, "path string, schema binary")
            .groupBy("schema")
            .agg(F.min("path"))
        )
        distinct_schemas = schemas_df.limit(MAX_SCHEMAS + 1).collect()
        if not distinct_schemas:
            raise FileNotFoundError(f"there are no files at {path}")
        if len(distinct_schemas) > MAX_SCHEMAS:
            raise ValueError(
                f"the files at {path} have more than {MAX_SCHEMAS} different schemas"
            )
        self.stored: dict[str, pa.DataType] = {}
        for schema, uri in sorted(distinct_schemas, key=lambda row: row[1]):
            for field in pa.ipc.read_schema(pa.py_buffer(schema)):
                first_type = self.stored.setdefault(field.name, field.type)
                same_spark_type = arrow_to_spark_type(
                    first_type
                ) == arrow_to_spark_type(field.type)
                if first_type != field.type and (
                    not same_spark_type
                    or any(map(pa.types.is_temporal, (first_type, field.type)))
                ):
                    raise TypeError(
                        f"column {field.name} is {field.type} in {uri} but {first_type} in other files"
                    )

    def rows(
        self, columns: Sequence[str] | None, piece_slice: slice, row_slice: slice
    ) -> DataFrame:
        return self.map_pieces(
            columns, lambda piece: piece, self._schema(columns), piece_slice, row_slice
        )

    def map_pieces(
        self,
        columns: Sequence[str] | None,
        func: Callable[[pa.Table], pa.Table],
        result_schema: StructType,
        piece_slice: slice = slice(None),
        row_slice: slice = slice(None),
    ) -> DataFrame:
        reader_cls = self._open_as
        read_schema = to_arrow_schema(self._schema(columns))
        split_schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

        def list_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
                with open_file(uri) as source:
                    file = reader_cls(source)
                    offsets = np.cumsum(
                        [0, *map(file.piece_rows, range(file.piece_count))]
                    ).tolist()
                row_range = range(offsets[-1])[row_slice]
                splits = []
                for piece_no in range(file.piece_count)[piece_slice]:
                    start = max(offsets[piece_no], row_range.start)
                    stop = min(offsets[piece_no + 1], row_range.stop)
                    if start < stop:
                        splits.append(
                            dict(
                                zip(
                                    split_schema.names,
                                    (
                                        uri,
                                        piece_no,
                                        start,
                                        start - offsets[piece_no],
                                        stop - start,
                                    ),
                                )
                            )
                        )
                yield pa.RecordBatch.from_pylist(splits, split_schema)

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for uri, piece_no, first_row, offset, length in zip(
                    *batch.to_pydict().values()
                ):
                    with open_file(uri) as source:
                        table = func(
                            reader_cls(source)
                            .read_as(piece_no, read_schema)
                            .slice(offset, length)
                        )
                    count = table.num_rows
                    positions = [
                        pa.repeat(uri, count),
                        np.full(count, piece_no, np.int32),
                        first_row + np.arange(count),
                    ]
                    yield from pa.table(
                        [*positions, *table.columns],
                        [*POSITION_COLUMNS, *table.column_names],
                    ).to_batches(1 << 16)

        num_partitions = max(
            self._paths.sparkSession.sparkContext.defaultParallelism,
            self._paths.rdd.getNumPartitions(),
        )
        output_schema = StructType(
            [*StructType.fromDDL(_POSITION_SCHEMA), *result_schema]
        )
        return (
            self._paths.mapInArrow(list_splits, _PIECE_SCHEMA)
            .repartition(num_partitions)
            .mapInArrow(read_splits, output_schema)
        )

    def _schema(self, columns: Sequence[str] | None) -> StructType:
        if unknown_columns := [
            name for name in columns or () if name not in self.stored
        ]:
            raise ValueError(
                f"unknown columns {unknown_columns}; the source has {list(self.stored)}"
            )
        return StructType(
            [
                StructField(name, arrow_to_spark_type(self.stored[name]))
                for name in columns or self.stored
            ]
        )
