"""Columnar files held as objects: loading them, cataloguing them and working piece by piece."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.types import Schema, arrow_type_name, struct_type
from feedmill.sources.columnar_formats import ColumnarFile, checked_slice, get_format
from feedmill.sources.objects import DecodeResult, Piece, decode_objects, parsing

_UNNAMED_INDEX = re.compile(r"__index_level_\d+__")


def load_objects(
    objects: DataFrame, schema: Schema, columns: Sequence[str] | None = None
) -> DecodeResult:
    """The rows of each file with their ``row_no``, in the schema or a subset of it. A file loads wholly or not."""
    schema = dict(schema)
    if unknown := [name for name in columns or () if name not in schema]:
        raise ValueError(f"unknown columns {unknown}; the schema has {list(schema)}")
    fields = struct_type({name: schema[name] for name in columns or schema})
    wanted = to_arrow_schema(fields)

    def decode(key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            table = _read_all_pieces(_open(key, content), wanted)
        yield {
            "row_no": np.arange(table.num_rows),
            **dict(zip(wanted.names, table.columns)),
        }

    return decode_objects(
        objects,
        decode,
        StructType([*StructType.fromDDL("row_no bigint"), *fields]),
        isolated=True,
    )


def load_frames(objects: DataFrame, schema: Schema) -> DecodeResult:
    """Files saved by pandas, with each row's index restored as ``index_names`` and ``index_values``."""
    fields = struct_type(schema)
    wanted = to_arrow_schema(fields)

    def decode(key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            file = _open(key, content)
            table = _read_all_pieces(file, wanted)
            levels = [
                _read_index_level(file, entry, table.num_rows)
                for entry in _read_index_metadata(file)
            ]
            yield {
                "row_no": np.arange(table.num_rows),
                "index_names": _levels_to_list_array(
                    [pa.repeat(name, table.num_rows) for name, _ in levels],
                    table.num_rows,
                ),
                "index_values": _levels_to_list_array(
                    [values for _, values in levels], table.num_rows
                ),
                **dict(zip(wanted.names, table.columns)),
            }

    index = StructType.fromDDL(
        "row_no bigint, index_names array<string>, index_values array<string>"
    )
    return decode_objects(objects, decode, StructType([*index, *fields]), isolated=True)


def schema_catalog(objects: DataFrame) -> DecodeResult:
    """One row per stored column of each file, with the type it loads as and the file's dimensions."""

    def decode(key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            file = _open(key, content)
            yield {
                "column_no": list(range(len(file.schema))),
                "column_name": file.schema.names,
                "type_name": [arrow_type_name(stored) for stored in file.schema.types],
                "row_count": np.int64(
                    sum(map(file.piece_rows, range(file.piece_count)))
                ),
                "column_count": len(file.schema),
            }

    schema = "column_no int, column_name string, type_name string, row_count bigint, column_count int"
    return decode_objects(objects, decode, schema, isolated=True)


def map_reduce_pieces(
    objects: DataFrame,
    inputs: Schema,
    map_piece: Callable[[pa.Table], Mapping[str, Any]],
    outputs: Schema,
    reduce_file: Mapping[str, Callable[[Column], Column]],
    *,
    first_group: int = 0,
    group_count: int | None = None,
) -> DataFrame:
    """One row per row group with what ``map_piece`` makes of its ``inputs`` columns.

    ``reduce_file`` gives outputs an aggregate function, whose result over the file's groups is added
    as ``file_<output>``.
    """
    chosen = checked_slice(first_group, group_count)
    wanted = to_arrow_schema(struct_type(inputs))

    def decode(key: str, content: bytes) -> list[Piece]:
        with parsing():
            file = _open(key, content)
            sizes = [file.piece_rows(group) for group in range(file.piece_count)]
        first_rows, results = np.cumsum([0, *sizes]), []
        for group in range(file.piece_count)[chosen]:
            with parsing():
                table = file.read_as(group, wanted)
            mapped = {name: [value] for name, value in map_piece(table).items()}
            results.append(
                {
                    "group_no": group,
                    "first_row": first_rows[group],
                    "row_count": sizes[group],
                    **mapped,
                }
            )
        return results

    place = StructType.fromDDL("group_no int, first_row bigint, row_count bigint")
    schema = StructType([*place, *struct_type(outputs)])
    per_file = Window.partitionBy("object_key")
    reduced = {
        f"file_{name}": reduce(F.col(name)).over(per_file)
        for name, reduce in reduce_file.items()
    }
    return (
        decode_objects(objects, decode, schema, isolated=True)
        .rows()
        .withColumns(reduced)
    )


def _open(key: str, content: bytes) -> ColumnarFile:
    return get_format(key.rpartition(".")[2])(pa.BufferReader(content))


def _read_all_pieces(file: ColumnarFile, wanted: pa.Schema) -> pa.Table:
    pieces = [file.read_as(piece, wanted) for piece in range(file.piece_count)]
    return pa.concat_tables(pieces) if pieces else wanted.empty_table()


def _read_index_metadata(file: ColumnarFile) -> list[str | dict]:
    return (
        json.loads((file.schema.metadata or {}).get(b"pandas", "{}")).get(
            "index_columns"
        )
        or []
    )


def _read_index_level(
    file: ColumnarFile, entry: str | dict, row_count: int
) -> tuple[str, pa.Array]:
    """The name and the values, as text, of a stored index column or of a range."""
    if isinstance(entry, dict):
        name = entry.get("name")
        values = pa.array(
            entry.get("start", 0) + entry.get("step", 1) * np.arange(row_count)
        )
    else:
        name = entry
        values = _read_all_pieces(file, pa.schema({entry: pa.string()}))[
            entry
        ].combine_chunks()
    if len(values) != row_count:
        raise ValueError(f"the index has {len(values)} rows and the frame {row_count}")
    is_unnamed = name is None or _UNNAMED_INDEX.fullmatch(str(name))
    return "index" if is_unnamed else str(name), values.cast(pa.string())


def _levels_to_list_array(levels: list[pa.Array], row_count: int) -> pa.Array:
    by_row = (
        np.arange(row_count * len(levels)).reshape(len(levels), row_count).T.ravel()
    )
    values = pa.concat_arrays([pa.array([], pa.string()), *levels]).take(by_row)
    return pa.ListArray.from_arrays(
        np.arange(row_count + 1, dtype=np.int32) * len(levels), values
    )
