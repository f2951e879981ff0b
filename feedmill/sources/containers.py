"""Scientific containers held as objects: MAT files of level 5, and HDF5 files where ``h5py`` is installed.

A container holds named arrays. A vector loads as a column and a matrix as an array column with one
of its rows per table row; a field of a compound HDF5 dataset is named ``dataset/field``.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.types import Schema, arrow_type_name, convert_arrow, struct_type
from feedmill.sources.columnar_formats import checked_slice
from feedmill.sources.objects import (
    DecodeResult,
    Piece,
    UnreadableObjectError,
    decode_objects,
    parsing,
)

_HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"

# The numbers that the MAT format gives to storage types, and to the classes of arrays.
_MAT_STORAGE = {
    1: "i1",
    2: "u1",
    3: "i2",
    4: "u2",
    5: "i4",
    6: "u4",
    7: "f4",
    9: "f8",
    12: "i8",
    13: "u8",
}
_MAT_TEXT_STORAGE = {
    1: "latin-1",
    2: "latin-1",
    4: "utf-16",
    16: "utf-8",
    17: "utf-16",
    18: "utf-32",
}
_MAT_CLASSES = {
    6: "f8",
    7: "f4",
    8: "i1",
    9: "u1",
    10: "i2",
    11: "u2",
    12: "i4",
    13: "u4",
    14: "i8",
    15: "u8",
}
_MAT_CHAR_CLASS = 4
_MAT_MATRIX = 14
_MAT_COMPRESSED = 15
_MAT_LOGICAL, _MAT_COMPLEX = 0x200, 0x800


class _UnsupportedArray(NamedTuple):
    """An array of a kind that does not load."""

    shape: tuple[int, ...]


def list_datasets(objects: DataFrame) -> DecodeResult:
    """The arrays of each container, with their dimensions and the type that they load as, VOID if none."""

    def decode(_key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            arrays = _read_arrays(content)
            types = list(map(_type_name, arrays.values()))
        yield {
            "dataset": list(arrays),
            "dims": [list(array.shape) for array in arrays.values()],
            "type_name": types,
        }

    return decode_objects(
        objects,
        decode,
        "dataset string, dims array<bigint>, type_name string",
        isolated=True,
    )


def load_datasets(
    objects: DataFrame, schema: Schema, start_row: int = 0, row_count: int | None = None
) -> DecodeResult:
    """A range of rows of equally long arrays, side by side and in the schema's types, with their ``row_no``.

    NaN, infinities and the lowest value of the stored type are missing values and become null before
    any change of type. A container that lacks an array, or whose values do not fit, fails as a whole.
    """
    fields = struct_type(schema)
    rows = checked_slice(start_row, row_count)
    wanted = to_arrow_schema(fields)

    def decode(_key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            arrays = _read_arrays(content)
            if missing := [name for name in wanted.names if name not in arrays]:
                raise UnreadableObjectError(f"the container has no arrays {missing}")
            if refused := [
                name
                for name in wanted.names
                if isinstance(arrays[name], _UnsupportedArray)
            ]:
                raise UnreadableObjectError(
                    f"the arrays {refused} are complex, sparse, cells or structs"
                )
            lengths = {len(arrays[name]) for name in wanted.names}
            if len(lengths) > 1:
                raise UnreadableObjectError(
                    f"the arrays differ in length: {sorted(lengths)}"
                )
            columns = {
                field.name: convert_arrow(
                    _to_arrow_array(arrays[field.name][rows]), field.type
                )
                for field in wanted
            }
        yield {"row_no": np.arange(lengths.pop())[rows], **columns}

    return decode_objects(
        objects,
        decode,
        StructType([*StructType.fromDDL("row_no bigint"), *fields]),
        isolated=True,
    )


def to_mat_bytes(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Numeric vectors and matrices as a compressed MAT file."""

    def element(kind: int, data: bytes) -> bytes:
        return struct.pack("<II", kind, len(data)) + data + bytes(-len(data) % 8)

    storages = {code: number for number, code in _MAT_STORAGE.items()}
    classes = {code: number for number, code in _MAT_CLASSES.items()}
    parts = [b"MATLAB 5.0 MAT-file".ljust(116), bytes(8), b"\x00\x01IM"]
    for name, array in arrays.items():
        code = "u1" if array.dtype == bool else array.dtype.str[1:]
        flags = classes[code] | (_MAT_LOGICAL if array.dtype == bool else 0)
        matrix = [
            element(storages["u4"], struct.pack("<II", flags, 0)),
            element(storages["i4"], struct.pack("<ii", *(*array.shape, 1)[:2])),
            element(storages["i1"], name.encode()),
            element(storages[code], array.astype(f"<{code}").tobytes(order="F")),
        ]
        packed = zlib.compress(element(_MAT_MATRIX, b"".join(matrix)))
        parts += [struct.pack("<II", _MAT_COMPRESSED, len(packed)), packed]
    return b"".join(parts)


def _type_name(array: np.ndarray | _UnsupportedArray) -> str:
    return (
        "VOID"
        if isinstance(array, _UnsupportedArray)
        else arrow_type_name(pa.array(np.ravel(array[:0])).type)
    )


def _read_arrays(content: bytes) -> dict[str, np.ndarray | _UnsupportedArray]:
    is_hdf5 = _HDF5_SIGNATURE in (content[:8], content[512:520])
    return dict(_read_hdf5_arrays(content) if is_hdf5 else _read_mat_arrays(content))


def _read_hdf5_arrays(content: bytes) -> Iterator[tuple[str, np.ndarray]]:
    try:
        import h5py
    except ImportError as missing:
        raise UnreadableObjectError("reading HDF5 needs the h5py package") from missing
    file = h5py.File(io.BytesIO(content), "r")
    names = []
    file.visit(names.append)
    for name in names:
        node = file[name]
        if isinstance(node, h5py.Dataset) and node.ndim:
            fields = node.dtype.names
            yield from (
                [(f"{name}/{field}", node[field]) for field in fields]
                if fields
                else [(name, node)]
            )


def _read_mat_arrays(
    content: bytes,
) -> Iterator[tuple[str, np.ndarray | _UnsupportedArray]]:
    """All arrays by name; only the real numeric, logical and character ones come with their values."""
    order = {b"IM": "<", b"MI": ">"}.get(content[126:128])
    if order is None:
        raise UnreadableObjectError("the object is neither a MAT nor an HDF5 file")
    for kind, data in _iter_mat_elements(memoryview(content)[128:], order):
        if kind == _MAT_COMPRESSED:
            [(kind, data)] = _iter_mat_elements(
                memoryview(zlib.decompress(data)), order
            )
        if kind != _MAT_MATRIX or not data:
            continue
        (_, flags), (dims_kind, dims), (_, name), *parts = _iter_mat_elements(
            data, order
        )
        if _MAT_STORAGE.get(dims_kind) != "i4":
            # An opaque object has no dimensions, and its name comes in their place.
            dims, name = b"", dims
        (flags,), shape = struct.unpack_from(f"{order}I", flags), np.frombuffer(
            dims, f"{order}i4"
        )
        if flags & _MAT_COMPLEX or flags & 0xFF not in (*_MAT_CLASSES, _MAT_CHAR_CLASS):
            yield str(name, "utf-8"), _UnsupportedArray(tuple(shape.tolist()))
            continue
        [(storage, stored)] = parts
        if flags & 0xFF == _MAT_CHAR_CLASS and storage in _MAT_TEXT_STORAGE:
            encoding = _MAT_TEXT_STORAGE[storage]
            text = str(
                stored,
                encoding
                + {"<": "-le", ">": "-be"}[order] * (encoding in ("utf-16", "utf-32")),
            )
            yield str(name, "utf-8"), np.array(
                [text[row :: shape[0]].rstrip() for row in range(shape[0])], dtype=str
            )
        elif flags & 0xFF in _MAT_CLASSES and storage in _MAT_STORAGE:
            values = np.frombuffer(stored, order + _MAT_STORAGE[storage]).reshape(
                shape, order="F"
            )
            values = values.astype(
                bool if flags & _MAT_LOGICAL else _MAT_CLASSES[flags & 0xFF]
            )
            yield str(name, "utf-8"), (
                values[:, 0] if values.shape[1:] == (1,) else values
            )
        else:
            raise UnreadableObjectError(
                f"an array has the unknown storage type {storage}"
            )


def _iter_mat_elements(
    data: memoryview, order: str
) -> Iterator[tuple[int, memoryview]]:
    while data:
        kind, size = struct.unpack_from(f"{order}II", data)
        if kind >> 16:
            yield kind & 0xFFFF, data[4 : 4 + (kind >> 16)]
            data = data[8:]
        elif 8 + size > len(data):
            raise UnreadableObjectError("the MAT file is cut short")
        else:
            yield kind, data[8 : 8 + size]
            data = data[8 + size + (0 if kind == _MAT_COMPRESSED else -size % 8) :]


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    flat = np.ravel(values).astype(values.dtype.newbyteorder("="))
    if flat.dtype.kind == "f":
        missing = ~np.isfinite(flat) | (flat == np.finfo(flat.dtype).min)
    else:
        missing = flat == np.iinfo(flat.dtype).min if flat.dtype.kind == "i" else None
    cells = pa.array(flat, mask=missing)
    if values.ndim == 1:
        return cells
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * int(np.prod(values.shape[1:])),
        cells,
    )
