"""A common reader interface for Parquet, ORC and Feather files.

Each file exposes a schema and independently readable pieces: row groups, stripes or record batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import orc

from feedmill.functions.types import convert_arrow


class ColumnarFile(ABC):
    schema: pa.Schema
    piece_count: int

    @abstractmethod
    def read(self, piece_no: int, columns: Sequence[str]) -> pa.Table:
        """Read the given columns of one piece without type conversion."""

    def piece_rows(self, piece_no: int) -> int:
        return self.read(piece_no, self.schema.names[:1]).num_rows

    def read_as(self, piece_no: int, target_schema: pa.Schema) -> pa.Table:
        """Read one piece and cast it to ``target_schema``, filling missing columns with nulls."""
        table = self.read(
            piece_no,
            [name for name in target_schema.names if name in self.schema.names]
            or self.schema.names[:1],
        )
        table.validate(full=True)
        columns = [
            (
                convert_arrow(table[field.name], field.type)
                if field.name in table.column_names
                else pa.nulls(table.num_rows, field.type)
            )
            for field in target_schema
        ]
        return pa.Table.from_arrays(columns, schema=target_schema)


class ParquetFile(ColumnarFile):
    def __init__(self, source: pa.NativeFile):
        self._file = pq.ParquetFile(source, page_checksum_verification=True)
        self.schema, self.piece_count = (
            self._file.schema_arrow,
            self._file.num_row_groups,
        )

    def read(self, piece_no: int, columns: Sequence[str]) -> pa.Table:
        return self._file.read_row_group(piece_no, list(columns), use_threads=False)

    def piece_rows(self, piece_no: int) -> int:
        return self._file.metadata.row_group(piece_no).num_rows


class OrcFile(ColumnarFile):
    def __init__(self, source: pa.NativeFile):
        self._file = orc.ORCFile(source)
        self.schema, self.piece_count = self._file.schema, self._file.nstripes

    def read(self, piece_no: int, columns: Sequence[str]) -> pa.Table:
        return pa.table(self._file.read_stripe(piece_no, list(columns)))


class FeatherFile(ColumnarFile):
    def __init__(self, source: pa.NativeFile):
        self._source = source
        reader = pa.ipc.open_file(source)
        self.schema = reader.schema
        self.piece_count = reader.num_record_batches

    def read(self, piece_no: int, columns: Sequence[str]) -> pa.Table:
        field_indices = [self.schema.names.index(name) for name in columns]
        options = pa.ipc.IpcReadOptions(
            included_fields=field_indices, use_threads=False
        )
        return pa.table(
            pa.ipc.open_file(self._source, options=options).get_batch(piece_no)
        )


FORMATS: dict[str, type[ColumnarFile]] = {
    "parquet": ParquetFile,
    "orc": OrcFile,
    "feather": FeatherFile,
}


def get_format(name: str) -> type[ColumnarFile]:
    if name not in FORMATS:
        raise ValueError(
            f"unknown file format {name!r}; use one of {', '.join(FORMATS)}"
        )
    return FORMATS[name]


def checked_slice(start: int, count: int | None) -> slice:
    """Build a slice from a non-negative start and count. A count of ``None`` leaves it open-ended."""
    if start < 0 or (count is not None and count < 0):
        raise ValueError("the start and the count of a range must not be negative")
    return slice(start, None if count is None else start + count)
