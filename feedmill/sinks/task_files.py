"""Executor-side file I/O for formats that have no Spark connector."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from feedmill.plans.arrow_groups import coalesce_batches
from feedmill.plans.storage import SharedPath, materialize

_FILE_BYTES = 128 << 20


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to an Arrow file system and path."""
    match = re.fullmatch(r"([a-zA-Z][\w+.-]*):(?://([^/]*))?(/.*)", uri, re.DOTALL)
    scheme, authority, path = match.groups() if match else ("file", None, uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


@contextmanager
def atomic_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    temp_uri = f"{posixpath.dirname(uri)}/.draft-{uuid.uuid4().hex}"
    with create_file(temp_uri) as stream:
        yield stream
    _commit_file(temp_uri, uri)


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    write: Callable[[pa.Table, pa.NativeFile], object],
) -> None:
    """Write rows to a new directory, calling ``write`` once per file with a size-limited Arrow table.

    Tasks stage hidden files and return their names. A second job commits only the files from task
    attempts that Spark accepted, so retries and speculative execution produce no duplicate rows.
    """
    root = SharedPath(df.sparkSession, folder).qualified()
    if SharedPath(df.sparkSession, root).exists():
        raise FileExistsError(root)

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _FILE_BYTES):
            name = f"part-{uuid.uuid4().hex}{suffix}"
            with create_file(f"{root}/.{name}") as file:
                write(pa.table(batch), file)
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                _commit_file(f"{root}/.{name}", f"{root}/{name}")
            yield batch

    staged_files = materialize(
        df.mapInArrow(stage_files, "name string"), "accepted-files"
    )
    if not staged_files.mapInArrow(commit_files, "name string").count():
        with atomic_file(f"{root}/empty{suffix}") as file:
            write(to_arrow_schema(df.schema).empty_table(), file)


def _commit_file(temp_uri: str, uri: str) -> None:
    """Move a temporary file to its final path, unless another attempt of the same task already has."""
    (file_system, source), (_, target) = resolve_uri(temp_uri), resolve_uri(uri)
    try:
        file_system.move(source, target)
    except FileNotFoundError:
        if not file_system.get_file_info(target).is_file:
            raise
