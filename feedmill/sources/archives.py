"""List and safely extract zip archives and gzip files stored as objects."""

from __future__ import annotations

import gzip
import hashlib
import io
import shutil
import zipfile
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.storage import SharedPath
from feedmill.sinks.task_files import atomic_file
from feedmill.sources.objects import (
    DecodeResult,
    Piece,
    UnreadableObjectError,
    decode_objects,
    parsing,
)

_UTF8_NAME_FLAG = 0x800
_LONGEST_SEGMENT = 255


def open_archive(
    content: bytes, password: str | None = None
) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]:
    """Open a zip archive and return it with its file entries in stored order."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    archive.setpassword(password.encode() if password else None)
    return archive, [
        entry for entry in archive.infolist() if not entry.orig_filename.endswith("/")
    ]


def archive_folder(object_key: str) -> str:
    """Return a human-readable directory name that is unique to the object key."""
    return f"{quote(object_key, safe='')[:200]}-{hashlib.sha256(object_key.encode()).hexdigest()[:16]}"


def extract_archives(
    objects: DataFrame,
    folder: str | None,
    *,
    name_encoding: str = "gbk",
    password: str | None = None,
    on_file: Callable[[str], None] | None = None,
) -> DecodeResult:
    """List each archive's files, and extract them under ``folder`` unless it is None.

    Each archive is fully validated before extraction. To prevent path traversal, entries that point outside
    the archive's directory are listed but never written. ``on_file`` is called on the executor with the path
    of each extracted file; a retried task rewrites the same files and calls it again.
    """
    root = folder and SharedPath(objects.sparkSession, folder).qualified()

    def decode(key: str, content: bytes) -> Iterator[Piece]:
        with parsing():
            archive, entries = open_archive(content, password)
            digests = [
                hashlib.file_digest(archive.open(entry), "sha256").hexdigest()
                for entry in entries
            ]
        names = [_decode_entry_name(entry, name_encoding) for entry in entries]
        paths = list(_safe_relative_paths(names)) if root else [None] * len(names)
        for entry, path in zip(entries, paths):
            if path is not None:
                target = f"{root}/{archive_folder(key)}/{path}"
                with archive.open(entry) as source_file, atomic_file(
                    target
                ) as target_file:
                    shutil.copyfileobj(source_file, target_file)
                if on_file:
                    on_file(target)
        yield {
            "entry_no": list(range(len(entries))),
            "entry_name": names,
            "size_bytes": [entry.file_size for entry in entries],
            "sha256": digests,
            "extracted": [path is not None for path in paths],
        }

    schema = "entry_no int, entry_name string, size_bytes bigint, sha256 string, extracted boolean"
    return decode_objects(objects, decode, schema)


def gunzip_objects(objects: DataFrame) -> DecodeResult:
    """Decompress each gzip object's ``content`` and strip ``.gz`` from its key. Failures keep their original key."""

    def decode(_key: str, content: bytes) -> Iterator[Piece]:
        if not content:
            raise UnreadableObjectError("the packed object is empty")
        with parsing():
            yield {"content": gzip.decompress(content)}

    key = F.col("object_key")
    output_key = F.when(
        F.col("error").isNull(), F.regexp_replace(key, r"\.gz\z", "")
    ).otherwise(key)
    return DecodeResult(
        decode_objects(objects, decode, "content binary").outcomes.withColumn(
            "object_key", output_key
        )
    )


def _decode_entry_name(entry: zipfile.ZipInfo, encoding: str) -> str:
    if entry.flag_bits & _UTF8_NAME_FLAG:
        return entry.orig_filename
    return entry.orig_filename.encode("cp437").decode(encoding, errors="replace")


def _safe_relative_paths(names: list[str]) -> Iterator[str | None]:
    """Yield each entry's output path: None for path traversal, ``~entry-<index>`` for a conflicting or invalid name."""
    files, folders = set(), set()
    for index, name in enumerate(names):
        segments = [segment for segment in name.split("/") if segment not in ("", ".")]
        if name.startswith("/") or ".." in segments:
            yield None
            continue
        *parents, path = accumulate(
            segments or [""], lambda parent, segment: f"{parent}/{segment}"
        )
        is_invalid = (
            not path
            or "\0" in path
            or any(len(segment.encode()) > _LONGEST_SEGMENT for segment in segments)
        )
        if (
            is_invalid
            or path.startswith("~entry-")
            or path in files
            or path in folders
            or files.intersection(parents)
        ):
            parents, path = [], f"~entry-{index}"
        files.add(path)
        folders.update(parents)
        yield path
