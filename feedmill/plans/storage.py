"""Shared storage for intermediate tables, and file utilities for any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from feedmill.session import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A cache that is read only a few times is not worth compressing, and its small partitions may be coalesced.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Only paths created by this process may be deleted.
_registered_dirs: set[str] = set()
_scoped_scratch_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "scoped_scratch", default=None
)


class SharedPath:
    """A path on a file system that the session is configured for: local, HDFS, S3 and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically on every executor."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self)

    def publish_as(self, target: SharedPath) -> None:
        """Commit a completed file or directory by renaming it to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.qualified())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.qualified()} to {target.qualified()}")
        if self.qualified() in _registered_dirs:
            _registered_dirs.remove(self.qualified())
            _registered_dirs.add(target.qualified())

    def move_to(self, target: SharedPath) -> None:
        """Move a directory to ``target``, or resume an interrupted move."""
        if not target.exists():
            self.publish_as(target)
        elif not self.is_file():
            for name in self.children():
                self._child(name).move_to(target._child(name))

    def claim(self) -> Self:
        """Register the path as owned by this process. The path must not exist yet."""
        if self.exists():
            raise FileExistsError(self.qualified())
        _registered_dirs.add(self.qualified())
        return self

    def discard(self) -> None:
        """Delete the path only if this process registered it with :meth:`claim`."""
        if self.qualified() in _registered_dirs:
            _registered_dirs.remove(self.qualified())
            self._fs.delete(self._path, True)

    def _child(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.qualified()}/{name}")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that goes when the session does.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = SharedPath(spark, f"file:{tempfile.mkdtemp(prefix='feedmill-')}")
    _remove_at_exit(temp_dir)
    sc.setCheckpointDir(temp_dir.qualified())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/feedmill-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory, so the data survives executor loss.

    Later reads benefit from column pruning, and the planner sees the actual data size when it
    decides whether a join side is small enough to broadcast. The files are deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, f"scratch/{label}")
    if (scratch_paths := _scoped_scratch_paths.get()) is None:
        _remove_at_exit(SharedPath(spark, path))
    else:
        scratch_paths.append(SharedPath(spark, path).claim())
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this context."""
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            path.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for multiple writes. Lineage is preserved, so lost blocks are recomputed."""
    with session_settings(rows.sparkSession, _TEMP_CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def _remove_at_exit(owned_dir: SharedPath) -> None:
    owned_dir._fs.deleteOnExit(owned_dir._path)
