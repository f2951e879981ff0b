"""Spark session creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.feedmill.blockRows"
DEFAULT_BLOCK_ROWS = 1 << 18

JSON_ALLOW_DUPLICATES_KEY = "spark.sql.variant.allowDuplicateKeys"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    JSON_ALLOW_DUPLICATES_KEY: "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All operators also work with your own session."""
    builder = SparkSession.builder.appName("feedmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys (last value wins), unless already configured. Call from jobs, never operators."""
    if spark.conf.get(JSON_ALLOW_DUPLICATES_KEY, None) is None:
        spark.conf.set(JSON_ALLOW_DUPLICATES_KEY, "true")


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches to about ``max_bytes``, unless already configured. Operators never call this.

    Spark's default is 10,000 rows or 64 MB, and every task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(max_bytes))


def get_block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per key in one task. Larger groups are split across tasks."""
    block_rows = int(spark.conf.get(BLOCK_ROWS_KEY, str(DEFAULT_BLOCK_ROWS)))
    if block_rows < 2:
        raise ValueError(f"{BLOCK_ROWS_KEY} must be at least 2, not {block_rows}")
    return block_rows


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
