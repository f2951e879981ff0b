"""Reader for the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.parallelism import spread
from feedmill.sources.tables import read_table

_SMALL_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A small table may be a single row group, so repartition it to use all cores."""
    return spread(read_table(spark, data_dir, "documents"), _SMALL_BYTES_PER_CORE)
