"""Increase parallelism for small inputs that Spark would run in only a few tasks. Large inputs are left unchanged."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SMALLEST_TASK_BYTES = 2 << 20
_USUAL_TASK_BYTES = 64 << 20


def spread(
    df: DataFrame, threshold_bytes_per_core: int = _USUAL_TASK_BYTES
) -> DataFrame:
    """Repartition a small scan across all cores before expensive work, since all of its rows may be in one row group."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _estimate_bytes_per_core(df) >= threshold_bytes_per_core
        or _is_repartitioned_by_key(df)
        else df.repartition(cores)
    )


def get_partition_size_settings(df: DataFrame) -> dict[str, str]:
    """Return an AQE advisory partition size that lets a rebalance split skewed partitions even in a small input.

    A user-configured size is never overridden.
    """
    if df.sparkSession.conf.get(_PARTITION_SIZE_KEY, None):
        return {}
    return {
        _PARTITION_SIZE_KEY: str(
            min(
                max(_estimate_bytes_per_core(df), _SMALLEST_TASK_BYTES),
                _USUAL_TASK_BYTES,
            )
        )
    }


def _is_repartitioned_by_key(df: DataFrame) -> bool:
    """Return whether ``df`` was repartitioned by key with an explicit partition count, then only projected or filtered."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        node.nodeName() == "RepartitionByExpression"
        and node.optNumPartitions().isDefined()
    )


def _estimate_bytes_per_core(df: DataFrame) -> int:
    """Estimate bytes per core from optimizer statistics, without scanning the data.

    Join sizes are heavily overestimated, so the estimate is capped at the total size of the plan's leaves.
    """

    def get_size_bytes(node: JavaObject) -> int:
        return int(str(node.stats().sizeInBytes()))

    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    estimate = min(
        get_size_bytes(plan),
        sum(get_size_bytes(leaves.apply(i)) for i in range(leaves.size())),
    )
    return estimate // df.sparkSession.sparkContext.defaultParallelism
