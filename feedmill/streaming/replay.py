"""Replay a stored table through a streaming job that requires ordered input."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from feedmill.plans.storage import SharedPath, new_scratch_path
from feedmill.sources.tables import stream_files
from feedmill.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

_MIN_BATCHES = 2


def replay_in_order(
    df: DataFrame,
    order: Sequence[str],
    job_factory: Callable[[DataFrame], Job],
    rows_per_file: int = 1 << 22,
) -> Job:
    """Range-partition ``df`` into files and replay them in order, in batches of one file per core.

    A failure only requires reprocessing one batch. Small tables are also split into multiple batches. The file source
    cannot do the batching itself because it reads files in the order their write tasks happened to finish.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession, "replay")
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = max(df.count() // (rows_per_file * num_cores) + 1, _MIN_BATCHES)
    df.repartitionByRange(num_batches * num_cores, *order).write.parquet(
        f"{scratch_dir}/sorted"
    )
    SharedPath(spark, f"{scratch_dir}/due/_README").write_text(
        "The files that the job has been handed so far.\n"
    )
    job = job_factory(stream_files(spark, f"{scratch_dir}/due", df.schema))

    part_files = [
        name
        for name in SharedPath(spark, f"{scratch_dir}/sorted").children()
        if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    files_per_batch = max(-(-len(part_files) // num_batches), 1)
    for start in range(0, len(part_files), files_per_batch):
        for name in part_files[start : start + files_per_batch]:
            SharedPath(spark, f"{scratch_dir}/sorted/{name}").publish_as(
                SharedPath(spark, f"{scratch_dir}/due/{name}")
            )
        job.run()
    return job
