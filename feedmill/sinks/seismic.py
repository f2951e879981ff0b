"""Export timestamped samples as miniSEED records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.temporal import to_micros
from feedmill.functions.text_forms import is_full_match
from feedmill.plans.blocks import block_bits
from feedmill.plans.storage import materialize
from feedmill.signals.series import Series
from feedmill.signals.waveforms import Waveforms
from feedmill.sinks.partitioned import Table
from feedmill.sinks.task_files import write_files
from feedmill.sources.seismic_format import (
    RECORD_LENGTHS,
    read_records,
    read_samples,
    write_records,
)

# ASCII network, station, location and channel codes, with these maximum lengths.
_SID_PATTERN = r"\.".join(rf"[\x00-\x7f&&[^.]]{{0,{width}}}" for width in (2, 5, 2, 3))
_SAMPLE_TYPES = ("tinyint", "smallint", "int", "float", "double")


def pack_records(waveforms: Waveforms, record_length: int = 512) -> DataFrame:
    """Encode each run with a valid sid as ``records``, one row per chunk starting at ``offset``.

    Records are self-contained, so the chunks of a long run are packed in parallel.
    """
    if record_length not in RECORD_LENGTHS:
        raise ValueError(
            f"the record length must be a power of two from {RECORD_LENGTHS[0]} to {RECORD_LENGTHS[-1]}"
        )
    if dict(waveforms.samples.dtypes)["amplitude"] not in _SAMPLE_TYPES:
        raise TypeError(f"amplitudes must be one of {', '.join(_SAMPLE_TYPES)}")
    step = waveforms.step

    @F.arrow_udf("binary")
    def pack_chunks(sids: pa.Array, starts: pa.Array, chunks: pa.Array) -> pa.Array:
        rows = zip(sids.to_pylist(), starts.to_pylist(), chunks)
        packed = [
            write_records(sid, start, step, chunk.values.to_numpy(), record_length)
            for sid, start, chunk in rows
        ]
        return pa.array(packed, pa.binary())

    runs = waveforms.runs()
    aligned_runs = Series(runs.segments.filter(_is_packable()), runs.keys).aligned(
        1 << block_bits(runs.segments)
    )
    records = pack_chunks(
        "sid", to_micros(waveforms.time_of(F.col("offset"))), "values"
    )
    return aligned_runs.segments.select(
        *runs.keys, "length", "offset", records.alias("records")
    )


def save_records(
    waveforms: Waveforms, folder: str, report: Table, record_length: int = 512
) -> DataFrame:
    """Write and return the output of :func:`pack_records`, logging null samples and rejected runs to ``report``."""
    packed_df = materialize(pack_records(waveforms, record_length), "packed-records")
    sorted_df = packed_df.sortWithinPartitions("sid", "run_start", "offset").select(
        "records"
    )
    write_files(
        sorted_df,
        folder,
        ".mseed",
        lambda table, file: file.write(b"".join(table["records"].to_pylist())),
    )

    null_counts = (
        waveforms.samples.filter(~waveforms.is_usable())
        .groupBy("sid")
        .agg(F.count("*").alias("sample_count"))
    )
    rejected_df = waveforms.runs().segments.filter(
        ~_is_packable() & (F.col("offset") == 0)
    )
    rejected_df = rejected_df.select(
        "sid", "run_start", F.col("length").alias("sample_count")
    )
    rejected_df = rejected_df.withColumn("problem", F.lit("bad_sid"))
    report.append(
        rejected_df.unionByName(
            null_counts.withColumn("problem", F.lit("null_sample")),
            allowMissingColumns=True,
        )
    )
    return packed_df


def group_records_by_run(packed_df: DataFrame, waveforms: Waveforms) -> DataFrame:
    """Concatenate each run's records and compute the count and sum of its decoded integer samples."""

    @F.arrow_udf("array<bigint>")
    def compute_sample_totals(chunks: pa.Array) -> pa.Array:
        samples = (
            np.concatenate(list(read_samples(list(read_records(chunk)))))
            for chunk in chunks.to_pylist()
        )
        return pa.array(
            [[len(values), int(values.sum())] for values in samples],
            pa.list_(pa.int64()),
        )

    totals = F.col("totals")
    return (
        packed_df.withColumn("totals", compute_sample_totals("records"))
        .groupBy(
            "sid", "run_start", waveforms.time_of(F.col("length") - 1).alias("run_end")
        )
        .agg(
            F.sum(totals[0]).alias("sample_count"),
            F.sum(totals[1]).alias("amplitude_sum"),
            F.expr("listagg(records) WITHIN GROUP (ORDER BY `offset`)").alias(
                "records"
            ),
        )
    )


def _is_packable() -> Column:
    return is_full_match(F.col("sid"), _SID_PATTERN)
