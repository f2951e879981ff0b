"""Matched filters over a network of stations, where each channel has its own template, delay and weight.

Samples are grouped by sensor and time block, then joined to that sensor's traces, so there is no limit on the number
of templates. Correlations are then shuffled as arrays by template and origin-time block, and stacked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null
from feedmill.plans.arrow_groups import (
    to_list_array,
    coalesce_batches,
    list_element_indices,
)
from feedmill.plans.storage import materialize
from feedmill.signals.matched_filter import (
    compute_correlations,
    pick_peaks,
    split_with_overlap,
    find_window_starts,
)
from feedmill.signals.waveforms import Waveforms

_CELL_KEYS = ["template_id", "origin_block", "phase"]
_SEGMENT_SCHEMA = "template_id bigint, origin_block bigint, phase bigint, origin bigint, scores array<double>"


def stack_network(waveforms: Waveforms, traces: DataFrame) -> DataFrame:
    """Stack Pearson correlations into a weighted ``score`` and a ``trace_count`` per ``template_id`` and ``origin_ts``.

    Each row of ``traces`` has a ``template_id``, a ``sid``, the ``delay_ms`` from the origin to its first sample, a
    ``weight`` and a ``waveform``. It is used only if it has a delay, a finite positive weight and at least two values,
    all finite. A trace contributes 0 at origins where it does not fit within a run, and everywhere if it is constant.
    """
    usable_traces = _filter_usable_traces(traces)
    max_length = usable_traces.agg(F.max(F.size("waveform"))).first()[0] or 2
    step = waveforms.step
    pieces, bits = split_with_overlap(waveforms, max_length)
    sorted_pieces = F.sort_array(F.collect_list(F.struct("start", "values")))
    blocks = pieces.groupBy("sid", "block").agg(sorted_pieces.alias("pieces"))
    # Materialize the blocks into a plain scan so Spark can broadcast a small traces table or split a skewed sensor.
    joined = materialize(blocks, "sample-blocks").join(usable_traces, "sid")
    segments = joined.mapInArrow(
        lambda batches: coalesce_batches(_correlate(batches, step, bits)),
        _SEGMENT_SCHEMA,
    )
    return (
        segments.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
        .mapInArrow(
            partial(_stack_segments, step=step, bits=bits),
            "template_id bigint, origin_ts timestamp_ntz, trace_count bigint, score double",
        )
    )


def detect_events(
    stacks: DataFrame, networks: DataFrame, min_significance: float, separation_us: int
) -> DataFrame:
    """Pick the most significant origins from :func:`stack_network`, at most one per network within ``separation_us``.

    Stacks of few or short traces are noisier, so templates are ranked by ``significance``: the score divided by its
    template's RMS score. ``networks`` maps each ``template_id`` to its ``network``. Ties are broken by earliest
    origin, then by lowest template. A template whose scores are all 0 produces no detections.
    """
    stacks = materialize(stacks, "network-stacks")
    score = F.col("score")
    noise = (
        stacks.groupBy("template_id")
        .agg(F.sqrt(F.avg(score * score)).alias("noise"))
        .join(networks, "template_id")
    )
    normalized_scores = stacks.join(
        materialize(noise, "stack-noise"), "template_id"
    ).select(
        F.col("network").alias("station"),
        F.col("origin_ts").alias("ts"),
        F.col("template_id").alias("template"),
        F.try_divide(score, "noise").alias("score"),
        score.alias("stack"),
        "trace_count",
    )
    peaks = pick_peaks(
        normalized_scores,
        min_significance,
        separation_us,
        carried=["stack", "trace_count"],
    )
    return peaks.toDF(
        "network", "origin_ts", "template_id", "significance", "score", "trace_count"
    )


def _filter_usable_traces(traces: DataFrame) -> DataFrame:
    """Drop unusable traces and add ``share``, each trace's fraction of its template's total weight."""
    has_valid_waveform = (F.size("waveform") >= 2) & F.forall(
        "waveform", lambda x: finite_or_null(x).isNotNull()
    )
    usable = traces.filter(
        F.col("delay_ms").isNotNull()
        & (finite_or_null(F.col("weight")) > 0)
        & has_valid_waveform
    )
    with_totals = usable.join(
        usable.groupBy("template_id").agg(F.sum("weight").alias("total")), "template_id"
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    return materialize(
        with_totals.select("template_id", "sid", "delay_ms", share, "waveform"),
        "template-traces",
    )


def _correlate(
    batches: Iterator[pa.RecordBatch], step: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted correlations per block and trace, split into segments at gaps and origin block boundaries."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        piece_starts, values = row["pieces"].values.flatten()
        piece_idx, sample_idx = list_element_indices(values)
        times = piece_starts.to_numpy()[piece_idx] + sample_idx * step
        waveform = row["waveform"].values.to_numpy()
        window_starts = find_window_starts(np.diff(times) != step, len(waveform))
        window_starts = window_starts[
            times[window_starts] >> bits == row["block"].as_py()
        ]
        if not len(window_starts):
            continue
        (scores,) = compute_correlations(
            values.flatten().to_numpy().astype(np.float64),
            window_starts,
            _normalize_waveform(waveform)[None],
        )
        origins = times[window_starts] - 1000 * row["delay_ms"].as_py()
        segment_starts = np.flatnonzero(
            np.append(
                True, (np.diff(origins) != step) | (np.diff(origins >> bits) != 0)
            )
        )
        yield pa.record_batch(
            {
                "template_id": np.full(len(segment_starts), row["template_id"].as_py()),
                "origin_block": origins[segment_starts] >> bits,
                "phase": origins[segment_starts] % step,
                "origin": origins[segment_starts],
                "scores": to_list_array(scores * row["share"].as_py(), segment_starts),
            }
        )


def _normalize_waveform(waveform: np.ndarray) -> np.ndarray:
    """Return the waveform with zero mean and unit norm, or all zeros if it is constant.

    It is first rescaled by a power of two, which is exact at any gain.
    """
    scaled = np.ldexp(waveform, -np.frexp(np.abs(waveform).max())[1])
    scaled = scaled - scaled[0]
    scaled -= scaled.mean()
    return scaled / (np.linalg.norm(scaled) or 1)


def _stack_segments(
    batches: Iterator[pa.RecordBatch], step: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Sum segments sorted by ``_CELL_KEYS`` one group at a time, so memory use does not grow with the trace count."""

    def stack_group(
        key: tuple[int, int, int], segments: Iterator[pa.StructScalar]
    ) -> pa.RecordBatch:
        template_id, block, phase = key
        first_slot = (block << bits) // step
        sums = np.zeros((1 << bits) // step + 2)
        counts = np.zeros((1 << bits) // step + 2, np.int64)
        for segment in segments:
            scores = segment["scores"].values.to_numpy()
            start = segment["origin"].as_py() // step - first_slot
            sums[start : start + len(scores)] += scores
            counts[start : start + len(scores)] += 1
        slots = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "template_id": np.full(len(slots), template_id),
                "origin_ts": ((first_slot + slots) * step + phase).astype(
                    "datetime64[us]"
                ),
                "trace_count": counts[slots],
                "score": sums[slots].clip(-1, 1),
            }
        )

    rows = (row for batch in batches for row in batch.to_struct_array())
    groups = groupby(rows, lambda row: tuple(row[name].as_py() for name in _CELL_KEYS))
    return coalesce_batches(stack_group(key, segments) for key, segments in groups)
