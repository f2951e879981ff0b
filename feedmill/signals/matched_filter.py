"""Event detection in continuous waveforms by normalised cross-correlation with templates.

Correlation and peak picking both need only a short time window. Data is therefore partitioned into time blocks
that overlap their neighbours by a few rows, and a full run never has to be assembled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.temporal import to_micros
from feedmill.plans.arrow_groups import (
    group_start_mask,
    list_element_indices,
    to_sorted_batch,
)
from feedmill.signals.waveforms import Waveforms

_CELLS_PER_PRODUCT = 1 << 18
_PEAK_BLOCK_BITS = 26


def stack_correlations(
    waveforms: Waveforms,
    templates: Mapping[int, Sequence[float]],
    station: Column,
    weight: Column,
) -> DataFrame:
    """Compute ``score``, the weighted mean Pearson correlation over channels, per ``station``, ``template`` and ``ts``.

    ``station`` and ``weight`` are expressions over ``sid``. A channel contributes wherever the full template
    fits within one of its runs. A constant window has a correlation of 0.
    """
    lengths = {len(template) for template in templates.values()}
    if (
        len(lengths) != 1
        or min(lengths) < 2
        or any(np.ptp(template) == 0 for template in templates.values())
    ):
        raise ValueError("templates must be equally long and not constant")
    unit_templates = np.array(list(templates.values()), dtype=np.float64)
    unit_templates -= unit_templates.mean(axis=1, keepdims=True)
    unit_templates /= np.linalg.norm(unit_templates, axis=1, keepdims=True)
    template_ids = np.array(list(templates), dtype=np.int32)
    step = waveforms.step
    overlapping_pieces, bits = split_with_overlap(waveforms, unit_templates.shape[1])

    def stack_channels(group: pa.Table) -> pa.Table:
        pieces = to_sorted_batch(group, ["sid", "start"])
        piece_idx, sample_idx = list_element_indices(pieces["values"])
        times = pieces["start"].to_numpy()[piece_idx] + sample_idx * step
        weights = pieces["weight"].to_numpy()[piece_idx]
        channel_ids = group_start_mask(pieces, ["sid"]).cumsum()[piece_idx]
        values = pieces["values"].flatten().to_numpy()
        starts = find_window_starts(
            (np.diff(times) != step) | (np.diff(channel_ids) != 0),
            unit_templates.shape[1],
        )
        starts = starts[times[starts] >> bits == group["block"][0].as_py()]
        scores = compute_correlations(values.astype(np.float64), starts, unit_templates)
        unique_times, time_idx = np.unique(times[starts], return_inverse=True)
        total_weight = np.bincount(time_idx, weights[starts])
        return pa.table(
            {
                "station": pa.repeat(
                    group["station"][0], len(unique_times) * len(template_ids)
                ),
                "template": np.repeat(template_ids, len(unique_times)),
                "ts": np.tile(unique_times, len(template_ids)).astype("datetime64[us]"),
                "channel_count": np.tile(
                    np.bincount(time_idx), len(template_ids)
                ).astype(np.int32),
                "score": np.ravel(
                    [
                        np.bincount(time_idx, row * weights[starts]) / total_weight
                        for row in scores
                    ]
                ),
            }
        )

    return (
        overlapping_pieces.withColumns(
            {"station": station, "weight": weight.cast("double")}
        )
        .select("block", "station", "sid", "weight", "start", "values")
        .groupBy("block", "station")
        .applyInArrow(
            stack_channels,
            "station string, template int, ts timestamp_ntz, channel_count int, score double",
        )
    )


def split_with_overlap(
    waveforms: Waveforms, window_length: int
) -> tuple[DataFrame, int]:
    """Split waveforms into pieces so that each ``block`` covers every window that starts in it.

    ``window_length`` is in samples. Returns the pieces and log2 of the block duration in microseconds.
    """
    overlap_us = (window_length - 1) * waveforms.step
    bits = max(waveforms.block_span_bits, overlap_us.bit_length())
    # If a piece starts within the previous block's overlap, replicate its leading samples to that block.
    source_block = F.col("block")
    values = F.col("values")
    target_block = F.explode(
        F.sequence(F.shiftright(F.col("start") - overlap_us, bits), source_block)
    )
    target_values = F.when(F.col("target") == source_block, values).otherwise(
        F.slice(values, 1, window_length)
    )
    pieces = waveforms.pieces(bits).withColumn("target", target_block)
    return (
        pieces.select(
            "sid",
            F.col("target").alias("block"),
            "start",
            target_values.alias("values"),
        ),
        bits,
    )


def pick_peaks(
    scores: DataFrame,
    threshold: float,
    separation_us: int,
    decimals: int = 6,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the scores of at least ``threshold`` that are their station's maximum within ``separation_us``.

    Scores are rounded to ``decimals`` places. Ties are broken by earliest time, then by lowest template.
    Scores below the threshold cannot suppress a peak, so they are filtered out before the shuffle.
    The ``carried`` columns are passed through to the output.
    """
    score, micros = F.col("score"), F.col("micros")
    bits = max(_PEAK_BLOCK_BITS, separation_us.bit_length())
    rounded_score = F.when(
        score >= threshold - 10.0**-decimals, F.round(score, decimals)
    )
    candidates = scores.withColumn("score", rounded_score).filter(score >= threshold)
    target_blocks = F.sequence(
        F.shiftright(micros - separation_us, bits),
        F.shiftright(micros + separation_us, bits),
    )
    peak_window = (
        Window.partitionBy("station", "block")
        .orderBy(micros)
        .rangeBetween(-separation_us, separation_us)
    )
    sort_key = F.struct(-score, micros, F.col("template"))
    return (
        candidates.withColumn("micros", to_micros(F.col("ts")))
        .withColumn("block", F.explode(target_blocks))
        .withColumn("is_best", F.min(sort_key).over(peak_window) == sort_key)
        .filter(F.col("is_best") & (F.col("block") == F.shiftright(micros, bits)))
        .select("station", "ts", "template", "score", *carried)
    )


def find_window_starts(breaks: np.ndarray, window_length: int) -> np.ndarray:
    """Return the start index of every window of ``window_length`` samples that lies within a single run.

    ``breaks[i]`` is true if there is a run boundary between samples ``i`` and ``i + 1``.
    """
    run_ids = np.cumsum(np.r_[False, breaks])
    end_run_ids = run_ids[window_length - 1 :]
    return np.flatnonzero(end_run_ids == run_ids[: len(end_run_ids)])


def compute_correlations(
    values: np.ndarray, starts: np.ndarray, templates: np.ndarray
) -> np.ndarray:
    """Correlate each of the zero-mean, unit-norm ``templates`` with the windows at ``starts``.

    Centring each window, rather than using running sums, preserves precision for a weak signal on a large DC offset.
    """
    scores = np.zeros((len(templates), len(starts)))
    chunk_size = max(_CELLS_PER_PRODUCT // templates.shape[1], 1)
    for offset in range(0, len(starts), chunk_size):
        windows = sliding_window_view(values, templates.shape[1])[
            starts[offset : offset + chunk_size]
        ]
        windows -= windows[:, :1].copy()
        windows -= windows.mean(axis=1, keepdims=True)
        norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        np.divide(
            templates @ windows.T,
            norms,
            out=scores[:, offset : offset + chunk_size],
            where=norms > 0,
        )
    return scores.clip(-1, 1)
