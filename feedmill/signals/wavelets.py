"""Haar wavelet transform for collections of series.

Each level pads an odd-length series with its last value and maps each pair (a, b) to the approximation
(a + b) / sqrt(2) and the detail (a - b) / sqrt(2). Pairs never straddle a multiple of a power of two, so the
first levels of a long series run independently on aligned chunks, and only their approximations feed later levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.temporal import integer_divide
from feedmill.plans.arrow_groups import list_element_indices, run_element_indices
from feedmill.plans.blocks import block_bits
from feedmill.plans.storage import materialize
from feedmill.signals.series import Series, map_arrays, task_bits

_SQRT_2 = math.sqrt(2)
_COEFFICIENT_SCHEMA = "coefficient double, step_no int, is_detail boolean, k bigint"


def decompose(series: Series) -> DataFrame:
    """Return the detail coefficients of every level and the final approximation coefficient.

    Each row has the keys, the series ``length``, the 1-based level ``step_no``, ``band``, ``k`` and ``coefficient``.
    """
    with_length = Series(
        series.segments.withColumn("samples", F.col("length")),
        [*series.keys, "samples"],
    )
    band = F.when(F.col("is_detail"), "detail").otherwise("approx").alias("band")
    bands = _decompose_all_levels(with_length)
    return bands.select(
        *series.keys,
        F.col("samples").alias("length"),
        "step_no",
        band,
        "k",
        "coefficient",
    )


def reconstruct(bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invert :func:`decompose`, returning one ``value`` per ``position``. Missing details are treated as zero.

    An approximation is added over its whole span. A detail is added to the first half and subtracted from the
    second. A coefficient that spans several chunks is replicated to each of them.
    """
    width = 1 << block_bits(bands)
    span = F.pow(F.lit(2), "step_no").cast("bigint")
    first_pos = F.col("k") * span
    last_pos = F.least((F.col("k") + 1) * span, "length") - 1
    chunk_terms = bands.select(
        *keys,
        "length",
        F.explode(
            F.sequence(
                integer_divide(first_pos, width), integer_divide(last_pos, width)
            )
        ).alias("slab"),
        first_pos.alias("first"),
        span.alias("span"),
        (F.col("coefficient") / F.sqrt(span)).alias("early"),
        (F.col("band") == "detail").alias("flips"),
    )

    def sum_terms(chunks: pa.RecordBatch) -> pa.RecordBatch:
        chunk_starts = chunks["slab"].to_numpy() * width
        sizes = np.minimum(chunks["length"].to_numpy() - chunk_starts, width)
        parent_idx, _ = list_element_indices(chunks["terms"])
        span_starts, spans, amplitudes, is_detail = (
            field.to_numpy(False) for field in chunks["terms"].flatten().flatten()
        )
        clipped_starts = np.maximum(span_starts, chunk_starts[parent_idx])
        counts = (
            np.minimum(span_starts + spans, (chunk_starts + sizes)[parent_idx])
            - clipped_starts
        )
        shifts = sizes.cumsum() - sizes - chunk_starts
        values = np.zeros(sizes.sum())
        for span_length in np.unique(spans):
            term_idx, offset = run_element_indices(counts * (spans == span_length))
            position = clipped_starts[term_idx] + offset
            is_negated = is_detail[term_idx] & (
                position - span_starts[term_idx] >= span_length // 2
            )
            values += np.bincount(
                position + shifts[parent_idx[term_idx]],
                np.where(is_negated, -1, 1) * amplitudes[term_idx],
                len(values),
            )
        chunk_idx, offset = run_element_indices(sizes)
        points = (
            chunks.select(list(keys))
            .take(chunk_idx)
            .append_column("position", chunk_starts[chunk_idx] + offset)
        )
        return points.append_column("value", values)

    def reconstruct_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Reconstruct about one chunk's worth of values at a time, batching short series into shared NumPy calls."""
        for batch in filter(len, batches):
            _, offsets = np.unique(
                np.minimum(batch["length"].to_numpy(), width).cumsum() // width,
                return_index=True,
            )
            yield from (
                sum_terms(batch[start:stop])
                for start, stop in pairwise([*offsets, len(batch)])
            )

    terms = F.collect_list(F.struct("first", "span", "early", "flips")).alias("terms")
    schema = f"{bands.select(*keys).schema.toDDL()}, position bigint, value double"
    return (
        chunk_terms.groupBy(*keys, "length", "slab")
        .agg(terms)
        .mapInArrow(reconstruct_partition, schema)
    )


def denoise(series: Series, threshold: float) -> DataFrame:
    """Return each ``value`` and its ``denoised`` form, soft-thresholding the details of a single-level transform."""
    if threshold < 0:
        raise ValueError("the threshold must not be negative")
    chunks = series.aligned(1 << block_bits(series.segments)).segments
    points = chunks.select("*", F.posexplode("values").alias("index", "value"))
    points = points.withColumn("position", F.col("offset") + F.col("index"))
    value = F.col("value").cast("double")
    paired_value = F.coalesce(F.get("values", F.col("index").bitwiseXOR(1)), value)
    approximation = (value + paired_value) / _SQRT_2
    detail = (value - paired_value) / _SQRT_2
    thresholded = F.signum(detail) * F.greatest(F.abs(detail) - threshold, F.lit(0.0))
    return points.select(
        *series.keys,
        "position",
        "value",
        ((approximation + thresholded) / _SQRT_2).alias("denoised"),
    )


def _decompose_all_levels(series: Series) -> DataFrame:
    def transform_chunks(chunks: Series, steps: int | None) -> DataFrame:
        coefficients = map_arrays(
            F.col("values"), partial(_haar_transform, steps=steps), _COEFFICIENT_SCHEMA
        )
        exploded = chunks.segments.select(
            *series.keys, "length", "offset", F.inline(coefficients)
        )
        return exploded.withColumn(
            "k", F.col("k") + F.call_function("shiftright", "offset", "step_no")
        ).drop("offset")

    short_series, long_series = series.split_by_length()
    if not long_series:
        return transform_chunks(short_series, None)
    bits = task_bits(series.segments)
    fine_bands = materialize(
        transform_chunks(long_series.aligned(1 << bits), bits), "wavelet-bands"
    )
    approximations = fine_bands.filter(~F.col("is_detail")).select(
        *series.keys,
        (F.shiftright(F.col("length") - 1, bits) + 1).alias("length"),
        F.col("k").alias("offset"),
        F.array("coefficient").alias("values"),
    )
    coarse_bands = _decompose_all_levels(
        Series(approximations, series.keys)
    ).withColumn("step_no", F.col("step_no") + bits)
    return (
        transform_chunks(short_series, None)
        .unionByName(fine_bands.filter("is_detail"))
        .unionByName(coarse_bands)
    )


def _haar_transform(x: np.ndarray, steps: int | None) -> dict[str, np.ndarray]:
    """Apply ``steps`` levels of the Haar transform to each row or, if ``None``, continue until one value remains."""
    bands = []
    for _ in range(steps or max((x.shape[1] - 1).bit_length(), 1)):
        x = np.hstack([x, x[:, -1:]]) if x.shape[1] % 2 else x
        bands.append((x[:, ::2] - x[:, 1::2]) / _SQRT_2)
        x = (x[:, ::2] + x[:, 1::2]) / _SQRT_2
    sizes = [band.shape[1] for band in [*bands, x]]
    return {
        "coefficient": np.hstack([*bands, x]),
        "step_no": np.repeat([*range(1, len(bands) + 1), len(bands)], sizes),
        "is_detail": np.repeat([True] * len(bands) + [False], sizes),
        "k": np.concatenate([np.arange(size) for size in sizes]),
    }
