"""Fourier, cosine and sine transforms of many series of arbitrary length, without padding.

A series that fits in one task is transformed with a single NumPy call. Longer series are distributed across
tasks by :func:`~feedmill.signals.long_dft.long_dft`, which is added to the plan only if such a series exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.complex_numbers import magnitude
from feedmill.functions.temporal import integer_divide
from feedmill.plans.blocks import block_bits
from feedmill.signals.long_dft import long_dft
from feedmill.signals.series import Series, concat_values_ordered_by

_COMPLEX_SCHEMA = "re double, im double"


def transform(series: Series, inverse: bool = False) -> Series:
    """Compute the full DFT of real or complex series. The inverse is scaled by 1 / length."""
    short, long = series.split_by_length()
    bins = short.mapped(
        lambda z: _parts(np.fft.ifft(z) if inverse else np.fft.fft(z)), _COMPLEX_SCHEMA
    )
    return bins.union(long_dft(long, inverse)) if long else bins


def dft(points_df: DataFrame, keys: Sequence[str], inverse: bool = False) -> DataFrame:
    """Apply :func:`transform` to rows of keys, ``length``, ``position`` and ``value``. Every position is required."""
    return transform(
        Series.from_points(points_df, keys).materialized(), inverse
    ).points()


def spectrum(series: Series, rate_hz: float) -> DataFrame:
    """Compute the unscaled one-sided spectrum (bins ``k`` = 0..N/2) of real series, with frequency and magnitude."""
    short, long = series.split_by_length()
    bins = short.mapped(lambda x: _parts(np.fft.rfft(x)), _COMPLEX_SCHEMA)
    bins = bins.union(long_dft(long)) if long else bins
    k, length = F.col("position"), F.col("length")
    frequency_col = (rate_hz * k / length).alias("frequency_hz")
    magnitude_col = magnitude(F.col("value")).alias("magnitude")
    return (
        bins.points()
        .filter(2 * k <= length)
        .select(*series.keys, k.alias("k"), frequency_col, "value.*", magnitude_col)
    )


def dct(series: Series) -> DataFrame:
    """Compute the orthonormal DCT-II as the real part of the 2x oversampled spectrum, shifted by half a sample."""

    def compute_gain(k: np.ndarray, length: int) -> np.ndarray:
        return np.exp(-0.5j * np.pi * k / length) * np.sqrt(
            np.minimum(k + 1, 2) / length
        )

    def compute_bins(x: np.ndarray) -> dict[str, np.ndarray]:
        length = x.shape[1]
        return _parts(
            np.fft.rfft(x, 2 * length)[:, :length]
            * compute_gain(np.arange(length), length)
        )

    short, long = series.split_by_length()
    bins = short.mapped(compute_bins, _COMPLEX_SCHEMA)
    bins = (
        bins.union(long_dft(long, oversampling=2, gain=compute_gain)) if long else bins
    )
    points_df = bins.points().select(*series.keys, "position", "length", "value.re")
    return points_df.toDF(*series.keys, "k", "sample_count", "coefficient")


def dst(series: Series) -> DataFrame:
    """Compute the unnormalised DST-I from the imaginary part of the 2x oversampled spectrum, after prepending a zero."""

    def compute_bins(x: np.ndarray) -> dict[str, np.ndarray]:
        return _parts(np.fft.rfft(np.pad(x, [(0, 0), (1, x.shape[1] + 1)]))[:, :-1])

    short, long = series.split_by_length()
    bins = short.mapped(compute_bins, _COMPLEX_SCHEMA)
    if long:
        shifted_df = long.segments.withColumns(
            {name: F.col(name) + 1 for name in ("length", "offset")}
        )
        bins = bins.union(long_dft(Series(shifted_df, series.keys), oversampling=2))
    k = F.col("position") - 1
    return (
        bins.points()
        .filter(k >= 0)
        .select(*series.keys, k.alias("k"), (-F.col("value.im")).alias("coefficient"))
    )


def apply_frequency_response(
    series: Series, rate_hz: float, response: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Multiply each spectrum by ``response(frequency_hz)`` and invert it, returning ``value`` and ``filtered``."""

    def compute_gain(k: np.ndarray, length: int) -> np.ndarray:
        return np.asarray(
            response(rate_hz * np.where(2 * k <= length, k, k - length) / length),
            complex,
        )

    def apply_filter(x: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "value": x,
            "filtered": np.fft.ifft(
                np.fft.fft(x) * compute_gain(np.arange(x.shape[1]), x.shape[1])
            ).real,
        }

    index_cols = [*series.keys, "length", "position"]
    short, long = series.split_by_length()
    result_df = (
        short.mapped(apply_filter, "value double, filtered double")
        .points()
        .select(*index_cols, "value.*")
    )
    if not long:
        return result_df
    pairs_df = long.zipped(
        long_dft(long_dft(long, gain=compute_gain), inverse=True)
    ).points()
    return result_df.union(
        pairs_df.select(
            *index_cols, F.col("value.first").cast("double"), "value.second.re"
        )
    )


def fft2(series: Series, width: int, with_inverse: bool = False) -> DataFrame:
    """Compute the unscaled 2D FFT (``u``, ``v``, ``re``, ``im``) of each series reshaped to ``height`` x ``width``.

    The last row is zero-padded. ``with_inverse`` adds ``restored``, the real part of the inverse transform.
    """
    if width < 1:
        raise ValueError("the width must be positive")

    def compute_bins(x: np.ndarray) -> dict[str, np.ndarray]:
        bins = np.fft.fft2(_pad_and_reshape(x, width))
        restored = (
            {"restored": np.fft.ifft2(bins).real.reshape(len(x), -1)}
            if with_inverse
            else {}
        )
        return _parts(bins.reshape(len(x), -1)) | restored

    keys, position = series.keys, F.col("position")
    short, long = series.split_by_length()
    points_df = short.mapped(
        compute_bins, _COMPLEX_SCHEMA + (", restored double" if with_inverse else "")
    ).points()
    result_df = points_df.select(
        *keys,
        integer_divide(F.col("length") + width - 1, width).alias("height"),
        integer_divide(position, width).alias("u"),
        (position % width).cast("int").alias("v"),
        "value.*",
    )
    if not long:
        return result_df
    column_series = long_dft(_transform_rows_to_columns(long, width))
    if not with_inverse:
        return result_df.unionByName(_as_cells(column_series))
    column_series = column_series.materialized()
    cells_df = _as_cells(
        column_series.zipped(
            _inverse_transform_rows(long_dft(column_series, inverse=True), width)
        )
    )
    return result_df.union(
        cells_df.select(*keys, "height", "u", "v", "first.*", "second.re")
    )


def ifft2(spectrum_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invert :func:`fft2`, keeping its schema. Transform the matrix columns, which may be long, and then the rows."""
    index_cols = [F.col("height").alias("length"), F.col("u").alias("position")]
    points_df = spectrum_df.select(
        *keys, "v", *index_cols, F.struct("re", "im").alias("value")
    )
    column_series = Series.from_points(points_df, [*keys, "v"]).materialized()
    width = column_series.segments.agg(F.max("v") + 1).first()[0] or 1
    return _as_cells(
        _inverse_transform_rows(transform(column_series, inverse=True), width)
    )


def _parts(z: np.ndarray) -> dict[str, np.ndarray]:
    return {"re": z.real, "im": z.imag}


def _pad_and_reshape(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, [(0, 0), (0, -x.shape[1] % width)]).reshape(len(x), -1, width)


def _rows_per_slab(series: Series, width: int) -> int:
    return max((1 << block_bits(series.segments)) // width, 1)


def _transform_rows_to_columns(series: Series, width: int) -> Series:
    """Reshape each series to a matrix, FFT its rows one slab at a time, and return one series per column ``v``."""

    def fft_rows(x: np.ndarray) -> dict[str, np.ndarray]:
        return _parts(
            np.fft.fft(_pad_and_reshape(x, width))
            .transpose(0, 2, 1)
            .reshape(len(x), -1)
        )

    slabs_df = (
        series.aligned(_rows_per_slab(series, width) * width)
        .mapped(fft_rows, _COMPLEX_SCHEMA)
        .segments
    )
    row_unit_cols = {
        "length": integer_divide(F.col("length") + width - 1, width),
        "offset": integer_divide(F.col("offset"), width),
    }
    return _split_columns(
        Series(slabs_df.withColumns(row_unit_cols), series.keys), width
    )


def _inverse_transform_rows(column_series: Series, width: int) -> Series:
    """Apply the inverse FFT to each matrix row (across the columns ``v``), one slab of rows at a time."""

    def ifft_rows(z: np.ndarray) -> dict[str, np.ndarray]:
        return _parts(
            np.fft.ifft(z.reshape(len(z), width, -1), axis=1).reshape(len(z), -1)
        )

    keys = column_series.keys[:-1]
    segments_df = column_series.aligned(_rows_per_slab(column_series, width)).segments
    slabs_df = segments_df.groupBy(*keys, "length", "offset").agg(
        concat_values_ordered_by("v").alias("values")
    )
    return _split_columns(
        Series(slabs_df, keys).mapped(ifft_rows, _COMPLEX_SCHEMA), width
    )


def _split_columns(slabs: Series, width: int) -> Series:
    """Split column-major slabs into one series per matrix column ``v``."""
    num_rows = integer_divide(F.size("values"), width).cast("int")
    exploded_df = slabs.segments.withColumn(
        "v", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    )
    return Series(
        exploded_df.withColumn(
            "values", F.slice("values", F.col("v") * num_rows + 1, num_rows)
        ),
        [*slabs.keys, "v"],
    )


def _as_cells(column_series: Series) -> DataFrame:
    index_cols = [F.col("length").alias("height"), F.col("position").alias("u"), "v"]
    return column_series.points().select(
        *column_series.keys[:-1], *index_cols, "value.*"
    )
