"""Distributed discrete Fourier transform for arbitrary-length series that are too long for one task.

Bluestein's algorithm expresses a length-N transform as a convolution with a chirp, which can be padded
to a power of two. The convolution uses the four-step FFT (Bailey, 1990): reshape the values to a matrix,
transform its columns, apply twiddle factors, transform its rows, and then invert those steps. The whole
transform is therefore three grouped maps, over column strips, row bands and column strips again, with the
transposes implemented as tile shuffles. It takes O(N log N) work, and no task holds more than one strip.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.temporal import integer_divide
from feedmill.plans.arrow_groups import to_list_array, list_element_indices
from feedmill.signals.series import Series, to_numpy_array, task_bits

# Maps bin indices and the series length to a complex multiplier for each bin.
Gain = Callable[[np.ndarray, int], np.ndarray]

_LAYOUT_COLUMNS = ["height", "width", "parts"]


def long_dft(
    series: Series,
    inverse: bool = False,
    oversampling: int = 1,
    gain: Gain | None = None,
) -> Series:
    """Compute the same-length complex DFT of real or complex series. Missing positions are treated as zero.

    With ``oversampling``, return the leading bins of a transform zero-padded to that multiple of the length.
    Each bin is multiplied by ``gain``, and the inverse is scaled by 1 / length.
    """
    matrix_series = Series(
        series.segments.withColumns(_build_layout_columns(series)),
        [*series.keys, *_LAYOUT_COLUMNS],
    )
    strip_width = integer_divide(F.col("width"), F.col("parts"))
    strips_df = matrix_series.cut(strip_width).withColumn(
        "part", integer_divide(F.col("offset") % F.col("width"), strip_width)
    )

    group_cols = ["part", *matrix_series.keys, "length"]
    fft = _FourStepFft(group_cols[1:], inverse, oversampling, gain)
    group_ddl = strips_df.select(*group_cols).schema.toDDL()
    tile_schema = f"{group_ddl}, source bigint, tile binary"
    segment_schema = (
        f"{group_ddl}, offset bigint, values array<struct<re: double, im: double>>"
    )
    bands_df = strips_df.groupBy(*group_cols).applyInArrow(
        lambda strip: fft.transform_columns(strip), tile_schema
    )
    convolved_df = bands_df.groupBy(*group_cols).applyInArrow(
        lambda band: fft.convolve_rows(band), tile_schema
    )
    bins_df = convolved_df.groupBy(*group_cols).applyInArrow(
        lambda strip: fft.restore_columns(strip), segment_schema
    )
    return Series(
        bins_df.select(*series.keys, "length", "offset", "values"), series.keys
    )


def _build_layout_columns(series: Series) -> dict[str, Column]:
    """Build columns for the dimensions and partition count of each series' near-square convolution matrix."""
    size_bits = F.length(F.bin(2 * F.col("length") - 1))
    height_bits = integer_divide(size_bits, 2)
    partition_bits = F.least(
        F.greatest(size_bits - task_bits(series.segments), F.lit(0)), height_bits
    )
    exponents = [height_bits, size_bits - height_bits, partition_bits]
    return {
        name: F.pow(F.lit(2), exponent).cast("bigint")
        for name, exponent in zip(_LAYOUT_COLUMNS, exponents)
    }


@dataclass(frozen=True)
class _FourStepFft:
    """FFT stages applied to one matrix partition. ``shared`` lists the columns that are constant within a series."""

    shared: list[str]
    inverse: bool
    oversampling: int
    gain: Gain | None

    def transform_columns(self, strip: pa.Table) -> pa.Table:
        layout = _MatrixLayout(strip)
        segments = strip["values"].combine_chunks()
        flat_indices, (segment_indices, element_indices) = (
            layout.strip_positions(),
            list_element_indices(segments),
        )
        position = strip["offset"].to_numpy()[segment_indices] + element_indices
        signal = np.zeros(flat_indices.shape, complex)
        modulated = to_numpy_array(segments.flatten()) * self._chirp_at(
            position, layout
        )
        signal[position // layout.width, position % flat_indices.shape[1]] = modulated
        distance = np.minimum(flat_indices, layout.height * layout.width - flat_indices)
        kernel = np.zeros(flat_indices.shape, complex)
        in_support = distance < layout.length
        kernel[in_support] = self._chirp_at(distance[in_support], layout).conj()
        twiddle = layout.twiddle(np.arange(layout.height), layout.share(layout.width))
        return self._scatter(strip, np.fft.fft([signal, kernel], axis=1) * twiddle)

    def convolve_rows(self, band: pa.Table) -> pa.Table:
        layout = _MatrixLayout(band)
        signal, kernel = np.fft.fft(_concat_tiles(band, axis=2))
        twiddle = layout.twiddle(layout.share(layout.height), np.arange(layout.width))
        return self._scatter(band, np.fft.ifft(signal * kernel) * twiddle.conj())

    def restore_columns(self, strip: pa.Table) -> pa.Table:
        layout = _MatrixLayout(strip)
        flat_indices = layout.strip_positions()
        in_range = flat_indices < layout.length
        k = flat_indices[in_range]
        bins = np.fft.ifft(_concat_tiles(strip, axis=1)[0], axis=0)[
            in_range
        ] * self._chirp_at(k, layout)
        bins *= self.gain(k, layout.length) if self.gain else 1
        bins /= layout.length if self.inverse else 1
        segment_starts = np.arange(0, len(k), flat_indices.shape[1])
        values = to_list_array(
            pa.record_batch({"re": bins.real, "im": bins.imag}).to_struct_array(),
            segment_starts,
        )
        return self._emit(
            strip,
            part=np.full(len(segment_starts), layout.part),
            offset=k[segment_starts],
            values=values,
        )

    def _chirp_at(self, position: np.ndarray, layout: _MatrixLayout) -> np.ndarray:
        return _chirp(
            position, layout.length * self.oversampling, 1 if self.inverse else -1
        )

    def _scatter(self, group: pa.Table, matrix: np.ndarray) -> pa.Table:
        layout = _MatrixLayout(group)
        tiles = [tile.tobytes() for tile in np.split(matrix, layout.parts, axis=1)]
        return self._emit(
            group,
            part=np.arange(layout.parts),
            source=np.full(layout.parts, layout.part),
            tile=tiles,
        )

    def _emit(self, group: pa.Table, part: np.ndarray, **columns: object) -> pa.Table:
        shared_cols = {
            name: pa.repeat(group[name][0], len(part)) for name in self.shared
        }
        return pa.table({"part": part, **shared_cols, **columns})


class _MatrixLayout:
    """The dimensions of a series' padded matrix, and which of its equal-sized partitions a group holds."""

    def __init__(self, group: pa.Table):
        self.length, self.height, self.width, self.parts, self.part = (
            group[name][0].as_py() for name in ("length", *_LAYOUT_COLUMNS, "part")
        )

    def share(self, axis_size: int) -> np.ndarray:
        return np.arange(axis_size // self.parts) + self.part * (
            axis_size // self.parts
        )

    def strip_positions(self) -> np.ndarray:
        return np.arange(self.height)[:, None] * self.width + self.share(self.width)

    def twiddle(self, row_indices: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
        return np.exp(
            -2j
            * np.pi
            / (self.height * self.width)
            * np.outer(row_indices, col_indices)
        )


def _concat_tiles(group: pa.Table, axis: int) -> np.ndarray:
    layout = _MatrixLayout(group)
    tile_shape = (-1, layout.height // layout.parts, layout.width // layout.parts)
    tiles = group.sort_by("source")["tile"].to_pylist()
    return np.concatenate(
        [np.frombuffer(tile, complex).reshape(tile_shape) for tile in tiles], axis
    )


def _chirp(position: np.ndarray, length: int, sign: int) -> np.ndarray:
    """Compute exp(sign * i * pi * position**2 / length), with exact modular reduction even if the square overflows.

    The floating-point quotient is accurate to within a few units. Both int64 products wrap around modulo 2**64,
    so their difference still gives the exact remainder.
    """
    period = 2 * length
    quotient = (position.astype(np.float64) ** 2 / period).astype(np.int64)
    return np.exp(
        sign
        * 1j
        * np.pi
        / length
        * ((position * position - quotient * period) % period)
    )
