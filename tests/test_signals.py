"""Tests for signal transforms against NumPy, covering both single-task and distributed series."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.functions.complex_numbers import complex_number
from feedmill.functions.temporal import from_micros
from feedmill.jobs.seismic import wavelet_baseline
from feedmill.jobs.sql import load_statement
from feedmill.session import session_settings
from feedmill.signals import fourier, wavelets
from feedmill.signals.long_dft import _chirp
from feedmill.signals.matched_filter import pick_peaks
from feedmill.signals.series import Series
from feedmill.signals.waveforms import Waveforms
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

VALUES = {
    length: np.random.default_rng(length).normal(size=length)
    for length in (1, 2, 31, 32, 33, 97, 1100)
}


@pytest.fixture
def series(spark):
    arrays_df = spark.createDataFrame(
        [(name, x.tolist()) for name, x in VALUES.items()], "name int, x array<double>"
    )
    return Series.from_arrays(arrays_df, ["name"], "x")


def expected_points(transform):
    return [
        (name, n, z.real, z.imag)
        for name, x in VALUES.items()
        for n, z in enumerate(transform(x).tolist())
    ]


def test_complex_dft_matches_numpy_and_round_trips(series, any_block_size):
    points_df = series.points().withColumn(
        "value", complex_number(F.col("value"), F.col("position"))
    )
    spectrum_df = fourier.dft(points_df, ["name"])
    expected = expected_points(lambda x: np.fft.fft(x + 1j * np.arange(len(x))))
    assert_same_rows(spectrum_df.select("name", "position", "value.*"), expected, 1e-8)
    restored_df = fourier.dft(spectrum_df, ["name"], inverse=True).select(
        "name", "position", "value.*"
    )
    assert_same_rows(restored_df, expected_points(lambda x: x + 1j * np.arange(len(x))))


def test_fft2_round_trips_with_zero_padding(series, any_block_size):
    restored_df = fourier.ifft2(fourier.fft2(series, width=3), ["name"])
    expected = expected_points(lambda x: np.pad(x, (0, -len(x) % 3)).astype(complex))
    assert_same_rows(
        restored_df.select("name", F.col("u") * 3 + F.col("v"), "re", "im"), expected
    )


def test_wavelet_decomposition_round_trips(series, any_block_size):
    original_df = series.points().drop("length")
    assert_same_rows(
        wavelets.reconstruct(wavelets.decompose(series), ["name"]), original_df
    )
    assert_same_rows(wavelets.denoise(series, threshold=0).drop("value"), original_df)


def test_series_from_rows_accepts_unordered_input(series, tiny_blocks):
    shuffled_df = (
        series.points()
        .select("name", (F.col("position") * 7).alias("time"), "value")
        .repartition(5)
    )
    assert_same_rows(
        Series.from_rows(shuffled_df, ["name"], ["time"], "value").points(),
        series.points(),
    )


def test_chirp_phase_stays_exact_for_a_trillion_samples():
    length = 10**12 + 39
    positions = [0, 3_037_000_500, length // 3, length - 1]
    expected = [
        np.exp(-1j * np.pi * (n * n % (2 * length)) / length) for n in positions
    ]
    assert np.allclose(
        _chirp(np.array(positions), length, -1), expected, rtol=0, atol=1e-12
    )


def test_wavelet_baseline_is_mean_of_each_64_sample_window(spark, data_dir):
    """A run's last window may be shorter, so each level pads odd-length input by repeating the last value."""
    samples_sql = load_statement("shared/run_samples")
    windows_sql = f"SELECT sid, list(ts ORDER BY n), list(x ORDER BY n) FROM ({samples_sql}) GROUP BY sid, run_start, n // 64"
    expected = []
    for sid, timestamps, values in to_sorted_tuples(run_sql(windows_sql, data_dir)):
        while len(values) > 1:
            values = (
                np.pad(values, (0, len(values) % 2), "edge").reshape(-1, 2).mean(axis=1)
            )
        expected += [(sid, ts, float(values[0])) for ts in timestamps]
    assert_same_rows(wavelet_baseline(spark, data_dir), expected)


def test_non_max_suppression_spans_blocks_and_considers_suppressed_peaks(spark):
    boundary = 1 << 26
    scores = [(boundary - 10, 8, 0.8), (boundary, 5, 0.9), (boundary + 10, 8, 0.95)]
    scores += [(boundary + 10, 5, 0.9500001), (boundary + 21, 5, 0.6999996)]
    scores_df = spark.createDataFrame(
        scores, "micros bigint, template int, score double"
    )
    ts_expr = "timestamp_ntz'1970' + interval '0.000001' second * micros ts"
    scores_df = scores_df.selectExpr("'s' station", "template", "score", ts_expr)
    assert sorted(
        pick_peaks(scores_df, 0.7, 10).select("template", "score").collect()
    ) == [(5, 0.7), (5, 0.95)]


def test_long_run_segments_are_distributed_across_partitions(spark):
    ts_col = from_micros(F.col("id") * 10_000).alias("ts")
    samples_df = spark.range(600_000).select(
        F.lit("N.HOT..HHZ").alias("sid"), ts_col, F.lit(1).alias("amplitude")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segments_df = (
            Waveforms(samples_df)
            .runs()
            .segments.withColumn("task", F.spark_partition_id())
        )
        sizes = to_sorted_tuples(
            segments_df.groupBy("length", "task")
            .agg(F.sum(F.size("values")))
            .drop("task")
        )
    assert sum(size for _, size in sizes) == 600_000 and all(
        size <= length / 2 for length, size in sizes
    )


def test_block_is_merged_across_partitions_and_arrow_batches(spark):
    ts_col = from_micros(F.col("id") % 5 * 10_000).alias("ts")
    samples_df = spark.range(0, 100, 1, 20).select(
        F.lit("N.A..HHZ").alias("sid"), ts_col, F.col("id").alias("amplitude")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert to_sorted_tuples(
            Waveforms(samples_df).runs().segments.select("values")
        ) == [([95, 96, 97, 98, 99],)]
