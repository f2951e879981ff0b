"""Jobs for seismometer data: miniSEED archives, gap-free runs, signal transforms and event detection."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.temporal import from_micros
from feedmill.plans.storage import new_scratch_path
from feedmill.signals import fourier, matched_filter, wavelets
from feedmill.signals.band_power import mean_band_power
from feedmill.signals.moveout import detect_events, stack_network
from feedmill.signals.waveforms import Waveforms
from feedmill.sinks.partitioned import Table
from feedmill.sinks.seismic import group_records_by_run, save_records
from feedmill.sources.objects import filter_by_suffix
from feedmill.sources.seismic import decode_records, build_record_index, timed_samples
from feedmill.sources.tables import read_table

SAMPLE_RATE_HZ = 100.0
NOISE_BANDS = {
    "low_power": (0.0, 1.0),
    "mid_power": (1.0, 5.0),
    "high_power": (5.0, math.inf),
}

# 32-sample damped sinusoids, keyed by period in samples.
EVENT_TEMPLATES = {
    period: [
        math.exp(-sample / 12) * math.sin(2 * math.pi * sample / period)
        for sample in range(32)
    ]
    for period in (5, 8)
}


def seismic_record_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the miniSEED archive using only its record headers."""
    return build_record_index(_read_mseed_objects(spark, data_dir))


def seismic_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the miniSEED archive into a table of timestamped samples."""
    output_dir = new_scratch_path(spark, "seismic-samples")
    records = decode_records(_read_mseed_objects(spark, data_dir))
    return records.save(
        Table(spark, f"{output_dir}/table"),
        Table(spark, f"{output_dir}/unread"),
        timed_samples,
    ).read()


def seismic_archive_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily noise power in three frequency bands directly from the miniSEED archive."""
    records = decode_records(_read_mseed_objects(spark, data_dir)).rows()
    records_with_day = records.withColumn(
        "start_day", from_micros(F.col("start_micros")).cast("date")
    )
    return mean_band_power(records_with_day, ["sid", "start_day"], NOISE_BANDS)


def seismic_record_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each gap-free run into miniSEED records, write them to files, and verify them by decoding."""
    waveforms = _read_waveforms(spark, data_dir)
    output_dir = new_scratch_path(spark, "seismic-records")
    return group_records_by_run(
        save_records(
            waveforms, f"{output_dir}/files", Table(spark, f"{output_dir}/report")
        ),
        waveforms,
    )


def contiguous_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's gap-free runs and the gaps between them."""
    return _read_waveforms(spark, data_dir).run_summary()


def dct_whole_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discrete cosine transform of each sensor's full trace, regardless of length."""
    return fourier.dct(_read_waveforms(spark, data_dir).traces())


def dst_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discrete sine transform of each run."""
    return fourier.dst(_read_waveforms(spark, data_dir).runs())


def fft_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complex spectrum and magnitudes of each run."""
    return fourier.spectrum(_read_waveforms(spark, data_dir).runs(), SAMPLE_RATE_HZ)


def fft_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a band-pass filter of about 1 to 20 Hz and return each sample with its filtered value."""

    def band_pass(freq_hz: np.ndarray) -> np.ndarray:
        return 1j * freq_hz / ((1 + 1j * freq_hz) * (1 + 1j * freq_hz / 20))

    waveforms = _read_waveforms(spark, data_dir)
    return _select_samples_with_result(
        waveforms,
        fourier.apply_frequency_response(waveforms.runs(), SAMPLE_RATE_HZ, band_pass),
        "filtered",
    )


def fft2_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each run to 16 columns and return its 2D FFT along with the matrix restored by the inverse FFT."""
    spectrum = fourier.fft2(
        _read_waveforms(spark, data_dir).runs(), width=16, with_inverse=True
    )
    return spectrum.select(
        "sid", "run_start", F.col("u").cast("int"), "v", "re", "im", "restored"
    )


def wavelet_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each run into Haar wavelet bands."""
    return wavelets.decompose(_read_waveforms(spark, data_dir).runs()).drop("length")


def wavelet_denoise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-threshold the finest wavelet detail coefficients at 20 and return each sample with its denoised value."""
    waveforms = _read_waveforms(spark, data_dir)
    return _select_samples_with_result(
        waveforms, wavelets.denoise(waveforms.runs(), threshold=20), "denoised"
    )


def wavelet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's baseline drift by reconstructing it without the six finest wavelet detail bands."""
    waveforms = _read_waveforms(spark, data_dir)
    runs = waveforms.runs()
    coarse_bands = wavelets.decompose(runs).filter(
        (F.col("band") == "approx") | (F.col("step_no") > 6)
    )
    baseline = wavelets.reconstruct(coarse_bands, runs.keys)
    return baseline.select(
        "sid",
        waveforms.time_of(F.col("position")).alias("ts"),
        F.col("value").alias("baseline"),
    )


def matched_filter_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event template against each station at every sample, giving the vertical component double weight."""
    return _compute_template_scores(spark, data_dir).withColumnRenamed(
        "template", "period"
    )


def matched_filter_moveout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored event template against its network at every origin time, applying per-channel moveout."""
    waveforms = Waveforms(
        read_table(spark, data_dir, "network_samples"), SAMPLE_RATE_HZ
    )
    return stack_network(waveforms, read_table(spark, data_dir, "template_traces"))


def seismic_event_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event catalog from template matches that score at least 0.7 and are the highest within 310 ms."""
    events = matched_filter.pick_peaks(
        _compute_template_scores(spark, data_dir), threshold=0.7, separation_us=310_000
    )
    return (
        Table(spark, new_scratch_path(spark, "events"))
        .append(events.withColumnRenamed("template", "period"))
        .read()
    )


def network_event_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event catalog per network.

    An event is an origin time whose stack reaches five times its noise level and is the most significant within
    one second.
    """
    network = F.min(F.substring_index("sid", ".", 1)).alias("network")
    networks = (
        read_table(spark, data_dir, "template_traces")
        .groupBy("template_id")
        .agg(network)
    )
    stacks = matched_filter_moveout(spark, data_dir)
    events = detect_events(
        stacks, networks, min_significance=5.0, separation_us=1_000_000
    )
    return Table(spark, new_scratch_path(spark, "network-events")).append(events).read()


def _read_mseed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_suffix(read_table(spark, data_dir, "bucket_objects"), ".mseed")


def _read_waveforms(spark: SparkSession, data_dir: str) -> Waveforms:
    return Waveforms(read_table(spark, data_dir, "wave_samples"), SAMPLE_RATE_HZ)


def _select_samples_with_result(
    waveforms: Waveforms, samples: DataFrame, result_column: str
) -> DataFrame:
    timestamp = waveforms.time_of(F.col("position")).alias("ts")
    return samples.select(
        "sid", timestamp, F.col("value").cast("int").alias("amplitude"), result_column
    )


def _compute_template_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    sid = F.col("sid")
    station = F.left(sid, F.length(sid) - 1)
    weight = F.when(sid.endswith("Z"), 2).otherwise(1)
    return matched_filter.stack_correlations(
        _read_waveforms(spark, data_dir), EVENT_TEMPLATES, station, weight
    )
