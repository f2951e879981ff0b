"""Noise power by frequency band, averaged over short records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.signals.series import map_arrays


def mean_band_power(
    records_df: DataFrame, keys: Sequence[str], bands: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Compute mean power per ``[low, high)`` Hz band for each group of records (``samples`` at a ``sample_rate``).

    Records are weighted by length. If the bands cover all frequencies, their powers sum to the mean variance.
    """

    def compute_weighted_power(x: np.ndarray) -> dict[str, np.ndarray]:
        k = np.arange(x.shape[1] // 2 + 1)
        one_sided_weights = np.where(k == 0, 0, np.where(2 * k == x.shape[1], 1, 2))
        return {
            "power": one_sided_weights
            * np.abs(np.fft.rfft(x - x.mean(axis=1, keepdims=True))) ** 2
            / x.shape[1]
        }

    powers = map_arrays(F.col("samples"), compute_weighted_power, "power double")[
        "power"
    ]
    bins_df = records_df.filter(F.size("samples") > 0).select(
        *keys,
        "sample_rate",
        F.size("samples").alias("length"),
        F.posexplode(powers).alias("k", "power"),
    )
    frequency_hz = F.col("sample_rate") * F.col("k") / F.col("length")
    is_dc_bin = F.col("k") == 0
    sample_count = F.sum(F.when(is_dc_bin, F.col("length")))
    band_means = [
        (
            F.sum(
                F.when(
                    (frequency_hz >= low) & (frequency_hz < high), F.col("power")
                ).otherwise(0.0)
            )
            / sample_count
        ).alias(name)
        for name, (low, high) in bands.items()
    ]
    counts = [
        F.count_if(is_dc_bin).alias("record_count"),
        sample_count.alias("sample_count"),
    ]
    return bins_df.groupBy(*keys).agg(*counts, *band_means)
