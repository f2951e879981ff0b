"""Shared classifier training utilities: size-bounded stratified sampling and an Adam optimizer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 256

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class LabelSample:
    """Sampled rows, with a 1-based row number per label in ``turn``, and each label's row count before sampling."""

    rows: DataFrame
    totals: dict


def sample_per_label(df: DataFrame, sample_size: int) -> LabelSample:
    """Select the ``sample_size`` rows with the lowest hash per ``label``. Raise if labels exceed ``MAX_LABELS``.

    The sample depends only on row contents, not on ordering or partitioning. Rows whose hash is far too high to be
    selected are filtered out before the shuffle, so a label may have any number of rows.
    """
    if sample_size < 1:
        raise ValueError(
            f"a sample needs at least one row per label, not {sample_size}"
        )
    labeled_df = df.filter(F.col("label").isNotNull())
    label_counts = dict(
        labeled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    if not label_counts:
        return LabelSample(labeled_df.withColumn("turn", F.lit(1)), label_counts)
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(1 << 53)
    thresholds = F.map_from_arrays(
        F.lit(list(label_counts)),
        F.lit([(2 * sample_size + 64) / count for count in label_counts.values()]),
    )
    candidates_df = labeled_df.filter(hash_fraction < thresholds[F.col("label")])
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(hash_fraction))
    return LabelSample(
        candidates_df.withColumn("turn", row_number).filter(
            F.col("turn") <= sample_size
        ),
        label_counts,
    )


def minimize_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> None:
    """Update weights in place using Adam, with an L2 penalty of ``decay`` and a learning rate annealed to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = rate * min(1.0, 3 * (1 - (step - 1) / steps))
        for name, gradient in gradient_fn(weights).items():
            gradient = gradient + decay * weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.05 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.95**step)) + 1e-8
            weights[name] -= (
                step_size * first_moments[name] / (1 - 0.9**step) / denominator
            )
