"""Probability calibration for the decision values of a support vector classifier.

This is a multiclass extension of Platt scaling: a multinomial logistic regression on the decision values and their
squares. It is fitted to all training rows with Newton's method in a few Spark passes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.types import column, let
from feedmill.models.features import require_features
from feedmill.models.hinge import ConvergenceError
from feedmill.models.passes import RowMatrices, row_matrices
from feedmill.models.svm import FORMS, SvmModel
from feedmill.plans.parallelism import spread
from feedmill.plans.storage import SharedPath

# Bounds the size of the Hessian, which has about 4 * n**4 entries for n classes.
MAX_CLASSES = 16

_PENALTY = 0.01
_MIN_GAIN_PER_ROW = 1e-7


@dataclass(frozen=True)
class CalibratedSvm:
    """An SVM classifier with per-class calibration weights for the intercept, decision values and their squares."""

    svm: SvmModel
    weights: list[list[float]]

    @classmethod
    def fit(cls, svm: SvmModel, df: DataFrame, label_col: str) -> CalibratedSvm:
        """Fit the calibration weights on all rows whose label is one of the classifier's classes."""
        if FORMS[svm.params.form] != "classification" or len(svm.classes) > MAX_CLASSES:
            raise ValueError(
                f"only a classifier of up to {MAX_CLASSES} classes has probabilities"
            )
        class_index = (
            (F.array_position(F.lit(svm.classes), column(label_col)) - 1)
            .cast("double")
            .alias("place")
        )
        decisions_df = spread(df.filter(column(label_col).isin(svm.classes))).select(
            svm.decisions().alias("values"), class_index
        )
        decision_values = [
            F.col("values")[index].alias(f"value{index}")
            for index in range(len(svm.biases))
        ]
        with row_matrices(decisions_df.select(*decision_values, "place")) as matrices:
            initial_weights = np.zeros((len(svm.classes), 1 + 2 * len(decision_values)))
            return cls(
                svm,
                _minimize_newton(
                    matrices, initial_weights, svm.params.max_passes
                ).tolist(),
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.svm.save(spark, f"{folder}/model.json")
        SharedPath(spark, f"{folder}/probabilities.json").write_text(
            json.dumps(self.weights)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CalibratedSvm:
        weights = json.loads(
            SharedPath(spark, f"{folder}/probabilities.json").read_text()
        )
        return cls(SvmModel.load(spark, f"{folder}/model.json"), weights)

    def predict(self, df: DataFrame, classes: list | None = None) -> DataFrame:
        """Add ``probabilities`` for ``classes`` (0 if unseen in training) and ``prediction`` (first class on ties)."""
        require_features(df, self.svm.scaling.features)
        classes, zero = classes or self.svm.classes, F.lit(0.0)
        decision_values = [
            F.col("_values")[index] for index in range(len(self.svm.biases))
        ]
        terms = [
            F.lit(1.0),
            *decision_values,
            *[value * value for value in decision_values],
        ]
        logits = F.array(
            *[
                sum(map(lambda term, weight: term * weight, terms, coefficients), zero)
                for coefficients in self.weights
            ]
        )
        exp_logits = let(
            logits,
            lambda scores: F.transform(
                scores, lambda logit: F.exp(logit - F.array_max(scores))
            ),
        )
        normalizer = F.aggregate("_odds", zero, lambda acc, x: acc + x)
        class_probs = {
            label: F.col("_odds")[index] / normalizer
            for index, label in enumerate(self.svm.classes)
        }
        best_index = F.array_position("probabilities", F.array_max("probabilities")) - 1
        return (
            df.withColumn("_values", self.svm.decisions())
            .withColumn("_odds", exp_logits)
            .withColumn(
                "probabilities",
                F.array(*[class_probs.get(label, zero) for label in classes]),
            )
            .withColumn("prediction", F.lit(classes)[best_index.cast("int")])
            .drop("_values", "_odds")
        )


def _minimize_newton(
    matrices: RowMatrices, weights: np.ndarray, max_passes: int
) -> np.ndarray:
    """Minimize the L2-regularized log loss with Newton's method, halving any step that increases the loss."""
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(max_passes):
        candidate = weights + step
        (row_count, loss), gradient, hessian = np.split(
            matrices.total(partial(_compute_loss_stats, candidate)),
            [2, 2 + candidate.size],
        )
        loss += _PENALTY * (candidate**2).sum() / 2
        if loss > best_loss:
            step /= 2
            continue
        weights = candidate
        best_loss = loss
        gradient = gradient + _PENALTY * candidate.ravel()
        hessian = hessian.reshape(candidate.size, -1) + _PENALTY * np.eye(
            candidate.size
        )
        step = -np.linalg.solve(hessian, gradient).reshape(candidate.shape)
        if -gradient @ step.ravel() / 2 < _MIN_GAIN_PER_ROW * row_count:
            return weights
    raise ConvergenceError(f"the probabilities did not settle in {max_passes} passes")


def _compute_loss_stats(weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the row count, log loss, gradient and Hessian as one flat array."""
    decision_values = matrix[:, :-1]
    one_hot_labels = np.eye(len(weights))[matrix[:, -1].astype(int)]
    design = np.column_stack(
        [np.ones(len(decision_values)), decision_values, decision_values**2]
    )
    logits = design @ weights.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    weighted_design = (np.exp(log_probs)[:, :, None] * design[:, None, :]).reshape(
        len(design), -1
    )
    block_diag_mask = np.kron(np.eye(len(weights)), np.ones((design.shape[1],) * 2))
    hessian = (
        block_diag_mask * (weighted_design.T @ np.tile(design, len(weights)))
        - weighted_design.T @ weighted_design
    )
    gradient = (np.exp(log_probs) - one_hot_labels).T @ design
    return np.concatenate(
        [
            [len(design), -(log_probs * one_hot_labels).sum()],
            gradient.ravel(),
            hessian.ravel(),
        ]
    )
