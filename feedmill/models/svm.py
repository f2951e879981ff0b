"""Support vector classification, regression and one-class models, trained on the full dataset."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice, starmap
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null
from feedmill.functions.types import column
from feedmill.models import scores
from feedmill.models.features import (
    FeatureScaler,
    collect_distinct_labels,
    require_features,
)
from feedmill.models.hinge import HingeLoss, minimize_hinge_losses
from feedmill.models.kernels import KERNELS, NystromBasis
from feedmill.models.passes import row_matrices
from feedmill.plans.parallelism import spread
from feedmill.plans.skew import take_first_distinct
from feedmill.plans.storage import SharedPath

# Maps each SVM formulation to its task type.
FORMS = {
    "c_svc": "classification",
    "nu_svc": "classification",
    "epsilon_svr": "regression",
    "nu_svr": "regression",
    "one_class": "one_class",
}
MAX_CLASSES = 64
MAX_LANDMARKS = 2048


@dataclass(frozen=True)
class SvmParams:
    """Standard SVM hyperparameters and defaults; ``gamma`` defaults to 1 / number of features.

    ``landmarks`` is the dimension of the kernel approximation, which is exact when it equals the row count.
    Training stops within 0.1% of the minimum objective. If ``tolerance`` is set, it continues, as exact solvers do,
    until no row violates its optimality condition by more than that, which takes a few times as many passes.
    Training fails without returning a model if it does not converge within ``max_passes`` over the data.
    """

    form: str = "c_svc"
    kernel: str = "rbf"
    c: float = 1.0
    nu: float = 0.5
    epsilon: float = 0.1
    gamma: float | None = None
    coef0: float = 0.0
    degree: int = 3
    tolerance: float | None = None
    landmarks: int = 256
    max_passes: int = 200

    def __post_init__(self) -> None:
        checks = {
            f"form must be one of {', '.join(FORMS)}": self.form in FORMS,
            f"kernel must be one of {', '.join(KERNELS)}": self.kernel in KERNELS,
            "c must be positive": 0 < self.c < math.inf,
            "nu must lie in (0, 1]": 0 < self.nu <= 1,
            "epsilon must not be negative": self.epsilon >= 0,
            "gamma must be positive": self.gamma is None or self.gamma > 0,
            "degree must be at least 1": self.degree >= 1,
            "tolerance must be positive": self.tolerance is None or self.tolerance > 0,
            "max_passes must be at least 1": self.max_passes >= 1,
            f"landmarks must lie between 1 and {MAX_LANDMARKS}": 1
            <= self.landmarks
            <= MAX_LANDMARKS,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))


@dataclass(frozen=True)
class SvmModel:
    """A trained SVM and its feature scaler. It has one decision function, or one per class (one-vs-rest) if multiclass."""

    params: SvmParams
    scaling: FeatureScaler
    classes: list
    landmarks: list[list[float]]
    coefficients: list[list[float]]
    biases: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SvmModel:
        saved = json.loads(SharedPath(spark, path).read_text())
        return cls(
            **saved
            | {
                "params": SvmParams(**saved["params"]),
                "scaling": FeatureScaler(**saved["scaling"]),
            }
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the maximum ``decision`` value and the ``prediction``: a class, a number, or 1 (inlier) / -1 (outlier)."""
        require_features(df, self.scaling.features)
        decisions = F.col("_decisions")
        outputs = {
            "decision": F.array_max(decisions),
            "prediction": self._prediction(decisions),
        }
        return (
            df.withColumn("_decisions", self.decisions())
            .withColumns(outputs)
            .drop("_decisions")
        )

    def score(self, label: Column) -> Column:
        """Return an aggregate expression: R-squared for regression, accuracy otherwise."""
        metric = (
            scores.r_squared
            if FORMS[self.params.form] == "regression"
            else scores.accuracy
        )
        return metric(self._prediction(self.decisions()), label)

    def decisions(self) -> Column:
        """Return each row's decision function values as an array column."""
        features = self.scaling.columns()
        if self.params.kernel == "linear":
            hyperplanes = zip(self.coefficients, self.biases)
            return F.array(
                *[
                    sum(map(mul, weights, features), F.lit(bias))
                    for weights, bias in hyperplanes
                ]
            )
        basis = _build_basis(self.params, np.array(self.landmarks))
        coefficients = np.array(self.coefficients)
        biases = np.array(self.biases)

        @F.arrow_udf("array<double>")
        def compute_decisions(*columns: pa.Array) -> pa.Array:
            kernel_matrix = basis(
                np.column_stack([values.to_numpy() for values in columns]),
                repeatable=True,
            )
            decisions = np.einsum("ij,kj->ik", kernel_matrix, coefficients) + biases
            return pa.ListArray.from_arrays(
                np.arange(len(kernel_matrix) + 1, dtype=np.int32) * len(biases),
                decisions.ravel(),
            )

        return compute_decisions(*features)

    def _prediction(self, decisions: Column) -> Column:
        if FORMS[self.params.form] == "regression":
            return decisions[0]
        if len(self.classes) <= 2:
            return F.when(decisions[0] > 0, self.classes[-1]).otherwise(self.classes[0])
        return F.lit(self.classes)[
            (F.array_position(decisions, F.array_max(decisions)) - 1).cast("int")
        ]


def fit_svm(
    df: DataFrame, features: Sequence[str], label: str | None, params: SvmParams
) -> SvmModel:
    """Train an SVM on all rows with a finite numeric label. One-class models use every row."""
    return fit_svms(df, features, label, [params])[0]


def fit_svms(
    df: DataFrame,
    features: Sequence[str],
    label: str | None,
    param_grid: Sequence[SvmParams],
) -> list[SvmModel]:
    """Train several models for the same task together, sharing every pass over the data."""
    tasks = {FORMS[params.form] for params in param_grid}
    if len(tasks) != 1 or (label is None) != ("one_class" in tasks):
        raise ValueError(
            "the models must solve one task, and need a label unless they are one-class models"
        )
    target = (
        F.lit(1.0) if label is None else finite_or_null(column(label).cast("double"))
    )
    df = df.filter(target.isNotNull())
    scaler = FeatureScaler.fit(df, features)
    row_count, target_stddev = df.agg(F.count("*"), F.stddev_pop(target)).first()
    if not row_count:
        raise ValueError("there are no training rows")
    if "classification" in tasks:
        classes = collect_distinct_labels(df, label, MAX_CLASSES)
    else:
        classes = [-1, 1] if "one_class" in tasks else []

    landmarks = _sample_landmarks(df, scaler, param_grid)
    basis_cache, losses_by_model = {}, []
    for params in param_grid:
        basis_key = (
            params.kernel,
            params.gamma,
            params.coef0,
            params.degree,
            params.landmarks,
        )
        points = (
            np.eye(len(features))
            if params.kernel == "linear"
            else landmarks[: params.landmarks]
        )
        losses_by_model.append(
            _build_losses(
                params,
                basis_cache.setdefault(basis_key, _build_basis(params, points)),
                classes,
                row_count,
            )
        )

    width = (target_stddev or 1.0) if "regression" in tasks else 2.0
    columns = [
        value.alias(f"x{index}")
        for index, value in enumerate([*scaler.columns(), target])
    ]
    with row_matrices(spread(df.select(*columns))) as matrices:
        max_passes = max(params.max_passes for params in param_grid)
        solutions = iter(
            minimize_hinge_losses(
                matrices,
                [loss for losses in losses_by_model for loss in losses],
                width,
                max_passes,
            )
        )

    models = []
    for params, losses in zip(param_grid, losses_by_model):
        weights = np.array(list(islice(solutions, len(losses))))
        if params.form == "nu_svc":
            weights /= np.where(weights[:, -1:] > 0, weights[:, -1:], 1)
        points = losses[0].basis.landmarks.tolist()
        models.append(
            SvmModel(
                params,
                scaler,
                classes,
                points,
                weights[:, :-2].tolist(),
                weights[:, -2].tolist(),
            )
        )
    return models


def compare_svms(
    models: Sequence[SvmModel],
    df: DataFrame,
    label: str,
    split_col: str,
    splits: Sequence[str],
) -> DataFrame:
    """Score all models in one pass, returning one row per model and a column for each of the ``splits`` in ``split_col``."""

    def build_score_struct(model_no: int, model: SvmModel) -> Column:
        metadata = {
            "model_no": model_no,
            "form": model.params.form,
            "kernel": model.params.kernel,
        }
        fields = [F.lit(value).alias(name) for name, value in metadata.items()]
        return F.struct(*fields, model.score(column(label)).alias("score"))

    by_split = df.groupBy(split_col).agg(
        F.array(*starmap(build_score_struct, enumerate(models))).alias("models")
    )
    by_model = by_split.select(split_col, F.inline("models")).groupBy(
        "model_no", "form", "kernel"
    )
    return by_model.pivot(split_col, list(splits)).agg(F.max("score"))


def _build_basis(params: SvmParams, landmarks: np.ndarray) -> NystromBasis:
    return NystromBasis(
        params.kernel,
        params.gamma or 1 / landmarks.shape[1],
        params.coef0,
        params.degree,
        landmarks,
    )


def _sample_landmarks(
    df: DataFrame, scaler: FeatureScaler, param_grid: Sequence[SvmParams]
) -> np.ndarray:
    """Take the distinct rows with the lowest hashes, giving a uniform sample that is independent of partitioning."""
    sample_size = max(
        (params.landmarks for params in param_grid if params.kernel != "linear"),
        default=0,
    )
    points = df.select(
        F.xxhash64(*map(column, scaler.features)).alias("hash"),
        F.array(*scaler.columns()),
    )
    return np.array(
        [
            point
            for _, point in take_first_distinct(points, ["hash"], sample_size).collect()
        ]
        if sample_size
        else []
    )


def _build_losses(
    params: SvmParams, basis: NystromBasis, classes: list, row_count: int
) -> list[HingeLoss]:
    make_loss = partial(HingeLoss, basis, tolerance=params.tolerance)
    nu_cost = 1 / (params.nu * row_count)
    if params.form == "one_class":
        return [make_loss(nu_cost, margin=0.0, positive=1.0, bias_price=1.0)]
    if params.form == "epsilon_svr":
        return [make_loss(params.c, margin=-params.epsilon)]
    if params.form == "nu_svr":
        return [make_loss(params.c, margin=0.0, margin_price=-params.c / nu_cost)]
    positive_labels = classes if len(classes) > 2 else classes[-1:]
    if params.form == "nu_svc":
        return [
            make_loss(nu_cost, margin=0.0, positive=label, margin_price=-1.0)
            for label in positive_labels
        ]
    return [
        make_loss(params.c, margin=1.0, positive=label) for label in positive_labels
    ]
