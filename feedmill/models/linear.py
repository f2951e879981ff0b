"""Linear models as native column expressions, for batch and streaming DataFrames."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null
from feedmill.functions.types import column
from feedmill.models.features import require_features
from feedmill.plans.storage import SharedPath


@dataclass(frozen=True)
class LinearModel:
    """A binary linear classifier with weights keyed by feature name.

    Null and non-finite features are treated as 0. A margin above ``threshold`` predicts class 1.
    """

    weights: dict[str, float]
    intercept: float = 0.0
    threshold: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def margin(self) -> Column:
        terms = (
            weight * F.coalesce(finite_or_null(column(name)), F.lit(0.0))
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def prediction(self) -> Column:
        return (self.margin() > self.threshold).cast("int")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``margin``, ``prediction`` and ``missing_count`` columns."""
        require_features(df, self.weights)
        missing_count = sum(
            (
                finite_or_null(column(name)).isNull().cast("int")
                for name in self.weights
            ),
            F.lit(0),
        )
        return df.withColumns(
            {
                "margin": self.margin(),
                "prediction": self.prediction(),
                "missing_count": missing_count,
            }
        )
