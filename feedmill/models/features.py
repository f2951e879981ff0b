"""Feature validation, scaling and imputation. Scaling parameters are saved with the model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedmill.functions.missing import finite_or_null
from feedmill.functions.types import column


@dataclass(frozen=True)
class FeatureScaler:
    """Centres and scales each feature. Null and non-finite values are imputed with the feature's centre."""

    features: list[str]
    centres: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the mean and standard deviation of each feature's finite values in a single aggregation."""
        require_features(df, features)
        finite_cols = [finite_or_null(column(name)) for name in features]
        means, stddevs = df.agg(
            F.array(*map(F.avg, finite_cols)), F.array(*map(F.stddev_pop, finite_cols))
        ).first()
        return cls(
            list(features),
            [mean or 0.0 for mean in means],
            [stddev or 1.0 for stddev in stddevs],
        )

    @classmethod
    def none(cls, features: Sequence[str]) -> FeatureScaler:
        """Return an identity scaler that imputes missing values with 0."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    def columns(self) -> list[Column]:
        return [
            F.coalesce(
                (finite_or_null(column(name).cast("double")) - centre) / scale,
                F.lit(0.0),
            )
            for name, centre, scale in zip(self.features, self.centres, self.scales)
        ]


def require_features(df: DataFrame, features: Iterable[str]) -> None:
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if missing := [name for name in features if name not in numeric_cols]:
        raise ValueError(f"the input lacks the numeric features {missing}")


def collect_distinct_labels(df: DataFrame, label_col: str, max_classes: int) -> list:
    """Return the sorted distinct non-null labels. Raise if there are none or more than ``max_classes``."""
    labels_df = (
        df.filter(column(label_col).isNotNull())
        .select(column(label_col))
        .distinct()
        .limit(max_classes + 1)
    )
    classes = sorted(row[0] for row in labels_df.collect())
    if not 1 <= len(classes) <= max_classes:
        raise ValueError(
            f"a classifier needs training rows of 1 to {max_classes} classes"
        )
    return classes
