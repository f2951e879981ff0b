"""Model evaluation metrics as aggregate expressions, usable per group or over a whole DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null


def accuracy(prediction: Column, label: Column) -> Column:
    """Return the fraction of labelled rows that are predicted correctly."""
    return F.avg((prediction == label).cast("double"))


def log_loss(label_probability: Column, eps: float = 1e-15) -> Column:
    """Return the mean negative log-likelihood, ignoring null probabilities and clipping those below ``eps``."""
    return F.avg(
        -F.log(F.when(label_probability < eps, eps).otherwise(label_probability))
    )


def mean_squared_error(prediction: Column, label: Column) -> Column:
    """Return the mean squared error over rows with a finite label."""
    error = prediction - finite_or_null(label)
    return F.avg(error * error)


def r_squared(prediction: Column, label: Column) -> Column:
    """Return R-squared over rows with a finite label, or null if there are fewer than two distinct finite labels."""
    finite_label = finite_or_null(label)
    unexplained_ratio = F.try_divide(
        mean_squared_error(prediction, label), F.var_pop(finite_label)
    )
    return F.when(F.max(finite_label) > F.min(finite_label), 1 - unexplained_ratio)


def with_scores(
    predictions: DataFrame, is_holdout: Column, **metrics: Column
) -> DataFrame:
    """Evaluate each metric on the holdout rows and add it as a constant column."""
    values = predictions.filter(is_holdout).agg(*metrics.values()).first()
    return predictions.withColumns(
        {name: F.lit(value).cast("double") for name, value in zip(metrics, values)}
    )
