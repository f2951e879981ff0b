"""Broadcasting models to executors."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


@dataclass(frozen=True)
class _PickleProxy:
    """A wrapper around pickled bytes that unpickles as the original object."""

    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object along with its class definitions, since executors may not have this package installed."""
    return spark.sparkContext.broadcast(_PickleProxy(cloudpickle.dumps(model)))
