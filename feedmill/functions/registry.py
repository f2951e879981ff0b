"""Registry of Python user-defined functions (UDFs), declared in a manifest for use in queries.

A manifest specifies a module and lists its functions::

    {"module": "desk.functions",
     "functions": [{"name": "minute_of_day", "kind": "scalar", "min_args": 1, "max_args": 1, "returns": "INT"}]}

All functions take NumPy arrays. A *scalar* function returns an array of the same length, and an *aggregate*
returns one value per group. A *sequential* function is a :class:`~feedmill.plans.sequential.SequentialFunction`
or just its ``run`` callable. Set ``attribute`` in an entry if the module attribute differs from ``name``.
NumPy has no null value, so integer columns containing nulls are passed as floats with NaN for null.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField

from feedmill.functions.types import spark_type
from feedmill.plans.sequential import SequentialFunction, apply_sequential

FUNCTION_KINDS = ("scalar", "aggregate", "sequential")


@dataclass(frozen=True)
class FunctionEntry:
    name: str
    kind: str
    min_args: int
    max_args: int
    returns: str
    attribute: str | None = None

    def __post_init__(self) -> None:
        spark_type(self.returns)
        if self.kind not in FUNCTION_KINDS:
            raise ValueError(
                f"{self.name} has the unknown kind {self.kind!r}; use one of {', '.join(FUNCTION_KINDS)}"
            )
        if not 1 <= self.min_args <= self.max_args:
            raise ValueError(f"{self.name} needs 1 <= min_args <= max_args")


class FunctionRegistry:
    """Functions loaded from a manifest. They are pickled by value, so executors do not need the module installed."""

    def __init__(self, manifest: Mapping[str, Any]):
        module = importlib.import_module(manifest["module"])
        cloudpickle.register_pickle_by_value(module)
        self._functions: dict[str, tuple[FunctionEntry, Any]] = {}
        for entry in (FunctionEntry(**fields) for fields in manifest["functions"]):
            if entry.name in self._functions:
                raise ValueError(f"the manifest lists {entry.name} twice")
            self._functions[entry.name] = entry, attrgetter(
                entry.attribute or entry.name
            )(module)

    @classmethod
    def from_file(cls, path: str | Path) -> FunctionRegistry:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def scalar(self, name: str, *input_cols: Column | str) -> Column:
        self._resolve(name, "scalar", len(input_cols))
        return self._scalar_udf(name)(*input_cols)

    def aggregate(self, name: str, *input_cols: str) -> Column:
        """Build an expression for ``agg``. The function receives the entire group, so pre-aggregate large groups.

        Groups are sent to Python as list values, thousands per batch, which is much cheaper than one batch per group.
        """
        entry, func = self._resolve(name, "aggregate", len(input_cols))
        arrow_type = to_arrow_type(spark_type(entry.returns))

        @F.arrow_udf(spark_type(entry.returns))
        def apply(groups: pa.Array) -> pa.Array:
            columns = [
                values.to_numpy(zero_copy_only=False)
                for values in groups.values.flatten()
            ]
            group_bounds = pairwise(groups.offsets.to_pylist())
            results = [
                func(*[values[start:stop] for values in columns])
                for start, stop in group_bounds
            ]
            return pa.array(results, arrow_type)

        fields = [
            F.col(col_name).alias(f"argument{index}")
            for index, col_name in enumerate(input_cols)
        ]
        return apply(F.collect_list(F.struct(*fields)))

    def sequential(
        self,
        name: str,
        df: DataFrame,
        *input_cols: str,
        output: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        distinct: bool = False,
    ) -> DataFrame:
        """Add an ``output`` column computed over each group sorted by ``order``. ``distinct`` drops duplicate rows."""
        entry, func = self._resolve(name, "sequential", len(input_cols))
        func = (
            func if isinstance(func, SequentialFunction) else SequentialFunction(func)
        )
        output_field = StructField(output, spark_type(entry.returns))
        return apply_sequential(
            df, keys, order, func, input_cols, output_field, distinct
        )

    def register_for_sql(self, spark: SparkSession) -> None:
        """Register the scalar functions as Spark SQL UDFs."""
        for name, (entry, _) in self._functions.items():
            if entry.kind == "scalar":
                spark.udf.register(name, self._scalar_udf(name))

    def _scalar_udf(self, name: str):
        entry, func = self._functions[name]
        arrow_type = to_arrow_type(spark_type(entry.returns))

        @F.arrow_udf(spark_type(entry.returns))
        def apply(*columns: pa.Array) -> pa.Array:
            result = func(
                *[values.to_numpy(zero_copy_only=False) for values in columns]
            )
            return pa.array(result, arrow_type, from_pandas=True)

        return apply

    def _resolve(
        self, name: str, kind: str, num_args: int
    ) -> tuple[FunctionEntry, Any]:
        if name not in self._functions:
            raise KeyError(f"there is no function {name!r}")
        entry, func = self._functions[name]
        if entry.kind != kind:
            raise TypeError(f"{name} is {entry.kind}, not {kind}")
        if not entry.min_args <= num_args <= entry.max_args:
            raise TypeError(
                f"{name} takes {entry.min_args} to {entry.max_args} arguments, not {num_args}"
            )
        return entry, func
