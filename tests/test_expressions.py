"""Tests for validating candidate solutions against variable bounds and types."""

import pytest
from pyspark.errors import SparkRuntimeException

from feedmill.operators.expressions import check_variables
from tests.support import assert_same_rows

VARIABLE_SCHEMA = (
    "variable_id int, var_type string, lower_bound double, upper_bound double"
)


def test_checks_constraints_per_variable_type(spark):
    cases = [
        (("C", None, 5.0), -9.5, (0.0, 0.0, True)),
        (("B", 3.0, 9.0), 1.25, (0.25, 0.25, False)),
        (("I", 3.0, 9.0), 4.0000001, (0.0, 1e-7, True)),
        (("S", 3.0, 9.0), 0.5, (0.5, 0.0, False)),
        (("N", 3.0, 9.0), 0.0, (0.0, 0.0, True)),
        (("C", 0.0, 1.0), float("nan"), (None, None, False)),
    ]
    variables_df = spark.createDataFrame(
        [(i, *case[0]) for i, case in enumerate(cases)], VARIABLE_SCHEMA
    )
    solution_df = spark.createDataFrame(
        enumerate(case[1] for case in cases), "variable int, value double"
    )
    checked_df = check_variables(variables_df, solution_df).drop(
        "var_type", "candidate", "lower_bound", "upper_bound"
    )
    assert_same_rows(checked_df, [(i, *case[2]) for i, case in enumerate(cases)])


def test_rejects_unknown_variable_type(spark):
    variables_df = spark.createDataFrame([(1, "X", 0.0, 1.0)], VARIABLE_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="type is unknown"):
        check_variables(variables_df, spark.sql("SELECT 1 variable, 0.5 value")).select(
            "satisfied"
        ).collect()
