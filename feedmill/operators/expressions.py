"""Evaluate large sparse linear and quadratic expressions at a candidate solution. This module is not a solver.

Terms are stored as rows, and a solution is a table of ``variable`` and ``value``. The join inputs are plain
scans, so Spark broadcasts the solution when it is small enough and otherwise splits partitions skewed by
a frequent variable. Sums use map-side aggregation, regardless of how many terms an expression has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null

FEASIBILITY_TOLERANCE = 1e-6

# Variable type codes. Semi-continuous and semi-integer variables may be zero even if zero is outside their bounds.
CONTINUOUS, BINARY, INTEGER, SEMI_CONTINUOUS, SEMI_INTEGER = VARIABLE_TYPES = "CBISN"


def evaluate_linear_terms(terms: DataFrame, solution: DataFrame, key: str) -> DataFrame:
    """For each ``key``, sum ``coefficient`` times the value of ``variable`` as ``lhs`` and count the valid terms.

    Terms with an unknown variable or a non-finite factor are skipped.
    """
    product = finite_or_null(F.col("coefficient")) * F.col("variable_value")
    joined_df = _join_solution_value(terms, solution, "variable")
    return joined_df.groupBy(key).agg(
        F.count(product).alias("term_count"), _sum_or_zero(product).alias("lhs")
    )


def check_constraints(
    constraints: DataFrame,
    terms: DataFrame,
    solution: DataFrame,
    tolerance: float = FEASIBILITY_TOLERANCE,
) -> DataFrame:
    """Compute the violation of each constraint.

    A constraint has a ``constraint_id``, a ``sense`` (``<``, ``>`` or ``=``) and an ``rhs``.
    Constraints without a finite ``rhs`` are dropped.
    """
    valid_constraints = constraints.filter(finite_or_null(F.col("rhs")).isNotNull())
    valid_constraints = valid_constraints.join(
        evaluate_linear_terms(terms, solution, "constraint_id"), "constraint_id", "left"
    )
    sense = F.col("sense")
    lhs = F.coalesce("lhs", F.lit(0.0))
    residual = lhs - F.col("rhs")
    signed_violation = (
        F.when(sense == "<", residual)
        .when(sense == ">", -residual)
        .when(sense == "=", F.abs(residual))
        .otherwise(F.raise_error("a constraint's sense must be '<', '>' or '='"))
    )
    violation = F.greatest(signed_violation, F.lit(0.0))
    return valid_constraints.select(
        "constraint_id",
        sense,
        F.coalesce("term_count", F.lit(0)).alias("term_count"),
        lhs.alias("lhs"),
        "rhs",
        violation.alias("violation"),
        (violation <= tolerance).alias("satisfied"),
    )


def check_variables(
    variables: DataFrame, solution: DataFrame, tolerance: float = FEASIBILITY_TOLERANCE
) -> DataFrame:
    """Compute the solution's bound and integrality violations for each variable.

    A variable has a ``variable_id``, ``var_type``, ``lower_bound`` and ``upper_bound``. Binary variables are bounded
    by 0 and 1; otherwise a null bound means unbounded. A variable without a finite value has null violations and
    is not satisfied.
    """
    var_type = F.col("var_type")
    value = F.col("variable_id_value")
    zero = F.lit(0.0)
    validated_type = F.when(var_type.isin(*VARIABLE_TYPES), var_type).otherwise(
        F.raise_error("a variable's type is unknown")
    )
    lower = F.when(var_type == BINARY, 0.0).otherwise(F.col("lower_bound"))
    upper = F.when(var_type == BINARY, 1.0).otherwise(F.col("upper_bound"))
    bound_distance = F.greatest(lower - value, value - upper, zero)
    bound_violation = F.when(
        validated_type.isin(SEMI_CONTINUOUS, SEMI_INTEGER),
        F.least(bound_distance, F.abs(value)),
    ).otherwise(bound_distance)
    integer_violation = F.when(
        var_type.isin(BINARY, INTEGER, SEMI_INTEGER), F.abs(value - F.rint(value))
    ).otherwise(zero)
    return _join_solution_value(variables, solution, "variable_id").select(
        "variable_id",
        validated_type.alias("var_type"),
        value.alias("candidate"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        F.when(value.isNotNull(), bound_violation).alias("bound_violation"),
        F.when(value.isNotNull(), integer_violation).alias("integer_violation"),
        (
            value.isNotNull()
            & (bound_violation <= tolerance)
            & (integer_violation <= tolerance)
        ).alias("satisfied"),
    )


def evaluate_objectives(
    terms: DataFrame, solution: DataFrame, partner_solution: DataFrame | None = None
) -> DataFrame:
    """Compute the objective value for each ``model_id``.

    Each row holds a linear term, ``coefficient * variable``, and a quadratic term,
    ``pair_coefficient * variable * partner``. Pass ``partner_solution`` if partners are a separate set of variables.
    """
    joined_df = _join_solution_value(terms, solution, "variable")
    joined_df = _join_solution_value(
        joined_df, solution if partner_solution is None else partner_solution, "partner"
    )
    linear = finite_or_null(F.col("coefficient")) * F.col("variable_value")
    quadratic = (
        finite_or_null(F.col("pair_coefficient"))
        * F.col("variable_value")
        * F.col("partner_value")
    )
    return joined_df.groupBy("model_id").agg(
        _sum_or_zero(linear).alias("linear_value"),
        _sum_or_zero(quadratic).alias("quadratic_value"),
        (_sum_or_zero(linear) + _sum_or_zero(quadratic)).alias("objective"),
        (2 * F.count("*") - F.count(linear) - F.count(quadratic)).alias(
            "skipped_terms"
        ),
    )


def _join_solution_value(
    terms: DataFrame, solution: DataFrame, join_key: str
) -> DataFrame:
    value = finite_or_null(F.col("value").cast("double")).alias(f"{join_key}_value")
    return terms.join(
        solution.select(F.col("variable").alias(join_key), value), join_key, "left"
    )


def _sum_or_zero(products: Column) -> Column:
    return F.coalesce(F.sum(products), F.lit(0.0))
