"""Jobs that check constraints and evaluate objectives for candidate solutions of large sparse models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.codes import translate
from feedmill.operators import expressions
from feedmill.sources.tables import read_table


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat each order as a constraint on the retail value of its line items and compute the violation."""
    sense = translate(F.col("o_orderstatus"), {"F": "<", "O": ">"}, F.lit("="))
    constraints = read_table(spark, data_dir, "orders").select(
        "o_orderkey", sense, "o_totalprice"
    )
    terms = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_quantity", "l_partkey"
    )
    return expressions.check_constraints(
        constraints.toDF("constraint_id", "sense", "rhs"),
        terms.toDF("constraint_id", "coefficient", "variable"),
        read_table(spark, data_dir, "part")
        .select("p_partkey", "p_retailprice")
        .toDF("variable", "value"),
    )


def quadratic_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each order as an objective with linear terms in parts and quadratic terms in parts and suppliers."""
    line_items = read_table(spark, data_dir, "lineitem")
    terms = line_items.select(
        "l_orderkey", "l_quantity", "l_partkey", "l_discount", "l_suppkey"
    )
    return expressions.evaluate_objectives(
        terms.toDF(
            "model_id", "coefficient", "variable", "pair_coefficient", "partner"
        ),
        read_table(spark, data_dir, "part")
        .select("p_partkey", "p_size")
        .toDF("variable", "value"),
        read_table(spark, data_dir, "supplier")
        .select("s_suppkey", "s_acctbal")
        .toDF("variable", "value"),
    )
