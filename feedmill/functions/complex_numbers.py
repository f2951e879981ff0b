"""Complex numbers represented as ``struct<re double, im double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_number(re: Column | float, im: Column | float = 0.0) -> Column:
    return F.struct(
        F.lit(re).cast("double").alias("re"), F.lit(im).cast("double").alias("im")
    )


def magnitude(z: Column) -> Column:
    return F.hypot(z["re"], z["im"])


def multiply(a: Column, b: Column) -> Column:
    return complex_number(
        a["re"] * b["re"] - a["im"] * b["im"], a["re"] * b["im"] + a["im"] * b["re"]
    )
