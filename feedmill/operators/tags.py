"""Plant tags: convert long-format readings to typed values, a wide table or a namespace tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text_forms import parse_text
from feedmill.functions.types import Schema
from feedmill.plans.skew import get_latest_per_key

# Maps a reading's declared value type to its column type.
VALUE_TYPES = {"DOUBLE": "DOUBLE", "INT": "LONG", "BOOL": "BOOL", "STRING": "STRING"}


def value_column(value_type: str) -> str:
    return f"{value_type.lower()}_value"


def with_typed_values(readings: DataFrame) -> DataFrame:
    """Add one column per value type, populated for readings of that type, and any validation error in ``problem``."""
    declared_type = F.col("value_type")
    text = F.col("value_text")
    typed_columns, parse_failed = {}, text.isNotNull()
    for value_type, column_type in VALUE_TYPES.items():
        typed_columns[value_column(value_type)] = F.when(
            declared_type == value_type, parse_text(text, column_type)
        )
        parse_failed &= F.col(value_column(value_type)).isNull()
    error = F.when(
        declared_type.isNull() | ~declared_type.isin(*VALUE_TYPES), "unknown_type"
    ).when(parse_failed, "wrong_type")
    return readings.withColumns(typed_columns).withColumn("problem", error)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each tag, breaking timestamp ties by latest arrival."""
    return get_latest_per_key(readings, ["tag"], ["read_at", "reading_id"])


def pivot_readings(
    readings: DataFrame, points: Schema, unit_depth: int = 2
) -> DataFrame:
    """Pivot to one row per unit and timestamp, with a typed value and quality per point, in a single aggregation.

    The unit is a tag's first ``unit_depth`` segments and the point is the rest.
    """
    points = dict(points)
    point = F.get(F.split("tag", r"\.", unit_depth + 1), unit_depth)
    point_readings = readings.withColumns(
        {"unit": F.substring_index("tag", ".", unit_depth), "point": point}
    ).filter(F.col("read_at").isNotNull() & F.col("point").isin(*points))

    def latest_reading(name: str) -> Column:
        return F.max_by(
            F.struct("value_text", "quality"),
            F.when(F.col("point") == name, F.col("reading_id")),
        )

    columns = []
    for name, column_type in points.items():
        columns.append(
            parse_text(latest_reading(name)["value_text"], column_type).alias(
                f"{name}_value"
            )
        )
        columns.append(latest_reading(name)["quality"].alias(f"{name}_quality"))
    return point_readings.groupBy("unit", "read_at").agg(*columns)


def build_namespace_tree(readings: DataFrame) -> DataFrame:
    """Return one row per node of the dotted tag paths, with statistics rolled up over its subtree.

    Readings are aggregated per tag before the paths are exploded.
    """
    tags = readings.groupBy("tag").agg(
        F.count("*").alias("readings"), F.max("read_at").alias("read_at")
    )
    segments = F.split("tag", r"\.", -1)
    depth = F.col("depth")

    def path_prefix(length: Column) -> Column:
        return F.array_join(F.slice(segments, 1, length), ".")

    child = F.get(segments, depth)
    return (
        tags.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(segments))))
        .groupBy(
            path_prefix(depth).alias("node_path"),
            F.when(depth > 1, path_prefix(depth - 1)).alias("parent_path"),
            depth,
        )
        .agg(
            F.bool_or(child.isNull()).alias("is_tag"),
            F.count_distinct(child).alias("child_count"),
            F.count("*").alias("tag_count"),
            F.sum("readings").alias("reading_count"),
            F.max("read_at").alias("last_read_at"),
        )
    )
