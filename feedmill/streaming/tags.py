"""Streaming jobs for plant tags: route readings by value type and maintain each tag's current value."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.tags import (
    VALUE_TYPES,
    get_latest_readings,
    value_column,
    with_typed_values,
)
from feedmill.streaming.job import StreamJob

_READING_COLUMNS = [
    "tag",
    "reading_id",
    "read_at",
    "value_type",
    "value_text",
    "quality",
]


class TagRouter(StreamJob):
    """Route valid readings to ``tables`` by value type, and invalid ones to ``rejected`` with the reason."""

    def __init__(self, readings_df: DataFrame, folder: str):
        super().__init__(with_typed_values(readings_df), folder)
        self.tables = {
            value_type: self.batch_table(
                value_type.lower(),
                _filter_by_value_type(self.stream, value_type).schema,
            )
            for value_type in VALUE_TYPES
        }
        self.rejected = self.batch_table(
            "rejected", _select_rejected_readings(self.stream).schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        for value_type, table in self.tables.items():
            table.append_batch(_filter_by_value_type(batch_df, value_type), batch_id)
        self.rejected.append_batch(_select_rejected_readings(batch_df), batch_id)

    def accepted(self) -> DataFrame:
        """Return the union of all typed tables, with one value column per type."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, [table.read() for table in self.tables.values()])


class TagUpsert(StreamJob):
    """Upsert writes into ``current``; late data never overwrites a newer value. Invalid writes go to ``refused``."""

    def __init__(self, writes_df: DataFrame, folder: str):
        missing_field_reason = F.when(F.col("read_at").isNull(), "no_time").when(
            F.col("value_text").isNull(), "no_value"
        )
        checked_df = with_typed_values(writes_df).select(
            *_READING_COLUMNS,
            F.coalesce("problem", missing_field_reason).alias("problem"),
        )
        super().__init__(checked_df, folder)
        self.current = self.keyed_table(
            "current", checked_df.drop("problem").schema, ["tag"]
        )
        self.refused = self.batch_table("refused", checked_df.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(F.col("problem").isNull()).drop("problem")
        self.current.upsert(
            get_latest_readings(
                valid_df.unionByName(self.current.lookup(valid_df, before=batch_id))
            ),
            batch_id,
        )
        self.refused.append_batch(_select_rejected_readings(batch_df), batch_id)


def _filter_by_value_type(readings_df: DataFrame, value_type: str) -> DataFrame:
    valid_df = readings_df.filter(
        F.col("problem").isNull() & (F.col("value_type") == value_type)
    )
    return valid_df.select(
        "reading_id",
        "tag",
        "read_at",
        "quality",
        "value_type",
        value_column(value_type),
    )


def _select_rejected_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.filter(F.col("problem").isNotNull()).select(
        *_READING_COLUMNS, "problem"
    )
