"""Named datasets whose string columns have a fixed maximum width."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.types import column, validate_schema
from feedmill.plans.storage import SharedPath
from feedmill.sinks.partitioned import Table

_WIDTH_METADATA_KEY = "width_bytes"


class DatasetContainer:
    """A directory of datasets. Each stores its column widths, so later appends are truncated consistently."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def names(self) -> list[str]:
        return [
            name
            for name in SharedPath(self._spark, self._folder).children()
            if self._table(name).exists()
        ]

    def create(self, name: str, df: DataFrame, widths: Mapping[str, int]) -> None:
        """Create a dataset. ``widths`` limits string columns in UTF-8 bytes, and ``was_cut`` flags truncated rows."""
        table = self._table(name)
        if table.exists():
            raise FileExistsError(f"there already is a dataset {name!r}")
        if invalid := [
            col
            for col, width in widths.items()
            if (col, "string") not in df.dtypes or width < 1
        ]:
            raise ValueError(f"{invalid} must be text columns with a positive width")
        table.append(_truncate_to_widths(df, widths))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows that match the dataset's schema, leaving existing rows unchanged."""
        table = self._table(name)
        if not table.exists():
            raise FileNotFoundError(f"there is no dataset {name!r}")
        schema = table.schema()[:-1]
        validate_schema(df.schema, schema, f"dataset {name}")
        widths = {
            field.name: field.metadata[_WIDTH_METADATA_KEY]
            for field in schema
            if _WIDTH_METADATA_KEY in field.metadata
        }
        table.append(_truncate_to_widths(df, widths))

    def read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._folder}/{name}")


def truncate_to_bytes(text: Column, width: int) -> Column:
    """Return the longest prefix of whole code points that fits in ``width`` UTF-8 bytes."""
    data = text.cast("binary")
    # An offset is a character boundary unless a continuation byte follows it. A character has at most three of those.
    ends = range(width, max(width - 4, -1), -1)
    boundaries = [
        F.when(~data.substr(end + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf")), end)
        for end in ends
    ]
    return data.substr(F.lit(1), F.coalesce(*boundaries, F.lit(width))).cast("string")


def _truncate_to_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    columns, is_truncated = [], F.lit(False)
    for name in df.columns:
        if name in widths:
            columns.append(
                truncate_to_bytes(column(name), widths[name]).alias(
                    name, metadata={_WIDTH_METADATA_KEY: widths[name]}
                )
            )
            is_truncated |= F.octet_length(column(name)) > widths[name]
        else:
            columns.append(column(name))
    return df.select(*columns, F.coalesce(is_truncated, F.lit(False)).alias("was_cut"))
