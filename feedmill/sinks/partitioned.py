"""Partitioned, sorted Parquet tables: the target of every bulk load."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.types import column, validate_schema
from feedmill.plans.parallelism import get_partition_size_settings
from feedmill.plans.storage import SharedPath
from feedmill.session import session_settings

Transform = Callable[[DataFrame], DataFrame]

_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files readable by any engine, with its schema and partitioning in a metadata file.

    The metadata lets appends be validated before writing, preserves the types and order of partition
    columns, and makes an empty table readable. Set ``arrives_grouped`` when each append spans only a few
    partitions (e.g. a live feed partitioned by day), so no shuffle is needed to produce large files.
    ``page_rows`` limits the rows per Parquet page, the smallest unit read when filtering on the sort columns.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    arrives_grouped: bool = False
    page_rows: int | None = None

    def exists(self) -> bool:
        return self._description().exists()

    def declare(self, schema: StructType) -> None:
        """Create the table, or validate the schema and partitioning if it already exists."""
        if unknown := [
            name
            for name in (*self.partition_by, *self.sort_by)
            if name not in schema.names
        ]:
            raise ValueError(f"cannot partition or sort by unknown columns {unknown}")
        metadata_path = self._description()
        if not metadata_path.exists():
            metadata_path.write_text(
                json.dumps(
                    {
                        "schema": schema.jsonValue(),
                        "partition_by": list(self.partition_by),
                    }
                )
            )
            return
        metadata = json.loads(metadata_path.read_text())
        validate_schema(
            schema, StructType.fromJson(metadata["schema"]), f"table {self.path}"
        )
        if metadata["partition_by"] != list(self.partition_by):
            raise ValueError(
                f"table {self.path} is partitioned by {metadata['partition_by']}"
            )

    def append(self, df: DataFrame, transform: Transform | None = None) -> Table:
        """Append rows after applying the optional ``transform``. Existing files are never modified."""
        df = df.transform(transform) if transform else df
        self.declare(df.schema)
        self.write_files(df, self.path)
        return self

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write rows using the table's partitioning and sort order.

        Rebalancing, unlike repartitioning, lets Spark split skewed partitions across tasks
        and coalesce small ones, which produces evenly sized files.
        """
        settings = {}
        if self.partition_by and not self.arrives_grouped:
            df, settings = df.hint(
                "rebalance", *self.partition_by
            ), get_partition_size_settings(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options = (
            {"parquet.page.row.count.limit": self.page_rows} if self.page_rows else {}
        )
        with session_settings(df.sparkSession, settings):
            df.write.mode("append").options(**options).partitionBy(
                *self.partition_by
            ).parquet(folder)

    def schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(self._description().read_text())["schema"]
        )

    def read(self) -> DataFrame:
        schema = self.schema()
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(column, schema.names))
        )

    def _description(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{_METADATA_FILE}")


def range_partition(value: Column, boundaries: Sequence) -> Column:
    """Return the lower bound of the half-open range containing the value, or null if there is none."""
    if len(boundaries) < 2 or any(low >= high for low, high in pairwise(boundaries)):
        raise ValueError("range boundaries must be at least two ascending values")
    lower_bound = F.when(value >= boundaries[-1], None)
    for low in reversed(boundaries[:-1]):
        lower_bound = lower_bound.when(value >= low, low)
    return lower_bound


def list_partition(
    value: Column, partition_values: Mapping[str | int, Sequence]
) -> Column:
    """Return the name of the partition whose list contains the value, or null if there is none."""
    return F.coalesce(
        *[
            F.when(value.isin(*members), name)
            for name, members in partition_values.items()
        ]
    )


def hash_partition(value: Column, num_buckets: int) -> Column:
    if num_buckets < 1:
        raise ValueError("a hash scheme needs at least one bucket")
    return F.pmod(F.hash(value), F.lit(num_buckets))


def append_partitioned(df: DataFrame, table: Table, quarantine_table: Table) -> Table:
    """Append rows to ``table``, routing those with a null partition value to ``quarantine_table``."""
    has_partition = F.lit(True)
    for name in table.partition_by:
        has_partition &= column(name).isNotNull()
    table.declare(df.schema)
    quarantine_table.append(df.filter(~has_partition))
    return table.append(df.filter(has_partition))
