"""Readers for wide-column stores represented as one row per cell version. A cell's value is its latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.encodings import query_string
from feedmill.functions.text_forms import parse_text
from feedmill.functions.types import Schema, column
from feedmill.plans.skew import HotKeys, lookup
from feedmill.plans.storage import materialize


def column_catalog(cells: DataFrame) -> DataFrame:
    """List a store's tables and columns, with each column's row count, version count and last write time."""
    return cells.groupBy("store_table", "col_name").agg(
        F.count_distinct("row_key").alias("row_count"),
        F.count("*").alias("version_count"),
        F.max("written_at").alias("last_written_at"),
    )


def get_latest_cells(cells: DataFrame, table: str) -> DataFrame:
    versions = cells.filter(F.col("store_table") == table).groupBy(
        "row_key", "col_name"
    )
    return versions.agg(F.max_by("cell_text", "written_at").alias("cell_text"))


def load_rows(cells: DataFrame, table: str, schema: Schema) -> DataFrame:
    """Return one typed row per row key. One aggregation selects the latest versions and pivots, in a single shuffle."""
    schema = dict(schema)

    def get_latest_value(name: str) -> Column:
        return F.max_by(
            "cell_text", F.when(F.col("col_name") == name, F.col("written_at"))
        ).alias(name)

    typed_columns = [
        parse_text(column(name), type_name, compact=True).alias(name)
        for name, type_name in schema.items()
    ]
    pivoted_df = (
        cells.filter(F.col("store_table") == table)
        .groupBy("row_key")
        .agg(*map(get_latest_value, schema))
    )
    return pivoted_df.select("row_key", *typed_columns)


def get_row(
    cells: DataFrame, table: str, row_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row's ``columns`` as raw strings. The key filter is pushed down to the scan."""
    return load_rows(
        cells.filter(F.col("row_key") == row_key),
        table,
        dict.fromkeys(columns, "STRING"),
    )


def get_rows(
    cells: DataFrame, table: str, row_keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` as raw strings for each key in ``row_keys``; ``found`` indicates whether the row exists."""
    rows = load_rows(cells, table, dict.fromkeys(columns, "STRING")).withColumn(
        "found", F.lit(True)
    )
    joined_df = row_keys.toDF("row_key").distinct().join(rows, "row_key", "left")
    return joined_df.select(
        "row_key",
        F.coalesce("found", F.lit(False)).alias("found"),
        *map(column, columns),
    )


def to_query_strings(cells: DataFrame, table: str) -> DataFrame:
    """Encode each row's non-null cells as a URL query string, sorted bytewise by column name."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.col("col_name").alias("key"), F.col("cell_text").alias("value"))
        )
    )
    non_null_cells = get_latest_cells(cells, table).filter(
        F.col("cell_text").isNotNull()
    )
    return non_null_cells.groupBy("row_key").agg(
        query_string(entries).alias("query_string"),
        F.count("*").cast("int").alias("param_count"),
    )


def count_rows_per_guid(cells: DataFrame, table: str, col_name: str) -> DataFrame:
    """Return each row's canonical GUID and the number of rows that share it (0 if the GUID is malformed)."""
    guids = load_rows(
        cells.filter(F.col("col_name") == col_name), table, {col_name: "UUID"}
    ).toDF("row_key", "guid")
    guids = materialize(guids, "guids")
    guid_counts = guids.groupBy("guid").agg(F.count("guid").alias("holder_count"))
    joined_df = lookup(guids, guid_counts, HotKeys(guids, ["guid"]))
    return joined_df.select(
        "row_key", "guid", F.coalesce("holder_count", F.lit(0)).alias("holder_count")
    )
