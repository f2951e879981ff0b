"""Define versioned feed table schemas and upgrade archives to the current version."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedmill.functions.types import schema_table, struct_type
from feedmill.sinks.partitioned import Table

CURRENT_VERSION = 2
SYMBOL_DIGITS = 6

_TICK_FIELDS = {
    "market_code": "INT",
    "channel": "LONG",
    "trade_date": "INT",
    "seq": "LONG",
}
_PRICE_QUANTITY_FIELDS = {"price": "LONG", "quantity": "LONG"}
_ACTION_FIELDS = {"packed_time": "INT", "op": "INT", "side": "INT"}
_ORDER_ID_FIELDS = {"buy_order_id": "LONG", "sell_order_id": "LONG"}
_LEVEL_FIELDS = {
    name: "LONG[]" for name in ("bid_prices", "bid_qtys", "ask_prices", "ask_qtys")
}

# Snapshot data type for each security type, and the metric fields of a snapshot.
SNAPSHOT_TYPES = {
    "stock": "snapshot",
    "bond": "bond_snapshot",
    "fund": "fund_snapshot",
    "etf": "fund_snapshot",
}
SNAPSHOT_METRIC_FIELDS = {
    "last_price": "DOUBLE",
    "turnover": "FLOAT",
    "volume": "LONG",
    "num_trades": "INT",
} | _LEVEL_FIELDS
_QUOTE_FIELDS = {
    "snap_id": "LONG",
    **dict.fromkeys(["data_type", "market", "symbol", "phase"], "SYMBOL"),
}

# Version 1 identifies a security by integer code; version 2 uses its symbol.
_CODE = {"security_code": "INT"}
_SYMBOL = {"symbol": "SYMBOL"}

FEED_SCHEMAS = {
    "order": {
        1: _TICK_FIELDS | _CODE | _PRICE_QUANTITY_FIELDS,
        2: _TICK_FIELDS
        | _SYMBOL
        | _PRICE_QUANTITY_FIELDS
        | {"threshold_price": "LONG"},
    },
    "trade": {
        1: _TICK_FIELDS | _CODE | _PRICE_QUANTITY_FIELDS,
        2: _TICK_FIELDS | _SYMBOL | _PRICE_QUANTITY_FIELDS | _ORDER_ID_FIELDS,
    },
    "order_trade": {
        2: _TICK_FIELDS
        | {"msg_type": "SYMBOL"}
        | _SYMBOL
        | _ACTION_FIELDS
        | _ORDER_ID_FIELDS
        | _PRICE_QUANTITY_FIELDS
    },
    **dict.fromkeys(
        SNAPSHOT_TYPES.values(),
        {2: _QUOTE_FIELDS | {"quoted_at": "TIMESTAMP"} | SNAPSHOT_METRIC_FIELDS},
    ),
}

# Columns that a subscriber can append to any schema, keyed by flag name.
OPTIONAL_COLUMNS = {
    "received_time": {"received_at": "TIMESTAMP"},
    "daily_index": {"daily_index": "LONG"},
    "elapsed": {"latency_us": "LONG"},
}


def feed_schema(
    data_type: str, version: int = CURRENT_VERSION, **flags: bool
) -> StructType:
    """Return the schema for a data type and version, including the optional columns enabled by ``flags``."""
    if data_type not in FEED_SCHEMAS:
        raise ValueError(
            f"unknown data type {data_type!r}; use one of {', '.join(FEED_SCHEMAS)}"
        )
    if version not in FEED_SCHEMAS[data_type]:
        raise ValueError(
            f"{data_type} has no version {version}; use one of {list(FEED_SCHEMAS[data_type])}"
        )
    if unknown_flags := [flag for flag in flags if flag not in OPTIONAL_COLUMNS]:
        raise ValueError(
            f"unknown options {unknown_flags}; use any of {', '.join(OPTIONAL_COLUMNS)}"
        )
    optional_columns = [
        columns for flag, columns in OPTIONAL_COLUMNS.items() if flags.get(flag)
    ]
    return struct_type(
        reduce(dict.__or__, optional_columns, FEED_SCHEMAS[data_type][version])
    )


def describe_feed(
    spark: SparkSession, data_type: str, version: int = CURRENT_VERSION, **flags: bool
) -> DataFrame:
    return schema_table(spark, feed_schema(data_type, version, **flags))


def upgrade_schema(
    archives: Mapping[int, DataFrame], data_type: str, **flags: bool
) -> DataFrame:
    """Upgrade archives, keyed by version, to the current schema and union them without a shuffle.

    ``data_version`` records each row's source version. Columns missing from an archive are filled with
    nulls, except ``symbol``, which is derived from ``security_code``.
    """
    current_schema = feed_schema(data_type, **flags)

    def resolve_column(archive_df: DataFrame, field: StructField) -> Column:
        if field.name in archive_df.columns:
            return F.col(field.name)
        if field.name == "symbol":
            digits = F.col("security_code").cast("string")
            return F.lpad(
                digits, F.greatest(F.length(digits), F.lit(SYMBOL_DIGITS)), "0"
            )
        return F.lit(None).cast(field.dataType)

    upgraded_dfs = []
    for version, archive_df in archives.items():
        actual_types = {field.name: field.dataType for field in archive_df.schema}
        expected_schema = feed_schema(data_type, version)
        if invalid_columns := [
            field.name
            for field in expected_schema
            if actual_types.get(field.name) != field.dataType
        ]:
            raise TypeError(
                f"the version {version} archive lacks or mistypes {invalid_columns}"
            )
        columns = [
            resolve_column(archive_df, field).alias(field.name)
            for field in current_schema
        ]
        upgraded_dfs.append(
            archive_df.select(F.lit(version).alias("data_version"), *columns)
        )
    return reduce(DataFrame.unionByName, upgraded_dfs)


def upgrade_archives(
    paths_by_version: Mapping[int, str], data_type: str, target: Table, **flags: bool
) -> Table:
    """Read Parquet archive directories, apply :func:`upgrade_schema` and append the result to ``target``."""
    archives = {
        version: target.spark.read.parquet(path)
        for version, path in paths_by_version.items()
    }
    return target.append(upgrade_schema(archives, data_type, **flags))
