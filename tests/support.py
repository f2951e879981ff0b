"""Test helpers for creating Spark sessions, running reference SQL and comparing rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedmill.session import build_session


def start_session(shared_dir: Path) -> SparkSession:
    """Start a local session with task retries and a DST time zone, which must not affect any result."""
    spark = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(shared_dir),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def to_sorted_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return sorted((tuple(row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, using ``tolerance`` as the absolute and relative float tolerance."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, want in zip(actual, expected):
        assert got == want or _is_close(
            got, want, tolerance
        ), f"\n got {got}\nwant {want}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not _contains_float(value)]
    return non_float_reprs, repr(row)


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def make_objects_df(
    spark: SparkSession, contents: dict[str, bytes | None]
) -> DataFrame:
    return spark.createDataFrame(contents.items(), "object_key string, content binary")


def read_stored_objects(
    data_dir: str, suffix: str = ""
) -> list[tuple[str, bytes | None]]:
    sql = f"SELECT object_key, content FROM bucket_objects WHERE ends_with(object_key, '{suffix}')"
    return to_sorted_tuples(run_sql(sql, data_dir))
