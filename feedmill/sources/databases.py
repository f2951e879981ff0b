"""JDBC access to relational databases: load query results and append rows without duplicates."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.types import column
from feedmill.plans.skew import get_earliest_per_key
from feedmill.plans.storage import SharedPath, new_scratch_path
from feedmill.sinks.partitioned import Table, Transform

DATABASE_URL = "spark.feedmill.databaseUrl"
DEFAULT_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A database client configured by a JDBC URL and Spark JDBC options such as ``user`` and ``password``."""

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.feedmill.databaseUrl``.

        If it is unset, a local session falls back to a new embedded Derby database visible only to its process.
        """
        if url := spark.conf.get(DATABASE_URL, None):
            return cls(spark, url)
        db_dir = SharedPath(spark, new_scratch_path(spark, "database")).qualified()
        if not (spark.sparkContext._jsc.isLocal() and db_dir.startswith("file:")):
            raise RuntimeError(
                f"set {DATABASE_URL} to a database that all executors can reach"
            )
        SharedPath(spark, f"{db_dir}/README").write_text(
            "An embedded database of one application.\n"
        )
        db_dir = db_dir.removeprefix("file:")
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{db_dir}/data;create=true")

    def quote(self, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def execute(self, statement: str) -> int:
        """Execute a DDL or DML statement and return the number of affected rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def query(
        self,
        sql: str,
        batch_size: int = DEFAULT_BATCH_SIZE,
        split_by: str | None = None,
    ) -> DataFrame:
        """Fetch query results in batches, range-partitioning the read on the integer column ``split_by`` if set."""
        if not sql.strip():
            raise ValueError("the query is empty")
        if batch_size < 1:
            raise ValueError("the batch size must be positive")
        reader = self._reader(f"({sql}) q").option("fetchsize", batch_size)
        if split_by is not None:
            partition_col = self.quote(split_by)
            bounds_reader = self._reader(
                f"(SELECT MIN({partition_col}) AS lo, MAX({partition_col}) AS hi FROM ({sql}) q) b"
            )
            lower, upper = bounds_reader.load().first()
            if lower is not None:
                num_partitions = min(
                    self.max_connections, self.spark.sparkContext.defaultParallelism
                )
                options = {
                    "partitionColumn": split_by,
                    "lowerBound": lower,
                    "upperBound": upper,
                    "numPartitions": num_partitions,
                }
                reader = reader.options(**options)
        return reader.load()

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        return self.query(f"SELECT * FROM {table}", split_by=split_by)

    def load(
        self,
        sql: str,
        target: Table,
        *,
        batch_size: int = DEFAULT_BATCH_SIZE,
        split_by: str | None = None,
        transform: Transform | None = None,
    ) -> Table:
        """Run a query, apply ``transform`` and append the result to ``target``. Column types must match."""
        return target.append(self.query(sql, batch_size, split_by), transform)

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows in parallel, creating the table if needed. Task retries may insert duplicates."""
        options = {
            "batchsize": str(DEFAULT_BATCH_SIZE),
            "numPartitions": str(self.max_connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically and exactly once, creating the table if needed.

        Tasks write to a staging table, tagging rows with their partition and attempt IDs. A single
        statement then copies one attempt per partition to the target, so losing an executor just
        after it commits does not produce duplicates.
        """

        def add_task_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            context = TaskContext.get()
            for batch in batches:
                ids = [
                    pa.repeat(value, batch.num_rows)
                    for value in (context.partitionId(), context.taskAttemptId())
                ]
                yield batch.append_column("staged_task", ids[0]).append_column(
                    "staged_attempt", ids[1]
                )

        staging_table = f"staged_{uuid.uuid4().hex[:16]}"
        tagged_df = df.mapInArrow(
            add_task_ids,
            f"{df.schema.toDDL()}, staged_task bigint, staged_attempt bigint",
        )
        columns_sql = ", ".join(map(self.quote, df.columns))
        task_col = self.quote("staged_task")
        attempt_col = self.quote("staged_attempt")
        self.insert(df.limit(0), table)
        self.insert(tagged_df.limit(0), staging_table)
        try:
            self.insert(tagged_df, staging_table)
            latest_attempts_sql = (
                f"SELECT MAX({attempt_col}) FROM {staging_table} GROUP BY {task_col}"
            )
            self.execute(
                f"INSERT INTO {table} ({columns_sql}) SELECT {columns_sql} FROM {staging_table} WHERE {attempt_col} IN ({latest_attempts_sql})"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def append_new(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        order: Sequence[str],
        reject_table: Table,
        split_by: str | None = None,
    ) -> None:
        """Deduplicate on ``keys``, keeping the first row by ``order``, and :meth:`append` rows with new keys.

        Rows with a null key go to ``reject_table``. Keys are compared in Spark, so the database's collation
        (case sensitivity, trailing spaces) does not apply. The table must have no concurrent writers.
        """
        self.insert(df.limit(0), table)
        has_key = F.lit(True)
        for key in keys:
            has_key &= column(key).isNotNull()
        existing_keys_df = self.read(table, split_by).select(*keys)
        new_df = get_earliest_per_key(df.filter(has_key), keys, order).join(
            existing_keys_df, list(keys), "left_anti"
        )
        self.append(new_df.select(*df.columns), table)
        reject_table.declare(df.schema)
        reject_table.append(df.filter(~has_key).subtract(reject_table.read()))

    def _reader(self, source: str) -> DataFrameReader:
        options = {"preferTimestampNTZ": "true", **self.options}
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=source, **options
        )
