"""Tests for database reads and writes, key-value sinks and message publishing."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.operators.decoders import CsvDecoder
from feedmill.sinks import key_value
from feedmill.sinks.arrow_messages import (
    from_arrow_payloads,
    to_arrow_messages,
    to_arrow_payloads,
)
from feedmill.sinks.partitioned import Table
from feedmill.sinks.publish import CsvPublisher, encode, publish, to_kafka_records
from feedmill.sources.databases import Database
from feedmill.sources.message_log import from_kafka_records, stream_log
from feedmill.sources.tables import read_table
from feedmill.streaming.messages import MessageIngest
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def database(spark):
    return Database.of_session(spark)


def test_load_applies_transform_and_validates_target_schema(spark, database, tmp_path):
    rows = [
        (n, "a " if n else None, Decimal("1.001"), datetime(2024, 3, 10, 2, 30, 0, 1))
        for n in (0, 1, 50, None)
    ]
    schema = "n bigint, text string, price decimal(22,3), at timestamp_ntz"
    database.append(spark.createDataFrame(rows, schema), "loaded")
    target = Table(spark, str(tmp_path), ["n"])
    database.load(
        "SELECT * FROM loaded",
        target,
        batch_size=1,
        split_by="n",
        transform=lambda df: df.drop("text"),
    )
    assert_same_rows(
        target.read(), [(n, price, timestamp) for n, _, price, timestamp in rows]
    )
    with pytest.raises(TypeError, match="expects"):
        database.load("SELECT * FROM loaded", target)
    assert database.execute('DELETE FROM loaded WHERE "n" > 0') == 2


@pytest.mark.parametrize(("sql", "batch_size"), [(" ", 1), ("VALUES 1", 0)])
def test_query_rejects_blank_sql_and_zero_batch_size(database, sql, batch_size):
    with pytest.raises(ValueError):
        database.query(sql, batch_size)


def test_append_new_skips_existing_keys_and_is_idempotent(spark, database, tmp_path):
    df = spark.createDataFrame(
        [("a", 2), ("a", 3), ("a ", 4), ("A", 5), (None, 6)], "tag string, n int"
    )
    rejected_table = Table(spark, str(tmp_path))
    database.append(df.filter("n = 3"), "keyed")
    for _ in range(2):
        database.append_new(df, "keyed", ["tag"], ["n"], rejected_table)
    assert_same_rows(database.read("keyed"), [("a", 3), ("a ", 4), ("A", 5)])
    assert to_sorted_tuples(rejected_table.read()) == [(None, 6)]


def test_repeated_task_commits_do_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = Database.insert

    def insert_twice(self, df, table):
        original_insert(self, df, table)
        original_insert(self, df, table)

    monkeypatch.setattr(Database, "insert", insert_twice)
    database.append(spark.range(0, 100, 1, 40), "retried")
    assert_same_rows(database.read("retried"), spark.range(100))


def test_batch_set_is_idempotent_and_ignores_stale_writes(spark, tmp_path):
    store = key_value.FileStore(str(tmp_path))
    df = spark.createDataFrame(
        [("k", "old", 1), ("k", "", 2), ("k", None, 3)],
        "key string, value string, at bigint",
    )
    for batch_df in (df, df, df.filter("at = 1")):
        assert (
            key_value.batch_set(
                batch_df, "key", "value", ["at"], store.connect, batch_size=1
            )
            == 1
        )
    assert to_sorted_tuples(store.values(spark, "bigint")) == [("k", "", 2)]
    with pytest.raises(TypeError, match="must be text"):
        key_value.batch_set(df, "key", "at", ["at"], store.connect)


def test_ignores_stale_write_with_equal_timestamp(spark, tmp_path):
    store = key_value.FileStore(str(tmp_path))
    df = spark.sql(
        "VALUES ('k', 'old', 5L, 1), ('k', 'new', 5L, 2) AS rows(key, value, time, place)"
    )
    for batch_df in (df, df.filter("place = 1")):
        key_value.batch_set(batch_df, "key", "value", ["time", "place"], store.connect)
        key_value.batch_hash_set(
            batch_df.withColumnRenamed("value", "f"),
            "key",
            ["f"],
            ["time", "place"],
            store.connect,
        )
    assert to_sorted_tuples(store.values(spark, "bigint")) == [("k", "new", 5)]
    assert to_sorted_tuples(store.fields(spark, "string", "bigint")) == [
        ("k", "f", "new", 5)
    ]


def test_batch_push_preserves_order_across_batches_and_calls(
    spark, tmp_path, tiny_blocks
):
    store = key_value.FileStore(str(tmp_path))
    df = spark.range(60).select(
        F.lit("k").alias("tag"), F.col("id").cast("string").alias("text"), "id"
    )
    for batch_df in (df.filter("id < 25"), df.filter("id >= 25")):
        key_value.batch_push(
            batch_df,
            "tag",
            "text",
            ["id"],
            store.connect,
            batch_size=3,
            lengths=store.lengths(spark),
        )
    assert_same_rows(store.items(spark), [("k", n, str(n)) for n in range(60)])


def test_subscriber_receives_published_batches(spark, tmp_path):
    schema = {"id": "LONG", "half": "DOUBLE"}
    df = spark.range(25).select(
        F.lit("t/1").alias("topic"), "id", (F.col("id") / 2).alias("half")
    )
    publisher = CsvPublisher(schema, {"half": "0.00"}, "\t", "\n", batch_size=10)
    log = publish(publisher.messages(df, ["id"]), Table(spark, f"{tmp_path}/log"))
    assert to_sorted_tuples(log.read().select("msg_offset", "row_count")) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    job = MessageIngest(
        stream_log(spark, log.path),
        f"{tmp_path}/job",
        "t/#",
        CsvDecoder(schema, "\t", "\n"),
    ).run()
    assert_same_rows(job.rows.read().select("topic", *schema), df)


def test_publishing_rejects_schema_mismatch_and_unknown_encoding(spark):
    df = spark.range(1).withColumn("topic", F.lit("t"))
    for schema in ({"id": "INT"}, {"id": "LONG", "more": "LONG"}):
        with pytest.raises(TypeError, match="publisher"):
            CsvPublisher(schema).messages(df, ["id"])
    with pytest.raises(ValueError, match="encoding"):
        encode("xml", {"id": (F.col("id"), "LONG")})


def test_arrow_payload_round_trip_is_lossless(spark, hostile_dir):
    quotes_df = read_table(spark, hostile_dir, "quote_snapshots")
    payloads_df = to_arrow_payloads(
        quotes_df, batch_size=50, dictionary_columns=["phase"]
    )
    assert payloads_df.agg(F.max("row_count")).first()[0] == 50
    assert_same_rows(
        from_arrow_payloads(payloads_df, quotes_df.schema), quotes_df, tolerance=0
    )


def test_arrow_messages_order_rows_within_each_topic(spark, tmp_path):
    log = Table(spark, str(tmp_path))
    for rows in ([("a", 3), ("a", 2), ("a", 1)], [("a", 4), ("b", 5)]):
        publish(
            to_arrow_messages(
                spark.createDataFrame(rows, "topic string, n long"), ["n"], batch_size=2
            ),
            log,
        )
    published = {
        (row.topic, row.msg_offset): pa.ipc.open_stream(row.payload_bin).read_all()
        for row in log.read().collect()
    }
    values_by_message = {
        message_id: table["n"].to_pylist() for message_id, table in published.items()
    }
    assert values_by_message == {
        ("a", 0): [1, 2],
        ("a", 1): [3],
        ("a", 2): [4],
        ("b", 0): [5],
    }


def test_converts_kafka_records_to_log_schema(spark):
    select_list = "'t' topic, 1 partition, 5L offset, X'6B' key, X'FF' value, timestamp_seconds(60) timestamp"
    records_df = spark.sql(f"SELECT {select_list}")
    assert to_sorted_tuples(from_kafka_records(records_df)) == [
        ("t", 1, 5, "k", datetime(1970, 1, 1, 0, 1), None, b"\xff")
    ]


def test_converts_messages_to_kafka_records(spark):
    messages_df = spark.sql("SELECT 't' topic, 5L msg_offset, 'k' msg_key, 'v' payload")
    assert to_kafka_records(messages_df).first().asDict() == {
        "topic": "t",
        "key": "k",
        "value": "v",
    }


def test_publish_resumes_from_last_offset_per_topic(spark, tmp_path):
    log = Table(spark, str(tmp_path))
    publisher = CsvPublisher({"n": "LONG"}, batch_size=2)
    for rows in ([("a", 1), ("a", 2), ("a", 3)], [("a", 4), ("b", 5)]):
        publish(
            publisher.messages(
                spark.createDataFrame(rows, "topic string, n bigint"), ["n"]
            ),
            log,
        )
    published = to_sorted_tuples(log.read().select("topic", "msg_offset", "payload"))
    assert published == [
        ("a", 0, "1;2;"),
        ("a", 1, "3;"),
        ("a", 2, "4;"),
        ("b", 0, "5;"),
    ]
