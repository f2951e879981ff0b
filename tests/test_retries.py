"""Tests that task-side writes are idempotent, even if every task fails after writing and is retried."""

import pytest
from pyarrow import feather
from pyspark import TaskContext

from feedmill.sinks import key_value
from feedmill.sinks.archives import zip_folders
from feedmill.sinks.task_files import write_files
from feedmill.sources.archives import extract_archives
from feedmill.sources.columnar import read_files
from tests.support import assert_same_rows, make_objects_df


@pytest.fixture
def fail_once():
    def fail_first_attempt(*_):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the test loses the task")

    return fail_first_attempt


def test_files_from_failed_attempts_stay_hidden(spark, tmp_path, fail_once):
    def write_then_fail(table, file):
        feather.write_feather(table, file)
        fail_once()

    write_files(
        spark.range(0, 100, 1, 3), f"{tmp_path}/export", ".feather", write_then_fail
    )
    assert len(list(tmp_path.glob("export/.part-*"))) == 3
    assert_same_rows(
        read_files(spark, f"{tmp_path}/export", "feather"), spark.range(100)
    )


def test_batch_push_is_idempotent_on_retry(spark, tmp_path, fail_once):
    store = key_value.FileStore(str(tmp_path))

    class FailingClient:
        def __init__(self):
            self._client = store.connect()
            self.put_items = self._client.put_items

        def close(self):
            self._client.close()
            fail_once()

    df = spark.range(50).selectExpr("'list' key", "string(id) value", "id")
    assert key_value.batch_push(df, "key", "value", ["id"], FailingClient) == 50
    assert spark.read.parquet(f"{tmp_path}/items").count() == 100
    assert_same_rows(store.items(spark), [("list", i, str(i)) for i in range(50)])


def test_archive_extraction_is_idempotent_on_retry(spark, tmp_path, fail_once):
    contents = {"a/one": b"1", "a/two": b"22"}
    entries = extract_archives(
        zip_folders(make_objects_df(spark, contents)), str(tmp_path), on_file=fail_once
    )
    assert entries.rows().count() == 2
    assert sorted(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    ) == list(contents.values())
