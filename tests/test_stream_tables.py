"""Tests for streaming tables: crash-safe commits, pruned lookups, compaction and cleanup."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.plans.pruning import MAX_RANGES, prune_by_ranges
from feedmill.plans.storage import SharedPath, materialize, scratch_scope
from feedmill.streaming.tables import (
    WARM_UP_BATCH_ID,
    BatchTable,
    HistoryTable,
    KeyedTable,
)
from tests.support import assert_same_rows, to_sorted_tuples


def test_keyed_table_snapshots_are_consistent_across_compactions(spark, tmp_path):
    table, state, snapshots = (
        KeyedTable(spark, str(tmp_path), ["key"], compact_every=2),
        {},
        [],
    )
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {1: 0}, {3: 3}, {1: 4, 2: 0}, {3: 5}]
    ):
        table.upsert(
            spark.createDataFrame(changes.items(), "key int, n int"),
            batch_id,
            removed=F.col("n") == 0,
        )
        state = {key: n for key, n in (state | changes).items() if n}
        snapshots.append(sorted(state.items()))
    assert [
        to_sorted_tuples(table.read(before=batch_id + 1)) for batch_id in range(5)
    ] == snapshots


def test_history_table_reads_all_rows_from_compacted_directories(spark, tmp_path):
    history = HistoryTable(BatchTable(spark, f"{tmp_path}/history"), fan_in=2)
    batch_ids = range(WARM_UP_BATCH_ID, 6)
    for batch_id in [*batch_ids, 3]:
        history.append_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    for before in range(WARM_UP_BATCH_ID, 7):
        assert sorted(to_sorted_tuples(history.read(before))) == [
            (batch_id,) for batch_id in batch_ids if batch_id < before
        ]
    assert len({Path(file).parent for file in history.read(before=6).inputFiles()}) == 3


def test_history_cleanup_deletes_batches_merged_by_previous_compaction(spark, tmp_path):
    history = HistoryTable(
        BatchTable(spark, f"{tmp_path}/history", ["day"], ["id"]), fan_in=2, tidy=True
    )
    for batch_id in range(4):
        history.append_batch(
            spark.range(batch_id, batch_id + 1).withColumn("day", F.lit(batch_id % 2)),
            batch_id,
        )
    assert history.recent.batches() == [2, 3]
    for before in (3, 4):
        assert_same_rows(
            history.read(before),
            [(batch_id, batch_id % 2) for batch_id in range(before)],
        )
    with pytest.raises(LookupError):
        history.read(before=1)


def test_partially_renamed_batch_is_hidden_until_retry_commits_it(
    spark, tmp_path, monkeypatch
):
    def copy_one_file_then_crash(staging, target):
        source_dir, target_dir = (
            Path(path.qualified().removeprefix("file:")) for path in (staging, target)
        )
        target_dir.mkdir()
        shutil.copy(min(source_dir.glob("part-*")), target_dir)
        raise OSError("the test cuts the power")

    table = BatchTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cuts the power"):
        patch.setattr(SharedPath, "move_to", copy_one_file_then_crash)
        table.append_batch(spark.range(0, 9, 1, 3), 0)
    assert table.batches() == [] and table.read().isEmpty()
    table.append_batch(spark.range(0, 9, 1, 2), 0)
    assert_same_rows(table.read(), spark.range(9))


def test_scratch_files_are_deleted_on_scope_exit_and_unowned_paths_are_preserved(
    spark, tmp_path
):
    with scratch_scope():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert SharedPath(spark, file).exists()
    assert not SharedPath(spark, file).exists()
    SharedPath(spark, str(tmp_path)).discard()
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path)).claim()
    assert tmp_path.exists()


def test_range_pruning_skips_gaps_between_outliers(spark):
    history_df = spark.range(100_000)
    batch_df = history_df.filter("id >= 70000 or id % 1000 = 0")
    assert prune_by_ranges(history_df, batch_df, "id").count() < 1.01 * batch_df.count()
    assert prune_by_ranges(history_df, batch_df.limit(0), "id").isEmpty()


def test_range_pruning_keeps_all_matches_when_sparse_values_exceed_max_ranges(spark):
    batch_df = spark.range(-(2**63), 1 - 2**63, 1, 1).union(
        spark.range(4 * MAX_RANGES).select(F.xxhash64("id"))
    )
    assert prune_by_ranges(batch_df, batch_df, "id").count() == 4 * MAX_RANGES + 1


def test_lookup_returns_current_rows_for_requested_keys_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id, values_sql in enumerate(
        ["(null, 1), ('a', 1), ('b', 1), ('c', 1)", "('a', 2), ('b', 0)"]
    ):
        table.upsert(
            spark.sql(f"VALUES {values_sql} AS rows(key, n)"),
            batch_id,
            removed=F.col("n") == 0,
        )
    keys_df = spark.sql("VALUES (null), ('a'), ('b'), ('z') AS wanted(key)")
    assert_same_rows(table.lookup(keys_df, before=2), [(None, 1), ("a", 2)])
