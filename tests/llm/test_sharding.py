from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmill.llm import jobs
from feedmill.llm.sharding import ShardTree, Rack, Region, assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, run_sql

NUM_KEYS = 20_000


def make_tree(weight_of_2: float = 2, rack_weight: float | None = None) -> ShardTree:
    east = Region(
        "east",
        [Rack("a", {0: 1, 1: 3}), Rack("b", {2: weight_of_2, 3: 2}, rack_weight)],
    )
    return ShardTree(
        [east, Region("west", [Rack("a", {4: 1, 5: 1, 6: 0}), Rack("empty", {}, 5)])]
    )


def compute_shard_assignments(spark, *trees):
    return (
        spark.range(NUM_KEYS)
        .select(*[tree.place(F.col("id"))["shard"] for tree in trees])
        .collect()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in compute_shard_assignments(spark, make_tree())
    )
    assert [counts[shard] / NUM_KEYS for shard in range(6)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.2, 0.1, 0.1], abs=0.012
    )
    assert 6 not in counts


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    moves = {
        (old, new)
        for old, new in compute_shard_assignments(
            spark, make_tree(), make_tree(weight_of_2=4)
        )
        if old != new
    }
    within_rack = {(3, 2)}
    into_rack = {(old, new) for old in (0, 1) for new in (2, 3)}
    into_region = {(old, new) for old in (4, 5) for new in (0, 1, 2, 3)}
    assert moves == within_rack | into_rack | into_region


def test_fixed_rack_weight_keeps_rebalancing_within_rack(spark):
    assignments = compute_shard_assignments(
        spark, make_tree(2, rack_weight=4), make_tree(0, rack_weight=4)
    )
    assert {(old, new) for old, new in assignments if old != new} == {(2, 3)}


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    rows = compute_shard_assignments(spark, *map(ShardTree.uniform, range(1, 11)))
    for new_shard in range(1, 10):
        assert {
            row[new_shard] for row in rows if row[new_shard] != row[new_shard - 1]
        } == {new_shard}


def test_assigns_contiguous_slots_and_preserves_rows(spark, any_block_size):
    docs = documents(
        spark, [*make_edge_case_rows(), *[(doc_id, "text") for doc_id in range(200)]]
    )
    assigned_df = assign_shards(
        docs.withColumn("slot", F.lit("stale")), ShardTree.uniform(3)
    )
    assert assigned_df.columns == [*docs.columns, "shard", "slot"]
    rows = assigned_df.collect()
    assert_contiguous_slots(rows)
    assert_same_rows([row[:-2] for row in rows], docs)
    reassigned_df = assign_shards(
        docs.select(F.col("doc_id").cast("int")).repartition(5), ShardTree.uniform(3)
    )
    assert_same_rows(reassigned_df, [(row.doc_id, row.shard, row.slot) for row in rows])


def test_write_shards_round_trips(spark, tmp_path):
    assigned_df = assign_shards(spark.range(300).toDF("doc_id"), make_tree())
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=40)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned_df.columns),
        assigned_df,
    )


def test_job_assigns_valid_shards_and_matches_reference_sql(spark, data_dir):
    rows = jobs.document_shards(spark, data_dir).collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_same_rows(
        [row[:2] for row in rows],
        run_sql("SELECT doc_id, strlen(text) + 16 FROM documents", data_dir),
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), make_tree()).count() == 0


@pytest.mark.parametrize(
    "racks",
    [
        [],
        [Rack("a", {0: 0})],
        [Rack("a", {0: -1})],
        [Rack("a", {0: 1}), Rack("b", {0: 1})],
        [Rack("a", {})] * 2,
    ],
)
def test_rejects_invalid_trees(racks):
    with pytest.raises(ValueError):
        ShardTree([Region("east", racks)])
