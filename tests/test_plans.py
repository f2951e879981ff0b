"""Tests for block-wise prefix scans, sequential functions, skew handling and shared storage."""

import operator
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedmill.plans import scans
from feedmill.plans.blocks import BLOCK, NumberedBlocks, SampledBlocks
from feedmill.plans.sequential import SequentialFunction, apply_sequential
from feedmill.plans.skew import HotKeys, take_first_distinct, lookup
from feedmill.plans.storage import SharedPath, materialize, get_shared_root
from feedmill.session import BLOCK_ROWS_KEY, session_settings
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "", None]
    rows = [
        (rng.choice(keys), n * 3 - 200, rng.choice([None, None, rng.randrange(99)]))
        for n in range(300)
    ]
    return spark.createDataFrame(rows, "key string, n bigint, x bigint")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sampled", [True, False])
def test_prefix_scan_matches_window_functions(skewed, tiny_blocks, keys, sampled):
    blocks = SampledBlocks(skewed, keys, ["n"]) if sampled else NumberedBlocks("n")
    result_df = scans.prefix_scan(
        skewed,
        keys,
        ["n"],
        blocks,
        total=scans.running_sum("x"),
        count=scans.running_count(),
        low=scans.running_min("x"),
        high=scans.running_max("x"),
        known=scans.last_non_null("x"),
        before=scans.previous_value("x"),
    )
    exprs = [
        F.sum("x"),
        F.count("*"),
        F.min("x"),
        F.max("x"),
        F.last("x", True),
        F.lag("x"),
    ]
    assert_same_rows(
        result_df,
        skewed.select(
            "*", *[e.over(Window.partitionBy(*keys).orderBy("n")) for e in exprs]
        ),
    )


@pytest.mark.parametrize("copies_of_one_row", [1, 300])
def test_distinct_numbering_counts_duplicates_once(
    spark, skewed, any_block_size, copies_of_one_row
):
    rows = skewed.collect()
    duplicated_df = spark.createDataFrame(
        rows + rows[::3] + rows[:1] * copies_of_one_row, skewed.schema
    )
    assert (
        copies_of_one_row == 1
        or SampledBlocks(duplicated_df, ["key"], ["n"]).has_crowded_place
    )
    expected = to_sorted_tuples(
        skewed.withColumn(
            "place", F.row_number().over(Window.partitionBy("key").orderBy("n")) - 1
        )
    )
    assert_same_rows(
        scans.number_rows(duplicated_df, ["key"], ["n"], "place", distinct=True),
        expected,
    )
    counter = SequentialFunction(
        lambda acc, values: (acc + np.arange(len(values)), acc + len(values)),
        0,
        len,
        operator.add,
    )
    output_field = StructField("place", LongType())
    assert_same_rows(
        apply_sequential(
            duplicated_df, ["key"], ["n"], counter, ["n"], output_field, distinct=True
        ),
        expected,
    )


def test_hot_key_is_split_into_balanced_blocks(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    df = spark.range(90_000).select(key.alias("key"), F.xxhash64("id").alias("n"))
    with session_settings(spark, {BLOCK_ROWS_KEY: "1000"}):
        blocks = SampledBlocks(df, ["key"], ["n"])
    assigned_df = blocks.assign(df)
    assert max(size for _, size in assigned_df.groupBy(BLOCK).count().collect()) < 3000
    split_keys_df = (
        assigned_df.groupBy("key")
        .agg(F.count_distinct(BLOCK).alias("blocks"))
        .filter("blocks > 1")
    )
    assert to_sorted_tuples(split_keys_df.select("key")) == [("hot",)]
    assert to_sorted_tuples(df.filter(blocks.is_split()).select("key").distinct()) == [
        ("hot",)
    ]


def test_small_groups_are_not_split(spark):
    df = spark.range(90_000).select((F.col("id") % 5000).alias("key"), "id")
    assert not SampledBlocks(df, ["key"], ["id"]).splits_groups


@pytest.mark.parametrize("summarized", [True, False])
def test_sequential_function_carries_state_across_blocks_and_batches(
    spark, skewed, tiny_blocks, summarized
):
    def cumsum(total, values):
        return total + values.cumsum(), total + values.sum()

    function = (
        SequentialFunction(cumsum, 0, np.sum, lambda acc, x: acc + x)
        if summarized
        else SequentialFunction(cumsum, 0)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = to_sorted_tuples(
            apply_sequential(
                skewed, ["key"], ["n"], function, ["n"], StructField("sum", LongType())
            )
        )
    assert_same_rows(
        result,
        skewed.withColumn(
            "sum", F.sum("n").over(Window.partitionBy("key").orderBy("n"))
        ),
    )


def test_hot_keys_are_detected_and_lookup_matches_left_join(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3)], "key string, found int"
    )
    assert not HotKeys(skewed, ["key"])
    with session_settings(spark, {BLOCK_ROWS_KEY: "100"}):
        hot_keys = HotKeys(skewed, ["key"])
    assert to_sorted_tuples(hot_keys.split(skewed)[1].select("key").distinct()) == [
        ("hot",)
    ]
    assert_same_rows(
        lookup(skewed, lookup_df, hot_keys), skewed.join(lookup_df, "key", "left")
    )


def test_take_first_distinct_handles_many_duplicates(spark):
    df = spark.createDataFrame([(0,)] * 500 + [(n,) for n in range(9)], "n int")
    assert to_sorted_tuples(take_first_distinct(df, ["n"], 3)) == [(0,), (1,), (2,)]
    assert to_sorted_tuples(take_first_distinct(df, [F.desc("n")], 2)) == [(7,), (8,)]


def test_materialize_writes_to_checkpoint_dir(spark, skewed):
    [root] = {file.split("/feedmill-")[0] for file in materialize(skewed).inputFiles()}
    assert root.endswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, f"{tmp_path}/note")
    path.write_text("first é")
    with pytest.raises(FileExistsError):
        path.write_text("second")
    assert path.read_text() == "first é"
