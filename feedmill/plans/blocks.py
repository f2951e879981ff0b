"""Split ordered groups into contiguous blocks of bounded size, so that multiple tasks can process one group."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedmill.session import get_block_rows

BLOCK = "_block"

MAX_BLOCKS = 1 << 15
SAMPLES_PER_BLOCK = 16

# Blocks are hash-partitioned across tasks, which only balances the load with several blocks per core.
_BLOCKS_PER_CORE = 8

# Block boundaries are embedded in the plan as JSON, whose default timestamp formats would drop microseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EXACT_TIMES = {
    "timestampNTZFormat": _TIME_FORMAT,
    "timestampFormat": f"{_TIME_FORMAT}XXX",
}


class BlockStrategy(ABC):
    """Strategy for assigning each row a block number that is non-decreasing in its group's sort order."""

    # Whether any group may span several blocks.
    splits_groups = True

    # Whether a group may have a hot sort key, whose many rows cannot be split across blocks.
    has_crowded_place = True

    @abstractmethod
    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block number as the ``BLOCK`` column."""

    def is_split(self) -> Column:
        """Return whether the row's group may span several blocks."""
        return F.lit(True)


class WholeGroupBlocks(BlockStrategy):
    """One block per group, for groups that are known to be small or that cannot be split."""

    splits_groups = False

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BLOCK, F.lit(0))


@dataclass(frozen=True)
class NumberedBlocks(BlockStrategy):
    """Fixed-width blocks over an integer column that is unique within its group. Requires no pass over the data.

    ``weight`` is the size of a row relative to a typical row, so that blocks of large rows hold fewer of them.
    """

    number: str
    weight: int = 1

    def assign(self, df: DataFrame) -> DataFrame:
        bits = max(block_bits(df) - (self.weight.bit_length() - 1), 1)
        return df.withColumn(BLOCK, F.shiftright(self.number, bits))


class SampledBlocks(BlockStrategy):
    """Range blocks of roughly equal size over any columns. Large groups span many blocks; small groups are not split.

    Boundaries come from a sample of at most about ``MAX_BLOCKS * SAMPLES_PER_BLOCK`` rows, which only
    affects load balance. They are embedded in the plan as literals, so unlike those of ``repartitionByRange``,
    they apply to any DataFrame with the same columns and are stable when a stage is recomputed.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        sort_keys_df = df.select(*keys, *order)
        self._keys = list(keys)
        self._schema = sort_keys_df.schema

        spark = df.sparkSession
        row_count = max(sort_keys_df.count(), 1)
        cores = spark.sparkContext.defaultParallelism
        min_blocks = row_count // get_block_rows(spark) + 1
        target_blocks = min(max(min_blocks, cores * _BLOCKS_PER_CORE), MAX_BLOCKS)
        sample = self._sorted_sample(
            sort_keys_df, min(1.0, target_blocks * SAMPLES_PER_BLOCK / row_count)
        )
        stride = max(len(sample) // target_blocks, 1)

        # Split groups larger than one block or one core's share. Boundaries in other groups move to the group start.
        split_threshold = max(len(sample) / max(min_blocks, cores), stride)
        group_sizes = Counter(row.group for row in sample)
        self._split = {
            group for group, size in group_sizes.items() if size > split_threshold
        }
        boundaries = (
            row.at_row if row.group in self._split else row.at_group
            for row in sample[stride::stride]
        )
        self._cuts = list(dict.fromkeys(boundaries)) if self._split else []
        self.splits_groups = bool(self._split)
        self.has_crowded_place = any(
            size > stride for size in Counter(row.at_row for row in sample).values()
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign blocks by binary search over the boundaries, using one projection per step to stay within codegen."""
        block = F.col(BLOCK)
        df = df.withColumns({"_point": F.struct(*self._schema.names), BLOCK: F.lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = ",".join(self._cuts[(1 << bit) - 1 :: 2 << bit])
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{pivots}]"), ArrayType(self._schema), _EXACT_TIMES
                ),
                block,
            )
            df = df.withColumn(
                BLOCK, block * 2 + F.when(pivot <= F.col("_point"), 1).otherwise(0)
            )
        return df.drop("_point")

    def is_split(self) -> Column:
        return self._group().isin(sorted(self._split))

    def _group(self) -> Column:
        return F.xxhash64(F.struct(*self._keys))

    def _sorted_sample(self, sort_keys_df: DataFrame, fraction: float) -> list[Row]:
        sort_key = F.struct(*sort_keys_df.columns)
        sample = sort_keys_df.sample(fraction, seed=1).select(
            sort_key.alias("point"),
            self._group().alias("group"),
            F.to_json(sort_key, _EXACT_TIMES).alias("at_row"),
            F.to_json(F.struct(*self._keys), _EXACT_TIMES).alias("at_group"),
        )
        return sorted(
            sample.collect(),
            key=lambda row: [(value is not None, value) for value in row.point],
        )


def block_bits(df: DataFrame) -> int:
    """Return the base-2 logarithm of the configured rows per block, rounded down."""
    return get_block_rows(df.sparkSession).bit_length() - 1
