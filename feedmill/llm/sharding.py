"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards. No Python runs on executors.

At each level, every child gets an exponentially distributed score from a hash of the row key and its own name, with
a rate equal to its weight, and the row goes to the child with the lowest score. Children therefore receive rows in
proportion to their weights. A child's score is independent of its siblings, so reweighting moves rows only into or
out of the subtrees whose weights changed (Weil et al., "CRUSH", 2006).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.types import let
from feedmill.llm.columns import constant
from feedmill.plans.scans import number_rows

_SHARDS_SCHEMA = "array<struct<name: int, weight: double>>"
_RACKS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_SHARDS_SCHEMA}>>"
)
_REGIONS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_RACKS_SCHEMA}>>"
)


@dataclass(frozen=True)
class Rack:
    """A group of shard ids and their weights. ``weight`` defaults to the sum of the shard weights."""

    name: str
    shards: Mapping[int, float]
    weight: float | None = None


@dataclass(frozen=True)
class Region:
    """A group of racks. ``weight`` defaults to their total; if set, internal changes move no rows out of the region."""

    name: str
    racks: Sequence[Rack]
    weight: float | None = None


class ShardTree:
    """The topology used to assign rows to shards. Set a shard's or rack's weight to zero to drain it."""

    def __init__(self, regions: Sequence[Region]):
        shard_ids = [
            shard_id
            for region in regions
            for rack in region.racks
            for shard_id in rack.shards
        ]
        if len(set(shard_ids)) < len(shard_ids):
            raise ValueError("a shard number occurs in two racks")
        self._regions = _filter_active_nodes(
            [
                _build_branch_node(
                    region, [_build_rack_node(rack) for rack in region.racks]
                )
                for region in regions
            ]
        )
        if not self._regions:
            raise ValueError("no shard has any weight")

    @classmethod
    def uniform(
        cls, n_shards: int, n_regions: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree with shards 0 to ``n_shards - 1`` assigned round-robin to racks of equal, fixed weight.

        Shards are balanced if the shard count is a multiple of the rack count. Adding a shard moves rows only into
        the new shard, and only from its own rack.
        """

        def build_rack(rack_idx: int) -> Rack:
            return Rack(
                f"rack-{rack_idx}",
                dict.fromkeys(
                    range(rack_idx, n_shards, n_regions * racks_per_region), 1.0
                ),
                1.0,
            )

        def build_region(region_idx: int) -> Region:
            return Region(
                f"region-{region_idx}",
                [
                    build_rack(region_idx + n_regions * i)
                    for i in range(racks_per_region)
                ],
                1.0,
            )

        return cls([build_region(region_idx) for region_idx in range(n_regions)])

    def place(self, key: Column) -> Column:
        """Return a ``region``, ``rack``, ``shard`` struct. Keys hash as strings, so integer width does not matter."""

        def select_region(seed: Column) -> Column:
            return let(
                _select_weighted_child(constant(self._regions, _REGIONS_SCHEMA), seed),
                lambda region: select_rack(seed, region),
            )

        def select_rack(seed: Column, region: Column) -> Column:
            return let(
                _select_weighted_child(region["children"], seed, region["name"]),
                lambda rack: select_shard(seed, region, rack),
            )

        def select_shard(seed: Column, region: Column, rack: Column) -> Column:
            shard = _select_weighted_child(
                rack["children"], seed, region["name"], rack["name"]
            )
            return F.struct(
                region["name"].alias("region"),
                rack["name"].alias("rack"),
                shard["name"].alias("shard"),
            )

        return let(F.xxhash64(key.cast("string")), select_region)


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number per shard in a pseudo-random order determined by the keys.

    Large shards are numbered across multiple tasks. Rows with equal keys, including duplicate rows, get consecutive
    slots in the same shard, and null is treated as a regular key. Text does not affect placement. Existing ``shard``
    and ``slot`` columns are replaced and all others are preserved. Empty input returns no rows.
    """
    sharded_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        tree.place(F.col(key))["shard"].alias("shard"),
        F.xxhash64(F.lit("slot"), F.col(key).cast("string")).alias("turn"),
        F.col(key).alias("key"),
    )
    return number_rows(sharded_df, ["shard"], ["turn", "key"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by ``shard`` and sorted by slot."""
    repartitioned_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _select_weighted_child(children: Column, *seeds: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*seeds, child["name"]), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("time"), child.alias("child")
        )

    return F.array_min(F.transform(children, score_child))["child"]


def _build_rack_node(rack: Rack) -> dict:
    return _build_branch_node(
        rack,
        [
            {"name": shard_id, "weight": weight}
            for shard_id, weight in rack.shards.items()
        ],
    )


def _build_branch_node(node: Rack | Region, children: list[dict]) -> dict:
    children = _filter_active_nodes(children)
    use_child_weights = node.weight is None or not children
    weight = (
        math.fsum(child["weight"] for child in children)
        if use_child_weights
        else node.weight
    )
    return {"name": node.name, "weight": weight, "children": children}


def _filter_active_nodes(siblings: list[dict]) -> list[dict]:
    if len({node["name"] for node in siblings}) < len(siblings):
        raise ValueError("two regions, or two racks of a region, have one name")
    if not all(0 <= node["weight"] < math.inf for node in siblings):
        raise ValueError("weights must be finite and not negative")
    return [node for node in siblings if node["weight"] > 0]
