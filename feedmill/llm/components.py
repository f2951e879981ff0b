"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.storage import materialize
from feedmill.session import get_block_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with two integer columns.

    Returns ``node`` and ``component``, the smallest node reachable from it. Component roots are omitted.

    Each iteration hash-partitions the edges into blocks, contracts each block's components to star graphs, and then
    applies pointer jumping. A high-degree node is the destination of its edges, so they spread across all blocks.
    Every iteration is materialized to shared storage, so losing an executor costs at most one iteration.
    """
    current_edges = materialize(edges.toDF("node", "component"), "links")
    partition_hash = F.xxhash64("node", "component")
    while True:
        num_blocks = max(
            math.ceil(current_edges.count() / get_block_rows(edges.sparkSession)), 1
        )
        grouped = current_edges.withColumn(
            "block", F.pmod(partition_hash, F.lit(num_blocks))
        ).groupBy("block")
        stars = materialize(
            grouped.applyInArrow(_contract_to_stars, "node long, component long"),
            "stars",
        )
        if num_blocks == 1:
            return stars
        parents = stars.groupBy("node").agg(
            F.min("component").alias("parent"), F.max("component").alias("greatest")
        )
        parents = materialize(parents, "parents")
        grandparents = parents.select(
            F.col("node").alias("component"), F.col("parent").alias("grandparent")
        )
        joined = materialize(stars.join(grandparents, "component", "left"), "links")
        if (
            parents.filter("parent < greatest").isEmpty()
            and joined.filter("grandparent is not null").isEmpty()
        ):
            return parents.select("node", F.col("parent").alias("component"))
        current_edges = joined.select(
            "node", F.coalesce("grandparent", "component").alias("component")
        )
        partition_hash = F.xxhash64("node")


def _contract_to_stars(block: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [block["node"].to_numpy(), block["component"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    nodes = nodes.astype(np.int64)
    return pa.table({"node": nodes[is_non_root], "component": nodes[root[is_non_root]]})
