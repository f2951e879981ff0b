"""An exact self-join of texts on the Jaccard similarity of their word n-grams, using vertical partitioning.

The global n-gram ordering is split into fragments, which divides every set into segments. A pair's overlap is
computed per fragment and then summed (Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", 2017). Prefix and positional filters select candidate pairs with no false negatives.
Lookup tables are materialized before each join, since only then can adaptive query execution split a hot rank or pivot.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import WORD, collision_resistant_hash, text_or_empty
from feedmill.llm.components import connected_components
from feedmill.llm.joins import skew_join_groups, flag_candidate_rows, tiled_join
from feedmill.llm.shingle_sets import CorpusSize, build_shingle_sets
from feedmill.plans.storage import materialize

# A rank is hot if its postings span more components than this, and is worth another pivot before generating pairs.
_CROWDED = 512


class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer words is a single shingle. A text
    that is null or has no words has no shingles and matches nothing, not even an identical text. The threshold is
    inclusive. Identical texts, including duplicate rows, collapse into one *node*, identified by their smallest id, or
    by a hash if they have no id or if any id maps to several texts. Every row is therefore compared on its own full
    text, and other columns are ignored. Empty input returns no rows.
    """

    def __init__(self, docs: DataFrame, words: int = 5, threshold: float = 0.8):
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is above 0 and at most 1"
            )
        self._docs = docs.select(
            docs["doc_id"].cast("long"),
            text_or_empty().alias("text"),
            collision_resistant_hash(text_or_empty()).alias("digest"),
            F.struct("*").alias("row"),
        )
        self._rows = materialize(
            self._docs.select(
                "doc_id", "digest", F.octet_length("text").alias("bytes")
            ),
            "rows",
        )
        texts = self._rows.groupBy("digest", "bytes").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
        texts = materialize(texts, "texts")
        id_stats = texts.groupBy("first_id").agg(
            F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
        )
        is_ambiguous = F.col("first_id").isNotNull() & (F.col("texts") > 1)
        totals = id_stats.agg(F.sum("texts"), F.sum("bytes"), F.max(is_ambiguous))
        num_texts, text_bytes, self._ambiguous_ids = totals.first()
        self._texts = texts.withColumn("node", self._node("first_id"))
        corpus_size = CorpusSize(num_texts or 0, text_bytes or 0)
        self._sets = materialize(
            build_shingle_sets(
                self._distinct_texts(), corpus_size, words, self._threshold
            ),
            "shingle-sets",
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``node``."""
        return skew_join_groups(
            self._rows, self._texts.drop("bytes"), "digest", "rows"
        ).select("doc_id", "node")

    def pairs(self) -> DataFrame:
        """Return all similar node pairs as ``left``, ``right``, ``overlap`` and ``similarity``, with ``left < right``."""
        postings = self._postings().withColumn("component", F.col("node"))
        return self._similar(
            self._across_components(postings, _aggregate_postings(postings))
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other rows each row matches, including exact duplicates."""
        texts = self._texts.join(self._sets, "node", "left_semi").select(
            "digest", "node", "rows"
        )
        edges = self.pairs().select(
            F.stack(F.lit(2), "left", "right", "right", "left").alias("other", "node")
        )
        neighbor_counts = (
            edges.join(texts, "node")
            .groupBy(F.col("other").alias("node"))
            .agg(F.sum("rows").alias("partners"))
        )
        node_counts = materialize(
            texts.join(neighbor_counts, "node", "left"), "link-counts"
        )
        n_links = F.coalesce(F.col("rows") - 1, F.lit(0)) + F.coalesce(
            "partners", F.lit(0)
        )
        return skew_join_groups(self._rows, node_counts, "digest", "rows").select(
            "doc_id", n_links.alias("n_links")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component, if any.

        Pairs that are already connected are not compared, so a large cluster of near-duplicates takes linear work.
        """
        joined = skew_join_groups(self._rows, self._classes, "digest", "rows")
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))

    def drop_near_copies(self) -> DataFrame:
        """Drop near-duplicates, keeping the input row with the smallest id in each component, with all of its columns."""
        flagged = flag_candidate_rows(
            self._docs, self._classes.filter("rows > 1 or not leads"), "digest"
        )
        is_candidate = F.col("suspect") & F.col("text").rlike(WORD)
        representatives = self._classes.filter("leads").select(
            F.col("digest").alias("leader"), "first_id"
        )
        is_representative = (F.col("digest") == F.col("leader")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("first_id"))
        deduped = (
            flagged.filter(is_candidate)
            .drop("text")
            .join(representatives, is_representative)
            .dropDuplicates(["digest"])
        )
        return (
            flagged.filter(~is_candidate)
            .select("row")
            .union(deduped.select("row"))
            .select("row.*")
        )

    def _node(self, min_id_col: str) -> Column:
        return (
            F.xxhash64("digest")
            if self._ambiguous_ids
            else F.coalesce(min_id_col, F.xxhash64("digest"))
        )

    def _distinct_texts(self) -> DataFrame:
        flagged = flag_candidate_rows(
            self._docs.drop("row"), self._texts.filter("rows > 1"), "digest"
        )
        deduped = (
            flagged.filter("suspect")
            .groupBy("digest", "text")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        distinct = flagged.filter("not suspect").drop("suspect").unionByName(deduped)
        return distinct.select(self._node("doc_id").alias("node"), "text")

    @cached_property
    def _classes(self) -> DataFrame:
        """Each distinct text's shingle count, component id, and whether it represents its component (``leads``)."""
        texts = _with_component_labels(
            self._texts.join(self._sets.select("node", "size"), "node", "left"),
            self._connect(),
        )
        texts = materialize(texts, "labelled-texts")
        representative = F.min(
            F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "node")
        ).alias("leader")
        representatives = (
            texts.groupBy("component")
            .agg(representative, F.count("*").alias("texts"))
            .filter("texts > 1")
        )
        assignments = skew_join_groups(
            texts, materialize(representatives, "leaders"), "component", "texts"
        ).select(
            "digest",
            "rows",
            "first_id",
            F.coalesce("size", F.lit(0)).alias("n_shingles"),
            F.coalesce("leader.first_id", "first_id").alias("component_id"),
            F.coalesce(F.col("leader.node") == F.col("node"), F.lit(True)).alias(
                "leads"
            ),
        )
        return materialize(assignments, "classes")

    def _connect(self) -> DataFrame:
        """Compute the similarity graph's connected components without verifying most pairs within them.

        Nodes that share a prefix rank are first compared with a single pivot: the node with the fewest rarer shingles,
        which among edited copies is the original. Hot ranks get new pivots as long as that reduces their cell count.
        Finally, all candidate pairs still in different components are verified, so pivots affect only the cost.
        """
        postings = self._postings()
        labels = connected_components(
            self._links_to_pivots(postings, F.col("remaining") / F.col("size"))
        )
        prev_hot_count = float("inf")
        for iteration in count():
            labelled = materialize(_with_component_labels(postings, labels), "postings")
            cells = _aggregate_postings(labelled)
            hot_cells = cells.filter(F.col("cells") > _CROWDED)
            hot_count = hot_cells.count()
            if not 0 < hot_count < 0.9 * prev_hot_count:
                break
            hot_postings = labelled.join(
                hot_cells.filter("members = 1"), ["rank", "component"], "left_semi"
            )
            edges = self._links_to_pivots(
                hot_postings, F.xxhash64("rank", "node", F.lit(iteration))
            )
            labels = connected_components(labels.union(edges))
            prev_hot_count = hot_count
        if cells.isEmpty():
            return labels
        edges = self._similar(self._across_components(labelled, cells)).select(
            "left", "right"
        )
        return connected_components(labels.union(edges))

    def _postings(self) -> DataFrame:
        return self._sets.select("node", "size", F.inline("prefix"))

    def _links_to_pivots(self, postings: DataFrame, pivot_score: Column) -> DataFrame:
        pivot = F.max_by(
            F.struct("node", "size", "remaining"), F.struct(pivot_score, "node")
        ).alias("pivot")
        pivots = materialize(
            postings.groupBy("rank").agg(pivot).select("rank", "pivot.*"), "pivots"
        )
        candidates = _prefix_columns(postings, "left", "rank").join(
            _prefix_columns(pivots, "right", "rank"), "rank"
        )
        return self._similar(candidates.filter(self._may_link())).select(
            "left", "right"
        )

    def _across_components(self, postings: DataFrame, cells: DataFrame) -> DataFrame:
        """Generate candidate pairs that share a rank across components, pruning cell pairs before expanding them."""
        cells = cells.withColumn("other_cells", F.col("cells"))
        shared_cols = ("rank", "cells", "other_cells")
        is_cross_component = F.col("left_component") < F.col("right_component")
        sides = _prefix_columns(cells, "left", *shared_cols), _prefix_columns(
            cells, "right", *shared_cols
        )
        join_keys = ["rank", "left_component", "right_component"]
        size_cols = ("left_members", "right_members")
        cell_pairs = tiled_join(
            *sides,
            shared_cols[:1],
            shared_cols[1:],
            is_cross_component & self._may_link(),
        ).select(*join_keys, *size_cols)
        cell_pairs = materialize(cell_pairs, "cell-pairs")
        left = cell_pairs.join(
            _prefix_columns(postings, "left", "rank"), ["rank", "left_component"]
        )
        right = cell_pairs.join(
            _prefix_columns(postings, "right", "rank"), ["rank", "right_component"]
        )
        return tiled_join(left, right, join_keys, size_cols, self._may_link())

    def _similar(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        node_cols = "left_node", "right_node"
        pairs = candidates.select(
            F.least(*node_cols).alias(node_cols[0]),
            F.greatest(*node_cols).alias(node_cols[1]),
        )
        pairs = materialize(
            pairs.filter("left_node < right_node").distinct(), "candidates"
        )
        segments = self._sets.select("node", "size", F.inline("segments"))
        segment_pairs = pairs.join(
            _prefix_columns(segments, "left", "fragment"), "left_node"
        )
        segment_pairs = segment_pairs.join(
            _prefix_columns(segments, "right", "fragment"), ["right_node", "fragment"]
        )

        shared_weights = F.map_zip_with(
            "left_weights",
            "right_weights",
            lambda _, left, right: F.when(left == right, left),
        )
        partial_overlap = F.aggregate(
            F.array_compact(F.map_values(shared_weights)),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        overlaps = segment_pairs.groupBy(*node_cols, "left_size", "right_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = F.col("overlap")
        similarity = overlap / (F.col("left_size") + F.col("right_size") - overlap)
        similar_pairs = overlaps.filter(self._suffices(overlap)).select(
            *node_cols, overlap, similarity
        )
        return similar_pairs.toDF("left", "right", "overlap", "similarity")

    def _may_link(self) -> Column:
        """Build the positional filter: at the first shared rank, overlap is at most the smaller remaining size."""
        return self._suffices(F.least("left_remaining", "right_remaining"))

    def _suffices(self, overlap: Column) -> Column:
        union_size = F.col("left_size") + F.col("right_size") - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    """Aggregate postings into (rank, component) cells with their loosest filter bounds. Drop single-cell ranks."""
    bounds = F.min("size").alias("size"), F.max("remaining").alias("remaining")
    cells = materialize(
        postings.groupBy("rank", "component").agg(
            F.count("*").alias("members"), *bounds
        ),
        "cells",
    )
    shared_ranks = materialize(
        cells.groupBy("rank").agg(F.count("*").alias("cells")).filter("cells > 1"),
        "contested",
    )
    return cells.join(shared_ranks, "rank")


def _prefix_columns(df: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    return df.toDF(
        *[name if name in shared_cols else f"{side}_{name}" for name in df.columns]
    )
