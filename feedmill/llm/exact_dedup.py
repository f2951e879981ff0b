"""Exact deduplication by 128-bit content hash, verified byte for byte. No Python runs on executors.

Only hashes and ids are shuffled for the whole corpus. Texts are shuffled only if their hash occurs more than once,
and then only once per task, so a text that makes up a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import content_hash, text_or_empty
from feedmill.llm.joins import skew_join_groups, flag_candidate_rows
from feedmill.plans.storage import materialize

KeepPolicy = Literal["smallest", "largest"]
Transform = Callable[[Column], Column]


def _identity(content: Column) -> Column:
    return content


def find_copies(
    docs: DataFrame,
    normalize: Transform = _identity,
    keep: KeepPolicy = "smallest",
    hash_of: Transform = content_hash,
    **summaries: Transform,
) -> DataFrame:
    """Group texts that are equal after ``normalize`` and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Each entry in ``summaries`` adds a column derived from the normalized text, without an extra scan.

    Null and empty texts form one group. Exactly one row per group is kept, even if rows are duplicated or share
    an id; all of them count toward ``group_size``. A row with a null id is kept only if all ids in its group are null.
    Hash collisions do not merge groups. Other columns are ignored, and empty input returns no rows.
    """
    normalized = docs.select("doc_id", normalize(text_or_empty()).alias("content"))
    return _summarize_duplicate_groups(
        normalized, _dedup_sort_key(keep), hash_of, summaries
    )


def drop_copies(
    docs: DataFrame,
    normalize: Transform = _identity,
    keep: KeepPolicy = "smallest",
    hash_of: Transform = content_hash,
) -> DataFrame:
    """Drop exact duplicates, returning the rows that :func:`find_copies` keeps with all of their columns."""
    normalized = docs.select(
        "doc_id",
        normalize(text_or_empty()).alias("content"),
        F.struct("*").alias("row"),
    )
    hashed = normalized.withColumn("digest", hash_of(F.col("content")))
    flagged = flag_candidate_rows(
        hashed, hashed.groupBy("digest").count().filter("count > 1"), "digest"
    )
    deduped = (
        flagged.filter("suspect")
        .groupBy("digest", "content")
        .agg(F.min_by("row", _dedup_sort_key(keep)).alias("row"))
    )
    return (
        flagged.filter("not suspect")
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _dedup_sort_key(keep: KeepPolicy) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the 'smallest' or the 'largest' id, not {keep!r}")
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull(), doc_id if keep == "smallest" else F.bitwise_not(doc_id)
    )


def _summarize_duplicate_groups(
    normalized: DataFrame,
    sort_key: Column,
    hash_of: Transform,
    summaries: dict[str, Transform],
) -> DataFrame:
    content = F.col("content")
    hashed = normalized.withColumn("digest", hash_of(content))
    summary_cols = [
        summarize(content).alias(name) for name, summarize in summaries.items()
    ]
    row_id = F.monotonically_increasing_id().alias("row_number")
    doc_hashes = materialize(
        hashed.select("doc_id", "digest", row_id, *summary_cols), "content-hashes"
    )

    canonical_row = F.min_by(F.struct("doc_id", "row_number"), sort_key).alias("keeper")
    groups = (
        doc_hashes.groupBy("digest")
        .agg(canonical_row, F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    groups = materialize(groups, "copy-groups")

    texts = (
        flag_candidate_rows(hashed, groups, "digest")
        .filter("suspect")
        .select("digest", "content")
        .distinct()
    )
    collisions = materialize(
        texts.groupBy("digest").count().filter("count > 1").select("digest"),
        "collisions",
    )

    joined = skew_join_groups(doc_hashes, groups, "digest", "group_size")
    output_cols = [
        "doc_id",
        F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(
            F.col("keeper.row_number") == F.col("row_number"), F.lit(True)
        ).alias("kept"),
        *summaries,
    ]
    if collisions.isEmpty():
        return joined.select(*output_cols)
    # Resolve hash collisions by regrouping the affected rows on the full text.
    collided = hashed.join(collisions, "digest", "left_semi").drop("digest")
    verified = joined.join(collisions, "digest", "left_anti").select(*output_cols)
    return verified.union(
        _summarize_duplicate_groups(collided, sort_key, _identity, summaries)
    )
