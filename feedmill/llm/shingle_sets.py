"""Shingle sets for a corpus, globally ordered by ascending frequency and partitioned into fragments of that order.

Shingles are word n-grams identified by a 64-bit hash. The first shuffle groups texts by shingle, and the second
groups the *ranks* of shared shingles by text. A rank is the shingle's log-scaled frequency followed by a signature
of the texts that contain it. Shingles that occur in exactly the same texts, such as those of a copied passage,
therefore share a rank, which compresses a set to a few weighted ranks. Shingles unique to one text sort before all
ranks and are only counted.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.buckets import PACKET_SCHEMA, BucketShuffle
from feedmill.llm.sharing import share
from feedmill.llm.texts import (
    build_list_array,
    extend,
    hash_strings,
    map_texts,
    hash_integers,
    lengths_to_offsets,
    find_run_starts,
    split_words,
)
from feedmill.session import get_block_rows

MAX_HOT_SHINGLES = 1 << 20

# Fragments are power-of-two frequency ranges, which under Zipf's law hold roughly equal shares of all shingles.
FRAGMENTS = 16

_STEPS_PER_OCTAVE = 6
_SIGNATURE_BITS = 55
_SAMPLES_PER_HOT_SHINGLE = 16
_BYTES_PER_WORD = 6
_SHINGLE_SET_SCHEMA = (
    "node long, size long, prefix array<struct<rank: long, remaining: long>>, "
    "segments array<struct<fragment: long, weights: map<long, long>>>"
)


class CorpusSize(NamedTuple):
    texts: int
    text_bytes: int


def build_shingle_sets(
    texts: DataFrame, corpus_size: CorpusSize, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle set's ``size``, ``prefix`` and ``segments`` for each ``node`` whose ``text`` has a word.

    A segment is the part of the set in one fragment. The prefix lists the ranks that could be the first match with a
    similar set, each with the weight ``remaining`` from that rank onward. Both lists are empty if the set has too
    few shared shingles to reach ``threshold`` with any other set.
    """
    spark = texts.sparkSession
    n_buckets = max(
        math.ceil(corpus_size.text_bytes / _BYTES_PER_WORD / get_block_rows(spark)), 1
    )
    by_shingle = BucketShuffle(
        n_buckets, (("is_settled", "?"), ("node", "<i8"), ("value", "<i8"))
    )
    by_text = BucketShuffle(n_buckets, (("node", "<i8"), ("value", "<i8")))
    hot_ranks = share(spark, _rank_hot_shingles(texts, corpus_size.texts, shingle_size))

    def emit_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Partition by shingle. Negated set sizes and hot-shingle ranks are already resolved, so any bucket works."""
        nodes, (text_idx, shingles) = batch["node"].to_numpy(), _hash_distinct_shingles(
            batch["text"], shingle_size
        )
        hot_idx = hot_ranks.value.index.get_indexer(shingles)
        shingles[hot_idx >= 0] = hot_ranks.value.to_numpy()[hot_idx[hot_idx >= 0]]
        nonempty_idx, sizes = np.unique(text_idx, return_counts=True)
        node = nodes[np.append(text_idx, nonempty_idx)]
        value = np.append(shingles, -sizes)
        is_resolved = np.append(hot_idx >= 0, np.ones(len(nonempty_idx), bool))
        return by_shingle.pack(
            hash_integers(value + node * is_resolved) % n_buckets,
            is_settled=is_resolved,
            node=node,
            value=value,
        )

    def resolve_ranks(records: np.ndarray) -> pa.RecordBatch:
        is_resolved = records["is_settled"]
        node = records["node"]
        value = records["value"]
        ranked_nodes, ranks = _rank_shared_shingles(
            node[~is_resolved], value[~is_resolved]
        )
        node = np.append(ranked_nodes, node[is_resolved])
        value = np.append(ranks, value[is_resolved])
        return by_text.pack(hash_integers(node) % n_buckets, node=node, value=value)

    rank_packets = by_shingle.apply(
        map_texts(texts, emit_shingles, PACKET_SCHEMA), resolve_ranks, PACKET_SCHEMA
    )
    return by_text.apply(
        rank_packets,
        lambda records: _build_set_batch(records["node"], records["value"], threshold),
        _SHINGLE_SET_SCHEMA,
    )


def _hash_distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles. A text with too few words yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    text_idx = np.arange(len(texts)).repeat(words.lengths)
    # Zero-pad the end of each text so that a short text still forms one full shingle.
    padded_idx = np.arange(len(text_idx)) + text_idx * (shingle_size - 1)
    padded = np.zeros(len(text_idx) + len(texts) * (shingle_size - 1), np.uint64)
    padded[padded_idx] = hash_strings(words.vocabulary)[words.codes]
    hashes = padded
    for offset in range(1, shingle_size):
        hashes = extend(hashes[:-1], padded[offset:])
    is_shingle_start = (
        np.arange(len(text_idx))
        <= np.maximum(words.offsets[:-1], words.offsets[1:] - shingle_size)[text_idx]
    )
    text_idx = text_idx[is_shingle_start]
    hashes = hashes[padded_idx[is_shingle_start]]
    is_first = ~pd.Index(
        hashes + hash_integers(np.arange(len(texts)))[text_idx]
    ).duplicated()
    return text_idx[is_first], hashes[is_first].view(np.int64)


def _rank_hot_shingles(texts: DataFrame, n_texts: int, shingle_size: int) -> pd.Series:
    """Precompute ranks for shingles whose document frequency exceeds the block size, to avoid bucket skew.

    Up to ``MAX_HOT_SHINGLES`` are detected from a sample. Estimates suffice, as any order gives the same similar pairs.
    """
    block_rows = get_block_rows(texts.sparkSession)
    if n_texts <= block_rows:
        return pd.Series([], pd.Index([], np.int64), np.int64)
    fraction = min(_SAMPLES_PER_HOT_SHINGLE / block_rows, 1.0)
    sample = map_texts(
        texts.sample(fraction, seed=1),
        lambda batch: pa.record_batch(
            {"shingle": _hash_distinct_shingles(batch["text"], shingle_size)[1]}
        ),
        "shingle long",
    )
    hot_counts = (
        sample.groupBy("shingle").count().where(F.col("count") > block_rows * fraction)
    )
    top_counts = hot_counts.orderBy(F.desc("count")).limit(MAX_HOT_SHINGLES).toArrow()
    shingles = top_counts["shingle"].to_numpy()
    return pd.Series(
        _compute_ranks(
            top_counts["count"].to_numpy() / fraction, hash_integers(shingles)
        ),
        shingles,
    )


def _rank_shared_shingles(
    nodes: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes and ranks for shingles found in multiple texts. Requires every occurrence of each input shingle."""
    codes, unique_shingles = pd.factorize(shingles)
    frequencies = np.bincount(codes)
    is_shared = frequencies[codes] > 1
    nodes, codes = nodes[is_shared], codes[is_shared]
    signatures = np.zeros(len(unique_shingles), np.uint64)
    np.add.at(signatures, codes, hash_integers(nodes))
    return nodes, _compute_ranks(frequencies[codes], signatures[codes])


def _compute_ranks(frequencies: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    frequency_bins = (_STEPS_PER_OCTAVE * np.log2(frequencies)).astype(np.int64)
    return frequency_bins << _SIGNATURE_BITS | (
        signatures >> (64 - _SIGNATURE_BITS)
    ).astype(np.int64)


def _build_set_batch(
    node: np.ndarray, value: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Build ``_SHINGLE_SET_SCHEMA`` rows from each text's negated set size and all of its shared ranks."""
    is_size = value < 0
    nodes, sizes = node[is_size], -value[is_size]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    text_idx, ranks = pd.Index(nodes).get_indexer(node[~is_size]), value[~is_size]
    is_candidate = (np.bincount(text_idx, minlength=len(nodes)) >= min_overlap)[
        text_idx
    ]
    order = np.flatnonzero(is_candidate)[
        np.lexsort((ranks[is_candidate], text_idx[is_candidate]))
    ]
    text_idx, ranks = text_idx[order], ranks[order]

    run_starts = find_run_starts(text_idx, ranks)
    weights = np.diff(run_starts, append=len(text_idx))
    remaining = (
        np.searchsorted(text_idx, text_idx[run_starts], side="right") - run_starts
    )
    text_idx, ranks = text_idx[run_starts], ranks[run_starts]
    fragments = np.minimum((ranks >> _SIGNATURE_BITS) // _STEPS_PER_OCTAVE, FRAGMENTS)
    segment_starts = find_run_starts(text_idx, fragments)
    prefix_idx = np.flatnonzero(remaining >= min_overlap[text_idx])
    segments = pa.MapArray.from_arrays(
        pa.array(np.append(segment_starts, len(text_idx)), pa.int32()), ranks, weights
    )

    def group_by_text(indices: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            np.bincount(text_idx[indices], minlength=len(nodes))
        )
        return build_list_array(pa.record_batch(fields).to_struct_array(), offsets)

    return pa.record_batch(
        {
            "node": nodes,
            "size": sizes,
            "prefix": group_by_text(
                prefix_idx, rank=ranks[prefix_idx], remaining=remaining[prefix_idx]
            ),
            "segments": group_by_text(
                segment_starts, fragment=fragments[segment_starts], weights=segments
            ),
        }
    )
