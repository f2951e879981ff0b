"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of each piece of text.

Each leaf packs the rank of the pair starting at its position into the high bits and the position into the low bits.
Each internal node holds the minimum of its subtree, so the root is the leftmost pair with the lowest rank. A merge
updates three leaves: those of the two merged tokens and of the preceding active token. A piece of n bytes takes
O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from feedmill.llm.texts import get_string_buffers, build_list_array, lengths_to_offsets
from feedmill.plans.arrow_groups import run_element_indices

# Sentinel for a missing token, and for the rank of a pair that cannot be merged.
NONE = (1 << 30) - 1

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_DONE = NONE << _POSITION_BITS
_LEAVES_PER_BATCH = 1 << 16
_MIN_TREES_TO_VECTORIZE = 8


class PairRanks:
    """Lookup table from a token pair to the rank of the merged token, which is also its token ID."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._merged = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._index = pd.Index(list(self._merged), dtype=np.int64)
        self._ranks = np.array([*self._merged.values(), NONE])

    def of_pair(self, left: int, right: int) -> int:
        return self._merged.get(left << 32 | right, NONE)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._index.get_indexer(left << 32 | right)]


class _Forest(NamedTuple):
    """Merge state for pieces padded to ``width`` with ``NONE``: a token linked list and ``2 * width`` tree nodes each."""

    width: int
    tokens: np.ndarray
    before: np.ndarray
    after: np.ndarray
    nodes: np.ndarray


def merge_pieces(pieces: pa.Array, pairs: PairRanks) -> pa.Array:
    """Apply BPE merges until no mergeable pair remains, and return the token IDs of each piece."""
    data, offsets = get_string_buffers(pieces)
    lengths = np.diff(offsets)
    ids = pairs.byte_ids[data]
    widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
    for width in np.unique(widths).tolist():
        same_width_idx = np.flatnonzero(widths == width)
        batch_size = max(_LEAVES_PER_BATCH // width, 1)
        for batch in np.split(
            same_width_idx, range(batch_size, len(same_width_idx), batch_size)
        ):
            piece_idx, positions = run_element_indices(lengths[batch])
            source_idx = offsets[batch][piece_idx] + positions
            leaf_idx = piece_idx * width + positions + 1
            tokens = np.full(len(batch) * width, NONE)
            tokens[leaf_idx] = ids[source_idx]
            merge_fn = (
                _merge_vectorized
                if len(batch) >= _MIN_TREES_TO_VECTORIZE
                else _merge_sequential
            )
            merge_fn(_build_forest(tokens, width, pairs), pairs)
            ids[source_idx] = tokens[leaf_idx]
    is_active = ids != NONE
    return build_list_array(
        ids[is_active].astype(np.int32), lengths_to_offsets(is_active)[offsets]
    )


def _build_forest(tokens: np.ndarray, width: int, pairs: PairRanks) -> _Forest:
    positions = np.arange(len(tokens))
    nodes = np.empty((len(tokens) // width, 2 * width), np.int64)
    nodes[:, width:] = (
        pairs.of_pairs(tokens, np.roll(tokens, -1)) << _POSITION_BITS | positions
    ).reshape(-1, width)
    level = width
    while level > 1:
        children = nodes[:, level : 2 * level]
        nodes[:, level // 2 : level] = np.minimum(children[:, ::2], children[:, 1::2])
        level //= 2
    return _Forest(width, tokens, positions - 1, positions + 1, nodes.ravel())


def _merge_vectorized(forest: _Forest, pairs: PairRanks) -> None:
    """Process all trees together, applying one merge per iteration to each tree that still has a mergeable pair."""
    roots = np.arange(1, len(forest.nodes), 2 * forest.width)
    while len(roots := roots[forest.nodes[roots] < _DONE]):
        _merge_best_pair(forest, roots, pairs.of_pairs, np.minimum)


def _merge_sequential(forest: _Forest, pairs: PairRanks) -> None:
    """Process one tree at a time. For a few long pieces, Python integers are faster than single-element arrays."""
    forest_view = _Forest(forest.width, *map(memoryview, forest[1:]))
    for root in range(1, len(forest_view.nodes), 2 * forest_view.width):
        while forest_view.nodes[root] < _DONE:
            _merge_best_pair(forest_view, root, pairs.of_pair, min)


def _merge_best_pair(
    forest: _Forest, root: int | np.ndarray, rank_fn: Callable, min_fn: Callable
) -> None:
    """Merge the lowest-rank pair in the tree at ``root``, or in each tree if ``root`` is an array."""
    width, tokens, prev_links, next_links, nodes = forest
    tree_offset, best = root - 1, nodes[root]
    merged = best >> _POSITION_BITS
    left = best & _POSITION_MASK
    right = next_links[left]
    prev_pos = prev_links[left]
    next_pos = next_links[right]
    tokens[left], tokens[right] = merged, NONE
    next_links[left], prev_links[next_pos] = next_pos, left

    updates = (
        (right, NONE),
        (left, rank_fn(merged, tokens[next_pos])),
        (prev_pos, rank_fn(tokens[prev_pos], merged)),
    )
    for position, rank in updates:
        node = position & (width - 1) | width
        min_value = rank << _POSITION_BITS | position
        nodes[tree_offset + node] = min_value
        for _ in range(width.bit_length() - 1):
            min_value = min_fn(min_value, nodes[tree_offset + (node ^ 1)])
            node >>= 1
            nodes[tree_offset + node] = min_value
