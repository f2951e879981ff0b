"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

A key with count ``c`` is inserted once for each *level* from 1 to ``1 + floor(log2(c))``. A lookup probes levels until
the first miss. Errors are one-sided and decay exponentially: a count is never underestimated, and is overestimated
by ``d`` levels with a probability of about ``0.006 ** d``. All bits of a probe fall in a single 64-bit word.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from feedmill.llm.texts import hash_integers, lengths_to_offsets
from feedmill.plans.arrow_groups import run_element_indices

FINGERPRINT_DTYPE = np.dtype("<u4")

_ENTRIES_PER_WORD = 4
_BITS_PER_ENTRY = 5
_MAX_LEVELS = 63
_BIT_PATTERNS = np.bitwise_or.reduce(
    1
    << (hash_integers(np.arange(_BITS_PER_ENTRY << 12)) & 63).reshape(
        _BITS_PER_ENTRY, -1
    )
)


def get_shard_index(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each 64-bit key's shard from its upper 32 bits. The lower 32 bits are its fingerprint in that shard."""
    return (keys >> 32).astype(np.uint32) % num_shards


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
    """Build one shard's bit array from distinct 32-bit fingerprints and their positive counts."""
    key_index, level = run_element_indices(np.frexp(counts)[1])
    words = np.zeros(len(key_index) // _ENTRIES_PER_WORD + 1, "<u8")
    np.bitwise_or.at(
        words,
        *_locate_bits(
            fingerprints[key_index].astype(np.uint64),
            level.astype(np.uint64),
            len(words),
        ),
    )
    return words.tobytes()


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.append(0, 1.5 * 2.0 ** np.arange(_MAX_LEVELS) - 0.5)[levels]


class CountFilter:
    """A sharded log-frequency Bloom filter. Shards missing from ``bits`` are treated as empty."""

    def __init__(self, num_shards: int, bits: Mapping[int, bytes]):
        shard_words = [
            np.frombuffer(bits.get(shard, bytes(8)), "<u8")
            for shard in range(num_shards)
        ]
        self._words = np.concatenate(shard_words)
        self._sizes = np.array([len(words) for words in shard_words], np.uint64)
        self._starts = lengths_to_offsets(self._sizes.astype(np.int64))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels found for each key."""
        levels = np.zeros(len(keys), np.uint8)
        shard = get_shard_index(keys, len(self._sizes))
        active = np.arange(len(keys))
        fingerprints = keys & 0xFFFFFFFF
        starts = self._starts[shard]
        sizes = self._sizes[shard]
        for level in range(_MAX_LEVELS):
            word_index, mask = _locate_bits(fingerprints, level, sizes)
            hits = np.flatnonzero(self._words[starts + word_index] & mask == mask)
            if not len(hits):
                break
            active = active[hits]
            fingerprints = fingerprints[hits]
            starts = starts[hits]
            sizes = sizes[hits]
            levels[active] = level + 1
        return levels


def _locate_bits(
    fingerprints: np.ndarray, level: np.ndarray | int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_integers(fingerprints | level << 32)
    word_index = (hashes >> 32) * num_words >> 32
    pattern_index = hashes & (len(_BIT_PATTERNS) - 1)
    return word_index.view(np.int64), _BIT_PATTERNS[pattern_index.view(np.int64)]
