"""Cached encoding of distinct words for byte-level tokenizers that use the standard split pattern.

The pattern has no lookbehind, and no match crosses from non-whitespace to whitespace or from a letter to punctuation.
A text can therefore be split at those boundaries into *spans* that can be tokenized independently.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.texts import (
    get_string_buffers,
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
)

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_BYTES = 16 << 20
_SPANS_PER_CALL = 32
_MAX_SPACE_CODE_POINT = 0x3000
_STARTS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(c).encode()[-1] for c in range(_MAX_SPACE_CODE_POINT + 1) if chr(c).isspace()],
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!\"')*,-./"))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


class SpanEncoder:
    """Encodes texts span by span, caching the first spans seen, which in practice include all frequent ones.

    ``encode`` returns the concatenated token ids of a list of strings. ``token_sizes`` holds each token's byte length.
    """

    def __init__(
        self, encode: Callable[[list[str]], np.ndarray], token_sizes: np.ndarray
    ):
        self._encode = encode
        self._token_sizes = token_sizes
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each non-null text."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = _is_safe_boundary(data)
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = build_binary_array(data, span_offsets).dictionary_encode()
        ids = self._look_up(spans.dictionary).take(spans.indices)
        return build_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(span_offsets, text_offsets)],
        )

    def _look_up(self, unique_spans: pa.Array) -> pa.Array:
        # Build the hash table on the batch's spans, the smaller side, and probe it with the cached spans.
        matches = pc.index_in(self._known, unique_spans).fill_null(-1).to_numpy()
        indices = np.full(len(unique_spans), -1)
        cache_hits = np.flatnonzero(matches >= 0)
        indices[matches[cache_hits]] = np.arange(len(cache_hits))
        new_spans = unique_spans.filter(indices < 0)
        indices[indices < 0] = len(cache_hits) + np.arange(len(new_spans))
        new_ids = self._encode_new(new_spans)
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), new_ids]).take(
            indices
        )
        if (
            sum(
                array.nbytes
                for array in (self._known, self._known_ids, new_spans, new_ids)
            )
            <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_spans])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids

    def _encode_new(self, spans: pa.Array) -> pa.Array:
        """Encode uncached spans, concatenating them where safe, as call overhead exceeds the cost of encoding one."""
        data, offsets = get_string_buffers(spans)
        is_chunk_boundary = ~_is_safe_boundary(data)[offsets]
        is_chunk_boundary[::_SPANS_PER_CALL] = True
        ids = self._encode(
            build_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        return build_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)
        )


def _is_safe_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the two adjacent bytes guarantee that no match crosses."""
    candidates = np.flatnonzero(data[1:] < ord("0")) + 1
    before = data[candidates - 1]
    after = data[candidates]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _STARTS_SPACE[after] & ~_MAY_END_SPACE[before]
        | _IS_PUNCTUATION[after] & _IS_LETTER[before]
    )
    return is_boundary
