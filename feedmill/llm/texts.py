"""Executor-side text utilities: size-bounded batching, dictionary-encoded words and 64-bit hashing."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20

# SplitMix64 constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with about ``size`` bytes in the ``text`` column. Longer texts are never split."""
    for batch in filter(len, batches):
        _release_freed_memory()
        yield from (batch[row_slice] for row_slice in _even_slices(batch["text"], size))
    _release_freed_memory()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of the DataFrame, as produced by :func:`text_batches`."""
    return df.mapInArrow(lambda batches: map(func, text_batches(batches, size)), schema)


def text_function(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that passes it about ``size`` bytes of text at a time.

    Nulls become empty strings, and invalid UTF-8 bytes become replacement characters.
    """

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        _release_freed_memory()
        return pa.concat_arrays(
            [
                func(texts[row_slice].fill_null(""))
                for row_slice in _even_slices(texts, size)
            ]
        )

    return lambda text_col: apply_in_batches(F.make_valid_utf8(text_col))


def _release_freed_memory() -> None:
    """Return freed memory to the OS, so Arrow's pool and the C heap do not stay at peak size in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _even_slices(texts: pa.Array, size: int) -> list[slice]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    target_offsets = np.linspace(0, byte_offsets[-1], byte_offsets[-1] // size + 2)[
        1:-1
    ]
    slice_starts = {
        0,
        *(np.searchsorted(byte_offsets, target_offsets, side="right") - 1).tolist(),
    }
    return [slice(*bounds) for bounds in pairwise([*sorted(slice_starts), len(texts)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based start index of each run of equal rows in sorted columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets into it."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`get_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += _STEP
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        hashes ^= hashes >> shift
        hashes *= factor
    hashes ^= hashes >> 31
    return hashes


def extend(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one item."""
    return hash_integers(prefix_hashes) + items
