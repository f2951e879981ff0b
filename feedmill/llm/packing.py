"""Packing of documents into training sequences with best-fit decreasing bin packing.

Documents longer than a sequence are first split into full-length windows. The remainder, like any shorter document,
is never split further (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Pieces are hash-partitioned
into pools of a fixed expected size, which mixes the sources and lets each pool be packed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import valid_utf8_text
from feedmill.llm.sharing import share
from feedmill.llm.texts import build_binary_array, map_texts, lengths_to_offsets
from feedmill.llm.tokenizer import FileTokenizer
from feedmill.plans.arrow_groups import coalesce_batches, run_element_indices

POOL_BYTES = 16 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECE_OVERHEAD_BYTES = 32
_LONGEST_FIRST = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
]


class OpenWindows:
    """Partially filled windows, indexed by a segment tree whose leaf ``c`` is set if any has exactly ``c`` free slots."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any_below = [False] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window: int, free_slots: int) -> None:
        self._windows.setdefault(free_slots, []).append(window)
        self._mark(free_slots, True)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens and return ``(window, free_slots)``, or None if none fits."""
        node = self._leaves + length
        while not self._any_below[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any_below[2 * node] else 2 * node + 1
        free_slots = node - self._leaves
        window = self._windows[free_slots].pop()
        self._mark(free_slots, bool(self._windows[free_slots]))
        return window, free_slots

    def _mark(self, free_slots: int, has_window: bool) -> None:
        node = self._leaves + free_slots
        while node and self._any_below[node] != has_window:
            self._any_below[node] = has_window
            has_window = has_window or self._any_below[node ^ 1]
            node >>= 1


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack pieces in input order using best fit, and return each piece's zero-based window index and offset."""
    windows = OpenWindows(capacity)
    n_windows = 0
    placements = []
    for length in lengths:
        window, free_slots = windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        placements.append((window, capacity - free_slots))
        if free_slots > length:
            windows.add(window, free_slots - length)
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer: FileTokenizer,
    capacity: int,
    end_id: int,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences, returning one row per piece.

    Each piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and stores them in
    ``ids`` as little-endian uint32 values. It is placed at ``offset`` in sequence ``sequence_id``. Sequences have no
    gaps and hold at most ``capacity`` tokens. Each pool covers about ``pool_bytes`` of text, and the pool number forms
    the upper 32 bits of the sequence ID.

    A null or empty text is encoded as a single ``end_id``. Duplicate rows and rows with a null ID are packed normally.
    Ties in piece length are broken by ID, so the result does not depend on input partitioning. Other columns are
    ignored, and empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    texts = docs.select(docs["doc_id"].cast("long"), valid_utf8_text().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _PIECE_OVERHEAD_BYTES)).first()[0] or 1
    )
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _split_into_pieces(
            batch["doc_id"],
            shared_tokenizer.value.encode(batch["text"]),
            capacity,
            end_id,
        )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # A pool spans multiple chunks only when it is skewed by many identical rows, which hashing cannot spread out.
        next_id = key[0].as_py() << 32
        for chunk in coalesce_batches(
            batches, 2 * _TOKEN_ID_DTYPE.itemsize * pool_bytes
        ):
            sorted_pieces = chunk.drop_columns("pool").sort_by(_LONGEST_FIRST)
            windows, offsets = np.array(
                pack_best_fit(sorted_pieces["length"].to_pylist(), capacity)
            ).T
            yield sorted_pieces.append_column(
                "sequence_id", next_id + windows
            ).append_column("offset", offsets)
            next_id += windows.max() + 1

    pool_id = F.pmod(
        F.xxhash64("doc_id", "start", "ids"), F.lit(math.ceil(total_bytes / pool_bytes))
    )
    pools = (
        map_texts(texts, tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("pool", pool_id)
        .groupBy("pool")
    )
    return pools.applyInArrow(
        pack_pool, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``length``, piece ``offsets``, and ``ids`` padded to ``capacity``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
        token_counts.cumsum(),
        end_id,
    )
    doc_idx, piece_idx = run_element_indices(token_counts // capacity + 1)
    start = piece_idx * capacity
    doc_tokens = token_counts[doc_idx] + 1
    length = np.minimum(doc_tokens - start, capacity)
    token_ids = build_binary_array(
        ids.view(np.uint8), lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens,
            "ids": token_ids,
        }
    )
