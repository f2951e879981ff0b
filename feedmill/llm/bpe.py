"""Byte-level BPE encoding and decoding from a token rank file. Both are map-only and require no shuffle."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmill.llm.columns import valid_utf8_text
from feedmill.llm.merge_trees import PairRanks, merge_pieces
from feedmill.llm.sharing import share
from feedmill.llm.spans import SPLIT_PATTERN, SpanEncoder
from feedmill.llm.splitting import RegexSplitter
from feedmill.llm.texts import build_list_array, map_texts, lengths_to_offsets

MAX_IDS = 1 << 21


class BytePairCodec:
    """A BPE tokenizer that uses ranks as token ids and encodes each match of the pre-tokenization pattern separately.

    Ranks must be below ``MAX_IDS``, which bounds the broadcast size. There are no special tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(token_by_rank) < len(ranks)
            or min(token_by_rank) < 0
            or max(token_by_rank) >= MAX_IDS
        ):
            raise ValueError(f"ranks must be distinct numbers from 0 to {MAX_IDS - 1}")
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._pairs = PairRanks(ranks)
        self._split = RegexSplitter(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a local file with a Base64-encoded token and its rank on each line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        if self._split.pattern != SPLIT_PATTERN:
            return self._encode_strings(texts.to_pylist())
        return self._by_spans(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            build_list_array(
                tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    @cached_property
    def _by_spans(self) -> SpanEncoder:
        token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        return SpanEncoder(
            lambda strings: self._encode_strings(strings).values.to_numpy(),
            token_lengths,
        )

    def _encode_strings(self, strings: list[str]) -> pa.Array:
        matches = list(map(self._split, strings))
        pieces = pa.array(chain.from_iterable(matches), pa.binary()).dictionary_encode()
        unique_pieces = pieces.dictionary
        # A piece found in the vocabulary is encoded as that token, even if no merge sequence would produce it.
        vocab_ids = pc.index_in(unique_pieces, self._tokens)
        single_token_ids = build_list_array(
            vocab_ids.fill_null(0), np.arange(len(unique_pieces) + 1)
        )
        candidates = pa.concat_arrays(
            [merge_pieces(unique_pieces, self._pairs), single_token_ids]
        )
        candidate_indices = np.arange(len(unique_pieces)) + len(
            unique_pieces
        ) * vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        ids = candidates.take(candidate_indices[pieces.indices.to_numpy()])
        return build_list_array(
            ids.values,
            ids.offsets.to_numpy()[
                lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
            ],
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, and_decode: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids``. With ``and_decode``, add the round-tripped bytes as ``decoded``.

    When pairs tie in rank, the leftmost is merged first. Null and empty texts produce no ids, and texts and words
    are never truncated. Duplicate rows and rows with a null ``doc_id`` are encoded like any other, extra columns
    are ignored, and empty input produces no rows.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = broadcast_codec.value.encode(batch["text"])
        decoded = {"decoded": broadcast_codec.value.decode(ids)} if and_decode else {}
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded binary" if and_decode else "")
    texts = docs.select(docs["doc_id"].cast("long"), valid_utf8_text().alias("text"))
    return map_texts(texts, encode_batch, schema)


def decode_ids(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the ``ids`` column with :meth:`BytePairCodec.decode` and return ``doc_id`` and ``decoded``.

    The result is binary because a slice of a token sequence may end in the middle of a multi-byte character.
    """
    broadcast_codec = share(encoded.sparkSession, codec)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "decoded": broadcast_codec.value.decode(batch["ids"]),
            }
        )

    ids_df = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return ids_df.mapInArrow(
        lambda batches: map(decode_batch, batches), "doc_id long, decoded binary"
    )
