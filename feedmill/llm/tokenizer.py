"""Encode text as token IDs using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedmill.llm.spans import SpanEncoder

MAX_FILE_BYTES = 64 << 20


class FileTokenizer:
    """A tokenizer that adds no special tokens, encodes special-token strings as ordinary text, and never truncates.

    The local file, at most ``MAX_FILE_BYTES``, is read into memory, so executors do not need access to it.
    """

    def __init__(self, path: str):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        self._definition = Path(path).read_text(encoding="utf-8")
        self._token_sizes = _get_token_byte_lengths(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a list of token IDs."""
        if self._token_sizes is None:
            return pa.array(self._ids_of(texts.to_pylist()), pa.list_(pa.int32()))
        return self._by_spans(texts)

    @cached_property
    def _by_spans(self) -> SpanEncoder:
        return SpanEncoder(
            lambda texts: np.fromiter(
                chain.from_iterable(self._ids_of(texts)), np.int32
            ),
            self._token_sizes,
        )

    def _ids_of(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return byte lengths by token ID for plain byte-level BPE, which can be encoded span by span; otherwise None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    if not is_plain_bpe:
        return None
    # A byte-level vocabulary represents each byte as one character.
    byte_lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    byte_lengths[list(model["vocab"].values())] = [
        len(token) for token in model["vocab"]
    ]
    return byte_lengths
