"""A multiple-instance quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Passage features cover character classes, word shapes, word repetition and hashed
word counts. Gated attention then pools the passages into a single document score.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.attention import AttentionForwardPass, init_weights
from feedmill.llm.sharing import share
from feedmill.llm.texts import (
    get_string_buffers,
    build_list_array,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    text_function,
)
from feedmill.llm.training import Weights, minimize_adam, sample_per_label
from feedmill.plans.arrow_groups import run_element_indices

PASSAGE_WORDS = 64

# Byte classes: lowercase and non-ASCII letters, uppercase letters, digits, sentence punctuation, and all other symbols.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    bytes(range(256)),
]
_BYTE_TO_CLASS = np.argmax(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    axis=1,
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_WORD_BINS = 128
_MIN_FEATURE_SCALE = 0.1
_BAGS_PER_STEP = 128


class Passages(NamedTuple):
    """The feature vector and word count of each passage, and the passage count of each text."""

    features: np.ndarray
    n_words: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights and feature scaling parameters. Without weights, any text with a word scores ``constant``."""

    weights: Weights | None = None
    center: np.ndarray | None = None
    spread: np.ndarray | None = None
    constant: float = 1.0

    def score(self, texts: pa.Array) -> pa.Array:
        passages = encode_passages(texts)
        scores = np.zeros(len(texts))
        scores[passages.per_text > 0] = (
            self._run(passages).scores if self.weights else self.constant
        )
        return pa.array(scores.round(9))

    def attend(self, texts: pa.Array) -> pa.Array:
        passages = encode_passages(texts)
        text_idx, _ = run_element_indices(passages.per_text)
        attention = (
            self._run(passages).attention
            if self.weights
            else 1 / passages.per_text[text_idx]
        )
        word_offsets = lengths_to_offsets(passages.n_words)
        passage_offsets = lengths_to_offsets(passages.per_text)
        first_word = word_offsets[:-1] - word_offsets[passage_offsets[text_idx]]
        fields = {
            "first_word": first_word,
            "n_words": passages.n_words,
            "attention": attention,
        }
        return build_list_array(
            pa.record_batch(fields).to_struct_array(), passage_offsets
        )

    def _run(self, passages: Passages) -> AttentionForwardPass:
        bag_sizes = passages.per_text[passages.per_text > 0]
        return AttentionForwardPass(
            self.weights, (passages.features - self.center) / self.spread, bag_sizes
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    docs_per_label: int = 2000,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` is labelled 0 or 1 in the ``label`` column of ``labels``.

    At most ``docs_per_label`` ids per label are sampled by hash, then reweighted to the true label distribution.
    Sampled texts are never truncated, since any single passage may explain the label. Other labels, null ids and
    texts without words are skipped, and duplicate rows count once. If no text is labelled 0, every text with a word
    scores 1; if all are, it scores 0.
    """
    valid_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .distinct()
    )
    sample = sample_per_label(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), docs_per_label
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample.rows), "doc_id")
        .filter(F.col("text").isNotNull())
    )
    texts = texts.groupBy("label", "turn").agg(F.max("text").alias("text"))

    def encode_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, _, sizes = encode_passages(batch["text"])
        flat_features = build_list_array(
            features.ravel(), lengths_to_offsets(sizes) * features.shape[1]
        )
        return (
            batch.drop_columns("text")
            .append_column("size", sizes)
            .append_column("features", flat_features)
            .filter(sizes > 0)
        )

    bags = map_texts(
        texts, encode_bags, "label int, turn int, size long, features array<float>"
    ).toArrow()
    observed_labels = set(bags["label"].to_pylist())
    if len(observed_labels) < 2:
        return QualityModel(constant=float(0 not in observed_labels))
    return _train(
        bags.sort_by([("label", "ascending"), ("turn", "ascending")]), sample.totals
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1 given all passages of the text.

    The score depends only on the text, so identical texts and duplicate rows score the same. Null texts and texts
    without words score 0. Tied passages get equal attention weights, and empty input returns no rows.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(_score(docs, model) >= min_score)


def passage_attention(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Explain each score with one row per passage: ``first_word``, ``n_words`` and its ``attention`` weight."""
    broadcast_model = share(docs.sparkSession, model)
    return_type = "array<struct<first_word: long, n_words: long, attention: double>>"
    attention_udf = text_function(
        lambda texts: broadcast_model.value.attend(texts), return_type
    )
    return docs.select("doc_id", F.inline(attention_udf(F.col("text"))))


def encode_passages(texts: pa.Array) -> Passages:
    """Split each text evenly into the fewest passages of at most ``PASSAGE_WORDS`` words and extract their features."""
    words = split_words(texts)
    passages_per_text = -(-words.lengths // PASSAGE_WORDS)
    text_idx, idx_in_text = run_element_indices(passages_per_text)
    starts = (
        words.offsets[text_idx]
        + idx_in_text * words.lengths[text_idx] // passages_per_text[text_idx]
    )
    n_words = np.diff(starts, append=len(words.codes))
    passage_idx = np.arange(len(starts)).repeat(n_words)
    codes = words.codes.astype(np.int64)

    def sum_per_passage(vocab_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vocab_values.astype(np.float32)[codes], starts)

    def count_duplicates(values: np.ndarray, upper_bound: int) -> np.ndarray:
        sorted_keys = np.sort(passage_idx * upper_bound + values)
        return n_words - np.bincount(passage_idx[find_run_starts(sorted_keys)])

    data, offsets = get_string_buffers(words.vocabulary)
    word_lengths = np.diff(offsets)
    vocab_size = len(words.vocabulary)
    n_classes = len(_BYTE_CLASSES)
    flat_idx = _BYTE_TO_CLASS[data] * vocab_size + np.arange(vocab_size).repeat(
        word_lengths
    )
    class_counts = np.bincount(flat_idx, minlength=n_classes * vocab_size).reshape(
        n_classes, vocab_size
    )
    n_bytes = sum_per_passage(word_lengths)
    prev_codes = np.roll(codes, 1)
    prev_codes[starts] = vocab_size
    shape_masks = (
        word_lengths <= _SHORT_WORD_BYTES,
        word_lengths > _LONG_WORD_BYTES,
        class_counts[0] + class_counts[1] == 0,
        class_counts[-1] > 0,
    )
    ratios = [
        *(sum_per_passage(counts) / n_bytes for counts in class_counts),
        *(sum_per_passage(mask) / n_words for mask in shape_masks),
        count_duplicates(codes, vocab_size) / n_words,
        count_duplicates((prev_codes * vocab_size + codes) % (1 << 40), 1 << 40)
        / n_words,
        np.bincount(passage_idx, codes == prev_codes) / n_words,
    ]
    bins = (hash_strings(words.vocabulary) % _WORD_BINS).astype(np.int64)[codes]
    bin_counts = np.bincount(
        passage_idx * _WORD_BINS + bins, minlength=len(starts) * _WORD_BINS
    ).reshape(-1, _WORD_BINS)
    features = np.column_stack(
        [
            *ratios,
            np.log(n_bytes / n_words),
            n_words / PASSAGE_WORDS,
            bin_counts / PASSAGE_WORDS,
        ]
    )
    return Passages(features.astype(np.float32), n_words, passages_per_text)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    return text_function(lambda texts: broadcast_model.value.score(texts), "double")(
        F.col("text")
    )


def _train(bags: pa.Table, label_counts: dict[int, int]) -> QualityModel:
    labels = bags["label"].to_numpy()
    sizes = bags["size"].to_numpy()
    features = (
        bags["features"].combine_chunks().flatten().to_numpy().reshape(sizes.sum(), -1)
    )
    mean = features.mean(axis=0, dtype=np.float64)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    sample_weights = (
        np.array([label_counts[0], label_counts[1]]) / np.bincount(labels)
    )[labels]
    rng = np.random.default_rng(0)
    bag_offsets = lengths_to_offsets(sizes)

    def compute_gradient(weights: Weights) -> Weights:
        batch_idx = rng.choice(
            len(labels), _BAGS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        bag_idx, idx_in_bag = run_element_indices(sizes[batch_idx])
        instances = (
            features[bag_offsets[batch_idx][bag_idx] + idx_in_bag] - mean
        ) / scale
        return AttentionForwardPass(weights, instances, sizes[batch_idx]).gradient(
            labels[batch_idx]
        )

    weights = init_weights(features.shape[1], rng)
    minimize_adam(weights, compute_gradient, steps=300, rate=0.02, decay=2e-4)
    return QualityModel(weights, mean, scale)
