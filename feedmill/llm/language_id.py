"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its character n-grams, affixes and lexicon membership. Learned transition weights carry a
language across ambiguous words while still allowing switches within a text. Corpora have only one language label per
document, so the CRF is trained on synthetic code-switched text built from word spans of different documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.chain_crf import Lattice
from feedmill.llm.sharing import share
from feedmill.llm.texts import (
    TokenizedTexts,
    build_list_array,
    extend,
    hash_strings,
    hash_integers,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    text_function,
)
from feedmill.llm.training import Weights, minimize_adam, sample_per_label
from feedmill.plans.arrow_groups import run_element_indices

UNDETERMINED = "und"

_FEATURE_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS, _SEQUENCE_WORDS = 12, 48
_BATCH_BYTES_TIMES_LANGUAGES = 8 << 20

Features = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageTagger:
    """CRF tagger with per-language weights over a fixed hash space, transition weights and a lexicon of word features."""

    languages: list[str]
    weights: Weights
    lexicon: pd.Series

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language and its expected share of the words that contain letters."""
        words = _normalize_words(texts)
        has_letters = (pc.binary_length(words.vocabulary).to_numpy() > 0)[words.codes]
        text_idx = np.arange(len(texts)).repeat(words.lengths)
        expected = [
            np.bincount(text_idx, probs * has_letters, len(texts))
            for probs in self._marginals(words).T
        ]
        # Row 0 represents UNDETERMINED, which argmax selects only when all shares are zero.
        shares = np.array([np.zeros(len(texts)), *expected]) / np.maximum(
            np.bincount(text_idx, has_letters, len(texts)), 1
        )
        shares = shares.round(9)
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            shares.argmax(axis=0)
        )
        return pa.record_batch(
            {"lang_pred": languages, "score": shares.max(axis=0)}
        ).to_struct_array()

    def segment(self, texts: pa.Array) -> pa.Array:
        """Split each text into spans of consecutive words with the same most likely language."""
        words = _normalize_words(texts)
        text_idx, positions = run_element_indices(words.lengths)
        labels = (
            np.column_stack([np.zeros(len(text_idx)), self._marginals(words)])
            .round(9)
            .argmax(axis=1)
        )
        starts = find_run_starts(text_idx, labels)
        languages = pa.array([UNDETERMINED, *self.languages]).take(labels[starts])
        spans = {
            "first_word": positions[starts],
            "n_words": np.diff(starts, append=len(text_idx)),
            "lang_pred": languages,
        }
        offsets = lengths_to_offsets(
            np.bincount(text_idx[starts], minlength=len(texts))
        )
        return build_list_array(pa.record_batch(spans).to_struct_array(), offsets)

    def _marginals(self, words: TokenizedTexts) -> np.ndarray:
        if not self.languages:
            return np.zeros((len(words.codes), 0))
        return _build_lattice(
            self.weights, _features(words.vocabulary, self.lexicon), words
        ).marginals()


def fit_tagger(
    docs: DataFrame, docs_per_language: int = 400, excerpt_chars: int = 600
) -> LanguageTagger:
    """Train a tagger on the ``text`` of rows with a non-null ``lang``.

    Training uses a hash-based sample of at most ``docs_per_language`` documents per language, taking an excerpt of
    ``excerpt_chars`` characters from each at a hash-derived offset. Texts with no letters are skipped. If there are
    no usable rows, the returned tagger has no languages.
    """
    labeled_df = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    sample = sample_per_label(
        labeled_df.where(F.col("text").rlike(r"\p{L}")), docs_per_language
    )
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1,
        ).cast("int")
        + 1
    )
    excerpts = sample.rows.select(
        "label", "turn", F.substring("text", start, excerpt_chars).alias("text")
    ).toArrow()
    excerpts = excerpts.sort_by([("label", "ascending"), ("turn", "ascending")])

    languages = sorted(sample.totals)
    words = _normalize_words(excerpts["text"].combine_chunks())
    labels = (
        pc.index_in(excerpts["label"], pa.array(languages, pa.string()))
        .to_numpy()
        .repeat(words.lengths)
    )
    weights = {
        "features": np.zeros((len(languages), 1 << _FEATURE_BITS)),
        "transitions": np.zeros((len(languages), len(languages))),
    }
    lexicon = _build_lexicon(words, labels)
    if len(labels):
        _train(
            weights,
            list(_features(words.vocabulary, lexicon)),
            *_build_mixed_sequences(words, labels),
        )
    return LanguageTagger(languages, weights, lexicon)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id``, the full text's dominant language as ``lang_pred``, and its share of the words as ``score``.

    Predictions depend only on the text. The result is ``UNDETERMINED`` with score 0 if the text is null or has no
    letters, or if the tagger has no languages. Ties are broken alphabetically by language. Duplicate rows produce
    identical results, and empty input produces no rows.
    """
    return docs.select("doc_id", _prediction(docs, tagger).alias("found")).select(
        "doc_id", "found.*"
    )


def language_spans(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return one row per language span: ``doc_id``, zero-based ``first_word``, ``n_words`` and ``lang_pred``.

    Words with no letters inherit the language of their context. Texts with no words produce no rows.
    """
    shared_tagger = share(docs.sparkSession, tagger)
    schema = "array<struct<first_word: long, n_words: long, lang_pred: string>>"
    segment_udf = text_function(
        lambda texts: shared_tagger.value.segment(texts), schema, _batch_bytes(tagger)
    )
    return docs.select("doc_id", F.inline(segment_udf(F.col("text"))))


def filter_by_language(
    docs: DataFrame,
    tagger: LanguageTagger,
    languages: Iterable[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows whose dominant language is in ``languages`` (default: all known) and scores at least ``min_share``."""
    prediction = _prediction(docs, tagger)
    is_allowed = prediction["lang_pred"].isin(
        list(tagger.languages if languages is None else languages)
    )
    return docs.where(is_allowed & (prediction["score"] >= min_share))


def _prediction(docs: DataFrame, tagger: LanguageTagger) -> Column:
    shared_tagger = share(docs.sparkSession, tagger)
    schema = "lang_pred string, score double"
    return text_function(
        lambda texts: shared_tagger.value.predict(texts), schema, _batch_bytes(tagger)
    )(F.col("text"))


def _batch_bytes(tagger: LanguageTagger) -> int:
    return _BATCH_BYTES_TIMES_LANGUAGES // max(len(tagger.languages), 4)


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and strip non-letter characters, which may leave a word empty."""
    words = split_words(texts)
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"\PL+", "")
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _features(
    vocabulary: pa.Array, lexicon: pd.Series
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and feature indices, one pair per feature type."""

    def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
        return (hash_integers(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)

    lexicon_idx = lexicon.index.get_indexer(hash_strings(vocabulary))
    yield np.flatnonzero(lexicon_idx >= 0), to_feature_indices(
        lexicon.to_numpy()[lexicon_idx[lexicon_idx >= 0]]
    )

    delimited = "".join(
        f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)
    )
    ngram_hashes = code_points = np.frombuffer(
        delimited.encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_idx, positions = run_element_indices(lengths)
    remaining = np.where(lengths > 2, lengths, 0)[word_idx] - positions
    letter_idx = np.flatnonzero((positions > 0) & (remaining > 1))
    yield word_idx[letter_idx], to_feature_indices(code_points[letter_idx])
    for size in range(2, _LONGEST_AFFIX + 2):
        ngram_hashes = extend(ngram_hashes[:-1], code_points[size - 1 :])
        is_affix = (positions == 0) | (remaining == size)
        selected = np.flatnonzero(
            (remaining >= size) & (is_affix | (size <= _LONGEST_NGRAM))
        )
        yield word_idx[selected], to_feature_indices(ngram_hashes[selected])


def _build_lexicon(words: TokenizedTexts, labels: np.ndarray) -> pd.Series:
    """Map each frequent word's hash to a hash of the set of languages in which it is frequent."""
    counts = pd.DataFrame({"word": words.codes, "label": labels}).value_counts()
    word_idx, label_idx = (
        counts[counts >= _LEXICON_MIN_COUNT].index.to_frame().to_numpy(np.int64).T
    )
    language_set_hashes = np.zeros(len(words.vocabulary), np.uint64)
    np.add.at(language_set_hashes, word_idx, hash_integers(label_idx))
    in_lexicon = (language_set_hashes != 0) & (
        pc.binary_length(words.vocabulary).to_numpy() > 0
    )
    return pd.Series(
        language_set_hashes[in_lexicon], hash_strings(words.vocabulary)[in_lexicon]
    )


def _build_lattice(
    weights: Weights, features: Features, words: TokenizedTexts
) -> Lattice:
    scores = np.zeros((len(weights["features"]), len(words.vocabulary)))
    for word_idx, feature_idx in features:
        for language_scores, language_weights in zip(scores, weights["features"]):
            language_scores += np.bincount(
                word_idx, language_weights[feature_idx], len(language_scores)
            )
    potentials = np.exp(scores - scores.max(axis=0)).T.copy()
    return Lattice(
        potentials.take(words.codes, axis=0),
        words.lengths,
        np.exp(weights["transitions"]),
    )


def _build_mixed_sequences(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Split the words into short spans, shuffle the spans, and chunk the result into fixed-length sequences."""
    rng = np.random.default_rng(0)
    span_ids = np.cumsum(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    order = np.argsort(rng.permutation(span_ids[-1] + 1)[span_ids], kind="stable")
    offsets = np.append(np.arange(0, len(order), _SEQUENCE_WORDS), len(order))
    return TokenizedTexts(words.vocabulary, words.codes[order], offsets), labels[order]


def _train(
    weights: Weights, features: Features, words: TokenizedTexts, labels: np.ndarray
) -> None:
    """Minimize the negative log-likelihood of the labels. The gradient is expected minus observed counts."""
    observed = np.eye(len(weights["transitions"]))[labels]
    non_initial_idx = np.flatnonzero(run_element_indices(words.lengths)[1])
    observed_transitions = observed[non_initial_idx - 1].T.dot(
        observed[non_initial_idx]
    )

    def compute_gradient(weights: Weights) -> Weights:
        lattice = _build_lattice(weights, features, words)
        feature_grads = np.zeros_like(weights["features"])
        for language_grad, residuals in zip(
            feature_grads, (lattice.marginals() - observed).T
        ):
            word_residuals = np.bincount(words.codes, residuals, len(words.vocabulary))
            for word_idx, feature_idx in features:
                language_grad += np.bincount(
                    feature_idx, word_residuals[word_idx], len(language_grad)
                )
        transition_grads = lattice.expected_transitions() - observed_transitions
        return {
            "features": feature_grads / len(labels),
            "transitions": transition_grads / len(labels),
        }

    minimize_adam(weights, compute_gradient, steps=30, rate=0.15, decay=1e-4)
