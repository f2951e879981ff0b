"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the context for the
first word. All training n-grams are counted across the cluster, and each task that aggregates counts also builds the
corresponding filter shard. The filter grows with the corpus, at about three bytes per n-gram.

A corpus is often scored with a model trained on that same corpus. Its n-grams are already partitioned by shard to
build the filter, so they are looked up in the same pass and shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.buckets import PACKET_SCHEMA
from feedmill.llm.columns import text_or_empty
from feedmill.llm.count_filter import CountFilter, build_shard, expected_counts
from feedmill.llm.shard_lookup import (
    ShardLookup,
    decode_levels,
    decode_fingerprints,
    map_levels_to_addresses,
)
from feedmill.llm.sharing import share
from feedmill.llm.texts import (
    BATCH_BYTES,
    TokenizedTexts,
    build_list_array,
    extend,
    hash_strings,
    map_texts,
    hash_integers,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    text_batches,
)
from feedmill.plans.arrow_groups import coalesce_batches, run_element_indices
from feedmill.plans.storage import materialize
from feedmill.session import get_block_rows, session_settings

MAX_FILTER_BYTES = 256 << 20
MAX_WORD_LIST_BYTES = 16 << 20

_END_TOKEN = ""
_WORD_ENTRY_BYTES = 20
_SCORE_BATCH_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 14
_LOOKUP_BATCH_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, rare_words array<string>, score double"

# Maps (n-gram order - 1, indices into that order's keys) to the keys' filter levels.
Probe = Callable[[int, np.ndarray], np.ndarray]
Scorer = Callable[[pa.Array, TokenizedTexts, np.ndarray, Probe], pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Settings for interpolating n-gram orders up to ``order``, with add-one smoothed unigrams as the base case.

    A context seen ``c`` times weights its relative frequencies by ``max_weight * c / (c + half_count)``, and the
    remaining weight goes to the next shorter context. All n-grams are kept by default. If ``min_count`` is greater
    than 1, multi-token n-grams below that count are treated as unseen.
    """

    order: int = 3
    min_count: int = 1
    max_weight: float = 0.4
    half_count: float = 400.0

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or self.min_count < 1
            or not 0 <= self.max_weight < 1
            or self.half_count <= 0
        ):
            raise ValueError(f"impossible {self}")


@dataclass(frozen=True)
class _CorpusLookupResult:
    """Source documents, their materialized batches, and response packets with each batch's n-gram levels."""

    docs: DataFrame
    batches: DataFrame
    lookup: ShardLookup
    answers: DataFrame


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model materialized as exact token counts (``word``, ``count``) and filter shards (``shard``, ``bits``)."""

    smoothing: Smoothing
    word_counts: DataFrame
    n_tokens: int
    n_words: int
    filter_shards: DataFrame
    n_shards: int
    corpus: _CorpusLookupResult | None = None


class _WordCountIndex:
    """Prebuilt index of exact word counts, keyed by word hash. Words not in the index have a count of 0."""

    def __init__(self, table: pa.Table):
        words = table["word"].combine_chunks()
        self._keys, first_idx = np.unique(hash_strings(words), return_index=True)
        self._words = words.take(first_idx)
        self._counts = table["count"].to_numpy()[first_idx]

    def counts(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(words), np.int64)
        indices = _search_sorted(self._keys[:-1], keys)
        return self._counts[indices] * pc.equal(
            self._words.take(indices), words
        ).to_numpy(zero_copy_only=False)


def fit_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    learn_from: Column | None = None,
) -> LanguageModel:
    """Fit a model by counting all tokens and n-grams. Null texts are treated as empty, and rows are not deduplicated.

    If ``learn_from`` is given, only matching rows are used for training. When those rows contain at least half of the
    text, the n-grams of all rows are also looked up while the filter is built, for reuse when scoring ``docs``.
    """
    texts = (docs if learn_from is None else docs.where(learn_from)).select(
        text_or_empty().alias("text")
    )
    word_counts = map_texts(texts, _count_words, "word string, count long").groupBy(
        "word"
    )
    word_counts = _materialize(
        word_counts.agg(F.sum("count").alias("count")), "word-counts"
    )
    n_tokens, n_words = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    n_shards = n_tokens * smoothing.order // (2 * get_block_rows(docs.sparkSession)) + 1
    shards = corpus = None
    if learn_from is not None:
        batches = _materialize_batches(docs, learn_from)
        n_batches, total_bytes, train_bytes = batches.agg(
            F.count("*"), F.sum("size"), F.sum("learned_size")
        ).first()
        # Shards are sized for the training data, so too much non-training text would overload the build tasks.
        if n_batches and 2 * train_bytes >= total_bytes:
            lookup = ShardLookup(n_shards, n_batches)
            shards, responses = _build_filter_and_responses(
                _questions(batches, smoothing, lookup), smoothing, lookup
            )
            corpus = _CorpusLookupResult(docs, batches, lookup, responses)
    if shards is None:
        shards = _build_filter(texts, smoothing, ShardLookup(n_shards))
    return LanguageModel(
        smoothing, word_counts, n_tokens, n_words, shards, n_shards, corpus
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_word_list_bytes: int = MAX_WORD_LIST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each full text.

    ``base_score`` uses exact unigram counts with add-one smoothing, and ``score`` uses the n-gram model. Precomputed
    lookups are reused if ``docs`` is the same DataFrame object they were computed for. Otherwise, the filter is
    broadcast if it fits in ``max_filter_bytes``, or the n-grams are shuffled to its shards if it does not. The most
    frequent words are broadcast up to ``max_word_list_bytes`` and the rest are joined. All strategies give the same
    results.

    A null or empty text is scored as a single end token. Duplicate rows and rows with a null ID are scored normally,
    other columns are ignored, and empty input produces no rows. A model with no training data scores every text 0.
    """
    spark = docs.sparkSession
    smoothing = model.smoothing
    denominator = model.n_tokens + model.n_words + 1
    frequent_words = share(
        spark, _collect_frequent_words(model.word_counts, max_word_list_bytes)
    )

    def score(
        doc_ids: pa.Array, tokens: TokenizedTexts, word_keys: np.ndarray, probe: Probe
    ) -> pa.RecordBatch:
        exact_stats = _compute_exact_count_stats(
            tokens, frequent_words.value.counts(tokens.vocabulary, word_keys)
        )
        log_probs = _log_probabilities(tokens, probe, smoothing, denominator)
        return pa.record_batch({"doc_id": doc_ids, **exact_stats, "score": log_probs})

    if model.corpus is not None and model.corpus.docs is docs:
        scored_df = _score_with_lookup_results(model.corpus, smoothing, score)
    elif (
        model.filter_shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    ) <= max_filter_bytes:
        scored_df = _score_with_broadcast_filter(_select_texts(docs), model, score)
    else:
        scored_df = _score_with_lookup_results(_look_up(docs, model), smoothing, score)
    scored_df = _materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )

    rare_df = (
        scored_df.select("row", F.explode("rare_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
    )
    rare_df = rare_df.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0))
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(denominator)).alias("base_score"),
        "score",
    )


def _materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files, which would otherwise stay on disk during later steps."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def _select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        docs["doc_id"].cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def _search_sorted(ascending: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the insertion indices of ``keys`` in a large sorted array, searching in key order for cache locality."""
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[order] = np.searchsorted(ascending, keys[order])
    return indices


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return TokenizedTexts(vocabulary, codes, lengths_to_offsets(words.lengths + 1))


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(batch["text"])
    return pa.record_batch(
        {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
    )


def _parts(tokens: TokenizedTexts) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of whole texts sized for the CPU cache, along with each token's position in its text."""
    for start, end in pairwise(
        [
            *find_run_starts(tokens.offsets[:-1] // _TOKENS_PER_BATCH),
            len(tokens.offsets) - 1,
        ]
    ):
        offsets = tokens.offsets[start : end + 1]
        yield slice(offsets[0], offsets[-1]), run_element_indices(np.diff(offsets))[1]


def _compute_ngram_keys(
    tokens: TokenizedTexts,
    word_keys: np.ndarray,
    smoothing: Smoothing,
    key_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, mapped through ``key_fn``, and a validity mask.

    Both arrays have one row per order, starting at 2. An n-gram is valid if it fits within its text.
    """
    shape = smoothing.order - 1, len(tokens.codes)
    ngram_keys = np.empty(shape, np.uint64)
    is_valid = np.empty(shape, bool)
    for chunk, positions in _parts(tokens):
        keys = token_keys = word_keys[tokens.codes[chunk]]
        for order_idx in range(smoothing.order - 1):
            # Every text ends with the end token, so np.roll also places one before each text.
            keys = hash_integers(extend(np.roll(keys, 1), token_keys))
            ngram_keys[order_idx, chunk], is_valid[order_idx, chunk] = (
                key_fn(keys),
                positions >= order_idx,
            )
    return ngram_keys, is_valid


def _log_probabilities(
    tokens: TokenizedTexts, probe: Probe, smoothing: Smoothing, denominator: int
) -> np.ndarray:
    """Compute the log10 probability of each text under the interpolated model.

    An n-gram's count is capped by those of its prefix and suffix, which avoids most probes and bounds filter errors.
    """
    word_counts = expected_counts(probe(0, np.arange(len(tokens.vocabulary))))
    log_probs = []
    for chunk, positions in _parts(tokens):
        counts = word_counts[tokens.codes[chunk]]
        probabilities = np.minimum((counts + 1) / denominator, 1)
        for order_idx in range(smoothing.order - 1):
            context_counts = np.roll(counts, 1) * (positions >= order_idx)
            counts = np.minimum(counts, context_counts)
            candidates = np.flatnonzero(counts > 0)
            filter_counts = (
                expected_counts(probe(order_idx + 1, chunk.start + candidates))
                * smoothing.min_count
            )
            counts[candidates] = np.minimum(counts[candidates], filter_counts)
            weight_per_count = smoothing.max_weight / (
                context_counts + smoothing.half_count
            )
            probabilities += weight_per_count * (
                counts - context_counts * probabilities
            )
        log_probs.append(
            np.add.reduceat(np.log10(probabilities), np.flatnonzero(positions == 0))
        )
    return np.concatenate(log_probs)


def _collect_frequent_words(word_counts: DataFrame, max_bytes: int) -> _WordCountIndex:
    """Collect the most frequent words that fit in ``max_bytes``, cutting off at one of a few hundred count buckets."""
    count_bucket = F.floor(4 * F.log2("count"))
    bucket_sizes = (
        word_counts.groupBy(count_bucket)
        .agg(F.sum(F.octet_length("word") + _WORD_ENTRY_BYTES))
        .collect()
    )
    min_bucket, total_bytes = math.inf, 0
    for bucket, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if total_bytes <= max_bytes:
            min_bucket = bucket
    return _WordCountIndex(word_counts.where(count_bucket >= min_bucket).toArrow())


def _compute_exact_count_stats(
    tokens: TokenizedTexts, counts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute per-text unigram statistics from the known counts, and list the remaining tokens as ``rare_words``."""
    is_rare = (counts == 0)[tokens.codes]
    rare_offsets = lengths_to_offsets(is_rare)[tokens.offsets]
    return {
        "n_tokens": tokens.lengths,
        "n_known": tokens.lengths - np.diff(rare_offsets),
        "log_counts": np.add.reduceat(
            np.log10(counts + 1)[tokens.codes], tokens.offsets[:-1]
        ),
        "rare_words": build_list_array(
            tokens.vocabulary.take(tokens.codes[is_rare]), rare_offsets
        ),
    }


def _score_with_broadcast_filter(
    texts: DataFrame, model: LanguageModel, score: Scorer
) -> DataFrame:
    shared_filter = share(texts.sparkSession, _collect_count_filter(model))
    smoothing = model.smoothing

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokenize(batch["text"])
        word_keys = hash_strings(tokens.vocabulary)
        keys = [word_keys, *_compute_ngram_keys(tokens, word_keys, smoothing)[0]]
        return score(
            batch["doc_id"],
            tokens,
            word_keys,
            lambda order_idx, idx: shared_filter.value.levels(keys[order_idx][idx]),
        )

    return map_texts(texts, score_batch, _SCORES_SCHEMA, _SCORE_BATCH_BYTES)


def _collect_count_filter(model: LanguageModel) -> CountFilter:
    shards = model.filter_shards.toArrow()
    return CountFilter(
        model.n_shards,
        {shard.as_py(): bits.as_buffer() for shard, bits in zip(*shards.columns)},
    )


def _materialize_batches(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Materialize the texts as one compressed Arrow batch per row, so lookup and scoring see identical batches."""
    batch_bytes = BATCH_BYTES

    def serialize_batch(texts: pa.RecordBatch) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        sizes = pc.binary_length(texts["text"]).to_numpy() + 1
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, texts.schema, options=options) as writer:
            writer.write(texts)
        total_bytes = int(sizes.sum())
        train_bytes = int(sizes[_get_training_mask(texts)].sum())
        return pa.record_batch(
            {
                "size": [total_bytes],
                "learned_size": [train_bytes],
                "texts": [sink.getvalue().to_pybytes()],
            }
        )

    batches_df = _select_texts(
        docs, F.coalesce(learn_from, F.lit(False)).alias("learned")
    ).mapInArrow(
        lambda batches: map(
            serialize_batch,
            text_batches(coalesce_batches(batches, batch_bytes), batch_bytes),
        ),
        "size long, learned_size long, texts binary",
    )
    # Hashing a single long is one-to-one, so batch IDs stay unique and distribute evenly under modulo partitioning.
    return _materialize(
        batches_df.withColumn("batch", F.xxhash64(F.monotonically_increasing_id())),
        "text-batches",
    )


def _deserialize_batches(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch_id, payload in zip(rows["batch"], rows["texts"]):
        yield batch_id.as_py(), pa.ipc.open_stream(
            payload.as_py(), options=options
        ).read_next_batch()


def _get_training_mask(texts: pa.RecordBatch) -> np.ndarray:
    return texts["learned"].to_numpy(zero_copy_only=False)


def _count_ngrams(
    tokens: TokenizedTexts,
    training_mask: np.ndarray,
    smoothing: Smoothing,
    lookup: ShardLookup,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct addresses of all tokens and n-grams, and their counts in the training texts."""
    word_keys = hash_strings(tokens.vocabulary)
    token_mask = training_mask.repeat(tokens.lengths)
    words, (ngrams, is_valid) = lookup.addresses(word_keys), _compute_ngram_keys(
        tokens, word_keys, smoothing, lookup.addresses
    )
    # Pack the training flag into the lowest bit so that a single sort groups all occurrences.
    ngrams <<= 1
    ngrams |= token_mask
    packed = np.concatenate([words << 1, ngrams[is_valid]])
    packed.sort()
    training_flags = packed.astype(np.uint8) & 1
    packed >>= 1
    starts = find_run_starts(packed)
    addresses = packed[starts]
    counts = np.add.reduceat(training_flags, starts, dtype=np.uint32)
    # Scale unigram counts by min_count so that the later division by min_count never prunes them.
    word_counts = (
        np.bincount(tokens.codes[token_mask], minlength=len(words))
        * smoothing.min_count
    )
    np.add.at(counts, _search_sorted(addresses, words), word_counts.astype(np.uint32))
    return addresses, counts


def _questions(
    batches: DataFrame, smoothing: Smoothing, lookup: ShardLookup
) -> DataFrame:
    def build_requests(
        serialized_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in serialized_batches:
            for batch_id, texts in _deserialize_batches(rows):
                yield lookup.ask(
                    batch_id,
                    *_count_ngrams(
                        _tokenize(texts["text"]),
                        _get_training_mask(texts),
                        smoothing,
                        lookup,
                    ),
                )

    return batches.mapInArrow(build_requests, PACKET_SCHEMA)


def _build_shard_bits(requests: np.ndarray, smoothing: Smoothing) -> bytes:
    codes, fingerprints = pd.factorize(decode_fingerprints(requests))
    counts = np.bincount(codes, requests["count"]) // smoothing.min_count
    return build_shard(fingerprints[counts > 0], counts[counts > 0])


def _build_filter(
    texts: DataFrame, smoothing: Smoothing, lookup: ShardLookup
) -> DataFrame:
    def count_batch_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        return lookup.ask(
            0,
            *_count_ngrams(
                _tokenize(batch["text"]), np.ones(len(batch), bool), smoothing, lookup
            ),
        )

    def build_shard_row(requests: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": [int(requests["bucket"][0])],
                "bits": [_build_shard_bits(requests, smoothing)],
            }
        )

    shards = lookup.to_shards.apply(
        map_texts(texts, count_batch_ngrams, PACKET_SCHEMA),
        build_shard_row,
        "shard long, bits binary",
    )
    return _materialize(shards, "count-filter")


def _build_filter_and_responses(
    requests_df: DataFrame, smoothing: Smoothing, lookup: ShardLookup
) -> tuple[DataFrame, DataFrame]:
    """Build the filter shards and their lookup responses in a single pass."""

    def build_shard_row(requests: np.ndarray) -> pa.RecordBatch:
        bits = _build_shard_bits(requests, smoothing)
        responses = lookup.answer(requests, CountFilter(1, {0: bits})).to_struct_array()
        responses = build_list_array(responses, np.array([0, len(responses)]))
        return pa.record_batch(
            {
                "shard": [int(requests["bucket"][0])],
                "bits": [bits],
                "answers": responses,
            }
        )

    schema = f"shard long, bits binary, answers array<struct<{PACKET_SCHEMA}>>"
    shards = _materialize(
        lookup.to_shards.apply(requests_df, build_shard_row, schema), "count-filter"
    )
    return shards.drop("answers"), shards.select(F.inline("answers"))


def _look_up(docs: DataFrame, model: LanguageModel) -> _CorpusLookupResult:
    """Look up each text batch's deduplicated n-grams in the stored filter, querying each shard once per batch."""
    batches = _materialize_batches(docs, learn_from=F.lit(False))
    lookup = ShardLookup(model.n_shards, batches.count() or 1)
    requests = lookup.to_shards.routed(_questions(batches, model.smoothing, lookup))
    shards = model.filter_shards.withColumnRenamed("shard", "route")
    partitioned_df = requests.unionByName(shards, allowMissingColumns=True).repartition(
        "route"
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        "route", F.col("bits").isNull()
    )
    responses = partitioned_df.mapInArrow(
        partial(_process_lookup_requests, lookup=lookup), PACKET_SCHEMA
    )
    return _CorpusLookupResult(
        docs, batches, lookup, _materialize(responses, "ngram-levels")
    )


def _process_lookup_requests(
    batches: Iterable[pa.RecordBatch], lookup: ShardLookup
) -> Iterator[pa.RecordBatch]:
    """Yield responses to fingerprint lookup requests. A non-empty shard's ``bits`` row must precede its requests."""
    shard_cache, empty_filter = {}, CountFilter(1, {})
    for batch in filter(len, batches):
        shard_ids = batch["route"].to_numpy()
        sizes = pc.binary_length(batch["parcel"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [
                *find_run_starts(shard_ids, sizes.cumsum() // _LOOKUP_BATCH_BYTES),
                len(batch),
            ]
        ):
            rows = batch[start:end]
            if rows["bits"][0].is_valid:
                shard_cache = {
                    shard_ids[start]: CountFilter(1, {0: rows["bits"][0].as_py()})
                }
                rows = rows[1:]
            if len(rows):
                yield lookup.answer(
                    lookup.to_shards.unpack(rows),
                    shard_cache.get(shard_ids[start], empty_filter),
                )


def _score_with_lookup_results(
    corpus: _CorpusLookupResult, smoothing: Smoothing, score: Scorer
) -> DataFrame:
    lookup = corpus.lookup

    def score_batch(texts: pa.RecordBatch, levels: np.ndarray) -> pa.RecordBatch:
        tokens = _tokenize(texts["text"])
        word_keys = hash_strings(tokens.vocabulary)
        ngrams, is_valid = _compute_ngram_keys(
            tokens, word_keys, smoothing, lookup.addresses
        )
        key_levels = map_levels_to_addresses(
            levels, np.concatenate([lookup.addresses(word_keys), ngrams[is_valid]])
        )
        ngram_levels = np.zeros(is_valid.shape, np.uint8)
        ngram_levels[is_valid] = key_levels[len(word_keys) :]
        levels_by_order = [key_levels[: len(word_keys)], *ngram_levels]
        return score(
            texts["doc_id"],
            tokens,
            word_keys,
            lambda order_idx, idx: levels_by_order[order_idx][idx],
        )

    def score_batches(rows: pa.Table, packets: pa.Table) -> pa.Table:
        responses = lookup.to_batches.unpack(packets)
        return pa.Table.from_batches(
            score_batch(texts, decode_levels(responses, batch_id))
            for batch_id, texts in _deserialize_batches(rows)
        )

    batches = corpus.batches.withColumn(
        "route", F.pmod("batch", F.lit(lookup.n_batches))
    ).groupBy("route")
    packets = lookup.to_batches.routed(corpus.answers).groupBy("route")
    return batches.cogroup(packets).applyInArrow(score_batches, _SCORES_SCHEMA)
