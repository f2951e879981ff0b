import math
import random
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import jobs, language_model
from feedmill.llm.count_filter import CountFilter, build_shard, get_shard_index
from feedmill.llm.language_model import (
    MAX_FILTER_BYTES,
    Smoothing,
    fit_language_model,
    score_texts,
)
from feedmill.llm.shard_lookup import ShardLookup, decode_fingerprints
from feedmill.llm.sql import UNIGRAM_SCORES_SQL
from feedmill.llm.texts import hash_integers
from feedmill.session import BLOCK_ROWS_KEY, session_settings
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, run_sql

SMOOTHING = Smoothing(max_weight=0.7, half_count=2)
TRAINING_ROWS = [
    *make_edge_case_rows(),
    *[(number, generate_prose(number % 9, 50)) for number in range(60)],
]
SHUFFLED_TEXT = " ".join(random.Random(1).sample(words(generate_prose(1, 50)), 50))
SCORING_ROWS = [
    *make_edge_case_rows(),
    (1, generate_prose(1, 50).upper()),
    (2, SHUFFLED_TEXT),
    (3, generate_prose(1, 50, "zh")),
]


def tokenize(text):
    return [*words(lower(text)), " end"]


def token_ngrams(text):
    """Return the n-gram ending at each token, with up to two preceding tokens of context."""
    tokens = [" end", *tokenize(text)]
    return [tuple(tokens[max(end - 2, 0) : end + 1]) for end in range(1, len(tokens))]


def brute_force(training_rows, scoring_rows, min_count=1):
    """Compute reference scores from exact in-memory counts, quantized the same way as the count filter."""
    counts = Counter(
        ngram[start:]
        for _, text in training_rows
        for ngram in token_ngrams(text)
        for start in range(len(ngram))
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def quantized_count(ngram):
        unit = 1 if len(ngram) == 1 else min_count
        level = (counts[ngram] // unit).bit_length()
        count = level and unit * (1.5 * 2 ** (level - 1) - 0.5)
        return (
            count
            if len(ngram) == 1
            else min(count, quantized_count(ngram[1:]), quantized_count(ngram[:-1]))
        )

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / smoothed_total
        context_count = quantized_count(ngram[:-1])
        weight = (
            SMOOTHING.max_weight
            * context_count
            / (context_count + SMOOTHING.half_count)
        )
        return weight * quantized_count(ngram) / (context_count or 1) + (
            1 - weight
        ) * probability(ngram[1:])

    def score_text(text):
        unigram_counts = [counts[(token,)] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            base_score,
            sum(math.log10(probability(ngram)) for ngram in token_ngrams(text)),
        )

    return [(doc_id, *score_text(text)) for doc_id, text in scoring_rows]


@pytest.fixture(scope="module")
def model(spark):
    with session_settings(spark, {BLOCK_ROWS_KEY: "5000"}):
        return fit_language_model(documents(spark, TRAINING_ROWS), SMOOTHING)


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_texts(documents(spark, SCORING_ROWS), model).collect()


def test_count_filter_rarely_overestimates_and_never_underestimates():
    keys = hash_integers(np.arange(40_000))
    counts = np.append(
        np.random.default_rng(1).zipf(1.5, 20_000), np.zeros(20_000, int)
    )
    shard_masks = {
        shard: (get_shard_index(keys, 3) == shard) & (counts > 0) for shard in range(3)
    }
    bits = {
        shard: build_shard(keys[mask].astype(np.uint32), counts[mask])
        for shard, mask in shard_masks.items()
    }
    level_errors = CountFilter(3, bits).levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.01


def test_scores_match_brute_force(scores):
    expected = brute_force(TRAINING_ROWS, SCORING_ROWS)
    assert_same_rows([row[:4] for row in scores], [row[:4] for row in expected])
    assert_same_rows(scores, expected, tolerance=0.03)


def test_singleton_ngrams_contribute_to_score(spark):
    training_rows = [(1, "a b c d e f")]
    scoring_rows = [(1, "a b c d e f"), (2, "f e d c b a")]
    model = fit_language_model(documents(spark, training_rows), SMOOTHING)
    seen_row, reversed_row = sorted(
        score_texts(documents(spark, scoring_rows), model).collect()
    )
    assert seen_row.score > reversed_row.score + 1
    assert_same_rows([seen_row, reversed_row], brute_force(training_rows, scoring_rows))


def test_min_count_prunes_rare_ngrams(spark):
    pruned_model = fit_language_model(
        documents(spark, TRAINING_ROWS), replace(SMOOTHING, min_count=2)
    )
    expected = brute_force(TRAINING_ROWS, SCORING_ROWS, min_count=2)
    assert_same_rows(
        score_texts(documents(spark, SCORING_ROWS), pruned_model),
        expected,
        tolerance=0.03,
    )


def test_word_order_affects_ngram_score_but_not_base_score(scores):
    seen_row, shuffled_row, foreign_row = (
        next(row for row in scores if row.doc_id == doc_id) for doc_id in (1, 2, 3)
    )
    assert seen_row.base_score == pytest.approx(shuffled_row.base_score)
    assert 0 > 2 * seen_row.score > shuffled_row.score > foreign_row.score


def test_sharded_lookup_matches_broadcast_scores(spark, model, scores):
    assert model.n_shards > 1
    sharded_scores = score_texts(
        documents(spark, SCORING_ROWS),
        model,
        max_filter_bytes=100,
        max_word_list_bytes=500,
    )
    assert_same_rows(sharded_scores, scores)


def test_sharded_lookup_handles_many_batches_and_duplicate_rows(
    spark, model, scores, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 2000)
    duplicate_rows = [SCORING_ROWS[-1]] * 27
    duplicate_score = next(row for row in scores if row.doc_id == SCORING_ROWS[-1][0])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        sharded_scores = score_texts(
            documents(spark, [*duplicate_rows, *SCORING_ROWS]),
            model,
            max_filter_bytes=100,
        )
    assert_same_rows(
        sharded_scores, [*scores, *[duplicate_score] * len(duplicate_rows)]
    )


@pytest.mark.parametrize(
    "max_filter_bytes", [MAX_FILTER_BYTES, -1], ids=["broadcast", "at-shards"]
)
def test_handles_empty_input_and_empty_training_set(spark, model, max_filter_bytes):
    assert score_texts(documents(spark, []), model, max_filter_bytes).count() == 0
    untrained_model = fit_language_model(documents(spark, []))
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), untrained_model, max_filter_bytes),
        [(1, 3, 0, 0.0, 0.0)],
    )


@pytest.mark.parametrize("min_count", [1, 2])
def test_corpus_lookups_are_precomputed_during_fit(spark, monkeypatch, min_count):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 2000)
    docs = documents(spark, [*TRAINING_ROWS, *SCORING_ROWS])
    smoothing = replace(SMOOTHING, min_count=min_count)
    is_training_row = ~F.col("doc_id").isin(2, 3)
    with session_settings(spark, {BLOCK_ROWS_KEY: "5000"}):
        baseline_model = fit_language_model(docs.filter(is_training_row), smoothing)
        precomputed_model = fit_language_model(docs, smoothing, is_training_row)
    assert_same_rows(precomputed_model.filter_shards, baseline_model.filter_shards)
    assert_same_rows(
        score_texts(docs, replace(precomputed_model, filter_shards=None)),
        score_texts(docs, baseline_model),
    )


def test_skips_precomputed_lookups_when_training_fraction_is_small(spark):
    rows = [(1, "a b"), (2, "a b c d e f"), (None, "g h")]
    docs = documents(spark, rows)
    model = fit_language_model(docs, SMOOTHING, F.col("doc_id") == 1)
    assert model.corpus is None
    assert_same_rows(score_texts(docs, model), brute_force(rows[:1], rows))


def test_lookup_requests_use_about_three_bytes_per_address():
    lookup = ShardLookup(n_shards=10)
    addresses = np.unique(lookup.addresses(hash_integers(np.arange(40_000))))
    requests = lookup.ask(0, addresses, np.ones(len(addresses), int))
    assert requests.nbytes < 3.2 * len(addresses)
    unpacked = lookup.to_shards.unpack(pa.concat_batches([requests, requests]))
    assert np.array_equal(
        unpacked["bucket"].astype(np.uint64) << 32 | decode_fingerprints(unpacked),
        np.tile(addresses, 2),
    )


def test_fit_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def count_new_shuffle_bytes():
        return sum(
            spark._jvm.java.io.File(str(file)).length()
            for file in list_shuffle_files() - existing_files
        )

    existing_files = list_shuffle_files()
    fit_language_model(documents(spark, TRAINING_ROWS))
    deadline = time.monotonic() + 2
    while count_new_shuffle_bytes() > 1000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert count_new_shuffle_bytes() <= 1000


def test_job_matches_reference_sql_and_beats_unigram_baseline(spark, data_dir):
    rows = jobs.text_likelihoods(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in rows], run_sql(UNIGRAM_SCORES_SQL, data_dir))
    held_out = [row for row in rows if row.held_out]
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )
