import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from feedmill.llm import jobs, quality_rules
from feedmill.llm.quality_rules import (
    CHARACTER_CLASSES,
    fit_references,
    evaluate_quality,
    filter_by_quality_rules,
)
from feedmill.llm.sql import TEXT_COUNTS_SQL
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

CLEAN_ROWS = [
    (number, generate_prose(number // 3, 300, lang), lang)
    for number, lang in enumerate([*SYLLABLES] * 9)
]

# Synthetic low-quality rows. Each passes the count-based rules, so only a distance threshold can reject it.
JUNK_ROWS = [
    (-1, generate_prose(1, 300).upper()),
    (-2, generate_prose(2, 300).replace(" ", "#### ")),
    (-3, " ".join(word for word in words(generate_prose(3, 500)) if len(word) > 4)),
    (-4, " ".join(str(number**3) for number in range(300))),
]
REPETITIVE_ROWS = [
    (-5, "a " * 8),
    (-6, "a " * 9),
    (-7, "1 2 3 4 5 6 7 8 9 x 1 2 3 4 5 6 7 8 9 y\n \n \nz\nz\nz\r"),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(
            spark,
            [*CLEAN_ROWS, *make_edge_case_rows(), (7, None, "xx"), (8, " ", "xx")],
        ),
        common_words=10,
    )


def expected_counts(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def jensen_shannon(counts, reference_probs):
    def entropy(distribution):
        return -sum(p * math.log2(p) for p in distribution if p > 0)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [
        (p + q) / 2 for p, q in zip(observed_probs, reference_probs, strict=True)
    ]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def class_of(character):
    patterns = [*CHARACTER_CLASSES.values(), "(?s)."]
    return next(
        index
        for index, pattern in enumerate(patterns)
        if regex.match(pattern, character)
    )


def common_word_frequencies(rows, common_words):
    counts_by_lang = {
        lang: Counter() for _, text, lang in rows if lang is not None and words(text)
    }
    for _, text, lang in rows:
        counts_by_lang.get(lang, Counter()).update(words(text))
    return {
        lang: {
            word: counts[word] / counts.total()
            for word in sorted(counts, key=lambda w: (-counts[w], w))[:common_words]
        }
        for lang, counts in counts_by_lang.items()
    }


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


def test_references_contain_common_words_for_languages_with_text(references):
    assert {reference.lang: set(reference.words) for reference in references} == {
        lang: set(syllables) for lang, syllables in SYLLABLES.items()
    }


@pytest.mark.parametrize(
    "flood", [0, 25_000], ids=["even", "flooded-by-an-unguessed-word"]
)
def test_rare_words_are_not_shuffled(spark, monkeypatch, flood):
    # Synthetic texts containing 100,000 words that each occur once.
    rng = random.Random(1)
    texts = [
        " ".join(
            f"{rng.choice('abcde')} rare{doc_id}x{position}" for position in range(200)
        )
        for doc_id in range(500)
    ]
    rows = [
        (doc_id, text, "en") for doc_id, text in enumerate(texts + ["spam"] * flood)
    ]
    docs = documents(spark, rows, partitions=2)
    collected_dfs = []
    original_collect = type(docs).collect
    monkeypatch.setattr(
        type(docs),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    (reference,) = fit_references(docs, common_words=3)
    assert reference.words == common_word_frequencies(rows, 3)["en"]
    assert (
        0
        < sum(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            for df in collected_dfs
        )
        < 20_000
    )


@pytest.mark.parametrize("buckets", [2, 4096])
@pytest.mark.parametrize("guess", ["", "b"])
@pytest.mark.parametrize("common_words", [1, 3])
def test_common_words_are_exact_regardless_of_initial_candidates(
    spark, monkeypatch, buckets, guess, common_words
):
    monkeypatch.setattr(quality_rules, "_WORD_BUCKETS", buckets)
    monkeypatch.setattr(quality_rules, "_any_word", lambda text: F.lit(guess))
    rows = [
        (1, "b b a a c d e", "tie"),
        (2, "b b b b c a", "clear"),
        (3, "z y x w v u", "flat"),
        (4, "b", "lone"),
    ]
    fitted_references = fit_references(documents(spark, rows), common_words)
    assert {
        reference.lang: reference.words for reference in fitted_references
    } == common_word_frequencies(rows, common_words)


def test_common_words_with_null_empty_and_duplicate_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "é e z é",
        "a\tb\r\nb",
        "\U0001f600 \uffff",
        "no\u00a0break",
    ]
    rows = [
        (doc_id, text, lang)
        for doc_id in (1, 1, None)
        for text in texts
        for lang in ("en", "", None)
    ]
    rows += [(2, None, "none"), (3, "\U0001f600 \uffff é z a", "ties")]
    fitted_references = fit_references(documents(spark, rows), common_words=4)
    assert {
        reference.lang: reference.words for reference in fitted_references
    } == common_word_frequencies(rows, 4)


def test_counts_are_correct_for_edge_case_rows(spark, references):
    rows = [*make_edge_case_rows(), *REPETITIVE_ROWS, (-8, generate_prose(4, 25) * 800)]
    report = evaluate_quality(documents(spark, rows), references).collect()
    assert_same_rows(
        [row[:7] for row in report],
        [(doc_id, *expected_counts(text)) for doc_id, text in rows],
    )
    assert all(row.kept != row.base_failed for row in report)
    assert all((row.word_distance is None) == (row.n_words < 50) for row in report)


def test_distances_match_jensen_shannon_definition(spark, references):
    texts = dict([*JUNK_ROWS, *(row[:2] for row in CLEAN_ROWS[::5])])
    for row in evaluate_quality(documents(spark, texts.items()), references).collect():
        (reference,) = [ref for ref in references if ref.lang == row.nearest_lang]
        class_counts, word_counts = Counter(map(class_of, texts[row.doc_id])), Counter(
            words(texts[row.doc_id])
        )
        common_counts = [word_counts[word] for word in reference.words]
        word_probs = [*reference.words.values(), reference.other_words]
        assert row.char_distance == pytest.approx(
            jensen_shannon([class_counts[n] for n in range(8)], reference.classes)
        )
        assert row.word_distance == pytest.approx(
            jensen_shannon(
                [*common_counts, word_counts.total() - sum(common_counts)], word_probs
            )
        )
        assert not row.base_failed


def test_filter_keeps_only_clean_text_regardless_of_language_label(spark, references):
    docs = documents(
        spark, [*JUNK_ROWS, *((doc_id, text, "ka") for doc_id, text, _ in CLEAN_ROWS)]
    )
    assert_same_rows(
        filter_by_quality_rules(docs, references), docs.filter("doc_id >= 0")
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, generate_prose(1, 100), "b"), (2, generate_prose(1, 100), "a")]
    )
    assert [
        row.nearest_lang
        for row in evaluate_quality(docs, fit_references(docs)).collect()
    ] == ["a", "a"]


def test_applies_only_count_rules_without_references(spark):
    assert fit_references(documents(spark, [])) == []
    assert evaluate_quality(documents(spark, []), []).count() == 0
    assert filter_by_quality_rules(
        documents(spark, JUNK_ROWS + REPETITIVE_ROWS), []
    ).count() == len(JUNK_ROWS)


def test_job_matches_reference_sql_and_agrees_with_quality_labels(spark, data_dir):
    report = jobs.quality_divergence(spark, data_dir).collect()
    assert_same_rows([row[:7] for row in report], run_sql(TEXT_COUNTS_SQL, data_dir))
    true_labels = dict(
        to_sorted_tuples(run_sql("SELECT doc_id, quality FROM labels", data_dir))
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.kept) for row in report if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
