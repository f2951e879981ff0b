"""Rule-based quality filtering on word counts, repetition and divergence from per-language reference distributions.

A document's character-class and common-word histograms are compared with those of each language by Jensen-Shannon
distance, which ranges from 0 (identical) to 1 (disjoint). References are fitted on the whole corpus; evaluation is
then a single expression per row. No Python runs on executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmill.functions.types import let
from feedmill.llm.columns import WHITE_SPACE, WORD, constant, text_or_empty, split_words

MAX_LANGUAGES = 512

# A character belongs to the first class that matches it, or else to a final catch-all class.
CHARACTER_CLASSES = {
    "basic_lower": "[a-z]",
    "space": WHITE_SPACE,
    "symbol": "[#*$%&|<>]",
    "upper": r"\p{Lu}",
    "letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "punctuation": r"\p{P}",
}

# These only affect shuffle size. The sketch and buckets are sized to detect a word frequency of 0.1%.
_LIKELY_WORDS = 100
_SKETCHED_WORDS = 1500
_WORD_BUCKETS = 4096
_EXCERPT_CHARS = 64

_POSITION_MASK = (1 << 31) - 1
_REFERENCES_SCHEMA = "array<struct<lang: string, classes: array<double>, words: map<string, double>, other_words: double>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's relative frequencies of character classes, common words, and all other words combined."""

    lang: str
    classes: list[float]
    words: dict[str, float]
    other_words: float


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    The distance checks apply only to texts with at least ``guard_chars`` characters or ``guard_words`` words,
    respectively. Short texts are still subject to sampling noise, so each threshold is relaxed by ``chance_factor``
    times the expected divergence.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.33
    max_word_distance: float = 0.25
    guard_chars: int = 200
    guard_words: int = 50
    chance_factor: float = 2.0


def fit_references(docs: DataFrame, common_words: int = 24) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all documents with a non-null language and at least one word.

    Class shares are medians across documents, at a precision of 0.001, which makes them robust to outliers. Words are
    counted without normalization, and frequency ties are broken by byte order. The result has at most
    ``MAX_LANGUAGES * common_words`` words; more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    texts = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    texts = texts.filter(F.col("text").rlike(WORD))
    class_shares, candidate_words = _median_class_shares(texts)
    word_shares = _common_word_shares(texts, common_words, candidate_words)
    return [
        LanguageReference(
            lang,
            shares,
            word_shares[lang],
            max(1 - math.fsum(word_shares[lang].values()), 0.0),
        )
        for lang, shares in sorted(class_shares.items())
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's counts, its distances from the nearest reference, and a ``kept`` flag.

    ``n_words`` counts tokens delimited by ASCII whitespace, ``word_chars`` their code points, ``n_symbols`` characters
    in the symbol class, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    inside a window that occurs more than once. ``base_failed`` flags too few words or too many repeated words.

    The nearest language is the one with the best margin against its thresholds, with ties broken by name. The
    document's own ``lang`` and all other columns are ignored. A distance is null, and does not cause rejection, if
    the text is below its minimum length or there are no references. Null and empty texts get zero counts and fail.
    Duplicate rows get identical results, texts are never truncated, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        F.inline(F.array(_compute_quality_metrics(text_or_empty(), references, rules))),
    )


def filter_by_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, preserving all columns."""
    return docs.filter(
        _compute_quality_metrics(text_or_empty(), references, rules)["kept"]
    )


def _median_class_shares(texts: DataFrame) -> tuple[dict[str, list[float]], list[str]]:
    """Compute median class shares per language and collect candidate common words in the same pass."""
    counts = _class_counts(F.col("text"))
    # Rounding to per mille keeps the exact median cheap: tasks pre-aggregate a small histogram before the shuffle.
    per_mille = let(
        F.length("text"),
        lambda total: F.transform(counts, lambda count: F.round(count / total * 1000)),
    )
    with_sampled_word = texts.withColumn("word", _any_word(F.col("text")))
    shares = with_sampled_word.select(
        "lang", "word", F.explode(F.array(per_mille)).alias("shares")
    )
    medians = F.array(
        *[F.median(F.col("shares")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]
    )
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(_LIKELY_WORDS), F.lit(_SKETCHED_WORDS)
    )["item"]
    lang_stats = (
        shares.groupBy("lang")
        .agg(medians, top_words)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Apply additive smoothing (0.5 per mille per class), since all medians may be zero.
    class_shares = {
        lang: [(share + 0.5) / (sum(row) + 0.5 * len(row)) for share in row]
        for lang, row, _ in lang_stats
    }
    return class_shares, sorted({word for *_, words in lang_stats for word in words})


def _any_word(text: Column) -> Column:
    """Return the first word after a random offset in the text, or an empty string if none starts nearby."""
    excerpt = F.substring(
        text, (F.rand(seed=1) * F.length(text)).cast("int"), _EXCERPT_CHARS
    )
    return F.regexp_extract(excerpt, f"{WHITE_SPACE}({WORD})", 1)


def _common_word_shares(
    texts: DataFrame, common_words: int, candidate_words: list[str]
) -> dict[str, dict[str, float]]:
    """Compute the shares of each language's top words without shuffling the long tail of rare words.

    Candidate words are counted individually and all others by hash bucket. A bucket's count is an upper bound for its
    words, so only buckets that rank among the top words can contain one. Those are recounted per word, which makes
    the result exact for any ``candidate_words``.
    """
    word, bucket = F.col("word"), F.col("bucket")
    words = texts.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
    words = words.withColumn(
        "bucket",
        F.when(~word.isin(candidate_words), F.pmod(F.hash(word), F.lit(_WORD_BUCKETS))),
    )
    bucketed_counts = words.groupBy(
        F.when(bucket.isNull(), word).alias("word"), "bucket", "lang"
    ).count()
    top_rows = _get_top_words(bucketed_counts, common_words).collect()
    totals = {row.lang: row.total for row in top_rows}
    if buckets_to_recount := {row.lang: row.buckets for row in top_rows if row.buckets}:
        may_be_common = bucket.isNull() | bucket.isin(
            set().union(*buckets_to_recount.values())
        )
        counts = (
            words.filter(F.col("lang").isin(list(buckets_to_recount)) & may_be_common)
            .groupBy("word", "lang")
            .count()
        )
        recounted = counts.withColumn(
            "rank", F.row_number().over(_count_rank_window())
        ).filter(F.col("rank") <= common_words)
        top_rows = [
            row for row in top_rows if row.lang not in buckets_to_recount
        ] + recounted.collect()
    shares = defaultdict(dict)
    for row in sorted(top_rows, key=lambda row: (-row["count"], row.word)):
        shares[row.lang][row.word] = row["count"] / totals[row.lang]
    return shares


def _get_top_words(bucketed_counts: DataFrame, common_words: int) -> DataFrame:
    """Return each language's top words and ``total``. A null-word row lists the ``buckets`` that rank among them."""
    ranked = bucketed_counts.select(
        "*",
        F.count("word")
        .over(_count_rank_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("words_ahead"),
        F.sum("count").over(Window.partitionBy("lang")).alias("total"),
    )
    top_groups = ranked.filter(F.col("words_ahead") < common_words).groupBy(
        "lang", "total", "word"
    )
    return top_groups.agg(
        F.sum("count").alias("count"), F.collect_list("bucket").alias("buckets")
    )


def _count_rank_window() -> WindowSpec:
    """Rank by descending count per language. A bucket (null word) wins ties, since a word inside it might."""
    return Window.partitionBy("lang").orderBy(
        F.desc("count"), F.asc_nulls_first("word")
    )


def _compute_quality_metrics(
    text: Column, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    def compute_metrics(words: Column, classes: Column) -> Column:
        counts_by_class = {name: classes[i] for i, name in enumerate(CHARACTER_CLASSES)}
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - counts_by_class["space"],
            "n_symbols": counts_by_class["symbol"],
            "n_dup_lines": let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        metrics_struct = F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            _find_nearest_reference(words, classes, references, rules).alias("nearest"),
        )
        return let(metrics_struct, lambda metrics: apply_rules(metrics, list(counts)))

    def apply_rules(metrics: Column, count_fields: list[str]) -> Column:
        n_words = metrics["n_words"]
        nearest = metrics["nearest"]
        failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        return F.struct(
            *[metrics[name].alias(name) for name in count_fields],
            failed.alias("base_failed"),
            (~failed & F.coalesce(nearest["excess"] <= 0, F.lit(True))).alias("kept"),
            F.when(nearest["excess"].isNotNull(), nearest["lang"]).alias(
                "nearest_lang"
            ),
            nearest["char_distance"].alias("char_distance"),
            nearest["word_distance"].alias("word_distance"),
        )

    return let(
        split_words(text),
        lambda words: let(
            _class_counts(text), lambda classes: compute_metrics(words, classes)
        ),
    )


def _class_counts(
    text: Column, patterns: Sequence[str] = tuple(CHARACTER_CLASSES.values())
) -> Column:
    """Count characters per class by removing each class in turn, so later patterns scan less text."""
    if not patterns:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{patterns[0]}+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)), _class_counts(rest, patterns[1:])
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count words in repeated windows. Sort by a short hash to find candidates, then verify them by their words."""
    n_windows = F.size(words) - (window_size - 1)

    def resolve_window(window_hash: Column) -> Column:
        start = window_hash.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, window_size), " ").alias("words"),
            start.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(window_size)
                ),
            )
        )

    window_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _hash_windows(hashes, n_windows, window_size),
    )
    candidates = _find_duplicates_by_key(
        window_hashes,
        lambda window_hash: F.shiftright(window_hash, _POSITION_MASK.bit_length()),
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, resolve_window), lambda candidate: candidate["words"]
    )
    return F.when(
        n_windows > 1, let(F.sort_array(duplicates["at"]), count_covered_words)
    ).otherwise(0)


def _hash_windows(word_hashes: Column, n_windows: Column, window_size: int) -> Column:
    """Hash each window's first, middle and last word, and pack its start position into the low bits."""

    def hash_window(start: Column) -> Column:
        first, middle, last = (
            word_hashes[start + offset]
            for offset in (0, window_size // 2, window_size - 1)
        )
        combined_hash = first.bitwiseXOR(F.shiftleft(middle, 1)).bitwiseXOR(
            F.shiftleft(last, 2)
        )
        return F.shiftleft(combined_hash, _POSITION_MASK.bit_length()).bitwiseOR(start)

    return F.transform(F.sequence(F.lit(0), n_windows - 1), hash_window)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must also order them by key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(F.sort_array(values), filter_duplicates)


def _find_nearest_reference(
    words: Column,
    classes: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return the reference with the lowest ``excess``, the most by which either distance exceeds its threshold."""
    n_words = F.size(words)
    n_chars = _array_sum(classes)
    vocabulary = sorted({word for reference in references for word in reference.words})

    def build_histogram(vocab_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            count = F.size(vocab_words) - F.size(F.array_remove(vocab_words, word))
            return F.struct(word.alias("word"), (count / n_words).alias("share"))

        return F.transform(F.array_distinct(vocab_words), build_entry)

    def compute_char_distance(reference: Column) -> Column:
        overlaps = F.zip_with(
            classes,
            reference["classes"],
            lambda count, share: _bin_overlap(count / n_chars, share),
        )
        return F.when(
            n_chars >= max(rules.guard_chars, 1),
            _jensen_shannon_distance(_array_sum(overlaps)),
        )

    def compute_word_distance(histogram: Column, reference: Column) -> Column:
        def compute_distance(entries: Column) -> Column:
            overlaps = F.transform(
                entries,
                lambda entry: _bin_overlap(
                    entry["share"], reference["words"][entry["word"]]
                ),
            )
            return _jensen_shannon_distance(
                _array_sum(overlaps)
                + _bin_overlap(
                    1 - _array_sum(entries["share"]), reference["other_words"]
                )
            )

        matched_entries = F.filter(
            histogram,
            lambda entry: F.map_contains_key(reference["words"], entry["word"]),
        )
        return F.when(
            n_words >= max(rules.guard_words, 1), let(matched_entries, compute_distance)
        )

    def adjust_threshold(
        base_threshold: float, n_bins: Column, n_samples: Column
    ) -> Column:
        expected_divergence = F.try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
        return F.sqrt(base_threshold**2 + rules.chance_factor * expected_divergence)

    def compare_to_reference(histogram: Column, reference: Column) -> Column:
        char_threshold = adjust_threshold(
            rules.max_char_distance, F.size(classes), n_chars
        )
        word_threshold = adjust_threshold(
            rules.max_word_distance, F.size(reference["words"]) + 1, n_words
        )
        return let(
            F.array(
                compute_char_distance(reference),
                compute_word_distance(histogram, reference),
            ),
            lambda distances: F.struct(
                F.greatest(
                    distances[0] - char_threshold, distances[1] - word_threshold
                ).alias("excess"),
                reference["lang"].alias("lang"),
                distances[0].alias("char_distance"),
                distances[1].alias("word_distance"),
            ),
        )

    references_col = constant(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    word_histogram = let(
        F.filter(words, lambda word: word.isin(vocabulary)), build_histogram
    )
    return let(
        word_histogram,
        lambda histogram: F.array_min(
            F.transform(
                references_col,
                lambda reference: compare_to_reference(histogram, reference),
            )
        ),
    )


def _bin_overlap(p: Column, q: Column) -> Column:
    """Return how much a bin reduces the divergence from its 1-bit maximum, or 0 if either probability is 0."""
    return F.when(
        (p > 0) & (q > 0), (p * F.log2(1 + q / p) + q * F.log2(1 + p / q)) / 2
    ).otherwise(0.0)


def _jensen_shannon_distance(overlap: Column) -> Column:
    return F.sqrt(F.greatest(1 - overlap, F.lit(0.0)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
