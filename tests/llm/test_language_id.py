from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import jobs
from feedmill.llm.chain_crf import Lattice
from feedmill.llm.language_id import (
    LanguageTagger,
    fit_tagger,
    identify_languages,
    filter_by_language,
    language_spans,
)
from feedmill.llm.training import sample_per_label
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

TRAINING_ROWS = [
    (number, generate_prose(number, 80, lang), lang)
    for number, lang in enumerate([*SYLLABLES] * 15)
]
MIXED_LANGUAGE_TEXT = f"{generate_prose(90, 30, 'ka')} {generate_prose(91, 10, 'ol')} 123 ... {generate_prose(92, 10, 'ol')} {generate_prose(93, 20, 'zh')}"


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(
            spark,
            [
                *TRAINING_ROWS,
                *make_edge_case_rows(),
                (77, None, "xx"),
                (78, "1 2", "xx"),
                TRAINING_ROWS[0],
            ],
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 3])
    transitions = rng.random((3, 3))
    potentials = rng.random((lengths.sum(), 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        weights = potentials[np.arange(start, end), paths].prod(1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    lattice = Lattice(potentials, lengths, transitions)
    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.expected_transitions() == pytest.approx(transition_counts)


def test_learned_transitions_favour_same_language(tagger):
    assert tagger.languages == sorted(SYLLABLES)
    assert tagger.weights["transitions"].argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_language_switches_within_document(spark, tagger):
    docs = documents(spark, [(1, MIXED_LANGUAGE_TEXT), (2, None)])
    assert_same_rows(
        language_spans(docs, tagger),
        [(1, 0, 30, "ka"), (1, 30, 22, "ol"), (1, 52, 20, "zh")],
    )
    assert_same_rows(
        identify_languages(docs, tagger),
        [(1, "ka", 30 / 70), (2, "und", 0.0)],
        tolerance=0.01,
    )


def test_prediction_handles_edge_cases_and_uses_full_text(spark, tagger):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_prose(1, 2000, 'ka')} {generate_prose(2, 3000, 'zh')}"),
    ]
    predictions = identify_languages(
        documents(spark, [(*row, "ol") for row in rows]), tagger
    ).collect()
    has_letter = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.lang_pred != "und") for row in predictions], has_letter
    )
    assert all(
        0 < row.score <= 1 if row.lang_pred in SYLLABLES else row.score == 0
        for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 1] == ["zh"]


def test_breaks_language_ties_alphabetically(tagger):
    weights = {name: np.zeros_like(values) for name, values in tagger.weights.items()}
    predictions = LanguageTagger(tagger.languages, weights, tagger.lexicon).predict(
        pa.array(["any words"])
    )
    assert predictions.to_pylist() == [
        {"lang_pred": "ka", "score": pytest.approx(1 / 3)}
    ]


def test_filter_keeps_documents_mostly_in_an_allowed_language(spark, tagger):
    docs = documents(
        spark,
        [
            (1, generate_prose(70, 9, "ka")),
            (2, generate_prose(71, 9, "zh")),
            (3, MIXED_LANGUAGE_TEXT),
            (4, "42"),
            (5, None),
        ]
        * 2,
    )
    assert_same_rows(filter_by_language(docs, tagger), docs.filter("doc_id <= 2"))
    assert_same_rows(
        filter_by_language(docs, tagger, ["zh"]), docs.filter("doc_id = 2")
    )


def test_handles_empty_input_and_empty_training_set(spark, tagger):
    assert identify_languages(documents(spark, []), tagger).collect() == []
    untrained_tagger = fit_tagger(documents(spark, []))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "word")]), untrained_tagger),
        [(1, "und", 0.0)],
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "case when id < 3 then 'rare' when id > 9 then 'common' end as label"
    )
    sample = sample_per_label(df, 20)
    assert sample.totals == {"rare": 3, "common": 4990}
    assert_same_rows(
        sample.rows.groupBy("label").count(), [("rare", 3), ("common", 20)]
    )
    assert_same_rows(sample_per_label(df.repartition(3), 20).rows, sample.rows)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = dict(
        to_sorted_tuples(run_sql("SELECT doc_id, lang FROM documents", data_dir))
    )
    rows = jobs.document_languages(spark, data_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
