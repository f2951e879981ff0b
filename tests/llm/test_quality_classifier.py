import numpy as np
import pytest

from feedmill.llm import jobs
from feedmill.llm.attention import AttentionForwardPass, init_weights
from feedmill.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    passage_attention,
    score_quality,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, words
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def make_noisy_text(seed, num_passages, noisy_index):
    """Generate prose with one 64-word passage replaced by synthetic spam."""
    tokens = words(generate_prose(seed, 64 * num_passages))
    tokens[64 * noisy_index : 64 * (noisy_index + 1)] = ["BUY", "$$$"] * 32
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'clash' as text", "7 as label"
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_prose(n, 64 * 6) if n % 2 else make_noisy_text(n, 6, n // 2 % 6))
        for n in range(60)
    ]
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (1, None),
        (3, 5),
        (999, 0),
        (1000, 1),
        (1001, 0),
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(60)] + edge_case_labels)
    return fit_quality_model(
        documents(spark, [*texts, texts[0], *make_edge_case_rows()]), labels
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bag_sizes = np.array([3, 1, 4])
    labels = np.array([1, 0, 0])
    instances = rng.normal(size=(8, 5))
    weights = init_weights(5, rng, hidden=4, attention=3)

    def compute_loss(name, step):
        scores = AttentionForwardPass(
            {**weights, name: weights[name] + step}, instances, bag_sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradient = AttentionForwardPass(weights, instances, bag_sizes).gradient(labels)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient[name] * step).sum(), rel=1e-4)


def test_attention_identifies_noisy_passage(spark, model):
    docs = documents(
        spark,
        [(index, make_noisy_text(100 + index, 10, index)) for index in range(10)]
        + [(10, None)],
    )
    passages = passage_attention(docs, model).collect()
    assert len(passages) == 100 and sum(
        row.attention for row in passages
    ) == pytest.approx(10)
    assert_same_rows(
        [row[:3] for row in passages if row.attention > 0.5],
        [(n, 64 * n, 64) for n in range(10)],
    )


def test_rejects_long_document_with_noisy_final_passage(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_prose(200, 64 * 40)),
            (2, make_noisy_text(200, 40, 39)),
            (3, None),
            (4, " "),
        ]
        * 2,
    )
    assert_same_rows(filter_by_quality_score(docs, model), docs.filter("doc_id = 1"))


def test_learns_from_single_noisy_passage_in_long_documents(spark):
    texts = [
        (
            n,
            (
                generate_prose(n // 2, 64 * 64)
                if n % 2
                else make_noisy_text(n // 2, 64, 3 * n + 1)
            ),
        )
        for n in range(20)
    ]
    model = fit_quality_model(
        documents(spark, texts), make_labels_df(spark, [(n, n % 2) for n in range(20)])
    )
    held_out_docs = documents(
        spark, [(1, generate_prose(200, 64 * 64)), (2, make_noisy_text(200, 64, 63))]
    )
    scores = dict(to_sorted_tuples(score_quality(held_out_docs, model)))
    assert scores[1] > 0.9 and scores[2] < 0.1


def test_edge_case_scores_are_independent_of_row_order_and_partitioning(spark, model):
    scores = score_quality(documents(spark, make_edge_case_rows()), model).collect()
    has_words = [(doc_id, bool(words(text))) for doc_id, text in make_edge_case_rows()]
    assert_same_rows([(row.doc_id, 0 < row.score <= 1) for row in scores], has_words)
    assert_same_rows(
        score_quality(
            documents(spark, make_edge_case_rows()[::-1], partitions=1), model
        ),
        scores,
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_when_a_label_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, "")])
    assert_same_rows(
        score_quality(docs, fit_quality_model(docs, make_labels_df(spark, labels))),
        [(1, score), (2, 0.0)],
    )


def test_handles_empty_input_and_null_text(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    assert_same_rows(score_quality(documents(spark, [(1, None)]), model), [(1, 0.0)])


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    true_labels = dict(
        to_sorted_tuples(run_sql("SELECT doc_id, quality FROM labels", data_dir))
    )
    rows = [
        row
        for row in jobs.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.9
        )
