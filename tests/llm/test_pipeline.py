import pytest

import corpus_pipeline
from feedmill.plans.storage import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, words
from tests.support import run_sql, to_sorted_tuples

CLEAN_ROWS = [
    (number, generate_prose(number, 120, lang), lang)
    for number, lang in enumerate(["ka", "ol"] * 15)
]

# Synthetic rows, keyed by the stage expected to remove them.
BAD_ROWS_BY_STAGE = {
    "language_id": [(100, None, "ka"), (101, "", None), (102, "1 2 3", "ol")],
    "quality_classifier": [
        (number, generate_prose(number, 120).replace(" ", "### "), "ka")
        for number in range(200, 210)
    ],
    "exact_dedup": [
        (300, *CLEAN_ROWS[1][1:]),
        CLEAN_ROWS[2],
        (None, *CLEAN_ROWS[3][1:]),
    ],
    "near_dedup": [
        (400, CLEAN_ROWS[4][1] + " kaki", "ka"),
        (401, " ".join(words(CLEAN_ROWS[5][1])[2:]), None),
    ],
}
CLEAN_EDGE_CASE_ROWS = [
    (500, generate_prose(500, 30_000), "ka"),
    (None, generate_prose(501, 120), None),
]


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = (
        [(doc_id, 1) for doc_id in range(20)]
        + [(doc_id, 0) for doc_id in range(200, 206)]
        + [(None, None)]
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, labelled_dir):
    rows = [
        *CLEAN_ROWS,
        *CLEAN_EDGE_CASE_ROWS,
        *(row for bad_rows in BAD_ROWS_BY_STAGE.values() for row in bad_rows),
    ]
    docs = documents(spark, rows)
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, labelled_dir))
        for row in BAD_ROWS_BY_STAGE[name]:
            rows.remove(row)
        assert docs.dtypes == documents(spark, rows).dtypes
        assert to_sorted_tuples(docs) == to_sorted_tuples(documents(spark, rows)), name
    first_pieces = pack(spark, docs, labelled_dir).filter("start = 0")
    assert to_sorted_tuples(first_pieces.select("doc_id")) == to_sorted_tuples(
        [row[:1] for row in rows]
    )


def test_pipeline_handles_empty_corpus(spark, labelled_dir):
    documents(spark, []).write.parquet(f"{labelled_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, labelled_dir).count() == 0


def test_skips_language_filter_without_language_labels(spark, labelled_dir):
    docs = documents(spark, make_edge_case_rows())
    assert (
        corpus_pipeline.filter_languages(spark, docs, labelled_dir).count()
        == docs.count()
    )


def test_removes_low_quality_and_duplicate_documents_from_sample_corpus(
    spark, data_dir
):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    rows = to_sorted_tuples(
        run_sql(
            "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
            data_dir,
        )
    )
    assert len({text for doc_id, text, _ in rows if doc_id in output_ids}) == len(
        output_ids
    )
    high_quality_ids, low_quality_ids = (
        {doc_id for doc_id, _, quality in rows if quality == label} for label in (1, 0)
    )
    assert len(high_quality_ids & output_ids) > 0.8 * len(high_quality_ids) and len(
        low_quality_ids & output_ids
    ) < 0.05 * len(low_quality_ids)
