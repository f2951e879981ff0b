from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedmill.llm import jobs
from feedmill.llm.columns import ascii_lower, content_hash
from feedmill.llm.exact_dedup import drop_copies, find_copies
from feedmill.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import documents, lower, make_edge_case_rows
from tests.support import assert_same_rows, run_sql

ROWS = [
    *make_edge_case_rows(),
    *[(doc_id, "a third of all rows") for doc_id in range(40)],
    *[
        (-5, "Mixed Case É"),
        (50, "mixed case É"),
        (51, "mixed case é"),
        (None, "Mixed Case É"),
    ],
    *[
        (60, "one id"),
        (60, "two texts"),
        (None, "no id at all"),
        (None, "no id at all"),
    ],
]


def expected_report(rows, normalize, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize(text or "")].append(doc_id)
    report = []
    for ids in ids_by_text.values():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        report += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        ]
    return report


def colliding_hash(content):
    return F.length(content) % 3


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.exact_copies(spark, data_dir), run_sql(EXACT_DUPLICATES_SQL, data_dir)
    )


def test_keeps_one_row_per_distinct_text(spark, any_block_size):
    assert_same_rows(
        find_copies(documents(spark, ROWS)), expected_report(ROWS, str, min)
    )


def test_supports_ascii_case_folding_and_keeping_largest_id(spark):
    assert_same_rows(
        find_copies(documents(spark, ROWS), ascii_lower, "largest"),
        expected_report(ROWS, lower, max),
    )


def test_hash_collisions_are_not_duplicates(spark):
    assert_same_rows(
        find_copies(documents(spark, ROWS), hash_of=colliding_hash),
        expected_report(ROWS, str, min),
    )


@pytest.mark.parametrize("hash_of", [content_hash, colliding_hash])
def test_deduplication_preserves_schema_and_retained_rows(spark, hash_of):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_copies(docs_df, hash_of=hash_of)
    assert deduped_df.dtypes == docs_df.dtypes
    rows = deduped_df.collect()
    assert set(rows) <= set(docs_df.collect())
    assert len({row.text or "" for row in rows}) == len(rows)
    assert_same_rows(
        [row[:1] for row in rows],
        [row[:1] for row in expected_report(ROWS, str, min) if row[3]],
    )


def test_handles_empty_input(spark):
    assert (
        find_copies(documents(spark, [])).count()
        == drop_copies(documents(spark, [])).count()
        == 0
    )


def test_rejects_unknown_keep_option(spark):
    with pytest.raises(ValueError, match="smallest"):
        find_copies(documents(spark, []), keep="first")
