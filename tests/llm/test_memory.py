"""Test that executor memory usage is independent of partition size and of previously processed batches."""

import platform
import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from feedmill.llm import texts
from feedmill.session import session_settings
from tests.llm.corpus import documents

BYTES_PER_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    # Write 6 MB of synthetic text to a single file.
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(n, f"{'ka' * 48}{n} " * 100, "ka") for n in range(600)]
    documents(spark, rows).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def default_batches(spark):
    with session_settings(spark, {BYTES_PER_BATCH: "1"}):
        spark.conf.unset(BYTES_PER_BATCH)
        yield


@pytest.mark.parametrize(
    "name", ["language_id", "quality_classifier", "near_dedup", "packing"]
)
def test_stage_limits_arrow_batch_size(
    spark, corpus_dir, default_batches, monkeypatch, name
):
    original_even_slices = texts._even_slices
    max_bytes = 1.1 * texts.BATCH_BYTES

    def slice_with_size_check(batch, size):
        if batch.nbytes > max_bytes:
            raise ValueError(f"{batch.nbytes} bytes came at once")
        return original_even_slices(batch, size)

    monkeypatch.setattr(texts, "_even_slices", slice_with_size_check)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, corpus_dir)
    assert {row.doc_id for row in result.select("doc_id").collect()} == set(range(600))


def test_stage_respects_session_batch_size(spark, corpus_dir):
    with session_settings(spark, {BYTES_PER_BATCH: "12345"}):
        corpus_pipeline.pack_sequences(spark, documents(spark, []), corpus_dir)
        assert spark.conf.get(BYTES_PER_BATCH) == "12345"


def test_pipeline_run_restores_batch_size_config(spark, corpus_dir, default_batches):
    corpus_pipeline.run(spark, corpus_dir)
    assert spark.conf.get(BYTES_PER_BATCH, None) is None


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the heap of the GNU C library"
)
@pytest.mark.parametrize(
    "apply",
    [
        lambda df, func: df.select(texts.text_function(func, "long")(df["text"])),
        lambda df, func: texts.map_texts(
            df, lambda batch: pa.record_batch({"mb": func(batch)}), "mb long"
        ),
    ],
    ids=["text_function", "map_texts"],
)
def test_worker_returns_freed_memory_to_os_between_batches(spark, apply):
    retained_blocks = []

    def measure_rss_and_fragment_heap(_):
        resident_kb = int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )
        # Retain a few blocks so this 128 MB of heap is fragmented and cannot be trimmed automatically.
        retained_blocks.extend(
            [bytearray(b"x") * (32 << 10) for _ in range(4096)][::-64]
        )
        return pa.array([resident_kb >> 10])

    df = spark.range(0, 2, 1, 1).selectExpr("string(id) AS text")
    with session_settings(spark, {ROWS_PER_BATCH: "1"}):
        (first_mb,), (second_mb,) = apply(df, measure_rss_and_fragment_heap).collect()
    assert second_mb - first_mb < 48
