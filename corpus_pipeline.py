"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. The ``TOKENIZER_DIR`` environment variable points to
the vocabulary directory. Each stage consumes the full output of the previous stage and is materialized as Parquet in
the shared checkpoint directory, so losing an executor never triggers recomputation of earlier stages.

The filter stages return rows unchanged, preserve extra columns regardless of name, and never truncate text.
Rows are not dropped for having a null ``doc_id`` or ``lang``. Every stage returns empty output for empty input.

Arrow batches are limited to a few megabytes unless the session already sets a limit. Calling a stage directly leaves
this setting in the session because its result is evaluated lazily; :func:`run` restores the previous value.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedmill.llm.documents import read_documents
from feedmill.llm.exact_dedup import drop_copies
from feedmill.llm.jaccard_join import JaccardJoin
from feedmill.llm.jobs import MIN_QUALITY_SCORE, pack_for_training
from feedmill.llm.language_id import fit_tagger, filter_by_language
from feedmill.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from feedmill.llm.texts import BATCH_BYTES
from feedmill.plans.storage import materialize
from feedmill.session import (
    ARROW_BATCH_BYTES_KEY,
    build_session,
    limit_arrow_batches,
    session_settings,
)
from feedmill.sources.tables import read_table

# Set below 0.5 so that bilingual documents are kept.
MAIN_LANGUAGE_SHARE = 0.4


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language is one of the corpus languages, including ties.

    Documents whose text is null or has no letters are dropped. Duplicate rows are kept or dropped together.
    If the corpus has no language labels, all rows are kept.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    tagger = fit_tagger(docs)
    return (
        filter_by_language(docs, tagger, min_share=MAIN_LANGUAGE_SHARE)
        if tagger.languages
        else docs
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels and keep documents scoring at or above the threshold.

    Documents whose text is null or has no words are dropped. If there are no negative labels, all other documents
    are kept. Duplicate rows are kept or dropped together.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    return filter_by_quality_score(
        docs,
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY_SCORE,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with byte-identical text, keeping the row with the smallest ID.

    Null and empty text are treated as equal. Ties on ID, including duplicate rows, keep one row; null IDs sort last.
    """
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles) and keep the smallest ID per cluster.

    Documents whose text is null or has no words never match and are kept. Ties and null IDs are handled as in
    exact deduplication.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    return JaccardJoin(docs, words=5, threshold=0.8).drop_near_copies()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Null or empty text yields only the end token. Duplicate rows are packed separately, and extra columns are dropped.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    return pack_for_training(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the packed chunks, with token IDs, of the documents that pass all filters."""
    docs = read_documents(spark, sf_dir)
    with session_settings(
        spark,
        {
            ARROW_BATCH_BYTES_KEY: spark.conf.get(
                ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES)
            )
        },
    ):
        for name, stage in PIPELINE_STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
