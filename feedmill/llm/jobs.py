"""Jobs that apply the corpus operators to the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.bpe import BytePairCodec, encode_texts
from feedmill.llm.columns import ascii_lower, text_or_empty
from feedmill.llm.documents import read_documents
from feedmill.llm.exact_dedup import find_copies
from feedmill.llm.jaccard_join import JaccardJoin
from feedmill.llm.language_id import fit_tagger, identify_languages
from feedmill.llm.language_model import fit_language_model, score_texts
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality_classifier import fit_quality_model, score_quality
from feedmill.llm.quality_rules import fit_references, evaluate_quality
from feedmill.llm.sharding import ShardTree, assign_shards
from feedmill.llm.tokenizer import FileTokenizer
from feedmill.llm.url_filter import UrlRule, classify_urls, build_site_rules
from feedmill.sources.tables import read_table

SHARDS = 40
RECORD_HEADER_BYTES = 16
MIN_QUALITY_SCORE = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

# (verdict, host, path) tuples. Site rules take precedence over the blocklist patterns.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Blocklists for gambling, adult, pharmacy, spam and advertising hosts, and for paths with no prose content.
BLOCKED_HOSTS = [
    "*casino*",
    "*-bets.*",
    "adult[-.]*",
    "*.adult[-.]*",
    "*pills*",
    "*spam*",
    "ads[-.]*",
    "*.ads[-.]*",
]
BLOCKED_PATHS = [
    "**/wp-admin/**",
    "**/cgi-bin/**",
    "**/login",
    "**/checkout/**",
    "*/**.exe",
    "*/**.zip",
]


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and repetition counts, and whether it is close enough to a corpus language."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_references(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching site rule, falling back to the blocklist patterns."""
    blocklist = [
        host + path for host in BLOCKED_HOSTS for path in ("", "/**")
    ] + BLOCKED_PATHS
    rules = build_site_rules(SITE_RULES, as_written=True) + [
        UrlRule("block", glob) for glob in blocklist
    ]
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, and its shard if one more shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = ShardTree.uniform(SHARDS + 1).place(F.col("doc_id"))["shard"]
    return assign_shards(records, ShardTree.uniform(SHARDS)).withColumn(
        "grown_shard", grown_shard
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark each group's latest document (largest id) as kept."""
    docs = read_documents(spark, data_dir)
    return find_copies(
        docs,
        ascii_lower,
        keep="largest",
        text_sha256=lambda content: F.sha2(content, 256),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under unigram and trigram models trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=7)
    model = fit_language_model(docs, learn_from=~held_out)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(
        read_documents(spark, data_dir), words=3, threshold=0.9
    ).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's main language and the fraction of its words in it, training on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=4)
    return identify_languages(docs, fit_tagger(docs.filter(~held_out))).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is labelled as high quality, training on 75% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = FileTokenizer(_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir))
    chunks = pack_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(_vocabulary_path(ENCODING_RANKS, tokenizer_dir))
    return encode_texts(read_documents(spark, data_dir), codec, and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(one_in: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % one_in)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
