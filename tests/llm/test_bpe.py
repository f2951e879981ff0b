import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from feedmill.llm import jobs
from feedmill.llm.bpe import BytePairCodec, decode_ids, encode_texts
from feedmill.llm.spans import SPLIT_PATTERN
from tests.llm.corpus import documents, make_edge_case_rows, make_tokenizer_fuzz_texts
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_file(f"{tokenizer_dir}/{jobs.ENCODING_RANKS}")


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = map(
        bytes.split, Path(tokenizer_dir, jobs.ENCODING_RANKS).read_bytes().splitlines()
    )
    return make_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


def test_encode_matches_tiktoken_on_fuzzed_text_and_long_words(codec, expected_ids):
    texts = [
        *make_tokenizer_fuzz_texts(),
        "a" * 5000,
        " " * 3000,
        "".join(random.Random(1).choices("ethan", k=4000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{L}+|\p{N}+"])
def test_unicode_splitting_matches_tiktoken(pattern):
    # A merged pair shows that a character is in the same regex match as the preceding letter, digit or punctuation.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(pairs)}
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{c} 1{c} !{c} " for c in characters[offset::64])
        for offset in range(64)
    ]
    expected = make_encoding(ranks, pattern).encode_ordinary_batch(texts)
    assert (
        BytePairCodec(ranks, pattern)
        .encode(pa.array(texts))
        .equals(pa.array(expected, pa.list_(pa.int32())))
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, "(?s).+"])
def test_encode_handles_merge_ties_and_shuffled_ranks(pattern):
    rng = random.Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(2, 5))).encode() for _ in range(90)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaabb ", k=rng.randint(0, 70))) for _ in range(500)]
    expected = make_encoding(ranks, pattern).encode_ordinary_batch(texts)
    assert BytePairCodec(ranks, pattern).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    encoded_df = encode_texts(documents(spark, make_edge_case_rows()), codec)
    assert_same_rows(
        encoded_df,
        [(doc_id, expected_ids(text or "")) for doc_id, text in make_edge_case_rows()],
    )
    assert_same_rows(
        decode_ids(encoded_df, codec),
        [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()],
    )


def test_replaces_invalid_utf8_bytes(spark, codec):
    # The text is corrupted on purpose.
    docs_df = spark.sql("SELECT 1 doc_id, CAST(X'61FF62' AS string) text")
    assert (
        encode_texts(docs_df, codec, and_decode=True).first().decoded
        == "a\ufffdb".encode()
    )


def test_unknown_ids_decode_to_null():
    ids = pa.array([[104, 300], [], None, [299], [-1], [301], [104, None]])
    assert BytePairCodec(BYTE_RANKS | {b"ey": 300}).decode(ids).to_pylist() == [
        b"hey",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_null_text(spark, codec):
    assert encode_texts(documents(spark, []), codec).count() == 0
    assert_same_rows(
        encode_texts(documents(spark, [(1, None)]), codec, and_decode=True),
        [(1, [], b"")],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ({b"a": 0},),
        (BYTE_RANKS | {b"ab": 5},),
        (BYTE_RANKS | {b"ab": -1},),
        (BYTE_RANKS, "(a)"),
    ],
)
def test_rejects_invalid_vocabulary_or_pattern(arguments):
    with pytest.raises(ValueError):
        BytePairCodec(*arguments)


def test_round_trip_job_matches_tiktoken(spark, data_dir, expected_ids):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    rows = to_sorted_tuples(run_sql("SELECT doc_id, text FROM documents", data_dir))
    assert_same_rows(
        jobs.token_round_trip(spark, data_dir),
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text in rows],
    )
