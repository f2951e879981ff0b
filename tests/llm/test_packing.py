import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmill.llm import jobs
from feedmill.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from feedmill.llm.tokenizer import FileTokenizer
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    make_tokenizer_fuzz_texts,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def expected_pieces(path, rows, capacity, end_id):
    pieces = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(path, [text for _, text in rows])
    ):
        ids = np.array([*token_ids, end_id], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}"


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_assigns_each_piece_to_tightest_bin(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    free_space = []
    for length, (bin_index, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == capacity - offset
            == min(space for space in free_space if space >= length)
        )
        free_space[bin_index] -= length


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    texts = make_tokenizer_fuzz_texts()
    tokenizer = FileTokenizer(path)
    for batch in (texts[::2], [], texts, texts[:9]):
        assert tokenizer.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == reference_token_ids(path, batch)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark, path):
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, generate_prose(doc_id % 7, 9)) for doc_id in range(60)],
        (99, " a" * 63),
    ]
    packed = pack_documents(
        documents(spark, rows), FileTokenizer(path), 64, end_id=7, pool_bytes=50_000
    ).collect()
    assert_same_rows(
        [piece[:5] for piece in packed], expected_pieces(path, rows, 64, 7)
    )
    assert max(sequence_lengths(packed)) == 64
    assert_same_rows(
        pack_documents(
            documents(spark, rows[::-1], 2), FileTokenizer(path), 64, 7, 50_000
        ),
        packed,
    )


def test_heavily_duplicated_row_is_packed_in_chunks(spark, path):
    packed = pack_documents(
        documents(spark, [(1, "a b c")] * 25_000),
        FileTokenizer(path),
        16,
        0,
        pool_bytes=1000,
    )
    assert sequence_lengths(packed.collect()) == [16] * 6250


def test_sequences_are_assembled_and_padded(spark, path):
    pieces = pack_documents(
        documents(spark, [(1, "a"), (2, "a b c"), (3, "a b")]),
        FileTokenizer(path),
        6,
        end_id=0,
    )
    sequences = assemble_sequences(pieces, 6, pad_id=9).orderBy("sequence_id").collect()
    ((a, b, c),) = reference_token_ids(path, ["a b c"])
    assert [
        (row.length, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ] == [
        (6, [0, 4], [a, b, c, 0, a, 0]),
        (3, [0], [a, b, 0, 9, 9, 9]),
    ]


def test_handles_empty_input(spark, path):
    assert pack_documents(documents(spark, []), FileTokenizer(path), 8, 0).count() == 0


def test_job_matches_reference_with_high_packing_efficiency(spark, data_dir, path):
    packed = jobs.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        path,
        to_sorted_tuples(run_sql("SELECT doc_id, text FROM documents", data_dir)),
        1024,
        0,
    )
    assert_same_rows(
        [piece[:5] for piece in packed],
        [(*piece[:3], zlib.crc32(piece[4]), piece[3]) for piece in expected],
    )
    lengths = sequence_lengths(packed)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.98 * 1024
