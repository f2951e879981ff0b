import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import jaccard_join, jobs
from feedmill.llm.buckets import PACKET_SCHEMA, BucketShuffle
from feedmill.llm.components import connected_components
from feedmill.llm.jaccard_join import JaccardJoin
from feedmill.llm.sql import NEAR_DUPLICATES_SQL
from feedmill.session import BLOCK_ROWS_KEY, session_settings
from tests.llm.corpus import (
    MD5_COLLISION_PAIR,
    documents,
    lower,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, run_sql


def numbered(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(text, seed, n_edits):
    tokens = words(text)
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed % 7}"
    return " ".join(tokens)


ROWS = [
    *make_edge_case_rows(),
    *[(i, apply_random_edits(generate_prose(i % 3, 60), i, i % 4)) for i in range(45)],
    # A chain in which only adjacent documents are similar, and pairs at and just below the 0.8 similarity threshold.
    *[(100 - step, numbered(3 * step, 3 * step + 40)) for step in range(8)],
    *[
        (200, numbered(500, 510)),
        (201, numbered(500, 512)),
        (202, numbered(600, 609)),
        (203, numbered(600, 611)),
    ],
    *[
        (300, "Two Words"),
        (301, "two\nwords"),
        (302, "words two"),
        (303, "a a a"),
        (304, "a a a a a"),
        (305, "a a"),
    ],
    (None, numbered(700, 720)),
    (400, numbered(700, 721)),
]


def shingles(text, shingle_size):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def pairwise_similarities(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingle_sets[a] & shingle_sets[b]
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def brute_force(rows, shingle_size, threshold):
    """Compare all pairs and return the expected report and the minimum doc id of each connected component."""
    components = find_components(
        range(len(rows)), pairwise_similarities(rows, shingle_size, threshold)
    )
    min_ids = {
        component: min({rows[n][0] for n in component} - {None}, default=None)
        for component in components.values()
    }
    report = [
        (doc_id, len(shingles(text, shingle_size)), min_ids[components[n]])
        for n, (doc_id, text) in enumerate(rows)
    ]
    return report, [(doc_id,) for doc_id in min_ids.values()]


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(documents(spark, ROWS), words=3, threshold=0.8)


def test_md5_collisions_are_not_duplicates(spark):
    collision_join = JaccardJoin(documents(spark, enumerate(MD5_COLLISION_PAIR)))
    assert_same_rows(collision_join.components(), [(0, 1, 0), (1, 1, 1)])


def test_components_match_brute_force(join):
    assert_same_rows(join.components(), brute_force(ROWS, 3, 0.8)[0])


def test_keeps_one_unmodified_row_per_component(spark, join):
    deduped_rows = join.drop_near_copies().collect()
    assert set(deduped_rows) <= set(documents(spark, ROWS).collect())
    assert_same_rows([row[:1] for row in deduped_rows], brute_force(ROWS, 3, 0.8)[1])


def test_pairs_and_members_cover_all_similarity_edges(join):
    node_by_doc_id = dict(join.members().collect())
    pairs = {(row.left, row.right): row.similarity for row in join.pairs().collect()}
    expected = {
        tuple(sorted((node_by_doc_id[ROWS[a][0]], node_by_doc_id[ROWS[b][0]]))): float(
            similarity
        )
        for (a, b), similarity in pairwise_similarities(ROWS, 3, 0.8).items()
        if ROWS[a][1] != ROWS[b][1] and ROWS[a][0] is not None
    }
    assert {
        pair: similarity for pair, similarity in pairs.items() if 400 not in pair
    } == pytest.approx(expected)
    assert len(pairs) == len(expected) + 1


def test_links_are_counted_per_row(join):
    degrees = Counter(
        node for pair in pairwise_similarities(ROWS, 3, 0.8) for node in pair
    )
    assert_same_rows(
        join.link_counts(), [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(ROWS)]
    )


def test_components_match_brute_force_with_skew_and_duplicate_ids(spark, monkeypatch):
    rows = [row for row in ROWS if len(row[1] or "") < 1000] + [
        (0, "an id with another text")
    ]
    rows += [(500 + i, f"{numbered(800, 830)} x{i} y{i % 5}") for i in range(70)]
    monkeypatch.setattr(jaccard_join, "_CROWDED", 1)
    with session_settings(spark, {BLOCK_ROWS_KEY: "64"}):
        assert_same_rows(
            JaccardJoin(documents(spark, rows), 5, 0.7).components(),
            brute_force(rows, 5, 0.7)[0],
        )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_similar = JaccardJoin._similar
    monkeypatch.setattr(
        JaccardJoin,
        "_similar",
        lambda join, candidates_df: candidate_counts.append(candidates_df.count())
        or original_similar(join, candidates_df),
    )
    rows = [(i, f"{generate_prose(0, 100)} number{i}") for i in range(2000)]
    assert JaccardJoin(documents(spark, rows)).components().filter(
        "component_id = 0"
    ).count() == len(rows)
    assert sum(candidate_counts) <= len(rows)


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.drop_near_copies().count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.near_copies(spark, data_dir), run_sql(NEAR_DUPLICATES_SQL, data_dir)
    )


def test_connected_components_of_path_and_star_graphs_across_blocks(spark, tiny_blocks):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    components = find_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    shuffle = BucketShuffle(50, (("value", "<i8"),), fan_out=4)

    def pack_batches(batches):
        return (
            shuffle.pack(batch["id"].to_numpy() % 50, value=batch["id"].to_numpy())
            for batch in batches
        )

    def collect_sorted_values(records):
        return pa.record_batch({"values": [np.sort(records["value"])]})

    actual_df = shuffle.apply(
        spark.range(1000).mapInArrow(pack_batches, PACKET_SCHEMA),
        collect_sorted_values,
        "values array<long>",
    )
    assert_same_rows(
        actual_df, [(list(range(bucket, 1000, 50)),) for bucket in range(50)]
    )
