from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadlens.llm import buckets, components, crowds, linking
from loadlens.llm.near_duplicates import (
    drop_duplicates,
    find_duplicate_clusters,
    build_hamming_index,
)
from loadlens.llm.shingles import deterministic_random_values
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    cluster_by_brute_force,
    documents,
    replace_random_words,
    make_near_duplicate_texts,
    prose,
    build_shingles,
    table,
)

PAIR_SCHEMA = "one bigint, other bigint"


@given(
    st.lists(
        st.text("aAbé \n\x00\x1c", max_size=30) | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=2,
    )
)
def test_shingle_hashing_preserves_set_size_and_overlap(texts):
    hashed = [
        set(row.tolist())
        for row in linking.compute_shingles(pa.array(texts, pa.string()), 3)
    ]
    unhashed = [build_shingles(text, 3) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(hashed[0] & hashed[1]) == len(unhashed[0] & unhashed[1])


@pytest.mark.parametrize("distance", [15, 31, 47])
def test_signatures_within_guaranteed_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(0)
    compute_keys = build_hamming_index(distance).keys
    signatures = rng.integers(256, size=(500, 128), dtype=np.uint8)
    # In the worst case errors are spread evenly, so one more breaks the last matching chunk.
    rank_in_chunk = rng.permuted(np.tile(np.arange(8), (500, 16, 1)), axis=2)
    error_order = rank_in_chunk * 16 + np.arange(16)[:, None]
    for num_errors, should_match in ((distance, True), (distance + 1, False)):
        perturbed = signatures + (error_order.reshape(500, 128) < num_errors)
        assert (
            (compute_keys(signatures) == compute_keys(perturbed)).any(axis=1)
            == should_match
        ).all()


def test_clusters_match_brute_force(spark):
    words = [f"w{i}" for i in range(104)]
    # The first pair shares 80 of 100 shingles and matches; the second shares 80 of 101 and does not.
    borderline = [" ".join(words[:83]), " ".join(words[:103])]
    borderline += ["x ".join(words[:83]) + "x", "x ".join(words)]
    texts = [
        *borderline,
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    cluster_ids = cluster_by_brute_force(texts, 4)
    assert cluster_ids[:4] == [0, 0, 2, 3]
    assert_rows(
        find_duplicate_clusters(
            documents(spark, enumerate(texts), "origin", "kept", "node"), width=4
        ),
        "doc_id n_shingles component_id kept",
        [
            (i, len(build_shingles(texts[i], 4)), cluster_id, i == cluster_id)
            for i, cluster_id in enumerate(cluster_ids)
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = prose(0, 60_000)
    text_a = prose(1, 40)
    text_b = prose(2, 40)
    retained_rows = [
        (2, long_text),
        (5, text_a),
        (5, text_b),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [
        (9, replace_random_words(long_text, 0, 300)),
        (None, text_a),
        (5, text_a),
        (6, text_b.upper()),
    ]
    deduplicated_df = drop_duplicates(
        documents(spark, duplicate_rows + retained_rows, "origin", "row")
    )
    assert_rows(
        deduplicated_df,
        "doc_id text origin row",
        [(*row, "mine", "mine") for row in retained_rows],
    )


def test_handles_empty_input(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_skewed_bucket_yields_one_hub_pair_per_member(spark):
    members_df = spark.range(5000).selectExpr(
        "explode(array(1L, 2L)) AS key", "id AS node"
    )
    assert collect_sorted_rows(buckets.generate_hub_pairs(members_df)) == [
        (node, 4999) for node in range(4999)
    ]


def test_tiles_cover_all_cross_group_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_TILE_SIDE", 4)
    groups = [0] * 30 + [1] * 5 + [2, 3, 4, 5]
    # The parity sketches vary in length, and the last set is too dissimilar to match any other.
    shingle_sets = [
        deterministic_random_values(120 + node % 16) for node in range(38)
    ] + [deterministic_random_values(160)[40:]]
    members_df = table(spark, "node bigint, group bigint", enumerate(groups))
    members_df = members_df.selectExpr("*", "1 AS key", "false AS is_guest")
    sketches_df = table(
        spark,
        "node bigint, size bigint, parity binary",
        [
            (node, len(shingles), buckets.parity(shingles))
            for node, shingles in enumerate(shingle_sets)
        ],
    )
    expected = [
        pair
        for pair in combinations(range(38), 2)
        if groups[pair[0]] != groups[pair[1]]
    ]
    result_df = buckets.generate_remaining_pairs(members_df, sketches_df, 80, quota=9)
    assert collect_sorted_rows(result_df) == [(*pair, None) for pair in expected]


def test_cluster_without_hub_resolves_without_verifying_every_edge(spark, monkeypatch):
    # Each text has three edits, so two texts match only if some of their edits are close together.
    texts = [replace_random_words(prose(1, 200), seed, 3) for seed in range(400)]
    verify_pairs, pair_counts = linking._confirmed, []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(linking, "_confirmed", count_and_verify)
    monkeypatch.setattr(linking, "_FIRST_QUOTA", 1)
    clusters_df = find_duplicate_clusters(documents(spark, enumerate(texts)), width=4)
    assert_rows(
        clusters_df, "doc_id component_id", enumerate(cluster_by_brute_force(texts, 4))
    )
    shingle_sets = [set(map(hash, build_shingles(text, 4))) for text in texts]
    num_edges = sum(
        5 * len(left & right) >= 4 * len(left | right)
        for left, right in combinations(shingle_sets, 2)
    )
    assert len(pair_counts) > 2 and sum(pair_counts) < num_edges / 3


def split_single_oversized_bucket(
    spark, shingle_sets: list[set[int]], groups: list[int]
):
    rows = [
        (node, groups[node], len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    nodes_df = table(
        spark, "node bigint, group bigint, size bigint, shingles array<bigint>", rows
    )
    members_df = nodes_df.selectExpr("1L AS key", "node", "group")
    return crowds.split_skewed_buckets(members_df, nodes_df.drop("group"), 80).join(
        members_df.drop("key"), "node"
    )


def test_splitting_skewed_bucket_preserves_similar_pairs(spark):
    rng = random.Random(0)
    changes = (rng.sample(range(70), rng.randrange(14)) for _ in range(300))
    shingle_sets = [set(range(50)).symmetric_difference(change) for change in changes]
    groups = [node if node % 3 else 0 for node in range(300)]
    rows_by_key = defaultdict(list)
    for row in (
        split_single_oversized_bucket(spark, shingle_sets, groups)
        .orderBy("node")
        .collect()
    ):
        rows_by_key[row.key].append(row)
    candidate_pairs = {
        (left.node, right.node)
        for bucket in rows_by_key.values()
        for left, right in combinations(bucket, 2)
        if not (left.is_guest and right.is_guest)
    }
    similar_pairs = {
        (left, right)
        for left, right in combinations(range(300), 2)
        if groups[left] != groups[right]
        and 5 * len(shingle_sets[left] & shingle_sets[right])
        >= 4 * len(shingle_sets[left] | shingle_sets[right])
    }
    assert len(similar_pairs) > 5000 and similar_pairs <= candidate_pairs


def test_tile_rows_scale_linearly_for_cluster_with_outliers(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_TILE_SIDE", 16)

    def count_tile_rows(num_nodes: int) -> int:
        # A text with more than 11 of 100 shingles changed is an outlier. Each has one duplicate.
        rngs = [random.Random(node // 2) for node in range(num_nodes)]
        changed = [rng.sample(range(100), rng.randrange(24)) for rng in rngs]
        shingle_sets = [
            {
                shingle + 100 * (node // 2 + 1) * (shingle in changed[node])
                for shingle in range(100)
            }
            for node in range(num_nodes)
        ]
        groups = [node if len(changed[node]) > 11 else -1 for node in range(num_nodes)]
        row_count = buckets._assign_tiles(
            split_single_oversized_bucket(spark, shingle_sets, groups)
        ).count()
        assert row_count == len(set(groups)) - 1
        return row_count

    assert count_tile_rows(4000) < 2.1 * count_tile_rows(2000)


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges_df = table(spark, PAIR_SCHEMA, [*zip(path, path[1:]), (100, 101), (7, 7)])
    forest_df = components.merge_components(
        table(spark, "node bigint, parent bigint", [(100, 102)]), edges_df
    )
    assert collect_sorted_rows(forest_df) == [
        *((node, 0) for node in range(1, 60)),
        (100, 101),
        (102, 101),
    ]
