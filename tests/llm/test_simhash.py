import re
from collections import Counter
from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pytest
import xxhash

from moundwork.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from moundwork.llm.support.pigeonring import (
    Ring,
    build_candidate_tiles,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    generate_text,
    records,
    with_conflicting_columns,
)

ORIGINAL = generate_text(900, "original")
ROWS = [
    *[(n, generate_text(60, n)) for n in range(30)],
    *[(100 + n, f"{ORIGINAL} {generate_text(1 + n // 4, n)}") for n in range(40)],
    (200, "Same\tWORDS  in\nother dress"),
    (201, "same words in other dress"),
    (202, "Émile"),
    (203, "émile"),
    *EDGE_CASE_ROWS,
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def reference_components(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return label_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    components = reference_components(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    expected_rows = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        expected_rows.append(
            (
                doc_id,
                fingerprint,
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    return expected_rows


def test_groups_match_brute_force(spark, no_broadcasts, expected):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, ROWS)), block_size=8
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id, size)
        for doc_id, fingerprint, group_id, size in groups_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        len({fingerprint for _, fingerprint, group_id, _ in actual if group_id == 100})
        > 10
    )
    assert {(201, 200), (203, 203), (903, 901), (None, 901)} <= {
        (doc_id, group_id) for doc_id, _, group_id, _ in actual
    }


def test_deduplication_retains_one_row_per_group(spark, expected):
    docs_df = with_conflicting_columns(make_documents(spark, ROWS))
    retained_rows = records(drop_near_duplicates(docs_df))
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id, _ in expected
        if doc_id == group_id
    }
    assert Counter(row["doc_id"] for row in retained_rows) == Counter(
        doc_id for doc_id, _ in representatives
    )
    assert list(retained_rows[0]) == docs_df.columns
    assert all(
        keeps_clashes(row) and (row["doc_id"], row["text"]) in ROWS
        for row in retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", range(1, 6))
def test_pairs_within_hamming_distance_four_share_key_and_pass_chain_filter(length):
    ring = Ring(4)
    bit_positions = np.array(list(combinations_with_replacement(range(64), 4)))
    xor_masks = np.bitwise_or.reduce(
        np.uint64(1) << bit_positions.astype(np.uint64), axis=1
    )
    is_matched = np.zeros(len(xor_masks), bool)
    for start in range(ring.size):
        candidate_idx, _ = ring.close_pairs(start, xor_masks, np.zeros(1, np.uint64))
        for key_mask in ring.key_masks(start, length):
            is_matched[candidate_idx] |= (
                xor_masks[candidate_idx] & np.uint64(key_mask) == 0
            )
    assert is_matched.all()


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).key_length(10**power, 512) for power in (3, 7, 9, 11, 13)] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("distance", [0, 2, 4, 9])
def test_spanning_edges_of_skewed_bucket_preserve_connected_components(spark, distance):
    rng = Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(30, 64), rng.randint(0, distance + 3)) for _ in range(400)
    )
    fingerprints = {
        base_fingerprint ^ sum(2**bit for bit in bits) for bits in bit_flips
    }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(fingerprints_df, distance, 64).collect()
    ]
    assert label_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


def test_splitting_oversized_bucket_preserves_close_pairs_and_prunes_candidates(spark):
    bit_matrix = np.random.default_rng(5).random((1500, 64)) < 0.12
    bit_matrix[:, :12] = False
    fingerprints = np.unique(
        np.packbits(bit_matrix, axis=1, bitorder="little").view(np.uint64)
    )
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints.view(np.int64).tolist()), "fingerprint long"
    )
    ring = Ring(4)
    actual_pairs = set()
    num_comparisons = 0
    for start, *sides in build_candidate_tiles(fingerprints_df, ring, 16).collect():
        left, right = (
            np.array(side or sides[0], np.int64).view(np.uint64) for side in sides
        )
        left_idx, right_idx = ring.close_pairs(start, left, right)
        actual_pairs.update(
            map(frozenset, zip(left[left_idx], right[right_idx], strict=True))
        )
        num_comparisons += len(left) * len(right)

    left_idx, right_idx = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    ).nonzero()
    expected_pairs = {
        frozenset(pair)
        for pair in zip(fingerprints[left_idx], fingerprints[right_idx], strict=True)
    }
    assert {pair for pair in actual_pairs if len(pair) == 2} == {
        pair for pair in expected_pairs if len(pair) == 2
    }
    assert len(expected_pairs) > 2 * len(fingerprints)
    assert num_comparisons < len(fingerprints) ** 2 / 4
