"""Test SimHash fingerprints, bit-plane comparison and clustering against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from erario.llm import bit_planes, queries, simhash
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    tokenize_lowercase,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal


def fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_clusters(fingerprints, radius):
    clusters = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in clusters[
            left
        ]:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return clusters


def expected_rows(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = compute_clusters(fingerprints, 3)
    memberships = [
        (clusters[fp], doc_id)
        for fp, (doc_id, _) in zip(fingerprints, rows)
        if doc_id is not None
    ]
    min_doc_ids = dict(sorted(memberships, key=lambda pair: -pair[1]))
    return [
        (doc_id, fp, min_doc_ids.get(clusters[fp]))
        for fp, (doc_id, _) in zip(fingerprints, rows)
    ]


def make_clustered_fingerprints(n):
    """Generate a dense cluster, a long chain of near neighbors, and unrelated fingerprints."""
    rng = random.Random(n)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    while len(chain) < n:
        chain.append(flip_bits(chain[-1], rng.choice([3] * 20 + [4])))
    cluster = [flip_bits(center, rng.randint(0, 5)) for _ in range(n)]
    unrelated = [rng.getrandbits(64) for _ in range(n)]
    return np.array([0, 2**64 - 1, *cluster, *chain, *unrelated], np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_bit_planes_find_exactly_the_pairs_within_radius(radius):
    fingerprints = make_clustered_fingerprints(70)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.full(len(fingerprints), len(fingerprints) - 5)
    batches = bit_planes.find_pairs_within_radius(fingerprints, starts, ends, radius)
    pairs = combinations(range(len(fingerprints) - 5), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_flipping_any_three_bits_leaves_a_table_key_unchanged(n_fingerprints):
    masks = simhash.build_table_masks(n_fingerprints, 3)
    assert len(masks) <= simhash.MAX_TABLES
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("tile_entries", [50, simhash.TILE_ENTRIES])
def test_tiling_skewed_bucket_preserves_clusters(frame, as_if_large, tile_entries):
    fingerprints = make_clustered_fingerprints(250).view(np.int64).tolist()
    result = simhash.cluster_fingerprints(
        frame("fingerprint long", zip(fingerprints)), 3, tile_entries
    )
    representatives = {
        fp: min(members) for fp, members in compute_clusters(fingerprints, 3).items()
    }
    assert_rows_equal(
        result, [pair for pair in representatives.items() if pair[0] != pair[1]]
    )


def test_edge_case_documents_match_brute_force(frame):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, (fp + 2**63) % 2**64 - 2**63, cluster_id)
        for doc_id, fp, cluster_id in expected_rows(rows)
    ]
    assert_rows_equal(
        simhash.near_duplicate_classes(frame(DOCUMENT_SCHEMA, rows)), expected
    )


def test_keeps_one_row_per_cluster(frame, any_size):
    rows = [
        (3, "a b c"),
        (2, "A  b C"),
        (None, "a b c"),
        (7, "d e"),
        (7, "d e"),
        (7, "f g h i"),
    ]
    rows += [(None, "j"), (None, "j"), (8, None), (9, " ")]
    deduplicated = simhash.drop_near_duplicates(frame(DOCUMENT_SCHEMA, rows))
    assert_rows_equal(
        deduplicated,
        [(2, "A  b C"), (7, "d e"), (7, "f g h i"), (None, "j"), (8, None)],
    )


def test_query_on_sample_documents(spark, medium_tables):
    rows = (
        queries.read(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in expected_rows(rows)
    ]
    assert_rows_equal(queries.simhash_classes(spark, medium_tables), expected)
