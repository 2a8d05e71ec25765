"""Test bucket boundaries against exhaustive search and check batch invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import packing
from tests.support import assert_rows_equal

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"


def padding(histogram, boundaries):
    padded_sizes = {size: min(b for b in boundaries if b >= size) for size in histogram}
    return sum(n * (padded_sizes[size] - size) for size, n in histogram.items())


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = packing.optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*c, max_length]) for c in candidates
    )


def test_pack_matches_hand_computed_plan(frame):
    docs = frame(TOKEN_COUNT_SCHEMA, [(1, 2), (2, 19), (3, 0), (4, None), (None, 7)])
    plan = packing.pack(docs, max_length=8, n_buckets=2, token_budget=16)
    assert_rows_equal(
        plan.drop("batch_id", "slot"),
        [
            (1, 0, 0, 2, 0, 3, 1),
            (2, 0, 0, 8, 1, 8, 0),
            (2, 1, 8, 8, 1, 8, 0),
            (2, 2, 16, 3, 0, 3, 0),
            (3, 0, 0, 0, None, None, None),
            (4, 0, 0, 0, None, None, None),
            (None, 0, 0, 7, 1, 8, 1),
        ],
    )
    slots = plan.filter("n_tokens > 0").select("bucket", "batch_id", "slot")
    assert_rows_equal(slots, [(0, 0, 0), (0, 0, 1), (1, 1, 0), (1, 1, 1), (1, 2, 0)])


def test_batches_are_full_and_preserve_token_counts(frame, any_size):
    rng = random.Random(0)
    rows = [(n, rng.choice([33, rng.randint(1, 400)])) for n in range(900)] + [
        (7, 20)
    ] * 300
    plan = packing.pack(frame(TOKEN_COUNT_SCHEMA, rows), 128, 5, 1000).collect()

    token_counts = Counter()
    expected = Counter()
    batches = defaultdict(list)
    for doc_id, n_tokens in rows:
        expected[doc_id] += n_tokens
    for row in plan:
        token_counts[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert token_counts == expected and sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (length,) = {row.bucket_length for row in batch}
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket_length != length
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) == 1000 // length or is_last and len(batch) < 1000 // length
    histogram = Counter(row.n_tokens for row in plan)
    min_padding = padding(histogram, packing.optimal_boundaries(histogram, 5))
    assert sum(row.padding for row in plan) == min_padding
    assert_rows_equal(
        packing.pack(
            frame(TOKEN_COUNT_SCHEMA, rows[::-1]).repartition(3), 128, 5, 1000
        ),
        plan,
    )


def test_rejects_token_budget_below_max_length(frame):
    with pytest.raises(ValueError):
        packing.pack(frame(TOKEN_COUNT_SCHEMA, []), max_length=10, token_budget=9)
