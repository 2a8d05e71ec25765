"""Test passage and byte-level substring deduplication against a brute-force reference."""

import math
import random
from hashlib import sha256
from itertools import groupby

import pytest

from erario.llm import plain_sql, queries, substrings, suffixes
from erario.llm.parcels import Post
from erario.llm.shards import Shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force(rows, tokenize, n):
    """Yield (doc_id, token count, removed count, removed spans, remaining tokens) for each row."""
    docs = [
        (math.inf if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, tokens in sorted(docs):
        for i in range(len(tokens) - n + 1):
            first_seen.setdefault(tokens[i : i + n], sort_key)
    for (doc_id, _), (sort_key, tokens) in zip(rows, docs):
        removed = [False] * len(tokens)
        for i in range(len(tokens) - n + 1):
            if first_seen[tokens[i : i + n]] < sort_key:
                removed[i : i + n] = [True] * n
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
            if is_removed
        ]
        remaining = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining


def brute_force_by_words(rows, n=13):
    return brute_force(rows, lambda text: tuple(words_of(text)), n)


def brute_force_by_bytes(rows, n=50):
    return brute_force(rows, lambda text: (text or "").encode(), n)


def assert_matches_expected(result, expected, tokenize):
    rows = [
        (*row[:3], [span[:2] for span in row.spans], tokenize(row[-1]))
        for row in result.drop("text").collect()
    ]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def generate_two_symbol_texts(separator):
    """Generate documents from a two-symbol alphabet so short repeats overlap at every alignment."""
    rng = random.Random(0)
    texts = (
        separator.join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(150)
    )
    return [(rng.randrange(120), text) for text in texts]


def test_deduplicates_passages_in_edge_case_documents(frame):
    rows = make_edge_case_documents()
    assert_matches_expected(
        substrings.remove_repeats(frame(DOCUMENT_SCHEMA, rows)),
        brute_force_by_words(rows),
        words_of,
    )


def test_deduplicates_bytes_in_edge_case_documents(frame):
    rows = make_edge_case_documents()
    assert_matches_expected(
        suffixes.remove_repeats(frame(DOCUMENT_SCHEMA, rows)),
        brute_force_by_bytes(rows),
        list,
    )


@pytest.mark.parametrize("window", [1, 12, 13])
def test_deduplicates_overlapping_passages(frame, window):
    result = substrings.remove_repeats(
        frame(DOCUMENT_SCHEMA, generate_two_symbol_texts(" ")), window, shard_bytes=2000
    )
    assert_matches_expected(
        result, brute_force_by_words(generate_two_symbol_texts(" "), window), words_of
    )


@pytest.mark.parametrize("length", [13, 17, 70])
def test_deduplicates_overlapping_byte_strings(frame, length):
    result = suffixes.remove_repeats(
        frame(DOCUMENT_SCHEMA, generate_two_symbol_texts("")), length, shard_bytes=4000
    )
    assert_matches_expected(
        result, brute_force_by_bytes(generate_two_symbol_texts(""), length), list
    )


def test_deduplicates_passage_shared_by_all_documents_through_relays(
    frame, as_if_large, monkeypatch
):
    for module in (substrings, suffixes):
        monkeypatch.setattr(module, "Post", lambda n: Post(n, fan_out=4))
    rows = [
        (n, f"{generate_text(n, n % 17)} {generate_text(0, 25)} {generate_text(-n, 9)}")
        for n in range(200, 0, -1)
    ]
    docs = frame(DOCUMENT_SCHEMA, rows)
    assert_matches_expected(
        substrings.remove_repeats(docs, shard_bytes=3000),
        brute_force_by_words(rows),
        words_of,
    )
    assert_matches_expected(
        suffixes.remove_repeats(docs, shard_bytes=12_000),
        brute_force_by_bytes(rows),
        list,
    )


def make_skewed_documents():
    """Build rows where one third are duplicates of a single row and another third are all null."""
    unique_rows = [
        (n, f"{generate_text(n, 5)} {generate_text(n % 3, 15)}") for n in range(100)
    ]
    return (
        unique_rows
        + [(50, f"{generate_text(-500, 15)} {generate_text(1, 15)}"), (None, None)]
        * 100
    )


def test_skewed_rows_are_balanced_across_shards(frame, any_size):
    shards = Shards.deal(
        frame(DOCUMENT_SCHEMA, make_skewed_documents()), shard_bytes=3000
    )
    shard_counts = shards.rows.groupBy("shard").count().collect()
    assert (
        sum(n for _, n in shard_counts) == 300 and max(n for _, n in shard_counts) < 40
    )
    assert_rows_equal(shards.rows.groupBy("shard").count(), shard_counts)


def test_removes_repeats_from_skewed_documents(frame):
    rows = [*make_skewed_documents(), (200, generate_text(-500, 20))]
    docs = frame(DOCUMENT_SCHEMA, rows)
    assert_matches_expected(
        substrings.remove_repeats(docs, shard_bytes=6000),
        brute_force_by_words(rows),
        words_of,
    )
    assert_matches_expected(
        suffixes.remove_repeats(docs, shard_bytes=6000),
        brute_force_by_bytes(rows),
        list,
    )


def test_reports_span_sources_and_preserves_remaining_whitespace(frame):
    rows = [
        (1, "a b c d"),
        (2, "c d e"),
        (3, "x\ty a b\nc d e\n\nz "),
        (4, " a b c  x c d e\n"),
    ]
    result = substrings.remove_repeats(frame(DOCUMENT_SCHEMA, rows), window=3).orderBy(
        "doc_id"
    )
    assert [
        (list(map(tuple, row.spans)), row.clean_text) for row in result.collect()
    ] == [
        ([], "a b c d"),
        ([], "c d e"),
        ([(2, 7, 1)], "x\ty\n\nz "),
        ([(0, 3, 1), (4, 7, 2)], " x\n"),
    ]


def test_queries_on_sample_documents(spark, medium_tables):
    rows = (
        queries.read(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.repeated_passages(spark, medium_tables),
        [
            (*row[:3], sha256(" ".join(row[4]).encode()).hexdigest())
            for row in brute_force_by_words(rows)
        ],
    )
    assert_rows_equal(
        queries.repeated_bytes(spark, medium_tables),
        [
            (*row[:3], len(row[3]), sha256(bytes(row[4])).hexdigest())
            for row in brute_force_by_bytes(rows)
        ],
    )


def test_passage_query_matches_reference_sql(spark, small_tables):
    result = queries.repeated_passages(spark, small_tables)
    assert_matches_sql(result, small_tables, plain_sql.REPEATED_PASSAGES_SQL)
