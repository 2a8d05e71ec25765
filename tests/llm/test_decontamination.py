"""Tests for retrieval against exhaustive scoring and for leak detection in synthetic documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from erario.llm import arrays, decontamination, queries
from erario.llm.decontamination import Thresholds
from erario.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 150, 300, 450, 10_000])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    term_mask = rng.random((60, 45)) < rng.random((60, 1)) ** 3
    weights = rng.integers(1, 100, term_mask.shape) * term_mask
    weights[:, 0] += 1
    query_mask = rng.random((200, 60)) < rng.random((200, 1)) / 2
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex.build(terms, entries, weights[terms, entries])
    batches = index.search(
        np.nonzero(query_mask)[1],
        arrays.sizes_to_offsets(query_mask.sum(axis=1)),
        threshold,
    )
    scores = query_mask @ weights
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert sorted(match for batch in batches for match in zip(*batch)) == expected


@pytest.mark.parametrize("index_bytes", [20_000, 1 << 20])
def test_scores_match_normalized_bm25_regardless_of_index_sharding(frame, index_bytes):
    items = [
        Counter(generate_text(n, 10 + n, ["a", "b", "c"]).split()) for n in range(20)
    ]
    docs = [(n, generate_text(100 + n, 20 * n, ["a", "b", "c"])) for n in range(15)]
    avg_length = sum(item.total() for item in items) / len(items)

    def bm25(item, terms):
        total = 0
        for term in item.keys() & terms:
            doc_freq = sum(term in other for other in items)
            saturation = (
                item[term]
                * 2.2
                / (item[term] + 1.2 * (0.25 + 0.75 * item.total() / avg_length))
            )
            total += (
                math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
                * saturation
            )
        return total

    expected = {}
    for doc_id, text in docs:
        passages = [
            text.split()[start : start + 128]
            for start in range(0, len(text.split()) + 1, 64)
        ]
        for item_id, item in enumerate(items):
            if (
                score := max(bm25(item, terms) for terms in passages) / bm25(item, item)
            ) >= 0.6:
                expected[doc_id, item_id] = score
    benchmark = frame(
        ITEM_SCHEMA,
        [(n, " ".join(item.elements()), None) for n, item in enumerate(items)],
    )
    thresholds = Thresholds(min_score=0.6, ngram=9)
    matches = decontamination.find_matches(
        frame(DOCUMENT_SCHEMA, docs), benchmark, thresholds, index_bytes
    )
    scores = {(row.doc_id, row.item_id): row.score for row in matches.collect()}
    assert expected and scores == pytest.approx(expected, abs=1e-4)


def test_detects_injected_leaks_without_false_positives(frame, any_size):
    question = generate_text(501, 30)
    answer = generate_text(502, 10)
    long_question = generate_text(503, 300)
    items = [(1, question, answer), (1, question, answer), (2, long_question, "yes")]
    items += [
        (3, "capital of Atlantis", "Poseidonia"),
        (None, None, generate_text(504, 20)),
    ]
    items += [(4, None, None), (5, "", "?!")]
    leaks = [
        (f"{generate_text(n, n)} {question} {answer} {generate_text(-n, 90)}", [1])
        for n in range(0, 200, 7)
    ]
    leaks += [
        (f"Q: “{question.upper().replace(' ', ', ')}”\n\nA: **{answer}**", [1]),
        (f"{replace_random_words(question, 0, 2)} {answer}", [1]),
        (question, [1]),
        (
            f"{generate_text(0, 50_000)} {long_question} Yes! {question} {answer}",
            [1, 2],
        ),
        ("The capital of Atlantis is Poseidonia.", [3]),
        (generate_text(504, 20), []),
    ]
    clean_texts = [
        " ".join(sorted(f"{question} {answer}".split())),
        answer,
        "the capital of Atlantis",
    ]
    rows = [
        (1000 + n, text)
        for n, text in enumerate([text for text, _ in leaks] + clean_texts)
    ]
    rows += make_edge_case_documents()
    result = decontamination.mark_leaks(
        frame(DOCUMENT_SCHEMA, rows), frame(ITEM_SCHEMA, items)
    )
    expected = [
        (doc_id, text in dict(leaks), dict(leaks).get(text, []))
        for doc_id, text in rows
    ]
    assert_rows_equal(result.drop("text"), expected)


def test_flags_excerpts_but_not_coincidental_phrases(frame):
    long_item = generate_text(601, 400).split()
    short_item = generate_text(602, 48).split()
    items = [
        (1, " ".join(long_item), "nobody"),
        (2, " ".join(short_item[:36]), " ".join(short_item[36:])),
    ]
    items += [(3, "Really?", "Yes")]
    cases = [
        (
            f"{generate_text(1, 90)} {' '.join(long_item[130:250])} {generate_text(2, 90)}",
            [1],
        ),
        (f"{generate_text(3, 40)} {' '.join(short_item[19:])}", [2]),
        (" ".join(reversed(long_item)), []),
        (f"{generate_text(4, 40)} really, yes {generate_text(5, 40)}", []),
        ("Really? Yes.", [3]),
    ]
    docs = frame(DOCUMENT_SCHEMA, [(n, text) for n, (text, _) in enumerate(cases)])
    result = decontamination.mark_leaks(docs, frame(ITEM_SCHEMA, items))
    assert_rows_equal(result.select("text", "leaked_items"), cases)


def is_contaminated(question, answer, doc_tokens):
    def coverage(tokens, ngram_size):
        n = min(ngram_size, len(tokens))
        doc_ngrams = set(zip(*(doc_tokens[offset:] for offset in range(n))))
        match_starts = [
            i for i in range(len(tokens)) if tuple(tokens[i : i + n]) in doc_ngrams
        ]
        return (
            len({i + offset for i in match_starts for offset in range(n)}) / len(tokens)
            if tokens
            else 1
        )

    if len(question + answer) < 4:
        return question + answer == doc_tokens
    return (
        min(coverage(question, 4), coverage(answer, 4)) >= 0.5
        or (len(question) >= 8 and coverage(question, 4) >= 0.8)
        or coverage(question + answer, 13) > 0
    )


@pytest.mark.parametrize("index_bytes", [50_000, 1 << 20])
def test_partial_quote_detection_matches_brute_force(frame, index_bytes):
    sizes = [
        (45, 15),
        (8, 50),
        (7, 40),
        (150, 60),
        (30, 1),
        (0, 30),
        (20, 0),
        (2, 3),
        (1, 1),
    ]
    items, quotes = [], []
    for n, (n_question, n_answer) in enumerate(sizes):
        words = generate_text(700 + n, n_question + n_answer).split()
        items.append((words[:n_question], words[n_question:]))
    items.append((["again"] * 20, generate_text(720, 30).split()))
    for question, answer in items:
        words, gap = question + answer, generate_text(800, 400).split()
        halves = question[: -(-len(question) // 2)], answer[len(answer) // 2 :]
        quotes += [
            words,
            question,
            question[1:],
            answer,
            *halves,
            halves[0] + gap + halves[1],
        ]
        quotes += [
            words[i : i + n] for n in (12, 13, 20) for i in range(0, len(words), 9)
        ]
    texts = [
        f"{generate_text(n, n % 150)} {' '.join(quote)} end"
        for n, quote in enumerate(quotes)
    ]
    texts += [" ".join(question + answer) for question, answer in items]

    benchmark = frame(
        ITEM_SCHEMA, [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    )
    docs = frame(DOCUMENT_SCHEMA, enumerate(texts))
    matches = decontamination.find_matches(docs, benchmark, index_bytes=index_bytes)
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if is_contaminated(*item, text.split())
    ]
    assert_rows_equal(matches.filter("verified").select("doc_id", "item_id"), expected)


def test_empty_benchmark_flags_no_documents(frame):
    result = decontamination.mark_leaks(
        frame(DOCUMENT_SCHEMA, [(1, "a b")]), frame(ITEM_SCHEMA, [])
    )
    assert_rows_equal(result, [(1, "a b", False, [])])


def test_splits_text_into_question_and_answer(frame):
    texts = ["Who? Why? Because.", "one two three four five six", "word", None]
    result = decontamination.split_question_answer(
        frame("text string", zip(texts))
    ).drop("text")
    expected = [
        ("Who? Why?", " Because."),
        ("one two three four ", "five six"),
        ("", "word"),
    ]
    assert_rows_equal(result, [*expected, ("", "")])


def test_benchmark_leaks_query_finds_items_in_sample_documents(spark, medium_tables):
    def read_normalized(table):
        rows = queries.read(spark, medium_tables, table).collect()
        return [
            (row[0], f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} ")
            for row in rows
        ]

    items = read_normalized("benchmark")
    leaks_by_doc = {
        n: [i for i, item in items if item in text]
        for n, text in read_normalized("documents")
    }
    assert any(leaks_by_doc.values())
    expected = [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in leaks_by_doc.items()
    ]
    assert_rows_equal(queries.benchmark_leaks(spark, medium_tables), expected)
