"""Test Bloom filter error rates and model scores against exact counts and held-out text."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import language_model, queries
from erario.llm.log_bloom import LogBloomFilter, build_segment
from erario.llm.parcels import Post
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    tokenize_lowercase,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal


def tokens_of(text):
    return [*tokenize_lowercase(text), None]


def add_one(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def generate_phrase_text(seed):
    """Generate synthetic text from a fixed set of phrases so that word order matters."""
    rng = random.Random(seed)
    return " ".join(generate_text(rng.randrange(30), 6) for _ in range(20))


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(100_000) * 7
    counts = np.random.default_rng(0).zipf(1.5, 50_000)
    bloom_filter = LogBloomFilter.of(
        [b"", build_segment(keys[:50_000], counts).tobytes()]
    )
    expected = [int(count).bit_length() for count in counts] + [0] * 50_000
    errors = bloom_filter.digits(keys, np.ones_like(keys)) - expected
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.001
    )
    assert not bloom_filter.digits(keys, np.zeros_like(keys)).any()


def test_scores_match_reference_smoothing(frame):
    train_texts = [generate_phrase_text(n) for n in range(150)]
    settings = language_model.Settings()
    counts = Counter()
    for tokens in map(tokens_of, train_texts):
        counts.update(
            g for n in (1, 2, 3) for g in zip(*(tokens[i:] for i in range(n)))
        )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]

    def quantized_count(ngram):
        min_count = settings.min_counts[len(ngram) - 1]
        n_digits = (counts[ngram] // min_count).bit_length()
        bounds = (
            [quantized_count(ngram[1:]), quantized_count(ngram[:-1])]
            if len(ngram) > 1
            else []
        )
        return min([n_digits and min_count * 0.75 * 2**n_digits - 0.5, *bounds])

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
        context_count = quantized_count(ngram[:-1])
        weight = (
            settings.max_weight * context_count / (context_count + settings.half_count)
        )
        return weight * quantized_count(ngram) / (context_count or 1) + (
            1 - weight
        ) * probability(ngram[1:])

    texts = [generate_text(n, 6) for n in range(40)]
    model = language_model.fit(frame("text string", zip(train_texts)))
    n_matches = 0
    for row in model.score(frame("text string", zip(texts))).collect():
        tokens = tuple(tokens_of(row.text))
        ngrams = [tokens[max(end - 3, 0) : end] for end in range(1, len(tokens) + 1)]
        n_matches += row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams)
        )
    assert n_matches >= 28

    unseen_text = generate_phrase_text(999)
    reversed_text = " ".join(unseen_text.split()[::-1])
    scored = model.score(
        frame(DOCUMENT_SCHEMA, enumerate([unseen_text, reversed_text])), baseline=True
    )
    original_row, reversed_row = scored.orderBy("doc_id").collect()
    assert (
        reversed_row.score < reversed_row.base_score
        and original_row.score > original_row.base_score / 2
    )


def test_ngrams_seen_once_are_stored(frame):
    text = generate_text(0, 200)
    model = language_model.fit(frame(DOCUMENT_SCHEMA, [(1, text)]))
    (segment,) = model.segments.collect()
    keys = language_model.Tokens.of(pa.array([text])).keys(
        3, model.smoothing.n_segments
    )
    assert LogBloomFilter.of([segment.bits]).digits(keys, np.zeros_like(keys)).all()


def test_broadcast_and_shuffle_scores_match_on_edge_cases(frame, configure):
    rows = make_edge_case_documents()
    docs = frame(DOCUMENT_SCHEMA, rows)
    model = language_model.fit(frame(DOCUMENT_SCHEMA, rows[::2]))
    scored = model.score(docs, baseline=True).drop("text")
    expected = add_one([text for _, text in rows[::2]], [text for _, text in rows])
    assert_rows_equal(
        scored.drop("score"), [(row[0], *base) for row, base in zip(rows, expected)]
    )

    broadcast_rows = model.score(docs).drop("text").collect()
    assert all(-math.inf < row.score < 0 for row in broadcast_rows)
    assert_rows_equal(scored.select("doc_id", "n_tokens", "score"), broadcast_rows)
    configure({"spark.erario.broadcastBytes": "0"})
    assert_rows_equal(model.score(docs).drop("text"), broadcast_rows)


def test_relay_aggregation_of_counts_and_probes_preserves_scores(
    frame, any_size, monkeypatch
):
    docs = frame(
        DOCUMENT_SCHEMA,
        [(n, f"{generate_phrase_text(n)} {generate_text(-n, 9)}") for n in range(120)],
    )
    monkeypatch.setattr(language_model.shards, "SMALL_SHARD_BYTES", 4000)

    def fit_and_score():
        return language_model.fit(docs.filter("doc_id < 80")).score(docs, baseline=True)

    direct_rows = fit_and_score().collect()
    monkeypatch.setattr(language_model, "Post", lambda n: Post(n, fan_out=3))
    assert_rows_equal(fit_and_score(), direct_rows)


def test_probes_are_sent_in_rounds_with_small_responses(
    frame, as_if_large, monkeypatch
):
    docs = frame(DOCUMENT_SCHEMA, [(n, generate_text(n, 2000)) for n in range(150)])
    original_answer = language_model.LanguageModel._answer
    sizes = []

    def record_payload_sizes(model, router, requests):
        message_dfs = requests, original_answer(model, router, requests)
        sizes.append(
            [df.selectExpr("sum(length(payload))").first()[0] for df in message_dfs]
        )
        return message_dfs[1]

    monkeypatch.setattr(language_model.LanguageModel, "_answer", record_payload_sizes)
    assert language_model.fit(docs).score(docs, baseline=True).count() == 150
    request_bytes, response_bytes = zip(*sizes)
    assert max(request_bytes) < 0.7 * sum(request_bytes)
    assert sum(response_bytes) < 0.25 * sum(request_bytes)


def test_probe_shuffle_files_are_cleaned_up(spark, frame, as_if_large):
    rows = [(n, generate_text(n, 2000)) for n in range(150)]
    docs = frame(DOCUMENT_SCHEMA, rows)
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    model = language_model.fit(docs)
    existing_files = list_shuffle_files()
    scored = model.score(docs, baseline=True).drop("text")
    assert len(scored.collect()) == len(rows)
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )
    assert 0 < shuffle_bytes < 1.5 * sum(len(text) for _, text in rows)


def test_responses_match_keys_across_segments_and_relays(frame, monkeypatch):
    rows = [
        (n, f"{generate_phrase_text(n)} {generate_text(-n, 9)}") for n in range(120)
    ] + [(120, None), (121, "")]
    monkeypatch.setattr(language_model.shards, "SMALL_SHARD_BYTES", 4000)
    monkeypatch.setattr(language_model, "Post", lambda n: Post(n, fan_out=4))
    docs = frame(DOCUMENT_SCHEMA, rows)
    model = language_model.fit(frame(DOCUMENT_SCHEMA, rows[:80]))
    scored = model.score(docs, baseline=True).drop("text")
    expected = add_one([text for _, text in rows[:80]], [text for _, text in rows])
    assert_rows_equal(
        scored.drop("score"), [(row[0], *base) for row, base in zip(rows, expected)]
    )
    broadcast_rows = model.score(docs).drop("text").collect()
    assert_rows_equal(scored.select("doc_id", "n_tokens", "score"), broadcast_rows)


def test_only_messages_are_shuffled_after_sharding(spark, frame, monkeypatch, capsys):
    monkeypatch.setattr(language_model.shards, "SMALL_SHARD_BYTES", 4000)
    docs = frame(DOCUMENT_SCHEMA, [(n, generate_phrase_text(n)) for n in range(30)])
    original_materialize = language_model.materialize
    tables_before = spark.catalog.listTables()

    def explain_and_materialize(responses):
        responses.explain()
        return original_materialize(responses)

    model = language_model.fit(docs)
    monkeypatch.setattr(language_model, "materialize", explain_and_materialize)
    model.score(docs, baseline=True).explain()
    shuffle_keys = re.findall(r"Exchange \w+\((\w+)", capsys.readouterr().out)
    assert shuffle_keys == ["stop"] * (language_model.TURNS + 1)
    assert spark.catalog.listTables() == tables_before


def test_scores_edge_case_rows_when_shards_share_a_bucket(
    frame, configure, monkeypatch
):
    monkeypatch.setattr(language_model.shards, "SMALL_SHARD_BYTES", 4000)
    configure({"spark.sql.sources.bucketing.maxBuckets": "2"})
    edge_cases = [
        (None, None),
        (None, "a b"),
        (1, None),
        (1, ""),
        (2, generate_phrase_text(2)),
    ]
    rows = [(n, generate_phrase_text(n)) for n in range(30)] + edge_cases * 2
    docs = frame(DOCUMENT_SCHEMA, rows)
    model = language_model.fit(frame(DOCUMENT_SCHEMA, rows[10:]))
    scored = model.score(docs, baseline=True)
    expected = add_one([text for _, text in rows[10:]], [text for _, text in rows])
    assert_rows_equal(
        scored.drop("score"), [(*row, *base) for row, base in zip(rows, expected)]
    )
    assert_rows_equal(
        scored.select("doc_id", "text", "n_tokens", "score"),
        model.score(docs).collect(),
    )
    assert model.score(frame(DOCUMENT_SCHEMA, []), baseline=True).isEmpty()


def test_large_shard_is_scored_in_batches(spark, frame, monkeypatch):
    monkeypatch.setattr(language_model.shards, "FEW_SHARDS", 1)
    docs = frame(
        DOCUMENT_SCHEMA,
        [(n, generate_text(n, 2000)) for n in range(100)] + [(None, None)],
    )
    model = language_model.fit(docs.filter("doc_id < 60"))
    calls = spark.sparkContext.accumulator(0)

    class SmoothingSpy(language_model.Smoothing):
        def scores(self, tokens, digits):
            calls.add(1)
            return super().scores(tokens, digits)

    spy_model = replace(model, smoothing=SmoothingSpy(**vars(model.smoothing)))
    scored = spy_model.score(docs, baseline=True).select("doc_id", "n_tokens", "score")
    assert set(scored.collect()) == set(model.score(docs).drop("text").collect())
    assert model.smoothing.n_segments == 1 < calls.value


def test_model_fitted_on_empty_corpus(frame, any_size):
    model = language_model.fit(frame(DOCUMENT_SCHEMA, []))
    scored = model.score(frame(DOCUMENT_SCHEMA, [(1, "a b")]), baseline=True)
    assert_rows_equal(scored, [(1, "a b", 3, 0.0, 0, 0, 0.0)])


def test_query_on_sample_documents(spark, medium_tables):
    rows = queries.read(spark, medium_tables, "documents").collect()
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in rows]
    train_texts = [
        row.text for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    expected = zip(rows, held_out, add_one(train_texts, [row.text for row in rows]))
    scored = queries.language_model_scores(spark, medium_tables)
    assert_rows_equal(
        scored.drop("score", "perplexity"), [(r.doc_id, h, *b) for r, h, b in expected]
    )
    model_score, baseline_score = (
        scored.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert model_score > baseline_score


@pytest.mark.parametrize("n_segments", [1, 1000, 2**24, 25_000_000, 2**31 - 1])
def test_keys_are_distributed_across_segments(n_segments):
    keys = language_model.Tokens.of(pa.array([generate_text(0, 3000)])).keys(
        3, n_segments
    )
    segments = language_model.ngram_segments(np.unique(keys), n_segments)
    assert 0 <= segments.min() and segments.max() < n_segments
    assert (segments.mean() + 0.5) / n_segments == pytest.approx(0.5, abs=0.02)
