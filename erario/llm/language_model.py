"""N-gram language model backed by a log-frequency Bloom filter.

Training counts every n-gram in the corpus. The task that aggregates a key range also builds that
range's filter segment, sized to its contents, so the false positive rate is independent of the
corpus. A filter within the session's broadcast threshold is broadcast when that avoids shuffling
the documents. Otherwise it stays distributed and lookups are shuffled to its segments, which gives
the same scores. Keys are requested in ascending order, so replies only need to carry the values.
Segments and document shards are bucketed, so neither is reshuffled when cogrouped with messages.

Texts are tokenized into ASCII-lowercased words, followed by one end token.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays, batches, shards
from erario.llm.log_bloom import LogBloomFilter, build_segment
from erario.llm.parcels import MESSAGE_SCHEMA, Inbox, Post
from erario.llm.text import TextBuffer, WordSpans, window_hashes, window_starts
from erario.operators.skew import get_broadcast_threshold
from erario.sources.workspace import (
    compute_bucket_count,
    materialize,
    materialize_bucketed,
)

END = np.uint64(1)
# N-gram key layout, from high to low bits: segment, up to HASH_BITS of the hash, n-gram order.
HASH_BITS, ORDER_BITS = 36, 3
# Lookup requests are larger than their texts, so shards send them in rounds and only each round's
# replies are kept on disk.
TURNS = 2
SEGMENT_SCHEMA = """
    segment long, bits binary, vocabulary binary, counts binary,
    filter_bytes long, n_tokens long, n_types long
"""
SCORE_SCHEMA = "n_tokens long, score double"
BASELINE_SCHEMA = "n_known long, train_tokens long, base_score double"


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters.

    ``min_counts`` is the minimum count for an n-gram to be stored, per order starting at unigrams;
    the default stores all n-grams. Each order's estimate is interpolated with the next lower order.
    The interpolation weight approaches ``max_weight`` for frequent contexts, and is half of that
    for a context seen ``half_count`` times.
    """

    min_counts: tuple[int, ...] = (1, 1, 1)
    max_weight: float = 0.7
    half_count: float = 100.0


def _hash_bits(n_segments: int) -> int:
    """Return the hash width, reduced for large segment counts so keys fit in a positive long."""
    return min(HASH_BITS, 63 - ORDER_BITS - (n_segments - 1).bit_length())


def ngram_segments(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the segment ID of each n-gram key."""
    return keys >> _hash_bits(n_segments) + ORDER_BITS


def word_segments(words: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the segment ID for each word's exact count. Range-partitioned by key, like n-grams."""
    return ((words >> 32) + 2**31) * n_segments >> 32


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts; ``offsets`` marks the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Tokenize the texts. Null and empty texts produce only the end token."""
        words = WordSpans.of(TextBuffer.of(strings).ascii_lower())
        hashes = np.insert(words.hashes, words.offsets[1:], END)
        return cls(hashes, arrays.sizes_to_offsets(words.counts + 1))

    @property
    def words(self) -> np.ndarray:
        """Each token's key in the exact vocabulary."""
        return self.hashes.view(np.int64)

    def ngrams(self, order: int, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token position and the key of each n-gram."""
        starts = window_starts(self.offsets, order)
        n_keys = n_segments << _hash_bits(n_segments)
        hashes = window_hashes(self.hashes, order)[starts] % np.uint64(n_keys)
        return starts + order - 1, hashes.view(np.int64) << ORDER_BITS | order - 1

    def keys(self, max_order: int, n_segments: int) -> np.ndarray:
        """Return the n-gram keys for all orders up to ``max_order``."""
        return np.concatenate(
            [self.ngrams(n + 1, n_segments)[1] for n in range(max_order)]
        )


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed probabilities using the training corpus totals."""

    settings: Settings
    n_segments: int
    n_tokens: int
    n_types: int

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all unknown tokens as one extra type."""
        return (counts + 1) / (self.n_tokens + self.n_types + 1)

    def scores(
        self, tokens: Tokens, lookup_digits: Callable[[np.ndarray], np.ndarray]
    ) -> batches.Columns:
        """Return each text's token count and log10 probability, given a filter lookup function.

        An n-gram is probed only if both of its (n-1)-grams meet the minimum count, and its count is
        capped at the smaller of theirs. This eliminates most of the filter's false positives.
        """
        settings = self.settings
        lower_order_counts = np.full(len(tokens.hashes), np.inf)
        for order, min_count in enumerate(settings.min_counts, 1):
            positions, keys = tokens.ngrams(order, self.n_segments)
            context_counts = lower_order_counts[positions - 1]
            upper_bounds = np.minimum(context_counts, lower_order_counts[positions])
            candidates = np.flatnonzero(upper_bounds)
            n_digits = lookup_digits(keys[candidates])
            bin_midpoints = np.where(
                n_digits, min_count * np.ldexp(0.75, n_digits) - 0.5, 0
            )
            counts = np.zeros(len(tokens.hashes))
            counts[positions[candidates]] = np.minimum(
                bin_midpoints, upper_bounds[candidates]
            )
            if order == 1:
                probs = self.add_one(np.minimum(counts, self.n_tokens))
            else:
                scale = settings.max_weight / (context_counts + settings.half_count)
                probs[positions] += scale * (
                    counts[positions] - context_counts * probs[positions]
                )
            lower_order_counts = counts
        return np.diff(tokens.offsets), arrays.segment_sums(
            np.log10(probs), tokens.offsets
        )

    def baseline(self, tokens: Tokens, counts: np.ndarray) -> batches.Columns:
        """Compute the add-one unigram baseline columns from each token's exact count."""
        n_known = arrays.segment_sums(counts > 0, tokens.offsets)
        score = arrays.segment_sums(np.log10(self.add_one(counts)), tokens.offsets)
        return n_known, np.full(len(n_known), self.n_tokens), score


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: materialized segments, each with its partition of the exact vocabulary."""

    segments: DataFrame
    filter_bytes: int
    smoothing: Smoothing

    def score(self, docs: DataFrame, baseline: bool = False) -> DataFrame:
        """Add ``n_tokens`` and ``score``, the log10 probability of the whole text.

        With ``baseline``, also add ``base_score`` (add-one unigram model on exact counts),
        ``n_known`` (tokens seen in training) and ``train_tokens``. This requires shuffling the
        documents, since the vocabulary size is unbounded. A null or empty text is scored as one end
        token. A model fitted on an empty corpus assigns probability 1 to every token.
        """
        smoothing = self.smoothing
        n_segments = self.smoothing.n_segments
        if not baseline and self.filter_bytes <= get_broadcast_threshold(docs):
            return self._score_in_place(docs)

        sharded_docs = shards.Shards.deal(docs).stored()
        router = Post(max(sharded_docs.n, n_segments))
        max_order = len(smoothing.settings.min_counts)

        def tokenize(shard):
            return [
                Tokens.of(strings) for (strings,) in batches.iter_chunks(shard["text"])
            ]

        def get_distinct_ngrams(chunks):
            keys = np.concatenate(
                [tokens.keys(max_order, n_segments) for tokens in chunks]
            )
            return arrays.value_counts(keys)[0]

        def get_distinct_words(chunks):
            return arrays.value_counts(
                np.concatenate([tokens.words for tokens in chunks])
            )[0]

        def build_requests(shard):
            chunks = tokenize(shard)
            keys = get_distinct_ngrams(chunks)
            requests = [
                router.pack(
                    "ngrams", shard.number, ngram_segments(keys, n_segments), keys
                )
            ]
            if baseline:
                words = get_distinct_words(chunks)
                segment_ids = word_segments(words, n_segments)
                requests.append(router.pack("words", shard.number, segment_ids, words))
            return requests

        def score_shard(shard, inbox):
            chunks = tokenize(shard)
            lookup_digits = _build_reply_lookup(
                inbox, "ngrams", get_distinct_ngrams(chunks)
            )
            columns = _concat_chunks(
                smoothing.scores(tokens, lookup_digits) for tokens in chunks
            )
            if baseline:
                lookup_counts = _build_reply_lookup(
                    inbox, "words", get_distinct_words(chunks)
                )
                baselines = (
                    smoothing.baseline(tokens, lookup_counts(tokens.words))
                    for tokens in chunks
                )
                columns += _concat_chunks(baselines)
            return columns

        rounds = (
            self._answer(router, part.send(build_requests))
            for part in sharded_docs.split(TURNS)
        )
        replies = reduce(lambda a, b: a.unionByName(b), map(materialize, rounds))
        schema = f"{SCORE_SCHEMA}, {BASELINE_SCHEMA}" if baseline else SCORE_SCHEMA
        return sharded_docs.with_computed(replies, score_shard, schema)

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        broadcast_filter = self._broadcast()

        def lookup_digits(keys):
            unique_keys, inverse = arrays.factorize(keys)
            segment_ids = ngram_segments(unique_keys, smoothing.n_segments)
            return broadcast_filter.value.digits(unique_keys, segment_ids)[inverse]

        def score_texts(strings):
            return smoothing.scores(Tokens.of(strings), lookup_digits)

        return batches.with_computed(
            docs, [F.col("text").cast("string")], score_texts, SCORE_SCHEMA
        )

    def _broadcast(self) -> Broadcast:
        segment_ids, bitmaps = self.segments.select("segment", "bits").toArrow().columns
        bits = dict(
            zip(segment_ids.to_pylist(), (bitmap.as_buffer() for bitmap in bitmaps))
        )
        bloom_filter = LogBloomFilter.of(
            [bits.get(n, b"") for n in range(self.smoothing.n_segments)]
        )
        return self.segments.sparkSession.sparkContext.broadcast(bloom_filter)

    def _answer(self, router: Post, requests: DataFrame) -> DataFrame:
        """Return routed replies with the requested exact word counts and quantised n-gram counts."""
        topics = ["words", "ngrams"]

        def query_segment(key, messages, segment_table):
            inbox = Inbox(key[0].as_py(), messages)
            row = next(iter(segment_table.to_pylist()), {})
            segment = LogBloomFilter.of([row.get("bits", b"")])
            vocab = [
                np.frombuffer(row.get(name, b""), "i8")
                for name in ("vocabulary", "counts")
            ]
            word_replies = _reply_to_lookups(
                inbox, "words", lambda keys: arrays.lookup_values(keys, *vocab)
            )
            ngram_replies = _reply_to_lookups(
                inbox, "ngrams", lambda keys: segment.digits(keys, np.zeros_like(keys))
            )
            return pa.concat_tables([word_replies, ngram_replies])

        def query_segments(delivered):
            cogrouped = delivered.groupBy("stop").cogroup(
                self.segments.groupBy("segment")
            )
            return cogrouped.applyInArrow(query_segment, MESSAGE_SCHEMA)

        def relay_replies(inbox):
            def relay_topic(topic):
                def lookup(keys):
                    return _build_reply_lookup(
                        inbox, topic, arrays.value_counts(keys)[0]
                    )(keys)

                return _reply_to_lookups(inbox, topic, lookup)

            return [relay_topic(topic) for topic in topics]

        return router.ask(
            requests, topics, _deduplicate_keys, relay_replies, query_segments
        )


def _concat_chunks(chunks: Iterable[batches.Columns]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*chunks)]


def _reply_to_lookups(
    inbox: Inbox, topic: str, lookup: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Look up a topic's requested keys and reply to each sender with values in request order."""
    senders, keys = inbox.read(topic, 1)
    return inbox.reply(f"values of {topic}", senders, lookup(keys))


def _build_reply_lookup(
    inbox: Inbox, topic: str, requested_keys: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a key lookup over the replies. ``requested_keys`` must be distinct and ascending.

    Keys are range-partitioned across addresses, so sorting replies by sender aligns them with keys.
    """
    senders, replies = inbox.read(f"values of {topic}", 1)
    if len(replies) != len(requested_keys):
        raise RuntimeError("the replies do not match the keys that were asked for")
    replies = replies[np.argsort(senders, kind="stable")]

    def lookup(keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return replies[np.searchsorted(requested_keys, unique_keys)][inverse]

    return lookup


def _deduplicate_keys(
    to: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, first_indices = np.unique(keys, return_index=True)
    return to[first_indices], unique_keys


def fit(docs: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Fit a model on ``text`` without shuffling the documents. Duplicate rows are all counted."""
    if (
        not 1 <= len(settings.min_counts) <= 2**ORDER_BITS
        or min(settings.min_counts) < 1
    ):
        raise ValueError(
            f"give a positive count for each of 1 to {2**ORDER_BITS} orders"
        )
    router = Post(shards.compute_shard_count(shards.measure_text_bytes(docs)))

    def count_ngrams(batch_iter):
        sender = TaskContext.get().partitionId() % router.n
        for batch in batch_iter:
            for (strings,) in batches.iter_chunks(
                batch["text"], n_bytes=shards.SHARD_BYTES
            ):
                tokens = Tokens.of(strings)
                words, counts = arrays.value_counts(tokens.words)
                segment_ids = word_segments(words, router.n)
                yield from router.pack(
                    "words", sender, segment_ids, words, counts
                ).to_batches()
                keys, counts = arrays.value_counts(
                    tokens.keys(len(settings.min_counts), router.n)
                )
                segment_ids = ngram_segments(keys, router.n)
                yield from router.pack(
                    "ngrams", sender, segment_ids, keys, counts
                ).to_batches()

    def build_segment_row(key, messages):
        inbox = Inbox(key[0].as_py(), messages)
        _, words, word_counts = _sum_by_key(*inbox.read("words", 2))
        _, keys, counts = _sum_by_key(*inbox.read("ngrams", 2))
        scaled_counts = counts // np.array(settings.min_counts)[keys % 2**ORDER_BITS]
        bits = build_segment(keys[scaled_counts > 0], scaled_counts[scaled_counts > 0])
        buffers = [array.tobytes() for array in (bits, words, word_counts)]
        row = [inbox.address, *buffers, bits.nbytes, word_counts.sum(), len(words)]
        return pa.table(
            batches.to_record_batch([[value] for value in row], arrow_schema)
        )

    arrow_schema = batches.ddl_to_arrow_schema(SEGMENT_SCHEMA)
    partial_counts = batches.map_batches(
        docs.select(F.col("text").cast("string")), count_ngrams, MESSAGE_SCHEMA
    )
    n_buckets = compute_bucket_count(docs.sparkSession, router.n)
    grouped = (
        router.deliver(partial_counts, _sum_by_key)
        .repartition(n_buckets, "stop")
        .groupBy("stop")
    )
    segment_rows = grouped.applyInArrow(build_segment_row, SEGMENT_SCHEMA)
    segments = materialize_bucketed(segment_rows, n_buckets, "segment")
    totals = (
        F.zeroifnull(F.sum(name)) for name in ("filter_bytes", "n_tokens", "n_types")
    )
    filter_bytes, n_tokens, n_types = segments.agg(*totals).first()
    return LanguageModel(
        segments, filter_bytes, Smoothing(settings, router.n, n_tokens, n_types)
    )


def _sum_by_key(
    addresses: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts by key, returning one record per key.

    The keys arrive in sorted runs, so a stable sort only has to merge them.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = arrays.run_offsets(keys)[:-1]
    return [
        addresses[order[run_starts]],
        keys[run_starts],
        np.add.reduceat(counts[order], run_starts),
    ]
