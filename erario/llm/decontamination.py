"""Detect benchmark contamination in training documents by candidate retrieval and verification.

Benchmark items are indexed, and every document passage is run as a query. Passages overlap by 50%
and items are split into index entries of at most half a passage, so each entry of a copied item is
fully contained in some passage regardless of its position. A passage's BM25 score is normalized by
the entry's self-score, so a single threshold works for both long and short items.

A partial quote can be a leak at any BM25 score, so the items' overlapping n-grams are also indexed
and queried with each full document. They are weighted according to the verification rules, so any
document that satisfies a rule is guaranteed to reach the retrieval threshold. Candidates from both
indexes are verified by their n-gram overlap with the item's question and answer.

Text is tokenized into lowercase alphanumeric words, so markup and punctuation cannot hide a leak.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays, batches
from erario.llm.text import WordSpans, window_hashes, window_starts
from erario.llm.wand import BlockMaxIndex
from erario.operators.projection import unique_column_name
from erario.operators.skew import lookup_join
from erario.sources.workspace import materialize

MAX_ENTRY_WORDS = 64
K1, B = 1.2, 0.75
# Weights are quantized to integers so that sums and their bounds compare exactly.
FULL_SCORE = 1 << 20
# Upper bound on the index size of a benchmark shard, in bytes per word.
INDEX_BYTES_PER_WORD = 208
ENTRY_SCHEMA = "item long, item_id long, n_question long, start long, words array<long>"
MATCH_SCHEMA = """
    doc_id long, digest long, item_id long, score double,
    question_overlap double, answer_overlap double, verified boolean
"""


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying a match as a leak.

    Overlap is the fraction of words covered by shared n-grams of ``ngram`` words. A match is
    verified if both question and answer reach ``min_overlap``, if a question of at least
    ``lone_question_words`` words reaches ``lone_question_overlap`` on its own, or if the document
    contains ``excerpt_words`` consecutive words of the item. Items shorter than ``ngram`` words
    can occur by chance, so they must match the entire document. Unverified matches are reported
    if they reach ``min_score``; verified matches are reported regardless of score.
    """

    min_score: float = 0.55
    ngram: int = 4
    min_overlap: float = 0.5
    lone_question_overlap: float = 0.8
    lone_question_words: int = 8
    excerpt_words: int = 13


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    The answer is the text after the last question mark. Items without one are treated as
    completion tasks, with the last quarter of the text as the answer.
    """
    text = batches.sanitize_text()
    last_question_mark = F.length(text) - F.instr(F.reverse(text), "?") + 1
    prefix = F.left(text, F.ceil(F.length(text) * 0.75).cast("int"))
    word_boundary = F.length(prefix) - F.length(F.substring_index(prefix, " ", -1))
    split_pos = F.when(text.contains("?"), last_question_mark).otherwise(word_boundary)
    return items.withColumns(
        {"question": F.left(text, split_pos), "answer": F.substr(text, split_pos + 1)}
    )


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    thresholds: Thresholds = Thresholds(),
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Return each document's leaked and similar items, with overlaps and a ``verified`` flag.

    ``items`` must have ``item_id``, ``question`` and ``answer``. A null or empty question or answer
    counts as matched, but an item with no words never matches. Items are deduplicated. ``digest``
    is the hash of the document text. If the estimated index size exceeds ``index_bytes``, the
    benchmark is split into shards that are broadcast and searched sequentially, using global BM25
    statistics.
    """
    ratios = (
        thresholds.min_score,
        thresholds.min_overlap,
        thresholds.lone_question_overlap,
    )
    if not all(0 < ratio <= 1 for ratio in ratios):
        raise ValueError("min_score and the overlaps must be above 0 and at most 1")
    entries = materialize(_build_entries(items))
    n_entries, n_words = entries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("words")))
    ).first()
    n_shards = n_words * INDEX_BYTES_PER_WORD // index_bytes + 1
    weighted_entries = materialize(_with_bm25_weights(entries, n_entries, n_words))
    texts = docs.select(
        batches.sanitize_text(), F.col("doc_id").cast("long"), F.xxhash64("text")
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = weighted_entries.filter(
            F.pmod("item", F.lit(n_shards)) == shard_id
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard, thresholds)
        )

        def match_items(strings, doc_ids, digests):
            rows, *columns = (
                list(zip(*broadcast_index.value.matches(strings))) or [[]] * 6
            )
            rows = pa.array(rows, pa.int64())
            return doc_ids.take(rows), digests.take(rows), *columns

        inputs = texts.toDF("text", "doc_id", "digest")
        matches = materialize(
            batches.flat_map_chunks(inputs, match_items, MATCH_SCHEMA)
        )
        broadcast_index.destroy()
        return matches

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def mark_leaks(
    docs: DataFrame, items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``contaminated`` and ``leaked_items``, the sorted item IDs verified by ``find_matches``.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. A match on an item
    with a null ID sets ``contaminated`` but is omitted from ``leaked_items``.
    """
    leaks = (
        find_matches(docs, items, thresholds)
        .filter("verified")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("item_id")))
    )
    leaks_col = unique_column_name(docs, "leaks")
    joined = batches.join_lookup(docs, F.xxhash64("text"), leaks, leaks_col)
    leaked_items = F.coalesce(leaks_col, F.array().cast("array<long>"))
    output_cols = {
        "contaminated": F.col(leaks_col).isNotNull(),
        "leaked_items": leaked_items,
    }
    return joined.withColumns(output_cols).drop(leaks_col)


def _build_entries(items: DataFrame) -> DataFrame:
    """Split each distinct item evenly into the fewest entries of at most ``MAX_ENTRY_WORDS``."""

    def split_items(texts, questions, item_ids, item_keys):
        words = WordSpans.terms(texts)
        n_chunks = -(-words.counts // MAX_ENTRY_WORDS)
        rows = arrays.parent_indices(n_chunks)
        starts = (
            arrays.concat_ranges(0, n_chunks) * words.counts[rows] // n_chunks[rows]
        )
        offsets = pa.array(
            np.append(words.offsets[rows] + starts, len(words.hashes)), pa.int32()
        )
        chunks = pa.ListArray.from_arrays(offsets, words.hashes.view(np.int64))
        n_question = WordSpans.terms(questions).counts[rows]
        return item_keys.take(rows), item_ids.take(rows), n_question, starts, chunks

    question = batches.sanitize_text("question")
    answer = batches.sanitize_text("answer")
    columns = (
        F.concat_ws(" ", question, answer),
        question,
        F.col("item_id").cast("long"),
    )
    deduped = items.select(*columns).toDF("text", "question", "item_id").distinct()
    return batches.flat_map_chunks(
        deduped.withColumn("item", F.xxhash64("*")), split_items, ENTRY_SCHEMA
    )


def _with_bm25_weights(entries: DataFrame, n_entries: int, n_words: int) -> DataFrame:
    """Add a ``postings`` column with each entry's distinct terms and their BM25 weights."""
    terms = entries.select(
        "item",
        "start",
        F.size("words").alias("length"),
        F.explode("words").alias("term"),
    )
    term_freqs = terms.groupBy(terms.columns).agg(F.count("*").alias("tf"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((n_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") * n_entries / max(n_words, 1))
    weight = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm)
    postings = F.sort_array(F.collect_list(F.struct("term", weight))).alias("postings")
    by_entry = (
        lookup_join(term_freqs, doc_freqs, ["term"])
        .groupBy("item", "start")
        .agg(postings)
    )
    return entries.join(by_entry, ["item", "start"])


class _NgramIndex:
    """Inverted n-gram index with one entry per item and applicable verification rule.

    An n-gram's weight is the number of words it covers divided by the number the rule requires.
    Overlapping n-grams count a word multiple times, so the sum is an upper bound on coverage.
    """

    def __init__(
        self, items: list[np.ndarray], n_question: np.ndarray, thresholds: Thresholds
    ):
        ngrams = []
        weights = []
        item_indices = []
        self.sizes = set()
        for item_idx, (words, split_pos) in enumerate(zip(items, n_question)):
            for segment, ngram, n_required in self._rules(words, split_pos, thresholds):
                n = min(ngram, len(segment))
                distinct, counts = arrays.value_counts(
                    window_hashes(segment, n)[: len(segment) - n + 1]
                )
                ngrams.append(distinct)
                weights.append(
                    np.ceil(np.minimum(counts * n / n_required, 1) * FULL_SCORE)
                )
                item_indices.append(item_idx)
                self.sizes.add(n)
        self.item_of_entry = np.array(item_indices, np.int64)
        self.index = BlockMaxIndex.build(
            np.concatenate([np.empty(0, np.uint64), *ngrams]),
            arrays.parent_indices(np.array(list(map(len, ngrams)), np.int64)),
            np.concatenate([[], *weights]).astype(np.int64),
        )

    @staticmethod
    def _rules(
        item: np.ndarray, n_question: int, thresholds: Thresholds
    ) -> Iterator[tuple[np.ndarray, int, float]]:
        """Yield (segment, n-gram size, minimum covered words) rules; any leak meets at least one.

        Items shorter than an n-gram need no rules, since their leaks get the full BM25 score.
        """
        if len(item) < thresholds.ngram:
            return
        question, answer = np.split(item, [n_question])
        ratios = (
            [thresholds.lone_question_overlap]
            if n_question >= thresholds.lone_question_words
            else []
        )
        # When both question and answer must overlap, indexing the longer one is sufficient.
        if len(answer) > len(question):
            yield answer, thresholds.ngram, thresholds.min_overlap * len(answer)
        else:
            ratios.append(thresholds.min_overlap)
        if ratios:
            yield question, thresholds.ngram, min(ratios) * len(question)
        if len(item) > thresholds.excerpt_words:
            yield item, thresholds.excerpt_words, thresholds.excerpt_words

    def search(self, words: WordSpans) -> Iterator[tuple[int, int]]:
        """Yield candidate (row, item index) pairs that share enough n-grams for any rule."""
        n_terms = len(self.index.vocabulary) + 1
        pairs = [np.empty(0, np.int64)]
        for n in self.sizes:
            starts = window_starts(words.offsets, n)
            terms = arrays.find_indices(
                window_hashes(words.hashes, n)[starts], self.index.vocabulary
            )
            in_vocab = np.flatnonzero(terms >= 0)
            pairs.append(words.owners[starts[in_vocab]] * n_terms + terms[in_vocab])
        rows, terms = np.divmod(arrays.value_counts(np.concatenate(pairs))[0], n_terms)
        offsets = np.searchsorted(rows, np.arange(len(words.offsets)))
        for rows, entries, _ in self.index.search(terms, offsets, FULL_SCORE):
            yield from zip(rows.tolist(), self.item_of_entry[entries].tolist())


class _BenchmarkIndex:
    """Indexes and word hashes for one benchmark shard. Each item's entries are contiguous."""

    def __init__(self, entries: pa.Table, thresholds: Thresholds):
        entries = entries.sort_by([("item", "ascending"), ("start", "ascending")])
        words, postings = (
            entries[name].combine_chunks() for name in ("words", "postings")
        )
        self.thresholds = thresholds
        self.words = words.flatten().to_numpy().view(np.uint64)
        item_offsets = arrays.run_offsets(entries["item"].to_numpy())
        self.entry_offsets = item_offsets
        self.item_of_entry = arrays.parent_indices(np.diff(item_offsets))
        self.word_offsets = arrays.sizes_to_offsets(words.value_lengths().to_numpy())[
            item_offsets
        ]
        self.item_ids = entries["item_id"].take(item_offsets[:-1]).to_pylist()
        self.n_question = entries["n_question"].to_numpy()[item_offsets[:-1]]

        terms, weights = (field.to_numpy() for field in postings.flatten().flatten())
        entry_ids = arrays.parent_indices(postings.value_lengths().to_numpy())
        quantized = np.ceil(
            weights / np.bincount(entry_ids, weights)[entry_ids] * FULL_SCORE
        )
        self.index = BlockMaxIndex.build(
            terms.view(np.uint64), entry_ids, quantized.astype(np.int64)
        )
        self.quotes = _NgramIndex(
            np.split(self.words, self.word_offsets[1:-1]), self.n_question, thresholds
        )

    def matches(self, strings: pa.Array) -> Iterator[tuple]:
        """Yield the leaked and similar items for each text.

        Each match is a (row, item ID, score, question overlap, answer overlap, verified) tuple.
        """
        words, bm25_hits = WordSpans.terms(strings), set()
        terms, offsets, first_passages = self._passages(words)
        threshold = max(int(self.thresholds.min_score * FULL_SCORE), 1)
        for queries, entries, _ in self.index.search(terms, offsets, threshold):
            rows = np.searchsorted(first_passages, queries, "right") - 1
            bm25_hits.update(zip(rows.tolist(), self.item_of_entry[entries].tolist()))

        for row, item in sorted(bm25_hits.union(self.quotes.search(words))):
            start, end = self.word_offsets[item : item + 2]
            text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            is_leak, *overlaps = self._verify(
                self.words[start:end], self.n_question[item], text
            )
            if is_leak or (row, item) in bm25_hits:
                passages = offsets[first_passages[row] : first_passages[row + 1] + 1]
                entries = range(*self.entry_offsets[item : item + 2])
                score = max(
                    self.index.scores(terms, passages, entry).max() for entry in entries
                )
                yield row, self.item_ids[item], min(
                    score / FULL_SCORE, 1.0
                ), *overlaps, is_leak

    def _passages(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return in-vocabulary passage terms, their offsets, and each text's first passage ID."""
        n_passages = np.maximum(-(-words.counts // MAX_ENTRY_WORDS) - 1, 1)
        first_passages = arrays.sizes_to_offsets(n_passages)
        n_terms = len(self.index.vocabulary) + 1
        terms = arrays.find_indices(words.hashes, self.index.vocabulary)
        in_vocab = np.flatnonzero(terms >= 0)
        terms, rows = terms[in_vocab], words.owners[in_vocab]
        stride_idx = (in_vocab - words.offsets[rows]) // MAX_ENTRY_WORDS
        passages = [
            np.maximum(stride_idx - 1, 0),
            np.minimum(stride_idx, n_passages[rows] - 1),
        ]
        pairs = np.concatenate(
            [(first_passages[rows] + idx) * n_terms + terms for idx in passages]
        )
        queries, terms = np.divmod(arrays.value_counts(pairs)[0], n_terms)
        return (
            terms,
            np.searchsorted(queries, np.arange(first_passages[-1] + 1)),
            first_passages,
        )

    def _verify(
        self, item: np.ndarray, n_question: int, text: np.ndarray
    ) -> tuple[bool, float, float]:
        """Return whether the item leaked into the text, plus the question and answer overlaps."""
        thresholds = self.thresholds
        segments = np.split(item, [n_question])
        question_overlap, answer_overlap = (
            ngram_overlap(segment, text, thresholds.ngram) for segment in segments
        )
        if len(item) < thresholds.ngram:
            return np.array_equal(item, text), question_overlap, answer_overlap
        is_long_question = n_question >= thresholds.lone_question_words
        is_leak = (
            min(question_overlap, answer_overlap) >= thresholds.min_overlap
            or (
                is_long_question
                and question_overlap >= thresholds.lone_question_overlap
            )
            or ngram_overlap(item, text, thresholds.excerpt_words) > 0
        )
        return is_leak, question_overlap, answer_overlap


def ngram_overlap(segment: np.ndarray, text: np.ndarray, ngram: int) -> float:
    """Return the fraction of words in ``segment`` covered by n-grams that also occur in ``text``.

    A segment shorter than ``ngram`` words is treated as a single n-gram.
    """
    n = min(ngram, len(segment))
    if not n:
        return 1.0
    segment_ngrams, text_ngrams = (
        window_hashes(seq, n)[: max(len(seq) - n + 1, 0)] for seq in (segment, text)
    )
    match_starts = np.flatnonzero(arrays.find_indices(segment_ngrams, text_ngrams) >= 0)
    return float(arrays.span_mask(match_starts, match_starts + n, len(segment)).mean())
