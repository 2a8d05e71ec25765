"""Quality filtering based on each line's document frequency within a host.

Lines repeated across a host's documents, such as menus, notices and signatures, are removed as
boilerplate. A document is rejected if it is mostly boilerplate, too short or too repetitive. Only
line hashes are shuffled for counting, and each document is joined only with its own boilerplate
hashes, so a host can have any number of boilerplate lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays, batches
from erario.llm.text import (
    NEWLINE,
    TextBuffer,
    WordSpans,
    between,
    window_hashes,
    window_starts,
)
from erario.operators.projection import unique_column_name
from erario.operators.skew import lookup_join
from erario.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Hash of any line with no words. Blank lines are never treated as boilerplate.
BLANK = 0
QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_removed_lines long, n_removed_words long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line is boilerplate if it appears in more than ``max_documents`` distinct texts of its host,
    regardless of host size. A document is rejected if less than ``min_left_share`` of its words
    remain after boilerplate removal. It fails the base rules if it has fewer than ``min_words``
    words, or if more than ``max_repeat_percent`` of them are in trigrams repeated within it.
    """

    max_documents: int = 4
    min_left_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add quality metrics, ``clean_text`` with boilerplate removed, and a ``kept`` flag.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words``.
    ``kept`` is false if the document is ``base_failed`` or contains too much boilerplate.

    Lines are compared after normalizing case, digits and whitespace. Identical texts count as one
    document, so copies and duplicate rows never turn their own lines into boilerplate. Null hosts
    are grouped as one host. A null or empty text has 0 for every metric and fails the base rules.
    """
    boilerplate_col = unique_column_name(docs, "frequent")
    text = batches.sanitize_text()
    doc_key = F.xxhash64(host, text)
    texts = docs.select(text, F.xxhash64(host), doc_key).toDF(
        "text", "host", "document"
    )
    joined = batches.join_lookup(
        docs, doc_key, _find_boilerplate_lines(texts, rules), boilerplate_col
    )

    def evaluate_documents(texts, boilerplate):
        return _evaluate_quality(texts, boilerplate, rules)

    return batches.with_computed(
        joined, [text, boilerplate_col], evaluate_documents, QUALITY_RESULT_SCHEMA
    ).drop(boilerplate_col)


def _find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the set of boilerplate line hashes for each ``document`` that has any."""
    schema = "host long, document long, line long"
    lines = materialize(batches.flat_map_chunks(texts, _distinct_lines, schema))
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("document").alias("n_documents"))
        .filter(F.col("n_documents") > rules.max_documents)
        .drop("n_documents")
    )
    boilerplate = lookup_join(lines, frequent_lines, ["host", "line"], "left_semi")
    return boilerplate.groupBy("document").agg(F.collect_set("line").alias("lines"))


@dataclass(frozen=True)
class _Lines:
    """Byte spans, parent text indices and word offsets of the lines in a batch of texts."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, words: WordSpans) -> "_Lines":
        ends = np.flatnonzero(words.texts.data == NEWLINE)
        bounds = np.append(0, ends + 1)
        text_indices = words.texts.text_at(ends)
        return cls(
            bounds[:-1], ends, text_indices, np.searchsorted(words.starts, bounds)
        )


def _hash_lines(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each normalized line and the index of its parent text."""
    lowercased = TextBuffer.of(pc.utf8_lower(strings))
    normalized = np.where(
        between(lowercased.data, "0", "9"), np.uint8(ord("0")), lowercased.data
    )
    words = WordSpans.of(TextBuffer(normalized, lowercased.offsets))
    lines = _Lines.of(words)
    positions = arrays.concat_ranges(0, np.diff(lines.word_offsets))
    return (
        arrays.segment_sums(
            arrays.hash_with_tags(words.hashes, positions), lines.word_offsets
        ),
        lines.owners,
    )


def _distinct_lines(
    strings: pa.Array, hosts: pa.Array, documents: pa.Array
) -> batches.Columns:
    keys, text_indices = _hash_lines(strings)
    _, first_indices = np.unique(
        arrays.hash_with_tags(keys, text_indices), return_index=True
    )
    first_indices = np.sort(first_indices[keys[first_indices] != BLANK])
    return (
        hosts.take(text_indices[first_indices]),
        documents.take(text_indices[first_indices]),
        keys[first_indices].view(np.int64),
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts = window_starts(words.offsets, REPEAT_WINDOW)
    keys = arrays.hash_with_tags(
        window_hashes(words.hashes, REPEAT_WINDOW), words.owners
    )[starts]
    _, window_ids = arrays.factorize(keys)
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = arrays.span_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
    )
    return arrays.segment_sums(is_repeated, words.offsets)


def _evaluate_quality(
    strings: pa.Array, boilerplate: pa.Array, rules: QualityRules
) -> batches.Columns:
    texts = TextBuffer.of(strings)
    words = WordSpans.of(texts)
    lines = _Lines.of(words)
    words_per_line = np.diff(lines.word_offsets)
    line_offsets = arrays.run_offsets(lines.owners)

    continuation_bytes = texts.count(texts.data >> 6 == 0b10)
    word_chars = (
        arrays.segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes
    )
    n_symbols = texts.count(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )
    raw_line_keys = arrays.hash_with_tags(
        texts.hashes(lines.starts, lines.ends), lines.owners
    )
    is_duplicate = words_per_line > 0
    is_duplicate[np.unique(raw_line_keys, return_index=True)[1]] = False
    n_words = words.counts
    n_repeated = _count_repeated_words(words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )

    boilerplate_hashes = boilerplate.flatten().to_numpy().view(np.uint64)
    text_indices = arrays.parent_indices(
        boilerplate.value_lengths().fill_null(0).to_numpy()
    )
    keys = arrays.hash_with_tags(*_hash_lines(strings))
    is_boilerplate = (
        arrays.find_indices(
            keys, arrays.hash_with_tags(boilerplate_hashes, text_indices)
        )
        >= 0
    )
    n_removed = arrays.segment_sums(words_per_line * is_boilerplate, line_offsets)
    has_excess_boilerplate = n_words - n_removed < rules.min_left_share * n_words
    clean_lines = (
        pc.split_pattern(strings.cast(pa.string()), "\n")
        .flatten()
        .filter(~is_boilerplate)
    )
    clean_offsets = pa.array(
        arrays.sizes_to_offsets(~is_boilerplate)[line_offsets], pa.int32()
    )
    return (
        n_words,
        word_chars,
        n_symbols,
        arrays.segment_sums(is_duplicate, line_offsets),
        n_repeated,
        base_failed,
        ~base_failed & ~has_excess_boilerplate,
        arrays.segment_sums(is_boilerplate, line_offsets),
        n_removed,
        pc.binary_join(pa.ListArray.from_arrays(clean_offsets, clean_lines), "\n"),
    )
