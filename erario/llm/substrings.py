"""Word-level substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every full window contains
a block. The blocks are indexed, and every block-length rolling window probes that index. Each hit
is then extended to every full window that contains it, and the matching windows are merged into
maximal repeated spans.

Extensions are matched by sorting rather than by comparing each hit with each block. A passage
shared by a million documents therefore costs a million records, with no pairwise comparisons.
"""

import numpy as np
from pyspark.sql import DataFrame

from erario.llm import arrays, batches
from erario.llm.parcels import Post
from erario.llm.repeats import AnchorIndex, PairMinAggregator
from erario.llm.shards import SHARD_BYTES, Shard, Shards
from erario.llm.text import TextBuffer, WordSpans, window_hashes, window_starts

# A window is identified by a 64-bit hash plus a checksum of this many bits.
CHECKSUM_BITS = 32
RESULT_SCHEMA = """
    n_words long, n_removed long,
    spans array<struct<start_word long, end_word long, source_doc_id long>>, clean_text string
"""


def remove_repeats(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``spans`` and ``clean_text``. Each span is a maximal half-open
    range of removed words, with the smallest id containing its first window. ``clean_text`` keeps
    the remaining text's spacing. Matching uses 96-bit hashes of the original, unnormalized words.

    Null texts and texts shorter than a window are unchanged, and repeats within a text are kept.
    Rows with the same id are not deduplicated against each other. Null ids are ordered last.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    shards = Shards.deal(docs, shard_bytes)
    block_size = (window + 1) // 2
    router = Post(shards.n)
    anchor_index = AnchorIndex(router)
    aggregator = PairMinAggregator(router)

    def hash_rolling_blocks(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        starts = window_starts(words.offsets, block_size)
        return starts, window_hashes(words.hashes, block_size)[starts]

    def probe_blocks(shard):
        words = _tokenize_shard(shard)
        starts, hashes = hash_rolling_blocks(words)
        is_anchor = (starts - words.offsets[words.owners[starts]]) % block_size == 0
        return [anchor_index.probe(shard.number, hashes, is_anchor)]

    def extend_hits(shard, inbox):
        words = _tokenize_shard(shard)
        starts, hashes = hash_rolling_blocks(words)
        hits = starts[anchor_index.hits(inbox, hashes)]
        is_candidate = arrays.span_mask(
            np.maximum(hits + block_size - window, 0), hits + 1, len(words.starts)
        )
        starts = window_starts(words.offsets, window)
        starts = starts[is_candidate[starts]]
        primary_hashes = window_hashes(words.hashes, window)[starts]
        checksums = (
            window_hashes(arrays.mix64(words.hashes), window)[starts]
            >> 64 - CHECKSUM_BITS
        )
        return aggregator.submit(
            shard.number, starts, primary_hashes, checksums, shard.ids[words.owners]
        )

    def deduplicate_shard(shard, inbox):
        words = _tokenize_shard(shard)
        doc_ids = shard.ids[words.owners]
        source_ids, _ = aggregator.outcome(inbox, doc_ids)
        return _remove_repeated_spans(
            words, np.flatnonzero(source_ids < doc_ids), source_ids, window
        )

    extensions = shards.visit(
        anchor_index.answer(shards.send(probe_blocks)), extend_hits
    )
    return shards.with_computed(
        aggregator.answer(extensions), deduplicate_shard, RESULT_SCHEMA
    )


def _tokenize_shard(shard: Shard) -> WordSpans:
    return WordSpans.of(TextBuffer.of(shard["text"]))


def _remove_repeated_spans(
    words: WordSpans, repeat_starts: np.ndarray, source_ids: np.ndarray, window: int
) -> batches.Columns:
    # Use half-word offsets so that adjacent spans are not merged across a document boundary.
    repeat_ends = repeat_starts + window
    ends_document = repeat_ends == words.offsets[words.owners[repeat_starts] + 1]
    starts, ends = arrays.merge_spans(
        2 * repeat_starts, 2 * repeat_ends - ends_document
    )
    starts, ends = starts // 2, (ends + 1) // 2
    offsets = np.searchsorted(starts, words.offsets)
    doc_idx = words.owners[starts]
    spans = {
        "start_word": starts - words.offsets[doc_idx],
        "end_word": ends - words.offsets[doc_idx],
    }

    # Also remove the whitespace before each span, or after it if the span starts the document.
    is_prefix = spans["start_word"] == 0
    is_suffix = spans["end_word"] == words.counts[doc_idx]
    byte_starts = np.where(is_prefix, words.starts[starts], words.ends[starts - 1])
    byte_ends = np.where(
        is_prefix & ~is_suffix,
        words.starts.take(ends, mode="clip"),
        words.ends[ends - 1],
    )
    return (
        words.counts,
        arrays.segment_sums(ends - starts, offsets),
        batches.to_list_array(offsets, **spans, source_doc_id=source_ids[starts]),
        words.texts.without(byte_starts, byte_ends).view("large_string"),
    )
