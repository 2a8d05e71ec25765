"""Exact substring deduplication by ranking suffixes with distributed prefix doubling.

A suffix's initial rank is its first eight bytes. Each iteration pairs the rank at a position with
the rank at a growing offset, shuffles and sorts the pairs, and assigns equal pairs the same new
rank, doubling the prefix length that a rank represents. Suffixes with a unique rank are pruned.
Iteration stops when none remain or the prefix length reaches the threshold. Only equality matters,
so a rank is the minimum position in its equivalence class rather than a lexicographic rank.

Two optimizations reduce work without changing the result. Exact duplicates of an earlier text are
not ranked again. And since equal substrings have equal minimizers, segments whose minimizers occur
in no other document are filtered out before the first iteration. Hashes only select candidates:
ranks are computed from the raw bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays, batches
from erario.llm.parcels import MESSAGE_SCHEMA, Inbox, Post, process_messages
from erario.llm.repeats import AnchorIndex, PairMinAggregator
from erario.llm.shards import MAX_ID, SHARD_BYTES, Shard, Shards, compute_shard_count
from erario.llm.text import TextBuffer, binary_array, window_starts
from erario.operators.ordering import with_running_totals
from erario.operators.projection import unique_column_name
from erario.sources.workspace import IterationCheckpointer, materialize_and_aggregate

FIRST_RANK_BYTES = 8
# Longer segments are split so that they can be distributed evenly across shards.
STRINGS_PER_SEGMENT = 1 << 14
# A suffix takes several times the memory of a byte of text, so ranking shards are smaller.
RANKING_SHARDS_PER_SHARD = 4
SEGMENT_SCHEMA = "signature long, home long, start long, doc_id long, content binary"
RESULT_SCHEMA = """
    n_bytes long, n_removed long,
    spans array<struct<start_byte long, end_byte long>>, clean_bytes binary
"""


def remove_repeats(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte ranges, and
    ``clean_bytes``, which may contain partial UTF-8 characters. Matching uses the original input.

    Null texts and texts shorter than ``length`` have nothing removed, and repeats within one text
    are kept. Rows with the same id are not deduplicated against each other. Null ids sort last.
    """
    if length <= FIRST_RANK_BYTES:
        raise ValueError(f"a repeat must be longer than {FIRST_RANK_BYTES} bytes")
    duplicate_col = unique_column_name(docs, "is_copy")
    shards = Shards.deal(
        _flag_exact_duplicates(docs, length, duplicate_col), shard_bytes
    )
    size = F.length("content").cast("long")
    segments, n_bytes = materialize_and_aggregate(
        _find_candidate_segments(shards, length, duplicate_col), F.sum(size)
    )
    n_ranking_shards = compute_shard_count(
        n_bytes, shard_bytes // RANKING_SHARDS_PER_SHARD
    )

    # Co-locate similar segments so that most equal pairs are combined before the shuffle.
    sharded_segments = with_running_totals(
        segments, [], ["signature", "home", "start"], size=size
    ).select(
        F.expr(f"size_running div {n_bytes // n_ranking_shards + 1}").alias("shard"),
        *segments.columns,
    )
    source_router = Post(max(shards.n, n_ranking_shards))
    spans = _PrefixDoubling(
        PairMinAggregator(Post(n_ranking_shards)), source_router, length
    ).repeated_spans(sharded_segments)

    def remove_spans(shard, inbox):
        return _remove_repeated_spans(shard, inbox, duplicate_col)

    return shards.with_computed(
        source_router.deliver(spans), remove_spans, RESULT_SCHEMA
    ).drop(duplicate_col)


@dataclass(frozen=True)
class _PrefixDoubling:
    """The prefix-doubling loop. Shards keep only segment metadata and ranks between iterations."""

    pairs: PairMinAggregator
    home_post: Post
    length: int

    def repeated_spans(self, segments: DataFrame) -> DataFrame:
        """Return messages that tell each document shard which byte spans to remove."""
        checkpointer, prefix_length = IterationCheckpointer(), self.grown(
            FIRST_RANK_BYTES
        )

        def emit_initial_pairs(key, rows):
            return pa.concat_tables(self.pair_bytes(key[0].as_py(), rows))

        messages = segments.groupBy("shard").applyInArrow(
            emit_initial_pairs, MESSAGE_SCHEMA
        )
        while True:
            ranks, n_active = checkpointer.store_and_measure(
                self.pairs.answer(messages, "stretches"),
                F.count_if(F.col("topic") != "stretches"),
            )
            if prefix_length == self.length or not n_active:
                return checkpointer.store(process_messages(ranks, self.report_repeats))

            def emit_rank_pairs(inbox, prefix_length=prefix_length):
                return self.pair_ranks(inbox, prefix_length)

            messages, prefix_length = process_messages(
                ranks, emit_rank_pairs
            ), self.grown(prefix_length)

    def grown(self, prefix_length: int) -> int:
        """Return the ranked prefix length after one more iteration."""
        return min(2 * prefix_length, self.length)

    def pair_bytes(self, shard_id: int, rows: pa.Table) -> list[pa.Table]:
        """Emit the initial pairs. A gap after each segment stops prefixes from spanning two."""
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "home", "start")]
        )
        texts = TextBuffer.of(rows["content"].combine_chunks())
        doc_ids, source_shards, starts = (
            rows[name].to_numpy() for name in ("doc_id", "home", "start")
        )
        sizes = np.diff(texts.offsets)
        offsets = texts.offsets
        is_active = arrays.span_mask(
            offsets[:-1], offsets[1:] - FIRST_RANK_BYTES, len(texts.data)
        )
        metadata = self.pairs.post.pack(
            "stretches", shard_id, shard_id, doc_ids, sizes, source_shards, starts
        )
        return [
            metadata,
            *self.pair(
                shard_id, texts.octets, is_active, FIRST_RANK_BYTES, doc_ids, sizes
            ),
        ]

    def pair_ranks(self, inbox: Inbox, prefix_length: int) -> list[pa.Table]:
        """Emit a later iteration's pairs from the ranks of ``prefix_length``-byte prefixes."""
        _, doc_ids, sizes, _, _ = inbox.read("stretches", 4)
        ranks, is_active = self.pairs.outcome(
            inbox, _get_global_positions(inbox.address, sizes)
        )
        pair_messages = self.pair(
            inbox.address, ranks, is_active, prefix_length, doc_ids, sizes
        )
        return [inbox.about("stretches"), *pair_messages]

    def pair(
        self,
        shard_id: int,
        ranks: np.ndarray,
        is_active: np.ndarray,
        prefix_length: int,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
    ) -> list[pa.Table]:
        """Request a new rank for each rank pair, or its minimum doc id in the last iteration."""
        offset = self.grown(prefix_length) - prefix_length
        positions = np.flatnonzero(is_active[:-offset] & is_active[offset:])
        is_last = prefix_length + offset == self.length
        values = (
            np.repeat(doc_ids, sizes)
            if is_last
            else _get_global_positions(shard_id, sizes)
        )
        return self.pairs.submit(
            shard_id, positions, ranks[positions], ranks[positions + offset], values
        )

    def report_repeats(self, inbox: Inbox) -> list[pa.Table]:
        """Send each source shard its spans that also occur in a document with a smaller id."""
        _, doc_ids, sizes, source_shards, source_starts = inbox.read("stretches", 4)
        suffix_doc_ids = np.repeat(doc_ids, sizes)
        offsets = arrays.sizes_to_offsets(sizes)
        repeat_starts = np.flatnonzero(
            self.pairs.outcome(inbox, suffix_doc_ids)[0] < suffix_doc_ids
        )
        starts, ends = arrays.merge_spans(repeat_starts, repeat_starts + self.length)
        segment_ids = np.searchsorted(offsets, starts, "right") - 1
        shift = source_starts[segment_ids] - offsets[segment_ids]
        destinations = source_shards[segment_ids]
        return [
            self.home_post.pack(
                "spans", inbox.address, destinations, starts + shift, ends + shift
            )
        ]


def _get_global_positions(shard_id: int, sizes: np.ndarray) -> np.ndarray:
    return np.arange(shard_id << 32, (shard_id << 32) + sizes.sum())


def _flag_exact_duplicates(docs: DataFrame, length: int, name: str) -> DataFrame:
    """Flag texts of at least ``length`` bytes that exactly duplicate one with a smaller id."""
    text = F.col("text").cast("string")
    digest = F.unhex(F.sha2(text, 256))
    doc_id = F.coalesce("doc_id", F.lit(MAX_ID))
    canonical_ids = (
        docs.filter(F.octet_length(text) >= length)
        .groupBy(digest.alias("digest"))
        .agg(F.min(doc_id).alias("first"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    joined = batches.join_lookup(docs, digest, canonical_ids, name)
    return joined.withColumn(name, F.coalesce(F.col(name) < doc_id, F.lit(False)))


def _find_candidate_segments(
    shards: Shards, length: int, duplicate_col: str
) -> DataFrame:
    """Return the text segments whose substrings share a minimizer with another document."""
    index = AnchorIndex(Post(shards.n))
    arrow_schema = batches.ddl_to_arrow_schema(SEGMENT_SCHEMA)

    def probe_minimizers(shard):
        rows, _, _, hashes = _compute_shard_minimizers(shard, length, duplicate_col)
        is_first = arrays.first_occurrence_indices(
            arrays.hash_with_tags(hashes, rows)
        ) == np.arange(len(hashes))
        return [index.probe(shard.number, hashes[is_first], True)]

    def extract_segments(shard, inbox):
        texts = TextBuffer.of(shard["text"])
        minimizers = _compute_shard_minimizers(shard, length, duplicate_col)
        is_hit = index.hits(inbox, minimizers[-1])
        rows, run_starts, run_lengths, hashes = (
            column[is_hit] for column in minimizers
        )
        run_starts += texts.offsets[rows]
        starts, ends = arrays.merge_spans(run_starts, run_starts + run_lengths)
        n_segments = -(-(ends - starts) // STRINGS_PER_SEGMENT)
        starts = (
            np.repeat(starts, n_segments)
            + arrays.concat_ranges(0, n_segments) * STRINGS_PER_SEGMENT
        )
        sizes = (
            np.minimum(np.repeat(ends, n_segments) - starts, STRINGS_PER_SEGMENT)
            + length
            - 1
        )
        first_runs = np.searchsorted(run_starts, starts, "right") - 1
        columns = (
            np.minimum.reduceat(hashes, first_runs).view(np.int64),
            np.full(len(starts), shard.number),
            starts,
            shard.ids[texts.text_at(starts)],
            binary_array(
                texts.data[arrays.concat_ranges(starts, sizes)],
                arrays.sizes_to_offsets(sizes),
            ),
        )
        return [pa.table(batches.to_record_batch(columns, arrow_schema))]

    hits = index.answer(shards.send(probe_minimizers))
    return shards.visit(hits, extract_segments, SEGMENT_SCHEMA)


def _compute_shard_minimizers(
    shard: Shard, length: int, duplicate_col: str
) -> list[np.ndarray]:
    """Return the row index, start byte, run length and hash of each minimizer run in a shard."""
    deduplicated = pc.if_else(
        shard[duplicate_col], b"", shard["text"].cast(pa.binary())
    )
    chunk_results, n_rows = [], 0
    for (chunk,) in batches.iter_chunks(deduplicated):
        texts = TextBuffer.of(chunk, after=b"")
        run_starts, run_lengths, hashes = compute_minimizers(texts, length)
        rows = texts.text_at(run_starts)
        chunk_results.append(
            (rows + n_rows, run_starts - texts.offsets[rows], run_lengths, hashes)
        )
        n_rows += len(chunk)
    return [np.concatenate(column) for column in zip(*chunk_results)]


def compute_minimizers(
    texts: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start byte, window count and hash of each run of windows sharing a minimizer.

    The minimizer of a ``length``-byte window covers about three quarters of it and depends only on
    its content, and adjacent windows usually share it. These are the mod-minimizers of Groot
    Koerkamp and Pibiri (2024): the position of the minimum eight-byte hash, modulo the number of
    candidate positions.
    """
    n_candidates = max(1, (length - 7) // 3)
    n_hashes = min(3 * n_candidates, length - 7)
    starts = window_starts(texts.offsets, length)
    rolling_min = texts.octets[:-1] * arrays.GOLDEN_GAMMA >> 32 << 32 | np.arange(
        len(texts.data), dtype="u8"
    )
    width = 1
    while step := min(width, n_hashes - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    positions = (
        starts
        + (rolling_min[starts].astype(np.uint32) - starts.astype(np.uint32))
        % n_candidates
    )
    runs = arrays.run_offsets(positions)
    positions = positions[runs[:-1]]
    return (
        starts[runs[:-1]],
        np.diff(runs),
        texts.hashes(positions, positions + length - n_candidates + 1),
    )


def _remove_repeated_spans(
    shard: Shard, inbox: Inbox, duplicate_col: str
) -> batches.Columns:
    texts = TextBuffer.of(shard["text"])
    _, starts, ends = inbox.read("spans", 2)
    duplicate_rows = np.flatnonzero(shard[duplicate_col])
    starts = np.append(starts, texts.offsets[duplicate_rows])
    ends = np.append(ends, texts.offsets[duplicate_rows + 1] - 1)
    order = np.argsort(starts)
    starts, ends = arrays.merge_spans(starts[order], ends[order])
    offsets = np.searchsorted(starts, texts.offsets)
    text_starts = texts.offsets[texts.text_at(starts)]
    return (
        np.diff(texts.offsets) - 1,
        arrays.segment_sums(ends - starts, offsets),
        batches.to_list_array(
            offsets, start_byte=starts - text_starts, end_byte=ends - text_starts
        ),
        texts.without(starts, ends),
    )
