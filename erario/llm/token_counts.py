"""Exact token counts using a two-tier map-side lookup.

A tokenizer never merges across the boundary between a word and the following space, so each text
is split there into pre-tokens and their token counts are summed. The first tier is a broadcast hash
table of token counts for the corpus's most frequent pre-tokens. The second is a per-worker cache in
front of the tokenizer. Counting requires no shuffle, and the contents of either tier affect only
performance.
"""

import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays, batches
from erario.llm.text import SPACE, TextBuffer, binary_array
from erario.sources.workspace import IterationCheckpointer

DEFAULT_TOKENIZER = "piece_bpe_32k.model"
MAX_CACHED_PRE_TOKEN_BYTES = 64
CACHE_ENTRIES = 1 << 18
SLOTS_PER_ENTRY = 4
SUMMARIES_PER_MERGE = 64
SUMMARY_SCHEMA = "pre_token binary, n long"
COUNTS_ARROW_SCHEMA = pa.schema({"pre_token": pa.binary(), "n": pa.int64()})

# Non-ASCII characters that a tokenizer may treat as whitespace; the last one is
# SentencePiece's space marker.
NON_ASCII_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
NON_ASCII_WHITESPACE += [0x2581]
WHITESPACE_SUFFIX_MASK = np.isin(
    np.arange(1 << 16),
    [
        int.from_bytes(chr(code_point).encode()[-2:])
        for code_point in NON_ASCII_WHITESPACE
    ],
) | (np.arange(1 << 16) % 256 <= SPACE)
# Used to validate that a tokenizer's count for a text equals the sum over its pre-tokens.
PROBE_TEXTS = [
    "of the",
    " a  b   ",
    "x \n y\t z ",
    "it 's 1 000 .",
    "a\u00a0  b▁ c",
    " ",
]


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """A SentencePiece ``.model`` or ``tokenizers`` ``.json`` tokenizer, initialized lazily."""

    def __init__(self, path: str):
        if not path.endswith((".model", ".json")):
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        self.model = Path(path).read_bytes()
        # SentencePiece prepends a space to every text.
        self.lead = b" " if path.endswith(".model") else b""
        self.cache: dict[bytes, int] = {}

    def __getstate__(self) -> dict:
        return {"model": self.model, "lead": self.lead, "cache": {}}

    @cached_property
    def encode(self) -> Callable[[list[str]], list]:
        """A function that tokenizes each text without special tokens, truncation or padding."""
        if self.lead:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.model)
            if any(
                re.search("[^▁]▁", processor.id_to_piece(piece_id))
                for piece_id in range(len(processor))
            ):
                raise ValueError("this tokenizer has pieces that span two words")
            return lambda texts: processor.encode(texts, num_threads=1)
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]

    def split(self, strings: pa.Array) -> tuple[TextBuffer, np.ndarray]:
        """Return the text buffer and the offsets of its pre-tokens (leading spaces plus a word)."""
        texts = TextBuffer.of(strings, before=self.lead, after=b"")
        data = texts.data
        spaces = np.flatnonzero(data[2:] == SPACE) + 2
        preceding_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~WHITESPACE_SUFFIX_MASK[preceding_bytes]]] = is_boundary[
            texts.offsets
        ] = True
        return texts, np.flatnonzero(is_boundary)

    def lengths(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token, using this worker's cache where possible."""
        lengths = np.array(
            [self.cache.get(pre_token, -1) for pre_token in pre_tokens], np.int64
        )
        miss_indices = np.flatnonzero(lengths < 0)
        misses = [pre_tokens[i] for i in miss_indices.tolist()]
        prefix_length = len(self.lead)
        encoded = (
            self.encode([pre_token[prefix_length:].decode() for pre_token in misses])
            if misses
            else []
        )
        # A lone space is one token, but once stripped it is empty and SentencePiece adds no prefix.
        lengths[miss_indices] = new_lengths = [
            max(len(tokens), prefix_length) for tokens in encoded
        ]
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        self.cache.update(
            entry
            for entry in zip(misses, new_lengths)
            if len(entry[0]) <= MAX_CACHED_PRE_TOKEN_BYTES
        )
        return lengths


class TokenCounter:
    """Two-tier token counter. Each table slot packs a hash's upper seven bytes and a count."""

    def __init__(self, encoder: Encoder, frequent_pre_tokens: list[bytes]):
        self.encoder = encoder
        entries = TextBuffer.of(pa.array(frequent_pre_tokens, pa.binary()), after=b"")
        hashes = entries.hashes(entries.offsets[:-1], entries.offsets[1:])
        lengths = encoder.lengths(frequent_pre_tokens).astype(np.uint64)
        hashes = hashes[lengths < 256]
        lengths = lengths[lengths < 256]
        self.slots = np.zeros(
            max(256, 1 << (SLOTS_PER_ENTRY * len(hashes)).bit_length()), "u8"
        )
        slot_indices, first_indices = np.unique(
            hashes & (len(self.slots) - 1), return_index=True
        )
        self.slots[slot_indices] = (hashes >> 8 << 8 | lengths)[first_indices]
        if self.count(pa.array(PROBE_TEXTS)).tolist() != list(
            map(len, encoder.encode(PROBE_TEXTS))
        ):
            raise ValueError("this tokenizer's counts do not add up over words")

    def count(self, strings: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts, offsets = self.encoder.split(strings)
        hashes = texts.hashes(offsets[:-1], offsets[1:])
        slots = self.slots[(hashes & (len(self.slots) - 1)).view(np.int64)]
        lengths = (slots & 255).view(np.int64)
        miss_indices = np.flatnonzero(slots ^ hashes > 255)
        misses = (
            binary_array(texts.data, offsets).take(miss_indices).dictionary_encode()
        )
        lengths[miss_indices] = self.encoder.lengths(misses.dictionary.to_pylist())[
            misses.indices
        ]
        totals = arrays.segment_sums(lengths, np.searchsorted(offsets, texts.offsets))
        return np.where(np.diff(texts.offsets) > len(self.encoder.lead), totals, 0)


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, table_entries: int = 1 << 17
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding special tokens.

    ``tokenizer`` is a file readable by the driver and is broadcast to executors. Tokenizers that
    merge across spaces are rejected. ``table_entries`` caps the broadcast table, which uses at most
    64 bytes per entry. Null or empty texts have 0 tokens; see the package docs for other edge cases.
    """
    encoder = Encoder(tokenizer or get_default_tokenizer_path())
    frequent_pre_tokens = find_frequent_pre_tokens(docs, encoder, table_entries)
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(encoder, frequent_pre_tokens)
    )

    def count_batch_tokens(texts):
        return [counter.value.count(texts)]

    return batches.with_computed(
        docs, [batches.sanitize_text()], count_batch_tokens, "n_tokens long"
    )


def find_frequent_pre_tokens(
    docs: DataFrame, encoder: Encoder, top_k: int
) -> list[bytes]:
    """Return the approximate ``top_k`` pre-tokens of the corpus, by descending frequency.

    Each task aggregates its texts into a top-k summary. The stored summaries are then tree-merged
    by progressively fewer tasks, without a shuffle.
    """

    def count_pre_tokens(strings: pa.Array) -> pa.Table:
        texts, offsets = encoder.split(strings)
        cacheable = binary_array(texts.data, offsets).filter(
            np.diff(offsets) <= MAX_CACHED_PRE_TOKEN_BYTES
        )
        return pa.table(
            pc.value_counts(cacheable.cast(pa.binary())).flatten(),
            schema=COUNTS_ARROW_SCHEMA,
        )

    def summarize_partition(batch_iter):
        chunks = (
            chunk
            for batch in batch_iter
            for (chunk,) in batches.iter_chunks(batch["text"])
        )
        yield from _merge_top_counts(map(count_pre_tokens, chunks), top_k).to_batches()

    def merge_summaries(batch_iter):
        yield from _merge_top_counts(map(pa.table, batch_iter), top_k).to_batches()

    checkpointer = IterationCheckpointer()
    texts = docs.select(batches.sanitize_text().alias("text"))
    summaries = batches.map_batches(texts, summarize_partition, SUMMARY_SCHEMA)
    while True:
        checkpointed, n_rows = checkpointer.store_and_measure(summaries, F.count("*"))
        n_tasks = n_rows // (SUMMARIES_PER_MERGE * top_k + 1) + 1
        summaries = batches.map_batches(
            checkpointed.coalesce(n_tasks), merge_summaries, SUMMARY_SCHEMA
        )
        if n_tasks == 1:
            return summaries.toArrow()["pre_token"].to_pylist()


def _merge_top_counts(partial_counts: Iterable[pa.Table], top_k: int) -> pa.Table:
    """Sum partial counts, pruning to the ``top_k`` largest whenever the buffer fills up."""

    def aggregate_top_k(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        totals = groups.aggregate([("n", "sum")]).rename_columns(
            COUNTS_ARROW_SCHEMA.names
        )
        return totals.sort_by([("n", "descending")]).slice(0, top_k)

    buffer = [COUNTS_ARROW_SCHEMA.empty_table()]
    for table in partial_counts:
        buffer.append(table)
        if sum(map(len, buffer)) > 4 * top_k:
            buffer = [aggregate_top_k(buffer)]
    return aggregate_top_k(buffer)
