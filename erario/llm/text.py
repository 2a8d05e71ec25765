"""Vectorized word splitting and hashing over a batch of texts stored in one byte array."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm import arrays

SPACE, NEWLINE = ord(" "), ord("\n")
# Non-ASCII punctuation, symbols and whitespace.
NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, each delimited by an optional prefix and suffix."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: bytes = b"", after: bytes = b"\n") -> Self:
        """Concatenate an Arrow string or binary column, treating nulls as empty texts."""
        binary_type = pa.large_binary()
        prefix, suffix, separator = (
            pa.scalar(value, binary_type) for value in (before, after, b"")
        )
        delimited = pc.binary_join_element_wise(
            prefix, texts.cast(binary_type).fill_null(b""), suffix, separator
        )
        offsets = arrays.sizes_to_offsets(pc.binary_length(delimited).to_numpy())
        return cls(
            np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def ascii_lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            self.data | between(self.data, "A", "Z") * np.uint8(32), self.offsets
        )

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        lengths = ends - starts
        hashes = arrays.hash_with_tags(
            self.octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * arrays.concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            self.octets[starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += arrays.segment_sums(
            arrays.hash_with_tags(tail_blocks, -offsets),
            arrays.sizes_to_offsets(n_tail_blocks),
        )
        return hashes

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the sorted spans and its trailing delimiter byte removed."""
        keep_mask = ~arrays.span_mask(starts, ends, len(self.data))
        keep_mask[self.offsets[1:] - 1] = False
        return binary_array(
            self.data[keep_mask], arrays.sizes_to_offsets(self.count(keep_mask))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        offsets = self.offsets.tolist()
        return np.array(
            [
                np.count_nonzero(mask[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            np.int64,
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts; ``offsets`` delimits each text's words."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> Self:
        """Split texts into words on ASCII whitespace."""
        return cls._runs(
            texts, (texts.data != SPACE) & ~between(texts.data, "\t", "\r")
        )

    @classmethod
    def terms(cls, strings: pa.Array) -> Self:
        """Split texts into lowercase alphanumeric terms."""
        texts = TextBuffer.of(
            pc.replace_substring_regex(pc.utf8_lower(strings), NON_ASCII_SEPARATOR, " ")
        )
        data = texts.data
        return cls._runs(
            texts, between(data, "a", "z") | between(data, "0", "9") | (data > 127)
        )

    @classmethod
    def _runs(cls, texts: TextBuffer, word_mask: np.ndarray) -> Self:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return arrays.parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window at each position. See ``window_starts`` for the complete windows."""
    combined = hashes.copy()
    for step in range(1, window_size):
        combined *= arrays.GOLDEN_GAMMA
        combined[:-step] += hashes[step:]
    return arrays.mix64(combined)


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of the windows that fit entirely within one sequence."""
    return arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
