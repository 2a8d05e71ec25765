"""The log-frequency Bloom filter of Talbot and Osborne, "Smoothed Bloom Filter Language Models".

A count is quantised to its bit length, and its key is inserted once per binary digit. A lookup
probes successive digits until one misses. Counts can only be overestimated, and each additional
false positive digit is about a hundred times less likely than the previous one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from erario.llm import arrays

BITS_PER_ENTRY = 12
# All bits of an entry share one 64-bit word, so a probe needs a single memory read.
BITS_SET = 5


def _locate_bits(keys: np.ndarray, digit: np.ndarray | int, n_words: np.ndarray | int):
    """Return the word index and bitmask of each entry."""
    hashes = arrays.hash_with_tags(keys.view(np.uint64), digit)
    masks = np.zeros_like(hashes)
    for probe in range(BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * probe & 63)
    return (hashes >> 32).view(np.int64) * n_words >> 32, masks


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a segment's bit array, sized to fit the given keys and their positive counts."""
    n_digits = np.frexp(counts)[1]
    words = np.zeros(int(n_digits.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    entries = np.repeat(keys, n_digits), arrays.concat_ranges(0, n_digits)
    np.bitwise_or.at(words, *_locate_bits(*entries, len(words)))
    return words


@dataclass(frozen=True)
class LogBloomFilter:
    """Concatenated filter segments, each of which is built and can be probed independently."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, segments: Sequence[bytes | memoryview]) -> Self:
        """Concatenate serialized segments. An empty buffer becomes a segment with no keys."""
        parts = [np.frombuffer(segment or bytes(8), np.uint64) for segment in segments]
        return cls(
            np.concatenate(parts), arrays.sizes_to_offsets(list(map(len, parts)))
        )

    def digits(self, keys: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Return the estimated bit length of each key's count, or 0 if the key is not found."""
        n_digits = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        sizes = np.diff(self.offsets)
        for digit in range(63):
            word_indices, masks = _locate_bits(keys, digit, sizes[segment_ids])
            hits = np.flatnonzero(
                self.words[self.offsets[segment_ids] + word_indices] & masks == masks
            )
            if not len(hits):
                break
            active_indices = active_indices[hits]
            keys = keys[hits]
            segment_ids = segment_ids[hits]
            n_digits[active_indices] = digit + 1
        return n_digits
