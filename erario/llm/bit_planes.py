"""Bit-sliced Hamming distance search that compares a query with 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from erario.llm import arrays

LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_PER_STEP = 1 << 14


def transpose(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of ``planes[bit, block]`` holds bit ``bit`` of fingerprint ``64 * block + lane``.
    """
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def find_matching_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the active lanes of each query's block that are within Hamming distance ``radius``.

    Returns the query index and fingerprint index of every match. A block's 64 distances are held in
    bit-sliced counters, one word per binary digit. A carry-save adder adds two planes at a time to
    the lowest digit. The counters are biased to overflow as soon as the distance exceeds the
    radius, which clears the lane from the mask. Blocks with no active lanes are pruned.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    digits = [
        np.full(len(queries), ALL_LANES * (bias >> i & 1)) for i in range(n_digits)
    ]
    query_idx = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ -(queries >> i & 1) for i in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        digits[0], carry = digits[0] ^ half_sum, diff_a & diff_b | digits[0] & half_sum
        for i in range(1, n_digits):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            state = (query_idx, queries, blocks, lane_masks, *digits)
            query_idx, queries, blocks, lane_masks, *digits = (
                array[active] for array in state
            )
    match, lane = np.nonzero(_unpack_bits(lane_masks))
    return query_idx[match], blocks[match] * LANES + lane


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints within Hamming distance ``radius``, in bounded chunks.

    Fingerprint ``i`` is compared with the candidates in ``starts[i]:ends[i]``.
    """
    planes = transpose(fingerprints)
    non_empty = np.flatnonzero(ends > starts)
    first_blocks = starts[non_empty] // LANES
    n_blocks = (ends[non_empty] - 1) // LANES - first_blocks + 1
    for chunk in arrays.chunk_slices(n_blocks, COMPARISONS_PER_STEP):
        query_idx = np.repeat(non_empty[chunk], n_blocks[chunk])
        blocks = arrays.concat_ranges(first_blocks[chunk], n_blocks[chunk])
        skip_low = np.maximum(starts[query_idx] - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - ends[query_idx], 0).astype(
            np.uint64
        )
        lane_masks = ALL_LANES << skip_low & ALL_LANES >> skip_high
        matched, neighbor_idx = find_matching_lanes(
            planes, fingerprints[query_idx], blocks, lane_masks, radius
        )
        yield query_idx[matched], neighbor_idx
