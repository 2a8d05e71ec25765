"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized across queries.

All posting lists are split into blocks at the same entry ids, so one sum of block maxima bounds a
query's score over a whole range of entries, and ranges can be searched independently. Ranges whose
upper bound is below the threshold are skipped; in the rest, cursors advance by WAND pivoting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from erario.llm import arrays

# Queries are whole passages. With so many terms, upper bounds are only tight for small blocks.
BLOCK_ENTRIES = 4
BLOCKS_PER_STEP = 1 << 17

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index of ascending ``term * n_entries + entry`` postings with integer weights."""

    vocabulary: np.ndarray
    n_entries: int
    postings: np.ndarray
    weights: np.ndarray
    blocks_of_term: np.ndarray
    postings_of_block: np.ndarray
    block_ranges: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls, term_hashes: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> Self:
        """Build the index from one weight per distinct (term hash, entry id) pair."""
        vocabulary, terms = np.unique(term_hashes, return_inverse=True)
        n_entries = int(entries.max(initial=0)) + 1
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        block_offsets = arrays.run_offsets(terms, entries // BLOCK_ENTRIES)
        return cls(
            vocabulary,
            n_entries,
            postings=terms * n_entries + entries,
            weights=weights,
            blocks_of_term=arrays.run_offsets(terms[block_offsets[:-1]]),
            postings_of_block=block_offsets,
            block_ranges=entries[block_offsets[:-1]] // BLOCK_ENTRIES,
            block_maxima=np.maximum.reduceat(weights, block_offsets[:-1]).astype(float),
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: int
    ) -> Iterator[Matches]:
        """Yield (query, entry, score) arrays for all matches at or above a positive threshold.

        Each query is the distinct ``terms`` (vocabulary indices) between consecutive ``offsets``.
        """
        n_blocks = np.diff(self.blocks_of_term)[terms]
        n_ranges = self.n_entries // BLOCK_ENTRIES + 1
        for chunk in arrays.chunk_slices(
            arrays.segment_sums(n_blocks, offsets) + n_ranges, BLOCKS_PER_STEP
        ):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            term_slice = slice(chunk_offsets[0], chunk_offsets[-1])
            blocks = arrays.concat_ranges(
                self.blocks_of_term[terms[term_slice]], n_blocks[term_slice]
            )
            search_ids = np.repeat(
                arrays.parent_indices(np.diff(chunk_offsets)) * n_ranges,
                n_blocks[term_slice],
            )
            search_ids += self.block_ranges[blocks]
            is_candidate = (
                np.bincount(search_ids, self.block_maxima[blocks]) >= threshold
            )
            candidates = np.flatnonzero(is_candidate[search_ids])
            for matched_ids, entries, scores in self._pivot(
                search_ids[candidates], blocks[candidates], threshold
            ):
                yield chunk.start + matched_ids // n_ranges, entries, scores

    def scores(self, terms: np.ndarray, offsets: np.ndarray, entry: int) -> np.ndarray:
        """Return each query's score for one entry, without applying a threshold."""
        lookup_keys = terms[offsets[0] : offsets[-1]] * self.n_entries + entry
        positions = np.minimum(
            np.searchsorted(self.postings, lookup_keys), len(self.postings) - 1
        )
        return arrays.segment_sums(
            self.weights[positions] * (self.postings[positions] == lookup_keys),
            offsets - offsets[0],
        )

    def _pivot(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[Matches]:
        """Run WAND for many (query, range) searches at once, with one cursor per block."""
        cursors = self.postings_of_block[blocks]
        while len(cursors):
            entries = self.postings[cursors] % self.n_entries
            order = np.argsort(search_ids * self.n_entries + entries, kind="stable")
            state = (search_ids, blocks, cursors, entries)
            search_ids, blocks, cursors, entries = (column[order] for column in state)
            runs = arrays.run_offsets(search_ids)
            run_starts = runs[:-1]
            run_ids = arrays.parent_indices(np.diff(runs))

            # The pivot is the first cursor where the cumulative block maxima reach the threshold.
            bounds = arrays.sizes_to_offsets(self.block_maxima[blocks])
            pivots = np.searchsorted(bounds, bounds[run_starts] + threshold) - 1
            has_pivot = pivots < runs[1:]
            pivot_entries = entries[np.minimum(pivots, runs[1:] - 1)]
            is_aligned = has_pivot & (entries[run_starts] == pivot_entries)
            scores = arrays.segment_sums(
                self.weights[cursors] * (entries == pivot_entries[run_ids]), runs
            )
            is_match = is_aligned & (scores >= threshold)
            yield search_ids[run_starts[is_match]], pivot_entries[is_match], scores[
                is_match
            ]

            is_active = has_pivot[run_ids]
            skips = (pivot_entries + is_aligned)[run_ids] - entries
            to_advance = np.flatnonzero(is_active & (skips > 0))
            seek_keys = self.postings[cursors[to_advance]] + skips[to_advance]
            cursors[to_advance] = np.searchsorted(self.postings, seek_keys)
            is_active &= cursors < self.postings_of_block[blocks + 1]
            search_ids = search_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
