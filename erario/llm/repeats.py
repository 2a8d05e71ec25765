"""Two corpus-wide lookups that shards use to detect repeated text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm import arrays
from erario.llm.parcels import Inbox, Post

# Each destination's key space is about 1,000 times the number of words in a shard.
KEY_BITS = 30
INDEXED, TWICE = 2, 1


@dataclass(frozen=True)
class AnchorIndex:
    """Finds hashes that are indexed in any shard and occur at least twice in the corpus.

    Hashes are truncated for the shuffle, giving about 0.1% false positives but no false negatives.
    """

    post: Post

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.post.n << KEY_BITS)).view(np.int64)

    def probe(
        self, sender: int, hashes: np.ndarray, is_indexed: np.ndarray | bool
    ) -> pa.Table:
        """Build messages that look up every hash and add the flagged ones to the index."""
        records = self._combine(self._keys(hashes) << 2 | is_indexed * INDEXED)
        return self.post.pack("probes", sender, records >> KEY_BITS + 2, records)

    def answer(self, messages: DataFrame) -> DataFrame:
        """Match probes against the index and route the hits back to each sender."""

        def combine(_, records):
            combined = self._combine(records)
            return combined >> KEY_BITS + 2, combined

        def match_anchors(inbox):
            senders, records = inbox.read("probes", 1)
            combined = self._combine(records)
            keys = records >> 2
            local_hits = combined[combined & 3 == INDEXED | TWICE] >> 2
            is_hit = (
                arrays.find_indices(
                    keys, np.append(local_hits, inbox.read("hits", 1)[1])
                )
                >= 0
            )
            return [inbox.reply("hits", senders[is_hit], keys[is_hit])]

        return self.post.ask(messages, ["probes"], combine, match_anchors)

    def hits(self, inbox: Inbox, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the probed hashes that matched."""
        return arrays.find_indices(self._keys(hashes), inbox.read("hits", 1)[1]) >= 0

    @staticmethod
    def _combine(records: np.ndarray) -> np.ndarray:
        """Merge records into one per key, in ascending order, and flag repeated keys."""
        records = np.sort(records)
        offsets = arrays.run_offsets(records >> 2)
        return (
            np.bitwise_or.reduceat(records, offsets[:-1])
            | (np.diff(offsets) > 1) * TWICE
        )


@dataclass(frozen=True)
class PairMinAggregator:
    """Computes the minimum value per key pair over all positions in all shards.

    Each shard supplies one value per position, and its values must be non-decreasing.
    """

    post: Post

    def submit(
        self,
        sender: int,
        positions: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
        values: np.ndarray,
    ) -> list[pa.Table]:
        """Build messages that send only each pair's first occurrence. Positions must be ascending."""
        digests = arrays.hash_with_tags(arrays.mix64(first.view(np.uint64)), second)
        first_seen = arrays.first_occurrence_indices(digests)
        is_duplicate = (first[first_seen] == first) & (second[first_seen] == second)
        is_duplicate &= first_seen != np.arange(len(first_seen))
        unique_idx = np.flatnonzero(~is_duplicate)
        unique_pos = positions[unique_idx]
        destinations = digests[unique_idx] % np.uint64(self.post.n)
        pack = self.post.pack
        return [
            pack(
                "pairs",
                sender,
                destinations,
                first[unique_idx],
                second[unique_idx],
                unique_pos,
                values[unique_pos],
            ),
            pack(
                "followers",
                sender,
                sender,
                positions[is_duplicate],
                positions[first_seen[is_duplicate]],
            ),
        ]

    def answer(self, messages: DataFrame, *passthrough_topics: str) -> DataFrame:
        """Sort the pairs and route each shared pair's minimum value back to its senders.

        A relay submits its distinct pairs like a shard, using their ranks as positions.
        """

        def combine(destinations, first, second, _, values):
            order, offsets, min_values = _sort_and_group_pairs(first, second, values)
            unique_idx = order[offsets[:-1]]
            return (
                destinations[unique_idx],
                first[unique_idx],
                second[unique_idx],
                np.arange(len(unique_idx)),
                min_values,
            )

        def sort_pairs(inbox):
            senders, first, second, positions, values = inbox.read("pairs", 4)
            order, offsets, min_values = _sort_and_group_pairs(first, second, values)
            ranks = np.empty_like(order)
            is_shared = np.diff(offsets) > 1
            ranks[order] = arrays.parent_indices(np.diff(offsets))
            _, reply_ranks, reply_values = inbox.read("least", 2)
            min_values[reply_ranks], is_shared[reply_ranks] = reply_values, True
            shared_idx = np.flatnonzero(is_shared[ranks])
            replies = inbox.reply(
                "least",
                senders[shared_idx],
                positions[shared_idx],
                min_values[ranks[shared_idx]],
            )
            return [replies, inbox.about("followers", *passthrough_topics)]

        return self.post.ask(messages, ["pairs"], combine, sort_pairs)

    @staticmethod
    def outcome(inbox: Inbox, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per position, its pair's minimum value and whether the pair occurs elsewhere."""
        _, duplicate_positions, first_positions = inbox.read("followers", 2)
        _, reply_positions, reply_values = inbox.read("least", 2)
        min_values = values.copy()
        is_shared = np.zeros(len(values), bool)
        min_values[reply_positions] = reply_values
        min_values[duplicate_positions] = min_values[first_positions]
        is_shared[reply_positions] = is_shared[duplicate_positions] = is_shared[
            first_positions
        ] = True
        return min_values, is_shared


def _sort_and_group_pairs(
    first: np.ndarray, second: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs' sort order, the group offsets in it, and each group's minimum value."""
    order = np.lexsort((second, first))
    offsets = arrays.run_offsets(first[order], second[order])
    return order, offsets, np.minimum.reduceat(values[order], offsets[:-1])
