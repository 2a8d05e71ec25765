"""Near-duplicate detection with SimHash, comparing fingerprints on bit planes.

When split into parts, fingerprints within Hamming distance ``radius`` differ in at most ``radius``
parts. Each distinct fingerprint is therefore bucketed by every combination of all but ``radius``
parts and compared only within those buckets, with no false negatives. Buckets are grouped into
cells, each processed by one UDF call. A cell made too large by a skewed bucket is split into
slices, and each pair of slices is compared in its own tile. A tile returns a spanning forest of
its matches rather than the full edge list.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays, batches, bit_planes
from erario.llm.text import SPACE, TextBuffer, WordSpans
from erario.operators.graphs import find_connected_components
from erario.operators.projection import unique_column_name
from erario.operators.skew import lookup_join, salted_join
from erario.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_and_aggregate,
)

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ENTRIES = 1 << 16
# Buckets are subdivided until they hold about this many entries or would exceed MAX_TABLES.
BUCKET_ENTRIES = 256
MAX_TABLES = 64


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` of the bits set in over half of the text's shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by a space and hashed with XXH64. A text
    with too few words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_texts(texts):
        words = WordSpans.of(TextBuffer.of(texts).ascii_lower())
        buffer = words.texts.data.copy()
        buffer[words.ends] = SPACE
        normalized = buffer[
            arrays.span_mask(words.starts, words.ends + 1, len(buffer))
        ].tobytes()
        byte_offsets = arrays.sizes_to_offsets(words.ends - words.starts + 1)
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(widths, words.counts - widths + 1, 0)
        first_words = arrays.concat_ranges(words.offsets[:-1], n_shingles)
        starts = byte_offsets[first_words]
        ends = byte_offsets[first_words + np.repeat(widths, n_shingles)] - 1
        hash_fn = xxhash.xxh64_intdigest
        spans = zip(starts.tolist(), ends.tolist())
        hashes = np.array(
            [hash_fn(normalized[start:end], SEED) for start, end in spans], "<u8"
        )
        bit_counts = arrays.bit_counts(hashes.view(np.uint8).reshape(-1, 8), n_shingles)
        return [
            np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
                "<i8"
            )
        ]

    text = F.col("text").cast("string")
    return batches.with_computed(docs, [text], fingerprint_texts, "fingerprint long")


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null texts and texts
    without words share fingerprint 0. Rows with null ids are linked as usual, and a cluster of
    only such rows has a null ``component_id``. Sharing an id does not by itself link rows.
    All other columns are dropped.
    """
    members, n_rows = _assign_classes(docs, shingle_words, max_distance)
    component_ids = members.groupBy("class").agg(F.min("key.id").alias("component_id"))
    return _skew_aware_join(members, n_rows, component_ids, "class").select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``near_duplicate_classes``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and exact duplicates are reduced to one row.
    """
    members, n_rows = _assign_classes(docs, shingle_words, max_distance)
    key_counts = members.groupBy("class", "key").count()
    sort_key = F.struct(F.col("key.id").isNull(), "key")
    representatives = (
        members.groupBy("class")
        .agg(F.min_by("key", sort_key).alias("winner"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    # Keys to drop, plus retained keys that still need exact deduplication.
    decisions, n_duplicate_keys = materialize_and_aggregate(
        _skew_aware_join(key_counts, n_rows, representatives, "class", "inner")
        .withColumn("stays", F.col("key") == F.col("winner"))
        .filter(~F.col("stays") | (F.col("count") > 1))
        .select("key", "stays"),
        F.count_if("stays"),
    )
    keep_col = unique_column_name(docs, "stays")
    flagged = batches.join_lookup(docs, batches.document_key(), decisions, keep_col)
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if n_duplicate_keys:
        deduplicated = deduplicated.union(
            flagged.filter(F.col(keep_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_col)


def _assign_classes(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, int]:
    """Return each row's ``key``, ``fingerprint`` and ``class``, along with the row count."""
    keyed = docs.select(batches.document_key().alias("key"), "text")
    checkpointer = IterationCheckpointer()
    fingerprints = with_fingerprints(keyed, shingle_words).drop("text")
    checkpointed, n_rows = checkpointer.store_and_measure(fingerprints, F.count("*"))
    joined = _skew_aware_join(
        checkpointed,
        n_rows,
        cluster_fingerprints(checkpointed, max_distance),
        "fingerprint",
    )
    return (
        checkpointer.store(
            joined.withColumn("class", F.coalesce("class", "fingerprint"))
        ),
        n_rows,
    )


def _skew_aware_join(
    df: DataFrame, n_rows: int, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Salt the join to spread a large group of duplicates, even one stored in a single file."""
    return salted_join(df, lookup, [on], how, n_rows=n_rows, spread_by=["key"])


def cluster_fingerprints(
    df: DataFrame, radius: int, tile_entries: int = TILE_ENTRIES
) -> DataFrame:
    """Map each ``fingerprint`` connected to a smaller one to its cluster's minimum, as ``class``."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    fingerprints, n_fingerprints = materialize_and_aggregate(
        df.select("fingerprint").distinct(), F.count("*")
    )
    masks = build_table_masks(n_fingerprints, radius)
    n_cells = 2 * n_fingerprints * len(masks) // tile_entries + 1
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.withColumn(
        "bucket", F.explode(F.array(*buckets))
    ).withColumn("cell", F.pmod("bucket", F.lit(n_cells)))
    oversized_cells = (
        entries.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_entries).alias("n_slices"))
        .filter(F.col("n_slices") > 1)
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    tiles = (
        lookup_join(entries, oversized_cells, ["cell"])
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), n_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("n_slices", "other")
    )

    def cluster_tile(key, tile):
        return _build_spanning_forest(tile, key[1].as_py(), key[2].as_py(), radius)

    forest = tiles.groupBy("cell", "low", "high").applyInArrow(
        cluster_tile, "leaf long, root long"
    )
    endpoints = F.explode(F.array("leaf", "root")).alias("fingerprint")
    edges = materialize(forest.select(endpoints, "root").distinct())
    return find_connected_components(edges, "fingerprint", "root", "class")


def build_table_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match on at least one."""
    n_parts = radius + 1
    while (
        n_fingerprints >> (64 * (n_parts - radius) // n_parts) > BUCKET_ENTRIES
        and math.comb(n_parts + 1, radius) <= MAX_TABLES
    ):
        n_parts += 1
    part_masks = [
        sum(1 << bit for bit in range(first_bit, 64, n_parts))
        for first_bit in range(n_parts)
    ]
    masks = [sum(subset) for subset in combinations(part_masks, n_parts - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forest(
    tile: pa.Table, low_slice: int, high_slice: int, radius: int
) -> pa.Table:
    """Build a spanning forest of the per-bucket matches within one slice or between two."""
    tile = tile.sort_by([("bucket", "ascending"), ("slice", "ascending")])
    fingerprints, buckets, slices = (
        tile[name].to_numpy() for name in ("fingerprint", "bucket", "slice")
    )
    bucket_ends, slice_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            arrays.run_offsets(buckets),
            arrays.run_offsets(buckets, slices),
        )
    )
    candidate_starts = (
        np.arange(1, len(fingerprints) + 1) if low_slice == high_slice else slice_ends
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in bit_planes.find_pairs_within_radius(
        fingerprints.view(np.uint64), candidate_starts, bucket_ends, radius
    ):
        roots = _union_components(roots, node_ids[left], node_ids[right])
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"leaf": nodes[leaves], "root": nodes[roots[leaves]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges by union-find with pointer jumping and return each node's component minimum."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
