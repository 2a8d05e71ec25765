"""An exact edit-distance similarity join that avoids comparing all pairs.

If a target is split into ``max_edits + 1`` segments, any matching probe contains one of them
unchanged, at nearly the same position (Li et al., "Pass-Join", 2011). Texts that share such a
segment form a bucket. Names often share whole phrases, so a bucket may still be oversized; in that
case the shared segment is removed and the bucket is split recursively on the remaining text. Later
splits are placed where the bucket's targets differ, so a common stem adds no iterations. Texts are
shuffled as ids, and only rows in oversized buckets carry their remaining text.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.projection import with_columns_once
from erario.operators.skew import SideTable, lookup_join
from erario.sources.workspace import materialize

TARGETS_PER_BUCKET = 64


def find_similar_pairs(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    bucket_size: int = TARGETS_PER_BUCKET,
) -> DataFrame:
    """Return all (``probe``, ``target``) pairs within ``max_edits``, with the distance as ``edits``.

    Both inputs must have a ``text`` column of distinct values. ``bucket_size`` trades comparisons
    against iterations and has no effect on the result.
    """
    candidates = reduce(
        DataFrame.union,
        _generate_candidate_pairs(probes, targets, max_edits, bucket_size),
    )
    pairs = candidates.distinct()
    for side, texts in (("probe", probes), ("target", targets)):
        text_lookup = texts.select(
            F.xxhash64("text").alias(f"{side}_id"), F.col("text").alias(side)
        )
        pairs = pairs.join(text_lookup, f"{side}_id").drop(f"{side}_id")
    edits = F.levenshtein("probe", "target", max_edits)
    return with_columns_once(pairs, {"edits": edits}).filter(F.col("edits") >= 0)


def _generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield each iteration's candidate id pairs, from the buckets that need no further split."""
    n_segments = max_edits + 1
    even_boundaries = F.array(
        *(F.floor(i * F.col("width") / n_segments) for i in range(1, n_segments))
    )
    probes = _explode_target_lengths(probes, max_edits).withColumn(
        "cuts", even_boundaries
    )
    targets = _explode_target_lengths(targets, 0).withColumn("cuts", even_boundaries)
    while True:
        probes = _split_buckets(probes, max_edits, may_shift=True)
        targets = _split_buckets(targets, max_edits, may_shift=False)
        bucket_counts = targets.groupBy("bucket").count()
        oversized = SideTable.store(
            bucket_counts.filter(F.col("count") > bucket_size).select("bucket")
        )
        if not oversized.is_empty:
            targets_to_split = lookup_join(targets, oversized, ["bucket"], "left_semi")
            oversized = SideTable.store(
                _compute_segment_boundaries(targets_to_split, n_segments)
            )
        if oversized.is_empty:
            yield _join_on_bucket(probes, targets, max_edits)
            return
        targets_to_join = lookup_join(targets, oversized, ["bucket"], "left_anti")
        yield _join_on_bucket(probes, targets_to_join, max_edits)
        probes = materialize(
            lookup_join(probes, oversized, ["bucket"], "inner").distinct()
        )
        targets = materialize(lookup_join(targets, oversized, ["bucket"], "inner"))


def _compute_segment_boundaries(targets: DataFrame, n_segments: int) -> DataFrame:
    """Compute per-bucket ``cuts`` that balance the targets' character entropy across segments.

    Each segment gets at least one position where targets differ, so every new bucket is smaller.
    Buckets with too few such positions are omitted, as their targets are all close to each other.
    """
    count = F.col("count")
    entropy = F.col("variety")
    bucket_window = Window.partitionBy("bucket")
    cumulative_entropy = (
        F.sum(entropy).over(bucket_window.orderBy("place")) - entropy / 2
    )
    varying_positions = (
        targets.select(
            "bucket", F.posexplode(F.split("rest", "")).alias("place", "letter")
        )
        .groupBy("bucket", "place", "letter")
        .count()
        .groupBy("bucket", "place")
        .agg(
            F.ln(F.sum(count) ** 2 / F.sum(count**2)).alias("variety"),
            F.count("*").alias("n_letters"),
        )
        .filter(F.col("n_letters") > 1)
        .withColumn(
            "segment",
            n_segments * cumulative_entropy / F.sum(entropy).over(bucket_window),
        )
    )
    positions = F.array_sort(F.collect_list("place"))
    start_index = F.lit(0)
    boundaries = []
    for segment in range(1, n_segments):
        ideal_index = F.greatest(
            F.count_if(F.col("segment") < segment), start_index + 1
        )
        start_index = F.least(ideal_index, F.count("*") - (n_segments - segment)).cast(
            "int"
        )
        boundaries.append(F.get(positions, start_index))
    buckets = varying_positions.groupBy("bucket").agg(
        F.array(*boundaries).alias("cuts"), F.count("*").alias("n")
    )
    return buckets.filter(F.col("n") >= n_segments).drop("n")


def _letter_parity_mask() -> Column:
    """Return a bitmask of the letters with an odd count. One edit flips at most two bits."""

    def flip_bit(mask: Column, letter: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 64
        )
        return mask.bitwiseXOR(bit)

    return F.aggregate(
        F.array_remove(F.split("text", ""), ""), F.lit(0).cast("bigint"), flip_bit
    )


def _explode_target_lengths(texts: DataFrame, max_length_diff: int) -> DataFrame:
    """Explode each text into one row per length (``width``) that a matching target may have."""
    length = F.length("text")
    widths = F.explode(
        F.sequence(
            F.greatest(length - max_length_diff, F.lit(0)), length + max_length_diff
        )
    )
    return (
        texts.select(
            "text",
            F.xxhash64("text").alias("id"),
            _letter_parity_mask().alias("letters"),
        )
        .withColumn("width", widths)
        .withColumns({"bucket": F.xxhash64("width"), "rest": F.col("text")})
    )


def _split_buckets(rows: DataFrame, max_edits: int, may_shift: bool) -> DataFrame:
    """Explode on the segments between ``cuts``, moving each from ``rest`` into the bucket key.

    ``width`` is the length of a target's ``rest``. In a match, some unchanged segment n has at most
    n edits before it and the remainder after it, which bounds how far it can shift in a probe.
    """
    n_segments = max_edits + 1
    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(n_segments)
        for shift in (range(-segment, segment + 1) if may_shift else [0])
    ]
    rest, width, segment, shift = (
        F.col(name) for name in ("rest", "width", "segment", "shift")
    )
    offset = F.get("edges", segment)
    size = F.get("edges", segment + 1) - offset
    start = offset + shift
    boundaries = F.concat(
        F.array(F.lit(0)), F.col("cuts").cast("array<int>"), F.array(width)
    )
    return (
        rows.withColumns({"length": F.length(rest), "edges": boundaries})
        .select("*", F.inline(F.array(*segment_shifts)))
        .filter(F.abs(F.col("length") - width - shift) <= max_edits - segment)
        .filter((start >= 0) & (start + size <= F.col("length")))
        .select(
            "id",
            "letters",
            F.overlay(rest, F.lit(""), start + 1, size).alias("rest"),
            (width - size).alias("width"),
            F.xxhash64("bucket", segment, rest.substr(start + 1, size)).alias("bucket"),
        )
    )


def _join_on_bucket(probes: DataFrame, targets: DataFrame, max_edits: int) -> DataFrame:
    """Return the id pairs that share a bucket and pass the letter-parity filter."""
    probes = probes.select("bucket", F.col("id").alias("probe_id"), "letters")
    targets = targets.select("bucket", "id", "letters").toDF(
        "bucket", "target_id", "own"
    )
    hamming_distance = F.bit_count(F.col("letters").bitwiseXOR(F.col("own")))
    pairs = lookup_join(probes, targets, ["bucket"], "inner").filter(
        hamming_distance <= 2 * max_edits
    )
    return pairs.select("probe_id", "target_id")
