"""Length bucketing that minimizes padding, with a fixed token budget per batch."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.llm import arrays
from erario.operators.ordering import with_row_numbers
from erario.sources.datasets import create_local_df
from erario.sources.workspace import materialize

BUCKET_SCHEMA = (
    "bucket int, bucket_length long, batch_size long, first_row long, first_batch long"
)


@dataclass(frozen=True)
class Bucket:
    """A group of sequences padded to the same length, with its starting row and batch offsets."""

    number: int
    length: int
    batch_size: int
    first_row: int
    first_batch: int


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Find up to ``n_buckets`` bucket boundaries that minimize padding, by dynamic programming.

    ``cost[k, j]`` is the minimum padded token count for the ``j`` shortest lengths in at most ``k``
    buckets. The last bucket starts after some ``i`` and pads to the ``j``-th length. Ties are
    broken in favor of the widest last bucket.
    """
    lengths = sorted(histogram)
    prefix_sums = arrays.sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    cost = np.full((n_buckets + 1, len(lengths) + 1), 1 << 62)
    cost[:, 0] = 0
    best_split = np.zeros_like(cost)
    for j, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :j] + (prefix_sums[j] - prefix_sums[:j]) * length
        best_split[1:, j] = candidate_costs.argmin(axis=1)
        cost[1:, j] = candidate_costs[np.arange(n_buckets), best_split[1:, j]]
    boundaries, j = [], len(lengths)
    while j:
        boundaries.append(lengths[j - 1])
        j = best_split[n_buckets + 1 - len(boundaries), j]
    return boundaries[::-1]


def plan_buckets(
    histogram: Mapping[int, int], n_buckets: int, token_budget: int
) -> dict[int, Bucket]:
    """Map each sequence length in the histogram to its bucket."""
    plan, min_length, first_row, first_batch = {}, 1, 0, 0
    for bucket_id, boundary in enumerate(optimal_boundaries(histogram, n_buckets)):
        bucket = Bucket(
            bucket_id, boundary, token_budget // boundary, first_row, first_batch
        )
        lengths = [
            length for length in range(min_length, boundary + 1) if length in histogram
        ]
        plan |= dict.fromkeys(lengths, bucket)
        n_rows = sum(histogram[length] for length in lengths)
        min_length, first_row = boundary + 1, first_row + n_rows
        first_batch += -(-n_rows // bucket.batch_size)
    return plan


def pack(
    docs: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents to padded batches, given their ``doc_id`` and ``n_tokens`` columns.

    Documents are split into sequences of at most ``max_length`` tokens, so nothing is truncated.
    Returns one row per sequence with ``doc_id``, ``piece``, ``token_offset``, ``n_tokens``,
    ``bucket``, ``bucket_length``, ``padding``, ``batch_id`` and ``slot``. A batch holds as many
    padded sequences from one bucket as fit in ``token_budget``; only a bucket's last batch may be
    partial. Within a bucket, sequences are ordered pseudo-randomly by a hash of their ID.

    A document with a null or non-positive token count produces one row with 0 tokens and a null
    bucket and batch. Duplicate rows and null IDs are packed normally. Other columns are dropped,
    and empty input returns no rows. Only the length histogram (at most ``max_length`` rows) is
    collected to the driver.
    """
    if not (1 <= max_length <= token_budget and n_buckets >= 1):
        raise ValueError(
            "a batch must have room for the longest sequence, in at least one bucket"
        )
    token_counts = materialize(
        docs.select("doc_id", F.greatest("n_tokens", F.lit(0)).alias("total"))
    )
    last_piece = F.expr(f"greatest(total - 1, 0) div {max_length}")
    offset = F.col("piece") * max_length
    sequences = token_counts.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        offset.alias("token_offset"),
        F.least(F.col("total") - offset, F.lit(max_length)).alias("n_tokens"),
    )
    non_empty = sequences.filter(F.col("n_tokens") > 0)
    plan = plan_buckets(
        dict(non_empty.groupBy("n_tokens").count().collect()), n_buckets, token_budget
    )
    rows = [(length, *astuple(bucket)) for length, bucket in plan.items()]
    buckets = create_local_df(
        docs.sparkSession, rows, StructType.fromDDL(f"n_tokens long, {BUCKET_SCHEMA}")
    )

    sort_keys = ["bucket", F.xxhash64("doc_id", "piece"), "doc_id", "piece", "n_tokens"]
    numbered = with_row_numbers(
        non_empty.join(F.broadcast(buckets), "n_tokens"), sort_keys, "row"
    )
    batched = numbered.withColumn(
        "place", F.col("row") - 1 - F.col("first_row")
    ).select(
        *sequences.columns,
        "bucket",
        "bucket_length",
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        F.expr("first_batch + place div batch_size").alias("batch_id"),
        (F.col("place") % F.col("batch_size")).alias("slot"),
    )
    return batched.unionByName(
        sequences.filter(F.col("n_tokens") == 0), allowMissingColumns=True
    )
