"""Skew-resistant running totals, ranks and lags for groups of any size.

A window sorts each group in a single task. These operators range-partition the rows into slices,
apply the window to each (group, slice) pair, and propagate per-slice aggregates to the group's
later slices. Only groups that cross a slice boundary need these aggregates, so at most two
aggregate rows per slice are broadcast, regardless of the number of rows and groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from erario.operators.skew import build_hot_key_predicate
from erario.sources.workspace import materialize_and_aggregate

SLICE = "_slice"
GROUP_SLICE = "_piece"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class _SlicedRows:
    """Rows with slice and group-slice keys, materialized to pin the sampled range boundaries."""

    rows: DataFrame
    n_slices: int

    @classmethod
    def cut(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        return cls.store(df.repartitionByRange(*group_by, *order_by), group_by)

    @classmethod
    def store(cls, partitioned_df: DataFrame, group_by: Sequence[str]) -> Self:
        tagged_df = partitioned_df.withColumns(
            {SLICE: F.spark_partition_id(), "_whole": F.lit(True)}
        )
        materialized_df, max_slice_id = materialize_and_aggregate(
            tagged_df, F.max(SLICE)
        )
        group_slice_key = F.struct(
            F.struct("_whole", *group_by).alias("group"), F.col(SLICE).alias("slice")
        )
        return cls(
            materialized_df.withColumn(GROUP_SLICE, group_slice_key), max_slice_id + 1
        )

    def slice_per_task(self) -> DataFrame:
        """Repartition by slice ID for ``_within_slice_window``.

        Hash partitioning could assign several slices to the same task.
        """
        return self.rows.repartitionById(self.n_slices, SLICE)


def _within_slice_window(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(SLICE, GROUP_SLICE).orderBy(*order_by)


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy(f"{GROUP_SLICE}.group").orderBy(f"{GROUP_SLICE}.slice")


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _with_cross_slice_columns(
    df: DataFrame, slice_stats_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns computed over each group's per-slice aggregates; null for single-slice groups."""
    slice_count = F.count("*").over(_whole(_across_slices_window()))
    multi_slice_df = (
        slice_stats_df.withColumns({**columns, "_n_pieces": slice_count})
        .filter(F.col("_n_pieces") > 1)
        .select(GROUP_SLICE, *columns)
    )
    return df.join(F.broadcast(multi_slice_df), GROUP_SLICE, "left")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a global, 1-based row number column using a single shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = F.monotonically_increasing_id() % IDS_PER_PARTITION + 1
    sliced_df = _SlicedRows.store(
        sorted_df.withColumn(output_col, local_row_number), []
    ).rows
    slice_offset = F.sum("count").over(_cumulative_window(_across_slices_window(), -1))
    numbered_df = _with_cross_slice_columns(
        sliced_df, sliced_df.groupBy(GROUP_SLICE).count(), {"_before": slice_offset}
    )
    return numbered_df.select(
        (F.col(output_col) + F.zeroifnull("_before")).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add ``<name>_running`` and ``<name>_total`` for each named, non-null amount.

    ``<name>_running`` is the group's cumulative sum including the current row, and ``<name>_total``
    is the group total. An amount of 1 yields row numbers. ``order_by`` must have no ties within a
    group.
    """
    amount_cols = {f"_{name}": amount for name, amount in amounts.items()}
    sliced = _SlicedRows.cut(df.withColumns(amount_cols), group_by, order_by)
    slice_stats_df = sliced.rows.groupBy(GROUP_SLICE).agg(
        *(F.sum(column).alias(column) for column in amount_cols)
    )
    within_slice = _within_slice_window(*order_by)
    across_slices = _across_slices_window()

    cross_slice_cols, output_cols = {}, {}
    for name, column in zip(amounts, amount_cols):
        offset_col = f"{column}_before"
        total_col = f"{column}_total"
        cross_slice_cols[offset_col] = F.sum(column).over(
            _cumulative_window(across_slices, -1)
        )
        cross_slice_cols[total_col] = F.sum(column).over(_whole(across_slices))
        output_cols[f"{name}_running"] = F.sum(column).over(
            _cumulative_window(within_slice, 0)
        ) + F.zeroifnull(offset_col)
        output_cols[f"{name}_total"] = F.coalesce(
            total_col, F.sum(column).over(_whole(within_slice))
        )
    totals_df = _with_cross_slice_columns(
        sliced.slice_per_task(), slice_stats_df, cross_slice_cols
    ).withColumns(output_cols)
    return totals_df.select(*df.columns, *output_cols)


def with_descending_ranks(
    df: DataFrame, group_by: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending value. Ties share a rank, with gaps.

    ``id_col`` distinguishes tied rows, so even a very large tie is spread across many slices.
    """
    sliced = _SlicedRows.cut(df, group_by, [F.desc(value_col), id_col])
    slice_stats_df = (
        sliced.rows.groupBy(GROUP_SLICE, value_col)
        .count()
        .groupBy(GROUP_SLICE)
        .agg(
            F.sum("count").alias("n"),
            F.min(value_col).alias("lowest"),
            F.min_by("count", value_col).alias("n_lowest"),
        )
    )
    across_slices = _across_slices_window()
    tie_window = Window.partitionBy(f"{GROUP_SLICE}.group", "lowest")
    slice_stats_df = slice_stats_df.withColumn(
        "above_lowest",
        F.sum("n").over(_cumulative_window(across_slices, 0)) - F.col("n_lowest"),
    ).withColumn("above_lowest", F.min("above_lowest").over(tie_window))
    cross_slice_cols = {
        "_before": F.sum("n").over(_cumulative_window(across_slices, -1)),
        "_open_value": F.lag("lowest").over(across_slices),
        "_open_rank": F.lag("above_lowest").over(across_slices) + 1,
    }
    local_rank = F.rank().over(_within_slice_window(F.desc(value_col))).cast("bigint")
    continues_tie = F.col(value_col) == F.col("_open_value")
    rank = F.when(continues_tie, F.col("_open_rank")).otherwise(
        local_rank + F.zeroifnull("_before")
    )
    ranked_df = _with_cross_slice_columns(
        sliced.slice_per_task(), slice_stats_df, cross_slice_cols
    )
    return ranked_df.select(*df.columns, rank.alias(output_col))


def with_predecessor(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` columns; null for each group's first row.

    Tied rows must be exact duplicates and are deduplicated. Only hot groups are sliced. The rest
    use a regular window, which detects duplicates by comparing each sort key with the previous one.
    """
    sort_key = F.struct(*order_by)

    def lag_and_deduplicate(subset_df: DataFrame) -> DataFrame:
        previous_key = F.lag(sort_key).over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        return subset_df.withColumn(output_col, previous_key).filter(
            ~sort_key.eqNullSafe(F.col(output_col))
        )

    is_hot = build_hot_key_predicate(df, group_by)
    if is_hot is None:
        return lag_and_deduplicate(df)

    sliced = _SlicedRows.cut(df.filter(is_hot).distinct(), group_by, order_by)
    slice_stats_df = sliced.rows.groupBy(GROUP_SLICE).agg(F.max(sort_key).alias("last"))
    cross_slice_cols = {"_last": F.lag("last").over(_across_slices_window())}
    previous_key = F.coalesce(
        F.lag(sort_key).over(_within_slice_window(*order_by)), "_last"
    ).alias(output_col)
    hot_df = _with_cross_slice_columns(
        sliced.slice_per_task(), slice_stats_df, cross_slice_cols
    ).select(*df.columns, previous_key)
    return lag_and_deduplicate(df.filter(~is_hot)).unionByName(hot_df)
