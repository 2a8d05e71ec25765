"""Exact medians and median absolute deviations for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.ordering import with_running_totals
from erario.operators.skew import build_hot_key_predicate, lookup_join


def compute_medians(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Compute each key's exact ``median`` and ``n_values`` from cumulative value counts."""
    value_counts = df.groupBy(key, value.alias("value")).count()
    running_counts = with_running_totals(
        value_counts, [key], ["value"], n=F.col("count")
    )
    twice_running_count = 2 * F.col("n_running")
    n_values = F.col("n_total")
    lower = F.min(F.when(twice_running_count >= n_values, F.col("value")))
    upper = F.min(F.when(twice_running_count > n_values, F.col("value")))
    return running_counts.groupBy(key).agg(
        ((lower + upper) / 2).alias("median"), F.max(n_values).alias("n_values")
    )


def _with_sorted_median(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Add each key's ``n_values`` and median using a sort, which can spill; ``median()`` cannot."""
    ordered_window = Window.partitionBy(key).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "n_values": F.count("*").over(full_window),
        }
    )
    is_middle = F.abs(F.col("_place") - (F.col("n_values") + 1) / 2) < 1
    median = F.avg(F.when(is_middle, value)).over(Window.partitionBy(key))
    return ranked.withColumn(output_col, median).drop("_place")


def with_median_and_mad(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add each key's ``n_values``, ``median`` and median absolute deviation (``spread``).

    Keys and values must not be null. Non-skewed keys get all three from a single shuffle. Hot keys
    are aggregated to value counts and ranked in slices, so no task holds all of a hot key's rows.
    """
    abs_deviation = F.abs(F.col(value_col) - F.col("median"))

    def with_window_stats(subset: DataFrame) -> DataFrame:
        with_median = _with_sorted_median(subset, key, F.col(value_col), "median")
        return _with_sorted_median(with_median, key, abs_deviation, "spread")

    is_hot = build_hot_key_predicate(df, [key])
    if is_hot is None:
        return with_window_stats(df)
    hot_rows = df.filter(is_hot)
    hot_rows = lookup_join(
        hot_rows, compute_medians(hot_rows, key, F.col(value_col)), [key]
    )
    mad_by_key = compute_medians(hot_rows, key, abs_deviation).select(
        key, F.col("median").alias("spread")
    )
    return with_window_stats(df.filter(~is_hot)).unionByName(
        lookup_join(hot_rows, mad_by_key, [key])
    )
