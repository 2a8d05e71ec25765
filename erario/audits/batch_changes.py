"""Detect changes between consecutive batches for the same year.

Instead of joining each batch to the previous one, each row is emitted twice: as new in its own
batch and as old in the next. A single aggregation then compares all consecutive pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.batch_names import is_batch
from erario.functions.money import as_double, exact_sum, sum_or_zero, cents_sort_key
from erario.operators.skew import lookup_join
from erario.plans import cleaning
from erario.plans.batch_order import with_adjacent_batches, get_yearly_batches

COMPARISON_KEYS = ("file_name", "previous_file")


def _assign_batch_pairs(df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Emit each row for comparison with the previous batch and, flagged ``is_old``, the next."""
    comparisons = [
        F.struct(
            F.col(newer_col).alias("file_name"),
            F.col(older_col).alias("previous_file"),
            F.lit(older_col == "file_name").alias("is_old"),
        )
        for newer_col, older_col in (
            ("file_name", "previous_file"),
            ("next_file", "file_name"),
        )
    ]
    value_cols = [name for name in df.columns if name != "file_name"]
    return (
        lookup_join(
            df,
            with_adjacent_batches(get_yearly_batches(bronze)),
            ["file_name"],
            "inner",
        )
        .select(F.inline(F.array(*comparisons)), *value_cols)
        .filter(F.col("file_name").isNotNull())
    )


def find_restatements(bronze: DataFrame) -> DataFrame:
    """Find agencies whose cleaned total was added, removed or restated since the previous batch."""
    totals = (
        cleaning.clean(bronze.filter(is_batch()), by=["file_name"])
        .groupBy("file_name", "orgao")
        .agg(exact_sum("pago").alias("total"))
    )
    old = F.col("old")
    new = F.col("new")
    is_old = F.col("is_old")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("restated")
    )
    return (
        _assign_batch_pairs(totals, bronze)
        .filter(F.col("previous_file").isNotNull())
        .groupBy("file_name", "orgao")
        .agg(
            F.max(F.when(is_old, F.col("total"))).alias("old"),
            F.max(F.when(~is_old, F.col("total"))).alias("new"),
        )
        .filter(
            old.isNull() | new.isNull() | (cents_sort_key(old) != cents_sort_key(new))
        )
        .select(
            "file_name",
            "orgao",
            change_kind.alias("change_kind"),
            as_double(old).alias("old_total"),
            as_double(new).alias("new_total"),
        )
    )


def count_raw_differences(bronze: DataFrame) -> DataFrame:
    """Count raw rows added and removed since the previous batch, including duplicates."""
    count_delta = F.col("surplus")
    return (
        _assign_batch_pairs(bronze, bronze)
        .groupBy(*COMPARISON_KEYS, *schemas.RAW_COLUMNS)
        .agg(F.sum(F.when(F.col("is_old"), -1).otherwise(1)).alias("surplus"))
        .groupBy(*COMPARISON_KEYS)
        .agg(
            sum_or_zero(F.when(count_delta > 0, count_delta)).alias("rows_added"),
            sum_or_zero(F.when(count_delta < 0, -count_delta)).alias("rows_removed"),
            F.every(count_delta == 0).alias("is_unchanged"),
        )
    )
