"""Profiling of bronze files and audits of how cleaning affects them."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import batch_names
from erario.functions.money import (
    as_double,
    exact_subtract,
    exact_sum,
    is_well_formed,
    lenient_amount,
    total,
)
from erario.functions.names import NORMALIZE_SQL_FUNCTION, register_sql_functions
from erario.functions.sketches import distinct_sketch
from erario.plans import cleaning
from erario.sources.workspace import materialize_and_aggregate

log = logging.getLogger(__name__)

# A single dot followed by one or two digits cannot be a thousands separator.
POINT_DECIMAL_PATTERN = r"\A *-?[0-9]+\.[0-9]{1,2} *\z"


def catalog(bronze: DataFrame) -> DataFrame:
    """Return one row per file with its row count, file name metadata and latest-batch flags."""
    file_counts = bronze.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    saved_at = batch_names.saved_at()
    file_metadata = file_counts.withColumns(
        {
            "is_batch": batch_names.is_batch(),
            "batch_year": F.when(saved_at.isNotNull(), batch_names.batch_year()),
            "saved_at": saved_at,
        }
    )

    def is_latest_in(partition_col: str) -> Column:
        return F.col("file_name") == F.max("file_name").over(
            Window.partitionBy(partition_col)
        )

    return file_metadata.withColumns(
        {
            "is_latest": F.col("is_batch") & is_latest_in("is_batch"),
            "is_latest_of_year": F.col("batch_year").isNotNull()
            & is_latest_in("batch_year"),
        }
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute the null count, max length and approximate distinct count per file and column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("n_distinct"),
        )
        for name in schemas.RAW_COLUMNS
    ]
    per_file = bronze.groupBy("file_name").agg(F.array(*profiles).alias("profiles"))
    return per_file.select("file_name", F.inline("profiles"))


def count_spellings(bronze: DataFrame) -> DataFrame:
    """Count the raw spellings and rows for each normalized agency name."""
    register_sql_functions(bronze.sparkSession)
    return (
        bronze.filter(F.col("orgao").isNotNull())
        .groupBy("orgao")
        .count()
        .withColumn("orgao", F.call_function(NORMALIZE_SQL_FUNCTION, "orgao"))
        .groupBy("orgao")
        .agg(F.count("*").alias("n_spellings"), F.sum("count").alias("n_rows"))
    )


def find_malformed_amounts(bronze: DataFrame) -> DataFrame:
    """Find malformed amount strings and the values they are parsed to during cleaning."""
    return (
        bronze.unpivot([], list(schemas.AMOUNTS), "column_name", "raw_text")
        .filter(~is_well_formed("raw_text"))
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("lenient_value", lenient_amount("raw_text"))
    )


def find_inflated_amounts(bronze: DataFrame) -> DataFrame:
    """Compute silver's overstatement per batch and column from parsing ``1234.56`` as 123456.

    Only rows that pass cleaning are included, and duplicates are counted once.
    """
    intended_amounts = {
        name: F.when(
            ~text.contains(",") & text.rlike(POINT_DECIMAL_PATTERN), text.cast("double")
        )
        for name, text in zip(schemas.AMOUNTS, map(F.col, schemas.AMOUNTS))
    }
    candidates = bronze.filter(
        batch_names.is_batch() & F.coalesce(*intended_amounts.values()).isNotNull()
    )
    typed = cleaning.cast_to_silver(
        candidates, "file_name", F.array(*intended_amounts.values()).alias("meant")
    )
    comparisons = (
        F.struct(
            F.lit(name), F.col(name).alias("as_read"), F.min(F.col("meant")[index])
        )
        for index, name in enumerate(intended_amounts)
    )
    parsed_total = exact_sum("as_read")
    intended_total = exact_sum("as_meant")
    return (
        typed.filter(cleaning.is_complete())
        .groupBy("file_name", *schemas.SILVER.names)
        .agg(F.array(*comparisons).alias("readings"))
        .select(
            "file_name",
            F.inline("readings").alias("column_name", "as_read", "as_meant"),
        )
        .filter(F.col("as_meant").isNotNull())
        .groupBy("file_name", "column_name")
        .agg(
            F.count("*").alias("n_misread"),
            as_double(parsed_total).alias("total_as_read"),
            as_double(intended_total).alias("total_as_meant"),
            as_double(exact_subtract(parsed_total, intended_total)).alias("overstated"),
        )
    )


def _count_rows_by_batch(bronze: DataFrame) -> DataFrame:
    return cleaning.count_distinct_rows(
        bronze.filter(batch_names.is_batch()), by=["file_name"]
    )


def cleaning_counts(bronze: DataFrame) -> DataFrame:
    """Count the rows read, dropped and kept per batch, and warn if any are dropped for nulls."""
    counts = (
        _count_rows_by_batch(bronze)
        .groupBy("file_name")
        .agg(*cleaning.row_count_aggregates())
    )
    counts, n_null_removed = materialize_and_aggregate(counts, F.sum("null_removed"))
    if n_null_removed:
        log.warning(
            "cleaning removes %d rows that lack an agency or an amount", n_null_removed
        )
    return counts


def reconcile_payments(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reconcile each batch's paid total with its fact total, itemizing the differences.

    NaN and infinities propagate as in double arithmetic, and NaN is treated as positive.
    """
    paid = F.col("pago")
    copies = F.col("copies")
    is_kept = F.col("is_kept")
    aggregates = {
        "bronze_total": exact_sum(paid, copies),
        "lost_to_nulls": exact_sum(F.when(~is_kept, paid), copies),
        "lost_to_repeats": exact_sum(F.when(is_kept & (copies > 1), paid), copies - 1),
        "non_positive": exact_sum(F.when(is_kept & (paid <= 0), paid)),
    }
    staged_total = exact_sum(F.when(is_kept & (paid > 0), paid)).alias("staged")
    lookup_counts = lookup.groupBy(F.col("nome_variante").alias("orgao")).count()
    fact_total = total("staged", F.coalesce("count", F.lit(1))).alias("fact_total")
    return (
        _count_rows_by_batch(bronze)
        .groupBy("file_name", "orgao")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()), staged_total)
        .join(lookup_counts, "orgao", "left")
        .groupBy("file_name")
        .agg(*(total(name).alias(name) for name in aggregates), fact_total)
        .withColumn(
            "added_by_lookup", exact_subtract("fact_total", exact_subtract(*aggregates))
        )
        .select(
            "file_name",
            *(
                as_double(name).alias(name)
                for name in (*aggregates, "added_by_lookup", "fact_total")
            ),
        )
    )
