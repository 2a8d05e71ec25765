"""Bronze-to-silver cleaning rules shared by all cleaning jobs."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.money import lenient_amount, strict_amount, sum_or_zero
from erario.functions.names import clean_name

REJECTED_SCHEMA = schemas.extend(
    schemas.BRONZE, failed_column=schemas.TEXT, reason=schemas.TEXT
)


def _empty_to_null(column: str) -> Column:
    return F.nullif(column, F.lit(""))


def cast_to_silver(
    raw_df: DataFrame, *passthrough_cols: Column | str, strict: bool = False
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the cleaned and typed silver columns."""
    parse_amount = strict_amount if strict else lenient_amount
    silver_cols = {
        "ano": F.col("ano").try_cast("int"),
        "orgao": clean_name(_empty_to_null("orgao")),
        "codigo_orgao": _empty_to_null("codigoorgao"),
        "orgao_superior": clean_name(_empty_to_null("orgaosuperior")),
        "codigo_orgao_superior": _empty_to_null("codigoorgaosuperior"),
        **{amount: parse_amount(amount) for amount in schemas.AMOUNTS},
    }
    return raw_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in silver_cols.items())
    )


def is_complete() -> Column:
    """Return a predicate for typed rows with an agency and all three amounts. Year is optional."""
    return reduce(and_, (F.col(name).isNotNull() for name in schemas.CRITICAL_COLUMNS))


def count_distinct_rows(
    raw_df: DataFrame,
    by: Sequence[str] = (),
    strict: bool = False,
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each distinct typed row with its count (``copies``) and validity flag (``is_kept``).

    If ``strict``, only well-formed amounts are parsed. Duplicates are aggregated map-side, so a
    heavily duplicated row does not create a hot partition. ``is_kept`` is an aggregate so that
    filters on it are not pushed below the shuffle, where they would parse every amount again.

    ``deal`` can repartition the typed rows instead, including by columns it derives from them, so
    that later steps can reuse that shuffle. Duplicates are then aggregated only after the shuffle.
    """
    typed_df = deal(cast_to_silver(raw_df, *by, strict=strict))
    return typed_df.groupBy(*typed_df.columns).agg(
        F.count("*").alias("copies"), F.every(is_complete()).alias("is_kept")
    )


def get_valid_rows(row_counts_df: DataFrame) -> DataFrame:
    """Return the valid silver rows from the output of ``count_distinct_rows``."""
    return row_counts_df.filter("is_kept").drop("copies", "is_kept")


def clean(
    raw_df: DataFrame,
    by: Sequence[str] = (),
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Cast raw rows to silver, drop incomplete rows and deduplicate within each ``by`` group."""
    return get_valid_rows(count_distinct_rows(raw_df, by, deal=deal))


def row_count_aggregates() -> list[Column]:
    """Return aggregates over ``count_distinct_rows`` output that account for every input row."""
    is_kept = F.col("is_kept")
    copies = F.col("copies")
    return [
        sum_or_zero(copies).alias("rows_read"),
        sum_or_zero(F.when(~is_kept, copies)).alias("null_removed"),
        sum_or_zero(F.when(is_kept, copies - 1)).alias("repeats_removed"),
        F.count_if(is_kept).alias("rows_kept"),
        F.count_if(is_kept & F.col("ano").isNull()).alias("kept_without_year"),
    ]


def first_failure(parsed_cols: dict[str, Column]) -> Column:
    """Return a struct of the first column that parses to null and the reason; null if none does."""
    failures = []
    for name, parsed in parsed_cols.items():
        reason = F.when(_empty_to_null(name).isNull(), "missing").otherwise(
            "unreadable"
        )
        failure = F.struct(F.lit(name).alias("failed_column"), reason.alias("reason"))
        failures.append(F.when(parsed.isNull(), failure))
    return F.coalesce(*failures)


def get_failing_rows(raw_df: DataFrame, parsed_cols: dict[str, Column]) -> DataFrame:
    """Return the raw rows flagged by ``first_failure``, with ``failed_column`` and ``reason``."""
    flagged_df = raw_df.withColumn("failure", first_failure(parsed_cols))
    return flagged_df.filter(F.col("failure").isNotNull()).select(
        *raw_df.columns, "failure.*"
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows rejected as incomplete, with the failed column and reason."""
    amounts = {amount: lenient_amount(amount) for amount in schemas.AMOUNTS}
    return get_failing_rows(raw_df, {"orgao": _empty_to_null("orgao"), **amounts})
