"""Strict parsing and validation of the raw dated feed, with reasons for rejected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.dates import parse_day_first_date
from erario.functions.money import normalize_money_text
from erario.functions.names import clean_name
from erario.operators.projection import with_columns_once
from erario.plans import cleaning

REJECTED_SCHEMA = schemas.extend(
    schemas.DATED_FEED, failed_column=schemas.TEXT, reason=schemas.TEXT
)


def _parse_amount(column: str) -> Column:
    return normalize_money_text(column).cast("double")


def _parse_reference_date() -> Column:
    return parse_day_first_date(F.col("datareferencia"))


def parse_entries(records_df: DataFrame) -> DataFrame:
    """Parse records with an agency, a valid date and a positive payment, keeping duplicates."""
    with_agency_df = records_df.filter(F.col("orgao").isNotNull())
    return (
        with_columns_once(
            with_agency_df,
            {"data_referencia": _parse_reference_date(), "pago": _parse_amount("pago")},
        )
        .filter(F.col("data_referencia").isNotNull() & (F.col("pago") > 0))
        .select(
            "record_id",
            "published_at",
            clean_name("orgao").alias("orgao"),
            clean_name("orgaosuperior").alias("orgao_superior"),
            "data_referencia",
            _parse_amount("liquidado").alias("liquidado"),
            "pago",
        )
    )


def entries(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``record_id`` and the given columns for each parsed entry, deduplicated.

    Redelivered records are identical, so ``distinct`` removes them, and does so before the shuffle.
    """
    return parse_entries(feed_df).select("record_id", *columns).distinct()


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return records missing an agency, parseable date or parseable payment, with the reason."""
    parsed_cols = {
        "orgao": F.col("orgao"),
        "datareferencia": _parse_reference_date(),
        "pago": _parse_amount("pago"),
    }
    return cleaning.get_failing_rows(records_df, parsed_cols)


def validate_against_schema(feed_df: DataFrame) -> DataFrame:
    """Convert the feed to the warehouse's dated payments schema and deduplicate it.

    If a record violates the schema's not-null constraints, the ``rejection`` struct holds the raw
    record, its first failed column and the reason. It is null for valid records.
    """
    actual_cols = {name.lower() for name in feed_df.columns}
    missing_cols = [
        name for name in schemas.DATED_FEED.names if name not in actual_cols
    ]
    if missing_cols:
        raise ValueError(
            f"the feed lacks the declared columns {', '.join(missing_cols)}"
        )

    # Casting from the string rounds the payment half-up to cents, or yields null on overflow.
    payment = normalize_money_text("pago").try_cast(
        schemas.DATED_PAYMENTS["valor_pago"].dataType
    )
    typed_df = feed_df.withColumns(
        {"valor_pago": payment, "data_referencia": _parse_reference_date()}
    )
    parsed_cols = {
        "orgaosuperior": F.col("orgaosuperior"),
        "orgao": F.col("orgao"),
        "empenhado": normalize_money_text("empenhado"),
        "liquidado": normalize_money_text("liquidado"),
        "pago": F.col("valor_pago"),
        "datareferencia": F.col("data_referencia"),
    }
    rejection = F.struct(
        *schemas.DATED_FEED.names, "failure.failed_column", "failure.reason"
    )
    return (
        typed_df.withColumn("failure", cleaning.first_failure(parsed_cols))
        .select(
            "record_id",
            clean_name("orgaosuperior").alias("orgao_superior"),
            clean_name("orgao").alias("orgao"),
            "valor_pago",
            "data_referencia",
            F.year("data_referencia").alias("ano_referencia"),
            F.when(F.col("failure").isNotNull(), rejection).alias("rejection"),
        )
        .distinct()
    )
