"""Trace the lineage of fact table totals back to the landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import money
from erario.ingestion.landed import LandedPages, to_bronze
from erario.plans import cleaning, models
from erario.schemas import EXACT_TOTAL

SOURCE_COLUMNS = ("response_id", "codigo", "pagina", "fetched_at")
BATCH_KEY = ("orgao_superior", "ano", "file_name")


def trace_lineage(pages: LandedPages, lookup: DataFrame) -> DataFrame:
    """Return each response's contribution to each row of its batch's fact table.

    Rows deduplicated during cleaning are attributed to their lowest ``response_id``.
    """
    bronze = to_bronze(pages.records("file_name", "response_id"))
    attributed = (
        cleaning.cast_to_silver(bronze, "file_name", "response_id")
        .groupBy("file_name", *schemas.SILVER.names)
        .agg(
            F.min("response_id").alias("response_id"),
            F.every(cleaning.is_complete() & F.expr(models.IS_PAYMENT)).alias("counts"),
        )
    )
    totals = models.aggregate_payments(
        attributed.filter("counts"), lookup, [*BATCH_KEY, "response_id"]
    )
    return totals.join(pages.kept.select(*SOURCE_COLUMNS), "response_id").select(
        "file_name",
        *schemas.FACT_KEY,
        *SOURCE_COLUMNS,
        "total_gastos",
        "qtd_pagamentos",
        EXACT_TOTAL,
    )


def verify(provenance: DataFrame, pages: LandedPages, lookup: DataFrame) -> None:
    """Raise unless the provenance reconciles to the cent with each batch's own fact table."""
    cleaned = cleaning.clean(to_bronze(pages.records("file_name")), by=["file_name"])
    facts = models.aggregate_payments(
        cleaned.filter(models.IS_PAYMENT), lookup, BATCH_KEY
    )

    def aggregate_measures(df: DataFrame) -> DataFrame:
        total = money.cents_sort_key(money.total(EXACT_TOTAL)).alias("total")
        return df.groupBy("orgao", *BATCH_KEY).agg(
            total, F.sum("qtd_pagamentos").alias("n")
        )

    combined = aggregate_measures(provenance).union(aggregate_measures(facts))
    unmatched = combined.groupBy(combined.columns).count().filter(F.col("count") == 1)
    if mismatched_files := unmatched.agg(F.collect_set("file_name")).first()[0]:
        raise ValueError(
            f"the provenance differs from the fact of {', '.join(sorted(mismatched_files))}"
        )
