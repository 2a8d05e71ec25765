"""Build the warehouse models: two views and two gold tables."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions import money
from erario.operators.overlap import run_concurrently
from erario.plans import models
from erario.schemas import EXACT_TOTAL
from erario.sources.warehouse import (
    DIMENSION_TABLE,
    FACT_TABLE,
    LOOKUP_TABLE,
    SILVER_TABLE,
    Warehouse,
)

log = logging.getLogger(__name__)

STAGING = "stg_gastos"
INTERMEDIATE = "int_gastos_normalizado"
FACT = FACT_TABLE.removeprefix("gold.")
DIMENSION = DIMENSION_TABLE.removeprefix("gold.")

MATERIALIZATIONS = {
    STAGING: "view",
    INTERMEDIATE: "view",
    FACT: "table",
    DIMENSION: "table",
}
DUPLICATE_VARIANTS_VIEW = "de_para_orgaos_repetidos"

Observer = Callable[[DataFrame], DataFrame]


def view_name(warehouse: Warehouse, view: str) -> str:
    """Return the fully qualified name of a warehouse view."""
    return f"{warehouse.prefix}gold.{view}"


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Publish and return the staging view of positive payments, which reflects later loads."""
    columns = models.PAYMENT_COLUMNS
    silver_table = warehouse.catalog_name(SILVER_TABLE)
    query = f"SELECT {', '.join(columns)} FROM {silver_table} WHERE {models.IS_PAYMENT}"
    return warehouse.replace_view(STAGING, columns, query)


def publish_intermediate(warehouse: Warehouse) -> DataFrame:
    """Publish and return the view that maps staged payments to canonical agency names.

    The join is planned on every read. Spark broadcasts the lookup while its files are small, and
    otherwise uses a skew join to split the partitions of a dominant agency.
    """
    query = f"""
        SELECT orgao_superior, coalesce(nome_padrao, orgao) AS orgao, pago, ano
        FROM {view_name(warehouse, STAGING)}
        LEFT JOIN {warehouse.catalog_name(LOOKUP_TABLE)} ON orgao = nome_variante"""
    return warehouse.replace_view(INTERMEDIATE, models.PAYMENT_COLUMNS, query)


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the staging and intermediate views and return them keyed by name."""
    return {
        STAGING: publish_staging(warehouse),
        INTERMEDIATE: publish_intermediate(warehouse),
    }


def report_repeated_variants(lookup: DataFrame) -> int:
    """Warn about duplicate lookup variants, list them in a temp view and return their count.

    Duplicate variants fan out the lookup join, so their payments are counted more than once.
    """
    duplicates = models.find_duplicate_variants(lookup)
    duplicates.createOrReplaceTempView(DUPLICATE_VARIANTS_VIEW)
    n_variants, example = duplicates.agg(F.count("*"), F.min("nome_variante")).first()
    if n_variants:
        log.warning(
            "the lookup lists %d variants more than once, such as %r; see the view %s",
            n_variants,
            example,
            DUPLICATE_VARIANTS_VIEW,
        )
    return n_variants


def build_fact(warehouse: Warehouse, watch: Observer = lambda df: df) -> DataFrame:
    """Overwrite and return the stored fact table. ``watch`` can observe the staged rows."""
    staged = watch(models.build_staging(warehouse.read(SILVER_TABLE)))
    return warehouse.replace_table(
        FACT_TABLE, models.fact(staged, warehouse.read(LOOKUP_TABLE))
    )


def build_fact_and_report(
    warehouse: Warehouse, watch: Observer = lambda df: df
) -> DataFrame:
    """Run ``build_fact`` and the duplicate variant report concurrently; return the fact table."""
    report = partial(report_repeated_variants, warehouse.read(LOOKUP_TABLE))
    return run_concurrently(
        warehouse.spark, partial(build_fact, warehouse, watch), report
    )[0]


def build_dimension(warehouse: Warehouse, fact_rows: DataFrame) -> DataFrame:
    """Overwrite and return the stored agency dimension table."""
    return warehouse.replace_table(
        DIMENSION_TABLE, models.build_agency_dimension(fact_rows)
    )


def rebuild(
    warehouse: Warehouse, watch: Observer = lambda df: df
) -> dict[str, DataFrame]:
    """Build all models from the warehouse's silver and lookup tables and return them keyed by name.

    Each model depends on the previous one, so the first failure is raised and downstream tables are
    left unchanged. Silver is scanned once because the dimension is derived from the fact table.
    """
    built: dict[str, DataFrame] = {}
    builders = {
        STAGING: lambda: publish_staging(warehouse),
        INTERMEDIATE: lambda: publish_intermediate(warehouse),
        FACT: lambda: build_fact_and_report(warehouse, watch),
        DIMENSION: lambda: build_dimension(warehouse, built[FACT]),
    }
    for name, build in builders.items():
        try:
            built[name] = build()
        except Exception:
            log.error(
                "model %s failed; skipped: %s", name, list(builders)[len(built) + 1 :]
            )
            raise
        log.info("built model %s", name)
    return built


def open_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the models from a previous ``rebuild`` keyed by name, republishing the views."""
    gold_tables = {
        FACT: warehouse.read(FACT_TABLE),
        DIMENSION: warehouse.read(DIMENSION_TABLE),
    }
    return {**publish_views(warehouse), **gold_tables}


def summary(models_by_name: dict[str, DataFrame]) -> DataFrame:
    """Return each model's row count and total amount. Totals downstream of staging must match."""
    exact_total = money.as_double(money.total(EXACT_TOTAL))
    summaries = (
        models_by_name[name].agg(
            F.lit(name).alias("model_name"),
            F.lit(materialization).alias("stored_as"),
            F.count("*").alias("n_rows"),
            (
                money.money_sum("pago") if materialization == "view" else exact_total
            ).alias("total"),
        )
        for name, materialization in MATERIALIZATIONS.items()
    )
    return reduce(DataFrame.union, summaries)
