"""Build the models that queries start from, given a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.plans import models
from erario.schemas import EXACT_TOTAL
from erario.sources import tables
from erario.sources.warehouse import LOOKUP_TABLE, SILVER_TABLE, Warehouse


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the positive payments from the silver table."""
    return models.build_staging(tables.read(spark, tables_dir, tables.SILVER))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fact rows without persisting them."""
    return models.fact(
        staged(spark, tables_dir), tables.read(spark, tables_dir, tables.LOOKUP)
    )


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ``models.yearly_totals`` directly from silver, without reading the parent agency."""
    payments = staged(spark, tables_dir).filter(F.col("ano").isNotNull())
    totals = models.aggregate_payments(
        payments, tables.read(spark, tables_dir, tables.LOOKUP), ["ano"]
    )
    return totals.select("ano", "orgao", "total_gastos", EXACT_TOTAL)


def warehouse(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Open a warehouse (new by default) that reads the silver and lookup input tables in place."""
    wh = Warehouse.open(spark, warehouse_dir)
    wh.add_source(SILVER_TABLE, tables.dataset(spark, tables_dir, tables.SILVER))
    wh.add_source(LOOKUP_TABLE, tables.dataset(spark, tables_dir, tables.LOOKUP))
    return wh
