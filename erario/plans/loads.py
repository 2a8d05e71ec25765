"""Warehouse load jobs for silver, the lookup seed and the dated payments."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario import schemas
from erario.functions.money import money_sum
from erario.plans import dated_feed
from erario.plans.silver import open_silver_dataset
from erario.sources import csv_batches
from erario.sources.warehouse import LOOKUP_TABLE, SILVER_TABLE, Warehouse
from erario.sources.workspace import materialize

log = logging.getLogger(__name__)

DATED_TABLE = "silver.gastos_datados"
DATED_QUARANTINE_TABLE = "silver.gastos_datados_quarentena"


def _overwrite_table(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    schema: StructType | None = None,
) -> int:
    """Overwrite a table (only its rows if ``schema`` is given) and return the written row count."""
    observation = Observation()
    observed = df.observe(observation, F.count("*").alias("n_rows"))
    if schema is None:
        warehouse.replace_table(table_name, observed)
    else:
        warehouse.replace_rows(table_name, observed, schema)
    n_rows = observation.get["n_rows"]
    log.info("loaded %d rows into %s", n_rows, table_name)
    return n_rows


def load_silver(silver_dir: str, warehouse: Warehouse) -> int:
    """Replace ``silver.gastos`` with the silver dataset, and return the number of rows loaded."""
    silver = open_silver_dataset(warehouse.spark, silver_dir).read()
    return _overwrite_table(warehouse, SILVER_TABLE, silver)


def compute_control_totals(silver: DataFrame) -> DataFrame:
    """Count rows and sum amounts by year, parent and agency to reconcile a load with its source."""
    return silver.groupBy("ano", "orgao_superior", "orgao").agg(
        F.count("*").alias("n_rows"),
        *(money_sum(name).alias(name) for name in schemas.AMOUNTS)
    )


def load_seed(seed_path: str, warehouse: Warehouse) -> int:
    """Overwrite the name lookup's rows from a CSV seed and return the number of rows loaded."""
    seed = csv_batches.read_seed(warehouse.spark, seed_path)
    return _overwrite_table(warehouse, LOOKUP_TABLE, seed, schemas.LOOKUP)


def load_dated_payments(feed: DataFrame, warehouse: Warehouse) -> int:
    """Load records that match the schema, quarantine the rest and return the number loaded."""
    validated = materialize(dated_feed.validate_against_schema(feed))
    is_rejected = F.col("rejection").isNotNull()
    warehouse.replace_table(
        DATED_QUARANTINE_TABLE, validated.filter(is_rejected).select("rejection.*")
    )
    accepted = validated.filter(~is_rejected).drop("rejection")
    return _overwrite_table(warehouse, DATED_TABLE, accepted, schemas.DATED_PAYMENTS)
