"""Data dictionary with catalog metadata and null counts for each column."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.plans import marts
from erario.sources.warehouse import (
    DIMENSION_TABLE,
    FACT_TABLE,
    LOOKUP_TABLE,
    SILVER_TABLE,
    Warehouse,
)

DICTIONARY_TABLE = "gold.dicionario_dados"


def publish(warehouse: Warehouse) -> DataFrame:
    """Overwrite the dictionary for sources and published models, and return the stored table."""
    tables = (SILVER_TABLE, LOOKUP_TABLE, FACT_TABLE, DIMENSION_TABLE)
    relation_names = [warehouse.catalog_name(table) for table in tables]
    relation_names += [
        marts.view_name(warehouse, view) for view in (marts.STAGING, marts.INTERMEDIATE)
    ]
    dictionary_df = reduce(
        DataFrame.union, (describe(warehouse.spark, name) for name in relation_names)
    )
    return warehouse.replace_table(DICTIONARY_TABLE, dictionary_df)


def describe(spark: SparkSession, relation_name: str) -> DataFrame:
    """Profile a catalog table or view in a single scan, returning one row per column."""
    relation = spark.catalog.getTable(relation_name)
    entries = [
        F.struct(
            F.lit(relation.name).alias("relation_name"),
            F.lit(column.name.lower()).alias("column_name"),
            F.lit("view" if relation.tableType == "VIEW" else "table").alias(
                "stored_as"
            ),
            F.lit(column.dataType).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(column.name)).alias("n_null"),
            F.lit(relation.description).cast("string").alias("relation_description"),
            F.lit(column.description).cast("string").alias("column_description"),
        )
        for column in spark.catalog.listColumns(relation_name)
    ]
    return (
        spark.table(relation_name)
        .agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
    )
