"""Pipeline job entry points, run against a directory of input tables.

Jobs that build warehouse tables use the warehouse given by ``store``, or a temporary one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.ingestion.batches import ingest_pages
from erario.plans import (
    conformed,
    data_checks,
    dictionary,
    inputs,
    loads,
    marts,
    pipelines,
    silver,
)
from erario.plans.bronze_history import BronzeHistory
from erario.plans.fact_merge import MergedFact
from erario.plans.wide_silver import WideSilver, unpivot_extra_fields
from erario.sources import csv_batches, tables
from erario.sources.datasets import create_empty_df
from erario.sources.warehouse import FACT_TABLE, LOOKUP_TABLE, SILVER_TABLE, Warehouse
from erario.sources.workspace import new_output_path

INTERACTIVE_RETRY_SECONDS = 1


def _prepare_bronze_folder(spark: SparkSession, sf_dir: str) -> str:
    """Write the bronze table to a new directory as CSV batches and return its path."""
    bronze_dir = new_output_path(spark, "bronze")
    csv_batches.write_batches(tables.read(spark, sf_dir, tables.BRONZE), bronze_dir)
    return bronze_dir


def _prepare_seed(spark: SparkSession, sf_dir: str) -> str:
    """Write the lookup table as a CSV seed and return its path."""
    path = new_output_path(spark, "seed")
    csv_batches.write_seed(tables.read(spark, sf_dir, tables.LOOKUP), path)
    return path


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the latest bronze CSV batch, write it to silver and return the silver dataset."""
    silver_dir = new_output_path(spark, "silver")
    silver.clean_latest_batch(spark, _prepare_bronze_folder(spark, sf_dir), silver_dir)
    return silver.open_silver_dataset(spark, silver_dir).read()


def silver_to_warehouse(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load silver into the warehouse and return control totals for the loaded table."""
    warehouse = Warehouse.from_environment(spark, store)
    loads.load_silver(tables.path(sf_dir, tables.SILVER), warehouse)
    return loads.compute_control_totals(warehouse.read(SILVER_TABLE))


def daily_run(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Ingest, clean and load the landed pages, and return the warehouse table.

    If no download is usable, the run journal records nothing to load and the result is empty.
    """
    run_dir = new_output_path(spark, "daily")
    warehouse = Warehouse.open(spark, store)
    outcome = pipelines.run_daily(
        sf_dir,
        f"{run_dir}/bronze",
        f"{run_dir}/silver",
        warehouse,
        pipelines.RunJournal(spark, f"{run_dir}/journal"),
        retry_delay=INTERACTIVE_RETRY_SECONDS,
    )
    if outcome == pipelines.NOTHING_TO_LOAD:
        return create_empty_df(spark, schemas.SILVER)
    return warehouse.read(SILVER_TABLE)


def seed_load(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the name lookup from its CSV seed and return the row count for each name pair."""
    warehouse = Warehouse.open(spark, store)
    loads.load_seed(_prepare_seed(spark, sf_dir), warehouse)
    grouped_pairs = warehouse.read(LOOKUP_TABLE).groupBy(*schemas.LOOKUP.names)
    return grouped_pairs.agg(F.count("*").alias("copies"))


def stg_positive(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish and return the staging view of silver rows with a positive payment."""
    return marts.publish_staging(inputs.warehouse(spark, sf_dir, store))


def int_normalized(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish and return the view of positive payments with canonical agency names."""
    return marts.publish_views(inputs.warehouse(spark, sf_dir, store))[
        marts.INTERMEDIATE
    ]


def fact_org_year(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build and return the fact table: payments per canonical agency, parent and year."""
    warehouse = inputs.warehouse(spark, sf_dir, store)
    return marts.build_fact_and_report(warehouse).drop(schemas.EXACT_TOTAL)


def dim_org(spark: SparkSession, sf_dir: str, *, store: str | None = None) -> DataFrame:
    """Build and return the dimension: years covered and all-time total per agency and parent."""
    dimension_df = marts.build_dimension(
        Warehouse.open(spark, store), inputs.fact(spark, sf_dir)
    )
    return dimension_df.drop(schemas.EXACT_TOTAL)


def mart_rebuild(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build all four models and return the row count and total amount for each."""
    return marts.summary(marts.rebuild(inputs.warehouse(spark, sf_dir, store)))


def data_dictionary(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the models and return a description of every model and source column."""
    warehouse = inputs.warehouse(spark, sf_dir, store)
    marts.rebuild(warehouse)
    return dictionary.publish(warehouse)


def model_tests(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Run the data quality checks declared on the models and return the stored results."""
    warehouse = inputs.warehouse(spark, sf_dir, store)
    observer = data_checks.StagingCheckObserver()
    models = {
        **marts.publish_views(warehouse),
        marts.FACT: marts.build_fact(warehouse, observer),
    }
    data_checks.run_checks(warehouse, models, watch=observer)
    return warehouse.read(data_checks.REPORT_TABLE)


def bronze_to_gold(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build and validate the marts from the latest bronze batch, and return the fact table."""
    warehouse = Warehouse.open(spark, store)
    bronze_dir = _prepare_bronze_folder(spark, sf_dir)
    silver_dir = new_output_path(spark, "silver")
    pipelines.run_bronze_to_gold(
        bronze_dir, silver_dir, _prepare_seed(spark, sf_dir), warehouse
    )
    return warehouse.read(FACT_TABLE).drop(schemas.EXACT_TOTAL)


def declared_schema_load(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the dated records that conform to the declared schema and return the loaded table."""
    warehouse = Warehouse.open(spark, store)
    # Use the files' own schema: an explicit schema would fill missing columns with nulls.
    feed_df = spark.read.parquet(tables.path(sf_dir, tables.DATED_FEED))
    loads.load_dated_payments(feed_df, warehouse)
    return warehouse.read(loads.DATED_TABLE)


def conformed_star(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build fact and dimension tables with a shared agency key and return their join."""
    return conformed.build_star_schema(inputs.warehouse(spark, sf_dir, store))


def silver_year_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the silver year partitions that have bronze batches and return the dataset."""
    output_dir = new_output_path(spark, "upsert")
    target = silver.open_silver_dataset(spark, f"{output_dir}/silver")
    target.replace(tables.read(spark, sf_dir, tables.SILVER))
    bronze_df = tables.read(spark, sf_dir, tables.BRONZE)
    silver.upsert_years(bronze_df, target.folder, f"{output_dir}/set_aside")
    return target.read()


def fact_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge every batch into a stored fact table and return it with each row's last change."""
    merged_fact = MergedFact(spark, new_output_path(spark, "merged-fact"))
    bronze_df = tables.read(spark, sf_dir, tables.BRONZE)
    merged_fact.merge(bronze_df, tables.read(spark, sf_dir, tables.LOOKUP))
    return merged_fact.read()


def new_fields_to_silver(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Propagate new source fields through bronze into a silver table with schema evolution."""
    output_dir = store or new_output_path(spark, "further-fields")
    pages = [
        tables.read(spark, sf_dir, n)
        for n in (tables.REGISTRY_PAGES, tables.EXPENSE_PAGES)
    ]
    ingest_pages(*pages, f"{output_dir}/bronze", keep_further_fields=True)
    wide_silver = WideSilver(spark, f"{output_dir}/silver")
    wide_silver.add_batches(f"{output_dir}/bronze")
    return unpivot_extra_fields(wide_silver.read())


def bronze_history_compaction(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compact the batches into a row version history, verify it restores them, and return it."""
    history = BronzeHistory(spark, store or new_output_path(spark, "bronze-history"))
    bronze_df = tables.read(spark, sf_dir, tables.BRONZE)
    history.extend(bronze_df)
    history.verify(bronze_df)
    return history.read()
