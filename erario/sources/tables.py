"""The input tables, each stored as ``<name>.parquet`` (a file or a folder) in one folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from erario import schemas
from erario.sources import files
from erario.sources.datasets import VersionedDataset

REGISTRY_PAGES = "registry_pages"
EXPENSE_PAGES = "expense_pages"
CSV_LINES = "bronze_csv_lines"
BRONZE = "bronze_gastos"
SILVER = "silver_gastos"
LOOKUP = "de_para_orgaos"
DATED_FEED = "gastos_datados"
NAME_PAIRS = "name_pair_labels"

TABLE_SCHEMAS = {
    REGISTRY_PAGES: schemas.REGISTRY_PAGES,
    EXPENSE_PAGES: schemas.EXPENSE_PAGES,
    CSV_LINES: schemas.CSV_LINES,
    BRONZE: schemas.BRONZE,
    SILVER: schemas.SILVER,
    LOOKUP: schemas.LOOKUP,
    DATED_FEED: schemas.DATED_FEED,
    NAME_PAIRS: schemas.NAME_PAIRS,
}


def path(folder: str, name: str) -> str:
    """Return a table's storage path."""
    return posixpath.join(folder, f"{name}.parquet")


def dataset(spark: SparkSession, folder: str, name: str) -> VersionedDataset:
    """Return a table's dataset with its declared schema."""
    return VersionedDataset(spark, path(folder, name), TABLE_SCHEMAS[name])


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table."""
    return dataset(spark, folder, name).read()


def stream(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    source = path(folder, name)
    reader = spark.readStream.schema(schema).options(
        **files.get_listing_options(spark, source)
    )
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if files.exists(spark, source) and not files.is_folder(spark, source):
        # The file source rejects a single file, but accepts a glob that matches only that file.
        source = posixpath.join(folder, f"{{{name}.parquet}}")
    return reader.parquet(source).select(*schema.names)
