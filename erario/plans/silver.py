"""Jobs that write the silver dataset, which is partitioned by year."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.batch_names import batch_year
from erario.plans import cleaning
from erario.plans.batch_order import get_latest_batch_names
from erario.sources import csv_batches
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row counts from cleaning one batch."""

    batch: str
    rows_read: int
    null_removed: int
    repeats_removed: int
    rows_kept: int
    kept_without_year: int


def open_silver_dataset(spark: SparkSession, silver_dir: str) -> VersionedDataset:
    """Return the versioned silver dataset at ``silver_dir``."""
    return VersionedDataset(spark, silver_dir, schemas.SILVER, partition_by=["ano"])


def clean_latest_batch(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    year: int | None = None,
    strict: bool = False,
) -> CleaningReport:
    """Clean the latest batch, optionally for a given year, and overwrite silver with it.

    If ``strict``, rows with amounts like ``1234.56`` are dropped instead of being parsed 100 times
    too large. The batch is read once, with row counts collected as observed metrics. Any failure
    raises and leaves silver unchanged.
    """
    name, path = csv_batches.get_latest_batch(spark, bronze_dir, year)
    observation = Observation()
    counted_df = cleaning.count_distinct_rows(
        csv_batches.read_batch(spark, path), strict=strict
    )
    valid_df = cleaning.get_valid_rows(
        counted_df.observe(observation, *cleaning.row_count_aggregates())
    )
    open_silver_dataset(spark, silver_dir).replace(valid_df)

    report = CleaningReport(name, **observation.get)
    if report.null_removed:
        log.warning(
            "%s: %d rows lack an agency or an amount", name, report.null_removed
        )
    log.info("%s: read %d rows and wrote %d", name, report.rows_read, report.rows_kept)
    return report


def upsert_years(bronze: DataFrame, silver_dir: str, set_aside_dir: str) -> None:
    """Overwrite each silver year partition whose latest batch has rows; keep the others.

    Cleaned rows whose year is null or differs from the batch year are quarantined in
    ``set_aside_dir``. The operation is idempotent, so rerunning it completes an interrupted run.
    """
    spark = bronze.sparkSession
    is_latest_batch = F.col("file_name").isin(
        list(get_latest_batch_names(bronze).values())
    )
    cleaned_df = cleaning.clean(bronze.filter(is_latest_batch), by=["file_name"])
    cleaned_df = materialize(
        cleaned_df.withColumn("in_year", F.col("ano").eqNullSafe(batch_year()))
    )
    VersionedDataset(spark, set_aside_dir).replace(
        cleaned_df.filter(~F.col("in_year")).drop("in_year")
    )

    silver = open_silver_dataset(spark, silver_dir)
    silver.replace_partitions(
        cleaned_df.filter("in_year").select(*schemas.SILVER.names)
    )
