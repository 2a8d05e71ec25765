"""Ingestion entry points that read a directory of tables and write to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import page_bodies
from erario.ingestion import assembly, batches, open_fields, progress
from erario.ingestion.chains import EXPENSE_CHAIN_KEYS, PageChains
from erario.ingestion.landed import LandedPages
from erario.ingestion.registry import Registry
from erario.sources import csv_archive, csv_batches, tables
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import new_output_path, materialize


def _read_expense_chains(spark: SparkSession, sf_dir: str) -> PageChains:
    return PageChains.of(
        tables.read(spark, sf_dir, tables.EXPENSE_PAGES), EXPENSE_CHAIN_KEYS
    )


def ingest_pages_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's landed pages as a bronze CSV batch, and return the written rows."""
    bronze_dir = new_output_path(spark, "bronze")
    registry_pages = tables.read(spark, sf_dir, tables.REGISTRY_PAGES)
    expense_pages = tables.read(spark, sf_dir, tables.EXPENSE_PAGES)
    batches.ingest_pages(registry_pages, expense_pages, bronze_dir)
    return csv_batches.read_written_batches(spark, bronze_dir)


def best_download_assembly(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write one batch per year from every code's best download, and return its records."""
    bronze_dir = store or new_output_path(spark, "bronze")
    return assembly.assemble_batches(LandedPages.read(spark, sf_dir), bronze_dir)


def registry_valid_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid agency codes for each run with a complete registry download."""
    registry = Registry(tables.read(spark, sf_dir, tables.REGISTRY_PAGES))
    registry.report_broken_runs()
    return registry.valid_codes()


def page_chain_audit(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return where and why each agency's download stopped, and save incomplete ones for audit."""
    stops = materialize(
        progress.summarize_chain_stops(_read_expense_chains(spark, sf_dir))
    )
    incomplete = stops.filter(F.col("stop_reason") != page_bodies.COMPLETE)
    VersionedDataset(
        spark, store or new_output_path(spark, "incomplete-downloads")
    ).replace(incomplete)
    return stops


def ingest_page_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records on each kept page, with running totals per agency and per download."""
    return progress.count_page_records(_read_expense_chains(spark, sf_dir))


def refetch_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the page ranges to refetch to complete each agency's download."""
    return progress.find_refetch_ranges(_read_expense_chains(spark, sf_dir))


def download_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each download's registry coverage, including codes that were never requested."""
    valid_codes = Registry(
        tables.read(spark, sf_dir, tables.REGISTRY_PAGES)
    ).valid_codes()
    return progress.compute_download_coverage(
        _read_expense_chains(spark, sf_dir), valid_codes
    )


def ingest_union_schema(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write the records using the union of their fields, and return field frequencies."""
    expense_pages = tables.read(spark, sf_dir, tables.EXPENSE_PAGES)
    return open_fields.write_flattened_records(
        expense_pages, store or new_output_path(spark, "united-records")
    )


def bronze_csv_scan(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Restore the archived CSV files and read them into one table, using each file's own header.

    Also write a header drift report listing the files with missing or extra columns.
    """
    archive_dir = new_output_path(spark, "archive")
    csv_archive.restore_files(
        tables.read(spark, sf_dir, tables.CSV_LINES), f"{archive_dir}/files"
    )
    scan = csv_archive.scan_files(spark, f"{archive_dir}/files")
    VersionedDataset(spark, store or f"{archive_dir}/header_drift").replace(
        scan.header_drift
    )
    return scan.rows
