"""Audit queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from erario import schemas
from erario.audits import batch_changes, keys, payments, provenance, raw_files
from erario.functions.batch_names import is_batch
from erario.ingestion.landed import LandedPages
from erario.ingestion.registry import Registry
from erario.plans import cleaning, dated_feed, inputs, models
from erario.sources import tables
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import new_output_path, materialize


def bronze_batch_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the bronze files, flagging the latest batch overall and per year."""
    return raw_files.catalog(tables.read(spark, sf_dir, tables.BRONZE))


def approx_bronze_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of each bronze file to catch bad downloads early."""
    return raw_files.profile_columns(tables.read(spark, sf_dir, tables.BRONZE))


def org_name_macro(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw spellings that the SQL function normalizar_orgao maps to each name."""
    return raw_files.count_spellings(tables.read(spark, sf_dir, tables.BRONZE))


def money_parse_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find malformed amount strings and the values they are parsed to during cleaning."""
    return raw_files.find_malformed_amounts(tables.read(spark, sf_dir, tables.BRONZE))


def misread_decimal_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how much each batch is overstated due to misparsed decimal points."""
    return raw_files.find_inflated_amounts(tables.read(spark, sf_dir, tables.BRONZE))


def clean_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows read, dropped for nulls, dropped as duplicates and kept per batch."""
    return raw_files.cleaning_counts(tables.read(spark, sf_dir, tables.BRONZE))


def bronze_quarantine(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store and return the raw rows rejected by cleaning, with the failing column and reason."""
    rejected = cleaning.get_rejected_rows(
        tables.read(spark, sf_dir, tables.BRONZE).filter(is_batch())
    )
    return VersionedDataset(
        spark, store or new_output_path(spark, "quarantine")
    ).replace(rejected)


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile paid amounts to the cent between each raw batch and its fact table."""
    bronze = tables.read(spark, sf_dir, tables.BRONZE)
    return raw_files.reconcile_payments(
        bronze, tables.read(spark, sf_dir, tables.LOOKUP)
    )


def batch_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find agency totals that the source added, removed or restated between two downloads."""
    return batch_changes.find_restatements(tables.read(spark, sf_dir, tables.BRONZE))


def unchanged_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each download differs from the previous one and needs a reload."""
    return batch_changes.count_raw_differences(
        tables.read(spark, sf_dir, tables.BRONZE)
    )


def dq_seed_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate name variants in the lookup and the amounts double-counted as a result."""
    lookup = tables.read(spark, sf_dir, tables.LOOKUP)
    return keys.find_double_counting(inputs.staged(spark, sf_dir), lookup)


def lookup_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify names as lookup matches, near matches (accents, case or spacing) or unmatched."""
    return keys.check_lookup_coverage(
        inputs.staged(spark, sf_dir), tables.read(spark, sf_dir, tables.LOOKUP)
    )


def fact_dim_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find agency names in the fact table that have no match in the dimension."""
    fact = materialize(
        inputs.fact(spark, sf_dir).select(*schemas.FACT_KEY, "total_gastos")
    )
    return keys.find_orphan_agencies(fact, models.build_agency_dimension(fact))


def unregistered_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find silver records whose parent code is not valid in the latest complete registry."""
    valid_codes = Registry(
        tables.read(spark, sf_dir, tables.REGISTRY_PAGES)
    ).newest_valid_codes()
    return keys.find_unregistered_parents(
        tables.read(spark, sf_dir, tables.SILVER), valid_codes
    )


def stage_order_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records that violate committed >= liquidated >= paid or have a negative amount."""
    return payments.find_stage_order_violations(
        tables.read(spark, sf_dir, tables.SILVER)
    )


def suspected_double_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments that an agency booked again within a week under a different record."""
    feed = tables.read(spark, sf_dir, tables.DATED_FEED)
    return payments.find_duplicate_payments(dated_feed.parse_entries(feed))


def payment_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unusually high payments per agency, such as those with misparsed decimal points."""
    return payments.find_outliers(tables.read(spark, sf_dir, tables.SILVER))


def first_digit_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each parent agency's leading payment digits to Benford's law using chi-square."""
    return payments.compute_first_digit_distribution(
        tables.read(spark, sf_dir, tables.SILVER)
    )


def monetary_unit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of payments per year, weighted by amount."""
    return payments.monetary_unit_sample(inputs.staged(spark, sf_dir))


def fact_provenance(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store and return each landed response's contribution to its batch's fact totals."""
    pages = LandedPages.read(spark, sf_dir)
    lookup = tables.read(spark, sf_dir, tables.LOOKUP)
    table = VersionedDataset(spark, store or new_output_path(spark, "provenance"))
    lineage = table.replace(provenance.trace_lineage(pages, lookup))
    provenance.verify(lineage, pages, lookup)
    return lineage.drop(schemas.EXACT_TOTAL)
