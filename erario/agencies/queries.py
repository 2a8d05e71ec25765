"""Agency entity resolution queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from erario.agencies import aliases, complete_lookup, history, identity
from erario.sources import tables
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import new_output_path


def agency_history(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write and return the validity periods of each agency code's name and parent."""
    versions = history.build_agency_versions(tables.read(spark, sf_dir, tables.SILVER))
    return VersionedDataset(
        spark, store or new_output_path(spark, "agency-history")
    ).replace(versions)


def fill_missing_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records with a missing parent name, imputed from the same agency's other records."""
    return history.impute_missing_parents(tables.read(spark, sf_dir, tables.SILVER))


def agency_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster agency codes that identify the same entity across renames, new codes and mergers."""
    return identity.cluster_agencies(tables.read(spark, sf_dir, tables.SILVER))


def ministry_reorg_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yearly totals with parents grouped so that agency transfers do not distort them."""
    return identity.aggregate_parent_groups(tables.read(spark, sf_dir, tables.SILVER))


def alias_chain_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each lookup variant to its final name after all renames, flagging cycles."""
    return aliases.resolve_canonical_names(tables.read(spark, sf_dir, tables.LOOKUP))


def fuzzy_variant_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest lookup rows for unmapped names within two edits of a canonical name."""
    silver = tables.read(spark, sf_dir, tables.SILVER)
    return aliases.suggest_aliases(silver, tables.read(spark, sf_dir, tables.LOOKUP))


def lookup_rebuild(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write a seed mapping every variant in silver to one canonical name, and its fact table."""
    silver, lookup = (
        tables.read(spark, sf_dir, name) for name in (tables.SILVER, tables.LOOKUP)
    )
    return complete_lookup.rebuild_lookup(
        silver, lookup, store or new_output_path(spark, "complete-lookup")
    )
