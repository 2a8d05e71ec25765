"""Report entry points, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from erario import schemas
from erario.plans import dated_feed, inputs, marts, models
from erario.reports import estimates, totals
from erario.sources import tables
from erario.sources.database import Database
from erario.sources.datasets import VersionedDataset
from erario.sources.warehouse import FACT_TABLE, Warehouse
from erario.sources.workspace import new_output_path, materialize

# Pages are evaluated lazily, so each query's dashboard stays open until the next query.
_open_dashboards: dict[SparkSession,] = {}


def budget_execution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agency's committed, liquidated, paid and outstanding amounts."""
    return totals.execution(tables.read(spark, sf_dir, tables.SILVER))


def ministry_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up totals by year, parent and agency, with each row's share of the level above."""
    return totals.drill_down(inputs.fact(spark, sf_dir))


def approx_kpi_distincts(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store a mergeable agency sketch per year and parent, and estimate distinct counts."""
    sketches_df = estimates.agency_sketches(inputs.fact(spark, sf_dir))
    stored_df = VersionedDataset(
        spark, store or new_output_path(spark, "agency-sketches")
    ).replace(sketches_df)
    return estimates.estimate_agency_counts(stored_df)


def approx_payment_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts per year and parent."""
    return estimates.estimate_payment_quantiles(inputs.staged(spark, sf_dir))


def approx_heavy_agencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the agencies that account for a large share of their parent's raw records."""
    return estimates.find_heavy_hitter_agencies(
        tables.read(spark, sf_dir, tables.BRONZE)
    )
