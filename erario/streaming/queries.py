"""Entry points that run each streaming job on all available data in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from erario.sources import tables
from erario.sources.workspace import new_output_path
from erario.streaming.bronze import LatestSnapshot, SilverAppend
from erario.streaming.feed import FactUpsert, OverpaymentAlerts, WeeklyTotals
from erario.streaming.pages import FetchHealth, PageAssembly


def stream_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean bronze batches as they arrive and return every record version appended to silver."""
    job = SilverAppend(spark, new_output_path(spark, "silver-append"))
    return job.catch_up(tables.stream(spark, sf_dir, tables.BRONZE))


def stream_latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream bronze batches and return agency totals from the latest batch for each year."""
    job = LatestSnapshot(spark, new_output_path(spark, "latest-snapshot"))
    return job.catch_up(tables.stream(spark, sf_dir, tables.BRONZE))


def stream_page_assembly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream pages, which may arrive out of order, and return the progress of each download."""
    job = PageAssembly(spark, new_output_path(spark, "page-assembly"))
    return job.catch_up(tables.stream(spark, sf_dir, tables.EXPENSE_PAGES))


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream responses and return failure metrics per code in five-minute windows."""
    job = FetchHealth(spark, new_output_path(spark, "fetch-health"))
    return job.catch_up(tables.stream(spark, sf_dir, tables.EXPENSE_PAGES))


def stream_fact_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream and deduplicate the dated feed, and return the aggregated fact table."""
    lookup = tables.read(spark, sf_dir, tables.LOOKUP)
    job = FactUpsert(spark, new_output_path(spark, "fact-upsert"), lookup)
    return job.catch_up(tables.stream(spark, sf_dir, tables.DATED_FEED))


def stream_weekly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the dated feed and return weekly on-time and late totals per parent agency."""
    job = WeeklyTotals(spark, new_output_path(spark, "weekly-totals"))
    return job.catch_up(tables.stream(spark, sf_dir, tables.DATED_FEED))


def stream_overpayment_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the dated feed and return agencies that had paid more than they had liquidated."""
    job = OverpaymentAlerts(spark, new_output_path(spark, "overpayment-alerts"))
    return job.catch_up(tables.stream(spark, sf_dir, tables.DATED_FEED))
