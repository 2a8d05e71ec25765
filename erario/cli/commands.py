"""Subcommand handlers. Docstrings are used as help text, and parameters map to CLI options."""

import inspect
from datetime import UTC, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import catalog
from erario.functions.names import register_sql_functions
from erario.ingestion.batches import ingest_pages
from erario.ingestion.download import Download
from erario.plans import data_checks, dictionary, loads, marts, pipelines, silver
from erario.plans.fact_merge import MergedFact
from erario.reports.dashboard import Dashboard, with_display_labels
from erario.sources import csv_batches, tables
from erario.sources.database import CONNECTION_SETTINGS, Database
from erario.sources.service import HttpApiClient
from erario.sources.warehouse import DIMENSION_TABLE, Warehouse
from erario.streaming.bronze import LatestSnapshot, SilverAppend
from erario.streaming.feed import FactUpsert, OverpaymentAlerts, WeeklyTotals
from erario.streaming.pages import FetchHealth, PageAssembly

DASHBOARD_PAGES = ("kpis", "top", "trend", "options", "all")

# Maps each streaming job name to its class and source table.
STREAMS = {
    "silver": (SilverAppend, tables.BRONZE),
    "snapshot": (LatestSnapshot, tables.BRONZE),
    "pages": (PageAssembly, tables.EXPENSE_PAGES),
    "health": (FetchHealth, tables.EXPENSE_PAGES),
    "fact": (FactUpsert, tables.DATED_FEED),
    "weeks": (WeeklyTotals, tables.DATED_FEED),
    "alerts": (OverpaymentAlerts, tables.DATED_FEED),
}


class ChecksFailedError(Exception):
    """Raised when the job completes but not all data quality checks pass."""

    def __init__(self):
        super().__init__(
            f"not every check passed; see the table {data_checks.REPORT_TABLE}"
        )


class NothingToLoadError(Exception):
    """Raised when no task failed but there is no batch to load."""


def download(
    spark: SparkSession,
    landing_dir: str,
    asked_year: int,
    run_at: datetime | None,
    connections: int,
    pause: float,
) -> None:
    """Download the registry and a year's expense pages from the API to the landing directory."""
    client = HttpApiClient.from_environment(pause)
    Download(spark, client, landing_dir, _resolve_run_time(run_at), connections).run(
        asked_year
    )


def ingest(
    spark: SparkSession, landing_dir: str, bronze_dir: str, only_year: int | None
) -> None:
    """Write a bronze batch for each download not yet ingested; exit with 2 if a run failed."""
    registry_pages = tables.read(spark, landing_dir, tables.REGISTRY_PAGES)
    expense_pages = tables.read(spark, landing_dir, tables.EXPENSE_PAGES)
    if failed_runs := ingest_pages(
        registry_pages, expense_pages, bronze_dir, only_year
    ).failed_runs:
        raise ValueError(
            f"these runs gave no batch: {', '.join(map(str, failed_runs))}"
        )


def clean(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    year: int | None,
    strict: bool,
) -> None:
    """Clean the latest batch and overwrite silver with the result."""
    silver.clean_latest_batch(spark, bronze_dir, silver_dir, year, strict)


def load(spark: SparkSession, silver_dir: str, warehouse_dir: str) -> None:
    """Replace the warehouse table silver.gastos with the silver dataset."""
    loads.load_silver(silver_dir, Warehouse.from_environment(spark, warehouse_dir))


def load_seed(spark: SparkSession, seed_path: str, warehouse_dir: str) -> None:
    """Overwrite the agency name lookup table with a CSV seed."""
    loads.load_seed(seed_path, Warehouse.from_environment(spark, warehouse_dir))


def build(spark: SparkSession, warehouse_dir: str) -> None:
    """Rebuild the fact table and the agency dimension."""
    marts.rebuild(Warehouse.from_environment(spark, warehouse_dir))


def check(spark: SparkSession, warehouse_dir: str, skipped_checks: list[str]) -> None:
    """Run the data quality checks on the models; exit with 1 unless all pass."""
    warehouse = Warehouse.from_environment(spark, warehouse_dir)
    if not data_checks.run_checks(
        warehouse, marts.open_models(warehouse), _checks(skipped_checks)
    ):
        raise ChecksFailedError


def describe(spark: SparkSession, warehouse_dir: str, rows: int) -> None:
    """Publish and print the data dictionary for the sources and built models."""
    warehouse = Warehouse.from_environment(spark, warehouse_dir)
    marts.publish_views(warehouse)
    _show_or_write(
        dictionary.publish(warehouse).orderBy("relation_name", "column_name"),
        None,
        rows,
    )


def daily(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    silver_dir: str,
    warehouse_dir: str,
    journal_dir: str,
    year: int | None,
    run_at: datetime | None,
    retry_delay: float,
    with_download: bool,
    connections: int,
    pause: float,
) -> None:
    """Ingest, clean and load, retrying a failed task once and resuming an unfinished run."""
    if with_download and year is None:
        raise ValueError("--download needs --year")
    # Default to midnight UTC so that a restart on the same day resumes the same run.
    run_at = _resolve_run_time(
        run_at or datetime.combine(datetime.now(UTC).date(), time.min)
    )
    download_task = partial(
        download, spark, landing_dir, year, run_at, connections, pause
    )
    outcome = pipelines.run_daily(
        landing_dir,
        bronze_dir,
        silver_dir,
        Warehouse.from_environment(spark, warehouse_dir),
        pipelines.RunJournal(spark, f"{journal_dir}/run={run_at:%Y%m%d_%H%M%S}"),
        year,
        retry_delay,
        download_task if with_download else None,
    )
    if outcome == pipelines.NOTHING_TO_LOAD:
        raise NothingToLoadError


def gold(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    seed_path: str,
    warehouse_dir: str,
    skipped_checks: list[str],
) -> None:
    """Clean, load, seed, build and check; exit with 1 unless all checks pass."""
    warehouse = Warehouse.from_environment(spark, warehouse_dir)
    checks = _checks(skipped_checks)
    if not pipelines.run_bronze_to_gold(
        bronze_dir, silver_dir, seed_path, warehouse, checks
    ):
        raise ChecksFailedError


def tabulate(spark: SparkSession, bronze_dir: str, tables_dir: str) -> None:
    """Append new CSV batches to the bronze_gastos table used by audits, merges and streams."""
    csv_batches.append_new_batches(
        spark, bronze_dir, tables.path(tables_dir, tables.BRONZE)
    )


def upsert_years(
    spark: SparkSession, tables_dir: str, silver_dir: str, set_aside_dir: str
) -> None:
    """Overwrite the years in silver that have bronze batches, leaving other years unchanged."""
    silver.upsert_years(
        tables.read(spark, tables_dir, tables.BRONZE), silver_dir, set_aside_dir
    )


def merge_fact(spark: SparkSession, tables_dir: str, state_dir: str, rows: int) -> None:
    """Merge pending batches into the stored fact table and print the applied batches."""
    fact = MergedFact(spark, state_dir)
    bronze = tables.read(spark, tables_dir, tables.BRONZE)
    fact.merge(bronze, tables.read(spark, tables_dir, tables.LOOKUP))
    _show_or_write(
        fact.applied_batches().orderBy("file_name", ascending=False), None, rows
    )


def load_dated(spark: SparkSession, feed_path: str, warehouse_dir: str) -> None:
    """Load the dated records that conform to the declared schema and quarantine the rest."""
    warehouse = Warehouse.from_environment(spark, warehouse_dir)
    loads.load_dated_payments(spark.read.parquet(feed_path), warehouse)


def stream(
    spark: SparkSession,
    job: str,
    tables_dir: str,
    state_dir: str,
    every: str | None,
    files_per_batch: int | None,
    output: str | None,
    rows: int,
) -> None:
    """Run a streaming job on all available data, or keep it running with --every."""
    job_class, table = STREAMS[job]
    extra_args = (
        [tables.read(spark, tables_dir, tables.LOOKUP)]
        if job_class is FactUpsert
        else []
    )
    streaming_job = job_class(spark, state_dir, *extra_args)
    source = tables.stream(spark, tables_dir, table, files_per_batch)
    streaming_job.start(source, every).awaitTermination()
    _show_or_write(streaming_job.result(), output, rows)


def dashboard(
    spark: SparkSession,
    page: str,
    served_dir: str | None,
    year: int | None,
    top: int,
    agencies: list[str] | None,
    rows: int,
) -> None:
    """Print a dashboard page from a warehouse or the database configured in the environment."""
    source = (
        Warehouse(spark, served_dir) if served_dir else Database.from_environment(spark)
    )
    if source is None:
        raise ValueError(f"give --warehouse, or set {CONNECTION_SETTINGS['url']}")
    with Dashboard(source) as pages:
        match page:
            case "kpis":
                page_df = pages.kpis().drop("total_gasto")
            case "top":
                page_df = (
                    pages.top_agencies(year, top).orderBy("rnk").drop("chart_order")
                )
            case "trend":
                page_df = pages.trend(agencies).orderBy("ano", "orgao")
            case "all":
                page_df = pages.opening_view().orderBy("panel", "rnk", "ano", "orgao")
            case _:
                page_df = pages.filter_options().orderBy("list_name", "rnk")
        if "total_gastos" in page_df.columns:
            page_df = page_df.withColumn(
                "total_gastos", F.format_number("total_gastos", 2)
            )
        _show_or_write(with_display_labels(page_df), None, rows)


def sql(
    spark: SparkSession,
    statement: str,
    warehouse_dir: str,
    output: str | None,
    rows: int,
) -> None:
    """Run SQL against the warehouse tables, model views and each check's failing rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    register_sql_functions(spark)
    if DIMENSION_TABLE in warehouse.register_tables():
        data_checks.publish_failing_rows(marts.open_models(warehouse))
    _show_or_write(spark.sql(statement), output, rows)


def query(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    store: str | None,
    output: str | None,
    rows: int,
) -> None:
    """Run a named query on a directory of input tables."""
    query_fn = catalog.queries().get(name)
    if query_fn is None:
        raise ValueError(f"there is no query named {name}; `erario queries` lists them")
    if store is not None:
        if "store" not in inspect.signature(query_fn).parameters:
            raise ValueError(f"{name} does not take --store; --output writes its rows")
        query_fn = partial(query_fn, store=store)
    _show_or_write(query_fn(spark, tables_dir), output, rows)


def list_queries() -> None:
    """List the named queries with their descriptions."""
    for name, query_fn in catalog.queries().items():
        print(f"{name:27} {inspect.getdoc(query_fn).splitlines()[0]}")


def _resolve_run_time(run_at: datetime | None) -> datetime:
    """Return the run time as a naive UTC datetime, defaulting to now truncated to seconds."""
    run_at = run_at or datetime.now(UTC).replace(microsecond=0)
    return run_at.astimezone(UTC).replace(tzinfo=None) if run_at.tzinfo else run_at


def _checks(skipped: list[str]) -> list[data_checks.Check]:
    checks = [
        check for check in data_checks.DECLARED_CHECKS if check.name not in skipped
    ]
    if not checks:
        raise ValueError("--skip leaves no check to run")
    return checks


def _show_or_write(df: DataFrame, output: str | None, rows: int) -> None:
    if output is None:
        df.show(rows, truncate=False)
    else:
        df.write.parquet(output)
