"""Ingest job: write landed pages as one immutable bronze batch per run and year."""

import logging
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import page_bodies
from erario.functions.field_names import column_of
from erario.ingestion.landed import LandedPages, to_bronze, field_text, file_name
from erario.ingestion.registry import Registry
from erario.operators.overlap import run_concurrently
from erario.sources import csv_batches

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingest results keyed by batch name, plus the runs with an incomplete registry.

    ``further_fields`` lists each batch's extra fields beyond the eight declared in the schema.
    """

    records: dict[str, int]
    cut_short: dict[str, list[str]]
    failed_runs: list[datetime]
    further_fields: dict[str, list[str]] = field(default_factory=dict)


def ingest_pages(
    registry_pages: DataFrame,
    expense_pages: DataFrame,
    bronze_dir: str,
    year: int | None = None,
    keep_further_fields: bool = False,
) -> IngestReport:
    """Write the batches missing from the bronze directory, optionally for a single year.

    A run with an incomplete registry fails and produces no batch; other runs are unaffected. A
    truncated agency download keeps the pages before the failure. Empty batches are not written.
    Extra fields are always reported, and written as columns if ``keep_further_fields`` is set.
    """
    spark = expense_pages.sparkSession
    existing_batches = list(csv_batches.list_batches(spark, bronze_dir))
    pending = expense_pages.filter(~file_name().isin(existing_batches))
    if year is not None:
        pending = pending.filter(F.col("ano") == year)

    registry, id_ranges = run_concurrently(
        spark,
        lambda: Registry(registry_pages),
        lambda: _get_response_id_ranges(pending),
    )
    id_bounds = [
        bound for run in registry.complete_runs() for bound in id_ranges.get(run, ())
    ]
    summaries = []
    if id_bounds:
        # Filter by id so Parquet statistics can skip earlier runs' bodies; the name filter cannot.
        in_id_range = F.col("response_id").between(min(id_bounds), max(id_bounds))
        pages = LandedPages.parse(pending.filter(in_id_range), registry.code_table())
        if keep_further_fields:
            _write_with_extra_fields(
                pages, summaries := _summarize_downloads(pages), bronze_dir
            )
        else:
            bronze_rows = to_bronze(pages.records("file_name"))
            write = partial(csv_batches.write_batches, bronze_rows, bronze_dir)
            _, summaries = run_concurrently(
                spark, write, lambda: _summarize_downloads(pages)
            )

    report = IngestReport(
        records={row.file_name: row.records for row in summaries},
        cut_short={
            row.file_name: sorted(row.cut_short) for row in summaries if row.cut_short
        },
        failed_runs=sorted(id_ranges.keys() - registry.complete_runs()),
        further_fields={
            row.file_name: sorted(row.further) for row in summaries if row.further
        },
    )
    _log(report)
    return report


def _get_response_id_ranges(responses: DataFrame) -> dict[datetime, tuple[int, int]]:
    """Return the min and max response id per run, without reading response bodies."""
    id_ranges = responses.groupBy("run_at").agg(
        F.min("response_id"), F.max("response_id")
    )
    return {run_at: (min_id, max_id) for run_at, min_id, max_id in id_ranges.collect()}


def _summarize_downloads(pages: LandedPages) -> list[Row]:
    """Collect one summary row per batch. List sizes are bounded by the registry and the header."""
    is_truncated = F.col("stop_reason") != page_bodies.COMPLETE
    extra_field = F.explode(
        F.array_except("fields", F.lit(list(schemas.RECORD_FIELDS)))
    )
    chains = pages.chains.rows.withColumn("file_name", file_name())
    extra_fields = pages.kept.select("file_name", extra_field.alias("field"))
    by_batch = chains.unionByName(extra_fields, allowMissingColumns=True).groupBy(
        "file_name"
    )
    return sorted(
        by_batch.agg(
            F.sum("records_kept").alias("records"),
            F.collect_set(F.when(is_truncated, F.col("codigo"))).alias("cut_short"),
            F.collect_set("field").alias("further"),
        ).collect()
    )


def _write_with_extra_fields(
    pages: LandedPages, summaries: list[Row], bronze_dir: str
) -> None:
    """Write batches with their extra fields, in one pass per distinct header."""
    for extra_fields in {frozenset(row.further) for row in summaries}:
        file_names = [
            row.file_name for row in summaries if set(row.further) == extra_fields
        ]
        records = pages.records("file_name").filter(F.col("file_name").isin(file_names))
        extra_cols = {
            column_of(name): field_text(name) for name in sorted(extra_fields)
        }
        csv_batches.write_batches(
            to_bronze(records.withColumns(extra_cols)), bronze_dir
        )


def _log(report: IngestReport) -> None:
    for run in report.failed_runs:
        log.error("run %s failed: its registry download is not complete", run)
    for name, n_records in report.records.items():
        log.info("%s: %d records", name, n_records)
    for name, codes in report.cut_short.items():
        log.warning("%s: the downloads of %s were cut short", name, ", ".join(codes))
    for name, fields in report.further_fields.items():
        log.warning(
            "%s: its records have the further fields %s", name, ", ".join(fields)
        )
