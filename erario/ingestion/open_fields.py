"""Flatten expense records with every API field, to detect schema drift and retain new fields."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.ingestion.landed import LandedPages
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import materialize

DOWNLOAD_KEYS = ("run_at", "ano")
METADATA_COLUMNS = {
    "download_run_at": "run_at",
    "download_ano": "ano",
    "download_codigo": "codigo",
}


def write_flattened_records(expense_pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the kept records with one string column per field, and return field frequencies.

    The output table is partitioned by download, with the most frequent fields first.
    """
    pages = LandedPages.parse(expense_pages)
    records = pages.records(*METADATA_COLUMNS.values())
    field_counts = materialize(_count_fields(records))
    flattened = _flatten_records(records, _sort_fields_by_frequency(field_counts))
    VersionedDataset(
        flattened.sparkSession, output_dir, partition_by=list(METADATA_COLUMNS)[:2]
    ).replace(flattened)
    totals = pages.chains.rows.groupBy(*DOWNLOAD_KEYS).agg(
        F.sum("records_kept").alias("n_records")
    )
    return field_counts.join(totals, list(DOWNLOAD_KEYS))


def _count_fields(records: DataFrame) -> DataFrame:
    return (
        records.select(*DOWNLOAD_KEYS, F.explode("record").alias("field_name", "value"))
        .groupBy(*DOWNLOAD_KEYS, "field_name")
        .agg(F.count("*").alias("n_present"), F.count("value").alias("n_filled"))
    )


def _sort_fields_by_frequency(field_counts: DataFrame) -> list[str]:
    totals = field_counts.groupBy("field_name").agg(F.sum("n_present").alias("n"))
    return [
        row.field_name for row in totals.orderBy(F.desc("n"), "field_name").collect()
    ]


def sanitize_column_names(fields: list[str]) -> dict[str, str]:
    """Map fields to safe, unique column names; Spark treats ``Pago`` and ``pago`` as the same."""
    used_names = set(METADATA_COLUMNS)
    column_names = {}
    for field in fields:
        name = re.sub(r"\W", "_", field) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field] = name
    return column_names


def _flatten_records(records: DataFrame, fields: list[str]) -> DataFrame:
    return records.select(
        *(
            F.col("record")[field].alias(name)
            for field, name in sanitize_column_names(fields).items()
        ),
        *(F.col(source).alias(name) for name, source in METADATA_COLUMNS.items()),
    )
