"""Assemble each year's batch from the best download of every agency code.

This prevents a truncated run from replacing complete earlier data with partial data. Each code uses
its latest complete download, falling back to the one with the most records (the latest on ties).
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import page_bodies
from erario.functions.batch_names import SUFFIX, batch_name
from erario.ingestion.landed import LandedPages, to_bronze
from erario.operators.skew import lookup_join
from erario.sources import csv_batches

log = logging.getLogger(__name__)

# Sorts after the latest run's own batch, so cleaning treats the assembled batch as the latest.
ASSEMBLED_SUFFIX = f"_assembled{SUFFIX}"


def select_best_chains(chains: DataFrame) -> DataFrame:
    """Select the best chain per year and code, adding ``is_complete`` and ``newest_run``.

    Each year has one chain per run and registry code, regardless of page count.
    """
    is_complete = F.col("stop_reason") == page_bodies.COMPLETE
    sort_keys = (
        is_complete,
        F.when(~is_complete, F.col("records_kept")),
        F.col("run_at"),
    )
    rank_window = Window.partitionBy("ano", "codigo").orderBy(
        *(key.desc() for key in sort_keys)
    )
    return (
        chains.withColumn("newest_run", F.max("run_at").over(Window.partitionBy("ano")))
        .withColumns(
            {"is_complete": is_complete, "place": F.row_number().over(rank_window)}
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )


def assemble_batches(pages: LandedPages, bronze_dir: str) -> DataFrame:
    """Write one batch per year, named after the year's latest run, and return the records.

    Existing batches are not overwritten. Codes that come from an older run or have no complete
    download are logged.
    """
    best_pages = pages.only(select_best_chains(pages.chains.rows))
    _log_chain_warnings(best_pages.chains.rows)
    chain_metadata = best_pages.chains.select(
        "ano", "codigo", "is_complete", "newest_run"
    )
    name_col = batch_name(F.col("ano"), F.col("newest_run"), ASSEMBLED_SUFFIX).alias(
        "file_name"
    )
    lineage_cols = F.col("ano").alias("batch_year"), "codigo", "run_at", "is_complete"
    records = lookup_join(best_pages.kept, chain_metadata, ["ano", "codigo"]).select(
        name_col, *lineage_cols, F.explode("records").alias("record")
    )
    bronze_rows = to_bronze(records)
    csv_batches.write_batches(bronze_rows.select(schemas.BRONZE.names), bronze_dir)
    return bronze_rows.drop("file_name")


def _log_chain_warnings(best_chains: DataFrame) -> None:
    checks = {
        "come from an older run": F.col("run_at") < F.col("newest_run"),
        "have no complete download": ~F.col("is_complete"),
    }
    agg_exprs = (
        F.collect_set(F.when(condition, F.col("codigo")))
        for condition in checks.values()
    )
    for year, *code_lists in sorted(
        best_chains.groupBy("ano").agg(*agg_exprs).collect()
    ):
        for message, codes in zip(checks, code_lists):
            if codes:
                log.warning(
                    "%d: these codes %s: %s", year, message, ", ".join(sorted(codes))
                )
