"""The agency registry: the parent codes that each ingestion run is allowed to request."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from erario.functions import page_bodies
from erario.ingestion.chains import REGISTRY_CHAIN_KEYS, PageChains, get_latest_per_page
from erario.operators.skew import SideTable

log = logging.getLogger(__name__)

# Marks an invalid entry in the registry. The accented spelling is not a marker.
INVALID_MARKER = "INVALIDO"
ENTRY_TYPE = "struct<codigo:string,descricao:string>"


class Registry:
    """Landed registry pages for any number of runs. Each run has only a few pages."""

    def __init__(self, responses: DataFrame):
        by_run = responses.repartition(*REGISTRY_CHAIN_KEYS)
        status_cols = ["run_at", "pages_kept", "stop_reason"]
        run_status = (
            PageChains.of(by_run, REGISTRY_CHAIN_KEYS).summary().select(status_cols)
        )
        is_complete = F.col("stop_reason") == page_bodies.COMPLETE
        is_valid_page = is_complete & F.col("pagina").between(1, F.col("pages_kept"))
        entries = F.inline_outer(
            F.when(is_valid_page, page_bodies.parse_page_records(ENTRY_TYPE))
        )
        code = F.when(
            ~F.upper("descricao").contains(INVALID_MARKER), F.col("codigo")
        ).alias("codigo")
        # Every run has at least one excluded page, so it gets exactly one row with a null code.
        self._listings = SideTable.store(
            get_latest_per_page(by_run, REGISTRY_CHAIN_KEYS)
            .join(run_status.hint("merge"), "run_at")
            .select(*status_cols, "pagina", entries)
            .groupBy(*status_cols, code)
            .agg(F.count("*").alias("listings"), F.min("pagina").alias("first_page"))
        )

    @cached_property
    def _runs(self) -> list[Row]:
        return sorted(self._listings.rows.filter(F.col("codigo").isNull()).collect())

    def complete_runs(self) -> list[datetime]:
        """Return the runs whose download reached the registry's final, empty page."""
        return [
            run.run_at for run in self._runs if run.stop_reason == page_bodies.COMPLETE
        ]

    def report_broken_runs(self) -> None:
        """Log the failing page and stop reason of each incomplete run."""
        for run in self._runs:
            if run.stop_reason != page_bodies.COMPLETE:
                page, reason = run.pages_kept + 1, run.stop_reason
                log.error(
                    "the registry of run %s broke at page %d: %s",
                    run.run_at,
                    page,
                    reason,
                )

    def valid_codes(self) -> DataFrame:
        """Return each complete run's valid codes, with their ``listings`` and ``first_page``."""
        return self._listings.rows.dropna(subset="codigo").drop(
            "pages_kept", "stop_reason"
        )

    def code_table(self) -> SideTable:
        """Return valid ``run_at`` and ``codigo`` pairs as a lookup table with a measured size."""
        return replace(
            self._listings, rows=self.valid_codes().select("run_at", "codigo")
        )

    def newest_valid_codes(self) -> DataFrame:
        """Return the valid codes of the latest run that has any."""
        codes = self.code_table().rows
        latest_run_at = codes.select(F.max("run_at")).scalar()
        return codes.filter(F.col("run_at") == latest_run_at)
