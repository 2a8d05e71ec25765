"""Orchestration for the daily warehouse load and the bronze-to-gold pipeline."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, is_dataclass
from datetime import UTC, datetime
from time import sleep

from pyspark.sql import SparkSession

from erario.ingestion.batches import IngestReport, ingest_pages
from erario.plans import data_checks, loads, marts, silver
from erario.sources import csv_batches, files, tables
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
NOTHING_TO_LOAD = "nothing_to_load"


@dataclass(frozen=True)
class RunJournal:
    """Task outcomes for one run, stored as numbered JSON files readable by ``spark.read.json``."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[tuple[str, str]]:
        """Return the ``(task, outcome)`` pair of each entry, oldest first."""
        file_names = files.list_names(self.spark, self.folder)
        name_parts = (name.split(".") for name in file_names if name.endswith(".json"))
        return [(task, outcome) for _, task, outcome, _ in name_parts]

    def record(self, task: str, outcome: str, detail: object = None) -> None:
        """Append a task outcome to the journal."""
        path = f"{self.folder}/{len(self.entries()):06d}.{task}.{outcome}.json"
        detail = asdict(detail) if is_dataclass(detail) else detail
        entry = {
            "task": task,
            "outcome": outcome,
            "at": datetime.now(UTC),
            "detail": detail,
        }
        files.publish_json(self.spark, path, entry)


def run_tasks_with_retry(
    tasks: Mapping[str, Callable[[], object]], journal: RunJournal, retry_delay: float
) -> str:
    """Run the tasks not yet marked as succeeded in the journal, retrying each once on failure.

    A second failure is raised. A task that returns ``NOTHING_TO_LOAD`` ends the run with that
    outcome instead of ``SUCCEEDED``. In both cases, downstream tasks are recorded as skipped.
    """
    completed = {task for task, outcome in journal.entries() if outcome == SUCCEEDED}
    pending = [name for name in tasks if name not in completed]
    log.info(
        "tasks to run: %s", ", ".join(pending) or "none, the journal shows all as done"
    )
    for index, name in enumerate(pending):
        outcome, error = _attempt_task(name, tasks[name], journal)
        if error is not None:
            log.warning(
                "task %s failed (%s); trying again in %s s", name, error, retry_delay
            )
            sleep(retry_delay)
            outcome, error = _attempt_task(name, tasks[name], journal)
        if outcome != SUCCEEDED:
            for downstream_task in pending[index + 1 :]:
                journal.record(downstream_task, SKIPPED)
            if error is not None:
                raise error
            log.warning(
                "task %s found nothing to load; the warehouse stays as it was", name
            )
            return outcome
    return SUCCEEDED


def _attempt_task(
    name: str, task: Callable[[], object], journal: RunJournal
) -> tuple[str, Exception | None]:
    try:
        result = task()
    except Exception as error:
        journal.record(name, FAILED, f"{type(error).__name__}: {error}")
        return FAILED, error
    outcome = NOTHING_TO_LOAD if result == NOTHING_TO_LOAD else SUCCEEDED
    journal.record(name, outcome, result)
    return outcome, None


def run_daily(
    landing_dir: str,
    bronze_dir: str,
    silver_dir: str,
    warehouse: Warehouse,
    journal: RunJournal,
    year: int | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
    download: Callable[[], object] | None = None,
) -> str:
    """Ingest pages from the landing directory, clean the latest batch and load the warehouse.

    Returns ``SUCCEEDED``, or ``NOTHING_TO_LOAD`` if bronze still has no batch after ingestion.
    ``download``, if given, runs first to fetch the pages. Tasks share state only through the
    directories, so rerunning with the same journal resumes from the first incomplete task.
    """
    spark = warehouse.spark

    def ingest() -> IngestReport:
        registry_pages = tables.read(spark, landing_dir, tables.REGISTRY_PAGES)
        expense_pages = tables.read(spark, landing_dir, tables.EXPENSE_PAGES)
        return ingest_pages(registry_pages, expense_pages, bronze_dir, year)

    def clean() -> silver.CleaningReport | str:
        if not csv_batches.list_batches(spark, bronze_dir, year):
            return NOTHING_TO_LOAD
        return silver.clean_latest_batch(spark, bronze_dir, silver_dir, year)

    tasks = {
        **({} if download is None else {"download": download}),
        "ingest": ingest,
        "clean": clean,
        "load": lambda: loads.load_silver(silver_dir, warehouse),
    }
    return run_tasks_with_retry(tasks, journal, retry_delay)


def run_bronze_to_gold(
    bronze_dir: str,
    silver_dir: str,
    seed_path: str,
    warehouse: Warehouse,
    checks: Sequence[data_checks.Check] = data_checks.DECLARED_CHECKS,
) -> bool:
    """Clean, load, seed and build the models, then return whether all data quality checks passed.

    An error in any stage is raised and stops the pipeline. Failed checks are recorded in the
    warehouse's report and do not remove any rows.
    """
    silver.clean_latest_batch(warehouse.spark, bronze_dir, silver_dir)
    loads.load_silver(silver_dir, warehouse)
    loads.load_seed(seed_path, warehouse)
    observer = data_checks.StagingCheckObserver(checks)
    return data_checks.run_checks(
        warehouse, marts.rebuild(warehouse, observer), checks, observer
    )
