"""CLI option definitions, keyed by command parameter name."""

import argparse
from datetime import datetime

from erario.cli.commands import DASHBOARD_PAGES, STREAMS
from erario.ingestion.download import DEFAULT_CONNECTIONS
from erario.plans.data_checks import DECLARED_CHECKS
from erario.plans.pipelines import RETRY_DELAY_SECONDS
from erario.reports.dashboard import DEFAULT_TOP_N, MAX_TOP_N, MIN_TOP_N


class Option:
    """A CLI argument and its ``argparse`` settings; positional if ``flag`` is None."""

    def __init__(self, flag: str | None, help_text: str, **settings):
        self.flag = flag
        self.settings = {"help": help_text, **settings}

    def add_to(self, parser: argparse.ArgumentParser, name: str) -> None:
        """Add the argument to the parser with ``name`` as its destination."""
        if self.flag is None:
            parser.add_argument(name, **self.settings)
        else:
            parser.add_argument(self.flag, dest=name, **self.settings)


def _path(flag: str, help_text: str) -> Option:
    return Option(flag, help_text, required=True, metavar="PATH")


OPTIONS = {
    "landing_dir": _path("--landing", "folder of the landed pages"),
    "bronze_dir": _path("--bronze", "folder of the bronze CSV batches"),
    "silver_dir": _path("--silver", "folder of the silver dataset"),
    "warehouse_dir": _path("--warehouse", "folder of the warehouse"),
    "served_dir": Option(
        "--warehouse", "folder of the warehouse to serve", metavar="PATH"
    ),
    "journal_dir": _path(
        "--journal", "folder that records the outcomes of each run's tasks"
    ),
    "seed_path": _path(
        "--seed", "CSV file with the columns nome_variante and nome_padrao"
    ),
    "feed_path": _path("--feed", "Parquet file or folder of raw dated records"),
    "tables_dir": _path(
        "--tables", "folder that holds each input table as <name>.parquet"
    ),
    "set_aside_dir": _path(
        "--set-aside", "folder for rows whose year is not their batch's"
    ),
    "state_dir": _path(
        "--state", "folder in which the job keeps its tables and its progress"
    ),
    "store": Option(
        "--store", "folder for the table or model that it keeps", metavar="PATH"
    ),
    "output": Option(
        "--output", "write all rows to this new Parquet folder", metavar="PATH"
    ),
    "rows": Option(
        "--rows", "rows to print (default: %(default)s)", type=int, default=50
    ),
    "year": Option("--year", "the year to work on (default: the latest)", type=int),
    "only_year": Option(
        "--year", "only this year (default: all)", type=int, metavar="YEAR"
    ),
    "asked_year": Option(
        "--year", "the year to ask for", type=int, required=True, metavar="YEAR"
    ),
    "run_at": Option(
        "--run-at",
        "UTC time that names the run; the same time resumes it (default: now; daily: 00:00 today)",
        type=datetime.fromisoformat,
        metavar="TIME",
    ),
    "with_download": Option(
        "--download", "fetch the pages of --year first", action="store_true"
    ),
    "connections": Option(
        "--connections",
        "requests in flight at once (default: %(default)s)",
        type=int,
        default=DEFAULT_CONNECTIONS,
    ),
    "pause": Option(
        "--pause", "seconds to wait before each request", type=float, default=0
    ),
    "retry_delay": Option(
        "--retry-delay",
        "seconds before a failed task is tried again (default: %(default)s)",
        type=float,
        default=RETRY_DELAY_SECONDS,
    ),
    "strict": Option(
        "--strict", "drop rows with malformed amounts", action="store_true"
    ),
    "skipped_checks": Option(
        "--skip",
        "leave out a check, one of: %(choices)s",
        action="append",
        default=[],
        choices=[check.name for check in DECLARED_CHECKS],
        metavar="CHECK",
    ),
    "job": Option(None, "the streaming job", choices=list(STREAMS)),
    "every": Option(
        "--every", "keep running at an interval like '5 minutes'", metavar="INTERVAL"
    ),
    "files_per_batch": Option(
        "--files-per-batch", "most files in a micro-batch", type=int
    ),
    "page": Option(None, "the dashboard's page", choices=DASHBOARD_PAGES),
    "top": Option(
        "--top",
        f"agencies in the ranking, {MIN_TOP_N} to {MAX_TOP_N} (default: %(default)s)",
        type=int,
        default=DEFAULT_TOP_N,
    ),
    "agencies": Option(
        "--agency", "an agency of the trend page", action="append", metavar="NAME"
    ),
    "statement": Option(None, "a Spark SQL statement"),
    "name": Option(None, "a name from `erario queries`"),
}
