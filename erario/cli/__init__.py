"""The ``erario`` CLI, with one subcommand per job. Spark settings come from ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from erario.cli import commands
from erario.cli.options import OPTIONS

log = logging.getLogger(__name__)

COMMANDS = {
    "download": commands.download,
    "ingest": commands.ingest,
    "clean": commands.clean,
    "load": commands.load,
    "seed": commands.load_seed,
    "build": commands.build,
    "check": commands.check,
    "describe": commands.describe,
    "daily": commands.daily,
    "gold": commands.gold,
    "tabulate": commands.tabulate,
    "upsert-years": commands.upsert_years,
    "merge-fact": commands.merge_fact,
    "load-dated": commands.load_dated,
    "stream": commands.stream,
    "dashboard": commands.dashboard,
    "sql": commands.sql,
    "query": commands.query,
    "queries": commands.list_queries,
}
SUCCESS = 0
CHECKS_FAILED = 1
JOB_FAILED = 2
NOTHING_TO_LOAD = 3


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, selecting each subcommand's ``OPTIONS`` from its function signature."""
    parser = argparse.ArgumentParser(
        prog="erario", description="Government expenses on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in inspect.signature(command).parameters:
            if parameter != "spark":
                OPTIONS[parameter].add_to(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.builder.appName("erario").getOrCreate()
    try:
        command(**options)
    except commands.ChecksFailedError as failure:
        log.error("%s", failure)
        return CHECKS_FAILED
    except commands.NothingToLoadError:
        return NOTHING_TO_LOAD
    except (OSError, ValueError) as error:
        log.error("%s", error)
        return JOB_FAILED
    except Exception:
        log.exception("the job failed")
        return JOB_FAILED
    return SUCCESS
