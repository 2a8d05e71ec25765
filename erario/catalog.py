"""Catalog of named queries: the public functions in each package's ``queries`` module.

A query takes a SparkSession and a directory of input tables. Queries that persist a table or model
also take ``store``, the directory where each run replaces it (by default, a new shared directory).
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingestion",
    "plans",
    "reports",
    "audits",
    "agencies",
    "learning",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"erario.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
