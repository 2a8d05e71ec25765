"""Data quality checks for the models, evaluated in a single pass per model."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.money import sum_or_zero
from erario.plans import marts, models
from erario.sources.datasets import create_local_df
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "gold.resultado_testes"
REPORT_SCHEMA = schemas.layout(
    **dict.fromkeys(
        ["model_name", "check_name", "column_name", "status"], schemas.TEXT
    ),
    failures=schemas.LONG,
)
PASS = "pass"
FAIL = "fail"
MISSING_COLUMN = "missing_column"

VIOLATION_PREDICATES: dict[str, Callable[[Column], Column]] = {
    "not_null": lambda column: column.isNull(),
    "positive": lambda column: column <= 0,
}


@dataclass(frozen=True)
class Check:
    """A check that applies one of the ``VIOLATION_PREDICATES`` to a model column."""

    model: str
    kind: str
    column: str

    @property
    def name(self) -> str:
        """The check name, formatted as ``<model>.<column>.<kind>``."""
        return f"{self.model}.{self.column}.{self.kind}"

    @property
    def view_name(self) -> str:
        """The name of the view that exposes the failing rows."""
        return f"falhas_{self.model}_{self.kind}_{self.column}"

    def is_violated(self) -> Column:
        """Return a predicate matching the rows that fail the check."""
        return VIOLATION_PREDICATES[self.kind](F.col(self.column))


DECLARED_CHECKS = (
    Check(marts.STAGING, "not_null", "orgao"),
    Check(marts.STAGING, "not_null", "pago"),
    Check(marts.STAGING, "not_null", "ano"),
    Check(marts.INTERMEDIATE, "not_null", "orgao"),
    Check(marts.FACT, "not_null", "orgao"),
    Check(marts.FACT, "not_null", "ano"),
    Check(marts.FACT, "not_null", "liquidado"),
    Check(marts.FACT, "positive", "total_gastos"),
)


class StagingCheckObserver:
    """Counts staging check failures while the fact table is built, avoiding an extra scan."""

    def __init__(self, checks: Sequence[Check] = DECLARED_CHECKS):
        self._observation = Observation()
        self._checks = [
            check
            for check in checks
            if check.model == marts.STAGING and check.column in models.PAYMENT_COLUMNS
        ]

    def __call__(self, staging_df: DataFrame) -> DataFrame:
        counts = (
            F.count_if(check.is_violated()).alias(check.name) for check in self._checks
        )
        return staging_df.observe(
            self._observation, F.count("*").alias("n_rows"), *counts
        )

    def failures(self, fact_df: DataFrame) -> dict[Check, int]:
        """Return the failure counts after the fact table is written.

        Spark reports no metrics for an empty scan, so counts default to zero.
        """
        counts = self._observation.get if fact_df.inputFiles() else {}
        return {check: counts.get(check.name, 0) for check in self._checks}


def count_failures(
    model_dfs: Mapping[str, DataFrame],
    checks: Sequence[Check],
    fact_is_fresh: bool = False,
) -> dict[Check, int]:
    """Count the failing rows for each check whose column exists, in one pass per model.

    A freshly built fact table has the payment count for each key, so checks on those key columns
    of the intermediate view are evaluated against the fact table instead.
    """
    exprs_by_model = defaultdict(list)
    for index, check in enumerate(checks):
        model, weight = check.model, F.lit(1)
        if (
            fact_is_fresh
            and model == marts.INTERMEDIATE
            and check.column in schemas.FACT_KEY
        ):
            model, weight = marts.FACT, F.col("qtd_pagamentos")
        if check.column in model_dfs[model].columns:
            exprs_by_model[model] += [
                F.lit(index),
                sum_or_zero(F.when(check.is_violated(), weight)),
            ]
    count_dfs = [
        model_dfs[model].agg(F.create_map(*exprs))
        for model, exprs in exprs_by_model.items()
    ]
    count_rows = reduce(DataFrame.union, count_dfs).collect() if count_dfs else []
    return {
        checks[index]: n
        for (model_counts,) in count_rows
        for index, n in model_counts.items()
    }


def get_failing_rows(
    model_dfs: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> dict[Check, DataFrame]:
    """Return the failing rows for each check whose column exists."""
    return {
        check: model_dfs[check.model].filter(check.is_violated())
        for check in checks
        if check.column in model_dfs[check.model].columns
    }


def publish_failing_rows(
    model_dfs: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> None:
    """Register each check's failing rows as a temporary view under its ``view_name``."""
    for check, failing_df in get_failing_rows(model_dfs, checks).items():
        failing_df.createOrReplaceTempView(check.view_name)


def run_checks(
    warehouse: Warehouse,
    model_dfs: Mapping[str, DataFrame],
    checks: Sequence[Check] = DECLARED_CHECKS,
    watch: StagingCheckObserver | None = None,
) -> bool:
    """Write the check results, publish failing rows as views, and return whether all passed.

    A missing column does not block other checks. If provided, ``watch`` must have observed the
    fact table build that just completed.
    """
    publish_failing_rows(model_dfs, checks)
    failures = watch.failures(model_dfs[marts.FACT]) if watch else {}
    pending = [check for check in checks if check not in failures]
    failures |= count_failures(model_dfs, pending, fact_is_fresh=watch is not None)

    results = []
    for check in checks:
        n_failures = failures.get(check)
        status = MISSING_COLUMN if n_failures is None else FAIL if n_failures else PASS
        results.append((check.model, check.kind, check.column, status, n_failures))
        if status != PASS:
            detail = (
                "the column is missing"
                if n_failures is None
                else f"{n_failures} rows fail"
            )
            log.warning(
                "check %s on %s.%s: %s", check.kind, check.model, check.column, detail
            )
    warehouse.replace_table(
        REPORT_TABLE, create_local_df(warehouse.spark, results, REPORT_SCHEMA)
    )
    return all(failures.get(check) == 0 for check in checks)
