"""Tests for totals beyond double cent precision, NaN and infinities. All amounts are synthetic."""

from datetime import date, datetime
from math import inf, nan

import pytest

from erario import schemas
from erario.audits import batch_changes, payments, raw_files
from erario.plans import queries as plans
from erario.sources import tables
from tests.support import (
    assert_rows_equal,
    make_bronze_row,
    make_silver_row,
    write_tables,
)

HUGE_AMOUNT = "100.000.000.000.000.000,00"
OLD = "gastos_2024_1.csv"
NEW = "gastos_2024_2.csv"


@pytest.fixture(scope="module")
def huge(tmp_path_factory) -> str:
    """Write tables where yearly totals are 1e17 to 3e17 for Y, a cent more for Z and 2.00 for A."""
    silver = [
        make_silver_row(name, paid, 2020 + n)
        for n in (1, 2, 3)
        for name, paid in [("A", 2.0), ("Y", n * 1e17), ("Z", n * 1e17), ("Z", 0.01)]
    ]
    bronze = [
        make_bronze_row(name, agency, HUGE_AMOUNT)
        for name in (OLD, NEW)
        for agency in ("SAME", "CENT")
    ]
    entries = [("1,00", "1,00", "05/01/2024"), (HUGE_AMOUNT, HUGE_AMOUNT, "05/02/2024")]
    entries += [("0,00", "0,01", "05/03/2024")]
    feed = [
        (n, datetime(2024, 6, 1), "P", "Z", "1", *entry)
        for n, entry in enumerate(entries)
    ]
    rows_by_table = {tables.SILVER: silver, tables.LOOKUP: [], tables.DATED_FEED: feed}
    rows_by_table[tables.BRONZE] = [*bronze, make_bronze_row(NEW, "CENT", "0,01")]
    return write_tables(tmp_path_factory.mktemp("huge"), rows_by_table)


def test_one_cent_change_updates_large_fact_total(spark, huge):
    merged_df = plans.fact_incremental_merge(spark, huge).select(
        "orgao", "total_gastos", "changed_in"
    )
    assert_rows_equal(merged_df, [("SAME", 1e17, OLD), ("CENT", 1e17, NEW)])


def test_nan_and_infinity_propagate_only_to_their_own_totals(frame):
    payments_by_batch = {
        "huge": [
            ("A", HUGE_AMOUNT),
            ("A", HUGE_AMOUNT),
            ("B", "-1e300"),
            ("B", "1e300"),
        ],
        "nan": [("A", "NaN"), ("B", "-0,25"), ("B", "-0,25")],
        "endless": [(None, "-Infinity"), ("A", "1,50")],
    }
    rows = [
        make_bronze_row(f"gastos_{name}.csv", *row)
        for name in payments_by_batch
        for row in payments_by_batch[name]
    ]
    actual = raw_files.reconcile_payments(
        frame(schemas.BRONZE, rows), frame(schemas.LOOKUP, [])
    )
    assert_rows_equal(
        actual,
        [
            ("gastos_huge.csv", 2e17, 0.0, 1e17, -1e300, 0.0, 1e300),
            ("gastos_nan.csv", nan, 0.0, -0.25, -0.25, nan, nan),
            ("gastos_endless.csv", -inf, -inf, 0.0, 0.0, nan, 1.5),
        ],
    )


def test_restatements_handle_large_and_non_finite_totals(frame):
    old = [
        ("GROWS", "1e17"),
        ("NAN", "NaN"),
        ("ENDLESS", "Infinity"),
        ("FLIPS", "Infinity"),
    ]
    new = [
        ("GROWS", "2e17"),
        *old[1:3],
        ("NAN", "1"),
        ("ENDLESS", "1"),
        ("FLIPS", "-Infinity"),
    ]
    rows = [make_bronze_row(OLD, *row) for row in old] + [
        make_bronze_row(NEW, *row) for row in new
    ]
    assert_rows_equal(
        batch_changes.find_restatements(frame(schemas.BRONZE, rows)),
        [(NEW, "GROWS", "restated", 1e17, 2e17), (NEW, "FLIPS", "restated", inf, -inf)],
    )


def test_detects_stage_order_violation_in_large_amounts(frame):
    silver = frame(schemas.SILVER, [make_silver_row("A", 1e17 + 16, empenhado=1e17)])
    actual = payments.find_stage_order_violations(silver).select("rule_name", "excess")
    assert_rows_equal(actual, [("liquidado_over_empenhado", 16.0)])
