"""Tests for audits and name suggestions, using inputs small enough to verify by hand."""

from datetime import date
from itertools import product

import pytest

from erario import schemas
from erario.agencies import queries as agencies
from erario.agencies.plain_sql import CANONICAL_NAMES_SQL, UNMAPPED_NAMES_SQL
from erario.audits import payments, raw_files
from tests.support import (
    assert_rows_equal,
    make_bronze_row,
    edit_distance,
    make_silver_row,
    fetch_sql_rows,
)

BATCH = "gastos_2024_1.csv"


def test_reconciliation_accounts_for_all_amounts(frame):
    raw_payments = [("A", "1,00"), ("a", "1,00"), (None, "20,00")]
    raw_payments += [("B", "-0,30"), ("B", "400,00"), ("B", "?")]
    bronze_df = frame(
        schemas.BRONZE, [make_bronze_row(BATCH, *row) for row in raw_payments]
    )
    lookup_df = frame(schemas.LOOKUP, [("B", "Beta"), ("B", None), ("A", "Alfa")])
    expected = (BATCH, 421.70, 20.0, 1.0, -0.30, 400.0, 801.0)
    assert_rows_equal(raw_files.reconcile_payments(bronze_df, lookup_df), [expected])


def test_cleaning_counts_warn_only_on_data_loss(frame, caplog):
    raw_files.cleaning_counts(
        frame(schemas.BRONZE, [make_bronze_row(BATCH, "A", "1,00")] * 2)
    )
    assert not caplog.text
    raw_files.cleaning_counts(
        frame(schemas.BRONZE, [make_bronze_row(BATCH, "A", None)] * 2)
    )
    assert "removes 2 rows" in caplog.text


def test_inflated_amounts_ignore_valid_thousands_separators(frame):
    rows = [
        make_bronze_row(BATCH, "A", text)
        for text in ["12.34", " 0.5", "1.234", "1.234,56", "12"]
    ]
    expected = (BATCH, "pago", 2, 1239.0, 12.84, 1226.16)
    assert_rows_equal(
        raw_files.find_inflated_amounts(frame(schemas.BRONZE, rows)), [expected]
    )


def test_inflated_amounts_exclude_duplicate_and_invalid_rows(frame):
    rows = [make_bronze_row(BATCH, name, "12.34") for name in ("A", "A", "a ", None)]
    expected = (BATCH, "pago", 1, 1234.0, 12.34, 1221.66)
    assert_rows_equal(
        raw_files.find_inflated_amounts(frame(schemas.BRONZE, rows)), [expected]
    )


def test_duplicate_payments_are_distinct_records_within_seven_days(frame, any_size):
    day_by_record_id = {1: 1, 2: 8, 3: 16, 4: 16}
    rows = [
        (record_id, "A", 5.0, date(2024, 1, day))
        for record_id, day in day_by_record_id.items()
    ] * 3
    payments_df = frame(
        "record_id long, orgao string, pago double, data_referencia date", rows
    )
    duplicates_df = payments.find_duplicate_payments(payments_df).drop(
        "orgao", "pago", "data_referencia"
    )
    assert_rows_equal(duplicates_df, [(2, 1, 7), (4, 3, 0)])


def test_outliers_require_ten_payments_nonzero_spread_and_score_above_twenty(frame):
    amounts_by_code = {
        "flagged": [0.9] * 4 + [1.0] * 3 + [1.1] * 2 + [3.0, 3.01],
        "too few": [0.9] * 4 + [1.1] * 4 + [900.0],
        "no spread": [1.0] * 10 + [900.0],
    }
    rows = [
        make_silver_row(code, amount)
        for code, amounts in amounts_by_code.items()
        for amount in amounts
    ]
    outliers_df = payments.find_outliers(frame(schemas.SILVER, rows))
    assert_rows_equal(outliers_df, [("flagged", 2023, 3.01, 1.0, 20.1)])


def test_monetary_unit_sample_uses_inclusive_upper_bounds(frame):
    rows = [
        make_silver_row("A", 0.01),
        make_silver_row("B", 0.01),
        make_silver_row("B", 0.06),
    ]
    sample_df = payments.monetary_unit_sample(frame(schemas.SILVER, rows), n_hits=4)
    assert_rows_equal(
        sample_df,
        [(2023, 1, "A", 0.01), *((2023, hit, "B", 0.06) for hit in (2, 3, 4))],
    )


@pytest.mark.parametrize("tables_fixture", ["odd", "small_tables"])
def test_fuzzy_suggestions_return_all_pairs_within_edit_distance_two(
    spark, request, tables_fixture
):
    tables_dir = request.getfixturevalue(tables_fixture)
    pairs = product(
        fetch_sql_rows(tables_dir, UNMAPPED_NAMES_SQL),
        fetch_sql_rows(tables_dir, CANONICAL_NAMES_SQL),
    )
    distances = [
        (name, canonical_name, edit_distance(a, b))
        for (name, a), (canonical_name, b) in pairs
    ]
    expected = [row for row in distances if row[2] <= 2]
    assert {distance for _, _, distance in expected} >= {0, 1}
    assert_rows_equal(agencies.fuzzy_variant_suggestions(spark, tables_dir), expected)
