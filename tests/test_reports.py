"""Test dashboard parameters and caching, and compare approximate results with exact ones."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from erario.audits import queries as audits
from erario.audits.plain_sql import EXACT_PROFILE_SQL
from erario.reports import estimates, plain_sql, queries
from erario.sources import tables
from tests.support import (
    assert_rows_equal,
    make_silver_row,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def many_values(tmp_path_factory) -> str:
    """Write high-cardinality tables with more distinct values than any sketch can retain."""
    rng = random.Random(11)
    skewed_codes = ["hot"] * 330 + ["one percent"] * 11 + ["too rare"] * 4 + [None] * 5
    codes = [
        rng.choice(skewed_codes) if rng.random() < 0.35 else str(n)
        for n in range(60_000)
    ]
    silver_rows = [
        make_silver_row(
            code or "", round(rng.lognormvariate(5, 2), 2), rng.choice([2023, None])
        )
        for code in codes
    ]
    bronze_rows = [
        ("gastos_1.csv", "", code, code, None, "9", "1", "2", "3") for code in codes
    ]
    rows_by_table = {
        tables.SILVER: silver_rows,
        tables.LOOKUP: [],
        tables.BRONZE: bronze_rows,
    }
    return write_tables(tmp_path_factory.mktemp("many"), rows_by_table)


@pytest.fixture(params=["odd", "many_values"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_last_column_is_near(estimated_df, exact_rows: list[tuple]) -> None:
    expected = {row[:-1]: row[-1] for row in exact_rows}
    actual = {row[:-1]: row[-1] for row in estimated_df.collect()}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_agency_counts_are_within_five_percent(spark, folder):
    exact_rows = fetch_sql_rows(folder, plain_sql.EXACT_AGENCY_COUNTS_SQL)
    assert_last_column_is_near(queries.approx_kpi_distincts(spark, folder), exact_rows)


def test_filtered_sketches_can_be_merged(frame):
    rows = [(1, "P", "A", 1), (2, "P", "A", 1), (2, "P", "", 1), (3, "P", "C", 1)]
    fact_df = frame(
        "ano int, orgao_superior string, orgao string, qtd_pagamentos long", rows
    )
    counts_df = estimates.estimate_agency_counts(
        estimates.agency_sketches(fact_df).filter(F.col("ano") < 3)
    )
    assert_rows_equal(counts_df.filter(F.col("depth_no") == 0), [(0, None, None, 3, 2)])


def test_bronze_profile_is_exact_except_for_distinct_counts(spark, folder):
    exact_rows = fetch_sql_rows(folder, EXACT_PROFILE_SQL)
    assert_last_column_is_near(audits.approx_bronze_profile(spark, folder), exact_rows)


def test_approx_quantiles_are_actual_payments_within_rank_tolerance(spark, folder):
    payments_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(folder, plain_sql.SORTED_PAYMENTS_SQL)
    }
    for row in queries.approx_payment_quantiles(spark, folder).collect():
        payments = payments_by_group.pop(row[:2])
        assert row.qtd_pagamentos == len(payments) and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(payments, row[name]) + 1,
                bisect_right(payments, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(payments)) for rank in ranks)
                <= 0.005 * len(payments) + 1
            )
    assert not payments_by_group


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    heavy_hitters = {
        row[:2]: row for row in queries.approx_heavy_agencies(spark, folder).collect()
    }
    for parent, agency, row_count, parent_rows in fetch_sql_rows(
        folder, plain_sql.ROWS_PER_AGENCY_SQL
    ):
        if reported := heavy_hitters.pop((parent, agency), None):
            assert reported.parent_rows == parent_rows
            assert (
                row_count
                >= 0.005 * parent_rows
                >= abs(reported.estimated_rows - row_count)
            )
        else:
            assert row_count < 0.01 * parent_rows
    assert not heavy_hitters
