"""Tests for row version history with edge-case rows, heavily duplicated rows and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from erario import schemas
from erario.plans import bronze_history, plain_sql
from erario.plans.bronze_history import BronzeHistory
from erario.sources import tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_bronze_row,
    write_tables,
)

BATCH_FILES = [f"gastos_{year}_{n}.csv" for n in range(5) for year in (2023, 2024)]


def make_null_row(file_name):
    return (file_name, *[None] * len(schemas.RAW_COLUMNS))


def make_edge_case_rows(n_null_rows):
    """Generate rows with nulls and empty strings that are added, removed or duplicated across batches."""
    rng, values = random.Random(0), (None, "", "1,00")
    distinct_rows = [
        make_bronze_row(name, orgao, pago)
        for name in BATCH_FILES
        for orgao in values
        for pago in values
    ]
    rows = [row for row in distinct_rows for _ in range(rng.choice([0, 1, 1, 1, 2]))]
    return rows + [make_null_row(name) for name in BATCH_FILES] * n_null_rows


@pytest.mark.parametrize("n_blanks", [1, 300])
def test_edge_case_rows_are_restored_after_two_incremental_loads(
    spark, frame, any_size, tmp_path, n_blanks
):
    rows = make_edge_case_rows(n_blanks)
    non_batch_rows = [make_null_row("resumo.csv"), make_null_row(None)]
    tables_dir = write_tables(tmp_path, {tables.BRONZE: rows + non_batch_rows})
    bronze_df = tables.read(spark, tables_dir, tables.BRONZE)
    history = BronzeHistory(spark, f"{tables_dir}/h")
    history.extend(bronze_df.filter(F.col("file_name").isin(BATCH_FILES[:5])))
    history.extend(bronze_df)
    assert_matches_sql(history.read(), tables_dir, plain_sql.ROW_VERSIONS_SQL)
    assert_rows_equal(history.restore(bronze_df), rows)

    history.verify(bronze_df.filter(F.col("file_name") == BATCH_FILES[4]))
    with pytest.raises(
        ValueError, match=f"restore {BATCH_FILES[2]}, {BATCH_FILES[-1]}$"
    ):
        history.verify(
            frame(
                schemas.BRONZE,
                [*rows[:-1], make_null_row(BATCH_FILES[2]), *non_batch_rows],
            )
        )


def test_heavily_duplicated_row_is_aggregated_before_repartitioning(
    spark, frame, tmp_path, monkeypatch
):
    original_repartition = bronze_history._deal
    row_counts = []

    def repartition_spy(df, n_rows):
        row_counts.append(df.count())
        return original_repartition(df, n_rows)

    monkeypatch.setattr(bronze_history, "_deal", repartition_spy)
    bronze_df = frame(schemas.BRONZE, make_edge_case_rows(300))
    history = BronzeHistory(spark, str(tmp_path))
    history.extend(bronze_df)
    history.verify(bronze_df)
    assert max(row_counts) == len(make_edge_case_rows(1))


def test_empty_input_produces_empty_history(spark, frame, tmp_path):
    bronze_df = frame(schemas.BRONZE, [])
    history = BronzeHistory(spark, str(tmp_path))
    history.extend(bronze_df)
    history.verify(bronze_df)
    assert history.read().isEmpty()
    with pytest.raises(ValueError, match=f"restore {BATCH_FILES[0]}$"):
        history.verify(frame(schemas.BRONZE, [make_null_row(BATCH_FILES[0])]))
