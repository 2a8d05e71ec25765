"""Tests for the fact table merge: edge-case rows, skewed agencies and shuffle count."""

import math
import re

import pytest
from pyspark.sql import functions as F

from erario import schemas
from erario.plans import fact_merge, plain_sql
from erario.plans.fact_merge import MergedFact
from erario.sources import tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_bronze_row,
    write_tables,
)

BATCH_FILES = [f"gastos_2024_{n}.csv" for n in range(3)]
LOOKUP = [
    ("LARGE", "Both"),
    ("SMALL", "Both"),
    ("SMALL", "Both"),
    ("GONE", None),
    (None, "None"),
]


def batch(batch_index):
    """Generate rows with duplicates, nulls, another year and names that match after cleaning."""
    file_name = BATCH_FILES[batch_index]
    payments = [("Large", f"{i},00") for i in range(30 + batch_index // 2)] + [
        (" large ", "1,00")
    ]
    payments += [
        ("Small", "2,50"),
        ("SMALL ", "2,50"),
        ("Small", None),
        (" ", "1,00"),
        ("", "1,00"),
    ]
    payments += [(None, "1,00")] * 30 + [("Gone", "1,00")] * (batch_index == 0)
    null_parent_row = (
        file_name,
        "2024",
        "Small",
        None,
        None,
        None,
        "1,00",
        "1,00",
        "4,00",
    )
    other_year_rows = [
        make_bronze_row(file_name, "Small", "1,00", ano) for ano in ("2023", None)
    ]
    return [
        *(make_bronze_row(file_name, *row) for row in payments),
        null_parent_row,
        *other_year_rows,
    ]


@pytest.fixture
def folder(tmp_path, monkeypatch):
    monkeypatch.setattr(fact_merge, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(fact_merge, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(fact_merge, "ROWS_PER_TASK", 20)
    rows = [row for n in range(len(BATCH_FILES)) for row in batch(n)]
    return write_tables(tmp_path, {tables.BRONZE: rows, tables.LOOKUP: LOOKUP})


@pytest.fixture
def sources(spark, folder):
    return [tables.read(spark, folder, name) for name in (tables.BRONZE, tables.LOOKUP)]


def test_merge_combines_salted_keys_and_variants_by_canonical_name(
    spark, any_size, folder, sources
):
    (bronze_df, lookup_df), merged_fact = sources, MergedFact(spark, f"{folder}/merged")
    merged_fact.merge(bronze_df.filter(F.col("file_name") == BATCH_FILES[0]), lookup_df)
    merged_fact.merge(bronze_df, lookup_df)
    assert_matches_sql(merged_fact.read(), folder, plain_sql.MERGED_FACT_SQL)
    expected_batches = [
        (BATCH_FILES[0], 4, 0, 0),
        (BATCH_FILES[1], 0, 0, 1),
        (BATCH_FILES[2], 0, 1, 0),
    ]
    assert_rows_equal(merged_fact.applied_batches(), expected_batches)


def test_only_skewed_agency_is_salted_and_task_count_scales_with_rows(sources):
    cleaned_df, n_tasks = fact_merge._clean_and_partition_by_key(sources[0])
    salt_counts = dict(
        cleaned_df.groupBy("orgao").agg(F.count_distinct("slice")).collect()
    )
    assert salt_counts == {"LARGE": 6, "SMALL": 1, "GONE": 1, "": 1}
    n_rows_with_agency = sources[0].filter("orgao IS NOT NULL").count()
    assert n_tasks == math.ceil(n_rows_with_agency / fact_merge.ROWS_PER_TASK)


def test_heavily_duplicated_row_is_deduplicated_before_repartitioning(
    frame, folder, monkeypatch
):
    monkeypatch.setattr(fact_merge.cleaning, "clean", lambda raw_df, **_: raw_df)
    rows = [make_bronze_row(BATCH_FILES[0], "Flood", "1,00")] * 500 + batch(0)
    deduplicated_df, _ = fact_merge._clean_and_partition_by_key(
        frame(schemas.BRONZE, rows)
    )
    assert_rows_equal(deduplicated_df, {row for row in rows if row[2] is not None})


def test_batch_without_valid_rows_deletes_facts_for_its_year(
    spark, frame, folder, sources
):
    merged_fact = MergedFact(spark, f"{folder}/merged")
    invalid_row = make_bronze_row(BATCH_FILES[1], None, None)
    merged_fact.merge(frame(schemas.BRONZE, batch(0)), sources[1])
    merged_fact.merge(frame(schemas.BRONZE, [invalid_row]), sources[1])
    assert merged_fact.read().isEmpty()
    assert_rows_equal(
        merged_fact.applied_batches(),
        [(BATCH_FILES[0], 4, 0, 0), (BATCH_FILES[1], 0, 0, 4)],
    )


def test_payments_are_shuffled_three_times(spark, frame, as_if_large, tmp_path, capsys):
    existing_df = MergedFact(spark, str(tmp_path)).table.read()
    merge_steps = fact_merge._build_merge_steps(spark, BATCH_FILES)
    bronze_df = frame(schemas.BRONZE, batch(0))
    lookup_df = frame(schemas.LOOKUP, LOOKUP)
    fact_merge._build_key_histories(
        existing_df, bronze_df, lookup_df, BATCH_FILES, merge_steps
    ).explain()
    exchanges = re.findall(
        r"Exchange hashpartitioning\((?:orgao|file_name)", capsys.readouterr().out
    )
    # The fourth exchange shuffles the lookup table for the join.
    assert len(exchanges) == 4
