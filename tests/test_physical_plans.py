"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from erario import schemas
from erario.ingestion.chains import (
    EXPENSE_CHAIN_KEYS,
    PageChains,
    select_valid_responses,
)
from erario.operators.skew import SideTable
from erario.plans import bronze_history, cleaning, inputs, loads, marts, models
from erario.plans import queries as plans
from erario.plans.silver import open_silver_dataset
from erario.sources import tables
from erario.sources.datasets import VersionedDataset, KeyedTable
from erario.sources.warehouse import MANAGE_PARTITIONS_SETTING, SILVER_TABLE
from tests.support import make_bronze_row


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    configure({"spark.sql.debug.maxToStringFields": "100"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_fact_uses_filter_pushdown_column_pruning_and_partial_aggregation(
    spark, odd, plan_of
):
    plan = plan_of(inputs.fact(spark, odd))
    assert "GreaterThan(pago,0.0)" in plan
    assert "struct<ano:int,orgao:string,orgao_superior:string,pago:double>" in plan
    between_scan_and_shuffle = plan[: plan.index("FileScan")].rsplit("Exchange ", 1)[1]
    assert "partial_sum" in between_scan_and_shuffle


def test_dimension_adds_one_shuffle_to_fact_plan(spark, odd, plan_of):
    fact = inputs.fact(spark, odd)
    assert (
        count_shuffles(plan_of(models.build_agency_dimension(fact)))
        == count_shuffles(plan_of(fact)) + 1
    )


def test_lookup_is_broadcast_only_below_threshold(spark, odd, plan_of, configure):
    assert count_shuffles(plan_of(plans.int_normalized(spark, odd))) == 0
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in plan_of(plans.int_normalized(spark, odd))


@pytest.mark.parametrize(
    "name", ["silver.gastos", "stg_gastos", "gold.fato_gastos_por_orgao_ano"]
)
def test_year_filter_prunes_warehouse_partitions(spark, odd, plan_of, tmp_path, name):
    warehouse = inputs.warehouse(spark, odd, str(tmp_path))
    loads.load_silver(tables.path(odd, tables.SILVER), warehouse)
    marts.rebuild(warehouse)
    plan = plan_of(spark.table(name).filter("ano = 2023"))
    assert re.search(r"PartitionFilters: \[[^]]*= 2023", plan) and "(1 paths)" in plan


@pytest.mark.parametrize("is_tracked", ["true", "false"])
def test_catalog_has_all_year_partitions_including_null(
    spark, odd, configure, is_tracked
):
    configure({MANAGE_PARTITIONS_SETTING: is_tracked})
    warehouse = inputs.warehouse(spark, odd)
    loads.load_silver(tables.path(odd, tables.SILVER), warehouse)
    expected = dict(
        tables.read(spark, odd, tables.SILVER).groupBy("ano").count().collect()
    )
    actual = spark.table(warehouse.catalog_name(SILVER_TABLE)).groupBy("ano").count()
    assert None in expected and dict(actual.collect()) == expected


def test_cleaning_shuffles_once_and_parses_each_amount_once(spark, odd, plan_of):
    plan = plan_of(cleaning.clean(tables.read(spark, odd, tables.BRONZE)))
    assert count_shuffles(plan) == 1
    assert plan.count("replace(replace(pago") == 1


def test_page_bodies_are_never_shuffled(spark, odd, plan_of):
    pages = tables.read(spark, odd, tables.EXPENSE_PAGES)
    summary = PageChains.of(pages, EXPENSE_CHAIN_KEYS).summary()
    assert "body_text" not in plan_of(summary).rsplit("Exchange ", 1)[0]
    assert (
        count_shuffles(
            plan_of(
                select_valid_responses(
                    pages, SideTable.store(summary), EXPENSE_CHAIN_KEYS
                )
            )
        )
        == 0
    )


def test_year_filter_prunes_silver_partitions(spark, odd, plan_of, tmp_path):
    silver = open_silver_dataset(spark, str(tmp_path))
    silver.replace(tables.read(spark, odd, tables.SILVER))
    plan = plan_of(models.build_staging(silver.read()).filter(F.col("ano") == 2023))
    assert re.search(r"PartitionFilters: \[[^]]*= 2023", plan)


def test_keyed_table_filters_requested_keys_before_shuffle(spark, plan_of, tmp_path):
    df = spark.range(10)
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    for commit in range(2):
        table.upsert(commit, df)
    plan = plan_of(table.read(among=spark.range(2)))
    assert count_shuffles(plan) == 1 and "LeftSemi" in plan.split("Exchange ", 1)[1]


@pytest.fixture
def two_batches(frame):
    rows = [
        make_bronze_row(f"gastos_2024_{n}.csv", f"A{i}", "1,00")
        for n in "12"
        for i in range(50)
    ]
    return frame(schemas.BRONZE, rows)


def test_history_compaction_sorts_once_with_bounded_partition_size(
    spark, two_batches, plan_of, tmp_path, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(bronze_history, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        VersionedDataset, "replace_partitions", lambda _, df: written_dfs.append(df)
    )
    bronze_history.BronzeHistory(spark, str(tmp_path)).extend(two_batches)
    plan = plan_of(*written_dfs)
    assert count_shuffles(plan) == plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert ", 10), REPARTITION_BY_NUM" in plan


def test_versions_are_expanded_per_batch_after_shuffle(
    spark, two_batches, plan_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(bronze_history, "ROWS_PER_TASK", 10)
    history = bronze_history.BronzeHistory(spark, str(tmp_path))
    history.extend(two_batches)
    plan = plan_of(history._surplus(two_batches))
    assert count_shuffles(plan) == plan.count(", 20), REPARTITION_BY_NUM") == 2
    assert (
        "BroadcastHashJoin" in plan.split("Exchange ", 1)[0] and "Aggregate" not in plan
    )
