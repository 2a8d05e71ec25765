"""Test what the bronze-to-gold jobs write, report and preserve, including on failure."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario import schemas
from erario.plans import (
    conformed,
    data_checks,
    inputs,
    loads,
    marts,
    models,
    pipelines,
    plain_sql,
    queries,
    silver,
)
from erario.plans.fact_merge import MergedFact
from erario.sources import csv_batches
from erario.sources.datasets import VersionedDataset, KeyedTable
from erario.sources.warehouse import (
    DIMENSION_TABLE,
    LOOKUP_TABLE,
    SILVER_TABLE,
    Warehouse,
)
from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    assert_rows_equal,
    make_bronze_row,
    make_silver_row,
    fetch_sql_rows,
)


def fail(*_):
    raise RuntimeError("made to fail")


class TestCleaning:
    # Synthetic batch: a row and its duplicate, a row without a year, and two invalid rows.
    BATCH = f"""{CSV_HEADER}
2024, Fundação ,01,pasta,9,"1.000,00","1,00","-0,50"
 2024 ,FUNDAÇÃO,01,Pasta ,9,"1.000,00","1,00","-0,50"
s/ano,  ,,,,"0,00","0,00",1234.56
2024,,01,Pasta,9,"1,00","1,00","1,00"
2024,Escola,01,Pasta,9,"1,00",sigiloso,"1,00"
"""
    CLEANED = [
        (2024, "FUNDAÇÃO", "01", "PASTA", "9", 1000.0, 1.0, -0.5),
        (None, "", None, None, None, 0.0, 0.0, 123456.0),
    ]

    @pytest.fixture
    def folders(self, tmp_path):
        (tmp_path / "gastos_2024_1.csv").write_text(self.BATCH, "utf-8-sig")
        return str(tmp_path), str(tmp_path / "silver")

    def test_accounts_for_every_row_and_is_idempotent(self, spark, folders, caplog):
        for _ in range(2):
            report = silver.clean_latest_batch(spark, *folders)
            assert report == silver.CleaningReport("gastos_2024_1.csv", 5, 2, 1, 2, 1)
            assert_rows_equal(
                silver.open_silver_dataset(spark, folders[1]).read(), self.CLEANED
            )
        assert "2 rows lack an agency or an amount" in caplog.text

    def test_strict_mode_drops_rows_with_malformed_amounts(self, spark, folders):
        silver.clean_latest_batch(spark, *folders, strict=True)
        assert_rows_equal(
            silver.open_silver_dataset(spark, folders[1]).read(), self.CLEANED[:1]
        )

    def test_missing_or_unreadable_batch_leaves_silver_unchanged(
        self, spark, folders, tmp_path
    ):
        silver.clean_latest_batch(spark, *folders)
        with pytest.raises(csv_batches.NoBatchError):
            silver.clean_latest_batch(spark, *folders, year=2020)
        (tmp_path / "gastos_2024_2.csv").write_text("<html>busy</html>")
        with pytest.raises(ValueError, match="lacks orgao"):
            silver.clean_latest_batch(spark, *folders)
        assert_rows_equal(
            silver.open_silver_dataset(spark, folders[1]).read(), self.CLEANED
        )

    def test_header_only_batch_is_reported_as_empty(self, spark, folders, tmp_path):
        (tmp_path / "gastos_2024_2.csv").write_text(CSV_HEADER)
        report = silver.clean_latest_batch(spark, *folders)
        assert report == silver.CleaningReport("gastos_2024_2.csv", 0, 0, 0, 0, 0)


def test_year_upsert_quarantines_mismatched_years_and_is_idempotent(
    spark, frame, tmp_path
):
    target = silver.open_silver_dataset(spark, f"{tmp_path}/silver")
    target.replace(
        frame(
            schemas.SILVER, [make_silver_row("OLD", 1.0, y) for y in (2022, 2023, None)]
        )
    )
    bronze = [
        make_bronze_row("gastos_2022_1.csv", "Stray", "1", "2021"),
        make_bronze_row("gastos_2023_1.csv", "Superseded", "1", "2023"),
        make_bronze_row("gastos_2023_2.csv", "New", "1", "2023"),
        make_bronze_row("gastos_2023_2.csv", "Undated", "1", "?"),
    ]
    for _ in range(2):
        silver.upsert_years(
            frame(schemas.BRONZE, bronze), target.folder, f"{tmp_path}/aside"
        )
    assert_rows_equal(
        target.read().select("ano", "orgao"),
        [(2022, "OLD"), (None, "OLD"), (2023, "NEW")],
    )
    quarantined_df = VersionedDataset(spark, f"{tmp_path}/aside").read()
    assert_rows_equal(quarantined_df.select("orgao"), [("STRAY",), ("UNDATED",)])


class TestDeclaredLoad:
    def test_every_record_is_loaded_or_quarantined_once(self, spark, frame, tmp_path):
        def make_record(record_id, pago, orgao="a", day="01/02/2023"):
            return (record_id, None, "", orgao, "1", "1", pago, day)

        accepted = [
            make_record(1, "0,005"),
            make_record(1, "0,005"),
            make_record(2, "-9.999.999.999.999,99"),
        ]
        rejected = [make_record(3, "9.999.999.999.999,995"), make_record(4, "x", None)]
        rejected += [make_record(5, "1", day="")]
        warehouse = Warehouse(spark, str(tmp_path))
        feed = frame(schemas.DATED_FEED, accepted + rejected * 2)
        assert loads.load_dated_payments(feed, warehouse) == 2
        assert_rows_equal(
            warehouse.read(loads.DATED_TABLE).select("record_id", "valor_pago"),
            [(1, Decimal("0.01")), (2, Decimal("-9999999999999.99"))],
        )
        assert_rows_equal(
            warehouse.read(loads.DATED_QUARANTINE_TABLE).select(
                "pago", "failed_column", "reason"
            ),
            [
                ("9.999.999.999.999,995", "pago", "unreadable"),
                ("x", "orgao", "missing"),
                ("1", "datareferencia", "missing"),
            ],
        )

    def test_missing_column_fails_the_load(self, spark, frame, tmp_path):
        feed = frame(schemas.DATED_FEED, []).drop("liquidado")
        with pytest.raises(ValueError, match="liquidado"):
            loads.load_dated_payments(feed, Warehouse(spark, str(tmp_path)))


class TestModels:
    def test_duplicate_lookup_variant_is_double_counted_and_reported(
        self, spark, frame, caplog
    ):
        payments = [
            make_silver_row("A", 1.0),
            make_silver_row("A", 4.0),
            make_silver_row("A", 0.0),
        ]
        staging_df = models.build_staging(
            frame(schemas.SILVER, [*payments, make_silver_row("Á", 2.0, None)])
        )
        lookup = frame(
            schemas.LOOKUP, [("A", "Alfa"), ("A", "Alfa"), ("Alfa", "Not again")]
        )
        assert_rows_equal(
            models.fact(staging_df, lookup).drop("orgao_superior", schemas.EXACT_TOTAL),
            [
                ("Alfa", 2023, 10.0, 4, 2.5, 1.0, 4.0),
                ("Á", None, 2.0, 1, 2.0, 2.0, 2.0),
            ],
        )
        assert marts.report_repeated_variants(lookup) == 1
        assert_rows_equal(spark.table(marts.DUPLICATE_VARIANTS_VIEW), [("A", 2, 1)])
        assert "more than once" in caplog.text

    def test_views_reflect_later_loads_and_keep_their_descriptions(
        self, spark, frame, tmp_path
    ):
        def load_warehouse(amounts: list[float], canonical_name: str) -> Warehouse:
            warehouse = Warehouse(spark, str(tmp_path))
            rows = [make_silver_row("A", amount) for amount in amounts]
            warehouse.replace_table(SILVER_TABLE, frame(schemas.SILVER, rows))
            warehouse.replace_table(
                LOOKUP_TABLE, frame(schemas.LOOKUP, [("A", canonical_name)])
            )
            return warehouse

        marts.publish_views(load_warehouse([1.0], "Old"))
        load_warehouse([2.0, 3.0], "New")
        for schema in ("", "gold."):
            for view, name in [(marts.STAGING, "A"), (marts.INTERMEDIATE, "New")]:
                actual = spark.table(schema + view).select("orgao", "pago")
                assert_rows_equal(actual, [(name, 2.0), (name, 3.0)])
        for name in (SILVER_TABLE, f"gold.{marts.STAGING}"):
            entries = [spark.catalog.getTable(name), *spark.catalog.listColumns(name)]
            assert all(entry.description for entry in entries)

    def test_data_dictionary_describes_every_column(self, spark, odd):
        dictionary_df = queries.data_dictionary(spark, odd)
        object_types = ["relation", "column"]
        description_cols = [
            f"{object_type}_description" for object_type in object_types
        ]
        assert (
            assert_matches_sql(
                dictionary_df.drop(*description_cols),
                odd,
                plain_sql.COLUMN_PROFILES_SQL,
            )
            == 32
        )
        assert all(all(row) for row in dictionary_df.select(description_cols).collect())

    def test_model_failure_skips_downstream_models(
        self, spark, odd, monkeypatch, caplog
    ):
        warehouse = inputs.warehouse(spark, odd)
        monkeypatch.setattr(models, "fact", fail)
        with pytest.raises(RuntimeError):
            marts.rebuild(warehouse)
        assert warehouse.dataset(DIMENSION_TABLE).version() == 0
        assert f"skipped: ['{marts.DIMENSION}']" in caplog.text

    def test_checks_report_failure_and_expose_failing_rows(self, spark, odd):
        warehouse = inputs.warehouse(spark, odd)
        built_models = marts.rebuild(warehouse)
        assert not data_checks.run_checks(warehouse, built_models)
        null_year_rows = fetch_sql_rows(
            odd, f"{plain_sql.STAGED_PAYMENTS_SQL} AND ano IS NULL"
        )
        assert_rows_equal(spark.table("falhas_stg_gastos_not_null_ano"), null_year_rows)
        passing_checks = [
            c
            for c in data_checks.DECLARED_CHECKS
            if c.column not in ("ano", "liquidado")
        ]
        assert data_checks.run_checks(warehouse, built_models, passing_checks)

    def test_conformed_star_schema_has_one_key_per_agency(
        self, spark, odd, as_if_large
    ):
        star_df = queries.conformed_star(spark, odd)
        assert_matches_sql(
            star_df.drop("orgao_id"), odd, plain_sql.CONFORMED_TOTALS_SQL
        )
        names, keys = zip(*star_df.select("orgao", "orgao_id").distinct().collect())
        assert len(names) == len(set(names)) == len(set(keys) - {None})

    @pytest.mark.parametrize("dimension_keys", [[1], [1, 2, 2]])
    def test_rejects_missing_or_duplicate_dimension_keys(self, frame, dimension_keys):
        fact = frame("id int", zip([1, 2]))
        dimension = frame("id int", zip(dimension_keys))
        with pytest.raises(ValueError, match="1 fact rows"):
            conformed.validate_dimension_key(fact, dimension, "id")


class TestFactMerge:
    PAID = {
        "gastos_2024_1.csv": {"SAME": "1", "GROWS": "1", "RETURNS": "1", "GOES": "1"},
        "gastos_2024_2.csv": {"SAME": "1", "GROWS": "2", "GOES": "1"},
        "gastos_2024_3.csv": {"SAME": "1", "GROWS": "2", "RETURNS": "1"},
    }
    LEDGER = [
        ("gastos_2024_1.csv", 4, 0, 0),
        ("gastos_2024_2.csv", 0, 1, 1),
        ("gastos_2024_3.csv", 1, 0, 1),
    ]
    FINAL = [
        ("SAME", 1.0, "gastos_2024_1.csv"),
        ("GROWS", 2.0, "gastos_2024_2.csv"),
        ("RETURNS", 1.0, "gastos_2024_3.csv"),
    ]

    @pytest.fixture
    def sources(self, frame):
        rows = [
            make_bronze_row(name, *row)
            for name, paid in self.PAID.items()
            for row in paid.items()
        ]
        return frame(schemas.BRONZE, rows), frame(schemas.LOOKUP, [])

    def assert_is_final(self, merged_fact):
        assert_rows_equal(
            merged_fact.table.read().select("orgao", "total_gastos", "changed_in"),
            self.FINAL,
        )
        assert_rows_equal(merged_fact.applied_batches(), self.LEDGER)

    def test_single_pass_merge_records_counts_per_batch(self, spark, sources, tmp_path):
        merged_fact = MergedFact(spark, str(tmp_path))
        assert merged_fact.merge(*sources) == list(self.PAID)
        assert merged_fact.merge(*sources) == []
        self.assert_is_final(merged_fact)

    def test_late_arriving_batch_is_recorded_as_skipped_once(
        self, spark, sources, tmp_path, caplog
    ):
        (bronze, lookup), (_, late_batch, newest_batch) = sources, self.PAID
        merged_fact = MergedFact(spark, str(tmp_path))
        merged_fact.merge(bronze.filter(F.col("file_name") != late_batch), lookup)
        for _ in range(2):
            assert merged_fact.merge(bronze, lookup) == []
        assert_rows_equal(merged_fact.skipped_batches(), [(late_batch, newest_batch)])
        assert caplog.text.count(f"{late_batch} is skipped") == 1

    def test_restart_applies_only_pending_batches(
        self, spark, sources, tmp_path, monkeypatch
    ):
        bronze, lookup = sources
        merged_fact = MergedFact(spark, str(tmp_path))
        merged_fact.merge(bronze.filter(F.col("file_name") == min(self.PAID)), lookup)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(KeyedTable, "upsert", fail)
            merged_fact.merge(bronze, lookup, batches_per_commit=1)
        assert_rows_equal(merged_fact.applied_batches(), self.LEDGER[:1])
        assert merged_fact.merge(bronze, lookup) == list(self.PAID)[1:]
        self.assert_is_final(merged_fact)


class TestDailyRun:
    def test_task_is_retried_once_after_delay(self, spark, tmp_path, monkeypatch):
        sleep_calls = []
        attempts = iter([fail, lambda: 7])
        monkeypatch.setattr(pipelines, "sleep", sleep_calls.append)
        journal = pipelines.RunJournal(spark, str(tmp_path))
        pipelines.run_tasks_with_retry(
            {"shaky": lambda: next(attempts)()}, journal, retry_delay=300
        )
        assert sleep_calls == [300]
        assert_rows_equal(
            spark.read.json(journal.folder).select("task", "outcome", "detail"),
            [
                ("shaky", "failed", "RuntimeError: made to fail"),
                ("shaky", "succeeded", "7"),
            ],
        )

    def test_restart_resumes_from_failed_task(self, spark, odd, tmp_path, monkeypatch):
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
        journal = pipelines.RunJournal(spark, f"{tmp_path}/journal")
        run_args = (odd, f"{tmp_path}/bronze", f"{tmp_path}/silver", warehouse, journal)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(silver, "clean_latest_batch", fail)
            pipelines.run_daily(*run_args, retry_delay=0)
        assert warehouse.dataset(SILVER_TABLE).version() == 0

        pipelines.run_daily(*run_args)
        assert journal.entries() == [
            ("ingest", "succeeded"),
            *[("clean", "failed")] * 2,
            ("load", "skipped"),
            ("clean", "succeeded"),
            ("load", "succeeded"),
        ]
        assert_matches_sql(
            warehouse.read(SILVER_TABLE), odd, plain_sql.LATEST_DOWNLOAD_CLEANED_SQL
        )
