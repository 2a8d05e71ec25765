"""Test datasets, the bronze folder, the seed CSV, the warehouse and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from erario import schemas
from erario.sources import csv_archive, csv_batches, files, tables, workspace
from erario.sources.database import Database
from erario.sources.datasets import AppendLog, VersionedDataset, KeyedTable
from erario.sources.warehouse import Warehouse
from tests.support import CSV_HEADER, assert_rows_equal, make_bronze_row

KEY_VALUE_SCHEMA = schemas.layout(key=schemas.INT, value=schemas.TEXT)
JOB_FAILURE = (PySparkException, Py4JJavaError)
# Derby ships with Spark and runs embedded in the driver JVM, so it needs no port.
EMBEDDED_DATABASE = {
    "ERARIO_JDBC_URL": "jdbc:derby:memory:warehouse;create=true",
    "ERARIO_JDBC_DRIVER": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
}
# Synthetic strings covering CSV quoting and escaping edge cases.
SPECIAL_CHAR_STRINGS = [' a, "b" ', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf"]
SPECIAL_CHAR_STRINGS += ["#hash", "\t", "ção 🌊", None]


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    value = F.when(F.col("id") == 3, F.raise_error("made to fail")).otherwise("new")
    return (
        spark.range(4, numPartitions=4)
        .select(F.col("id").cast("int"), value)
        .toDF(*KEY_VALUE_SCHEMA.names)
    )


class TestDatasets:
    def test_failed_replace_preserves_previous_version(self, spark, frame, tmp_path):
        dataset = VersionedDataset(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        dataset.replace(frame(KEY_VALUE_SCHEMA, [(1, "old")]))
        with pytest.raises(JOB_FAILURE):
            dataset.replace(make_failing_df(spark))
        assert_rows_equal(dataset.read(), [(1, "old")])

    def test_reader_keeps_its_snapshot_after_replace(self, spark, frame, tmp_path):
        dataset = VersionedDataset(spark, str(tmp_path))
        snapshot_df = dataset.replace(frame(KEY_VALUE_SCHEMA, [(1, "old")]))
        dataset.replace(snapshot_df.withColumn("value", F.lit("new")))
        assert_rows_equal(snapshot_df, [(1, "old")])
        assert_rows_equal(dataset.read(), [(1, "new")])

    def test_replace_partitions_preserves_existing_files(self, spark, frame, tmp_path):
        dataset = VersionedDataset(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["key"]
        )
        dataset.replace_partitions(
            frame(KEY_VALUE_SCHEMA, [(1, "a"), (2, "a"), (2, "b"), (None, "a")])
        )
        initial_files = set(tmp_path.rglob("*.parquet"))
        dataset.replace_partitions(frame(KEY_VALUE_SCHEMA, [(2, "c"), (3, "c")]))
        with pytest.raises(JOB_FAILURE):
            dataset.replace_partitions(make_failing_df(spark))
        dataset.replace_partitions(frame(KEY_VALUE_SCHEMA, [(3, "d")]))
        assert_rows_equal(dataset.read(), [(1, "a"), (None, "a"), (2, "c"), (3, "d")])
        assert initial_files <= set(tmp_path.rglob("*.parquet"))

        dataset.replace(frame(KEY_VALUE_SCHEMA, [(9, "e")]))
        assert_rows_equal(dataset.read(), [(9, "e")])

    def test_replace_partitions_rejects_plain_parquet(self, spark, frame, tmp_path):
        df = frame(KEY_VALUE_SCHEMA, [(1, "a")])
        folder = str(tmp_path / "plain")
        df.write.parquet(folder)
        with pytest.raises(ValueError, match="plain Parquet"):
            VersionedDataset(
                spark, folder, KEY_VALUE_SCHEMA, partition_by=["key"]
            ).replace_partitions(df)

    def test_input_table_can_be_a_versioned_dataset(self, spark, frame, tmp_path):
        for name in ("Old", "New"):
            lookup_df = frame(schemas.LOOKUP, [("A", name)])
            tables.dataset(spark, str(tmp_path), tables.LOOKUP).replace(lookup_df)
        assert_rows_equal(
            tables.read(spark, str(tmp_path), tables.LOOKUP), [("A", "New")]
        )

    def test_append_is_idempotent_per_commit(self, spark, frame, tmp_path):
        log = AppendLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        assert_rows_equal(log.read(), [])
        for commit, value in [(0, "a"), (1, "b"), (1, "again")]:
            log.append(commit, frame(KEY_VALUE_SCHEMA, [(commit, value)]))
        assert_rows_equal(log.read(), [(0, "a"), (1, "b")])

    def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
        self, spark, frame, tmp_path
    ):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
        )
        expected = {}
        initial_values = {1: "a", None: "a", 2: "a"}
        for changes in [
            initial_values,
            {1: "b"},
            {2: None},
            {None: "c"},
            {2: "d", 1: None},
        ]:
            changes_df = frame(KEY_VALUE_SCHEMA, changes.items()).withColumn(
                "is_deleted", F.isnull("value")
            )
            table.upsert(table.next_commit(), changes_df)
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            assert_rows_equal(table.read(), expected.items())

    def test_keyed_table_discovers_new_commits_without_directory_listing(
        self, spark, frame, tmp_path
    ):
        writer, reader = (
            KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], 2)
            for _ in range(2)
        )
        writer.upsert(0, frame(KEY_VALUE_SCHEMA, [(0, "a")]))
        assert writer.next_commit() == reader.next_commit() == 1
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(AppendLog, "commits")
            for commit in (1, 2, 3):
                writer.upsert(commit, frame(KEY_VALUE_SCHEMA, [(commit, "a")]))
            assert_rows_equal(reader.read(), [(key, "a") for key in range(4)])


class TestBronzeFolder:
    def test_batches_round_trip_special_characters(self, spark, frame, tmp_path):
        rows = [
            make_bronze_row("gastos_2024_a b+[1]%.csv", text, text)
            for text in SPECIAL_CHAR_STRINGS
        ]
        csv_batches.write_batches(frame(schemas.BRONZE, rows), str(tmp_path))
        assert_rows_equal(csv_batches.read_written_batches(spark, str(tmp_path)), rows)
        _, path = csv_batches.get_latest_batch(spark, str(tmp_path))
        assert_rows_equal(
            csv_batches.read_batch(spark, path), [row[1:] for row in rows]
        )

    def test_existing_batch_is_not_overwritten(self, spark, frame, tmp_path):
        old_row = make_bronze_row("gastos_1.csv", "Old", "1")
        new_row = make_bronze_row("gastos_2.csv", "New", "1")
        csv_batches.write_batches(frame(schemas.BRONZE, [old_row]), str(tmp_path))
        incoming_df = frame(
            schemas.BRONZE, [make_bronze_row("gastos_1.csv", "New", "1"), new_row]
        )
        assert csv_batches.write_batches(incoming_df, str(tmp_path)) == ["gastos_2.csv"]
        assert_rows_equal(
            csv_batches.read_written_batches(spark, str(tmp_path)), [old_row, new_row]
        )

    def test_each_batch_is_appended_to_bronze_table_once(self, spark, frame, tmp_path):
        rows = [
            make_bronze_row(name, "A", "1")
            for name in ("gastos_1.csv", "gastos_a=b [2].csv")
        ]
        folder = f"{tmp_path}/csv"
        table_path = tables.path(str(tmp_path), tables.BRONZE)
        for row in rows:
            csv_batches.write_batches(frame(schemas.BRONZE, [row]), folder)
            assert csv_batches.append_new_batches(spark, folder, table_path) == [row[0]]
        assert_rows_equal(tables.read(spark, str(tmp_path), tables.BRONZE), rows)

    def test_partially_written_batch_is_not_visible(self, spark, tmp_path):
        raw_columns = dict.fromkeys(schemas.RAW_COLUMNS, F.col("value"))
        failing_df = make_failing_df(spark).withColumns(
            {"file_name": F.lit("gastos_1.csv"), **raw_columns}
        )
        with pytest.raises(JOB_FAILURE):
            csv_batches.write_batches(failing_df, str(tmp_path))
        with pytest.raises(csv_batches.NoBatchError):
            csv_batches.get_latest_batch(spark, str(tmp_path))

    def test_latest_batch_is_last_in_file_name_order(self, spark, tmp_path):
        batch_2023 = "gastos_2023_20250301_060000.csv"
        batch_2024 = "gastos_2024_20250101_060000.csv"
        for name in [
            batch_2023,
            batch_2024,
            "gastos_2025.csv.tmp",
            "Gastos_2025.csv",
            "resumo.csv",
        ]:
            (tmp_path / name).touch()
        assert csv_batches.get_latest_batch(spark, str(tmp_path))[0] == batch_2024
        assert csv_batches.get_latest_batch(spark, str(tmp_path), 2023)[0] == batch_2023

    def test_single_file_columns_are_resolved_by_header_name(self, spark, tmp_path):
        path = tmp_path / "gastos_1.csv"
        path.write_text(
            'pago,ORGAO,nota,liquidado,empenhado\r\n"1,00", A ,x,007,\r\n', "utf-8-sig"
        )
        expected = (None, " A ", None, None, None, None, "007", "1,00")
        assert_rows_equal(csv_batches.read_batch(spark, str(path)), [expected])

    @pytest.mark.parametrize(
        ("lines", "agencies"),
        [
            ('1,"A, ""x"""\n\n2,B\n', ['A, "x"', "B"]),
            ('1,"two\nlines"\n2,B\n', ["two\nlines", "B"]),
            ('1,5" pipe\n  \n2,B', ['5" pipe', None, "B"]),
        ],
    )
    def test_read_batch_returns_same_rows_for_file_and_folder(
        self, spark, tmp_path, lines, agencies
    ):
        (tmp_path / "part.csv").write_text(f"{CSV_HEADER}\n{lines}", "utf-8-sig")
        for path in (tmp_path / "part.csv", tmp_path):
            assert_rows_equal(
                csv_batches.read_batch(spark, str(path)).select("orgao"), zip(agencies)
            )

    def test_file_without_multiline_records_is_splittable(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.files.maxPartitionBytes": "200"})
        (tmp_path / "a.csv").write_text(CSV_HEADER + '\n2024,"A, B"' * 50)
        df = csv_batches.read_batch(spark, f"{tmp_path}/a.csv")
        assert (
            df.rdd.getNumPartitions() > 1 and df.filter("orgao = 'A, B'").count() == 50
        )

    @pytest.mark.parametrize("header", ["", "  "])
    def test_first_line_is_header_even_if_blank(self, spark, frame, tmp_path, header):
        raw_lines = [header, CSV_HEADER, "", "  ", "2020,A"]
        lines = [
            ("a.csv", line_number, text)
            for line_number, text in enumerate(raw_lines, 1)
        ]
        csv_archive.restore_files(frame(schemas.CSV_LINES, lines), f"{tmp_path}/files")
        actual_df = csv_archive.scan_files(spark, f"{tmp_path}/files").rows
        assert_rows_equal(actual_df, [("a.csv", *[None] * 8)] * 3)

    def test_archive_scan_reports_header_drift(self, spark, tmp_path, caplog):
        (tmp_path / "usual.csv").write_text(f"{CSV_HEADER}\n2020,A\n", "utf-8-sig")
        (tmp_path / "drift.csv").write_text(
            f"nota,{CSV_HEADER.removesuffix(',pago')}\nx,2021,B\n"
        )
        scan = csv_archive.scan_files(spark, str(tmp_path))
        actual_df = scan.rows.select("file_name", "ano", "orgao")
        assert_rows_equal(
            actual_df, [("usual.csv", "2020", "A"), ("drift.csv", "2021", "B")]
        )
        assert_rows_equal(scan.header_drift, [("drift.csv", ["pago"], ["nota"])])
        assert "drift.csv" in caplog.text

    def test_large_file_is_restored_and_read_as_part_files(
        self, spark, frame, tmp_path, configure
    ):
        configure({"spark.sql.files.maxPartitionBytes": "64"})
        lines = [("a.csv", 1, "orgao,ano")]
        lines += [("a.csv", n, f"Agência {n},2020") for n in range(2, 40)]
        csv_archive.restore_files(
            frame(schemas.CSV_LINES, lines), f"{tmp_path}/files", 10
        )
        assert len(list(tmp_path.rglob("part-*.txt"))) == 4
        actual_df = csv_archive.scan_files(spark, f"{tmp_path}/files").rows.select(
            "orgao"
        )
        assert_rows_equal(actual_df, [(f"Agência {n}",) for n in range(2, 40)])


class TestSeed:
    def test_round_trips_special_characters(self, spark, frame, tmp_path):
        rows = [(text, text) for text in SPECIAL_CHAR_STRINGS] * 2
        csv_batches.write_seed(
            frame(schemas.LOOKUP, [*rows, ("", "x")]), f"{tmp_path}/seed"
        )
        assert_rows_equal(
            csv_batches.read_seed(spark, f"{tmp_path}/seed"), [*rows, (None, "x")]
        )

    @pytest.mark.parametrize(
        "text", ["de,para\nA,B\n", "nome_variante,nome_padrao\nA,B, C\n"]
    )
    def test_rejects_invalid_header_or_unquoted_comma(self, spark, tmp_path, text):
        (tmp_path / "seed.csv").write_text(text)
        with pytest.raises(JOB_FAILURE):
            csv_batches.read_seed(spark, f"{tmp_path}/seed.csv").collect()


class TestWarehouse:
    def test_replace_table_updates_catalog_schema(self, spark, frame, tmp_path):
        warehouse = Warehouse.from_environment(spark, str(tmp_path), {})
        warehouse.replace_table("gold.example", frame("other double", [(1.0,)]))
        warehouse.replace_table("gold.example", frame(KEY_VALUE_SCHEMA, [(1, "a")]))
        assert_rows_equal(spark.sql("SELECT key, value FROM gold.example"), [(1, "a")])
        assert spark.catalog.databaseExists("silver")

    def test_replace_rows_preserves_schema(self, spark, frame, tmp_path):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.replace_table(
            "gold.example", frame("value string, key bigint", [("a", 1)])
        )
        stored_df = warehouse.replace_rows(
            "gold.example", frame(KEY_VALUE_SCHEMA, [(2, "b")]), KEY_VALUE_SCHEMA
        )
        assert stored_df.dtypes == [("value", "string"), ("key", "bigint")]
        assert_rows_equal(stored_df, [("b", 2)])

    def test_register_tables_restores_catalog_entries(self, spark, frame, tmp_path):
        Warehouse(spark, str(tmp_path)).replace_table(
            "gold.example", frame(KEY_VALUE_SCHEMA, [(1, "a")])
        )
        spark.sql("DROP TABLE gold.example")
        assert Warehouse(spark, str(tmp_path)).register_tables() == ["gold.example"]
        assert_rows_equal(spark.table("gold.example"), [(1, "a")])

    def test_managed_table_is_not_dropped(self, spark, frame, tmp_path):
        spark.sql("CREATE SCHEMA IF NOT EXISTS gold")
        frame(KEY_VALUE_SCHEMA, [(1, "theirs")]).write.saveAsTable("gold.managed")
        with pytest.raises(ValueError, match="not an external table"):
            Warehouse(spark, str(tmp_path)).replace_table(
                "gold.managed", frame(KEY_VALUE_SCHEMA, [])
            )
        assert_rows_equal(spark.table("gold.managed"), [(1, "theirs")])

    def test_tables_are_replicated_to_configured_database(self, spark, frame, tmp_path):
        warehouse = Warehouse.from_environment(spark, str(tmp_path), EMBEDDED_DATABASE)
        rows = list(enumerate([*SPECIAL_CHAR_STRINGS, "x" * 1000]))
        warehouse.replace_table("silver.example", frame("other double", [(1.0,)]))
        warehouse.replace_table("silver.example", frame(KEY_VALUE_SCHEMA, rows))
        assert_rows_equal(warehouse.database.read("silver.example"), rows)
        warehouse.replace_rows(
            "silver.example", frame(KEY_VALUE_SCHEMA, rows[:2]), KEY_VALUE_SCHEMA
        )
        assert_rows_equal(warehouse.database.read("silver.example"), rows[:2])

    @pytest.mark.parametrize("keep_layout", [False, True])
    def test_failed_load_preserves_existing_rows(self, spark, frame, keep_layout):
        database = Database.from_environment(spark, EMBEDDED_DATABASE)
        database.load("failing.example", frame(KEY_VALUE_SCHEMA, [(1, "old")]))
        with pytest.raises(JOB_FAILURE):
            database.load("failing.example", make_failing_df(spark), keep_layout)
        with pytest.raises(JOB_FAILURE):
            database.load(
                "failing.example", frame("unknown int", [(1,)]), keep_layout=True
            )
        assert_rows_equal(database.read("failing.example"), [(1, "old")])
        assert spark.sql(f"SHOW TABLES IN {database.catalog}.failing").count() == 1

    def test_load_is_retried_after_duplicate_write(
        self, spark, frame, tmp_path, monkeypatch
    ):
        database = Warehouse.from_environment(
            spark, str(tmp_path), EMBEDDED_DATABASE
        ).database
        df = frame(KEY_VALUE_SCHEMA, [(1, "a")])
        original_write = database._write
        attempt_dfs = iter([df.union(df), df])
        monkeypatch.setattr(
            database,
            "_write",
            lambda target, _: original_write(target, next(attempt_dfs)),
        )
        database.load("silver.example", df, keep_layout=False)
        assert_rows_equal(database.read("silver.example"), [(1, "a")])


class TestWorkspace:
    def test_materializes_to_shared_folder(self, spark):
        materialized_df, row_count = workspace.materialize_and_aggregate(
            spark.range(9), F.count("*")
        )
        shared_folder = Path(
            files.qualify_path(spark, workspace.get_shared_folder(spark))
        )
        assert row_count == materialized_df.count() == 9
        assert {
            Path(path).is_relative_to(shared_folder)
            for path in materialized_df.inputFiles()
        } == {True}

    def test_interim_copy_is_deleted_on_context_exit(self, spark):
        with workspace.interim_copy(spark, spark.range(9)) as materialized_df:
            path = materialized_df.inputFiles()[0]
            assert files.exists(spark, path)
        assert not files.exists(spark, path)

    def test_checkpointer_deletes_previous_checkpoint(self, spark):
        checkpointer = workspace.IterationCheckpointer()
        first_df = checkpointer.store(spark.range(9))
        second_df = checkpointer.store(first_df.filter("id > 4"))
        assert (
            not files.exists(spark, first_df.inputFiles()[0]) and second_df.count() == 4
        )

    def test_cluster_requires_shared_folder_setting(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
            workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
