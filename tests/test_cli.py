"""End-to-end CLI tests, from landed pages to the dashboard."""

from pathlib import Path

import pytest

from erario import catalog, cli, schemas
from erario.plans import plain_sql
from erario.plans.fact_merge import MergedFact
from erario.plans.loads import DATED_TABLE
from erario.plans.silver import open_silver_dataset
from erario.sources.database import Database
from erario.sources.warehouse import FACT_TABLE, SILVER_TABLE, Warehouse
from erario.streaming.plain_sql import FEED_FACT_SQL
from tests.support import CSV_HEADER, assert_matches_sql, assert_rows_equal


def run(*args: str, **options: Path | str) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*args, *flags])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(command, "--help")
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_queries_command_lists_all_catalog_queries(capsys):
    assert run("queries") == cli.SUCCESS
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())


def test_csv_batch_to_dashboard_end_to_end(spark, tmp_path, capsys):
    # Synthetic batch and seed files.
    lines = [
        CSV_HEADER,
        '2023,fdo,1,Pasta,9,1,1,"1.000,00"',
        '2024,Fdo,1,Pasta,9,1,1,"1.250,00"',
    ]
    (tmp_path / "gastos_2024_1.csv").write_text("\n".join(lines), "utf-8-sig")
    seed_path = tmp_path / "seed.csv"
    silver_dir = tmp_path / "silver"
    warehouse_dir = tmp_path / "warehouse"
    seed_path.write_text("nome_variante,nome_padrao\nFDO,Fundo\n")

    exit_code = run(
        "gold",
        bronze=tmp_path,
        silver=silver_dir,
        seed=seed_path,
        warehouse=warehouse_dir,
    )
    assert exit_code == cli.CHECKS_FAILED
    failing_check = "fato_gastos_por_orgao_ano.liquidado.not_null"
    assert run("check", warehouse=warehouse_dir, skip=failing_check) == cli.SUCCESS

    seed_path.write_text("nome_variante,nome_padrao\nFDO,Fundo Novo\n")
    assert run("seed", seed=seed_path, warehouse=warehouse_dir) == cli.SUCCESS
    assert run("build", warehouse=warehouse_dir) == cli.SUCCESS
    expected_by_page = {
        "kpis": "R$ 2,250.00",
        "top": "1,250.00",
        "trend": "25.0",
        "options": "Fundo Novo",
    }
    for page, text in expected_by_page.items():
        assert run("dashboard", page, warehouse=warehouse_dir) == cli.SUCCESS
        assert text in capsys.readouterr().out
    statement = """SELECT DISTINCT total_historico FROM int_gastos_normalizado AS payments
        JOIN gold.dim_orgaos AS agencies ON agencies.orgao = normalizar_orgao(payments.orgao)"""
    assert run("sql", statement, warehouse=warehouse_dir) == cli.SUCCESS
    assert "2250.0" in capsys.readouterr().out
    assert run("describe", warehouse=warehouse_dir) == cli.SUCCESS
    assert "Number of payments." in capsys.readouterr().out


def test_daily_run_matches_individual_steps(spark, odd, tmp_path):
    bronze_dir = tmp_path / "bronze"
    silver_dir = tmp_path / "silver"
    # One run has an incomplete registry; batches from the other runs are still written.
    assert run("ingest", landing=odd, bronze=bronze_dir) == cli.JOB_FAILED
    assert run("ingest", landing=odd, bronze=bronze_dir, year="2023") == cli.SUCCESS
    assert run("clean", bronze=bronze_dir, silver=silver_dir) == cli.SUCCESS
    assert run("load", silver=silver_dir, warehouse=tmp_path / "steps") == cli.SUCCESS
    paths = {
        "landing": odd,
        "bronze": bronze_dir,
        "silver": silver_dir,
        "journal": tmp_path / "journal",
    }
    assert run("daily", **paths, warehouse=tmp_path / "daily") == cli.SUCCESS
    for name in ("steps", "daily"):
        loaded_df = Warehouse(spark, f"{tmp_path}/{name}").read(SILVER_TABLE)
        assert_matches_sql(loaded_df, odd, plain_sql.LATEST_DOWNLOAD_CLEANED_SQL)


def test_daily_run_without_batch_returns_nothing_to_load(spark, empty_tables, tmp_path):
    paths = {
        name: tmp_path / name for name in ("bronze", "silver", "warehouse", "journal")
    }
    assert run("daily", landing=empty_tables, **paths) == cli.NOTHING_TO_LOAD
    assert_rows_equal(
        spark.read.json(str(paths["journal"])).select("task", "outcome"),
        [("ingest", "succeeded"), ("clean", "nothing_to_load"), ("load", "skipped")],
    )


def test_dashboard_reads_existing_database_without_load_step(
    spark, frame, monkeypatch, capsys
):
    assert run("dashboard", "kpis") == cli.JOB_FAILED
    monkeypatch.setenv("ERARIO_JDBC_URL", "jdbc:derby:memory:served;create=true")
    fact_df = frame(schemas.FACT, [("Fundo", None, 2024, 7.5, 1, 7.5, 7.5, 7.5)])
    Database.from_environment(spark).load(FACT_TABLE, fact_df)
    assert run("dashboard", "kpis") == cli.SUCCESS
    assert "R$ 7.50" in capsys.readouterr().out


def test_incremental_load_commands(spark, odd, tmp_path):
    assert run("merge-fact", tables=odd, state=tmp_path / "fact") == cli.SUCCESS
    merged_df = MergedFact(spark, f"{tmp_path}/fact").read()
    assert_matches_sql(merged_df, odd, plain_sql.MERGED_FACT_SQL)

    silver_dir = tmp_path / "years"
    quarantine_dir = tmp_path / "aside"
    assert (
        run("upsert-years", tables=odd, silver=silver_dir, set_aside=quarantine_dir)
        == cli.SUCCESS
    )
    years_df = (
        open_silver_dataset(spark, str(silver_dir)).read().select("ano").distinct()
    )
    assert_rows_equal(years_df, zip([2022, 2023, 2024]))

    feed_path = f"{odd}/gastos_datados.parquet"
    assert run("load-dated", feed=feed_path, warehouse=tmp_path) == cli.SUCCESS
    loaded_df = Warehouse(spark, str(tmp_path)).read(DATED_TABLE)
    assert_matches_sql(loaded_df, odd, plain_sql.DATED_PAYMENTS_SQL)


def test_query_and_stream_write_results_to_parquet(spark, odd, tmp_path):
    assert run("query", "dim_org", tables=odd, output=tmp_path / "query") == cli.SUCCESS
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/query"), odd, plain_sql.DIMENSION_SQL
    )
    paths = {"tables": odd, "state": tmp_path / "state", "output": tmp_path / "stream"}
    assert run("stream", "fact", **paths) == cli.SUCCESS
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/stream"), odd, FEED_FACT_SQL)


def test_failed_job_logs_reason_and_returns_failure_exit_code(spark, tmp_path, caplog):
    assert run("clean", bronze=tmp_path, silver=tmp_path) == cli.JOB_FAILED
    assert run("query", "unknown", tables=tmp_path) == cli.JOB_FAILED
    assert "no batch named" in caplog.text and "no query named unknown" in caplog.text
