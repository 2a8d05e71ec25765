"""Tests for downloading and ingesting pages. The API, its URL and its key are fake."""

import io
import json
import random
import urllib.error
import urllib.request
from dataclasses import dataclass, replace
from datetime import datetime

import pytest

from erario import schemas
from erario.ingestion import assembly, open_fields, plain_sql, progress
from erario.ingestion.batches import IngestReport, ingest_pages
from erario.ingestion.chains import EXPENSE_CHAIN_KEYS, PageChains
from erario.ingestion.download import Download
from erario.ingestion.landed import LandedPages
from erario.ingestion.registry import Registry
from erario.sources import csv_batches, service, tables
from erario.sources.datasets import VersionedDataset
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_expense_body,
    fetch_sql_rows,
    write_tables,
)

RUN_AT = datetime(2025, 1, 6, 6)
PAGE_COUNT_BY_CODE = {"001": 23, "002": 1, "003": 0, "broken": 5}
BROKEN_PAGE = 3


@dataclass(frozen=True)
class FakeApiClient:
    registry_end: tuple = (200, "[]")

    def get(self, endpoint, parameters):
        page = int(parameters["pagina"])
        if endpoint == service.REGISTRY_ENDPOINT:
            entries = [
                {"codigo": code, "descricao": "Pasta"} for code in PAGE_COUNT_BY_CODE
            ]
            entries.append({"codigo": "void", "descricao": "código invalido"})
            return (200, json.dumps(entries)) if page <= 2 else self.registry_end
        assert (parameters["ano"], parameters["tamanhoPagina"]) == ("2024", "500")
        code = parameters["orgaoSuperior"]
        if (code, page) == ("broken", BROKEN_PAGE):
            return None, None
        return 200, (
            make_expense_body(f"{code}/{page}")
            if page <= PAGE_COUNT_BY_CODE[code]
            else "[]"
        )


def ingest(spark, landing_dir, bronze_dir, year=None) -> IngestReport:
    table_names = (tables.REGISTRY_PAGES, tables.EXPENSE_PAGES)
    return ingest_pages(
        *(tables.read(spark, landing_dir, name) for name in table_names),
        str(bronze_dir),
        year,
    )


class TestDownload:
    def test_loads_all_pages_for_valid_codes_into_bronze(self, spark, tmp_path):
        job = Download(
            spark, FakeApiClient(), str(tmp_path), RUN_AT, 3, first_stretch_pages=4
        )
        landed_df = job.run(2024)
        assert landed_df.select("response_id").distinct().count() == landed_df.count()
        # Any request would fail without a client, so this verifies that a rerun makes none.
        assert_rows_equal(replace(job, remote=None).run(2024), landed_df.collect())

        report = ingest(spark, str(tmp_path), tmp_path / "bronze")
        page_counts = PAGE_COUNT_BY_CODE | {"broken": BROKEN_PAGE - 1}
        expected = [
            (f"{code}/{n + 1}",)
            for code, n_pages in page_counts.items()
            for n in range(n_pages)
        ]
        bronze_df = csv_batches.read_written_batches(spark, f"{tmp_path}/bronze")
        assert_rows_equal(bronze_df.select("orgao"), expected)
        assert report.cut_short == {"gastos_2024_20250106_060000.csv": ["broken"]}

    def test_registry_error_fails_run_without_writing_pages(self, spark, tmp_path):
        with pytest.raises(ConnectionError):
            Download(spark, FakeApiClient((503, "")), str(tmp_path), RUN_AT, 1).run(
                2024
            )
        assert tables.read(spark, str(tmp_path), tables.REGISTRY_PAGES).isEmpty()


class TestHttpService:
    ENVIRONMENT = {
        "ERARIO_API_URL": "https://service.invalid/api/",
        "ERARIO_API_KEY": "made-up",
    }

    def answer(self, monkeypatch, fake_urlopen):
        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return service.HttpApiClient.from_environment(0, self.ENVIRONMENT).get(
            "list", {"a": "1 2"}
        )

    def test_sends_api_key_and_query_parameters(self, monkeypatch):
        def fake_urlopen(request, timeout):
            assert request.full_url == "https://service.invalid/api/list?a=1+2"
            assert request.get_header(service.KEY_HEADER.capitalize()) == "made-up"
            body = io.BytesIO('["ç"]'.encode())
            return urllib.request.addinfourl(body, {}, request.full_url, 200)

        assert self.answer(monkeypatch, fake_urlopen) == (200, '["ç"]')

    @pytest.mark.parametrize(
        ("error", "expected"),
        [
            (
                urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
                (429, "slow down"),
            ),
            (TimeoutError(), (None, None)),
        ],
    )
    def test_request_failure_returns_response_instead_of_raising(
        self, monkeypatch, error, expected
    ):
        def fake_urlopen(request, timeout):
            raise error

        assert self.answer(monkeypatch, fake_urlopen) == expected

    def test_requires_env_vars_and_omits_api_key_from_repr(self):
        assert "made-up" not in repr(
            service.HttpApiClient.from_environment(0, self.ENVIRONMENT)
        )
        with pytest.raises(ValueError, match="ERARIO_API_URL and ERARIO_API_KEY"):
            service.HttpApiClient.from_environment(0, {})


def test_ingest_reports_batches_and_writes_each_only_once(spark, odd, tmp_path):
    count_sql = f"SELECT file_name, count(*) FROM ({plain_sql.INGESTED_RECORDS_SQL}) GROUP BY ALL"
    record_counts = dict(fetch_sql_rows(odd, count_sql))
    batch_2023 = "gastos_2023_20250107_060000.csv"
    extra_fields = ["Pago", "a.b c"]
    incomplete_codes = {batch_2023: ["00700", "00800"]}
    expected_2023 = IngestReport(
        {batch_2023: record_counts.pop(batch_2023)},
        incomplete_codes,
        [],
        {batch_2023: extra_fields},
    )
    assert ingest(spark, odd, tmp_path, year=2023) == expected_2023
    incomplete_codes = dict.fromkeys(record_counts, ["00800"])
    extra_fields_by_batch = dict.fromkeys(record_counts, extra_fields)
    expected_remaining = IngestReport(
        record_counts,
        incomplete_codes,
        [odd_tables.RUN_TIMESTAMPS[2]],
        extra_fields_by_batch,
    )
    assert ingest(spark, odd, tmp_path) == expected_remaining


def test_registry_failure_is_logged_with_page_number(spark, odd, caplog):
    registry = Registry(tables.read(spark, odd, tables.REGISTRY_PAGES))
    registry.report_broken_runs()
    assert registry.complete_runs() == odd_tables.RUN_TIMESTAMPS[:2]
    assert f"{odd_tables.RUN_TIMESTAMPS[2]} broke at page 3: http_error" in caplog.text


@pytest.mark.parametrize("pages_per_block", [1, 3])
def test_detects_page_chain_stops_at_any_block_position(
    spark, tmp_path, pages_per_block
):
    rng = random.Random(pages_per_block)
    bodies = [make_expense_body("A"), make_expense_body("A", "B")] * 8 + [
        "[]",
        "cut off",
    ]
    pages = [(str(code), page) for code in range(80) for page in range(1, 11)]
    landed_pages = rng.sample(pages, 750) + rng.sample(pages, 50)
    rows = [
        (response_id, RUN_AT, 2024, code, page, 200, rng.choice(bodies), RUN_AT)
        for response_id, (code, page) in enumerate(landed_pages)
    ]
    tables_dir = write_tables(tmp_path, {tables.EXPENSE_PAGES: rows})
    chains = PageChains.of(
        tables.read(spark, tables_dir, tables.EXPENSE_PAGES), EXPENSE_CHAIN_KEYS
    )
    chains = replace(chains, pages_per_block=pages_per_block)
    assert_matches_sql(
        progress.summarize_chain_stops(chains), tables_dir, plain_sql.CHAIN_STOPS_SQL
    )
    assert_matches_sql(
        progress.count_page_records(chains), tables_dir, plain_sql.PAGE_COUNTS_SQL
    )


def test_flattened_records_preserve_all_fields(spark, frame, tmp_path):
    body = '[{"pago": "1", "Pago": 2}, {"pago": "x", "pago": "3", "rara": "r"}, {"Pago": null}, {}]'
    pages_df = frame(
        schemas.EXPENSE_PAGES, [(1, RUN_AT, 2024, "1", 1, 200, body, RUN_AT)]
    )
    counts_df = open_fields.write_flattened_records(pages_df, str(tmp_path)).drop(
        "run_at", "ano"
    )
    assert_rows_equal(
        counts_df, [("pago", 2, 2, 4), ("Pago", 2, 1, 4), ("rara", 1, 1, 4)]
    )
    assert_rows_equal(
        VersionedDataset(spark, str(tmp_path)).read().select("Pago", "pago_", "rara"),
        [("2", "1", None), (None, "3", "r"), *[(None, None, None)] * 2],
    )


def test_wide_records_are_flattened_to_one_column_per_field(spark, frame, tmp_path):
    record = {f"campo{n}": str(n) for n in range(1005)}
    page = (1, RUN_AT, 2024, "1", 1, 200, json.dumps([record]), RUN_AT)
    open_fields.write_flattened_records(
        frame(schemas.EXPENSE_PAGES, [page]), str(tmp_path)
    )
    assert (
        record.items()
        <= VersionedDataset(spark, str(tmp_path)).read().first().asDict().items()
    )


def test_assembly_prefers_complete_then_latest_download_per_code(
    spark, frame, tmp_path, caplog
):
    old_run, new_run = odd_tables.RUN_TIMESTAMPS[1:]
    bodies = {
        (old_run, "complete before"): [make_expense_body("kept 1"), "[]"],
        (new_run, "complete before"): [make_expense_body("A", "B")],
        (old_run, "emptied"): [make_expense_body("C"), "[]"],
        (new_run, "emptied"): ["[]"],
        (old_run, "tied"): [make_expense_body("D")],
        (new_run, "tied"): [make_expense_body("kept 2")],
    }
    pages = [
        (*chain_key, n, body)
        for chain_key in bodies
        for n, body in enumerate(bodies[chain_key], 1)
    ]
    rows = [
        (response_id, run_at, 2024, code, page, 200, body, run_at)
        for response_id, (run_at, code, page, body) in enumerate(pages)
    ]
    (tmp_path / "gastos_2024_20250108_060059.csv").touch()
    landed_pages = LandedPages.parse(frame(schemas.EXPENSE_PAGES, rows))
    records_df = assembly.assemble_batches(landed_pages, str(tmp_path))
    expected = [(old_run, True, "kept 1"), (new_run, False, "kept 2")]
    assert_rows_equal(records_df.select("run_at", "is_complete", "orgao"), expected)
    latest_batch_df = csv_batches.read_batch(
        spark, csv_batches.get_latest_batch(spark, str(tmp_path))[1]
    )
    assert_rows_equal(latest_batch_df.select("orgao"), [("kept 1",), ("kept 2",)])
    assert (
        "older run: complete before" in caplog.text
        and "complete download: tied" in caplog.text
    )
