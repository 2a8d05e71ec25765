"""Test queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from erario import schemas
from erario.agencies import queries as agencies
from erario.audits import provenance
from erario.audits import queries as audits
from erario.functions.field_names import column_of, field_of
from erario.ingestion.landed import LandedPages
from erario.plans import queries as plans
from erario.plans.bronze_history import BronzeHistory
from erario.sources import csv_batches, tables
from erario.sources.datasets import VersionedDataset
from tests.support import (
    assert_rows_equal,
    make_bronze_row,
    make_expense_body,
    make_silver_row,
    write_tables,
)

RUN = datetime(2025, 1, 6, 6)
NEXT_RUN = datetime(2025, 1, 7, 6)
BATCH = "gastos_2024_20250106_060000.csv"
NEXT_BATCH = "gastos_2024_20250107_060000.csv"
FIRST, SECOND, THIRD, FOURTH = (f"gastos_2024_{n}.csv" for n in range(1, 5))
BRONZE = {
    FIRST: [("SAME", "1,00"), ("MOVES", "2,00"), ("RETURNS", "3,00")],
    SECOND: [("SAME", "1,00"), ("MOVES", "2,01"), ("MOVES", "2,01")],
    THIRD: [("SAME", "1,00"), ("MOVES", "2,01"), ("MOVES", "2,01")],
    FOURTH: [("SAME", "1,00"), ("MOVES", "2,01"), ("RETURNS", "3,00")],
}
BRONZE_ROWS = [
    make_bronze_row(name, *row) for name, rows in BRONZE.items() for row in rows
]


def _make_expense_pages() -> list[tuple]:
    (record,) = json.loads(make_expense_body("Alfa"))
    extra_fields_body = json.dumps(
        [record | {"Fonte": "x", "fonte": "y"}, record | {"fonte": ""}, record]
    )
    pages = [
        (RUN, "done", 1, 200, make_expense_body("Superseded")),
        (RUN, "done", 1, 200, make_expense_body("Alfa", "Beta")),
        (RUN, "done", 2, 200, "[]"),
        (RUN, "holes", 1, 200, make_expense_body("alfa ", "Gama")),
        (RUN, "holes", 3, 500, None),
        (RUN, "holes", 4, 200, make_expense_body("Waiting")),
        (RUN, "unknown", 1, 200, make_expense_body("Stray")),
        (RUN, "unknown", 2, 200, "[]"),
        (NEXT_RUN, "done", 1, 200, extra_fields_body),
        (NEXT_RUN, "done", 2, 200, "[]"),
    ]
    return [
        (response_id, run_ts, 2024, *page, run_ts)
        for response_id, (run_ts, *page) in enumerate(pages)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    registry_body = json.dumps(
        [{"codigo": code, "descricao": ""} for code in ("done", "holes", "unasked")]
    )
    registry_pages = [(1, 200, registry_body), (2, 200, "[]")]
    registry_rows = [
        (run_ts, *page) for run_ts in (RUN, NEXT_RUN) for page in registry_pages
    ]
    silver_rows = [
        make_silver_row("ALFA", 10.0, 2019),
        make_silver_row("ALFA", 20.0, 2020),
        make_silver_row("ALF", 50.0, 2023, codigo_orgao="ALFA"),
        make_silver_row("ALFA", -9.0, None, orgao_superior=None),
        make_silver_row("BETA", 30.0, 2019),
        make_silver_row("GAMA", 80.0, 2020, codigo_orgao=None),
        make_silver_row("GAMA", 10.0, None, codigo_orgao=None),
    ]
    entries = [
        (1, 11, "1,00", "10/02"),
        (2, 18, "3,00", "10/02"),
        (3, 1, "12,00", "01/12"),
    ]
    feed_rows = [
        (
            record_id,
            datetime(2024, int(day_month[3:]), published_day),
            "P",
            "A",
            "1",
            "1",
            paid,
            f"{day_month}/2024",
        )
        for record_id, published_day, paid, day_month in entries + entries[:1]
    ]
    rows_by_table = {
        tables.REGISTRY_PAGES: [
            (response_id, *page) for response_id, page in enumerate(registry_rows)
        ],
        tables.EXPENSE_PAGES: _make_expense_pages(),
        tables.BRONZE: BRONZE_ROWS,
        tables.SILVER: silver_rows,
        tables.LOOKUP: [("ALFA", "Nova  Alfa"), ("ALF", "Nova  Alfa")],
        tables.DATED_FEED: feed_rows,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def test_extra_fields_preserve_case_and_keep_rows_distinct(spark, folder):
    fields = [("Fonte", "x"), ("fonte", "y"), (None, None)]
    actual_df = plans.new_fields_to_silver(spark, folder)
    assert_rows_equal(
        actual_df.select("file_name", "orgao", "field_name", "field_value"),
        [(BATCH, name, None, None) for name in ("ALFA", "BETA", "GAMA")]
        + [(NEXT_BATCH, "ALFA", *field) for field in fields],
    )


def test_field_names_round_trip_through_unique_column_names():
    fields = [
        "dataPago",
        "data_pago",
        "DataPago",
        "datapago",
        "",
        "_",
        "_32_",
        " ",
        "ção.1",
        "x_a",
    ]
    columns = list(map(column_of, fields))
    assert columns[0] == "x_data_pago" and len(
        {name.lower() for name in columns}
    ) == len(fields)
    assert (
        all(map(str.isidentifier, columns)) and list(map(field_of, columns)) == fields
    )


def test_name_variant_resolves_via_dominant_name_for_its_code(spark, tmp_path):
    silver_rows = [
        make_silver_row("ALFA", 1.0),
        make_silver_row("ALFA", 2.0),
        make_silver_row("", 9.0),
    ]
    silver_rows += [
        make_silver_row("ALF", 4.0, codigo_orgao="ALFA"),
        make_silver_row("B", 0.0, codigo_orgao=None),
    ]
    lookup_rows = [("ALFA", "Velha"), ("VELHA", "Nova")]
    folder = write_tables(
        tmp_path, {tables.SILVER: silver_rows, tables.LOOKUP: lookup_rows}
    )
    expected = [
        ("ALFA", "NOVA", "lookup", 2, 3.0, 7.0),
        ("ALF", "NOVA", "code", 1, 4.0, 7.0),
        ("B", "B", "self", 0, 0.0, 0.0),
    ]
    assert_rows_equal(
        agencies.lookup_rebuild(spark, folder, store=f"{folder}/new"), expected
    )
    assert_rows_equal(
        csv_batches.read_seed(spark, f"{folder}/new/seed-1"),
        [row[:2] for row in expected],
    )


def test_provenance_verification_fails_on_missing_response(spark, folder, tmp_path):
    audits.fact_provenance(spark, folder, store=str(tmp_path))
    incomplete_df = (
        VersionedDataset(spark, str(tmp_path)).read().filter("response_id <> 3")
    )
    lookup_df = tables.read(spark, folder, tables.LOOKUP)
    with pytest.raises(ValueError, match=f"fact of {BATCH}$"):
        provenance.verify(incomplete_df, LandedPages.read(spark, folder), lookup_df)


def test_history_extends_incrementally_and_restores_all_batches(spark, frame, tmp_path):
    bronze_df = frame(schemas.BRONZE, BRONZE_ROWS)
    history = BronzeHistory(spark, str(tmp_path))
    for file_names in ([FIRST, SECOND], [THIRD], [FOURTH]):
        history.extend(bronze_df.filter(bronze_df.file_name.isin(file_names)))
    assert_rows_equal(
        history.read().select(
            "orgao", "pago", "copies", "first_file", "last_file", "is_current"
        ),
        [
            ("SAME", "1,00", 1, FIRST, FOURTH, True),
            ("MOVES", "2,00", 1, FIRST, FIRST, False),
            ("MOVES", "2,01", 2, SECOND, THIRD, False),
            ("MOVES", "2,01", 1, FOURTH, FOURTH, True),
            ("RETURNS", "3,00", 1, FIRST, FIRST, False),
            ("RETURNS", "3,00", 1, FOURTH, FOURTH, True),
        ],
    )
    assert_rows_equal(
        history.restore(frame("file_name string", zip(BRONZE))), BRONZE_ROWS
    )
    with pytest.raises(ValueError, match=f"restore {FIRST}$"):
        history.verify(frame(schemas.BRONZE, BRONZE_ROWS[1:]))
