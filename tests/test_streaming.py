"""Test that streams match batch results regardless of arrival order, micro-batching or crashes."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from erario.audits.plain_sql import REJECTED_ROWS_SQL
from erario.ingestion.chains import PAGES_PER_BLOCK
from erario.sources import files, tables
from erario.sources.datasets import AppendLog
from erario.streaming import plain_sql
from erario.streaming.bronze import LatestSnapshot, SilverAppend
from erario.streaming.feed import FactUpsert, OverpaymentAlerts, WeeklyTotals
from erario.streaming.pages import FetchHealth, PageAssembly
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_bronze_row,
    make_expense_body,
    append_input_file,
)

# Job class -> (input table, last table published, SQL for the expected result).
JOBS = {
    SilverAppend: (tables.BRONZE, "silver", plain_sql.RECORD_VERSIONS_SQL),
    LatestSnapshot: (tables.BRONZE, "totals", plain_sql.NEWEST_BATCH_TOTALS_SQL),
    PageAssembly: (tables.EXPENSE_PAGES, "progress", plain_sql.DOWNLOAD_PROGRESS_SQL),
    FetchHealth: (tables.EXPENSE_PAGES, "windows", plain_sql.FETCH_HEALTH_SQL),
    FactUpsert: (tables.DATED_FEED, "fact", plain_sql.FEED_FACT_SQL),
    WeeklyTotals: (tables.DATED_FEED, "weeks", plain_sql.WEEKLY_TOTALS_SQL),
    OverpaymentAlerts: (tables.DATED_FEED, "alerts", plain_sql.OVERPAYMENT_ALERTS_SQL),
}
# Side outputs for rejected or late records: job class -> (attribute, columns, expected SQL).
SIDE_TABLES = {
    SilverAppend: ("rejected", "*", REJECTED_ROWS_SQL),
    FactUpsert: ("quarantine", "record_id", plain_sql.UNUSABLE_RECORD_IDS_SQL),
    WeeklyTotals: ("late_entries", "record_id", plain_sql.LATE_RECORD_IDS_SQL),
}


def make_crashing_move(table: str):
    """Return a ``files.move`` that fails just before publishing ``table``, then just after on retry."""
    original_move, attempts = files.move, count()

    def crashing_move(spark, source: str, target: str) -> None:
        attempt = next(attempts) if Path(target).parent.name == table else None
        if attempt != 0:
            original_move(spark, source, target)
        if attempt in (0, 1):
            raise OSError("made to stop")

    return crashing_move


@pytest.mark.parametrize("kind", JOBS)
def test_micro_batching_and_restarts_do_not_change_result(
    spark, tmp_path, monkeypatch, kind
):
    input_table, last_published_table, expected_sql = JOBS[kind]
    rows_by_table = odd_tables.build()
    rows = rows_by_table[input_table]
    folder = str(tmp_path)
    append_input_file(tmp_path, tables.LOOKUP, rows_by_table[tables.LOOKUP])
    lookup_args = (
        [tables.read(spark, folder, tables.LOOKUP)] if kind is FactUpsert else []
    )
    job = kind(spark, f"{folder}/job", *lookup_args)

    def catch_up():
        return job.catch_up(
            tables.stream(spark, folder, input_table, files_per_trigger=1)
        )

    append_input_file(tmp_path, input_table, rows[::2])
    catch_up()
    append_input_file(tmp_path, input_table, rows[1::4])
    monkeypatch.setattr(files, "move", make_crashing_move(last_published_table))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made to stop"):
            catch_up()
    append_input_file(tmp_path, input_table, rows[3::4])
    assert_matches_sql(catch_up(), folder, expected_sql)

    if kind in SIDE_TABLES:
        side_table, columns, side_sql = SIDE_TABLES[kind]
        assert_matches_sql(
            getattr(job, side_table).read().select(columns), folder, side_sql
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends input rows, runs a job on them and returns its result."""

    def run_job(job_class, rows):
        input_table = JOBS[job_class][0]
        append_input_file(tmp_path, input_table, rows)
        return job_class(spark, f"{tmp_path}/job").catch_up(
            tables.stream(spark, str(tmp_path), input_table)
        )

    return run_job


@pytest.fixture
def opened(monkeypatch):
    """Capture the stored rows that each micro-batch reads to compare with its input."""
    reads, original_read = [], AppendLog.parts_like
    monkeypatch.setattr(
        AppendLog,
        "parts_like",
        lambda *args: reads.append(original_read(*args)) or reads[-1],
    )
    return reads


@pytest.mark.parametrize("kind", [SilverAppend, LatestSnapshot])
def test_single_year_micro_batch_reads_only_files_for_that_year(deliver, opened, kind):
    def make_rows(year: int, *agencies: str) -> list[tuple]:
        return [
            make_bronze_row(f"gastos_{year}_1.csv", name, "1", str(year))
            for name in agencies
        ]

    deliver(
        kind,
        make_rows(2021, "A")
        + make_rows(2022, "A")
        + make_rows(2023, "A", "B", "C", "D"),
    )
    deliver(
        kind,
        [
            *make_rows(2022, "B"),
            make_bronze_row("gastos_2022_1.csv", "A", "1", "no year"),
        ],
    )
    actual_df = deliver(kind, make_rows(2023, "A"))
    assert len(opened[-1].inputFiles()) == 1 and actual_df.count() == 7 + (
        kind is SilverAppend
    )
    assert_rows_equal(opened[-1].select("ano").distinct(), [(2023,)])


def test_new_page_reads_only_page_statuses_in_its_block(deliver, opened):
    run_ts = odd_tables.RUN_TIMESTAMPS[0]
    late_page = PAGES_PER_BLOCK + 7
    pages = [
        (n, run_ts, 2024, "9", n, 200, make_expense_body("A"), run_ts)
        for n in range(1, 3001)
    ]
    assert_rows_equal(
        deliver(PageAssembly, pages[: late_page - 1] + pages[late_page:]).select(
            "pages_kept"
        ),
        [(late_page - 1,)],
    )
    assert_rows_equal(
        deliver(PageAssembly, [pages[late_page - 1]]),
        [(run_ts, 2024, "9", 3000, 3000, 0, False)],
    )
    assert opened[-1].count() == PAGES_PER_BLOCK


def test_newer_batch_supersedes_older_even_without_payments(deliver):
    old_batch = "gastos_2024_1.csv"
    new_batch = "gastos_2024_2.csv"
    assert_rows_equal(
        deliver(LatestSnapshot, [make_bronze_row(old_batch, "A", "1")]),
        [(2024, "A", old_batch, 1.0, 1)],
    )
    assert_rows_equal(
        deliver(LatestSnapshot, [make_bronze_row(new_batch, None, None)]), []
    )
    late_rows = [
        make_bronze_row(old_batch, "B", "2"),
        make_bronze_row(new_batch, "C", "3"),
    ]
    assert_rows_equal(
        deliver(LatestSnapshot, late_rows), [(2024, "C", new_batch, 3.0, 1)]
    )


def test_late_page_unblocks_buffered_pages(deliver):
    def make_page(number: int, body: str) -> tuple:
        return (
            number,
            odd_tables.RUN_TIMESTAMPS[0],
            2024,
            "9",
            number,
            200,
            body,
            odd_tables.RUN_TIMESTAMPS[0],
        )

    chain_key = (odd_tables.RUN_TIMESTAMPS[0], 2024, "9")
    out_of_order_pages = [make_page(2, make_expense_body("A", "B")), make_page(3, "[]")]
    assert_rows_equal(
        deliver(PageAssembly, out_of_order_pages), [(*chain_key, 0, 0, 1, False)]
    )
    assert_rows_equal(
        deliver(PageAssembly, [make_page(1, make_expense_body("C"))]),
        [(*chain_key, 2, 3, 0, True)],
    )


def test_late_entry_retracts_alert(deliver):
    def make_entry(day: int, liquidated: str, paid: str) -> tuple:
        return (
            day,
            odd_tables.RUN_TIMESTAMPS[1],
            None,
            "A",
            None,
            liquidated,
            paid,
            f"{day}/01/2024",
        )

    alert = ("A", 2024, date(2024, 1, 20), 5.0, 4.0)
    assert_rows_equal(
        deliver(OverpaymentAlerts, [make_entry(20, "4,00", "5,00")]), [alert]
    )
    assert_rows_equal(deliver(OverpaymentAlerts, [make_entry(10, "2,00", "1,00")]), [])
