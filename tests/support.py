"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario import schemas
from erario.sources import tables

AMOUNT_TOLERANCE = 0.005
CSV_HEADER = ",".join(schemas.RECORD_FIELDS)

# Maps DuckDB type names to their Spark equivalents, where the names differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(
    tables_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write each input table as a single Parquet file and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(tables.TABLE_SCHEMAS[name], rows),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def append_input_file(
    tables_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(tables.TABLE_SCHEMAS[table_name], rows), part_path)


def make_bronze_row(
    file_name: str, orgao: str | None, pago: str | None, ano: str = "2024"
) -> tuple:
    return (file_name, ano, orgao, "01", "Pasta", "9", "1,00", "1,00", pago)


def make_silver_row(
    orgao: str, pago: float, ano: int | None = 2023, **overrides
) -> tuple:
    defaults = {
        "ano": ano,
        "orgao": orgao,
        "codigo_orgao": orgao,
        "orgao_superior": "PASTA",
        "codigo_orgao_superior": "9",
        **dict.fromkeys(schemas.AMOUNTS, pago),
    }
    return tuple((defaults | overrides).values())


def make_expense_body(*agencies: str) -> str:
    """Build a JSON response body with one complete record per agency."""
    rows = (make_bronze_row("", agency, "2,50")[1:] for agency in agencies)
    return json.dumps([dict(zip(schemas.RECORD_FIELDS, row)) for row in rows])


def _row_sort_key(row: Sequence) -> list[str]:
    """Return a sort key whose ordering is rarely affected by floating-point error.

    Non-float columns come first, then rounded floats, then full-precision floats.
    """
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return exact_values + [
        f"{value:.{digits}e}" for digits in (6, 16) for value in floats
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        within_tolerance = math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return (
            both_nan
            or within_tolerance
            and math.isclose(left, right, rel_tol=1e-15, abs_tol=AMOUNT_TOLERANCE)
        )
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair) for pair in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(tables_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query ``tables_dir`` with DuckDB and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def fetch_sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return run_sql(tables_dir, sql)[1]


def assert_matches_sql(actual: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that the columns, types and rows match the SQL result, and return the row count."""
    expected_dtypes, expected_rows = run_sql(tables_dir, sql)
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, wanted {expected_dtypes}"
    assert_rows_equal(actual, expected_rows)
    return len(expected_rows)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            row.append(min(row[-1] + 1, previous_row[j + 1] + 1, substitution_cost))
    return row[-1]
