"""Tests for the column expressions. The malformed strings are synthetic test data."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario.functions import batch_names, dates, money, names, page_bodies
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def assert_maps(frame):
    """Return a helper that asserts an expression's output for each input in the ``value`` column."""

    def check(expression, cases: dict, dtype: str = "string") -> None:
        input_df = frame(f"value {dtype}", [(value,) for value in cases])
        assert_rows_equal(input_df.select("value", expression), cases.items())

    return check


def test_lenient_amount_treats_every_dot_as_thousands_separator(assert_maps):
    valid_cases = {
        "2.126.791.561,89": 2126791561.89,
        " -0,50 ": -0.5,
        "1234.56": 123456.0,
    }
    edge_cases = {"1e3": 1000.0, "NaN": math.nan}
    invalid_cases = dict.fromkeys(["R$ 1,00", "1,2,3", "(1,00)", "", " ", None])
    assert_maps(money.lenient_amount("value"), valid_cases | edge_cases | invalid_cases)


def test_strict_amount_parses_only_well_formed_strings(assert_maps):
    invalid_cases = dict.fromkeys(
        ["1234.56", "1234,56", " 1,00", "1,00\n", "1,0", "١,٠٠", "NaN"]
    )
    assert_maps(
        money.strict_amount("value"),
        {"-1.234,56": -1234.56, "0,00": 0.0} | invalid_cases,
    )


def test_normalize_money_text_rejects_words_and_exponents(assert_maps):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1e3", "12d", "-", ",", "\t1,00"])
    assert_maps(
        money.normalize_money_text("value"),
        {" 1.234,5 ": "1234.5", ",5": ".5"} | invalid_cases,
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**15), 10**15), min_size=50, max_size=200))
def test_money_text_round_trips_to_cents(assert_maps, amounts):
    def format_cents(cents: int) -> str:
        units = f"{abs(cents) // 100:,}".replace(",", ".")
        return f"{'-' * (cents < 0)}{units},{abs(cents) % 100:02d}"

    parsed_cents = money.to_cents(money.strict_amount("value"))
    assert_maps(parsed_cents, {format_cents(cents): cents for cents in amounts})


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(frame, partitions):
    rng = random.Random(1)
    cents = [rng.choice([1, -7, 10**14 + 1, -(10**14)]) for _ in range(3000)]
    amounts_df = frame(
        "amount double", [(value / 100,) for value in cents]
    ).repartition(partitions)
    assert amounts_df.agg(money.money_sum("amount")).first()[0] == sum(cents) / 100


def test_exact_sum_supports_totals_beyond_bigint_range(spark):
    total = spark.range(1000).agg(money.exact_sum(F.lit(8e16))).first()[0].cents
    assert total == 1000 * 8 * 10**18


def test_money_sum_preserves_values_not_representable_as_cents(frame):
    rows = [
        ("nan", math.nan),
        ("nan", 1.0),
        ("huge", 1e300),
        ("tiny", 0.004),
        ("none", None),
    ]
    sums_df = (
        frame("kind string, amount double", rows)
        .groupBy("kind")
        .agg(money.money_sum("amount"))
    )
    assert_rows_equal(
        sums_df, [("nan", math.nan), ("huge", 1e300), ("tiny", 0.004), ("none", 0.0)]
    )


def test_format_currency(assert_maps):
    cases = {
        0.0: "R$ 0.00",
        1234.8: "R$ 1,234.80",
        9876543210987.65: "R$ 9,876,543,210,987.65",
    }
    assert_maps(money.format_currency(money.exact("value")), cases, "double")


def test_percent_change_matches_numpy_rounding(assert_maps):
    values = np.arange(1, 4000) / 8
    expected = dict(
        zip(values.tolist(), np.round((values / 100 - 1) * 100, 2).tolist())
    )
    assert_maps(money.percent_change(F.col("value"), F.lit(100.0)), expected, "double")


def test_percent_change_is_null_for_zero_or_null_baseline(assert_maps):
    assert_maps(
        money.percent_change(F.lit(1.0), F.col("value")),
        {0.0: None, None: None},
        "double",
    )


def test_clean_normalize_and_fold_apply_increasing_normalization(assert_maps):
    raw_name = "  Fundação \t de  Água\t"
    assert_maps(
        names.clean_name("value"), {raw_name: "FUNDAÇÃO \t DE  ÁGUA\t", "  ": ""}
    )
    assert_maps(
        names.normalize_name("value"), {raw_name: "FUNDAÇÃO DE ÁGUA", None: None}
    )
    assert_maps(names.fold_name("value"), {raw_name: "FUNDACAO DE AGUA"})


def test_fold_name_preserves_no_break_spaces_and_combining_marks(assert_maps):
    name = "\N{NO-BREAK SPACE} A\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}"
    assert_maps(names.fold_name("value"), {name: name})


def test_name_normalizer_is_callable_from_sql_and_idempotent(spark, assert_maps):
    names.register_sql_functions(spark)
    cases = {" a\r\n\fç ": "A Ç", None: None}
    assert_maps(F.expr("normalizar_orgao(value)"), cases)
    assert_maps(F.expr("normalizar_orgao(normalizar_orgao(value))"), cases)


def test_parse_day_first_date_requires_valid_date_in_exact_format(assert_maps):
    invalid_cases = dict.fromkeys(
        ["29/02/2023", "1/2/2023", "2023-02-01", " 01/02/2023", "01/01/0000"]
    )
    assert_maps(
        dates.parse_day_first_date(F.col("value")),
        {"29/02/2024": date(2024, 2, 29)} | invalid_cases,
    )


def test_batch_name_round_trips_year_and_timestamp(frame):
    # This timestamp falls in a daylight saving gap in the session time zone.
    run_at = datetime(2018, 11, 4, 0, 30, 5)
    file_names_df = frame(
        "ano int, run_at timestamp_ntz", [(2017, run_at.replace(microsecond=9))]
    ).select(batch_names.batch_name(F.col("ano"), F.col("run_at")).alias("file_name"))
    assert_rows_equal(
        file_names_df.select(
            "*",
            batch_names.is_batch(),
            batch_names.batch_year(),
            batch_names.saved_at(),
        ),
        [("gastos_2017_20181104_003005.csv", True, 2017, run_at)],
    )


def test_page_state_returns_first_matching_state(frame):
    malformed_bodies = [
        "{}",
        "[[]]",
        "[{}, 1]",
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{'a': 1}]",
        "7",
    ]
    cases = [
        (None, "[{}]", page_bodies.NO_RESPONSE),
        (400, "", page_bodies.HTTP_ERROR),
        (399, " \n", page_bodies.BLANK_BODY),
        (200, " [\n] ", page_bodies.COMPLETE),
        (200, '[{}, {"a": [1, {"b": "]"}]}]', page_bodies.GOOD),
        *((200, body, page_bodies.MALFORMED) for body in malformed_bodies),
    ]
    responses_df = frame(
        "http_status int, body_text string", [case[:2] for case in cases]
    )
    assert_rows_equal(
        responses_df.select("*", page_bodies.page_state(page_bodies.record_count())),
        cases,
    )
