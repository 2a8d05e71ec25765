"""Small edge-case input tables: nulls, duplicates, ties, one hot key and malformed text.

All names, amounts and failed responses here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from erario import schemas
from erario.sources import tables

HOT_AGENCY = "Fundo de Águas"
LONG_NAME = "Núcleo " + "de Marés e Faróis " * 55 + "Final"
AGENCIES = [
    *[HOT_AGENCY] * 8,
    *["fundo de águas", "  Fundo de Águas ", "Fundo  de\tÁguas", "Fundo de Aguas"],
    *["Fundo de\N{NO-BREAK SPACE}Águas", "Fundo de A\N{COMBINING ACUTE ACCENT}guas"],
    *["Fundo de Éguas", 'Casa "Azul", Anexo\\'],
    *["Escola", "Escola Nova", "Instituto 🌊", "Zeladoria", LONG_NAME, "   ", "", None],
]
PARENTS = ["Ministério das Dunas"] * 3 + [
    " ministério das dunas",
    "Chancelaria",
    " ",
    "",
    None,
]
CODES = ["007"] * 4 + ["07", "1", "10", "2", "3", "4", "", None]
PARENT_CODES = ["00700"] * 3 + ["700", "00800", "00900", "00999", None]
AMOUNTS = [
    *[
        "1,00",
        "1,00",
        "2,50",
        "10,01",
        "999,99",
        "1.234,56",
        "45.000,10",
        "1.234.567.890,12",
    ]
    * 4,
    *[
        "0,00",
        "-0,00",
        "-7,25",
        " 3,10 ",
        "1234.56",
        "-0.5",
        "1500",
        "1e3",
        "+4,00",
        ",50",
    ],
    *["R$ 1,00", "(2,00)", "1,2,3", "sigiloso", " ", "", None],
]
BATCH_FILES = [
    "gastos_2022_20240101_060000.csv",
    "gastos_2023_20240101_060000.csv",
    "gastos_2023_20250301_060000.csv",
    "gastos_2024_20240230_060000.csv",
    "gastos_2024_20250101_060000.csv",
    "gastos_2024_a+b 100%.csv",
    "gastos_1_avulso.csv",
]
NON_BATCH_FILES = [
    "Gastos_2025_manual.csv",
    "gastos_2025_20250101_060000.csv.tmp",
    "resumo.csv",
]
RUN_TIMESTAMPS = [
    datetime(2018, 11, 4, 0, 30),
    datetime(2025, 1, 7, 6),
    datetime(2025, 1, 8, 6, 0, 59),
]
FAILED_RESPONSES = [
    *[(None, None), (500, '[{"ano": 2024}]'), (404, "[]"), (200, None), (200, " \n\t")],
    *[
        (200, "<html>busy</html>"),
        (200, '[{"ano": 20'),
        (200, '{"ano": 2024}'),
        (200, "null"),
    ],
    *[
        (200, "[1, 2]"),
        (200, '[{"ano": 2024}, null]'),
        (200, '[{"ano": 2024}] trailing'),
    ],
]


def build() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        tables.REGISTRY_PAGES: _make_registry_pages(),
        tables.EXPENSE_PAGES: _make_expense_pages(rng),
        tables.CSV_LINES: _make_csv_lines(rng),
        tables.BRONZE: _make_bronze_rows(rng),
        tables.SILVER: _make_silver_rows(rng),
        tables.LOOKUP: _make_lookup_rows(),
        tables.DATED_FEED: _make_dated_feed(rng),
        tables.NAME_PAIRS: _make_name_pairs(rng),
    }


def _make_record(rng: random.Random, year: str) -> tuple:
    years = [year] * 12 + [f" {year} ", "2019", "s/ano", f"{year}/2", "", None]
    pools = (years, AGENCIES, CODES, PARENTS, PARENT_CODES, AMOUNTS, AMOUNTS, AMOUNTS)
    return tuple(rng.choice(pool) for pool in pools)


def _make_registry_pages() -> list[tuple]:
    def make_body(*entries: tuple) -> str:
        return json.dumps(
            [{"codigo": code, "descricao": text} for code, text in entries]
        )

    first_body = make_body(
        ("00700", "Dunas"), ("00800", "código inválido"), ("00900", "Invalido")
    )
    second_body = make_body(
        ("00700", "Dunas"), ("00999", None), (None, "Sem código"), ("00123", "Nunca")
    )
    complete_chain = [
        (1, 200, first_body),
        (2, 200, second_body),
        (3, 200, "[]"),
        (4, 200, make_body(("700", "Tarde"))),
    ]
    responses = [
        *[
            (RUN_TIMESTAMPS[0], *response)
            for response in [(1, 200, make_body(("700", "Trocada"))), *complete_chain]
        ],
        *[
            (RUN_TIMESTAMPS[1], *response)
            for response in [(2, 503, None), *complete_chain]
        ],
        *[
            (RUN_TIMESTAMPS[2], *response)
            for response in [*complete_chain, (3, 500, "[]")]
        ],
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _make_expense_body(rng: random.Random, year: int) -> str:
    records = []
    for _ in range(rng.randint(1, 4)):
        fields = list(zip(schemas.RECORD_FIELDS, _make_record(rng, str(year))))
        fields += rng.sample(
            [("ano", year), ("Pago", "9,99"), ("a.b c", {"x": [1]})], 1
        )
        records += [dict(rng.sample(fields, rng.choice([9, 9, 9, 9, 8, 0])))]
    return json.dumps(
        records + records[: rng.randint(0, 1)], ensure_ascii=rng.random() < 0.5
    )


def _make_expense_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for run_at, year in [
        (RUN_TIMESTAMPS[0], 2024),
        (RUN_TIMESTAMPS[1], 2023),
        (RUN_TIMESTAMPS[1], 2024),
        (RUN_TIMESTAMPS[2], 2024),
    ]:
        valid_pages = {
            page: (page, 200, _make_expense_body(rng, year)) for page in range(1, 41)
        }
        chains = {
            "00700": [
                (2, None, None),
                (3, *valid_pages[4][1:]),
                *valid_pages.values(),
                (41, 304, " [ ] "),
            ],
            "00800": [
                valid_pages[1],
                valid_pages[2],
                valid_pages[5],
                (6, 200, "[]"),
                valid_pages[7],
            ],
            "00900": [valid_pages[1], (2, 200, "[]")],
            "700": [valid_pages[2], valid_pages[3]],
            "endless": [valid_pages[1], valid_pages[2]],
        }
        for i, failure in enumerate(FAILED_RESPONSES):
            chains[f"failing {i}"] = [
                valid_pages[1],
                valid_pages[2],
                (2, *failure),
                valid_pages[3],
            ]
        if run_at == RUN_TIMESTAMPS[1] and year == 2023:
            chains["00700"] = [
                (page, *valid_pages[page % 40 + 1][1:]) for page in range(1, 200)
            ]
        for code, responses in chains.items():
            for response in responses:
                fetched_at = run_at + timedelta(
                    seconds=rng.choice([0, 299, 300, 301, 90_000])
                )
                rows.append((len(rows), run_at, year, code, *response, fetched_at))
    rng.shuffle(rows)
    return rows


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    def to_csv_line(values) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue()

    fields = list(schemas.RECORD_FIELDS)
    headers = {
        "plain.csv": to_csv_line(fields),
        "marked+sign 100%.csv": "\N{BYTE ORDER MARK}" + to_csv_line(fields),
        "reversed.csv": "\N{BYTE ORDER MARK}"
        + to_csv_line(name.upper() for name in reversed(fields)),
        "drifting.csv": to_csv_line(["nota, livre", *fields[:-1]]),
        "headless.csv": None,
    }
    rows = [("only header.csv", 1, to_csv_line(fields))]
    for file_name, header in headers.items():
        lines = [to_csv_line(_make_record(rng, "2020")) for _ in range(15)]
        lines += [
            "",
            "  ",
            lines[0],
            "2020,curta",
            lines[1] + ",sobra",
            "#2020,x",
            ",,,,,,,",
        ]
        lines += [to_csv_line(fields), '2020,"",""""']
        rows += [(file_name, 1, header)] if header else []
        rows += [
            (file_name, line_number, text) for line_number, text in enumerate(lines, 2)
        ]
    rng.shuffle(rows)
    return rows


def _make_bronze_rows(rng: random.Random) -> list[tuple]:
    rows, records_by_year = [], {}
    for file_name in BATCH_FILES + NON_BATCH_FILES:
        year = file_name[7:11]
        previous_records = records_by_year.get(year, [])
        new_records = [
            _make_record(rng, year) for _ in range(8 if previous_records else 70)
        ]
        records_by_year[year] = previous_records[8:] + new_records + new_records[:4]
        rows += [(file_name, *record) for record in records_by_year[year]]
    rows += [
        ("gastos_2022_20240102_060000.csv", *record)
        for record in records_by_year["2022"]
    ]
    rows += [("gastos_2021_20240101_060000.csv", "2021", *[None] * 7)]
    rows += [
        (
            BATCH_FILES[5],
            "2024",
            "Escola",
            "1",
            "Chancelaria",
            "9",
            "1,00",
            "1,00",
            "1,00",
        )
    ] * 300
    rng.shuffle(rows)
    return rows


def _make_silver_rows(rng: random.Random) -> list[tuple]:
    def clean_name(name: str | None) -> str | None:
        return name and name.strip(" ").upper()

    def make_amount() -> float:
        base_amount = rng.randint(1, 50_000) / 100
        return rng.choice(
            [base_amount] * 14 + [0.0, -base_amount, 10.0, 10.0, 1_234_567_890.12]
        )

    years = [2014, 2015, 2016, 2019, 2020, 2023, None]
    rows = [
        (
            rng.choice(years),
            clean_name(rng.choice(AGENCIES)) or "",
            rng.choice(CODES),
            clean_name(rng.choice(PARENTS)),
            rng.choice(PARENT_CODES),
            *(make_amount() for _ in schemas.AMOUNTS),
        )
        for _ in range(400)
    ]
    # Add forty agencies with tied amounts, linked into long chains by shared codes and parents.
    rows += [
        (
            year,
            f"ELO {n + offset}",
            f"e{n * 7 % 40}",
            None,
            f"p{n + offset}",
            5.0,
            5.0,
            5.0,
        )
        for n in range(40)
        for offset, year in enumerate([2022, 2023])
    ]
    return list(dict.fromkeys(rows))


def _make_lookup_rows() -> list[tuple]:
    return [
        *[("FUNDO DE ÁGUAS", "Fundo de Águas")] * 2,
        ("FUNDO DE ÁGUAS", "Escola"),
        ("FUNDO DE AGUAS", None),
        ("ESCOLA", "Escola Nova"),
        ("ESCOLA NOVA", 'Escola "Novíssima", Sul'),
        (" zeladoria ", "Zeladorias"),
        (LONG_NAME.upper() + "S", LONG_NAME + "s"),
        *[("IDA", "Volta"), ("VOLTA", "Ida"), ("ENTRADA", "Ida")],
        *[(f"PASSO {n}", f"Passo {n + 1}") for n in range(11)],
        *[(None, "Sem variante"), (None, None), (None, None), ("VAZIO", "")],
    ]


def _make_dated_feed(rng: random.Random) -> list[tuple]:
    amounts = [*AMOUNTS, "-99.999.999.999.999,99"]
    rows = []
    for record_id in range(600):
        event_date = date(rng.choice([2022, 2023, 2024]), rng.choice([1, 2, 12]), 1)
        event_date += timedelta(days=rng.choice([0, 1, 7, 8, 15, 28, 30]))
        raw_dates = [f"{event_date:%d/%m/%Y}"] * 25 + [
            "31/02/2023",
            "1/2/2023",
            event_date.isoformat(),
            "",
            None,
        ]
        delay = timedelta(days=rng.choice([-3, 0, 1, 7, 30, 31, 200]), hours=23)
        published_at = (
            datetime(event_date.year, event_date.month, event_date.day) + delay
        )
        pools = (PARENTS, AGENCIES, amounts, amounts, amounts, raw_dates)
        if record_id % 3 == 0:
            pools = (PARENTS, [HOT_AGENCY], amounts, amounts, ["1,00"], raw_dates)
        rows.append((record_id, published_at, *(rng.choice(pool) for pool in pools)))
    rows += rng.sample(rows, 40) + [rows[3]] * 200
    rng.shuffle(rows)
    return rows


def _make_name_pairs(rng: random.Random) -> list[tuple]:
    names = [name for name in AGENCIES if name is not None] + ["(", "a.*[", "E"]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(80)]
    return [
        (
            pair_id,
            left,
            right,
            None if pair_id % 7 == 0 else int(left == right),
            pair_id % 4 == 0,
        )
        for pair_id, (left, right) in enumerate(pairs)
    ]
