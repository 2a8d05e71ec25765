"""Schemas for the landing, bronze, silver and gold layers.

Column names are Portuguese, as the source publishes them: ano is the year, orgao the agency,
orgao_superior its parent ministry, and empenhado, liquidado and pago are the amounts committed,
liquidated and paid.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended to ``base``."""
    return StructType([*base, *layout(**columns)])


# Expense record field names, as they appear in the API and the bronze CSV headers.
RECORD_FIELDS = (
    "ano",
    "orgao",
    "codigoOrgao",
    "orgaoSuperior",
    "codigoOrgaoSuperior",
    "empenhado",
    "liquidado",
    "pago",
)
RAW_COLUMNS = tuple(field.lower() for field in RECORD_FIELDS)
AMOUNTS = ("empenhado", "liquidado", "pago")
CRITICAL_COLUMNS = ("orgao", *AMOUNTS)

REGISTRY_PAGES = layout(
    response_id=LONG, run_at=UTC_TIME, pagina=INT, http_status=INT, body_text=TEXT
)
EXPENSE_PAGES = layout(
    response_id=LONG,
    run_at=UTC_TIME,
    ano=INT,
    codigo=TEXT,
    pagina=INT,
    http_status=INT,
    body_text=TEXT,
    fetched_at=UTC_TIME,
)
CSV_LINES = layout(file_name=TEXT, line_no=LONG, line_text=TEXT)
BRONZE = layout(file_name=TEXT, **dict.fromkeys(RAW_COLUMNS, TEXT))
SILVER = layout(
    ano=INT,
    orgao=TEXT,
    codigo_orgao=TEXT,
    orgao_superior=TEXT,
    codigo_orgao_superior=TEXT,
    empenhado=DOUBLE,
    liquidado=DOUBLE,
    pago=DOUBLE,
)
LOOKUP = layout(nome_variante=TEXT, nome_padrao=TEXT)
FACT = layout(
    orgao=TEXT,
    orgao_superior=TEXT,
    ano=INT,
    total_gastos=DOUBLE,
    qtd_pagamentos=LONG,
    ticket_medio=DOUBLE,
    menor_pagamento=DOUBLE,
    maior_pagamento=DOUBLE,
)
# Stored marts keep the exact total in this helper column, alongside the double-precision total.
EXACT_TOTAL = "total_exato"
EXACT = layout(cents=DecimalType(38, 0), rest=DOUBLE)
EXACT_FACT = extend(FACT, **{EXACT_TOTAL: EXACT})
FACT_KEY = ("orgao", "orgao_superior", "ano")
DATED_FEED = layout(
    record_id=LONG,
    published_at=UTC_TIME,
    orgaosuperior=TEXT,
    orgao=TEXT,
    empenhado=TEXT,
    liquidado=TEXT,
    pago=TEXT,
    datareferencia=TEXT,
)
DATED_PAYMENTS = layout(
    record_id=LONG,
    orgao_superior=TEXT,
    orgao=TEXT,
    valor_pago=DecimalType(15, 2),
    data_referencia=DATE,
    ano_referencia=INT,
)
NAME_PAIRS = layout(
    pair_id=LONG, nome_a=TEXT, nome_b=TEXT, same_agency=INT, holdout=BOOLEAN
)
