"""Models derived from silver: staged payments, the fact table and the agency dimension.

A payment is counted once per matching lookup row, as in a plain left join. The aggregate models
pre-aggregate payments by raw agency name and join only those totals to the lookup. This reduces a
hot agency to a few rows, avoiding join skew for a lookup of any size. Their last column holds the
exact total, which all downstream totals are computed from.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import money
from erario.functions.names import normalize_name
from erario.schemas import EXACT_TOTAL

PAYMENT_COLUMNS = ("orgao_superior", "orgao", "pago", "ano")
IS_PAYMENT = "pago > 0"


def build_staging(silver: DataFrame) -> DataFrame:
    """Return the silver rows with a positive payment."""
    return silver.filter(IS_PAYMENT).select(*PAYMENT_COLUMNS)


def aggregate_payments(
    staged: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    spread_by: Sequence[str] = (),
    deal: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Aggregate the fact measures by canonical ``orgao`` and the columns in ``by``.

    Input already partitioned by these columns and ``spread_by`` is pre-aggregated with no shuffle.
    ``deal`` can repartition the canonicalized totals so that later steps reuse the final shuffle.
    """
    partial_totals = staged.groupBy("orgao", *by, *spread_by).agg(
        money.exact_sum("pago").alias(EXACT_TOTAL),
        F.count("*").alias("qtd_pagamentos"),
        F.min("pago").alias("menor_pagamento"),
        F.max("pago").alias("maior_pagamento"),
    )
    mapping_counts = lookup.groupBy(
        F.col("nome_variante").alias("orgao"), "nome_padrao"
    ).count()
    canonicalized = partial_totals.join(mapping_counts, "orgao", "left").withColumns(
        {
            "orgao": F.coalesce("nome_padrao", "orgao"),
            "copies": F.coalesce("count", F.lit(1)),
        }
    )
    return combine_measures(deal(canonicalized), ["orgao", *by], copies="copies")


def combine_measures(
    rows: DataFrame, keys: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Roll up fact measures by ``keys``, weighting each row by the ``copies`` column if given."""
    weighted_count = F.col("qtd_pagamentos") * (
        F.lit(1) if copies is None else F.col(copies)
    )
    aggregated = rows.groupBy(*keys).agg(
        money.total(EXACT_TOTAL, copies).alias(EXACT_TOTAL),
        F.sum(weighted_count).alias("qtd_pagamentos"),
        F.min("menor_pagamento").alias("menor_pagamento"),
        F.max("maior_pagamento").alias("maior_pagamento"),
    )
    total = money.as_double(EXACT_TOTAL)
    return aggregated.select(
        *keys,
        total.alias("total_gastos"),
        "qtd_pagamentos",
        (total / F.col("qtd_pagamentos")).alias("ticket_medio"),
        "menor_pagamento",
        "maior_pagamento",
        EXACT_TOTAL,
    )


def total_aggregates(fact_rows: DataFrame, name: str = "total_gastos") -> list[Column]:
    """Return expressions that sum the totals as a double aliased ``name`` and as an exact value."""
    total = money.total(money.get_exact_column(fact_rows))
    return [money.as_double(total).alias(name), total.alias(EXACT_TOTAL)]


def fact(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the payment sum, count, mean, min and max per canonical agency, parent and year."""
    return aggregate_payments(staged, lookup, schemas.FACT_KEY[1:])


def build_agency_dimension(fact_rows: DataFrame) -> DataFrame:
    """Compute year coverage and the all-time total per normalized agency and parent from fact rows.

    Years are counted with ``collect_set`` because a distinct count would add a second shuffle.
    """
    return fact_rows.groupBy(
        normalize_name("orgao").alias("orgao"), "orgao_superior"
    ).agg(
        F.size(F.collect_set("ano")).cast("bigint").alias("anos_com_dados"),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
        *total_aggregates(fact_rows, "total_historico"),
    )


def yearly_totals(fact_rows: DataFrame) -> DataFrame:
    """Sum ``total_gastos`` by agency and year across parent agencies, excluding null years."""
    rows_with_year = fact_rows.filter(F.col("ano").isNotNull())
    return rows_with_year.groupBy("ano", "orgao").agg(*total_aggregates(rows_with_year))


def find_duplicate_variants(lookup: DataFrame) -> DataFrame:
    """The variants that the lookup lists more than once, which multiplies their payments."""
    return (
        lookup.filter(F.col("nome_variante").isNotNull())
        .groupBy("nome_variante")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("nome_padrao").alias("n_targets"),
        )
        .filter(F.col("n_entries") > 1)
    )
