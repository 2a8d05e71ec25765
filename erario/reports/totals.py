"""Totals by budget execution stage and by the year, parent and agency hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.money import (
    as_double,
    exact_subtract,
    get_exact_column,
    exact_sum,
    total,
)
from erario.operators.skew import lookup_join
from erario.sources.workspace import materialize

HIERARCHY = ("ano", "orgao_superior", "orgao")


def execution(silver_df: DataFrame) -> DataFrame:
    """Return the committed, liquidated, paid and outstanding amounts per agency and year."""
    totals_df = silver_df.groupBy(*HIERARCHY).agg(
        *(exact_sum(amount).alias(amount) for amount in schemas.AMOUNTS)
    )
    committed, liquidated, paid = schemas.AMOUNTS
    return totals_df.select(
        *HIERARCHY,
        *(as_double(amount).alias(amount) for amount in schemas.AMOUNTS),
        as_double(exact_subtract(committed, liquidated)).alias("to_liquidate"),
        as_double(exact_subtract(liquidated, paid)).alias("to_pay"),
        F.try_divide(as_double(liquidated), as_double(committed)).alias(
            "liquidation_rate"
        ),
        F.try_divide(as_double(paid), as_double(liquidated)).alias("payment_rate"),
    )


def rollup_depth(n_levels: int) -> Column:
    """Return an aggregate expression for the number of rollup columns a row is grouped by."""
    return (n_levels - F.bit_count(F.grouping_id())).alias("depth_no")


def _group_key_at_depth(depth: Column) -> Column:
    """Build a null-safe join key for a row's group at the given rollup depth."""
    levels = (
        F.when(depth > i, F.col(name)).alias(name)
        for i, name in enumerate(HIERARCHY[:-1])
    )
    return F.struct(depth.alias("depth"), *levels).alias("enclosing")


def drill_down(fact_df: DataFrame) -> DataFrame:
    """Roll up totals by year, parent and agency, with each row's share of the level above."""
    rollup_df = materialize(
        fact_df.rollup(*HIERARCHY).agg(
            rollup_depth(len(HIERARCHY)),
            as_double(total(get_exact_column(fact_df))).alias("total_gastos"),
            F.sum("qtd_pagamentos").alias("qtd_pagamentos"),
        )
    ).filter(F.col("qtd_pagamentos") > 0)
    depth = F.col("depth_no")
    paid = F.col("total_gastos")
    subtotals_df = rollup_df.filter(depth < len(HIERARCHY)).select(
        _group_key_at_depth(depth), paid.alias("above")
    )
    joined_df = lookup_join(
        rollup_df.select("*", _group_key_at_depth(depth - 1)),
        subtotals_df,
        ["enclosing"],
    )
    share = (paid / F.coalesce("above", paid)).alias("share_of_above")
    return joined_df.select(
        "depth_no", *HIERARCHY, "total_gastos", "qtd_pagamentos", share
    )
