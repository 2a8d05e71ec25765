"""Star schema with referential integrity and names normalized for accents, case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.money import money_sum
from erario.functions.names import fold_name
from erario.plans import models
from erario.sources.warehouse import LOOKUP_TABLE, SILVER_TABLE, Warehouse
from erario.sources.workspace import materialize

CONFORMED_FACT_TABLE = "gold.fato_conformado"
CONFORMED_DIMENSION_TABLE = "gold.dim_conformada"


def compute_conformed_totals(staging_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Aggregate by normalized canonical name and year, counting each payment exactly once."""
    name_mapping_df = (
        lookup_df.dropna()
        .groupBy(fold_name("nome_variante").alias("folded"))
        .agg(F.min(fold_name("nome_padrao")).alias("target"))
    )
    return (
        staging_df.groupBy("orgao", "ano")
        .agg(money_sum("pago").alias("total"), F.count("*").alias("n"))
        .withColumn("folded", fold_name("orgao"))
        .join(name_mapping_df, "folded", "left")
        .groupBy(F.coalesce("target", "folded").alias("orgao"), "ano")
        .agg(
            money_sum("total").alias("total_gastos"), F.sum("n").alias("qtd_pagamentos")
        )
    )


def build_star_schema(warehouse: Warehouse) -> DataFrame:
    """Overwrite the conformed dimension and fact, validate the join key, and return them joined."""
    staging_df = models.build_staging(warehouse.read(SILVER_TABLE))
    totals_df = materialize(
        compute_conformed_totals(staging_df, warehouse.read(LOOKUP_TABLE))
    )
    agencies_df = totals_df.groupBy("orgao").agg(
        money_sum("total_gastos").alias("total_historico")
    )
    # Surrogate keys are only stable once written, so the fact reads them from the stored table.
    dimension_df = warehouse.replace_table(
        CONFORMED_DIMENSION_TABLE,
        agencies_df.withColumn("orgao_id", F.monotonically_increasing_id()),
    )
    keyed_df = totals_df.join(dimension_df, "orgao")
    fact_df = warehouse.replace_table(
        CONFORMED_FACT_TABLE,
        keyed_df.select("orgao_id", "ano", "total_gastos", "qtd_pagamentos"),
    )
    validate_dimension_key(fact_df, dimension_df, "orgao_id")
    return fact_df.join(dimension_df, "orgao_id").select(
        "orgao", "ano", "orgao_id", "total_gastos", "qtd_pagamentos", "total_historico"
    )


def validate_dimension_key(
    fact_df: DataFrame, dimension_df: DataFrame, key: str
) -> None:
    """Raise unless every fact row matches exactly one dimension row."""
    unique_keys_df = dimension_df.groupBy(key).count().filter(F.col("count") == 1)
    n_violations = fact_df.join(unique_keys_df, key, "left_anti").count()
    if n_violations:
        raise ValueError(
            f"{n_violations} fact rows do not match exactly one dimension row on {key}"
        )
