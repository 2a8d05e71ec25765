"""Join key integrity checks for names and codes in the lookup, dimension table and registry.

Payments are aggregated by name or code before any join to avoid skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.money import as_double, exact_sum, money_sum, exact_multiply
from erario.functions.names import fold_name, normalize_name
from erario.plans import models


def find_double_counting(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """The variants listed more than once, and the money that the marts count again for each."""
    payment_totals = staged.groupBy(F.col("orgao").alias("nome_variante")).agg(
        F.count("*").alias("n_payments"), exact_sum("pago").alias("paid")
    )
    duplicate_variants = models.find_duplicate_variants(lookup)
    return duplicate_variants.join(payment_totals, "nome_variante", "left").select(
        *duplicate_variants.columns,
        F.zeroifnull("n_payments").alias("n_payments"),
        F.zeroifnull(as_double(exact_multiply("paid", F.col("n_entries") - 1))).alias(
            "overcounted"
        ),
    )


def check_lookup_coverage(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify each paying agency's name match in the lookup as exact, folded or none."""
    variants = lookup.select(F.col("nome_variante").alias("orgao")).distinct()
    exact_variants = variants.withColumn("exact", F.lit("exact"))
    folded_variants = variants.select(
        fold_name("orgao").alias("form"), F.lit("folded").alias("folded")
    )
    return (
        staged.groupBy("orgao")
        .agg(F.count("*").alias("n_payments"), money_sum("pago").alias("total_pago"))
        .join(exact_variants, "orgao", "left")
        .withColumn("form", fold_name("orgao"))
        .join(folded_variants.distinct(), "form", "left")
        .select(
            "orgao",
            F.coalesce("exact", "folded", F.lit("none")).alias("match_kind"),
            "n_payments",
            "total_pago",
        )
    )


def find_orphan_agencies(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return fact table agency names missing from the dimension, with their normalized names."""
    return (
        fact.groupBy("orgao")
        .agg(
            F.count("*").alias("fact_rows"),
            money_sum("total_gastos").alias("total_gastos"),
        )
        .join(dimension.select("orgao").distinct(), "orgao", "left_anti")
        .select(
            "orgao",
            normalize_name("orgao").alias("dim_orgao"),
            "fact_rows",
            "total_gastos",
        )
    )


def find_unregistered_parents(silver: DataFrame, valid_codes: DataFrame) -> DataFrame:
    """Return yearly row counts, agency counts and totals for parents not in ``valid_codes``."""
    parent_stats = silver.groupBy("codigo_orgao_superior", "ano").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("codigo_orgao").alias("n_agencies"),
        money_sum("pago").alias("total_pago"),
    )
    registered_codes = valid_codes.select(
        F.col("codigo").alias("codigo_orgao_superior")
    )
    return parent_stats.join(registered_codes, "codigo_orgao_superior", "left_anti")
