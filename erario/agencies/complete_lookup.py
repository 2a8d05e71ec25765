"""Extend the manually maintained lookup so every name variant in silver has one canonical name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.agencies.aliases import resolve_canonical_names
from erario.functions import money
from erario.operators.skew import lookup_join
from erario.plans import models
from erario.sources import csv_batches
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import materialize


def build_complete_lookup(named_records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each name variant's uppercase canonical name, ``origin``, and payment count and total.

    A variant uses its resolved name from the lookup if it has one. Otherwise it falls back to the
    mapping for the most frequent variant of its most frequent code, and finally to its own name.
    """
    paid_amount = F.when(F.expr(models.IS_PAYMENT), F.col("pago"))
    group_keys = F.col("orgao").alias("nome_variante"), F.col("codigo_orgao").alias(
        "code"
    )
    counts = F.count("*").alias("n"), F.count(paid_amount).alias("n_paid")
    pair_stats = materialize(
        named_records.groupBy(*group_keys).agg(
            *counts, money.exact_sum(paid_amount).alias("paid")
        )
    )

    def most_frequent(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("n"), column)))[
            column
        ]

    resolved_names = resolve_canonical_names(lookup).select(
        "nome_variante", "nome_final"
    )
    top_variants = (
        pair_stats.dropna(subset="code")
        .groupBy("code")
        .agg(most_frequent("nome_variante").alias("nome_variante"))
    )
    names_by_code = lookup_join(top_variants, resolved_names, ["nome_variante"]).select(
        "code", F.coalesce("nome_final", "nome_variante").alias("name_of_code")
    )
    variants = pair_stats.groupBy("nome_variante").agg(
        most_frequent("code").alias("code"),
        F.sum("n_paid").alias("n_payments"),
        money.as_double(money.total("paid")).alias("total_pago"),
    )
    is_resolved = F.col("nome_final").isNotNull()
    has_code = F.col("code").isNotNull()
    return lookup_join(
        variants.join(resolved_names, "nome_variante", "left"), names_by_code, ["code"]
    ).select(
        "nome_variante",
        F.upper(F.coalesce("nome_final", "name_of_code", "nome_variante")).alias(
            "nome_padrao"
        ),
        F.when(is_resolved, "lookup")
        .when(has_code, "code")
        .otherwise("self")
        .alias("origin"),
        "n_payments",
        "total_pago",
    )


def rebuild_lookup(silver: DataFrame, lookup: DataFrame, output_dir: str) -> DataFrame:
    """Write the complete mapping, its fact table and its CSV seed; return it with agency totals.

    The seed is written to ``<output_dir>/seed-<mapping version>`` only after validation passes.
    The manually maintained lookup is not modified. Rows with an empty name are excluded.
    """
    spark = silver.sparkSession
    named_records = silver.filter(F.col("orgao") != "")
    mapping_dataset = VersionedDataset(spark, f"{output_dir}/map")
    mapping = mapping_dataset.replace(build_complete_lookup(named_records, lookup))
    new_lookup = mapping.select(schemas.LOOKUP.names)
    fact = VersionedDataset(spark, f"{output_dir}/fact").replace(
        models.fact(models.build_staging(named_records), new_lookup)
    )
    verify(mapping, fact)
    csv_batches.write_seed(new_lookup, f"{output_dir}/seed-{mapping_dataset.version()}")

    by_agency = fact.groupBy(F.col("orgao").alias("nome_padrao"))
    totals = by_agency.agg(*models.total_aggregates(fact, "agency_total")).drop(
        schemas.EXACT_TOTAL
    )
    return lookup_join(mapping, totals, ["nome_padrao"]).select(
        *mapping.columns, F.zeroifnull("agency_total").alias("agency_total")
    )


def verify(mapping: DataFrame, fact: DataFrame) -> None:
    """Raise if the mapping has duplicate variants or its payment count differs from the fact's."""
    if not models.find_duplicate_variants(mapping).isEmpty():
        raise ValueError("the new map lists a spelling more than once")
    (expected_count,) = mapping.agg(money.sum_or_zero("n_payments")).first()
    (actual_count,) = fact.agg(money.sum_or_zero("qtd_pagamentos")).first()
    if actual_count != expected_count:
        raise ValueError(
            f"the new fact counts {actual_count} payments where there are {expected_count}"
        )
