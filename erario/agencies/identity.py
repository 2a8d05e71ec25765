"""Cluster agency codes linked by shared names, and parent codes linked by agency transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.money import money_sum
from erario.operators.graphs import find_connected_components
from erario.operators.skew import lookup_join
from erario.sources.workspace import materialize


def _total_paid() -> Column:
    return money_sum(F.when(F.col("pago") > 0, F.col("pago"))).alias("paid")


def cluster_agencies(silver: DataFrame) -> DataFrame:
    """Assign each agency code to a cluster by shared names, with cluster size and total paid."""
    code_col = "codigo_orgao"
    name_totals = materialize(
        silver.dropna(subset=[code_col]).groupBy(code_col, "orgao").agg(_total_paid())
    )
    components = find_connected_components(
        name_totals.filter(F.col("orgao") != ""), code_col, "orgao", "least"
    )
    code_totals = (
        name_totals.groupBy(code_col)
        .agg(money_sum("paid").alias("paid"))
        .join(components, code_col, "left")
        .withColumn("cluster_code", F.coalesce("least", code_col))
    )
    clusters = code_totals.groupBy("cluster_code").agg(
        F.count("*").alias("n_codes"), money_sum("paid").alias("cluster_total")
    )
    members = lookup_join(
        code_totals.select(code_col, "cluster_code"), clusters, ["cluster_code"]
    )
    return members.select(code_col, *clusters.columns)


def aggregate_parent_groups(silver: DataFrame) -> DataFrame:
    """Sum yearly payments for each group of parents connected by agency transfers."""
    parent_col = "codigo_orgao_superior"
    code_col = "codigo_orgao"
    agency_totals = materialize(
        silver.dropna(subset=[parent_col])
        .groupBy(parent_col, code_col, "ano")
        .agg(_total_paid())
    )
    components = find_connected_components(
        agency_totals.dropna(subset=[code_col]), parent_col, code_col, "least"
    )
    parent_totals = (
        agency_totals.groupBy(parent_col, "ano")
        .agg(money_sum("paid").alias("paid"))
        .join(components, parent_col, "left")
        .withColumn("group_code", F.coalesce("least", parent_col))
    )
    group_sizes = parent_totals.groupBy("group_code").agg(
        F.count_distinct(parent_col).alias("n_parents")
    )
    return (
        parent_totals.filter(F.col("ano").isNotNull() & (F.col("paid") > 0))
        .groupBy("group_code", "ano")
        .agg(money_sum("paid").alias("total_gastos"))
        .join(group_sizes, "group_code")
        .select("group_code", "ano", "n_parents", "total_gastos")
    )
