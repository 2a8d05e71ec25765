"""Name lookup maintenance: resolve alias chains and suggest missing entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.names import fold_name
from erario.operators.edit_distance import find_similar_pairs
from erario.operators.graphs import resolve_terminal_nodes
from erario.operators.skew import lookup_join
from erario.sources.workspace import materialize

MAX_EDIT_DISTANCE = 2


def resolve_canonical_names(lookup: DataFrame) -> DataFrame:
    """Resolve each variant to its final name by recursively looking up its uppercased target."""
    by_variant = lookup.dropna().groupBy(F.col("nome_variante").alias("node"))
    targets = by_variant.agg(F.min("nome_padrao").alias("label"))
    variants = targets.select(
        F.col("node").alias("again"), F.col("node").alias("successor")
    )
    edges = lookup_join(
        targets.withColumn("again", F.upper("label")), variants, ["again"]
    )
    return resolve_terminal_nodes(
        edges.withColumn("successor", F.nullif("successor", "node"))
    ).select(
        F.col("node").alias("nome_variante"),
        F.col("label").alias("nome_final"),
        F.col("length").alias("hops"),
        F.col("length").isNull().alias("is_circular"),
    )


def suggest_aliases(
    silver: DataFrame, lookup: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return all pairs of unmapped and canonical names within ``max_edits`` after name folding."""
    variants = lookup.select(F.col("nome_variante").alias("orgao")).distinct()
    unmapped = _fold_names(
        silver.select("orgao").distinct().join(variants, "orgao", "left_anti")
    )
    canonical = _fold_names(lookup.select("nome_padrao").distinct())
    similar_pairs = find_similar_pairs(
        unmapped.select("text").distinct(),
        canonical.select("text").distinct(),
        max_edits,
    )
    return (
        similar_pairs.join(unmapped.withColumnRenamed("text", "probe"), "probe")
        .join(canonical.withColumnRenamed("text", "target"), "target")
        .select("orgao", "nome_padrao", "edits")
    )


def _fold_names(names: DataFrame) -> DataFrame:
    folded = materialize(names.withColumn("text", fold_name(names.columns[0])))
    return folded.filter(F.col("text") != "")
