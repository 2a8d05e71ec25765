"""Connected components and terminal nodes, with iterations logarithmic in the longest path."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.skew import lookup_join
from erario.sources.workspace import IterationCheckpointer

HUB_SALTS = 1024


def find_connected_components(
    pairs: DataFrame, member_col: str, link_col: str, component_col: str
) -> DataFrame:
    """Group the members that share a ``link_col`` value, directly or transitively.

    Returns ``member_col`` and, as ``component_col``, the minimum member of its component. The
    minimum member itself is omitted, as are isolated members. Neither input column may be null.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), in which the number of edges never grows.
    """
    memberships = pairs.select(
        F.col(link_col).alias("node"), F.col(member_col).alias("other")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(_link_to_min_neighbour(_with_min_neighbour(memberships)))
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges.select(
        F.col("node").alias(member_col), F.col("other").alias(component_col)
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``least``. Salting spreads hub edges across tasks."""
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(HUB_SALTS)))
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min("other").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Link each ``other`` to ``least``, so every edge points from a larger node to a smaller one."""
    relinked = edges.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return relinked.filter(F.col("node") != F.col("other")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("other") > F.col("node")
    )
    return _link_to_min_neighbour(
        larger_neighbours.withColumn("least", F.least("least", "node"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    endpoints = F.explode(F.array("node", "other")).alias("other")
    return _link_to_min_neighbour(_with_min_neighbour(edges).select(endpoints, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``successor`` from each ``node`` to its terminal node, and take that node's ``label``.

    Nodes must be unique, and every non-null successor must be a node. Returns ``node``, the terminal
    ``label`` and the path's node count as ``length``; both are null if the path enters a cycle.
    Pointer jumping doubles the distance covered in each iteration. If an iteration resolves no new
    path, only cycles remain, since a longer path would contain one of every shorter length.
    """
    is_unresolved = F.col("successor").isNotNull()
    initial_paths = edges.select("node", "successor", "label", F.lit(1).alias("length"))
    checkpointer = IterationCheckpointer()
    paths, n_unresolved = checkpointer.store_and_measure(
        initial_paths, F.count_if(is_unresolved)
    )
    while n_unresolved:
        next_hops = paths.select(
            F.col("node").alias("successor"),
            F.struct("successor", "label", "length").alias("next"),
        )
        extended_paths = lookup_join(
            paths.filter(is_unresolved), next_hops, ["successor"]
        ).select(
            "node",
            "next.successor",
            "next.label",
            F.col("length") + F.col("next.length"),
        )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = checkpointer.store_and_measure(
            paths.filter(~is_unresolved).union(extended_paths),
            F.count_if(is_unresolved),
        )
        if n_unresolved == prev_n_unresolved:
            break
    return paths.select(
        "node",
        *(
            F.when(~is_unresolved, F.col(name)).alias(name)
            for name in ("label", "length")
        )
    )
