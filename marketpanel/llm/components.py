"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.stages import stored


def _to_smallest(edges: DataFrame, onto_larger: bool) -> DataFrame:
    """Reconnect each node's neighbours to its smallest neighbour.

    ``onto_larger`` moves the neighbours above the node (from both directions
    of every edge), otherwise those below it and the node itself.
    """
    if onto_larger:
        pairs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges
    # Stored, so that adaptive execution can split the edges of a node that has very many.
    low = stored(pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "smallest")
    moved = pairs.join(low, "a")
    if onto_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's smallest reachable node, for edges ``(a, b)`` of integer ids.

    Returns ``(id, component)`` with one row per node that has an edge to
    another; loops, repeated edges and their direction do not matter. Edges with
    a null end are ignored. Every round moves edges closer to a star around the
    smallest node and ends when none moves; rounds grow with the logarithm of
    the longest chain. A node's neighbours are never gathered in one row, so a
    node may have any number of them.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    mark = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
