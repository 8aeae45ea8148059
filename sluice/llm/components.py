"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored


def _attach(edges: DataFrame) -> DataFrame:
    """Give each row (node, other) the smallest id among the node and its others."""
    least = (edges.groupBy("node").agg(F.min("other").alias("least"))
             .select(F.col("node").alias("of"), F.least("node", "least").alias("least")))
    return edges.join(least, F.col("node") == F.col("of")).drop("of")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_attach(both).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rows = _attach(edges)
    return (rows.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(rows.select("node", F.col("least").alias("other")))
            .where(F.col("node") != F.col("other")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (columns a, b).

    ``component`` is the smallest node reachable. Self-loops and repeated edges
    do no harm; nodes without an edge are not returned. Each step keeps at most
    one edge per node and neighbour, and joins on a node are split by adaptive
    execution where one node holds many edges.
    """
    current = stored(edges.where(F.col("a") != F.col("b"))
                     .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                     .distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == seen or not state[0]:
            return current.select("node", F.col("other").alias("component")).union(
                current.select(F.col("other").alias("node"), F.col("other").alias("component"))
                .distinct())
        seen = state
        current = stored(_small_star(_large_star(current)), "edges")
