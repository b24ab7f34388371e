"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest one."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every
    node of ``edges`` (two columns of the same ordered type).

    Alternates two steps that pull neighbours towards the smallest node until
    nothing moves; the number of steps grows with the logarithm of the graph.
    Each step is written to the shared folder, so that a lost executor costs a
    re-read. A node with very many neighbours is one row per task in the
    aggregates, and adaptive execution can split it in the joins. Edges with a
    null end and edges from a node to itself are left out.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct()
    edges = materialize(edges, "components")
    before = _fingerprint(edges)
    while before[0]:
        edges = materialize(_link_smaller(_link_larger(edges).distinct()).distinct(), "components")
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
