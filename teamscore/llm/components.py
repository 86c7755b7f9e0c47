"""Connected components of a large graph, with joins and partial aggregates.

Each round links every node to its smallest neighbour, once over the larger
neighbours and once over the smaller ones. Components become stars around their
smallest node in a number of rounds that grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .scratch import drop, save


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _shorten(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` of every linked node; the component is its smallest node.

    Nodes are longs. Links to nothing and to oneself are ignored; nodes without a
    link do not appear.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = save(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
        edges, old = save(_shorten(_to_smallest(edges)), "links"), edges
        drop(old)
