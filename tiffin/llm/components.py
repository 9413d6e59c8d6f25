"""Connected components of a link table, by repeatedly pointing nodes at smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lineage import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Point every neighbour ``b`` of a node ``a`` at the smallest of them all; ``links`` lists each node's neighbours."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in a link.

    ``links`` has columns ``a`` and ``b`` of one integer type; direction,
    repeats and loops do not matter. Each round alternates two steps: first
    larger neighbours, then smaller ones and the node itself are pointed at
    the smallest node nearby. Chains shrink to stars in about the logarithm of
    their length.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        stamp = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if stamp == state or not stamp[0]:
            break
        state = stamp
        both = edges.union(edges.select("b", "a"))
        larger = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _towards_smallest(larger)
        edges = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        edges = materialize(edges.distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
