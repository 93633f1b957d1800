"""Connected components of links between documents, without bringing any component to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.plans.sizing import durable


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with the smallest of u and all its v."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return pairs.join(least, "u")


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b): root is the smallest node it is connected with.

    Each round turns links towards smaller neighbours, first of the larger ones and then of the smaller
    ones, until every node is linked with its root. Rounds grow with the logarithm of a component's width.
    Links of a node with itself are allowed; null ends are not.
    """
    edges = durable(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").distinct()
        near = _to_smallest(larger)
        smaller = near.select(F.col("v").alias("u"), F.col("least").alias("v")).union(near.select("u", F.col("least").alias("v")))
        edges = durable(smaller.where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v")).distinct()
