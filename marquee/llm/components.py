"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node with a link.

    ``edges`` has two long columns, ``a`` and ``b``. Every round hangs each node's larger and then
    its smaller neighbours on the smallest of them, until only stars are left. That takes about as
    many rounds as the logarithm of the longest chain. No step gathers a node's neighbours in one
    place. Rounds are checkpointed, so a lost executor costs one round at most.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).unionByName(roots)
