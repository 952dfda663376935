"""Connected components of a graph that no single task or the driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import staged


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the lowest of itself and its neighbours."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """node and ``component``, the lowest node it is connected to, for every node of a link (a, b).

    Alternates two steps until nothing changes: every node first points its
    higher neighbours, then its lower ones, to the lowest node it knows. The
    graph becomes a set of stars after a number of rounds that grows with the
    logarithm of its size. Each round is written out, so a lost executor costs
    at most one round.
    """
    edges = staged(_ordered(links), "components")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _lowest(both)
        higher = both.join(near, both["a"] == near["node"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = near.where("low < node").select(F.col("node").alias("a"), F.col("low").alias("b"))
        hung = _ordered(higher.union(own))
        low = _lowest(hung)
        lower = hung.join(low, hung["a"] == low["node"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = low.select(F.col("node").alias("a"), F.col("low").alias("b"))
        edges = staged(_ordered(lower.union(own)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b"), F.col("b")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """The distinct edges from the higher node ``a`` to the lower node ``b``."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.where("a <> b").distinct()
