"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.llm.expressions import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a``, ``b``); the component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node around it, until the graph is a set of stars.  The number
    of rounds grows with the logarithm of the longest path; edges never leave
    the cluster and each round is written to the checkpoint folder.
    """
    links = saved(_ordered(edges), "links")
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outer = _ordered(larger)
        # Now every node's smaller neighbours; edges run from the larger node a to the smaller b.
        down = outer.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        following = saved(_ordered(smaller.unionByName(lowest.select("a", F.col("least").alias("b")))), "links")
        now = _fingerprint(following)
        if now == before:
            return following.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                following.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        links, before = following, now


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the smaller node ``a`` to the larger ``b``."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    pair = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(pair), F.sum(F.pmod(pair, F.lit(1 << 30)))).first())
