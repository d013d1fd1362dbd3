"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, once each."""
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _contract(links: DataFrame) -> DataFrame:
    """One large star and one small star: neighbours move to their common smallest node."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = _down(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _down(moved.unionByName(least.select("u", F.col("m").alias("v"))))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all nodes but those smallest ones.

    Nodes may be of any type that has an order, structs included.  Takes about log(longest
    chain) rounds, each a few shuffles of the links, which never grow in number.  Each round
    ends in a reliable checkpoint.
    """
    state = _down(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    mark = None
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark, state = seen, _contract(state).checkpoint()
