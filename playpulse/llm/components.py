"""Connected components of a graph given as links, as Spark jobs over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.sources.publish import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both long); a component is named by its smallest node.

    Each pass ties every node to the smallest node in reach and hands its other
    neighbours over to that one, until only stars are left.  A pass is written
    out, so losing an executor costs no earlier passes.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = materialize(_hand_over(_tie_larger(links)), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _tie_larger(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hand_over(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", "m")).distinct()
