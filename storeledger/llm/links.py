"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node of ``edges`` (``a``, ``b``) but the roots.

    Alternates two star contractions until nothing changes.  Each needs only
    the smallest neighbour of a node, so a node with very many edges is
    combined before the shuffle.
    """
    turned = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def contract(e: DataFrame, large: bool) -> DataFrame:
        sides = e.union(e.select("b", "a")) if large else e
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        out = sides.join(least, "a")
        if large:  # larger neighbours move to the smallest node around
            return turned(out.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        return turned(out.select(F.col("b").alias("a"), F.col("m").alias("b")).union(out.select("a", F.col("m").alias("b"))))

    state, now = None, turned(edges).checkpoint()
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, now = found, contract(contract(now, True), False).checkpoint()
