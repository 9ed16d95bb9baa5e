"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import cut


# Edges of one node are dealt out over so many tasks.
SALTS = 16


def with_lowest(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the value ``low`` of their node a; a node with very many edges is no hot key."""
    spread = lowest.withColumn("salt", F.explode(F.array(*[F.lit(n) for n in range(SALTS)])))
    return edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(spread, ["a", "salt"]).drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Edges
    end as stars around the smallest node of each component. No node's
    neighbours are ever gathered in one row. Loops and repeated edges are
    harmless; an empty list gives an empty result.
    """
    stars = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (with_lowest(both, lowest).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a <> b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = with_lowest(larger, lowest)
        stars = cut(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
    tips = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tips.unionByName(tips.select(F.col("component").alias("node"), "component").distinct())
