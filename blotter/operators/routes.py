"""Shortest drives through a road network too large for one machine.

Distances spread from all starts at once. In each step only the nodes reached by
a shorter drive than before pass it on, over a few roads in a row, so the work
follows the edge of the search. The number of steps is that of the roads in the
longest of the shortest drives, divided by HOPS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_dir

# Roads that a drive may grow by in one step.
HOPS = 4


def shortest(drives: DataFrame) -> DataFrame:
    return drives.groupBy("node").agg(F.min(F.struct("far", "origin")).alias("_best")).select("node", "_best.far", "_best.origin")


def nearest_starts(roads: DataFrame, starts: DataFrame) -> DataFrame:
    """Per node that can be reached: ``far``, the length of the shortest drive there, and the ``origin`` it comes
    from, the smallest among equally long drives.

    ``roads`` (start, end, length) are driven from start to end; their length
    must be above 0. ``starts`` (node, origin) lie at distance 0.
    """
    shared_dir(roads.sparkSession)
    roads = (roads.where(F.col("start") != F.col("end")).groupBy(F.col("start").alias("node"), "end")
             .agg(F.min("length").cast("long").alias("length")).checkpoint())
    known = shortest(starts.select("node", F.lit(0).cast("long").alias("far"), "origin")).checkpoint()
    edge = known
    while not edge.isEmpty():
        ahead = drives = edge
        for _ in range(HOPS):
            ahead = shortest(ahead.join(roads, "node").select(F.col("end").alias("node"), (F.col("far") + F.col("length")).alias("far"), "origin"))
            drives = drives.unionByName(ahead)
        before = known.select("node", F.struct("far", "origin").alias("_before"))
        both = shortest(drives.unionByName(known)).join(before, "node", "left")
        both = both.withColumn("_new", F.col("_before").isNull() | (F.struct("far", "origin") < F.col("_before"))).drop("_before").checkpoint()
        known, edge = both.drop("_new"), both.where("_new").drop("_new")
    return known
