"""Choosing new sites one after another, each where it shortens the ways of given points most.

A new site helps only points that lie nearer to it than their way so far. Each
point therefore meets just the possible sites within that way: it looks at the
cells around its own, of a size that fits the way's length. Those pairs are found
once; every further site only shortens the ways that they hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km
from blotter.operators.nearest import nearest_sites
from blotter.operators.site_tree import AXES, FINEST, direction, squared_gap
from blotter.session import shared_dir

# A way's straight line in Earth radii is at most its length in km divided by this.
LEAST_RADIUS_KM = 6300.0


def pairs_within_way(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Each point (lat, lon, way) with every site (site_lat, site_lon) nearer than ``way`` km, some just beyond, and the ``gap`` to it."""
    fitting = F.floor(1 - F.log2(F.col("way") / LEAST_RADIUS_KM + 1e-9))
    steps = F.array(*[F.lit(n) for n in (-1, 0, 1)])

    cell = [f"c{a}" for a in AXES]

    def cells(df: DataFrame, kind: str) -> DataFrame:
        return df.select("*", *[F.floor((F.col(f"{kind}{a}") + 1) * F.pow(F.lit(2.0), F.col("level") - 1)).alias(f"c{a}") for a in AXES])

    def directed(df: DataFrame, lat: str, lon: str, kind: str) -> DataFrame:
        return df.select("*", *[c.alias(f"{kind}{a}") for a, c in zip(AXES, direction(lat, lon))])

    points = cells(directed(points, "lat", "lon", "p").withColumn("level", F.least(F.greatest(fitting, F.lit(0)), F.lit(FINEST)).cast("int")), "p")
    levels = points.select("level").distinct()
    for a in AXES:
        points = points.withColumn("_step", F.explode(steps)).withColumn(f"c{a}", F.col(f"c{a}") + F.col("_step")).drop("_step")
    placed = cells(directed(sites, "site_lat", "site_lon", "s").join(F.broadcast(levels)), "s")  # at most FINEST + 1 levels
    # A point meets many sites, so tasks must not be merged by the size of what they read.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = points.repartition(tasks, "level", *cell).join(placed.repartition(tasks, "level", *cell), ["level", *cell])
    straight = squared_gap([F.col(f"p{a}") for a in AXES], [F.col(f"s{a}") for a in AXES])
    pairs = pairs.where(straight <= F.pow(F.col("way") / LEAST_RADIUS_KM, F.lit(2.0)) + 1e-15)  # spares most pairs the exact distance
    # No filter on the exact distance: Spark would compute it there again, part by part.
    return (pairs.drop("level", *cell, *[f"{kind}{a}" for kind in "ps" for a in AXES])
            .withColumn("gap", geodesic_km("lat", "lon", "site_lat", "site_lon")))


def choose_sites(points: DataFrame, sites: DataFrame, existing: DataFrame, count: int, order: Sequence[str]) -> DataFrame:
    """Up to ``count`` of ``sites``, each the one that shortens the sum of all ways to the nearest site most.

    ``points`` (lat, lon, n) stand for n rows each; ``existing`` sites are as in
    nearest_sites, and without any there is no way to shorten. ``sites`` have
    ``site_lat``, ``site_lon`` and the columns ``order``, which decide ties.
    Returns ``step``, the ``order`` columns, ``nearer`` (rows whose way became
    shorter), ``saved_km`` and ``avg_km``, the mean way afterwards. Ends early
    when no site shortens any way.
    """
    spark = points.sparkSession
    shared_dir(spark)
    ways = nearest_sites(points, existing, ties="first").select("lat", "lon", "n", F.col("distance_km").alias("way")).checkpoint()
    rows, total = ways.agg(F.sum("n"), F.sum(F.col("n") * F.col("way"))).first()
    pairs = pairs_within_way(ways, sites).checkpoint()
    # Sums of decimals do not depend on the order of rows, so ties stay ties.
    nearer = F.col("gap") < F.col("way")
    saving = F.when(nearer, F.col("n") * (F.col("way") - F.col("gap"))).cast("decimal(28,9)")
    chosen = []
    for step in range(1, count + 1):
        best = (pairs.groupBy(*order, "site_lat", "site_lon").agg(F.sum(F.when(nearer, F.col("n"))).alias("nearer"), F.sum(saving).alias("saved"))
                .where("saved > 0").orderBy(F.desc("saved"), *order).first())
        if best is None:
            break
        total -= float(best.saved)
        chosen.append((step, *[best[c] for c in order], best.nearer, float(best.saved), total / rows))
        pairs = pairs.withColumn("way", F.least("way", geodesic_km("lat", "lon", best.site_lat, best.site_lon)))
    keys = ", ".join(f"{c} {sites.schema[c].dataType.simpleString()}" for c in order)
    return spark.createDataFrame(chosen, f"step int, {keys}, nearer bigint, saved_km double, avg_km double")
