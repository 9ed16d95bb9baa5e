"""Exact nearest-site search for site tables of any size, over a tree of cells.

Points and sites are taken as directions from the Earth's centre, so neither
the poles nor 180 degrees of longitude are special. Halving the cube around the
Earth again and again gives the levels of the tree. The search runs per distinct
coordinate, so a place with many rows is searched once, and climbs from the
leaves, cells with few sites each:

1. At every level, a point looks at the cells around its own. Once they hold k
   sites, the k-th smallest distance bounds the search; other points climb on.
2. The cells around the point two levels further up, four times as wide, hold
   everything within that bound. The sites there are ranked.

Every step is a join on cells. The number of levels does not depend on the data.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km
from blotter.session import shared_dir

# Cells at level n are 2 / 2**n Earth radii wide: 12 metres at the finest level, everything at level 0.
FINEST = 20
STEP = 2
# A leaf holds at most so many places with sites, except at the finest level.
LEAF_PLACES = 8

# Squared straight-line distances rank sites like distances on the ellipsoid up to this factor.
CHORD_SLACK = 1.03
AXES = ("x", "y", "z")


def direction(lat: Column | str, lon: Column | str) -> list[Column]:
    """The unit vector of a point in degrees."""
    y, x = F.radians(lat), F.radians(lon)
    return [F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y)]


def squared_gap(a: list[Column], b: list[Column]) -> Column:
    return functools.reduce(lambda x, y: x + y, [(p - q) * (p - q) for p, q in zip(a, b)])


def cell(axis: str, level: int) -> Column:
    return F.floor((F.col(axis) + 1) * 2.0 ** (level - 1))


def leaf_level(sites: DataFrame) -> int:
    """The coarsest level at which no cell holds more than LEAF_PLACES places."""
    levels = range(0, FINEST + 1, STEP)
    cells = F.array(*[F.struct(F.lit(n).alias("level"), *[cell(a, n).alias(f"c{a}") for a in AXES]) for n in levels])
    full = (sites.select(*AXES).distinct().select(F.inline(cells)).groupBy("level", *[f"c{a}" for a in AXES]).count()
            .groupBy("level").agg(F.max("count").alias("most")).where(F.col("most") <= LEAF_PLACES))
    return full.agg(F.min("level")).first()[0] or FINEST


def around(points: DataFrame, sites: DataFrame, level: int) -> DataFrame:
    """Each point with every site in the cells around its own, and their squared distance ``gap``."""
    steps = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    for a in AXES:
        points = points.withColumn(f"d{a}", F.explode(steps))
    points = points.select("*", *[(cell(a, level) + F.col(f"d{a}")).alias(f"c{a}") for a in AXES]).drop(*[f"d{a}" for a in AXES])
    placed = sites.select(F.struct(*sites.columns).alias("site"), *[cell(a, level).alias(f"c{a}") for a in AXES])
    gap = squared_gap([F.col(a) for a in AXES], [F.col(f"site.{a}") for a in AXES])
    return points.join(placed, [f"c{a}" for a in AXES]).withColumn("gap", gap)


def tree_ranked_sites(points: DataFrame, sites: DataFrame, k: int = 1, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Per distinct (lat, lon) of ``points``: ``ranked``, at least the ``k`` nearest sites and all as near
    as the k-th, as struct(distance_km, precinct, division), nearest first, ties by precinct."""
    shared_dir(points.sparkSession)
    pending = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(F.col(lat).alias("plat"), F.col(lon).alias("plon")).distinct()
               .select("*", *[c.alias(a) for a, c in zip(AXES, direction("plat", "plon"))]).checkpoint())
    sites = (sites.where("lat is not null and lon is not null").select("lat", "lon", "precinct", "division")
             .select("*", *[c.alias(a) for a, c in zip(AXES, direction("lat", "lon"))]).checkpoint())
    wanted = min(k, sites.count())
    by_gap = Window.partitionBy("plat", "plon").orderBy("gap")
    found = []
    for level in range(leaf_level(sites), -1, -STEP):
        near = around(pending, sites, level).withColumn("place", F.row_number().over(by_gap)).where(F.col("place") == wanted)
        bounded = near.select("plat", "plon", *AXES, F.col("gap").alias("bound")).checkpoint()
        found.append(around(bounded, sites, level - STEP).where(F.col("gap") <= F.col("bound") * CHORD_SLACK + 1e-18))
        pending = pending.join(bounded, ["plat", "plon"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
    entry = F.struct(geodesic_km("plat", "plon", "site.lat", "site.lon").alias("distance_km"), "site.precinct", "site.division")
    return (functools.reduce(DataFrame.unionByName, found).groupBy(F.col("plat").alias(lat), F.col("plon").alias(lon))
            .agg(F.sort_array(F.collect_list(entry)).alias("ranked")))
