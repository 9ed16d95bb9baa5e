"""Distances from points to a table of sites, and nearest-site search.

A lookup of a few dozen sites, such as police stations, becomes part of the
search expression itself: every row compares its straight lines through the
Earth to all sites in compiled code, and measures only those on the ellipsoid
that can be nearest. No point row moves and none is copied. More sites are
searched through a tree of cells instead (see ``site_tree``); both give the same
rows. Sites without coordinates are never near anything.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km
from blotter.operators.site_tree import AXES, CHORD_SLACK, direction, tree_ranked_sites

# Above this number of sites the expression would outgrow what Spark compiles.
MAX_COMPARED_SITES = 64

SITE_FIELDS = ("precinct", "division", "lat", "lon")
RANKED = "array<struct<distance_km:double,precinct:int,division:string>>"
TIES = ("all", "first")


def site_distances(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row per (point row, site with coordinates) with ``precinct``, ``division`` and ``distance_km``."""
    placed = sites.where("lat is not null and lon is not null").select(
        "precinct", "division", F.col("lat").alias("_site_lat"), F.col("lon").alias("_site_lon"))
    # Every pair is the result, so the join has no key; Spark picks its form by the size of the site table.
    pairs = points.crossJoin(placed)
    return pairs.withColumn("distance_km", geodesic_km(lat, lon, "_site_lat", "_site_lon")).drop("_site_lat", "_site_lon")


def sites_within(points: DataFrame, sites: DataFrame, radius_km: float, lat: str = "lat",
                 lon: str = "lon") -> DataFrame:
    """One row per (point row, site) with the site at most ``radius_km`` away."""
    return site_distances(points, sites, lat, lon).where(F.col("distance_km") <= F.lit(float(radius_km)))


def _compared(located: DataFrame, sites: list[Row], k: int, lat: str, lon: str) -> DataFrame:
    """``located`` with ``ranked``, from comparing every row with each of a few sites."""
    # The parts that repeat for every site are written as text: that plans much faster than thousands of column objects.
    rows = located.select("*", *[c.alias(f"_{a}") for a, c in zip(AXES, direction(lat, lon))])
    gaps = [" + ".join(f"(_{a} - ({s[a]!r}D)) * (_{a} - ({s[a]!r}D))" for a in AXES) + f" AS _gap{n}" for n, s in enumerate(sites)]
    names = ", ".join(f"_gap{n}" for n in range(len(sites)))
    nearest = f"least({names}, _gap0)" if k == 1 else f"sort_array(array({names}))[{min(k, len(sites)) - 1}]"
    near = ", ".join(f"if(_gap{n} <= _reach, {n}, null)" for n in range(len(sites)))
    rows = rows.selectExpr("*", *gaps).selectExpr("*", f"{nearest} * {CHORD_SLACK}D + 1e-18D AS _reach").selectExpr("*", f"array_compact(array({near})) AS _near")
    table = F.from_json(F.lit(json.dumps([{f: s[f] for f in SITE_FIELDS} for s in sites])),
                        "array<struct<precinct:int,division:string,lat:double,lon:double>>")

    def measured(n: Column) -> Column:
        site = table[n]
        return F.struct(geodesic_km(lat, lon, site["lat"], site["lon"]).alias("distance_km"), site["precinct"].alias("precinct"), site["division"].alias("division"))

    return rows.select(*located.columns, F.sort_array(F.transform("_near", measured)).alias("ranked"))


def ranked_site_lists(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon", k: int = 1) -> DataFrame:
    """Point rows with non-null coordinates and ``ranked``: at least the ``k`` nearest sites and all
    as near as the k-th, as struct(distance_km, precinct, division), nearest first, ties by precinct.
    Repeated point rows stay separate rows.
    """
    placed = sites.where("lat is not null and lon is not null").select("precinct", "division", F.col("lat").cast("double"), F.col("lon").cast("double"))
    few = placed.select("*", *[c.alias(a) for a, c in zip(AXES, direction("lat", "lon"))]).limit(MAX_COMPARED_SITES + 1).collect()
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    if not few:
        return located.limit(0).withColumn("ranked", F.array().cast(RANKED))
    if len(few) <= MAX_COMPARED_SITES:
        return _compared(located, few, k, lat, lon)
    return located.join(tree_ranked_sites(located, placed, k, lat, lon), [lat, lon]).select(*points.columns, "ranked")


def nearest_sites(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon",
                  ties: str = "all") -> DataFrame:
    """The nearest site of every point row with non-null coordinates.

    ``ties="all"`` gives one row per equally near site; ``"first"`` exactly one
    row per point, the lowest precinct among equally near sites. Repeated
    point rows each get their own rows.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, not {ties!r}")
    ranked = ranked_site_lists(points, sites, lat, lon)
    if ties == "first":
        out = ranked.withColumn("_site", F.col("ranked")[0])
    else:
        best = F.col("ranked")[0]["distance_km"]
        out = ranked.withColumn("_site", F.explode(F.filter("ranked", lambda s: s["distance_km"] == best)))
    return out.select(*points.columns, "_site.precinct", "_site.division", "_site.distance_km")


def k_nearest_sites(points: DataFrame, sites: DataFrame, k: int, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The ``k`` nearest sites of each point row, with ``position`` 1..k (ties by precinct)."""
    ranked = ranked_site_lists(points, sites, lat, lon, k=k)
    out = ranked.select("*", F.posexplode(F.slice("ranked", 1, k)).alias("_pos", "_site"))
    return out.select(*points.columns, (F.col("_pos") + 1).cast("int").alias("position"),
                      "_site.precinct", "_site.division", "_site.distance_km")
