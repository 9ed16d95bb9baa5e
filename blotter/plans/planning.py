"""Where to send patrols and where to open stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.routes import nearest_starts
from blotter.operators.site_tree import tree_ranked_sites
from blotter.operators.sites import choose_sites
from blotter.plans.common import firearm_rows
from blotter.plans.hotspots import busy_cells, located_rows
from blotter.sources.tables import read_reports, read_stations, read_table


def map_cell(name: str, scale: int = 100) -> Column:
    return F.floor(F.col(name) * scale).cast("int")


def new_station_sites(spark: SparkSession, folder: str, sites: int = 3) -> DataFrame:
    """Where new stations would shorten the ways from firearm reports to the nearest station most, one after another.

    Possible sites are the centres of all map cells with such reports.
    """
    points = located_rows(firearm_rows(read_reports(spark, folder))).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    cells = points.select(map_cell("lat").alias("cell_lat"), map_cell("lon").alias("cell_lon")).distinct()
    centres = cells.select("*", *[((F.col(f"cell_{a}") + 0.5) / 100).alias(f"site_{a}") for a in ("lat", "lon")])
    return choose_sites(points, centres, read_stations(spark, folder), sites, ["cell_lat", "cell_lon"]).withColumnRenamed("nearer", "nearer_reports")


def station_drives(nodes: DataFrame, segments: DataFrame, stations: DataFrame) -> DataFrame:
    """Per junction that a station can drive to: the shortest drive ``far`` in metres, and the ``origin`` precinct.

    A station starts at the junction nearest to it, the smallest node_id on a tie.
    """
    junctions = nodes.select("lat", "lon", F.col("node_id").alias("precinct"), F.lit(None).cast("string").alias("division"))
    nearest = tree_ranked_sites(stations.select("lat", "lon"), junctions)
    starts = stations.join(nearest, ["lat", "lon"]).select(F.col("ranked")[0]["precinct"].alias("node"), F.col("precinct").alias("origin"))
    there = segments.select(F.col("from_node").alias("start"), F.col("to_node").alias("end"), F.col("length_m").alias("length"))
    back = segments.where("one_way is not true").select(F.col("to_node").alias("start"), F.col("from_node").alias("end"), F.col("length_m").alias("length"))
    return nearest_starts(there.unionByName(back), starts)


def patrol_route_coverage(spark: SparkSession, folder: str, max_m: int = 10_000, min_share: float = 0.001) -> DataFrame:
    """Busy map cells that no station reaches within ``max_m`` metres of driving, with the nearest station by road.

    A cell is reached at the first junction that lies in it. Cells without a
    junction, or that no station can drive to, have neither distance nor precinct.
    """
    nodes = read_table(spark, folder, "road_nodes")
    drives = station_drives(nodes, read_table(spark, folder, "road_segments"), read_stations(spark, folder))
    reached = (nodes.join(drives, F.col("node_id") == F.col("node")).groupBy(map_cell("lat").alias("cell_lat"), map_cell("lon").alias("cell_lon"))
               .agg(F.min(F.struct("far", "origin")).alias("best")))
    cells = busy_cells(read_reports(spark, folder), min_share).join(reached, ["cell_lat", "cell_lon"], "left")
    return cells.where(F.col("best").isNull() | (F.col("best.far") > max_m)).select(
        "cell_lat", "cell_lon", "reports", F.col("best.far").alias("drive_m"), F.col("best.origin").alias("precinct"))
