"""Distances from firearm reports to police stations.

The station table is a small lookup. The assigned station joins by area through
a broadcast hash join; nearest-station questions compare each report row with
all stations in place, without a join or a shuffle of report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import geodesic_km, is_firearm, read_int
from blotter.operators.joins import check_strategy, hinted_join
from blotter.operators.nearest import k_nearest_sites, nearest_sites, ranked_site_lists, site_distances, sites_within
from blotter.operators.quantiles import nearest_rank_percentiles
from blotter.plans.common import firearm_rows, with_report_date
from blotter.sources.tables import read_reports, read_stations, read_table


def assigned_stations(reports: DataFrame, stations: DataFrame, strategy: str | None = None) -> DataFrame:
    """Report rows joined to their responsible station (area as an integer = precinct).

    Areas matching no station, or not a number, drop out. Adds ``area_int``,
    ``precinct``, ``division``, ``station_lat`` and ``station_lon``.
    """
    strategy = check_strategy(strategy)
    st = stations.select("precinct", "division", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    rows = reports.withColumn("area_int", read_int("area"))
    return hinted_join(rows, st, F.col("area_int") == F.col("precinct"), strategy=strategy)


def without_placeholders(reports: DataFrame) -> DataFrame:
    """Rows with both coordinates present and not the 0,0 placeholder."""
    return reports.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                         & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def assigned_distances(reports: DataFrame, stations: DataFrame, strategy: str | None = None,
                       drop_zero_coords: bool = False, firearm_only: bool = True) -> DataFrame:
    """Firearm report rows with their responsible station and ``distance_km`` to it.

    Placeholder 0,0 points are kept and measured unless ``drop_zero_coords``,
    which also drops rows without coordinates. ``firearm_only=False`` takes
    rows already restricted (or counted) by the caller.
    """
    if drop_zero_coords:
        reports = without_placeholders(reports)
    joined = assigned_stations(firearm_rows(reports) if firearm_only else reports, stations, strategy)
    return joined.withColumn("distance_km", geodesic_km("lat", "lon", "station_lat", "station_lon"))


def distance_summary(rows: DataFrame, by: str, weight: str | None = None) -> DataFrame:
    """Mean distance and row count per ``by``; year ascending, divisions by count.

    With ``weight``, each row stands for that many report rows.
    """
    n = F.col(weight) if weight else F.lit(1)
    out = rows.groupBy(by).agg(
        (F.sum(F.col("distance_km") * n) / F.sum(F.when(F.col("distance_km").isNotNull(), n))).alias("avg_distance_km"),
        F.sum(n).cast("bigint").alias("incidents"))
    if by == "year":
        return out.orderBy(F.col("year").asc_nulls_first())
    return out.orderBy(F.col("incidents").desc(), F.col(by).asc())


def firearm_places(reports: DataFrame, by: list[str]) -> DataFrame:
    """Firearm report rows counted per (lat, lon, ``by``...) as ``n``.

    The distance questions only depend on the place, so counting first means
    each distinct place is measured once and a busy coordinate never moves
    as rows.
    """
    return firearm_rows(reports).groupBy("lat", "lon", *by).agg(F.count(F.lit(1)).alias("n"))


def assigned_summary(reports: DataFrame, stations: DataFrame, by: str, strategy: str | None = None) -> DataFrame:
    """Distance from firearm reports to their responsible station, by ``year`` or ``division``."""
    rows, keys = (with_report_date(reports), ["area", "year"]) if by == "year" else (reports, ["area"])
    return distance_summary(assigned_distances(firearm_places(rows, keys), stations, strategy, firearm_only=False), by, "n")


def nearest_summary(reports: DataFrame, stations: DataFrame, by: str) -> DataFrame:
    """Distance from firearm reports to their nearest station, by ``year`` or that station's ``division``."""
    rows, keys = (with_report_date(reports), ["year"]) if by == "year" else (reports, [])
    return distance_summary(nearest_sites(firearm_places(rows, keys), stations), by, "n")


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_reports(spark, folder), read_stations(spark, folder)


def filter_firearm(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose weapon code is a firearm code (100 to 199)."""
    return firearm_rows(read_reports(spark, folder)).select("dr_no", "weapon_used_cd")


def join_assigned_station(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Each report row with its responsible station, through the area code."""
    strategy = check_strategy(strategy)
    reports, stations = _inputs(spark, folder)
    return assigned_stations(reports, stations, strategy).select(
        "dr_no", F.col("area_int").alias("area"), "precinct", "division", "station_lat", "station_lon")


def assigned_station_by_year(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Mean distance from firearm reports to their responsible station, by report year."""
    strategy = check_strategy(strategy)
    return assigned_summary(*_inputs(spark, folder), "year", strategy)


def assigned_station_by_division(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Mean distance from firearm reports to their responsible station, by division."""
    strategy = check_strategy(strategy)
    return assigned_summary(*_inputs(spark, folder), "division", strategy)


def assigned_station_by_year_clean(spark: SparkSession, folder: str) -> DataFrame:
    """As by year, without null points and placeholder 0,0 coordinates."""
    reports, stations = _inputs(spark, folder)
    places = firearm_places(with_report_date(without_placeholders(reports)), ["area", "year"])
    return distance_summary(assigned_distances(places, stations, firearm_only=False), "year", "n")


def distance_band_histogram(spark: SparkSession, folder: str, top_band: int = 50) -> DataFrame:
    """Firearm reports per division and one-kilometre band of distance to the responsible station."""
    rows = assigned_distances(*_inputs(spark, folder)).where(F.col("distance_km").isNotNull())
    band = F.least(F.floor("distance_km"), F.lit(top_band)).cast("int")
    return rows.groupBy("division", band.alias("band")).agg(F.count(F.lit(1)).alias("reports"))


def station_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every firearm report row to every police station."""
    reports, stations = _inputs(spark, folder)
    points = firearm_rows(reports).select("dr_no", "lat", "lon")
    return site_distances(points, stations).select("dr_no", "precinct", "division", "distance_km")


# Report columns the station reports carry along with each point.
POINT_COLUMNS = ["dr_no", "date_rptd", "area", "lat", "lon"]


def firearm_points(reports: DataFrame) -> DataFrame:
    """Firearm report rows, narrowed to the columns the station reports use."""
    return firearm_rows(reports).select(*POINT_COLUMNS)


def nearest_pairs(reports: DataFrame, stations: DataFrame, ties: str = "all",
                  drop_zero_coords: bool = False) -> DataFrame:
    """Firearm report rows with non-null coordinates and their nearest station(s).

    Placeholder 0,0 points are kept unless ``drop_zero_coords``.
    """
    if drop_zero_coords:
        reports = without_placeholders(reports)
    return nearest_sites(firearm_points(reports), stations, ties=ties)


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """For each firearm report row, the nearest station(s), equally near ones all kept."""
    return nearest_pairs(*_inputs(spark, folder)).select("dr_no", "precinct", "division", "distance_km")


def nearest_station_first(spark: SparkSession, folder: str) -> DataFrame:
    """For each firearm report row, one nearest station, ties broken by the lowest precinct."""
    return nearest_pairs(*_inputs(spark, folder), ties="first").select("dr_no", "precinct", "division", "distance_km")


def two_nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """For each firearm report row, the nearest and second-nearest stations."""
    reports, stations = _inputs(spark, folder)
    out = k_nearest_sites(firearm_points(reports), stations, 2)
    return out.select("dr_no", "position", "precinct", "division", "distance_km")


def nearest_station_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance from firearm reports to the nearest station, by report year."""
    return nearest_summary(*_inputs(spark, folder), "year")


def nearest_station_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm report count and mean distance by the division of the nearest station."""
    return nearest_summary(*_inputs(spark, folder), "division")


def assigned_and_nearest(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Firearm rows with a matching station: assigned and nearest precinct and distance.

    Both distances come from the same formula over the same coordinates, so
    ``nearest_km <= assigned_km`` holds exactly.
    """
    rows = assigned_stations(firearm_points(reports), stations)
    rows = ranked_site_lists(rows.withColumn("assigned_km", geodesic_km("lat", "lon", "station_lat", "station_lon")), stations)
    nearest = F.col("ranked")[0]
    return rows.select(
        "dr_no", F.col("precinct").alias("assigned_precinct"), F.col("division").alias("assigned_division"), "assigned_km",
        nearest["precinct"].alias("nearest_precinct"), nearest["distance_km"].alias("nearest_km"),
    ).withColumn("is_nearest", F.col("assigned_km") == F.col("nearest_km"))


def assigned_vs_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Per firearm report row, distance to the responsible station beside the nearest one."""
    return assigned_and_nearest(*_inputs(spark, folder)).select(
        "dr_no", "assigned_precinct", "assigned_km", "nearest_precinct", "nearest_km", "is_nearest")


def station_mismatch_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per responsible division, firearm reports lying nearer to another station."""
    rows = assigned_and_nearest(*_inputs(spark, folder))
    out = rows.groupBy(F.col("assigned_division").alias("division")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(~F.col("is_nearest"), 1)).alias("elsewhere"),
        F.avg(F.col("assigned_km") - F.col("nearest_km")).alias("avg_extra_km"))
    return out.select("division", "incidents", "elsewhere",
                      (F.col("elsewhere") / F.col("incidents")).alias("share_elsewhere"), "avg_extra_km")


def station_radius_counts(spark: SparkSession, folder: str, radius_km: float = 2.0) -> DataFrame:
    """Firearm reports within ``radius_km`` of each station, per report year."""
    reports, stations = _inputs(spark, folder)
    rows = with_report_date(firearm_points(reports)).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("reported_at").isNotNull())
    hits = sites_within(rows.select("year", "lat", "lon"), stations, radius_km)
    return hits.groupBy("precinct", "division", "year").agg(F.count(F.lit(1)).alias("reports")).select(
        "precinct", "division", "year", "reports")


def distance_percentiles_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of nearest-station distance per division."""
    reports, stations = _inputs(spark, folder)
    pairs = nearest_sites(firearm_places(reports, []), stations)
    pct = nearest_rank_percentiles(pairs, ["division"], "distance_km", {"p50_km": 50, "p90_km": 90}, weight="n")
    mx = pairs.groupBy("division").agg(F.max("distance_km").alias("max_km"))
    return pct.join(mx, "division").select("division", F.col("n").cast("bigint").alias("pairs"),
                                           "p50_km", "p90_km", "max_km")


def approx_distance_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of nearest-station distance per division, from a
    mergeable quantile sketch with rank error about 1 / ``accuracy``."""
    pairs = nearest_pairs(*_inputs(spark, folder))
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    out = pairs.groupBy("division").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
    return out.select("division", "pairs", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km"))


def station_workload_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, firearm reports it answers for beside those it is nearest to.

    A large difference means the area boundaries send reports past a nearer
    station. Uses the same rows as assigned_vs_nearest.
    """
    rows = assigned_and_nearest(*_inputs(spark, folder))
    assigned = rows.groupBy(F.col("assigned_precinct").alias("precinct")).agg(F.count(F.lit(1)).alias("assigned"))
    nearest = rows.groupBy(F.col("nearest_precinct").alias("precinct")).agg(F.count(F.lit(1)).alias("nearest"))
    names = read_stations(spark, folder).select("precinct", "division")
    out = assigned.join(nearest, "precinct", "full").join(F.broadcast(names), "precinct", "left")
    out = out.select("precinct", "division", F.coalesce("assigned", F.lit(0)).alias("assigned"),
                     F.coalesce("nearest", F.lit(0)).alias("nearest"))
    return out.withColumn("difference", F.col("nearest") - F.col("assigned"))


def station_catchment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and report year, the reports whose nearest station it is, and the firearm ones.

    Every report row with coordinates (placeholders kept) goes to its one
    nearest station (lowest precinct on ties), to follow how demand on each
    station shifts over the years. Rows are counted per (coordinate, year)
    first, so each distinct place is measured once and a busy coordinate
    never moves as rows.
    """
    reports, stations = _inputs(spark, folder)
    dated = with_report_date(reports.select("date_rptd", "weapon_used_cd", "lat", "lon")).where(
        F.col("reported_at").isNotNull())
    points = dated.groupBy("lat", "lon", "year").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("weapon_used_cd").between(100, 199), 1)).alias("f"))
    nearest = nearest_sites(points, stations, ties="first")
    return nearest.groupBy("precinct", "division", "year").agg(
        F.sum("n").cast("bigint").alias("reports"), F.sum("f").cast("bigint").alias("firearm"))


def station_caseload_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Caseload and firearm distance of the station that answered for each report's area on the report day.

    A change holds until the area's next one; reports without a readable day
    or area, or before the area's first change, have no station.
    """
    history = read_table(spark, folder, "station_history")
    until = F.lead("valid_from").over(Window.partitionBy("area").orderBy("valid_from"))
    periods = history.select(F.col("area").cast("int").alias("of_area"), F.col("prec").cast("int").alias("precinct"), "valid_from", until.alias("valid_to"))
    stations = read_stations(spark, folder).select("precinct", "division", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    rows = with_report_date(read_reports(spark, folder)).select(
        read_int("area").alias("area"), "year", F.to_date("reported_at").alias("day"), is_firearm("weapon_used_cd").alias("armed"), "lat", "lon")
    answered = (F.col("area") == F.col("of_area")) & (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    cases = rows.join(periods, answered, "left").join(stations, "precinct", "left")
    return cases.groupBy("precinct", "division", "year").agg(
        F.count(F.lit(1)).alias("reports"), F.count(F.when(F.col("precinct") != F.col("area"), 1)).alias("reassigned"),
        F.count(F.when(F.col("armed"), 1)).alias("firearm"),
        F.avg(F.when(F.col("armed"), geodesic_km("lat", "lon", "station_lat", "station_lon"))).alias("avg_distance_km"))
