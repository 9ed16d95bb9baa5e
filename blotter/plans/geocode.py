"""Completing the reverse-geocode lookup, so that income reports lose no places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import read_zip5
from blotter.operators.flat_nearest import nearest_listed
from blotter.plans.hotspots import located_rows
from blotter.session import run_dir
from blotter.sources.tables import read_reports, read_table

# Centimetres in a ten-thousandth of a degree of latitude, and of longitude at the city's latitude.
LAT_STEP_CM, LON_STEP_CM = 1112, 923
LOOKUP_SCHEMA = "lat double, lon double, zipcode string, reports bigint, distance_m double"


def grid_step(name: str) -> Column:
    """A coordinate in ten-thousandths of a degree, as a whole number."""
    return F.round(F.col(name) * 10000).try_cast("long")


def completed_lookup(reports: DataFrame, geocode: DataFrame, out: str) -> DataFrame:
    """Write the lookup with all places of ``reports`` to ``out`` and return it.

    It holds the listed points, coordinates with a five-digit ZIP code, as they
    are, and every other place with reports under the ZIP code of the nearest
    listed point. Only such added places have ``reports`` and ``distance_m``; with
    nothing listed they have no ZIP code. The result can stand in for the lookup.
    """
    listed = geocode.where(read_zip5("zipcode").isNotNull()).select("lat", "lon", "zipcode").distinct()
    places = located_rows(reports).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("reports"))
    missed = places.join(listed, ["lat", "lon"], "left_anti").select("*", grid_step("lat").alias("y"), grid_step("lon").alias("x"))
    nearest = nearest_listed(missed, listed.select(grid_step("lat").alias("y"), grid_step("lon").alias("x"), F.col("zipcode").alias("label")),
                             LAT_STEP_CM, LON_STEP_CM)
    added = missed.join(nearest, ["y", "x"], "left").select(
        "lat", "lon", F.col("label").alias("zipcode"), "reports", (F.sqrt("gap") / 100).alias("distance_m"))
    listed.unionByName(added, allowMissingColumns=True).write.mode("overwrite").parquet(out)
    return reports.sparkSession.read.schema(LOOKUP_SCHEMA).parquet(out)


def complete_geocode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The places that the reverse-geocode lookup misses, with the ZIP code of the nearest listed point."""
    lookup = completed_lookup(read_reports(spark, folder), read_table(spark, folder, "geocode"), out or run_dir(spark, "completed_geocode"))
    return lookup.where("reports is not null").select("lat", "lon", "reports", F.col("zipcode").cast("int").alias("zipcode"), "distance_m")
