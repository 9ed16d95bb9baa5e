"""When reports happen: parts of the day, hours, and their cross-tabulations."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import part_of_day as part_of_day_label
from blotter.functions import read_int
from blotter.functions.codes import NO_PART_OF_DAY, PART_OF_DAY_BANDS, PARTS_OF_DAY
from blotter.plans.common import with_area, with_report_date
from blotter.sources.tables import read_reports

STREET = "STREET"


def at_premise(reports: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows whose ``premis_desc`` equals ``premise`` exactly: case-sensitive, no trimming."""
    return reports.where(F.col("premis_desc") == premise)


def filter_street(spark: SparkSession, folder: str, premise: str = STREET) -> DataFrame:
    """Reports whose premise is exactly ``premise`` (default STREET)."""
    return at_premise(read_reports(spark, folder), premise).select("dr_no", "premis_desc", "time_occ")


def part_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with its clock time as an integer and its part of the day."""
    return (read_reports(spark, folder)
            .select("dr_no", read_int("time_occ", signed=True).alias("time_occ"))
            .withColumn("part_of_day", part_of_day_label("time_occ")))


def split_by_part_of_day(reports: DataFrame) -> DataFrame:
    """Row count per part of the day, busiest first (ties by name)."""
    labelled = reports.select(part_of_day_label(read_int("time_occ", signed=True)).alias("part_of_day"))
    return (labelled.groupBy("part_of_day").agg(F.count(F.lit(1)).alias("incidents"))
                    .orderBy(F.col("incidents").desc(), F.col("part_of_day").asc()))


def day_parts(spark: SparkSession, folder: str, premise: str = STREET) -> DataFrame:
    """Street reports split by part of the day of occurrence, busiest part first."""
    return split_by_part_of_day(at_premise(read_reports(spark, folder), premise))


def day_parts_rdd(spark: SparkSession, folder: str, premise: str = STREET) -> DataFrame:
    """The street part-of-day split as key/value pairs reduced by key."""
    return split_pairs_by_part_of_day(at_premise(read_reports(spark, folder), premise))


def split_pairs_by_part_of_day(reports: DataFrame) -> DataFrame:
    """As split_by_part_of_day, over key/value pairs.

    Filtering and projection happen in the DataFrame first, so only the
    clock column of street rows reaches the Python workers. The pairs are
    combined map-side by ``reduceByKey`` before the shuffle.
    """
    times = reports.select(read_int("time_occ", signed=True).alias("t"))
    bands = list(PART_OF_DAY_BANDS)
    fallback = NO_PART_OF_DAY

    def label(t):
        if t is not None:
            for name, low, high in bands:
                if low <= t < high:
                    return name
        return fallback

    pairs = times.rdd.map(lambda row: (label(row[0]), 1)).reduceByKey(add)
    out = reports.sparkSession.createDataFrame(pairs, "part_of_day string, incidents bigint")
    return out.orderBy(F.col("incidents").desc(), F.col("part_of_day").asc())


def top_day_parts(spark: SparkSession, folder: str, n: int = 4, premise: str = STREET) -> DataFrame:
    """The ``n`` busiest parts of the day for street reports, cut after ordering."""
    return day_parts(spark, folder, premise).limit(n)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per hour of occurrence (0-23, or null for unusable times), all and on the street."""
    t = read_int("time_occ", signed=True)
    hour = F.when((t >= 0) & (t <= 2359), F.floor(t / 100).cast("int"))
    rows = read_reports(spark, folder).select(hour.alias("hour"), (F.col("premis_desc") == STREET).alias("street"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("street"), 1)).alias("street"))


def day_parts_by_area_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area with a street-report count for each part of the day and a total."""
    street = with_area(at_premise(read_reports(spark, folder)), "area").where(F.col("area").isNotNull())
    labelled = street.select("area", part_of_day_label(read_int("time_occ", signed=True)).alias("part_of_day"))
    # Listing the pivot values avoids an extra pass to discover them.
    pivoted = labelled.groupBy("area").pivot("part_of_day", PARTS_OF_DAY).agg(F.count(F.lit(1)))
    names = {"Morning": "morning", "Noon": "noon", "Afternoon": "afternoon", "Night": "night",
             NO_PART_OF_DAY: "no_part_of_day"}
    cols = [F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(names[p]) for p in PARTS_OF_DAY]
    out = pivoted.select("area", *cols)
    return out.withColumn("total", sum((F.col(names[p]) for p in PARTS_OF_DAY), F.lit(0)).cast("bigint"))


def part_of_day_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every combination of area, report year and part of day, with all subtotals."""
    rows = with_report_date(with_area(read_reports(spark, folder), "area"))
    rows = rows.where(F.col("area").isNotNull() & F.col("reported_at").isNotNull()).select(
        "area", "year", part_of_day_label(read_int("time_occ", signed=True)).alias("part_of_day"))
    cube = rows.cube("area", "year", "part_of_day").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.grouping("area").alias("ga"), F.grouping("year").alias("gy"), F.grouping("part_of_day").alias("gp"))
    kept = F.array_compact(F.array(
        F.when(F.col("ga") == 0, F.lit("area")),
        F.when(F.col("gy") == 0, F.lit("year")),
        F.when(F.col("gp") == 0, F.lit("part_of_day"))))
    grouping = F.when(F.size(kept) == 0, F.lit("total")).otherwise(F.array_join(kept, "+"))
    return cube.select(grouping.alias("grouping"), "area", "year", "part_of_day", "incidents")
