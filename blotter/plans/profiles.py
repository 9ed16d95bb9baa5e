"""Counts and rankings by area, year, crime code, premise, address and MO code.

Each report aggregates first (map-side combined, so a busy area or address
never moves as rows) and ranks the small aggregated table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import is_firearm, normal_location, parse_report_time
from blotter.operators.quantiles import nearest_rank_percentiles
from blotter.operators.ranking import top_k
from blotter.plans.common import with_area, with_report_date
from blotter.plans.ingest import store_typed_by_year
from blotter.session import run_dir
from blotter.sources.tables import read_checked_reports, read_reports

# Case statuses meaning an adult or a juvenile arrest.
ARREST_STATUSES = ["AA", "JA"]


def _area_year(spark: SparkSession, folder: str) -> DataFrame:
    return with_report_date(with_area(read_reports(spark, folder), "area"))


def area_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and firearm reports per area and report year; nulls form their own groups."""
    rows = _area_year(spark, folder)
    return rows.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.count(F.when(is_firearm("weapon_used_cd"), 1)).alias("firearm"))


def area_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (area, year), subtotals per area and a grand total, with a level column."""
    rows = _area_year(spark, folder).where(F.col("area").isNotNull() & F.col("year").isNotNull())
    out = rows.rollup("area", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id("area", "year").alias("_g"))
    level = F.when(F.col("_g") == 0, "area_year").when(F.col("_g") == 1, "area").otherwise("total")
    return out.select(level.alias("level"), "area", "year", "incidents")


def arrest_rate_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reports ending in an adult or juvenile arrest, per area and year."""
    rows = _area_year(spark, folder).where(F.col("area").isNotNull() & F.col("reported_at").isNotNull())
    out = rows.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("status").isin(ARREST_STATUSES), 1)).alias("arrests"))
    return out.withColumn("arrest_rate", F.col("arrests") / F.col("reports"))


def crime_type_top5_by_year(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five most frequent crime codes of each report year, ties by code."""
    rows = with_report_date(read_reports(spark, folder)).where(F.col("reported_at").isNotNull())
    counts = rows.groupBy("year", "crm_cd").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("crm_cd_desc").alias("crime"))
    ranked = top_k(counts, ["year"], [F.col("incidents").desc(), F.col("crm_cd").asc()], k, ties="first")
    return ranked.select("year", "crm_cd", "crime", "incidents", "rank")


def reporting_delay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Days from occurrence to report, by year of occurrence."""
    rows = read_reports(spark, folder).select(
        parse_report_time("date_occ").alias("occ"), parse_report_time("date_rptd").alias("rptd"))
    rows = rows.where(F.col("occ").isNotNull() & F.col("rptd").isNotNull()).select(
        F.year("occ").alias("year"), F.datediff(F.to_date("rptd"), F.to_date("occ")).alias("delay"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("delay") == 0, 1)).alias("same_day"),
        F.count(F.when(F.col("delay") > 30, 1)).alias("over_30"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"))


def premise_top3_by_area(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three most common premises per area as written, ties kept."""
    rows = with_area(read_reports(spark, folder), "area").where(
        F.col("area").isNotNull() & F.col("premis_desc").isNotNull())
    counts = rows.groupBy("area", F.col("premis_desc").alias("premise")).agg(F.count(F.lit(1)).alias("incidents"))
    return top_k(counts, ["area"], [F.col("incidents").desc()], k, ties="dense").select(
        "area", "premise", "incidents", "rank")


def top_locations_by_area(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five addresses with the most reports in each area, ties by address."""
    rows = with_area(read_reports(spark, folder), "area").where(F.col("area").isNotNull())
    counts = rows.groupBy("area", normal_location("location").alias("location")).agg(
        F.count(F.lit(1)).alias("incidents"))
    ranked = top_k(counts, ["area"], [F.col("incidents").desc(), F.col("location").asc()], k, ties="first")
    return ranked.select("area", "location", "incidents", "rank")


def mocode_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Reports carrying each modus-operandi code, and their share of all reports."""
    reports = read_reports(spark, folder)
    codes = F.array_distinct(F.filter(F.split(F.col("mocodes"), " +"), lambda c: c != ""))
    per_code = (reports.select(F.explode(codes).alias("code"))
                       .groupBy("code").agg(F.count(F.lit(1)).alias("reports")))
    # The total row count is a scalar subquery, evaluated once and inlined.
    total = reports.select(F.count(F.lit(1))).scalar()
    return per_code.select("code", "reports", (F.col("reports") / total).alias("share"))


def firearm_share_by_premise(spark: SparkSession, folder: str) -> DataFrame:
    """Share of firearm reports per kind of place (as written) and report year."""
    rows = with_report_date(read_reports(spark, folder)).where(
        F.col("premis_desc").isNotNull() & F.col("reported_at").isNotNull())
    out = rows.groupBy(F.col("premis_desc").alias("premise"), "year").agg(
        F.count(F.lit(1)).alias("reports"), F.count(F.when(is_firearm("weapon_used_cd"), 1)).alias("firearm"))
    return out.withColumn("firearm_share", F.col("firearm") / F.col("reports"))


def victim_sex_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per area, report year and victim sex as written (null sex its own group)."""
    rows = _area_year(spark, folder).where(F.col("area").isNotNull() & F.col("reported_at").isNotNull())
    return rows.groupBy("area", "year", "vict_sex").agg(F.count(F.lit(1)).alias("reports"))


def repeat_location_reports(spark: SparkSession, folder: str, min_months: int = 12) -> DataFrame:
    """Addresses with reports in at least ``min_months`` distinct calendar months.

    Separates chronic places from one-off bursts. Counts per (address, month)
    first, so a busy address collapses map-side before anything moves.
    """
    rows = with_report_date(read_reports(spark, folder)).where(F.col("reported_at").isNotNull())
    per_month = rows.groupBy(normal_location("location").alias("location"), "year", "month").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_month.groupBy("location").agg(F.sum("n").alias("reports"), F.count(F.lit(1)).alias("active_months"))
    return out.where(F.col("active_months") >= min_months).select(
        "location", F.col("reports").cast("bigint"), "active_months")


def reporting_delay_by_crime_type(spark: SparkSession, folder: str) -> DataFrame:
    """Filing delay per crime code: reports, exact median and 90th-percentile delay in days,
    and the share filed more than 30 days after the occurrence, to flag offences reported late.

    Rows need both dates parseable; delays are whole calendar days. The
    percentiles are nearest-rank values computed without gathering a crime
    code's rows in one task.
    """
    rows = read_reports(spark, folder).select(
        "crm_cd", parse_report_time("date_occ").alias("occ"), parse_report_time("date_rptd").alias("rptd"))
    rows = rows.where(F.col("occ").isNotNull() & F.col("rptd").isNotNull()).select(
        "crm_cd", F.datediff(F.to_date("rptd"), F.to_date("occ")).alias("delay"))
    pct = nearest_rank_percentiles(rows.withColumn("delay", F.col("delay").cast("double")), ["crm_cd"], "delay",
                                   {"median_delay_days": 50, "p90_delay_days": 90}, bin_width=1.0)
    late = rows.groupBy("crm_cd").agg(F.count(F.when(F.col("delay") > 30, 1)).alias("over_30"))
    out = pct.join(late, "crm_cd")
    return out.select("crm_cd", F.col("n").cast("bigint").alias("reports"),
                      F.col("median_delay_days").cast("int"), F.col("p90_delay_days").cast("int"),
                      (F.col("over_30") / F.col("n")).alias("share_over_30"))


def crime_bulletin(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct reports per area and crime code in the last 28 days and the year to date, against the periods before.

    ``typed`` is the typed table with its ``report_year`` partitions, of which
    only the two or three years that the periods touch are read.
    """
    back = dt.timedelta(days=28)
    year_start = as_of.replace(month=1, day=1)
    last_year = as_of.replace(year=as_of.year - 1, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)
    periods = {"last_28": (as_of - back + dt.timedelta(days=1), as_of), "previous_28": (as_of - 2 * back + dt.timedelta(days=1), as_of - back),
               "year_to_date": (year_start, as_of), "last_year_to_date": (last_year.replace(month=1, day=1), last_year)}
    years = sorted({day.year for span in periods.values() for day in span})
    day = F.to_date("reported_at")
    per_report = typed.where(F.col("report_year").isin(years)).groupBy("area", "crime_code", "incident_id").agg(
        *[F.max(day.between(*map(F.lit, span)).cast("int")).alias(name) for name, span in periods.items()])
    counts = per_report.groupBy("area", "crime_code").agg(*[F.sum(name).alias(name) for name in periods])
    now, then = F.col("year_to_date"), F.col("last_year_to_date")
    return counts.where(F.greatest(*periods) > 0).withColumn("change_pct", F.when(then > 0, 100.0 * (now - then) / F.nullif(then, F.lit(0))))


def area_crime_bulletin(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """The regular bulletin per area and crime code, from the stored typed table."""
    return crime_bulletin(store_typed_by_year(read_checked_reports(spark, folder), run_dir(spark, "typed_by_year")), as_of)
