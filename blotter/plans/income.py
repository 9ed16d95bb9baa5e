"""Victims' descent by the income of the place where reports happened.

Reports reach an income through two lookups: the reverse-geocode table maps
an exact coordinate to a ZIP code, and the income table maps a ZIP to its
median household income. The geocode table grows with the reports, so the
coordinate join is a large join; one downtown coordinate holds a large share
of all reports. The histograms therefore count reports per (coordinate,
descent) first, with map-side combining, and join those counts: the result is
the same as joining rows, and no coordinate's rows ever cross the network.
The row-level join leaves heavy coordinates to adaptive execution, which
splits their rows over several tasks. The income lookup joins last, on ZIP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import decode_descent, is_firearm, is_present, parse_money, read_zip5
from blotter.operators.joins import check_strategy, hinted_join
from blotter.operators.ranking import level_ranks
from blotter.plans.common import with_report_date
from blotter.sources.tables import read_reports, read_table

# --- lookups -----------------------------------------------------------------


def parse_income_table(income: DataFrame) -> DataFrame:
    """ZIP and money text as integers: (zipcode, community, median_income)."""
    return income.select(read_zip5("zip_code").alias("zipcode"), "community",
                         parse_money("estimated_median_income").alias("median_income"))


def lowest_income_per_zip(income: DataFrame) -> DataFrame:
    """One income per readable ZIP: the lowest readable estimate."""
    parsed = parse_income_table(income).where(F.col("zipcode").isNotNull() & F.col("median_income").isNotNull())
    return parsed.groupBy("zipcode").agg(F.min("median_income").alias("median_income"))


def geocode_zips(geocode: DataFrame) -> DataFrame:
    """Geocode rows with the ZIP read as an integer when it has exactly five digits."""
    return geocode.select("lat", "lon", read_zip5("zipcode").alias("zipcode"))


def income_by_location(geocode: DataFrame, income: DataFrame) -> DataFrame:
    """Each geocoded coordinate with its ZIP's income; repeated rows stay repeated.

    The income table is a fixed lookup of a few hundred ZIPs, small enough
    for Spark to broadcast by itself.
    """
    per_zip = lowest_income_per_zip(income)
    return geocode_zips(geocode).where(F.col("zipcode").isNotNull()).join(per_zip, "zipcode").select(
        "lat", "lon", "zipcode", "median_income")


def _lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "geocode"), read_table(spark, folder, "income_by_zip")


def parse_income(spark: SparkSession, folder: str) -> DataFrame:
    """The income table's ZIP and money text read as integers."""
    return parse_income_table(read_table(spark, folder, "income_by_zip"))


def dedup_income(spark: SparkSession, folder: str) -> DataFrame:
    """One income per ZIP, the lowest estimate when a ZIP is listed with several."""
    return lowest_income_per_zip(read_table(spark, folder, "income_by_zip"))


def join_income_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Income by location: each geocoded coordinate with its ZIP's income."""
    return income_by_location(*_lookups(spark, folder))


# --- report rows joined to income ----------------------------------------------
#
# A report reaches an income through two inner joins: its exact coordinate to
# the geocode rows (both sides grow with the data), then the geocode ZIP to
# the income lookup (a fixed table of a few hundred ZIPs). Inner joins
# associate, so joining in this order gives the same rows as joining the
# report to a pre-joined income-by-location table, while the join a caller
# may steer with a strategy hint is the one with the small side: every
# strategy, a nested loop included, stays linear in the report rows.


def attach_income(reports: DataFrame, geocode: DataFrame, income: DataFrame,
                  strategy: str | None = None) -> DataFrame:
    """Report rows matched on exactly equal (lat, lon) to geocode rows, then to their ZIP's income.

    ``strategy`` is applied as a hint to the income join, and to the
    coordinate join too where it suits two large sides: a broadcast or a
    nested loop there would not survive their growth.
    """
    rows = reports.select("dr_no", F.col("vict_descent").alias("descent"), "lat", "lon").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    zips = geocode_zips(geocode).where(F.col("zipcode").isNotNull())
    located = hinted_join(rows, zips, ["lat", "lon"], strategy=strategy if strategy in ("merge", "shuffle_hash") else None)
    joined = hinted_join(located, lowest_income_per_zip(income), "zipcode", strategy=strategy)
    return joined.select("dr_no", "descent", "zipcode", "median_income")


def join_incident_income(spark: SparkSession, folder: str) -> DataFrame:
    """Each report row with the income of its exactly matching geocoded coordinate."""
    return attach_income(read_reports(spark, folder), *_lookups(spark, folder))


def hinted_income_join(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """The report-to-income join under a chosen strategy; every strategy gives the same rows.

    An unknown strategy raises before any data is read.
    """
    strategy = check_strategy(strategy)
    return attach_income(read_reports(spark, folder), *_lookups(spark, folder), strategy)


# --- descent by income level ---------------------------------------------------------


def victims_by_income(reports: DataFrame, geocode: DataFrame, income: DataFrame,
                      strategy: str | None = None) -> DataFrame:
    """Victims with a recorded descent per (median_income, zipcode, descent label).

    Counts per (coordinate, descent) are joined instead of report rows, so
    the result equals the row-level join while heavy coordinates stay one row.
    A named strategy is applied as a hint to the income join.
    """
    counts = (reports.where(is_present("vict_descent"))
                     .groupBy("lat", "lon", "vict_descent").agg(F.count(F.lit(1)).alias("n")))
    zips = geocode_zips(geocode).where(F.col("zipcode").isNotNull())
    located = counts.join(zips, ["lat", "lon"])
    joined = hinted_join(located, lowest_income_per_zip(income), "zipcode", strategy=strategy)
    return joined.groupBy("median_income", "zipcode", decode_descent("vict_descent").alias("descent")).agg(
        F.sum("n").alias("victims"))


def descent_by_level(reports: DataFrame, geocode: DataFrame, income: DataFrame, ascending: bool = True,
                     strategy: str | None = None) -> DataFrame:
    """Descent histogram for every income level, with the level's dense rank.

    The histogram has one row per (income, descent label), at most a few
    thousand since the income table is a fixed lookup, so the dense rank runs
    on it directly.
    """
    per = victims_by_income(reports, geocode, income, strategy).groupBy("median_income", "descent").agg(
        F.sum("victims").alias("victims"))
    ranked = level_ranks(per, "median_income", ascending, "income_rank")
    return ranked.select(F.col("income_rank").cast("int"), "median_income", "descent",
                         F.col("victims").cast("bigint"))


def descent_extremes(reports: DataFrame, geocode: DataFrame, income: DataFrame, ascending: bool, k: int = 3,
                     strategy: str | None = None) -> DataFrame:
    """Descent histograms of the ``k`` lowest (or highest) income levels, one report per level."""
    out = descent_by_level(reports, geocode, income, ascending, strategy).where(F.col("income_rank") <= k)
    return out.orderBy("income_rank", F.col("victims").desc(), "descent")


def descent_lowest_income(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Victims' descent for each of the three lowest income levels where reports happened."""
    strategy = check_strategy(strategy)
    return descent_extremes(read_reports(spark, folder), *_lookups(spark, folder), True, strategy=strategy)


def descent_highest_income(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Victims' descent for each of the three highest income levels where reports happened."""
    strategy = check_strategy(strategy)
    return descent_extremes(read_reports(spark, folder), *_lookups(spark, folder), False, strategy=strategy)


def descent_by_income_level(spark: SparkSession, folder: str) -> DataFrame:
    """The full descent histogram for every income level."""
    return descent_by_level(read_reports(spark, folder), *_lookups(spark, folder), True)


def income_level_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct income level with victims: ranks from both ends, ZIPs and victims."""
    per = victims_by_income(read_reports(spark, folder), *_lookups(spark, folder))
    levels = per.groupBy("median_income").agg(
        F.countDistinct("zipcode").alias("zips"), F.sum("victims").cast("bigint").alias("victims"))
    ranked = level_ranks(level_ranks(levels, "median_income", True, "asc_rank"), "median_income", False, "desc_rank")
    return ranked.select("median_income", F.col("asc_rank").cast("int"), F.col("desc_rank").cast("int"),
                         "zips", "victims")


# --- ZIP-level views and lookup quality --------------------------------------------


def _zip_matches(reports: DataFrame, geocode: DataFrame) -> DataFrame:
    """Report counts per five-digit ZIP, one match per geocode row, counts joined not rows."""
    counts = reports.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_firearm("weapon_used_cd"), 1)).alias("f"))
    zips = geocode_zips(geocode).where(F.col("zipcode").isNotNull())
    return counts.join(zips, ["lat", "lon"]).groupBy("zipcode").agg(
        F.sum("n").alias("incidents"), F.sum("f").alias("firearm"))


def zip_incident_income(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and firearm reports per ZIP beside the ZIP's median income."""
    geocode, income = _lookups(spark, folder)
    matched = _zip_matches(read_reports(spark, folder), geocode)
    per_zip = lowest_income_per_zip(income)
    return matched.join(per_zip, "zipcode", "left").select(
        "zipcode", F.col("incidents").cast("bigint"), F.col("firearm").cast("bigint"), "median_income")


def zip_income_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded ZIPs with reports but no usable income figure."""
    geocode, income = _lookups(spark, folder)
    matched = _zip_matches(read_reports(spark, folder), geocode)
    per_zip = lowest_income_per_zip(income)
    return matched.join(per_zip, "zipcode", "left_anti").select(
        "zipcode", F.col("incidents").cast("bigint").alias("reports"))


def income_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows with an unreadable ZIP or income, and rows of ZIPs with conflicting incomes."""
    income = read_table(spark, folder, "income_by_zip")
    parsed = income.select("zip_code", "estimated_median_income",
                           read_zip5("zip_code").alias("zipcode"),
                           parse_money("estimated_median_income").alias("median_income"))
    conflicts = (parsed.where(F.col("zipcode").isNotNull() & F.col("median_income").isNotNull())
                       .groupBy("zipcode").agg(F.countDistinct("median_income").alias("k"))
                       .where(F.col("k") >= 2).select("zipcode", F.lit(True).alias("conflict")))
    flagged = parsed.join(conflicts, "zipcode", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("zipcode").isNull(), F.lit("bad_zip")),
        F.when(F.col("median_income").isNull(), F.lit("bad_income")),
        F.when(F.col("conflict"), F.lit("conflicting_income"))))
    return flagged.select("zip_code", "estimated_median_income", F.explode(problems).alias("problem"))


def geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reports per report year whose coordinate resolves to a five-digit ZIP."""
    geocode = read_table(spark, folder, "geocode")
    resolvable = (geocode_zips(geocode).where(F.col("zipcode").isNotNull())
                  .select("lat", "lon").distinct().withColumn("resolved", F.lit(True)))
    reports = with_report_date(read_reports(spark, folder))
    counts = reports.groupBy("year", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(resolvable, ["lat", "lon"], "left")
    has_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    out = joined.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("reports"),
        F.coalesce(F.sum(F.when(has_coords, F.col("n"))), F.lit(0)).cast("bigint").alias("with_coords"),
        F.coalesce(F.sum(F.when(F.col("resolved"), F.col("n"))), F.lit(0)).cast("bigint").alias("resolved"))
    return out.withColumn("share", F.col("resolved") / F.col("reports"))


def geocode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates the geocode table maps to more than one five-digit ZIP."""
    zips = geocode_zips(read_table(spark, folder, "geocode"))
    out = zips.groupBy("lat", "lon").agg(
        F.countDistinct("zipcode").alias("zips"), F.min("zipcode").alias("smallest_zip"),
        F.max("zipcode").alias("largest_zip"), F.count(F.lit(1)).alias("listings"))
    return out.where(F.col("zips") >= 2)
