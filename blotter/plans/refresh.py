"""Keeping the standing reports up to date while corrections arrive.

The typed reports are stored by report year. A correction replaces the rows of
its report, wherever they are, and only the years that lose or gain rows are
written anew. The reports are then made from the stored table again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.assessment import report_columns, saved_totals, standing_reports
from blotter.plans.income import victims_by_income
from blotter.plans.ingest import typed_reports
from blotter.plans.runner import ENTRY_REPORTS, report_order
from blotter.session import run_dir
from blotter.sources.csv import export_report
from blotter.sources.store import read_buckets, write_buckets
from blotter.sources.tables import read_checked_reports, read_feed, read_stations, read_table

# Where rows without a readable report date are stored.
NO_YEAR = 0
# Reports made at the same time, so that the last tasks of one leave no cores idle.
REPORTS_AT_ONCE = 4


def typed_versions(raw: DataFrame) -> DataFrame:
    """Typed rows with the instant they were published, if they have one, and ``bucket``, their report year."""
    published = F.col("published_at") if "published_at" in raw.columns else F.lit(None).cast("timestamp")
    typed = typed_reports(raw.withColumn("published_at", published), "published_at")
    return typed.withColumn("bucket", F.coalesce(F.year("reported_at"), F.lit(NO_YEAR)))


def fold_in(spark: SparkSession, table: str, updates: DataFrame) -> list[int]:
    """Merge feed versions into the typed table at ``table``; returns the report years written anew.

    Of each report the newest version stays, in place of all its former rows.
    Versions that are no newer than the stored one change nothing, nor do those
    without a report number.
    """
    stored = read_buckets(spark, table)
    typed = typed_versions(updates)
    # Copies of a version are equal, so any of them will do.
    fresh = (typed.where("incident_id is not null").groupBy("incident_id").agg(F.max_by(F.struct(*typed.columns), "published_at").alias("_row"))
             .select("_row.*").withColumn("bucket", F.coalesce("bucket", F.lit(NO_YEAR))))
    if stored is None:
        write_buckets(fresh, table)
        return sorted(r.bucket for r in fresh.select("bucket").distinct().collect())
    held = stored.select("incident_id", F.col("published_at").alias("_held"), F.col("bucket").alias("_year")).join(
        fresh.select("incident_id").distinct(), "incident_id", "left_semi")
    latest = held.groupBy("incident_id").agg(F.max("_held").alias("_held"), F.collect_set("_year").alias("_years"))
    fresh = (fresh.join(latest, "incident_id", "left").where("_held is null or published_at > _held").drop("_held")).checkpoint()
    years = sorted(r[0] for r in fresh.select(F.explode(F.array_union(F.coalesce("_years", F.array().cast("array<int>")), F.array("bucket")))).distinct().collect())
    if years:
        kept = read_buckets(spark, table, years)
        fresh = fresh.drop("_years")
        if kept is not None:
            fresh = kept.join(fresh.select("incident_id"), "incident_id", "left_anti").unionByName(fresh)
        write_buckets(fresh, table, years)
    return years


def make_reports(spark: SparkSession, table: str, geocode: DataFrame, incomes: DataFrame, sites: DataFrame, out: str) -> DataFrame:
    """Make every standing report from the typed table at ``table``, replacing its headed CSV file under ``out``.

    Returns (report, result_rows, incidents).
    """
    typed = read_buckets(spark, table)
    typed = typed.withColumn("report_year", F.when(F.col("bucket") != NO_YEAR, F.col("bucket")))
    columns = report_columns(typed)
    reports = standing_reports(columns, geocode, incomes, sites)

    def make(name: str) -> tuple[str, int, int]:
        result = reports[name]()
        export_report(result, f"{out}/{name}", report_order(ENTRY_REPORTS[name][1]))
        return name, *saved_totals(spark, f"{out}/{name}", result.schema)

    # Both descent reports begin with these few counts; Spark finds them in their plans and makes them once.
    victims = victims_by_income(columns, geocode, incomes).persist()
    try:
        with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
            running = [pool.submit(inheritable_thread_target(spark)(make), name) for name in reports]
            done = [one.result() for one in running]
    finally:
        victims.unpersist()
    return spark.createDataFrame(done, "report string, result_rows bigint, incidents bigint")


def refresh_assessment(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Fold the correction feed into the stored typed reports and bring every standing report up to date.

    Stores the typed table and its reports under ``base`` where they are absent.
    Returns each report's rows and incidents afterwards, and its incidents before.
    """
    base = base or run_dir(spark, "refresh")
    table = f"{base}/typed"
    if read_buckets(spark, table) is None:
        write_buckets(typed_versions(read_checked_reports(spark, folder)), table, as_dealt=True)
    lookups = read_table(spark, folder, "geocode"), read_table(spark, folder, "income_by_zip"), read_stations(spark, folder)
    before = make_reports(spark, table, *lookups, f"{base}/reports")
    fold_in(spark, table, read_feed(spark, folder))
    after = make_reports(spark, table, *lookups, f"{base}/reports")
    return after.join(before.select("report", F.col("incidents").alias("incidents_before")), "report")
