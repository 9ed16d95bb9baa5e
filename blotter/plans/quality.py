"""Validation of raw reports and consistency checks across extracts and copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import KNOWN_DESCENT_CODES, parse_report_time, read_int
from blotter.plans.common import with_area, with_report_date
from blotter.schemas import REPORT_COLUMNS
from blotter.session import run_dir
from blotter.sources.tables import EXTRACTS, read_reports, read_stations

# Stations answer for areas 1 to 21.
AREA_RANGE = (1, 21)


def failed_checks() -> dict[str, Column]:
    """Each validation check as a column that is true when a raw row fails it."""
    area = read_int("area")
    return {
        "bad_date_rptd": parse_report_time("date_rptd").isNull(),
        "bad_date_occ": parse_report_time("date_occ").isNull(),
        "bad_time_occ": ~F.coalesce(F.col("time_occ").rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z"), F.lit(False)),
        "unknown_area": ~F.coalesce(area.between(*AREA_RANGE), F.lit(False)),
        "no_coordinates": F.col("lat").isNull() | F.col("lon").isNull() | ((F.col("lat") == 0) & (F.col("lon") == 0)),
        "bad_descent": F.col("vict_descent").isNotNull() & ~F.col("vict_descent").isin(KNOWN_DESCENT_CODES),
    }


def failure_reasons(raw: DataFrame) -> DataFrame:
    """``raw`` with ``reasons``, the array of failed check names of each row."""
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed_checks().items()]))
    return raw.withColumn("reasons", reasons)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """One row per raw row and failed check: (source, dr_no, reason)."""
    return failure_reasons(raw).select("source", "dr_no", F.explode("reasons").alias("reason"))


def report_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every failed check of every raw report row, set aside in a quarantine table.

    The failing rows with their reasons are written to ``out/quarantine`` and
    the passing rows, typed, to ``out/clean`` (``out`` defaults to a new run
    folder); the quarantine table is returned as (source, dr_no, reason).
    """
    from blotter.plans.ingest import typed_reports
    out = out or run_dir(spark, "quarantine")
    flagged = failure_reasons(read_reports(spark, folder, with_source=True))
    (flagged.where(F.size("reasons") > 0).withColumn("reason", F.explode("reasons")).drop("reasons")
            .write.mode("overwrite").parquet(f"{out}/quarantine"))
    typed_reports(flagged.where(F.size("reasons") == 0)).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").select("source", "dr_no", "reason")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows per extract and check, beside the extract's row count; always all pairs."""
    raw = read_reports(spark, folder, with_source=True)
    checks = failed_checks()
    per_source = raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(test, 1)).alias(name) for name, test in checks.items()])
    long = per_source.unpivot(["source", "total_rows"], list(checks), "check", "failing")
    grid = spark.createDataFrame([(s, c) for s in EXTRACTS for c in checks], "source string, check string")
    totals = per_source.select("source", F.col("total_rows").alias("_t"))
    out = grid.join(long, ["source", "check"], "left").join(totals, "source", "left")
    return out.select("source", "check", F.coalesce("failing", F.lit(0)).cast("bigint").alias("failing"),
                      F.coalesce("_t", F.lit(0)).cast("bigint").alias("total_rows"))


def extract_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Reports present in both extracts, their copy counts, and whether all copies agree."""
    raw = read_reports(spark, folder, with_source=True)
    main, recent = EXTRACTS
    row = F.struct(*REPORT_COLUMNS)
    # All copies agree when the smallest and the largest row are equal.
    per = raw.groupBy("dr_no").agg(
        F.count(F.when(F.col("source") == main, 1)).alias("in_main"),
        F.count(F.when(F.col("source") == recent, 1)).alias("in_recent"),
        F.min(row).eqNullSafe(F.max(row)).alias("identical"))
    return per.where((F.col("in_main") > 0) & (F.col("in_recent") > 0))


def distinct_versions(reports: DataFrame) -> DataFrame:
    """Per report number: copies, distinct versions and the first version in column order."""
    rows = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy("dr_no").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(*REPORT_COLUMNS)).alias("first"))


def dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report number, flagging numbers whose copies disagree."""
    per = distinct_versions(read_reports(spark, folder))
    return per.select("dr_no", F.col("copies").cast("bigint"), "versions",
                      (F.col("versions") > 1).alias("conflicting"), F.col("first.status").alias("status"))


def area_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per raw area value and whether a police station answers for it."""
    per = read_reports(spark, folder).groupBy("area").agg(F.count(F.lit(1)).alias("reports"))
    per = per.withColumn("area_int", read_int("area"))
    st = read_stations(spark, folder).select("precinct", "division")
    out = per.join(st, F.col("area_int") == F.col("precinct"), "left")
    return out.select("area", "area_int", "reports", F.col("precinct").isNotNull().alias("has_station"), "division")


def placeholder_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with placeholder 0,0 or missing coordinates per area and year."""
    rows = with_report_date(with_area(read_reports(spark, folder), "area"))
    out = rows.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when((F.col("lat") == 0) & (F.col("lon") == 0), 1)).alias("zero_point"),
        F.count(F.when(F.col("lat").isNull() | F.col("lon").isNull(), 1)).alias("missing"))
    return out.where(F.col("zero_point") + F.col("missing") > 0)


def premise_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Premise texts that differ from another only in case or surrounding blanks."""
    per = (read_reports(spark, folder).where(F.col("premis_desc").isNotNull())
           .groupBy(F.col("premis_desc").alias("premise")).agg(F.count(F.lit(1)).alias("rows")))
    per = per.withColumn("normal", F.upper(F.trim("premise")))
    # One row per distinct written premise, so the window runs on a small table.
    per = per.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("normal")))
    return per.where(F.col("_k") >= 2).select("premise", "normal", "rows")
