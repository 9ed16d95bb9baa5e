"""The correction feed as batch jobs: keyed upsert into the reports, revision bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.versions import distinct_versions, newest_rows, with_versions
from blotter.schemas import RAW_REPORT_SCHEMA, REPORT_COLUMNS
from blotter.session import run_dir
from blotter.sources.store import bucket_of, buckets_for, merge_buckets, read_buckets, write_buckets
from blotter.sources.tables import read_checked_reports, read_feed

# The stored reports table: the 28 report columns and the publication instant
# of the version each row holds (null for rows straight from an extract),
# stored in hash buckets of the report number so a merge rewrites only the
# buckets its updates touch.
STORED_REPORTS_SCHEMA = T.StructType(RAW_REPORT_SCHEMA.fields + [T.StructField("published_at", T.TimestampType())])
STORED_COLUMNS = STORED_REPORTS_SCHEMA.fieldNames()


def open_reports_table(spark: SparkSession, folder: str, path: str, in_buckets: bool = True) -> DataFrame:
    """The stored reports table at ``path``, created from both extracts when absent.

    Without ``in_buckets`` a new table begins as one bucket, written as its rows
    are read. The first merge then deals them to buckets, which saves a shuffle
    of all rows where the whole feed follows at once.
    """
    current = read_buckets(spark, path)
    if current is not None:
        return current
    initial = read_checked_reports(spark, folder).withColumn("published_at", F.lit(None).cast("timestamp"))
    if not in_buckets:
        return write_buckets(initial.withColumn("bucket", F.lit(0)), path, as_dealt=True)
    buckets = buckets_for(initial.count())
    return write_buckets(initial.withColumn("bucket", bucket_of("dr_no", buckets)), path, buckets=buckets)


def apply_updates(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored table at ``path``, reading and writing only the buckets they touch.

    A merge that stops halfway changes nothing, and repeating one changes nothing more.
    """
    fresh = updates.select(*STORED_COLUMNS).persist()
    table = merge_buckets(fresh, path, "dr_no", with_versions, newest_rows)
    fresh.unpersist()
    return table


def keyed_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the correction feed into the consolidated reports by report number.

    Creates the stored table from both extracts when absent, merges, writes
    the merged buckets and returns the table's 28 report columns. Rerunning
    with the same feed leaves the table unchanged.
    """
    path = table or run_dir(spark, "reports")
    open_reports_table(spark, folder, path, in_buckets=False)
    return apply_updates(spark, path, read_feed(spark, folder)).select(*REPORT_COLUMNS)


def revision_bursts(feed: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Group each report's versions into sessions split by gaps of more than ``quiet_days``."""
    versions = distinct_versions(feed).select("dr_no", "published_at")
    order = Window.partitionBy("dr_no").orderBy("published_at")
    micros = F.unix_micros("published_at")
    gap = micros - F.lag(micros).over(order)
    starts = versions.withColumn("_new", F.when(gap.isNull() | (gap > quiet_days * 86_400_000_000), 1).otherwise(0))
    sessions = starts.withColumn("_s", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("dr_no", "_s").agg(
        F.min("published_at").alias("session_start"), F.max("published_at").alias("session_end"),
        F.count(F.lit(1)).alias("versions")).drop("_s")


def revision_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of revisions per report, separated by at least seven quiet days."""
    return revision_bursts(read_feed(spark, folder))
