"""Monthly report counts and the rankings and trends built on them.

All of them count rows per month of the report date first. That aggregation
combines map-side, so a month or area holding a large share of the rows never
moves as rows; every window below runs on the small table of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import top_k
from blotter.plans.common import with_area, with_report_date
from blotter.sources.tables import read_reports


def month_counts(reports: DataFrame, by: tuple[str, ...] = (), keep_undated: bool = False) -> DataFrame:
    """Rows per (``by``..., year, month) of the parsed report date."""
    dated = with_report_date(reports)
    if not keep_undated:
        dated = dated.where(F.col("reported_at").isNotNull())
    return dated.groupBy(*by, "year", "month").agg(F.count(F.lit(1)).alias("incidents"))


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per year and month of the report date; undated rows form one null row."""
    return month_counts(read_reports(spark, folder), keep_undated=True)


def busiest_months(reports: DataFrame, k: int = 3) -> DataFrame:
    """Months with the ``k`` highest counts of each year, ties kept (dense ranking)."""
    counts = month_counts(reports)
    return top_k(counts, ["year"], [F.col("incidents").desc()], k, ties="dense").select(
        "year", "month", "incidents", "rank")


def top_months(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each year, the months with the three highest report counts, ties kept."""
    return busiest_months(read_reports(spark, folder), k)


# Report dates parsed in SQL. Doubled braces are literal braces, since the text
# is formatted with the view reference.
REPORT_DATES_SQL = """
  SELECT CASE WHEN date_rptd RLIKE '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M$'
              THEN CAST(try_to_timestamp(date_rptd, 'MM/dd/yyyy hh:mm:ss a') AS TIMESTAMP_NTZ) END AS reported_at
  FROM {reports}
"""

# Top months per year: months numbered by count descending, ties by month, at most three per year.
TOP_MONTHS_SQL_TEXT = """
WITH counts AS (
  SELECT year(reported_at) AS year, month(reported_at) AS month, count(*) AS incidents
  FROM {dated}
  WHERE reported_at IS NOT NULL
  GROUP BY year(reported_at), month(reported_at)
),
numbered AS (
  SELECT year, month, incidents,
         row_number() OVER (PARTITION BY year ORDER BY incidents DESC, month ASC) AS rank
  FROM counts
)
SELECT year, month, incidents, rank
FROM numbered
WHERE rank <= 3
ORDER BY year ASC, incidents DESC, month ASC
"""


def top_months_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Top three months per year by report count, as SQL with row numbering."""
    return spark.sql(TOP_MONTHS_SQL_TEXT, dated=spark.sql(REPORT_DATES_SQL, reports=read_reports(spark, folder)))


def top_months_by_area(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each area and year, the three busiest months, ties kept."""
    reports = with_area(read_reports(spark, folder), "area").where(F.col("area").isNotNull())
    counts = month_counts(reports, by=("area",))
    return top_k(counts, ["area", "year"], [F.col("incidents").desc()], k, ties="dense").select(
        "area", "year", "month", "incidents", "rank")


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def monthly_trend_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's count beside the same month a year earlier, and the change.

    A month a year earlier with no reports counts 0, unless it lies before
    the first month with any report, where the comparison is unknown (null).
    """
    counts = month_counts(read_reports(spark, folder)).withColumn("m", _month_index())
    # The counts table has one row per calendar month, so a whole-table
    # window over it is small.
    counts = counts.withColumn("first_m", F.min("m").over(Window.partitionBy(F.lit(1))))
    prev = counts.select(F.col("m").alias("pm"), F.col("incidents").alias("prev"))
    out = (counts.join(prev, F.col("pm") == F.col("m") - 12, "left")
                 .withColumn("prev_year_incidents",
                             F.when(F.col("m") - 12 < F.col("first_m"), F.lit(None).cast("bigint"))
                              .otherwise(F.coalesce("prev", F.lit(0)).cast("bigint"))))
    return out.select("year", "month", "incidents", "prev_year_incidents",
                      (F.col("incidents") - F.col("prev_year_incidents")).alias("change"))


def cumulative_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of reports through each month of its year, and its share of the year."""
    counts = month_counts(read_reports(spark, folder))
    running = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("year")
    return counts.select(
        "year", "month", "incidents",
        F.sum("incidents").over(running).alias("year_to_date"),
        (F.sum("incidents").over(running) / F.sum("incidents").over(whole)).alias("share_of_year"))


def rolling_12_month_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, each month's count and the total of the twelve calendar months ending with it."""
    reports = with_area(read_reports(spark, folder), "area").where(F.col("area").isNotNull())
    counts = month_counts(reports, by=("area",)).withColumn("m", _month_index())
    window = Window.partitionBy("area").orderBy("m").rangeBetween(-11, 0)
    return counts.select("area", "year", "month", "incidents",
                         F.sum("incidents").over(window).alias("rolling_12"))
