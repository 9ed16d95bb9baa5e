"""Trends in report counts per area: a straight-line fit, a next-month forecast, and weeks with far more reports than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.plans.common import with_area, with_report_date
from blotter.plans.ingest import typed_reports
from blotter.sources.tables import read_reports

# Months are numbered from January 2010 (month 0).
EPOCH_YEAR = 2010


def monthly_series(reports: DataFrame) -> DataFrame:
    """Per area, the count of every calendar month from its first to its last month with
    reports, months without reports as 0; ``x`` counts months since January 2010."""
    rows = with_report_date(with_area(reports, "area")).where(
        F.col("area").isNotNull() & F.col("reported_at").isNotNull())
    counts = rows.groupBy("area", ((F.col("year") - EPOCH_YEAR) * 12 + F.col("month") - 1).alias("x")).agg(
        F.count(F.lit(1)).alias("y"))
    span = counts.groupBy("area").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    months = span.select("area", F.explode(F.sequence("lo", "hi")).alias("x"))
    return months.join(counts, ["area", "x"], "left").select("area", "x", F.coalesce("y", F.lit(0)).alias("y"))


def least_squares(series: DataFrame, by: str = "area") -> DataFrame:
    """Ordinary least squares of y on x per group: months, slope, intercept, r2."""
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    sums = series.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))
    n = F.col("n")
    sxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    syy = n * F.col("syy") - F.col("sy") * F.col("sy")
    sxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(n >= 2, sxy / sxx)
    intercept = F.when(n >= 2, (F.col("sy") - slope * F.col("sx")) / n)
    r2 = F.when((n >= 2) & (syy != 0), (sxy * sxy) / (sxx * syy))
    return sums.select(by, n.cast("int").alias("months"), slope.alias("slope"),
                       intercept.alias("intercept"), r2.alias("r2"))


def monthly_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A straight-line trend of each area's monthly report counts."""
    return least_squares(monthly_series(read_reports(spark, folder)))


def forecast_next_month(series: DataFrame, half_life: float = 12.0) -> DataFrame:
    """Next month's count per area from a linear trend over its whole history.

    A month ``half_life`` months older than another weighs half as much, so
    the trend follows recent changes without a cut-off. The forecast is
    floored at 0. ``recent_mean`` is the mean of the last twelve months, a
    seasonal-free reference level.
    """
    last = series.groupBy("area").agg(F.max("x").alias("last_x"))
    aged = series.join(last, "area").withColumn("w", F.pow(F.lit(0.5), (F.col("last_x") - F.col("x")) / F.lit(half_life)))
    # Months count from the next one, so the fitted line's value there is its intercept.
    t, y, w = F.col("x") - F.col("last_x") - 1, F.col("y"), F.col("w")
    sums = aged.groupBy("area", "last_x").agg(
        F.count(F.lit(1)).cast("int").alias("months_used"), F.avg(F.when(t >= -12, y)).alias("recent_mean"),
        F.sum(w).alias("sw"), F.sum(w * t).alias("st"), F.sum(w * y).alias("sy"), F.sum(w * t * t).alias("stt"), F.sum(w * t * y).alias("sty"))
    spread = F.col("sw") * F.col("stt") - F.col("st") * F.col("st")
    trend = F.when(F.col("months_used") > 1, (F.col("stt") * F.col("sy") - F.col("st") * F.col("sty")) / spread)
    nxt = F.col("last_x") + 1
    return sums.select("area", (F.floor(nxt / 12) + EPOCH_YEAR).cast("int").alias("year"), (nxt % 12 + 1).cast("int").alias("month"),
                       F.greatest(F.coalesce(trend, F.col("recent_mean")), F.lit(0.0)).alias("forecast"), "recent_mean", "months_used")


def area_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of next month's report count per area, for staffing."""
    return forecast_next_month(monthly_series(read_reports(spark, folder)))


# Weeks that a count is compared with, the fewest reports that can make a surge, and how many spreads above the mean it starts.
WEEKS_BEFORE = 52
LEAST_REPORTS = 3
SPREADS = 3


def surge_weeks(reports: DataFrame) -> DataFrame:
    """Weeks in which an area had far more reports of an offence than in the 52 weeks before.

    ``reports`` has incident_id, reported_at, area and crime_code. Copies of a
    report count once. Weeks begin on Monday; a week without reports counts 0.
    The mean and spread are compared as whole numbers, so no rounding decides.
    """
    day = F.to_date("reported_at")
    rows = reports.where(day.isNotNull() & F.col("area").isNotNull()).select(
        "area", "crime_code", "incident_id", F.to_date(F.date_trunc("week", day)).alias("week_start"))
    counts = (rows.groupBy("area", "crime_code", "week_start").agg(F.count_distinct("incident_id").alias("reports"))
              .withColumn("week", F.expr("datediff(week_start, DATE'1970-01-05') div 7")))
    year = Window.partitionBy("area", "crime_code").orderBy("week").rangeBetween(-WEEKS_BEFORE, -1)
    total, squares = (F.coalesce(F.sum(c).over(year), F.lit(0)) for c in ("reports", F.col("reports") * F.col("reports")))
    compared = counts.withColumns({"total": total, "squares": squares})
    first = rows.agg(F.min("week_start").alias("first_week"))
    above = WEEKS_BEFORE * F.col("reports") - F.col("total")
    spread = WEEKS_BEFORE * F.col("squares") - F.col("total") * F.col("total")
    return (compared.where((F.col("reports") >= LEAST_REPORTS) & (above > 0) & (above * above > SPREADS * SPREADS * spread))
            .join(first, F.datediff("week_start", "first_week") >= 7 * WEEKS_BEFORE)
            .select("area", "crime_code", "week_start", "reports", (F.col("total") / WEEKS_BEFORE).alias("expected"),
                    (F.sqrt(spread) / WEEKS_BEFORE).alias("spread")))


def weekly_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks with far more reports of an offence in an area than the year before, to warn of crime waves early."""
    return surge_weeks(typed_reports(read_reports(spark, folder)))
