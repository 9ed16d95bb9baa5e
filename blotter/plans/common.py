"""Typed columns shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse_report_time, read_int
from blotter.functions.codes import FIREARM_CODES


def with_report_date(df: DataFrame, name: str = "reported_at") -> DataFrame:
    """Add the parsed ``date_rptd`` and its ``year`` and ``month``.

    Rows of the typed table already hold the date. Where it is stored by
    report year, ``year`` is that column, so a filter on it skips other years' files.
    """
    dated = df if name in df.columns else df.withColumn(name, parse_report_time("date_rptd"))
    year = F.col("report_year") if "report_year" in df.columns else F.year(name)
    return dated.withColumn("year", year).withColumn("month", F.month(name))


def with_area(df: DataFrame, name: str = "area_int") -> DataFrame:
    """Add the area text read as an integer (null when it is not a number)."""
    return df.withColumn(name, read_int("area"))


def firearm_rows(df: DataFrame) -> DataFrame:
    """Rows whose weapon code is a firearm code (100 to 199).

    A plain range test, which scans can use to skip data; null codes fail it.
    """
    return df.where(F.col("weapon_used_cd").between(*FIREARM_CODES))
