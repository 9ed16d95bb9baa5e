"""Victim descent codes: labels, presence, unlisted values and age profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import KNOWN_DESCENT_CODES, decode_descent as descent_label, is_present
from blotter.sources.tables import read_reports


def decode_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Every report's descent code beside its label; unknown codes keep themselves."""
    return read_reports(spark, folder).select(
        "dr_no", F.col("vict_descent").alias("code"), descent_label("vict_descent").alias("label"))


def filter_known_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that record a victim descent: present and not empty, no trimming."""
    return read_reports(spark, folder).where(is_present("vict_descent")).select("dr_no", "vict_descent")


def unlisted_descent_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null descent values outside the 19 known codes, with their row counts."""
    rows = read_reports(spark, folder).where(
        F.col("vict_descent").isNotNull() & ~F.col("vict_descent").isin(KNOWN_DESCENT_CODES))
    return rows.groupBy(F.col("vict_descent").alias("code")).agg(F.count(F.lit(1)).alias("rows"))


def victim_age_by_descent(spark: SparkSession, folder: str, min_age: int = 1, max_age: int = 120) -> DataFrame:
    """Victims per descent label and the age profile of those with a plausible age."""
    rows = read_reports(spark, folder).where(is_present("vict_descent"))
    age = F.when(F.col("vict_age").between(min_age, max_age), F.col("vict_age"))
    return rows.groupBy(descent_label("vict_descent").alias("descent")).agg(
        F.count(F.lit(1)).alias("victims"), F.count(age).alias("aged"), F.avg(age).alias("mean_age"),
        F.min(age).alias("min_age"), F.max(age).alias("max_age"))
