"""A small name/value table of run figures, updated by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.versions import upsert_by_key
from blotter.sources.store import read_buckets, write_buckets

METRICS_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])


def read_metrics(spark: SparkSession, path: str) -> DataFrame | None:
    """The metrics table at ``path``, or None when absent."""
    stored = read_buckets(spark, path)
    return None if stored is None else stored.select("name", "value")


def upsert_metrics(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Replace the values of known names and add new names; create the table when absent.

    Names compare exactly. Applying the same updates again changes nothing.
    """
    current = read_metrics(spark, path)
    merged = upsert_by_key(current, updates.select("name", "value"), ["name"])
    write_buckets(merged.withColumn("bucket", F.lit(0)), path)
    return read_metrics(spark, path)


def record_metric(spark: SparkSession, path: str, name: str, value: str) -> DataFrame:
    """Set one named figure in the metrics table at ``path``."""
    return upsert_metrics(spark, path, spark.createDataFrame([(name, value)], METRICS_SCHEMA))
