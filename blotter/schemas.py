"""Declared schemas of the report extracts, the correction feed and the typed table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 raw report columns in source order, with their Spark types.
RAW_REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.StringType()),
    ("area", T.StringType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.StringType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

REPORT_COLUMNS = [name for name, _ in RAW_REPORT_COLUMNS]

RAW_REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_REPORT_COLUMNS])

# The correction feed: a full report version plus its publication instant.
FEED_SCHEMA = T.StructType(RAW_REPORT_SCHEMA.fields + [T.StructField("published_at", T.TimestampType(), True)])

# The typed analysis table.
TYPED_REPORT_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType(), True),
    T.StructField("reported_at", T.TimestampNTZType(), True),
    T.StructField("occurred_at", T.TimestampNTZType(), True),
    T.StructField("time_occ", T.IntegerType(), True),
    T.StructField("area", T.IntegerType(), True),
    T.StructField("victim_age", T.IntegerType(), True),
    T.StructField("descent", T.StringType(), True),
    T.StructField("premise", T.StringType(), True),
    T.StructField("weapon_code", T.IntegerType(), True),
    T.StructField("crime_code", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

INCOME_SCHEMA = T.StructType([
    T.StructField("zip_code", T.StringType(), True),
    T.StructField("community", T.StringType(), True),
    T.StructField("estimated_median_income", T.StringType(), True),
])

GEOCODE_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("zipcode", T.StringType(), True),
])

STATION_SCHEMA = T.StructType([
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
    T.StructField("fid", T.IntegerType(), True),
    T.StructField("division", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("prec", T.IntegerType(), True),
])
