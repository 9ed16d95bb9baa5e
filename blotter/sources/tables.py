"""Readers for the report extracts and their lookup tables.

Tables live in one folder as ``<name>.parquet``. Every reader declares its
schema, so no read pays for type inference. Jobs that store reports check the
files' columns first, so a changed file stops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import (
    FEED_SCHEMA,
    GEOCODE_SCHEMA,
    INCOME_SCHEMA,
    RAW_REPORT_COLUMNS,
    RAW_REPORT_SCHEMA,
    STATION_SCHEMA,
)

EXTRACTS = ("crime_reports", "crime_reports_recent")

SCHEMAS: dict[str, T.StructType] = {
    "crime_reports": RAW_REPORT_SCHEMA,
    "crime_reports_recent": RAW_REPORT_SCHEMA,
    "report_updates": FEED_SCHEMA,
    "geocode": GEOCODE_SCHEMA,
    "income_by_zip": INCOME_SCHEMA,
    "police_stations": STATION_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One report extract with the 28 raw columns in source order."""
    return read_table(spark, folder, name).select(*RAW_REPORT_SCHEMA.fieldNames())


def columns_by_name(files: DataFrame) -> dict[str, tuple[int, T.StructField]]:
    """Position and field of each column, by trimmed lower-case name."""
    return {f.name.strip().lower(): (i + 1, f) for i, f in enumerate(files.schema.fields)}


def extract_columns(spark: SparkSession, folder: str, name: str) -> dict[str, tuple[int, T.StructField]]:
    """Position and field of each column in an extract's file, by trimmed lower-case name; reads no rows."""
    return columns_by_name(spark.read.parquet(table_path(folder, name)))


def written_schema(found: dict[str, tuple[int, T.StructField]], name: str) -> T.StructType:
    """The 28 report columns as a file names them; a missing column or one of another type raises."""
    bad = [n for n, kind in RAW_REPORT_COLUMNS if n not in found or found[n][1].dataType != kind]
    if bad:
        raise ValueError(f"{name} does not match the expected raw schema: {', '.join(bad)}")
    return T.StructType([T.StructField(found[n][1].name, kind) for n, kind in RAW_REPORT_COLUMNS])


def read_checked_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """As read_extract, for ingest: headers may be padded or in another case, but a missing column
    or one of another type raises, instead of giving nulls."""
    schema = written_schema(extract_columns(spark, folder, name), name)
    return spark.read.schema(schema).parquet(table_path(folder, name)).toDF(*RAW_REPORT_SCHEMA.fieldNames())


def read_report_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of single Parquet files that may each write their headers in their own way.

    Every file's columns are checked. Files with the same headers are read together.
    """
    alike: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        alike.setdefault(tuple(written_schema(columns_by_name(spark.read.parquet(path)), path).fieldNames()), []).append(path)
    kinds = [kind for _, kind in RAW_REPORT_COLUMNS]
    return combine_extracts(*[
        spark.read.schema(T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])).parquet(*files).toDF(*RAW_REPORT_SCHEMA.fieldNames())
        for names, files in alike.items()])


def read_checked_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both extracts, after checking the columns of both."""
    return combine_extracts(*[read_checked_extract(spark, folder, name) for name in EXTRACTS])


def combine_extracts(*extracts: DataFrame, by_name: bool = True) -> DataFrame:
    """UNION ALL of report extracts, matching columns by name (or by position).

    Every row is kept: repeated rows and reports published in two extracts
    appear as often as they occur. By position, the first input's names win.
    """
    first, *rest = extracts
    out = first
    for other in rest:
        out = out.unionByName(other) if by_name else out.union(other)
    return out


def read_reports(spark: SparkSession, folder: str, with_source: bool = False) -> DataFrame:
    """All rows of both extracts as one raw table.

    With ``with_source`` a ``source`` column names the extract of each row.
    """
    parts = []
    for name in EXTRACTS:
        part = read_extract(spark, folder, name)
        if with_source:
            part = part.withColumn("source", F.lit(name))
        parts.append(part)
    return combine_extracts(*parts)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The correction feed: full report versions with ``published_at``."""
    return read_table(spark, folder, "report_updates")


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Police stations as (precinct, division, lat, lon)."""
    return station_sites(read_table(spark, folder, "police_stations"))


def station_sites(stations: DataFrame) -> DataFrame:
    """The raw station table as (precinct, division, lat, lon); ``x`` is longitude, ``y`` latitude."""
    return stations.select(
        F.col("prec").alias("precinct"), "division",
        F.col("y").alias("lat"), F.col("x").alias("lon"))
