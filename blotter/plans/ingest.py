"""From raw extracts to the typed reports table, and moving tables in and out as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_report_time, read_int
from blotter.plans.day_parts import day_parts
from blotter.schemas import RAW_REPORT_COLUMNS, RAW_REPORT_SCHEMA, TYPED_REPORT_SCHEMA
from blotter.session import run_dir
from blotter.sources.csv import cast_by_name, export_report, read_csv, read_headed_csv, write_csv
from blotter.sources.tables import EXTRACTS, combine_extracts, extract_columns, read_checked_reports, read_reports

TYPED_COLUMNS = TYPED_REPORT_SCHEMA.fieldNames()


def typed_reports(raw: DataFrame, *more: str) -> DataFrame:
    """Type raw report rows into the analysis table, selecting source columns by name.

    Dates parse as month/day/year with a 12-hour clock and no zone; clock
    and area text read as whole non-negative numbers; anything unreadable
    becomes null. Text is kept as written and no row is dropped. ``more``
    columns come along as they are.
    """
    return raw.select(
        F.col("dr_no").alias("incident_id"),
        parse_report_time("date_rptd").alias("reported_at"),
        parse_report_time("date_occ").alias("occurred_at"),
        read_int("time_occ").alias("time_occ"),
        read_int("area").alias("area"),
        F.col("vict_age").alias("victim_age"),
        F.col("vict_descent").alias("descent"),
        F.col("premis_desc").alias("premise"),
        F.col("weapon_used_cd").alias("weapon_code"),
        F.col("crm_cd").alias("crime_code"),
        "status", "location", "lat", "lon", *more,
    )


def extract_schema_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For each extract and expected raw column: position, found type and whether it fits.

    Reads only the files' schemas, not their rows. Names compare
    case-insensitively after trimming.
    """
    rows = []
    for source in EXTRACTS:
        index = extract_columns(spark, folder, source)
        for name, expected in RAW_REPORT_COLUMNS:
            pos, field = index.get(name, (None, None))
            dtype = field and field.dataType
            rows.append((source, name, pos, dtype.simpleString() if dtype else None, dtype == expected))
    schema = "source string, column_name string, position int, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def extract_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether both extracts carry the expected raw columns with the expected types."""
    return extract_schema_rows(spark, folder)


def require_extract_schema(spark: SparkSession, folder: str) -> None:
    """Stop the ingest when an extract lacks an expected column or has the wrong type."""
    bad = [r for r in extract_schema_rows(spark, folder).collect() if not r.ok]
    if bad:
        listed = ", ".join(f"{r.source}.{r.column_name}" for r in bad)
        raise ValueError(f"extracts do not match the expected raw schema: {listed}")


def consolidate(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append both extracts into one stored table at ``out``, replacing it on rerun."""
    require_extract_schema(spark, folder)
    combined = read_checked_reports(spark, folder)
    combined.write.mode("overwrite").parquet(out)
    return spark.read.schema(combined.schema).parquet(out)


def consolidate_extracts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The consolidated reports table: every row of both extracts, columns unchanged."""
    return consolidate(spark, folder, out or run_dir(spark, "consolidated"))


def store_typed_by_year(raw: DataFrame, out: str) -> DataFrame:
    """Type raw rows and store them at ``out`` by report year; returns the table with its ``report_year``.

    A filter on ``report_year`` reads only those years' files.
    """
    typed = typed_reports(raw).withColumn("report_year", F.year("reported_at"))
    # Every task stores the rows it has read, so no row moves and no task gets a whole year, however large that is.
    typed.write.mode("overwrite").partitionBy("report_year").parquet(out)
    schema = T.StructType([*TYPED_REPORT_SCHEMA.fields, T.StructField("report_year", T.IntegerType())])
    return raw.sparkSession.read.schema(schema).parquet(out)


def normalize_reports(spark: SparkSession, folder: str, out: str | None = None,
                      partition_by_year: bool = False) -> DataFrame:
    """Write the typed reports table (optionally partitioned by report year) and return it."""
    out = out or run_dir(spark, "typed_reports")
    raw = read_checked_reports(spark, folder)
    if partition_by_year:
        return store_typed_by_year(raw, out).select(*TYPED_COLUMNS)
    typed_reports(raw).write.mode("overwrite").parquet(out)
    return spark.read.schema(TYPED_REPORT_SCHEMA).parquet(out)


def ingest_csv_extracts(spark: SparkSession, extracts: list[str], out: str, line_breaks: bool = True) -> DataFrame:
    """Load headed CSV extracts into the typed table at ``out``, stored by report year.

    Columns are found by header, whatever their order, case and padding. The
    headers of all extracts are checked before anything is stored. Where no
    field holds a line break, ``line_breaks=False`` lets many tasks share a
    large file; otherwise each file is read by one.
    """
    raw = [cast_by_name(read_headed_csv(spark, path, line_breaks), RAW_REPORT_SCHEMA) for path in extracts]
    return store_typed_by_year(combine_extracts(*raw), out).select(*TYPED_COLUMNS)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Total row count and the Spark type names of the typed key columns, as name/value rows."""
    typed = typed_reports(read_reports(spark, folder))
    kinds = {"date_rptd": "reported_at", "date_occ": "occurred_at", "vict_age": "victim_age",
             "lat": "lat", "lon": "lon"}
    types = spark.createDataFrame(
        [(raw, typed.schema[name].dataType.simpleString()) for raw, name in kinds.items()], "name string, value string")
    count = typed.agg(F.count(F.lit(1)).cast("string").alias("value")).select(F.lit("count").alias("name"), "value")
    return count.unionByName(types)


def csv_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed reports as headed CSV and read them back with the declared schema."""
    out = out or run_dir(spark, "typed_csv")
    write_csv(typed_reports(read_reports(spark, folder)), out)
    return read_csv(spark, out, TYPED_REPORT_SCHEMA)


REPORT_SCHEMA = T.StructType([T.StructField("part_of_day", T.StringType()), T.StructField("incidents", T.LongType())])


def report_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the part-of-day report as one headed CSV file in report order, and read it back."""
    out = out or run_dir(spark, "report_export")
    export_report(day_parts(spark, folder), out, [F.col("incidents").desc(), F.col("part_of_day").asc()])
    return read_csv(spark, out, REPORT_SCHEMA)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Report and occurrence dates of every row parsed into timestamps, with the report year and month."""
    rows = read_reports(spark, folder).select(
        "dr_no", parse_report_time("date_rptd").alias("reported_at"), parse_report_time("date_occ").alias("occurred_at"))
    return rows.withColumn("reported_year", F.year("reported_at")).withColumn("reported_month", F.month("reported_at"))
