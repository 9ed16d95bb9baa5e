"""Headed CSV files: distributed writes, declared-schema reads and one-file reports."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that keep text whole across a round trip. Null is an empty field and
# empty text is "", so the two stay apart; blanks around text are kept; quotes
# are escaped by doubling; timestamps keep their seconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}
WRITE_ONLY = {"emptyValue": '""'}
# What the parser hands on for an empty field, taken as null; no text holds it.
READ_ONLY = {"emptyValue": "", "nullValue": "\x00null\x00"}


# A file whose fields may hold line breaks is read by one task, so large tables are written as many files.
FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS, compression: str = "none") -> None:
    """Write ``df`` as headed CSV part files of at most ``file_rows`` rows (0: any number), replacing the folder.

    Readers recognise files of any ``compression``, such as gzip, by their names.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, **WRITE_ONLY).option("maxRecordsPerFile", file_rows).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; no type inference."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, **READ_ONLY).option("enforceSchema", "false").csv(path)


def export_report(df: DataFrame, path: str, order: list[Column | str]) -> None:
    """Save a small result as exactly one headed CSV file, rows in ``order``.

    Meant for report answers, which are small: the rows are gathered into a
    single sorted partition so that one file holds them in order. A rerun
    replaces the folder.
    """
    one = df.repartition(1).sortWithinPartitions(*order)
    write_csv(one, path, file_rows=0)


def clean_name(header: str) -> str:
    """A raw header as a column name: no byte-order mark, trimmed, lower case,
    runs of blanks and dashes as one ``_`` (``Part 1-2`` is ``part_1_2``)."""
    return re.sub(r"[\s\-]+", "_", header.replace("\ufeff", "").strip().lower())


def read_headed_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read raw headed CSV extracts with every field as text and clean column names.

    No types are inferred, so leading zeros (``0030``), money text and odd
    values arrive exactly as written; quoted commas, quotes and non-ASCII
    text stay whole. Columns are then addressed by name, never by position.
    Without ``line_breaks`` inside fields a large file is read by many tasks.
    """
    options = CSV_OPTIONS | READ_ONLY | {"multiLine": str(line_breaks).lower()}
    raw = spark.read.options(**options).option("inferSchema", "false").csv(path)
    return raw.toDF(*[clean_name(c) for c in raw.columns])


def cast_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its type; unreadable text gives null.

    A column the input lacks raises, naming it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
