"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import shared_dir

SLICE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1, from the CRC-32 of the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def cut_dealt(df: DataFrame) -> DataFrame:
    """Like ``cut``, and later steps need not deal the rows out again by the same key; adaptive plans would lose that."""
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return cut(df)
    finally:
        conf.set(name, before)


def values(column: pa.Array) -> Iterator[bytes]:
    """Each string of an Arrow column as bytes, null as empty, a slice at a time."""
    column = column.cast(pa.binary())
    for start in range(0, len(column), SLICE):
        for value in column.slice(start, SLICE).to_pylist():
            yield value or b""
