"""Exact duplicates, found by combining copies in three steps that spread hot texts.

Copies are first combined inside each map task, then per digest and salt, then
over the salts of a digest. Every step groups by the text itself beside its
digest, so a digest shared by different texts never merges them. However many
copies a text has, each task of the last step gets at most one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, read_table

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per input row: doc_id, digest, keep_id, group_size.

    keep_id is the largest id among the rows whose text is identical. A null
    text counts as empty. A null id never wins over another id; repeated rows
    each give a row. An empty table gives an empty result; other columns are
    ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    classes = (salted.repartition("digest")
               .groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    groups = cut(classes.groupBy("digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
                                               F.sum("n").alias("group_size")))
    result = (rows.select("doc_id", "digest").join(groups.where("texts = 1").drop("texts"), "digest")
              .select("doc_id", "digest", "keep_id", "group_size"))
    shared = groups.where("texts > 1").select("digest")
    if shared.isEmpty():
        return result
    # Different texts under one digest: only these rows are joined by their text.
    apart = rows.join(shared, "digest", "left_semi")
    by_text = apart.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return result.unionByName(apart.join(by_text, ["digest", "text"]).select(*result.columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The input's rows and columns, with one row left of each group of identical texts.

    The row with the largest id stays; of rows equal in id and text, any one.
    Each row travels with its text through the same steps as in exact_groups,
    so no join back to the documents is needed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = F.struct(F.col(text_col).isNull().alias("no_text"), F.struct(*[c for c in docs.columns if c != text_col]).alias("row"))
    rows = docs.select(sha256(text).alias("digest"), F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"), text.alias("text"),
                       F.struct(F.col(id_col)).alias("rank"), rest.alias("rest"))

    def last(df: DataFrame, *keys: str) -> DataFrame:
        # A struct of a null id still ranks, below all others.
        return df.groupBy(*keys).agg(F.max_by("rest", "rank").alias("rest"), F.max("rank").alias("rank"))

    kept = last(last(rows, "digest", "salt", "text"), "digest", "text")
    original = F.when(~F.col("rest.no_text"), F.col("text")).alias(text_col)
    return kept.select(*[original if c == text_col else F.col("rest.row").getField(c).alias(c) for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy that stays, its group's size and its text's SHA-256."""
    groups = exact_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.col("digest").alias("text_sha256"))


# The same report in plain SQL, for engines that can hold a group in memory.
EXACT_DUPLICATE_REPORT_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
