"""Exact search for the vectors with the largest inner products.

The vectors stay where they are read. Queries come to them in blocks of bounded
size; a task multiplies each block with one tile of its vectors at a time and
keeps the best of every tile. The short lists of all tasks are then merged as a
tree, a few lists at a time, so no task or row ever holds all lists of a query.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, read_table

# Query values sent to the tasks at once.
QUERY_VALUES = 1 << 24
BLOCK = 1024
TILE = 8192
MERGED = 8
# Whole numbers below this are exact in single precision.
SINGLE = 2.0**24
ROUNDING = 1e-12
NONE = -np.inf
NO_ID = 2**63 - 1
LISTS = "query long, query_id long, own double, task long, best array<struct<less:double,id:long>>"


def matrix(column: pa.Array, scale: float | None, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as rows of ``width`` numbers, and which rows of the column they are."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    width = int(size.max(initial=0)) if width is None else width
    row, place = np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    usable, inside = column.is_valid().to_numpy(zero_copy_only=False), place < width
    usable[row[~np.isfinite(flat)]] = False
    inside &= usable[row]
    full = np.zeros((len(size), width))
    full[row[inside], place[inside]] = flat[inside]
    full = full[usable]
    return full if scale is None else np.floor(scale * full), np.flatnonzero(usable)


def best_of_tile(queries: np.ndarray, tile: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest products of each query with the tile's rows, and where; equal ones in row order. Those under ``least`` may be left out."""
    products = queries @ tile.T
    scores, places = np.full((len(queries), count), NONE), np.zeros((len(queries), count), np.int64)
    live = np.arange(len(queries))
    for n in range(min(count, len(tile))):
        at = (products if len(live) == len(queries) else products[live]).argmax(1)
        top = products[live, at]
        keep = top >= least[live]
        live, at, top = live[keep], at[keep], top[keep]
        if not len(live):
            break
        scores[live, n], places[live, n], products[live, at] = top, at, NONE
    return scores, places


def best_of_task(batches: Iterator[pa.RecordBatch], rows: np.ndarray, count: int, scale: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best of all vectors in ``batches`` (id, vector), best first."""
    scores, ids = np.full((len(rows), count), NONE), np.zeros((len(rows), count), np.int64)
    longest = np.sqrt((rows.astype(float)**2).sum(1).max())
    for batch in batches:
        found, usable = matrix(batch.column(1), scale, rows.shape[1])
        names = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)[usable]
        order = np.argsort(names, kind="stable")
        for start in range(0, len(order), TILE):
            tile, of = found[order[start:start + TILE]], names[order[start:start + TILE]]
            exact = scale is not None and longest * np.sqrt((tile**2).sum(1).max()) < SINGLE
            tile = tile.astype(np.float32 if exact else np.float64)
            for low in range(0, len(rows), BLOCK):
                block = slice(low, low + BLOCK)
                new, at = best_of_tile(rows[block].astype(tile.dtype), tile, scores[block, -1], count)
                both = np.concatenate([scores[block], new], 1), np.concatenate([ids[block], of[at]], 1)
                best = np.lexsort((both[1], -both[0]), axis=1)[:, :count]
                scores[block], ids[block] = (np.take_along_axis(b, best, 1) for b in both)
    return scores, ids


def merged(lists: DataFrame, count: int) -> DataFrame:
    """One list of the ``count`` best per query, from lists of one task each, MERGED neighbours at a time."""
    last = lists.agg(F.max("task")).first()[0] or 0
    while last > 0:
        lists = (lists.groupBy("query", "query_id", "own", F.floor(F.col("task") / MERGED).alias("task"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, count).alias("best")))
        last //= MERGED
    return lists


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: float | None = None, query_values: int = QUERY_VALUES) -> DataFrame:
    """query_id, rank (from 1), match_id and score: each query's ``k`` largest inner products with all vectors but itself.

    ``queries`` are rows of ``vectors``. With ``scale``, each component x
    becomes floor(scale * x) first; products of such whole numbers are exact up
    to 2**53. Equal scores go to the smaller id, null ids last. Vectors that
    are null or hold a null or non-finite component take no part; shorter ones
    count as filled with zeros. A query row that repeats gives its list each
    time, and its copies are candidates like any other row. An empty table
    gives an empty result; other columns are ignored, whatever their names.
    """
    spark, count = queries.sparkSession, k + 1
    asked = cut(queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .withColumn("query", F.monotonically_increasing_id()))
    total, width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    rounds = -(-total * max(1, width or 1) // query_values)
    vectors = vectors.select(F.col(id_col).cast("long"), vector_col)
    lists = [spark.createDataFrame([], LISTS)]
    for number in range(rounds):
        # What a round sends is bounded by query_values, however many queries there are in all.
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(rounds)) == number).toArrow()
        query_id, vector, query = (part[c].combine_chunks() for c in ("id", "vector", "query"))
        rows, usable = matrix(vector, scale)
        if len(usable):
            lists.append(merged(cut(search(vectors, rows, query.take(usable), query_id.take(usable), count, scale)), count))
    best = functools.reduce(DataFrame.unionByName, lists)
    is_own = F.transform("best", lambda b: b["id"].eqNullSafe(F.coalesce("query_id", F.lit(NO_ID))) & (F.abs(b["less"] + F.col("own")) <= F.abs("own") * ROUNDING))
    others = (best.withColumn("itself", F.array_position(is_own, True))
              .withColumn("best", F.slice(F.filter("best", lambda b, i: i + 1 != F.col("itself")), 1, k)))
    return (others.select("query_id", F.posexplode("best"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.nullif("col.id", F.lit(NO_ID)).alias("match_id"), (-F.col("col.less")).alias("score")))


def search(vectors: DataFrame, rows: np.ndarray, query: pa.Array, query_id: pa.Array, count: int, scale: float | None) -> DataFrame:
    """Each task's best vectors for each query in ``rows``."""
    small = rows.astype(np.float32)
    sent = vectors.sparkSession.sparkContext.broadcast(small if (small == rows).all() else rows)
    own = pa.array((rows**2).sum(1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = best_of_task(batches, sent.value, count, scale)
        filled = scores > NONE
        for low in range(0, len(scores) if filled.any() else 0, BLOCK):
            block = slice(low, low + BLOCK)
            ends = np.cumsum([0, *filled[block].sum(1)])
            best = pa.StructArray.from_arrays([pa.array(-scores[block][filled[block]]), pa.array(ids[block][filled[block]])], ["less", "id"])
            yield pa.RecordBatch.from_arrays(
                [query[block], query_id[block], own[block], pa.array(np.full(len(ends) - 1, TaskContext.get().partitionId())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), best)], ["query", "query_id", "own", "task", "best"])

    return vectors.mapInArrow(task, LISTS)


def best_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors, by products of components in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    best = top_products(vectors.where("vec_id % 50 = 0"), vectors, scale=256)
    return best.select("query_id", "rank", F.col("match_id").alias("vec_id"), F.col("score").cast("long").alias("score"))


# The same report in plain SQL, which compares every query with every vector.
BEST_MATCH_REPORT_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) for x in embedding] AS steps FROM embeddings
    WHERE embedding IS NOT NULL AND len([x for x in embedding if x IS NULL OR NOT isfinite(x)]) = 0)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, CAST(score AS BIGINT) AS score FROM (
    SELECT query_id, vec_id, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps) AS score
        FROM usable q JOIN usable v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0))
WHERE rank <= 5
"""
