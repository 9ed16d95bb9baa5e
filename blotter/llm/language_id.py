"""Language identification by the nearest of several centroids per language.

A text is the vector of its hashed byte trigrams, weighted by TF-IDF and set
to length one. Each language has a few centroids, found by spherical k-means
over a bounded sample of its texts; document frequencies cover all training
texts. A text takes the language of the centroid with the largest cosine, and
is rejected where it lies outside the distance that centroid's own texts keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import fold_of, read_table, values

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
BUCKETS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 800
ROUNDS = 10
SLACK = 1.5
CHUNK = 1 << 20
# ASCII signs and digits say nothing about the language and are left out; white space is one sign.
BLANK = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))
SIGNS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the text's byte trigrams, without ASCII case, signs and digits, by hash bucket."""
    total, data = np.zeros(BUCKETS, np.int64), np.frombuffer(text.lower().translate(BLANK, SIGNS), np.uint8)
    for start in range(0, max(0, len(data) - 2), CHUNK):
        part = data[start:start + CHUNK + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        total += np.bincount(codes >> np.uint32(20), minlength=BUCKETS)
    return total


def vectors(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text under three bytes gives zeros."""
    counts = np.array([trigram_counts(t) for t in values(column)], np.float32).reshape(-1, BUCKETS)
    found = np.log1p(counts) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Bucket weights, and per centroid its vector, language and the least cosine it accepts."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def cluster(found: np.ndarray, k: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of spherical k-means, and the least cosine each accepts."""
    rng = np.random.default_rng(seed)
    centroids = found[rng.choice(len(found), min(k, len(found)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (found @ centroids.T).argmax(axis=1)
        sums = np.array([found[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    near = found @ centroids.T
    nearest = near.argmax(axis=1)
    far = np.array([1 - near[nearest == c, c].min() if (nearest == c).any() else 1.0 for c in range(len(centroids))])
    return centroids, 1 - SLACK * far


def fit_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, k: int = CENTROIDS) -> LanguageModel:
    """Fit on the rows of ``docs`` (doc_id, text, lang) that have both text and language.

    About ``sample`` texts per language shape the centroids; weights count every text.
    """
    rows = docs.where("lang is not null and text is not null").select(F.col("doc_id").cast("string"), "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in values(batch.column(0)):
                total[:-1] += trigram_counts(text) > 0
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    seen = np.zeros(BUCKETS + 1)
    for row in rows.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        seen[row["bucket"]] = row["n"]
    weights = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(weights, np.zeros((0, BUCKETS), np.float32), [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def centroids(table: pa.Table) -> pa.Table:
        found = np.vstack([vectors(c, weights) for c in table.column("text").chunks])
        found = found[found.any(axis=1)]
        if not len(found):
            return pa.table({"lang": pa.array([], pa.string()), "vector": pa.array([], pa.binary()), "least": pa.array([], pa.float64())})
        middle, least = cluster(found, k)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(middle),
                         "vector": [m.astype(np.float32).tobytes() for m in middle], "least": least.astype(float)})

    made = chosen.select("lang", "text").groupBy("lang").applyInArrow(centroids, "lang string, vector binary, least double").collect()
    made.sort(key=lambda r: (r["lang"], r["vector"]))
    return LanguageModel(weights, np.array([np.frombuffer(r["vector"], np.float32) for r in made]).reshape(-1, BUCKETS),
                         [r["lang"] for r in made], np.array([r["least"] for r in made]))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score, rejected) per text.

    lang is the nearest centroid's language and score its cosine; rejected
    tells that the text lies farther off than that centroid accepts. A text
    that is null or has no letter is ``und`` with score 0 and rejected, as is
    every text where nothing was learnt.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        if not model.languages:
            n = len(texts)
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * n), pa.array([0.0] * n), pa.array([True] * n)],
                                              ["lang", "score", "rejected"])
        best, cosine = [], []
        for start in range(0, len(texts), 512):
            near = vectors(texts.slice(start, 512), model.weights) @ model.centroids.T
            best.append(near.argmax(axis=1))
            cosine.append(near.max(axis=1))
        best, cosine = np.concatenate(best), np.clip(np.concatenate(cosine).astype(float), 0, 1)
        return pa.StructArray.from_arrays([pa.array([model.languages[b] for b in best], pa.string()), pa.array(cosine),
                                           pa.array(cosine < model.least[best])], ["lang", "score", "rejected"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(nothing)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; one fold of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
