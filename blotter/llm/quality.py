"""Document quality by kernel ridge regression over text statistics.

Random Fourier features approximate a Gaussian kernel over a document's
statistics. Each partition of labelled documents sums its part of the normal
equations; their total, whose size depends on neither documents nor
partitions, is solved for the ridge weights. Isotonic regression then maps raw
scores to the share of good documents at that score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, fold_of, read_table, values

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
FEATURES = 256
WIDTH = 3.0
PENALTY = 1.0
SCORE_STEPS = 500
PARTIAL_SUMS = 8

# Kinds of bytes: other, white space, lower case, upper case, digit, sentence mark, symbol, part of a non-ASCII letter.
KIND = np.zeros(256, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = 1
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 2, 3, 4, 7
KIND[[ord(c) for c in ".,;:?'-"]] = 5
KIND[[ord(c) for c in "!\"#$%&()*+/<=>@[\\]^_`{|}~"]] = 6

STATISTICS = ("log_words", "word_bytes", "longest_word", "distinct_share", "top_word_share", "repeat_share",
              "upper_share", "digit_share", "mark_share", "symbol_share", "accent_share", "line_words",
              "distinct_lines", "short_share", "control_share")


def statistics(text: bytes) -> tuple[float, ...]:
    """The numbers named in STATISTICS for one text; all zero for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    kinds = np.zeros(8, np.int64)
    for start in range(0, len(text), 1 << 20):
        kinds += np.bincount(KIND[np.frombuffer(text[start:start + (1 << 20)], np.uint8)], minlength=8)
    n, inked = len(words), max(1, len(text) - int(kinds[1]))
    counts, lines = Counter(words), [line for line in text.split(b"\n") if line]
    sizes = np.fromiter(map(len, words), np.int64, n)
    return (float(np.log1p(n)), inked / n, float(np.log1p(sizes.max())), len(counts) / n ** 0.8,
            max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n, kinds[3] / inked, kinds[4] / inked,
            kinds[5] / n, kinds[6] / n, kinds[7] / inked, float(np.log1p(n / len(lines))), len(set(lines)) / len(lines),
            float((sizes <= 3).mean()), kinds[0] / inked)


@dataclass
class QualityModel:
    """Everything a score needs; its size does not depend on the corpus."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        close = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(close @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.steps, self.shares), 0, 1)


def pool_adjacent(good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Non-decreasing fit to the shares ``good`` / ``rows``, by pooling neighbours that decrease."""
    blocks: list[list[float]] = []
    for g, r in zip(good, rows):
        blocks.append([g, r, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g2, r2, n2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g2, blocks[-1][1] + r2, blocks[-1][2] + n2]
    return np.concatenate([np.full(int(n), g / r) for g, r, n in blocks])


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(label, s0, s1, ...) for each document that ``labels`` marks 0 or 1."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    names = [f"s{i}" for i in range(len(STATISTICS))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([statistics(t) for t in values(batch.column(1))]).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, stats.T)], ["doc_id", *names])

    measured = rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{n} double" for n in names))
    marks = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(label).cast("double").alias("label")))
    return measured.join(marks, "doc_id").select("label", *names)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on every labelled document of ``docs``. With no labelled document, every score is one half."""
    table = cut(labelled_statistics(docs, labels, label))
    names = table.columns[1:]
    sums = table.agg(F.count("*"), *[F.avg(n) for n in names], *[F.stddev_pop(n) for n in names]).first()
    n, k = sums[0], len(names)
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array([x or 0.0 for x in sums[1:k + 1]]), np.array([x or 1.0 for x in sums[k + 1:]]),
                         rng.normal(size=(k, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not n:
        return model
    width = FEATURES + 2

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            both = np.hstack([model.features(rows[:, 1:]), rows[:, :1]])
            total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p, np.float64) for p in parts.column("part").to_pylist())
        return pa.table({"part": [total.tobytes()]})

    parts = (table.mapInArrow(gram, "part binary").groupBy(F.pmod(F.spark_partition_id(), F.lit(PARTIAL_SUMS)))
             .applyInArrow(lambda t: add(t.select(["part"])), "part binary").collect())
    total = sum(np.frombuffer(p.part, np.float64) for p in parts).reshape(width, width)
    model.weights = np.linalg.solve(total[:-1, :-1] + PENALTY * np.eye(width - 1), total[:-1, -1])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            at = np.rint(np.clip(model.raw(rows[:, 1:]), -1, 2) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(rows[:, 0])], ["at", "label"])

    counts = (table.mapInArrow(bins, "at long, label double").groupBy("at")
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("at").collect())
    model.steps = np.array([c["at"] for c in counts]) / SCORE_STEPS
    model.shares = pool_adjacent(np.array([c["good"] for c in counts]), np.array([c["n"] for c in counts], float))
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each text, higher for better ones; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        stats = np.array([statistics(t) for t in values(texts)]).reshape(-1, len(STATISTICS))
        return pa.array(model.score(stats))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The input's rows and columns without those scored under ``threshold``, learning from their labelled ones.

    Repeated rows are scored alike, null texts as empty ones; rows with a null
    id are scored but never learnt from.
    """
    model = fit_quality(docs, labels)
    return docs.where(quality_score(docs["text"], model) >= threshold)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; one fold of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_quality(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
