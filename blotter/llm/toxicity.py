"""Toxicity scores from a classifier that identity terms cannot sway.

A logistic model reads which words, and which word beginnings, a text holds.
For each labelled text that names a group of people, copies with the group's
name exchanged are made, and fitting penalises any difference between the
scores of a text and its copies. A group's name then carries no weight of its
own, however often hostile texts mention it, so neutral mentions stay clean.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, fold_of, read_table, values

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
MAX_LABELLED = 20_000
MAX_FEATURES = 3000
BEGINNINGS = range(3, 9)
STEPS = 400
PENALTY = 0.3
SWAP_PENALTY = 20.0
HELD_COUNTS = 200_000
KNOWN_WORDS = 200_000
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»„“”‘’…–—¿¡"

# Words that name groups of people, one list per kind of group and language.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("gay", "straight", "lesbian", "transgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


def tokens(text: bytes) -> set[str]:
    """Distinct words in lower case, without signs at their edges."""
    return {w.strip(EDGES) for w in set(text.decode("utf-8", "replace").lower().split())} - {""}


def features(word: str) -> list[str]:
    """The word itself and its beginnings, the latter marked by a star."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if n < len(word)]]


def swapped(words: set[str], groups: Sequence[Sequence[str]]) -> Iterator[set[str]]:
    """Copies of ``words`` in which each identity term became another one of its group."""
    for turn in range(1, max(map(len, groups), default=1)):
        change = {g[i]: g[(i + turn) % len(g)] for g in groups if turn < len(g) for i in range(len(g)) if g[i] in words}
        if change:
            yield {change.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """Weights by feature; at most MAX_FEATURES of them."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: bytes) -> float:
        hits: set[str] = set()
        for raw in set(text.decode("utf-8", "replace").lower().split()):
            found = self.known.get(raw)
            if found is None:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                word = raw.strip(EDGES)
                found = self.known[raw] = tuple(f for f in features(word) if f in self.weights) if word else ()
            hits.update(found)
        z = self.bias + math.fsum(self.weights[f] for f in hits)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def weigh(rows: list[tuple[int, list[int], list[list[int]]]], n: int) -> tuple[np.ndarray, float]:
    """Fit logistic weights to (label, features, features of each swapped copy) rows."""
    def sparse(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64)

    y = np.array([r[0] for r in rows], float)
    row, col = sparse([r[1] for r in rows])
    twins = [(i, c) for i, r in enumerate(rows) for c in r[2]]
    origin = np.array([i for i, _ in twins], np.int64)
    twin_row, twin_col = sparse([c for _, c in twins])
    w, bias = np.zeros(n), math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    m, v, beta1, beta2 = np.zeros(n + 1), np.zeros(n + 1), 0.9, 0.99
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(row, w[col], len(y))
        off = 1 / (1 + np.exp(-z)) - y
        grad = np.bincount(col, off[row], n) + PENALTY * w
        if twins:
            gap = z[origin] - bias - np.bincount(twin_row, w[twin_col], len(twins))
            pull = np.bincount(origin, gap, len(y))
            grad += SWAP_PENALTY * (np.bincount(col, pull[row], n) - np.bincount(twin_col, gap[twin_row], n))
        g = np.append(grad, off.sum()) / len(y)
        m, v = beta1 * m + (1 - beta1) * g, beta2 * v + (1 - beta2) * g * g
        move = 0.1 * (1 - step / (STEPS + 1)) * (m / (1 - beta1 ** step)) / (np.sqrt(v / (1 - beta2 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_LABELLED,
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled rows of ``docs``, chosen by a hash of their ids, or all if fewer.

    Without any labelled row every text scores one half.
    """
    marks = (docs.select(F.col("doc_id").cast("long").alias("doc_id"))
             .join(labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                   .agg(F.max(label).cast("int").alias("label")), "doc_id").distinct())
    marks = cut(marks)
    share = min(1.0, max_rows / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_rows pairs of numbers, so their size is known to be small.
    rows = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(marks), "doc_id")
               .select("label", "text"))
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not n:
        return ToxicityModel()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[int]] = defaultdict(lambda: [0, 0])

        def give() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), *(
                pa.array([c[i] for c in held.values()], pa.int64()) for i in (0, 1))], ["feature", "toxic", "n"])
            held.clear()
            return out

        for batch in batches:
            for mark, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                for f in {f for w in tokens(text) for f in features(w)}:
                    pair = held[f]
                    pair[0] += mark
                    pair[1] += 1
                if len(held) > HELD_COUNTS:
                    yield give()
        yield give()

    expected = F.col("n") * (toxic / n)
    counts = (rows.mapInArrow(count, "feature string, toxic long, n long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where("toxic > 1")
              .withColumn("excess", (F.col("toxic") - expected) / F.sqrt(expected)))
    chosen = [r.feature for r in counts.orderBy(F.desc("excess"), "feature").limit(MAX_FEATURES).select("feature").collect()]
    index = {f: i for i, f in enumerate(chosen)}

    def pick(words: set[str]) -> list[int]:
        return sorted({index[f] for w in words for f in features(w) if f in index})

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(t) for t in values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([pick(w) for w in found], pa.list_(pa.int32())),
                pa.array([[pick(s) for s in swapped(w, identity_terms)] for w in found], pa.list_(pa.list_(pa.int32()))),
            ], ["label", "own", "copies"])

    made = rows.mapInArrow(examples, "label int, own array<int>, copies array<array<int>>").collect()
    weights, bias = weigh([(r.label, r.own, r.copies) for r in made], len(chosen))
    return ToxicityModel({f: float(x) for f, x in zip(chosen, weights) if abs(x) > 1e-3}, float(bias))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text, higher where toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in values(texts)], pa.float64())

    return score(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score; one fold of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_toxicity(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
