"""Hierarchical Pitman-Yor language model: scores texts by words given the word before.

Each context is a restaurant of a Chinese restaurant process whose dishes are
the words that follow it; all contexts share the root restaurant as parent, and
every table of a context is a customer of the root. Every word of the corpus
has a context of its own, and so has the start of a text.

How many tables a word needs in a context depends only on its customers there
and on the parent's pull towards a new table. Gibbs sampling seats the
customers for a grid of both; the average over the samples gives the expected
tables, and with them the predictive probabilities, for every word of the corpus.

Counts never meet in one place. Pairs of two frequent words form a matrix of
fixed size. All other occurrences are packed and sent by their rare word, or by
the rare word before them where they are frequent themselves; none of these
holds more than a small share of the corpus. One task thus sees a rare word's
counts in all contexts along with the documents to score. The customers and
tables of a rare word's context are added up over the tasks that hold parts of
it, and the totals go back to those tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, cut_dealt, fold_of, read_table, values

FOLDS, HELD_OUT = 5, 1
FREQUENT = 1024
START = FREQUENT
CONTEXTS = START + 1  # those of fixed number; the contexts of rare words are numbered from here on within a bucket
END = b"\n"  # no word holds white space
BUCKET_TOKENS = 2_000_000
CHUNK_TOKENS = 700_000
ROWS_AT_ONCE = 64
MATRIX_BUCKETS = 1024
KNOWN_WORDS = 300_000
RARE = 1 << 62
# A rare word as context is known by the first 44 bits of its hash, which take less room than all 62.
CONTEXT_SHIFT = 18
RARE_CONTEXT = RARE >> CONTEXT_SHIFT
NO_ID = -(1 << 63)
STRENGTH = 1.0
SWEEPS, BURN_IN, CHAINS = 30, 10, 8
SEATED = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 24, 32, 48, 64, 96, 128])
PULLS = np.logspace(-8, 4, 37)
CODEC = "zstd"


class Codes(dict):
    """Number of each word: its rank if frequent, else a 62-bit hash with RARE added. Remembers words up to a limit."""

    def __init__(self, frequent: dict[int, int]) -> None:
        super().__init__()
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        key = xxhash.xxh64_intdigest(word) >> 2
        code = self[word] = self.frequent.get(key, key + RARE)
        return code


@dataclass
class Chunk:
    """Tokens of some rows: number, context (START or the number of the word before) and row of each, in order; and each row's document."""

    codes: np.ndarray
    contexts: np.ndarray
    rows: np.ndarray
    docs: np.ndarray
    train: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], frequent: dict[int, int]) -> Iterator[Chunk]:
    """Chunks of about CHUNK_TOKENS tokens from batches of (doc_id, train, text)."""
    known = Codes(frequent)
    held: list[np.ndarray] = []
    docs: list[tuple[int, bool]] = []

    def give() -> Chunk:
        sizes, codes = [len(c) for c in held], np.concatenate(held)
        contexts = np.concatenate(([0], codes[:-1]))
        contexts[np.cumsum([0, *sizes[:-1]])] = START
        return Chunk(codes, contexts, np.repeat(np.arange(len(docs)), sizes), np.array([d for d, _ in docs]), np.array([t for _, t in docs]))

    size = 0
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for doc, train, text in zip(ids.tolist(), batch.column(1).to_pylist(), values(batch.column(2))):
            words = text.lower().split()
            words.append(END)
            held.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            docs.append((doc, train))
            size += len(words)
            if size >= CHUNK_TOKENS:
                yield give()
                held, docs, size = [], [], 0
    if held:
        yield give()


def sample_tables(discount: float, seed: int = 5) -> np.ndarray:
    """Average number of tables, by SEATED customers and PULLS towards a new table, over Gibbs samples of the seating."""
    rng, rows = np.random.default_rng(seed), np.arange(len(PULLS) * CHAINS)
    pull, expected = np.repeat(PULLS, CHAINS), np.ones((len(SEATED), len(PULLS)))
    for at, customers in enumerate(SEATED[1:], 1):
        table = np.zeros((len(rows), customers), np.int64)
        sizes = np.zeros((len(rows), customers))
        sizes[:, 0] = customers
        total = np.zeros(len(rows))
        for sweep in range(SWEEPS):
            for guest in range(customers):
                sizes[rows, table[:, guest]] -= 1
                weights = np.where(sizes > 0, sizes - discount, 0.0)
                weights[rows, sizes.argmin(axis=1)] = pull  # the first free table
                steps = weights.cumsum(axis=1)
                chosen = (steps <= (rng.random(len(rows)) * steps[:, -1])[:, None]).sum(axis=1)
                table[:, guest] = np.minimum(chosen, customers - 1)
                sizes[rows, table[:, guest]] += 1
            if sweep >= BURN_IN:
                total += (sizes > 0).sum(axis=1)
        expected[at] = total.reshape(len(PULLS), CHAINS).mean(axis=1) / (SWEEPS - BURN_IN)
    return expected


@dataclass
class Seating:
    """Expected tables for any number of customers, read off the sampled grid."""

    discount: float
    customers: np.ndarray
    tables: np.ndarray

    @classmethod
    def fit(cls, discount: float) -> Seating:
        """Beyond the sampled sizes, tables are added at the rate at which one more customer opens one."""
        seated, rows = [float(x) for x in SEATED], list(sample_tables(discount))
        while seated[-1] < 1e13:
            more, now = seated[-1] * 0.05, rows[-1]
            rows.append(now + more * PULLS / (PULLS + seated[-1] - discount * now))
            seated.append(seated[-1] + more)
        keep = [i for i in range(len(rows)) if i < len(SEATED) or (i - len(SEATED)) % 10 == 9]
        return cls(discount, np.log([seated[i] for i in keep]), np.array([rows[i] for i in keep]))

    def expected(self, customers: np.ndarray, pull: np.ndarray) -> np.ndarray:
        count = np.log(np.maximum(customers, 1.0))
        i = np.clip(np.searchsorted(self.customers, count, "right") - 1, 0, len(self.customers) - 2)
        x = np.clip((count - self.customers[i]) / (self.customers[i + 1] - self.customers[i]), 0, 1)
        scale = (len(PULLS) - 1) / np.log(PULLS[-1] / PULLS[0])
        y = np.clip(np.log(np.maximum(pull, PULLS[0]) / PULLS[0]) * scale, 0, len(PULLS) - 1)
        j = np.minimum(y.astype(np.int64), len(PULLS) - 2)
        y = y - j
        t = self.tables
        found = (1 - x) * ((1 - y) * t[i, j] + y * t[i, j + 1]) + x * ((1 - y) * t[i + 1, j] + y * t[i + 1, j + 1])
        return np.where(customers > 0, np.clip(found, 1, np.maximum(customers, 1)), 0)


@dataclass
class Totals:
    """Sums over all words under one state of the seating: customers and tables per context, then in the root.

    ``frequent`` holds the root's customers of each frequent word, whose pairs lie in many places.
    """

    customers: np.ndarray
    tables: np.ndarray
    root_customers: float
    root_tables: float
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(FREQUENT))


@dataclass
class Model:
    """Seating of both levels, and the totals of each round so far.

    Its methods take distinct (word, context) pairs with n customers each. Words
    below ``words`` have all their pairs there; frequent words follow them by rank.
    """

    words: int
    contexts: Seating | None = None
    root: Seating | None = None
    rounds: tuple[Totals, ...] = ()

    def root_pull(self, at: Totals) -> float:
        return (STRENGTH + self.root.discount * at.root_tables) / (self.words + 1)

    def root_seats(self, customers: np.ndarray, rounds: tuple[Totals, ...]) -> np.ndarray:
        """Tables in the root of words with so many customers there, after ``rounds``."""
        if not rounds:
            return (customers > 0).astype(float)
        return self.root.expected(customers, np.full(len(customers), self.root_pull(rounds[-1])))

    def pull(self, word: np.ndarray, context: np.ndarray, tables: np.ndarray, words: int, rounds: tuple[Totals, ...]) -> np.ndarray:
        """Each pair's pull towards a new table; the last of ``rounds`` holds the totals that belong to ``tables``."""
        at = rounds[-1]
        customers = np.concatenate((np.bincount(word, tables, words)[:words], at.frequent))
        share = (customers - self.root.discount * self.root_seats(customers, rounds[:-1]) + self.root_pull(at)) / (STRENGTH + at.root_customers)
        return (STRENGTH + self.contexts.discount * at.tables[context]) * share[word]

    def settle(self, word: np.ndarray, context: np.ndarray, n: np.ndarray, words: int, rounds: tuple[Totals, ...]) -> np.ndarray:
        """Tables of each pair after ``rounds``."""
        tables = (n > 0).astype(float)
        for i in range(len(rounds)):
            tables = self.contexts.expected(n, self.pull(word, context, tables, words, rounds[:i + 1]))
        return tables

    def log_shares(self, word: np.ndarray, context: np.ndarray, n: np.ndarray, words: int) -> np.ndarray:
        """log10 of the predictive probability of each pair, at the average tables of the seating samples."""
        tables = self.settle(word, context, n, words, self.rounds[:-1])
        pull = self.pull(word, context, tables, words, self.rounds)
        return np.log10((n - self.contexts.discount * tables + pull) / (STRENGTH + self.rounds[-1].customers[context]))

    def sums(self, word: np.ndarray, context: np.ndarray, n: np.ndarray, words: int, contexts: int = CONTEXTS) -> np.ndarray:
        """Totals of the pairs as one vector.

        Customers and tables per context; the root's, and how many counts are 1
        and 2, without frequent words in the root; its customers per frequent word.
        """
        tables = self.settle(word, context, n, words, self.rounds)
        in_root, frequent = np.split(np.bincount(word, tables, words + FREQUENT), [words])
        return np.concatenate([np.bincount(context, n, contexts), np.bincount(context, tables, contexts),
                               [in_root.sum(), self.root_seats(in_root, self.rounds).sum(), (n == 1).sum(), (n == 2).sum(),
                                (in_root == 1).sum(), (in_root == 2).sum()], frequent])

    def totals(self, found: np.ndarray) -> Totals:
        """The summed vectors of all pairs as the next round's totals."""
        customers, tables, root, frequent = np.split(found, [CONTEXTS, 2 * CONTEXTS, 2 * CONTEXTS + 6])
        return Totals(customers, tables, root[0] + frequent.sum(), root[1] + self.root_seats(frequent, self.rounds).sum(), frequent)


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of all numbers together."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), CODEC, asbytes=True)


def expand(data: bytes, n: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = pa.decompress(data, n * size, CODEC, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, n).T).view(kind).ravel()


PACKED = "bucket long, n long, key binary, other binary, row binary, times binary, rows long, docs binary, train binary"
KINDS = {"key": "<i8", "other": "<i8", "row": "<u4", "times": "<u4"}
PARTIAL = "part long, bucket long, n long, context binary, customers binary, tables binary"
ANSWER = "bucket long, step long, part long, n long, customers binary, tables binary"
SUMS = "part long, n long, doc binary, known binary, base binary, score binary"
SUM_KINDS = {"doc": "<i8", "known": "<i8", "base": "<f8", "score": "<f8"}


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of numbers and bytes as a batch with the columns of ``schema``."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [pa.int64() if k == "long" else pa.binary() for k in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(names), types)], list(names))


def runs(numbers: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with its places."""
    found, first = np.unique(numbers, return_index=True)
    for value, a, b in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(numbers)]):
        yield value, slice(a, b)


def packed_occurrences(chunk: Chunk, buckets: int) -> pa.RecordBatch | None:
    """One row per bucket with the chunk's occurrences of rare words and of words after them, sorted by key.

    The key is the rare word and ``other`` its context. A frequent word after a
    rare one has that context as key, and -1 less its rank as ``other``. Keys
    are stored as steps, and documents once for all their occurrences.
    """
    rare = chunk.codes >= RARE
    held = rare | (chunk.contexts >= RARE)
    if not held.any():
        return None
    rare, code, context = rare[held], chunk.codes[held], chunk.contexts[held]
    before = np.where(context >= RARE, (context - RARE >> CONTEXT_SHIFT) + RARE_CONTEXT, context)
    parts = [np.where(rare, code, context) - RARE, np.where(rare, before, -1 - code), chunk.rows[held]]
    order = np.lexsort((parts[2], parts[1], parts[0]))
    parts = [p[order] for p in parts]
    new = np.flatnonzero(np.concatenate(([True], np.logical_or.reduce([p[1:] != p[:-1] for p in parts]))))
    times = np.diff(np.append(new, len(order)))
    key, other, row = (p[new] for p in parts)
    rows = []
    for bucket, s in runs(key // (RARE // buckets + 1)):
        held_rows, place = np.unique(row[s], return_inverse=True)
        columns = {"key": np.diff(key[s], prepend=0), "other": other[s], "row": place, "times": times[s]}
        rows.append((bucket, s.stop - s.start, *(squeeze(x.astype(KINDS[k])) for k, x in columns.items()), len(held_rows),
                     squeeze(np.diff(chunk.docs[held_rows], prepend=0)), squeeze(chunk.train[held_rows].astype("u1"))))
    return batch_of(rows, PACKED)


def packed_counts(counts: np.ndarray, task: int) -> pa.RecordBatch:
    """A task's counts of pairs of frequent words as a row of a bucket below zero: cells as keys, and how often each occurs."""
    at = np.flatnonzero(counts)
    return batch_of([(-1 - task % MATRIX_BUCKETS, len(at), squeeze(np.diff(at, prepend=0)), b"", b"", squeeze(counts[at].astype("<u4")), 0, b"", b"")], PACKED)


def unpacked_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENT * CONTEXTS)
    for batch in batches:
        for row in batch.select(["n", "key", "times"]).to_pylist():
            total[np.cumsum(expand(row["key"], row["n"], "<i8"))] += expand(row["times"], row["n"], "<u4")
    yield cells(total)


@dataclass
class Bucket:
    """All occurrences of a bucket's keys, with the distinct (word, context) pairs and their training counts.

    Words and contexts are numbered as Model and CONTEXTS say; ``rare`` holds the contexts from CONTEXTS on, sorted.
    """

    number: int
    doc: np.ndarray
    times: np.ndarray
    pair: np.ndarray
    word: np.ndarray
    context: np.ndarray
    n: np.ndarray
    words: int
    rare: np.ndarray


def read_bucket(rows: list[dict]) -> Bucket:
    parts = {k: np.concatenate([expand(r[k], r["n"], kind) if k != "key" else np.cumsum(expand(r[k], r["n"], kind)) for r in rows])
             for k, kind in KINDS.items()}
    first = np.cumsum([0, *(r["rows"] for r in rows)])[:-1]
    held = parts["row"] + np.repeat(first, [r["n"] for r in rows])
    docs = np.concatenate([np.cumsum(expand(r["docs"], r["rows"], "<i8")) for r in rows])[held]
    train = np.concatenate([expand(r["train"], r["rows"], "u1") for r in rows])[held]
    order = np.lexsort((parts["other"], parts["key"]))
    key, other = parts["key"][order], parts["other"][order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (other[1:] != other[:-1])))
    pair, times = np.cumsum(new) - 1, parts["times"][order].astype(float)
    key, other = key[new], other[new]
    own = other >= 0
    words, number = np.unique(key[own], return_inverse=True)
    word, context = len(words) - 1 - other, np.where(own, other, (key >> CONTEXT_SHIFT) + RARE_CONTEXT)
    word[own] = number
    is_rare = context >= RARE_CONTEXT
    rare, number = np.unique(context[is_rare], return_inverse=True)
    context[is_rare] = CONTEXTS + number
    return Bucket(rows[0]["bucket"], docs[order], times, pair, word, context,
                  np.bincount(pair, times * train[order]), len(words), rare - RARE_CONTEXT)


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """The rows of each key, from a partition sorted by it."""
    rows: list[dict] = []
    for batch in batches:
        for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            if rows and row[key] != rows[0][key]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def partial_totals(model: Model, bucket: Bucket, parts: int) -> pa.RecordBatch:
    """The bucket's sums: a row of part -1 for those of fixed number, then its rare contexts in ``parts`` ranges."""
    size = CONTEXTS + len(bucket.rare)
    customers, tables, rest = np.split(model.sums(bucket.word, bucket.context, bucket.n, bucket.words, size), [size, 2 * size])
    fixed = np.concatenate((customers[:CONTEXTS], tables[:CONTEXTS], rest))
    rows = [(-1, bucket.number, len(fixed), b"", squeeze(fixed), b"")]
    for part, s in runs(bucket.rare // (RARE_CONTEXT // parts + 1)):
        rows.append((part, bucket.number, s.stop - s.start, squeeze(np.diff(bucket.rare[s], prepend=0)),
                     *(squeeze(x[CONTEXTS:][s].astype("<f4")) for x in (customers, tables))))
    return batch_of(rows, PARTIAL)


def whole_totals(rows: list[dict], step: int) -> pa.RecordBatch:
    """Adds up one part's contexts over all buckets; each bucket gets the totals of those it named, in its order."""
    context = np.concatenate([np.cumsum(expand(r["context"], r["n"], "<i8")) for r in rows])
    found, at = np.unique(context, return_inverse=True)
    sums = [np.bincount(at, np.concatenate([expand(r[k], r["n"], "<f4") for r in rows]), len(found)).astype("<f4")[at]
            for k in ("customers", "tables")]
    ends = np.cumsum([r["n"] for r in rows]).tolist()
    return batch_of([(r["bucket"], step, r["part"], r["n"], *(squeeze(x[end - r["n"]:end]) for x in sums))
                     for r, end in zip(rows, ends)], ANSWER)


def with_rare_contexts(model: Model, answers: list[dict]) -> Model:
    """The model with the totals of a bucket's rare contexts after those of fixed number."""
    answers = sorted(answers, key=lambda r: (r["step"], r["part"]))

    def whole(fixed: np.ndarray, step: int, name: str) -> np.ndarray:
        return np.concatenate([fixed, *(expand(r[name], r["n"], "<f4") for r in answers if r["step"] == step)])

    return replace(model, rounds=tuple(replace(at, customers=whole(at.customers, i, "customers"), tables=whole(at.tables, i, "tables"))
                                       for i, at in enumerate(model.rounds)))


def sum_cells(df: DataFrame, size: int) -> np.ndarray:
    """Sum (cell, x) rows into a vector of fixed size."""
    found = np.zeros(size)
    got = df.groupBy("cell").agg(F.sum("x").alias("x")).toArrow()
    found[got.column("cell").to_numpy()] = got.column("x").to_numpy()
    return found


def cells(found: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(found)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at].astype(float))], ["cell", "x"])


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_col: str = "train") -> DataFrame:
    """log10 probability of every text under a model learnt from the rows marked by ``train_col``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, one
    row per id. Tokens are lower-case words and one end per text; known ones
    occur in training; base_score is a smoothed unigram model's. A null text is
    an empty one, with only an end. Rows that share an id, null too, count as
    parts of one document. Where nothing is marked for training every token is
    unknown. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(train_col), F.lit(False)).alias("train"), F.col(text_col).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, {}):
            word, n = np.unique(chunk.codes - RARE, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    spark, seen = docs.sparkSession, Observation()
    counts = rows.where("train").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = (counts.observe(seen, F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    tokens, words = seen.get["tokens"], seen.get["words"]
    frequent = {r["word"]: i for i, r in enumerate(top)}
    top_counts = np.array([r["n"] for r in top] + [0] * (FREQUENT - len(top)), float)
    buckets = 1 + tokens // BUCKET_TOKENS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENT * CONTEXTS, np.int32)
        for chunk in chunks(batches, frequent):
            known = (chunk.codes < RARE) & (chunk.contexts < RARE) & chunk.train[chunk.rows]
            at, n = np.unique(chunk.codes[known] * CONTEXTS + chunk.contexts[known], return_counts=True)
            total[at] += n.astype(np.int32)
            if (packed := packed_occurrences(chunk, buckets)) is not None:
                yield packed
        yield packed_counts(total, TaskContext.get().partitionId())

    both = cut_dealt(rows.mapInArrow(pack, PACKED).repartition(buckets, "bucket").sortWithinPartitions("bucket"))
    matrix = sum_cells(both.where("bucket < 0").mapInArrow(unpacked_counts, "cell long, x double"), FREQUENT * CONTEXTS)
    packed = both.where("bucket >= 0")
    used = np.flatnonzero(matrix)
    own = used // CONTEXTS, used % CONTEXTS, matrix[used], 0
    answers = spark.createDataFrame([], ANSWER)

    def learn(model: Model) -> tuple[np.ndarray, DataFrame]:
        """The sums of all pairs, and each bucket's totals of its rare contexts."""
        def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in grouped(batches, "bucket"):
                yield partial_totals(model, read_bucket(group), buckets)

        def again(held: pa.Table, totals: pa.Table) -> pa.Table:
            return pa.Table.from_batches([partial_totals(with_rare_contexts(model, totals.to_pylist()), read_bucket(held.to_pylist()), buckets)])

        def fixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for group in grouped(batches, "bucket"):
                total += expand(group[0]["customers"], size, "<f8")
            yield cells(total)

        def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in grouped(batches, "part"):
                yield whole_totals(group, step)

        step, size = len(model.rounds), 2 * CONTEXTS + 6 + FREQUENT
        partial = cut(by_bucket(again, PARTIAL) if step else packed.mapInArrow(first, PARTIAL))
        sums = model.sums(*own) + sum_cells(partial.where("part < 0").mapInArrow(fixed, "cell long, x double"), size)
        return sums, partial.where("part >= 0").repartition(buckets, "part").sortWithinPartitions("part").mapInArrow(whole, ANSWER)

    def by_bucket(run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return packed.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, schema)

    # At first every word has one table per context; its counts of one and two set the discounts.
    model = Model(words)
    first, answers = learn(model)
    answers = cut(answers)
    seen_once, seen_twice, root_once, root_twice = first[2 * CONTEXTS + 2:2 * CONTEXTS + 6]
    in_root = first[-FREQUENT:]
    discounts = [float(np.clip(a / max(1.0, a + 2 * b), 0.05, 0.95)) for a, b in (
        (seen_once, seen_twice), (root_once + (in_root == 1).sum(), root_twice + (in_root == 2).sum()))]
    model = Model(words, *map(Seating.fit, discounts), (model.totals(first),))
    second, more = learn(model)
    answers = answers.unionByName(more)
    model = replace(model, rounds=(*model.rounds, model.totals(second)))

    every = np.arange(FREQUENT * CONTEXTS)
    shares = model.log_shares(every // CONTEXTS, every % CONTEXTS, matrix, 0).astype(np.float32)
    base = np.log10(top_counts + 0.5)
    names = ["doc_id", "n_tokens", "n_known", "base", "score"]
    schema = "doc_id long, n_tokens long, n_known long, base double, score double"

    def by_doc(doc: np.ndarray, *sums: np.ndarray) -> list[np.ndarray]:
        ids, at = np.unique(doc, return_inverse=True)
        return [ids, *(np.bincount(at, s, len(ids)) for s in sums)]

    def score_batch(doc: np.ndarray, tokens: np.ndarray, known: np.ndarray, *sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), *(pa.array(f.astype(np.int64)) for f in (tokens, known)), *map(pa.array, sums)], names)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, frequent):
            known = (chunk.codes < RARE) & (chunk.contexts < RARE)
            code, context = np.where(known, chunk.codes, 0), np.where(known, chunk.contexts, 0)
            yield score_batch(*by_doc(chunk.docs[chunk.rows], np.ones(len(known)), known, np.where(known, base[code], 0),
                                      np.where(known, shares[code * CONTEXTS + context], 0)))

    def score_rare(held: pa.Table, totals: pa.Table) -> pa.Table:
        b = read_bucket(held.to_pylist())
        share = with_rare_contexts(model, totals.to_pylist()).log_shares(b.word, b.context, b.n, b.words)
        seen = np.concatenate((np.bincount(b.word, b.n, b.words)[:b.words], top_counts))[b.word]
        sums = by_doc(b.doc, b.times * (seen > 0)[b.pair], b.times * np.log10(seen + 0.5)[b.pair], b.times * share[b.pair])
        part = (sums[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % buckets
        order = np.argsort(part, kind="stable")
        sums = [x[order] for x in sums]
        return pa.Table.from_batches([batch_of([(p, s.stop - s.start, *(squeeze(x[s].astype(k)) for x, k in zip(sums, SUM_KINDS.values())))
                                                for p, s in runs(part[order])], SUMS)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "part"):
            total = [np.empty(0, k) for k in SUM_KINDS.values()]
            for at in range(0, len(group), ROWS_AT_ONCE):
                more = [[expand(r[k], r["n"], kind) for r in group[at:at + ROWS_AT_ONCE]] for k, kind in SUM_KINDS.items()]
                total = by_doc(*(np.concatenate([t, *m]) for t, m in zip(total, more)))
            yield score_batch(total[0], np.zeros(len(total[0])), *total[1:])

    # The sums of many documents travel in one row.
    rare = by_bucket(score_rare, SUMS).repartition(buckets, "part").sortWithinPartitions("part").mapInArrow(add_up, schema)
    found = (rows.mapInArrow(score_frequent, schema).unionByName(rare).groupBy("doc_id").agg(*[F.sum(n).alias(n) for n in names[1:]]))
    return found.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known",
                        F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(tokens + 0.5 * (words + 1))))).alias("base_score"), "score")


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability and perplexity; one fold of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    scored = score_texts(docs.select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
