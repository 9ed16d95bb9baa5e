"""Aligning two tokenizers: which of their tokens cover the same bytes of a text.

Both tokenizers cut a text into byte ranges. Merging the two lists of range
ends shows every overlap: between two neighbouring ends lies one token of each.
The merge is divided along diagonals: a binary search finds how many ends of
either list come first, for every SHARE merged ends. The shares are thus equal
in size and independent of each other, and are merged side by side as rows of
one array. An end that both lists have closes a group of tokens; the two copies
may fall into neighbouring shares, which are stitched together there.

How many documents link a pair of tokens is counted over the whole corpus.
Frequent pairs, a bounded number, are sent to the tasks for the second look at
the documents; rare pairs are joined.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from blotter.llm.common import read_table
from blotter.session import run_dir

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
# How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_TOKENIZER = "piece_bpe_32k.model"
SHARE = 256
# Pairs sent to every task: at most so many, of 16 bytes each.
SENT_PAIRS = 1 << 21
# A pair is one number, the first id followed by so many bits for the second.
ID_BITS = 20
GROUP_BYTES = 2_000_000
# Tokens of words remembered in a worker before it starts afresh.
KNOWN_TOKENS = 3_000_000
JOINED_PARTS = 500
# A word that both tokenizers treat alike wherever it stands; it follows a blank or begins with its line break.
PLAIN = re.compile(r"\n?[^\s▁]+")
MARK = "▁"


class ByteTokens:
    """Byte-level tokenizer; texts come with a leading blank. Special tokens' strings are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = sorted(ranks, key=ranks.get)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def keeps(self, ids: np.ndarray, text: str) -> bool:
        return True


class PieceTokens:
    """Piece tokenizer, which adds the leading blank itself."""

    def __init__(self, path: str) -> None:
        self.processor = SentencePieceProcessor(model_file=path)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace(MARK, " ").encode()
                      for i, p in enumerate(pieces)]
        if any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in pieces):
            raise ValueError("a piece spans two words")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text[1:]), np.int32)

    def keeps(self, ids: np.ndarray, text: str) -> bool:
        """Whether the tokens' bytes are those of the text."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())) == text.encode()


class Store:
    """The tokens of many parts of texts, one part after another."""

    def __init__(self, tokens: ByteTokens | PieceTokens) -> None:
        self.encode, self.keeps, self.bytes = tokens.encode, tokens.keeps, tokens.bytes
        self.lengths = np.array([len(b) for b in tokens.bytes])
        self.starts_word = np.array([b[:1] == b" " for b in tokens.bytes])
        self.breaks = np.array([b == b"\n" for b in tokens.bytes])
        self.clear()

    def clear(self) -> None:
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.new: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.new.append(ids)
        self.counts.append(counts)

    def take(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``parts`` in order, and how many each part has."""
        if self.new:
            self.ids = np.concatenate([self.ids, *self.new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(self.counts))])
            self.new, self.counts = [], []
        start, count = self.ends[parts], self.ends[parts + 1] - self.ends[parts]
        return self.ids[np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)], count


class Pair:
    """Both tokenizers with the words they have seen; a word's tokens do not depend on its neighbours."""

    def __init__(self, first: str, second: str) -> None:
        self.stores = Store(ByteTokens(first)), Store(PieceTokens(second))
        self.known: dict[str, int] = {}
        self.parts = 0

    def learn(self, words: list[str]) -> None:
        """Store words' tokens, many words at a time; -1 marks words that need their neighbours."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        self.known.update(dict.fromkeys(words, -1))
        for lines in (False, True):
            of_kind = [w for w in plain if (w[0] == "\n") == lines]
            for start in range(0, len(of_kind), JOINED_PARTS):
                group = of_kind[start:start + JOINED_PARTS]
                # Line breaks begin their words themselves; the first blank is then taken off again.
                self.store(group, " " + ("" if lines else " ").join(group), lines)

    def store(self, group: list[str], text: str, lines: bool) -> None:
        found = []
        for store in self.stores:
            ids = store.encode(text)
            if not store.keeps(ids, text):
                break
            ids = ids[1:] if lines else ids
            begin = np.flatnonzero((store.breaks if lines else store.starts_word)[ids])
            if len(begin) != len(group) or begin[0]:
                break
            found.append((ids, np.diff(begin, append=len(ids))))
        if len(found) == 2:
            for store, tokens in zip(self.stores, found):
                store.add(*tokens)
            self.known.update(zip(group, range(self.parts, self.parts + len(group))))
            self.parts += len(group)
        elif len(group) > 1:
            for half in (group[:len(group) // 2], group[len(group) // 2:]):
                self.store(half, " " + ("" if lines else " ").join(half), lines)

    def whole(self, text: str) -> int:
        """Store a text as one part, without tokens where either tokenizer changes its bytes."""
        found = [store.encode(" " + text) for store in self.stores]
        same = all(store.keeps(ids, " " + text) for store, ids in zip(self.stores, found))
        for store, ids in zip(self.stores, found):
            ids = ids if same else ids[:0]
            store.add(ids, np.array([len(ids)]))
        self.parts += 1
        return self.parts - 1

    def tokens(self, texts: pa.StringArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either tokenizer the ids of all texts, and how many each text has."""
        if self.stores[0].ends[-1] > KNOWN_TOKENS:
            self.known, self.parts = {}, 0
            for store in self.stores:
                store.clear()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        parts = np.array([self.known[w] for w in distinct], np.int64)[coded.indices.to_numpy()]
        size = words.value_lengths().to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(size)), size)
        together = np.zeros(len(size), bool)
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        together[text[parts < 0]] = True
        together[empty] = False
        keep = ~(together | empty)[text]
        again = np.flatnonzero(together)
        parts = np.concatenate([parts[keep], np.array([self.whole(texts[int(i)].as_py()) for i in again], np.int64)])
        text = np.concatenate([text[keep], again])
        order = np.argsort(text, kind="stable")
        result = []
        for store in self.stores:
            ids, count = store.take(parts[order])
            result.append((ids, np.bincount(text[order], count, len(size)).astype(np.int64)))
        return result


@functools.cache
def tokenizers(folder: str | None) -> Pair:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Pair(os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))


def diagonal_cuts(a: np.ndarray, b: np.ndarray, share: int = SHARE) -> np.ndarray:
    """How many of ``a`` are among the first 0, share, 2 share ... values of ``a`` and ``b`` merged, ``a`` first where equal."""
    cut = np.append(np.arange(0, len(a) + len(b), share), len(a) + len(b))
    low, high = np.maximum(cut - len(b), 0), np.minimum(cut, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # The value in the middle belongs to the first ones unless as many of b come before it.
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(cut - middle - 1, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, share: int = SHARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens (number in a, number in b), in order, and which of them end a group; a and b hold the tokens' ends."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    total = len(a) + len(b)
    from_a = diagonal_cuts(a, b, share)
    row = np.arange(len(from_a) - 1)
    from_b = np.minimum(np.arange(len(from_a)) * share, total) - from_a
    shares = np.full((len(row), share), np.iinfo(np.int64).max)
    # Twice the end, plus one for the second tokenizer: sorting a share merges its two ascending stretches.
    for values, begin, shift, side in ((a, from_a, 0, 0), (b, from_b, np.diff(from_a), 1)):
        count = np.diff(begin)
        place = np.arange(len(values)) - np.repeat(begin[:-1] - shift, count)
        shares[np.repeat(row, count), place] = 2 * values + side
    shares.sort(axis=1, kind="stable")
    second = shares & 1
    before_b = from_b[:-1, None] + np.cumsum(second, axis=1) - second
    before_a = from_a[:-1, None] + np.arange(share) - (before_b - from_b[:-1, None])
    # An end of both tokenizers stands twice; only its first copy closes an overlap. Shares are stitched at their borders.
    end = shares >> 1
    twin = np.zeros(shares.shape, bool)
    twin[:, 1:] = end[:, 1:] == end[:, :-1]
    twin[1:, 0] = end[1:, 0] == end[:-1, -1]
    before_a, before_b, twin = (x.ravel()[:total] for x in (before_a, before_b, twin))
    return before_a[~twin], before_b[~twin], np.append(twin[1:], False)[~twin]


@functools.cache
def signed_ids(first: int, second: int) -> pa.StringArray:
    """Ids as text with the sign that follows them: , or | after the first tokenizer's, , or ; or nothing after the second's."""
    return pa.array([f"{i}{sign}" for size, signs in ((first, (",", "|")), (second, (",", ";", ""))) for sign in signs for i in range(size)])


def group_texts(ids: list[np.ndarray], text_of: list[np.ndarray], closes: list[np.ndarray], sizes: list[int], texts: int) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``closes`` marks tokens that end a group."""
    if not len(ids[0]):
        return pa.array([""] * texts)
    last = np.diff(text_of[1], append=-1) != 0
    code = np.concatenate([ids[0] + sizes[0] * closes[0], ids[1] + 2 * sizes[0] + sizes[1] * (closes[1] + last)])
    group = [np.cumsum(c) - c for c in closes]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    taken = signed_ids(*sizes).take(pa.array(code[order]))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[:len(taken) + 1]
    count = sum(np.bincount(t, minlength=texts) for t in text_of)
    return pa.StringArray.from_buffers(texts, pa.py_buffer(ends[np.cumsum([0, *count])].copy()), taken.buffers()[2])


def aligned(texts: pa.StringArray, pair: Pair) -> list[pa.Array]:
    """For each text the numbers of tokens, groups and links, the groups, and its distinct linked pairs with how often each occurs."""
    tokens = pair.tokens(texts)
    ids, per_text = [t[0] for t in tokens], [t[1] for t in tokens]
    text_of = [np.repeat(np.arange(len(texts)), n) for n in per_text]
    ends = [np.cumsum(store.lengths[i]) for store, i in zip(pair.stores, ids)]
    a, b, common = overlaps(*ends)
    links, groups = (np.bincount(text_of[0][i], minlength=len(texts)) for i in (a, a[common]))
    closes = [np.zeros(len(i), np.int64) for i in ids]
    closes[0][a[common]] = closes[1][b[common]] = 1
    shown = group_texts(ids, text_of, closes, [len(store.bytes) for store in pair.stores], len(texts))
    code = (text_of[0][a] << ID_BITS | ids[0][a]) << ID_BITS | ids[1][b]
    code, times = np.unique(code, return_counts=True)
    offsets = pa.array(np.searchsorted(code, np.arange(len(texts) + 1) << 2 * ID_BITS), pa.int32())
    return [*map(pa.array, (*per_text, groups, links)), shown,
            pa.ListArray.from_arrays(offsets, pa.array(code & (1 << 2 * ID_BITS) - 1)),
            pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))]


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times for every row.

    ``folder`` holds both tokenizer files on the workers, by default the one
    that TOKENIZER_DIR names there. groups lists the ids of tokens that end
    together, as ``a1,a2|b1;a3|b2,b3``. pairs holds each distinct linked pair
    as a number, times how often it occurs in the text. A text that is null or
    empty, or whose bytes a tokenizer changes, has no tokens. A very long text
    is aligned as a whole in one task. Rows that repeat each give a row; an
    empty table gives an empty result; other columns are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(folder)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            start = 0
            while start < len(texts):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *aligned(texts.slice(start, stop - start), pair)], names)
                start = stop

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        task, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def count_links(found: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Adds n_best and count_sum to rows with pairs and times, and drops those two.

    A pair's count is the number of rows that hold it. n_best counts links
    whose pair has its first token's highest count, count_sum adds up the
    counts of all links. ``found`` is read twice and should be a stored table.
    """
    spark = found.sparkSession
    folder = run_dir(spark, "token-links")
    found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("pairs")).orderBy(F.desc("bits")).collect()
    total = np.cumsum([0] + [r["pairs"] for r in sizes])
    least = next((2 ** r["bits"] for r, t in zip(sizes, total[1:]) if t > sent_pairs), 1)
    frequent = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    # One row per id of the first tokenizer, whatever the corpus.
    best = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("n").alias("n")).toArrow()
    highest = np.zeros(int(pc.max(best["a"]).as_py() or 0) + 1, np.int64)
    highest[best["a"].to_numpy()] = best["n"].to_numpy()
    sent = spark.sparkContext.broadcast((frequent["pair"].to_numpy(), frequent["n"].to_numpy(), highest))

    def sums(pairs: np.ndarray, times: np.ndarray, n: np.ndarray, row: np.ndarray, rows: int) -> list[pa.Array]:
        top = sent.value[2][pairs >> ID_BITS] == n
        return [pa.array(np.bincount(row, x, rows).astype(np.int64)) for x in (times * top, times * n)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, _ = sent.value
        for batch in batches:
            lists, often = batch["pairs"], batch["times"].flatten().to_numpy()
            pairs, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(often[~found])], ["pair", "times"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=len(size)))]), pa.int32())
            others = [batch[c] for c in batch.schema.names if c not in ("pairs", "times")]
            at = at[found]
            yield pa.RecordBatch.from_arrays([*others, *sums(pairs[found], often[found], n[at] if len(at) else at, row[found], len(size)),
                                              pa.ListArray.from_arrays(offsets, rare)], kept.names + ["n_best", "count_sum", "rare"])

    kept = found.drop("pairs", "times").schema
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    scored = found.mapInArrow(task, f"{kind}, n_best long, count_sum long, rare array<struct<pair:long,times:int>>")
    if least == 1:
        return scored.drop("rare")
    folder = run_dir(spark, "token-links")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    top = spark.createDataFrame(best).withColumnRenamed("n", "highest")
    rest = (scored.select("row", F.inline("rare")).join(counts.where(F.col("n") < least), "pair")
            .withColumn("a", F.shiftright("pair", ID_BITS)).join(F.broadcast(top), "a")
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return (scored.join(rest, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).drop("row", "rare", "more_best", "more_sum"))


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, groups and links under both tokenizers, with how common its links are in the corpus."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = align(read_table(spark, folder, "documents")).withColumn("groups_sha256", groups).drop("groups")
    stored = run_dir(spark, "token-alignment")
    found.write.parquet(stored)
    return count_links(spark.read.parquet(stored)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
