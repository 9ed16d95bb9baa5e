"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint's 64 bits form 32 segments of two bits. The vector of the
segments' bit counts is an embedding whose Manhattan distance never exceeds
the bit distance. Vectors within distance k must agree fully on m - k of m
groups of coordinates, so each fingerprint enters one grid cell per choice of
m - k groups, and only fingerprints of one cell are compared: first by the
Manhattan bound, then bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, read_table, values
from blotter.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PAIRED = 0x5555555555555555
CROWDED = 4096
# Fingerprints that a cell should hold on average, at most.
CELL_ROWS = 64
FOLD_PAIRS = 200_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: a bit is set when over half of the shingle hashes set it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:len(tokens) - words + 1].tolist()
    digest, total, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(starts)
    stops = (ends[words - 1:] - 1).tolist()
    for at in range(0, n, 65536):
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[at:at + 65536], stops[at:at + 65536])),
                             np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > n, bitorder="little").view("<u8")[0])


def text_digest(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, digest) per input row, both as signed 64-bit numbers; null text counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), text_digest(F.col(text_col)).alias("digest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = np.fromiter((fingerprint(t, words) for t in values(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(got.view(np.int64)), batch.column(2)],
                                             ["doc_id", "fingerprint", "digest"])

    return rows.mapInArrow(run, "doc_id long, fingerprint long, digest long")


def choices(max_bits: int, groups: int) -> list[int]:
    """Bit masks of every choice of ``groups`` - ``max_bits`` out of ``groups`` runs of segments."""
    bounds = [round(i * 32 / groups) for i in range(groups + 1)]
    runs = [((1 << 2 * b) - 1) ^ ((1 << 2 * a) - 1) for a, b in itertools.pairwise(bounds)]
    return [sum(c) for c in itertools.combinations(runs, groups - max_bits)]


def embed(bits: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments, packed two bits each."""
    return (bits & np.uint64(PAIRED)) + ((bits >> np.uint64(1)) & np.uint64(PAIRED))


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed segment counts, each from 0 to 2."""
    apart = a ^ b
    low, high = apart & np.uint64(PAIRED), (apart >> np.uint64(1)) & np.uint64(PAIRED)
    return np.bitwise_count(low) + 2 * np.bitwise_count(high & ~low)


class Labels:
    """The smallest linked position per position, folded in from arrays of pairs."""

    def __init__(self, n: int) -> None:
        self.low, self.held, self.size = np.arange(n), [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.held.append((a, b))
        self.size += len(a)
        if self.size >= FOLD_PAIRS:
            self.fold()

    def fold(self) -> np.ndarray:
        if self.held:
            a, b = (np.concatenate(x) for x in zip(*self.held))
            self.held, self.size = [], 0
            while len(a):
                a, b = self.low[a], self.low[b]
                open_ = a != b
                a, b = a[open_], b[open_]
                np.minimum.at(self.low, np.maximum(a, b), np.minimum(a, b))
                while (nearer := self.low[self.low]).tobytes() != self.low.tobytes():
                    self.low = nearer
        return self.low


def compare(cell: np.ndarray, at: np.ndarray, bits: np.ndarray, max_bits: int, labels: Labels, crowded: int) -> None:
    """Link positions ``at`` of equal ``cell`` (sorted) whose fingerprints differ in at most ``max_bits`` bits."""
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    sizes = np.diff(np.append(starts, len(cell)))
    if crowded:
        # A crowded cell is cut again by exact bits, under the same rule for agreeing groups.
        for start, size in zip(starts[sizes > crowded], sizes[sizes > crowded]):
            inside = at[start:start + size]
            for mask in choices(max_bits, max_bits + 2):
                part = bits[inside] & np.uint64(mask)
                order = np.argsort(part, kind="stable")
                compare(part[order], inside[order], bits, max_bits, labels, 0)
        small = np.repeat(sizes <= crowded, sizes)
        cell, at = cell[small], at[small]
    packed, own = embed(bits[at]), bits[at]
    left = np.arange(len(cell))
    for shift in itertools.count(1):
        left = left[left + shift < len(cell)]
        left = left[cell[left] == cell[left + shift]]
        if not len(left):
            return
        near = left[manhattan(packed[left], packed[left + shift]) <= max_bits]
        near = near[np.bitwise_count(own[near] ^ own[near + shift]) <= max_bits]
        if len(near):
            labels.add(at[near], at[near + shift])


def groups_for(fingerprints: int, max_bits: int) -> int:
    """So many segment groups that a cell holds few of the fingerprints, whatever their number."""
    return next(g for g in itertools.count(max_bits + 2) if fingerprints <= CELL_ROWS * 2 ** (48 * (g - max_bits) / g))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, groups: int | None = None) -> DataFrame:
    """Edges (a, b) that connect, directly or over others, all fingerprints within ``max_bits`` bits.

    ``distinct`` holds (doc_id, fingerprint), each fingerprint once. More
    ``groups`` mean more cells per fingerprint and fewer fingerprints per cell;
    the links are the same for any number above ``max_bits``.
    """
    masks = choices(max_bits, groups or groups_for(distinct.count(), max_bits))
    # Bit counts per segment as in embed(), by bit operations, which cannot overflow a signed number.
    low, high = F.col("fingerprint").bitwiseAND(F.lit(PAIRED)), F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(PAIRED))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = (distinct.withColumn("counts", counts)
             .select("doc_id", "fingerprint", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in signed]))
                     .alias("choice", "part"))
             .select(F.xxhash64("choice", "part").alias("cell"), "doc_id", "fingerprint")
             .repartition("cell").sortWithinPartitions("cell"))

    def edges(cell: np.ndarray, ids: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        labels = Labels(len(ids))
        compare(cell, np.arange(len(ids)), bits, max_bits, labels, CROWDED)
        low = labels.fold()
        linked = np.flatnonzero(low != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[low[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)]
            if not len(held[0]):
                continue
            # The last cell may go on in the next batch.
            whole = np.searchsorted(held[0], held[0][-1])
            if whole:
                yield edges(held[0][:whole], held[1][:whole], held[2][:whole].view(np.uint64))
                held = [x[whole:] for x in held]
        if len(held[0]):
            yield edges(held[0], held[1], held[2].view(np.uint64))

    return cells.mapInArrow(run, "a long, b long")


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, first) per distinct fingerprint.

    ``component`` is the smallest fingerprint it is linked to. ``first`` describes
    its row of the smallest id, null last: no_id, doc_id, digest and the number
    of rows alike. Fingerprints are linked as such, since ids may be null or shared.
    """
    distinct = cut(prints.groupBy("fingerprint", "doc_id", "digest").agg(F.count("*").alias("n")).groupBy("fingerprint")
                   .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest", "n")).alias("first")))
    found = connected_components(fingerprint_links(distinct.select(F.col("fingerprint").alias("doc_id"), "fingerprint"), max_bits))
    return (distinct.join(found, distinct["fingerprint"] == found["node"], "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: doc_id, fingerprint, component_id, the smallest id its fingerprint is linked to.

    Equal fingerprints are linked, and so are those that differ in at most
    ``max_bits`` bits; links chain. Texts without words share fingerprint zero
    and are linked like any other. A null text counts as empty. A row whose id
    is null gets its fingerprint's group. Repeated rows each give a row; an
    empty table gives an empty result; other columns are ignored.
    """
    prints = cut(fingerprints(docs, id_col, text_col, words))
    linked = cut(linked_fingerprints(prints, max_bits))
    lowest = linked.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    groups = linked.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The input's rows and columns, with one row left of each group: that of the smallest id.

    Of a group's rows that share that id, any one stays. A row whose id is null
    stays only where no row of its group has an id. Rows that share an id, null
    too, but no group are decided apart.
    """
    linked = linked_fingerprints(cut(fingerprints(docs, id_col, text_col, words)), max_bits)
    keep = cut(linked.groupBy("component").agg(F.min("first").alias("first"))
               .select(F.col("first.doc_id").alias("__keep_id"), F.col("first.digest").alias("__keep_digest"), F.col("first.n").alias("__rows")))
    same = docs[id_col].cast("long").eqNullSafe(keep["__keep_id"]) & (text_digest(docs[text_col]) == keep["__keep_digest"])
    kept = docs.join(keep, same, "left_semi")
    if keep.where("__rows > 1").isEmpty():
        return kept
    return kept.withColumn("__digest", text_digest(F.col(text_col))).dropDuplicates([id_col, "__digest"]).drop("__digest")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its fingerprint in hexadecimal and the smallest document of its group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
