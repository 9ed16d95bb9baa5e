"""Documents that hold passages of benchmark items, also slightly changed ones.

A passage counts as an item's when at most a fifth of the item's words were
inserted, removed or replaced. Windows of an item's size are taken wherever a
document repeats three successive words of the item; at these edit rates the
windows cannot miss a match, since the unchanged words always leave such a run.
The CGK random walk turns each window and item into strings whose Hamming
distance follows their edit distance. Sampled positions of several such walks
must agree in at least one walk, and the survivors are verified by exact edit
distance.

Text written without spaces counts each character as a word. Items too short
for a changed copy to mean anything are found as exact copies, by a trie.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_table, values

MAX_EDIT_SHARE = 0.2
MIN_WORDS = 6
RUN = 3
WALKS = 32
SAMPLED = 2
ITEMS_PER_PASS = 20_000
DOCS_AT_ONCE = 512
CELLS_AT_ONCE = 4_000_000
SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# In UTF-8: East Asian and full-width signs, then characters of scripts without spaces (Thai, Lao, Tibetan, Burmese,
# Khmer, Chinese, Japanese).
WIDE_SIGNS = re.compile(rb"\xe3\x80[\x80-\x84\x88-\xa0\xb0]|\xe3\x83\xbb|\xef\xbc[\x81-\x8f\x9a-\xa0\xbb-\xbf]|\xef\xbd[\x80\x9b-\xa5]")
UNSPACED = re.compile(rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}|"
                      rb"\xef(?:[\xa4-\xab][\x80-\xbf]|\xbd[\xa6-\xbf]|\xbe[\x80-\x9f])|\xf0[\xa0-\xb3][\x80-\xbf]{2}")


# Where a line or sentence ends, full-width signs included.
SENTENCE_END = re.compile("[\n\r.!?]|。|！|？".encode())


def words(text: bytes) -> list[bytes]:
    """Words in lower case; signs separate them, and each character of a script without spaces is one."""
    text = text.lower().translate(SIGNS)
    if not text.isascii():
        text = UNSPACED.sub(rb" \g<0> ", WIDE_SIGNS.sub(b" ", text))
    return text.split()


def walk(symbols: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Sampled symbols of WALKS CGK embeddings of each window, as (walk, sample, window).

    Every step copies the symbol under the pointer, then moves on or stays by a
    random bit that depends on the step and the symbol alone, so that walks of
    similar strings fall into step again after an edit. Past its end a window reads 0.
    """
    rng = np.random.default_rng(11)
    at_share = np.sort(rng.random((WALKS, SAMPLED)), axis=1)
    seeds = rng.integers(1, 1 << 62, (WALKS, 1), np.uint64)
    sampled = (at_share[:, :, None] * (2 * length)[None, None, :]).astype(np.int64)
    at = np.repeat(start[None, :], WALKS, axis=0)
    out = np.zeros(sampled.shape, np.int64)
    stop = np.minimum(end, start + length)[None, :]
    for step in range(int(sampled.max(initial=-1)) + 1):
        symbol = np.where(at < stop, symbols[np.minimum(at, len(symbols) - 1)], 0)
        here = sampled == step
        if here.any():
            out = np.where(here, symbol[:, None, :], out)
        mixed = (symbol.astype(np.uint64) + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))) ^ seeds
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        at = at + ((mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(63)).astype(np.int64)
    return out


def fewest_edits(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least edit distance between ``item`` and any part of each row of ``texts``."""
    columns = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), len(columns)), np.int64)
    for i, symbol in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != symbol))
        row = np.minimum.accumulate(new - columns, axis=1) + columns
    return row.min(axis=1)


@dataclass
class Items:
    """Benchmark items as numbers: their words, runs of RUN words, and sampled walks."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    runs: np.ndarray
    run_item: np.ndarray
    run_at: np.ndarray
    samples: np.ndarray
    # Trie of the items under MIN_WORDS words: sorted steps (node and next word), where they lead, and the items that end there.
    steps: np.ndarray
    leads: np.ndarray
    ended: dict[int, list[int]]

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        """One number per run of RUN known words, -1 where a word is unknown."""
        base, parts = len(self.vocabulary) + 1, [symbols[i:len(symbols) - RUN + 1 + i] for i in range(RUN)]
        code = np.zeros(max(0, len(symbols) - RUN + 1), np.int64)
        for part in parts:
            code = code * base + part
        return np.where(np.logical_and.reduce([p > 0 for p in parts]), code, -1) if len(code) else code


def short_items(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
    trie: dict[int, int] = {}
    ended: dict[int, list[int]] = {}
    for i in np.flatnonzero(lengths < MIN_WORDS).tolist():
        node = 0
        for symbol in symbols[starts[i]:starts[i] + lengths[i]].tolist():
            node = trie.setdefault(node * base + symbol, len(trie) + 1)
        ended.setdefault(node, []).append(i)
    steps = np.array(sorted(trie), np.int64)
    return steps, np.array([trie[s] for s in steps.tolist()], np.int64), ended


def exact_copies(symbols: np.ndarray, stops: np.ndarray, items: Items) -> Iterator[tuple[int, int]]:
    """(place, item) of each copy of a short item; ``stops`` holds the end of the text at each place."""
    at, node = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
    for depth in range(MIN_WORDS - 1 if len(items.steps) else 0):
        inside = at + depth < stops[at]
        at, node = at[inside], node[inside]
        step = node * (len(items.vocabulary) + 1) + symbols[at + depth]
        place = np.minimum(np.searchsorted(items.steps, step), len(items.steps) - 1)
        known = items.steps[place] == step
        at, node = at[known], items.leads[place[known]]
        for a, n in zip(at.tolist(), node.tolist()):
            yield from ((a, i) for i in items.ended.get(n, ()))


def index_items(rows: list[tuple[int, list[bytes]]]) -> Items:
    vocabulary: dict[bytes, int] = {}
    symbols = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for _, ws in rows for w in ws], np.int64)
    lengths = np.array([len(ws) for _, ws in rows], np.int64)
    starts = np.cumsum(lengths) - lengths
    items = Items([i for i, _ in rows], vocabulary, symbols, starts, lengths, *[np.empty(0, np.int64)] * 3,
                  walk(symbols, starts, starts + lengths, lengths), *short_items(symbols, starts, lengths, len(vocabulary) + 1))
    code = items.codes(symbols)
    item = np.repeat(np.arange(len(rows)), lengths)[:len(code)]
    at = np.arange(len(code)) - starts[item]
    inside = (at + RUN <= lengths[item]) & (lengths[item] >= MIN_WORDS)
    order = np.argsort(code[inside], kind="stable")
    items.runs, items.run_item, items.run_at = code[inside][order], item[inside][order], at[inside][order]
    return items


def matches(texts: list[bytes], items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, edits) of the closest window for each text and item that match."""
    split = [words(t) for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    ends = np.cumsum(sizes)
    known = items.vocabulary.get
    symbols = np.fromiter((known(w, 0) for ws in split for w in ws), np.int64, int(sizes.sum()))
    code = items.codes(symbols)
    hits = np.flatnonzero(code >= 0)
    low, high = np.searchsorted(items.runs, code[hits], "left"), np.searchsorted(items.runs, code[hits], "right")
    count = high - low
    hits, low, count = hits[count > 0], low[count > 0], count[count > 0]
    text = np.searchsorted(ends, hits, "right")
    posting = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    hits, text = np.repeat(hits, count), np.repeat(text, count)
    item = items.run_item[posting]
    windows = np.unique(np.column_stack([text, item, hits - items.run_at[posting]])[hits + RUN <= ends[text]], axis=0)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for at in range(0, len(windows), DOCS_AT_ONCE * 8):
        text, item, start = windows[at:at + DOCS_AT_ONCE * 8].T
        begin = ends[text] - sizes[text]
        seen = walk(symbols, np.maximum(start, begin), ends[text], items.lengths[item])
        alike = (seen == items.samples[:, :, item]).all(axis=1).any(axis=0)
        text, item, start = text[alike], item[alike], start[alike]
        order = np.argsort(item, kind="stable")
        for i, group in itertools.groupby(order, key=lambda x: item[x]):
            group = np.fromiter(group, np.int64)
            own = items.symbols[items.starts[i]:items.starts[i] + items.lengths[i]]
            slack = int(MAX_EDIT_SHARE * len(own))
            span = np.arange(-slack, len(own) + slack)
            step = max(1, CELLS_AT_ONCE // len(span))
            for part in (group[s:s + step] for s in range(0, len(group), step)):
                places = start[part][:, None] + span
                inside = (places >= (ends - sizes)[text[part]][:, None]) & (places < ends[text[part]][:, None])
                edits = fewest_edits(own, np.where(inside, symbols[np.clip(places, 0, len(symbols) - 1)], 0))
                for x in np.flatnonzero(edits <= slack):
                    t = int(text[part[x]])
                    found = (int(edits[x]), max(0, int(start[part[x]] - (ends[t] - sizes[t]))))
                    best[t, int(i)] = min(found, best.get((t, int(i)), found))
    for place, i in exact_copies(symbols, np.repeat(ends, sizes), items):
        t = int(np.searchsorted(ends, place, "right"))
        found = (0, place - int(ends[t] - sizes[t]))
        best[t, i] = min(found, best.get((t, i), found))
    for (t, i), (edits, start) in best.items():
        yield t, i, start, edits


def indexed_items(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items that have words, ITEMS_PER_PASS at a time."""
    source = ((r[0], words((r[1] or "").encode())) for r in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator())
    usable = (r for r in source if r[1])
    while part := list(itertools.islice(usable, ITEMS_PER_PASS)):
        yield index_items(part)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, first_word, item_words, edits) per document and benchmark item it holds.

    Items of fewer than MIN_WORDS words match exact copies only. Items are matched in passes of ITEMS_PER_PASS, so a benchmark of
    any size works. Null texts hold nothing; repeated rows of either table
    each give their rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, first_word long, item_words long, edits long"

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                    part = batch.slice(start, DOCS_AT_ONCE)
                    ids = part.column(0)
                    found += [(ids[t].as_py(), items.ids[i], first, int(items.lengths[i]), edits)
                              for t, i, first, edits in matches(list(values(part.column(1))), items)]
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "first_word", "item_words", "edits"])

        return rows.mapInArrow(run, schema)

    result = None
    for items in indexed_items(benchmark):
        found = search(items)
        result = found if result is None else result.unionByName(found)
    return docs.sparkSession.createDataFrame([], schema) if result is None else result


def stands_alone(text: bytes, items: Items, item: int) -> bool:
    """Whether an item makes up a whole line or sentence of a text."""
    start = items.starts[item]
    own = items.symbols[start:start + items.lengths[item]].tolist()
    return any([items.vocabulary.get(w, 0) for w in words(sentence)] == own for sentence in SENTENCE_END.split(text))


def free_of(text: Column, items: Items) -> Column:
    """True for each text that holds none of the items; short ones count only where they stand alone."""

    @F.arrow_udf("boolean")
    def free(texts: pa.Array) -> pa.Array:
        clean = np.ones(len(texts), bool)
        for start in range(0, len(texts), DOCS_AT_ONCE):
            part = list(values(texts.slice(start, DOCS_AT_ONCE)))
            clean[[start + t for t, i, *_ in matches(part, items) if items.lengths[i] >= MIN_WORDS or stands_alone(part[t], items, i)]] = False
        return pa.array(clean)

    return free(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The input's rows and columns, without rows whose text holds a benchmark item; ids play no part.

    An item of fewer than MIN_WORDS words, such as "yes", is no sign of a copied
    benchmark within a sentence; it counts only as a whole line or sentence.
    """
    for items in indexed_items(benchmark):
        docs = docs.where(free_of(F.col(text_col), items))
    return docs


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the number of edits."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
