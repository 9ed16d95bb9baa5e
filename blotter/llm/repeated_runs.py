"""Stretches of text that repeat with a fixed period, and the text without the repeats.

A run is a stretch of words in which each word equals the one a period before
it, at least MIN_REPEATS periods and MIN_WORDS words long, that no neighbouring
word extends. Runs of period p are looked for from places 2p words apart, so a
text of n words needs about n log n comparisons of two places. How far two
places go on alike is answered from a sample: only suffixes at places whose
number modulo SPAN lies in COVER are sorted. For any two places, at most
SPAN - 1 steps lead both to such places at once, so a few words are compared
and the rest is the smallest common prefix between two sorted neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
# Every number below SPAN is the difference of two members of COVER, modulo SPAN.
SPAN = 13
COVER = np.array([0, 1, 3, 9])
# Short texts are searched together, up to so many words at once; a longer text is searched on its own.
GROUP_WORDS = 200_000
PROBES = 2_000_000

SAMPLED = np.isin(np.arange(SPAN), COVER)
PLACE = np.cumsum(SAMPLED) - 1
STEPS = np.array([[next(d for d in range(SPAN) if SAMPLED[(a + d) % SPAN] and SAMPLED[(b + d) % SPAN])
                   for b in range(SPAN)] for a in range(SPAN)])


def slot(place: np.ndarray) -> np.ndarray:
    """The number of a sampled place among all sampled places."""
    return place // SPAN * len(COVER) + PLACE[place % SPAN]


class Extensions:
    """How many words two places of one text have in common from there on.

    ``words`` numbers the words from 1, with a 0 after each text; ``first``
    holds where each text begins.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        self.words = np.concatenate([words, np.zeros(SPAN, words.dtype)])
        places = np.flatnonzero(SAMPLED[np.arange(len(words)) % SPAN])
        self.rank, levels = self.sort(places, first)
        order = np.empty_like(places)
        order[self.rank] = places
        shared = self.common(order[:-1], order[1:], levels)
        self.lowest = [np.concatenate([[0], shared])]
        while 2 << len(self.lowest) - 1 <= len(places):
            below, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(below[:-half], below[half:]))

    def sort(self, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ranks of the sampled suffixes, texts apart; and the ranks by their first SPAN, 2 SPAN, 4 SPAN ... words."""
        rank = np.searchsorted(places, first[np.searchsorted(first, places, "right") - 1])
        bits = int(self.words.max()).bit_length()
        at_once = max(1, (63 - len(places).bit_length()) // max(1, bits))
        tied = np.arange(len(places))
        for start in range(0, SPAN, at_once):
            key = rank[tied]
            for offset in range(start, min(start + at_once, SPAN)):
                key = key << bits | self.words[places[tied] + offset]
            tied = self.refine(rank, tied, key)
        levels = [rank.copy()]
        step = len(COVER)
        while len(tied):
            # Suffixes still tied go on within their text for all words compared so far.
            tied = self.refine(rank, tied, rank[tied] * (len(places) + 1) + rank[tied + step])
            levels.append(rank.copy())
            step *= 2
        return rank, levels

    @staticmethod
    def refine(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Rank tied suffixes by ``key``, which begins with their rank so far; returns those still tied."""
        if not len(tied):
            return tied
        order = np.argsort(key, kind="stable")
        key, who = key[order], tied[order]
        before, index = rank[who], np.arange(len(who))
        group = np.concatenate([[True], before[1:] != before[:-1]])
        apart = np.concatenate([[True], key[1:] != key[:-1]])
        rank[who] = before + np.maximum.accumulate(index * apart) - np.maximum.accumulate(index * group)
        return who[~(apart & np.concatenate([apart[1:], [True]]))]

    def common(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of sampled places, by ranks over ever fewer words and then word by word."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ranks, reach = levels[level], SPAN << level
            x, y = slot(a + length), slot(b + length)
            inside = np.maximum(x, y) < len(ranks)
            length[inside] += reach * (ranks[x[inside]] == ranks[y[inside]])
        live = np.arange(len(a))
        for _ in range(SPAN):
            x = self.words[a[live] + length[live]]
            live = live[(x == self.words[b[live] + length[live]]) & (x > 0)]
            length[live] += 1
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from places ``a`` and later places ``b`` of the same texts."""
        steps, length = STEPS[a % SPAN, b % SPAN], np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        for done in range(SPAN):
            live = live[steps[live] > done]
            live = live[self.words[a[live] + done] == self.words[b[live] + done]]
            length[live] += 1
        met = np.flatnonzero(length == steps)
        x, y = self.rank[slot(a[met] + steps[met])], self.rank[slot(b[met] + steps[met])]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for n in np.unique(level):
            of, row = level == n, self.lowest[n]
            length[met[of]] += np.minimum(row[low[of]], row[high[of] - (1 << int(n))])
        return length


def find_runs(words: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows (start, length, period), in order, of all runs in texts that begin at ``first`` and have ``size`` words.

    ``words`` numbers the words from 1, with a 0 after each text.
    """
    periods = size // MIN_REPEATS
    if not periods.any():
        return np.zeros((0, 3), np.int64)
    same = Extensions(words, first)
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    probes = -((period - size[text]) // (2 * period))
    ends, found, start = np.cumsum(probes), [], 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(ends, PROBES + ends[start] - probes[start], "right")))
        count = probes[start:stop]
        p, begin = np.repeat(period[start:stop], count), np.repeat(first[text[start:stop]], count)
        at = begin + 2 * p * (np.arange(len(p)) - np.repeat(np.cumsum(count) - count, count))
        start = stop
        for test in (lambda a, p, b: words[a] == words[a + p],
                     lambda a, p, b: same(a, a + p) > p,
                     # Where the place before lies in the same run, the run was found from there.
                     lambda a, p, b: (a < b + 2 * p) | (same(np.maximum(a - 2 * p, b), np.maximum(a - 2 * p, b) + p) < 2 * p)):
            keep = test(at, p, begin)
            at, p, begin = at[keep], p[keep], begin[keep]
        low, high = np.zeros_like(at), np.minimum(2 * p - 1, at - begin)
        while (low < high).any():
            middle = (low + high + 1) // 2
            alike = same(at - middle, at - middle + p) >= middle
            low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
        found.append(np.stack([at - low, low + same(at, at + p) + p, p], 1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats with multiples of its period; the smallest counts.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[:len(runs)]]
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs, and its words without the repeats, joined by spaces."""
    size = np.array([len(t) for t in texts])
    first = np.cumsum(size + 1) - size - 1
    words = np.zeros(int((size + 1).sum()), np.int64)
    inside = np.ones(len(words), bool)
    inside[first + size] = False
    words[inside] = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy() + 1
    runs = find_runs(words, first, size)
    bounds = np.searchsorted(runs[:, 0], np.append(first, len(words)))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    own, kept = [], []
    for i, text in enumerate(texts):
        mine = runs[bounds[i]:bounds[i + 1]] - [first[i], 0, 0]
        own.append(mine)
        if len(mine):
            text = [text[j] for j in np.flatnonzero(~repeated[first[i]:first[i] + size[i]])]
        kept.append(b" ".join(text))
    return own, kept


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start, then period) and collapsed_text for every row.

    Words are separated by blanks, tabs and line breaks and numbered from 0.
    collapsed_text leaves out each run's words after its first period. A null
    or empty text has no words and no runs. A very long text is searched as a
    whole in one task, with memory in proportion to its length. Rows that
    repeat each give a row; an empty table gives an empty result; other
    columns are ignored, whatever their names.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, kept = search(texts)
        offsets = pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32())
        flat = [pa.array(c) for c in np.concatenate(runs).T.copy()]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
             pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(flat, fields=list(run))),
             pa.array(kept, pa.binary()).view(pa.string())], ["doc_id", "n_words", "runs", "collapsed_text"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, waiting = [], [], 0
            for i, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids.append(i.as_py())
                texts.append((text.as_py() or b"").split())
                waiting += len(texts[-1]) + 1
                if waiting >= GROUP_WORDS:
                    yield rows(ids, texts)
                    ids, texts, waiting = [], [], 0
            if ids:
                yield rows(ids, texts)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        task, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the text without repeats.

    Of equally long runs the one that starts first counts, then that of the
    smaller period. exponent_milli is the length in thousandths of a period.
    """
    found = repeated_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
