"""Packing tokenised documents into fixed windows with almost no padding.

Documents are cut into full windows and a remainder. Only the histogram of
piece lengths goes to the planner, so planning costs the same for any corpus:
combinations of up to three lengths that fill a window exactly are listed,
non-negative least squares finds how often to repeat each, the counts are
rounded, and a greedy pass packs what is left over. Leftovers that fit nowhere
are cut at powers of two, which tile windows without gaps. The plan says for
every piece length which ranks go where, and pieces look up their place by
their rank among pieces of the same length.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tiktoken import Encoding
from tokenizers import Tokenizer

from blotter.llm.common import cut, read_table, values

WINDOW = 2048
END = 1
TOKENIZER = "word_bpe_49k.json"
MAX_GAP = 16
MIDDLES = 16
ROUNDS = 300
SALTS = 64
KNOWN_WORDS = 400_000
TEXTS = 256
# Strings that the tokeniser treats in their own way: special tokens, and signs that Python but not the tokeniser takes for white space.
ODD = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
# Letters, then signs: the tokeniser splits such a word into at most these two parts.
SIGNS = ".,;:!?|&%*#$"
SIMPLE = f"^[A-Za-zÀ-ÖØ-öø-ÿ]*[{SIGNS}]*$"
IS_SIGN = np.isin(np.arange(256), np.frombuffer(SIGNS.encode(), np.uint8))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def fast_encoding(vocabulary: dict[str, int]) -> Encoding:
    """The same merges by ids, which count up in the order of merging; a zero byte stands for the end of a word."""
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): i
             for token, i in vocabulary.items() if not token.startswith("<|")}
    return Encoding("words", pat_str="[^\0 ]+\0", mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids as little-endian 32-bit numbers; remembers recent words, which the tokeniser treats one by one."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.fast = fast_encoding(vocabulary)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids; new words of all texts are encoded together."""
        odd = [any(sign in text for sign in ODD) for text in texts]
        split = [[] if o else text.split() for o, text in zip(odd, texts)]
        if new := set().union(*split).difference(self.known):
            if len(self.known) > KNOWN_WORDS:
                self.known, self.older, new = {}, self.known, set().union(*split)
            self.known.update((w, self.older[w]) for w in new if w in self.older)
            self.learn(list(new.difference(self.known)))
        for text, words, o in zip(texts, split, odd):
            if o:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        """Encode words, simple ones all at once; tokens that end a part of a word tell where to cut."""
        is_simple = pc.match_substring_regex(pa.array(words, pa.string()), SIMPLE).to_pylist()
        simple = [w for w, s in zip(words, is_simple) if s]
        others = [w for w, s in zip(words, is_simple) if not s]
        if simple:
            letters = np.frombuffer((" ".join(simple).lower() + " ").encode(), np.uint8)
            blank, sign = letters == 32, IS_SIGN[letters]
            # A part ends before each blank, and where signs follow letters.
            ends, seams = np.flatnonzero(blank), np.flatnonzero(sign[1:] & ~sign[:-1] & ~blank[:-1]) + 1
            marked = np.insert(letters, np.concatenate([ends, seams]), 0).tobytes().decode()
            parts = 1 + np.bincount(np.searchsorted(ends, seams), minlength=len(simple))
            ids = self.fast.encode_to_numpy(marked, disallowed_special=()).astype("<u4")
            stops = (4 * (np.flatnonzero(self.ends[ids])[np.cumsum(parts) - 1] + 1)).tolist()
            data = ids.tobytes()
            self.known.update((w, data[start:stop]) for w, start, stop in zip(simple, [0, *stops], stops))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found))


@functools.cache
def encoder(path: str | None) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def powers(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                 window: int = WINDOW) -> DataFrame:
    """Full windows and the remainder of each document's ids, which end with the id END.

    ``tokenizer`` is the path of a tokeniser file on the workers, by default
    one in the folder that TOKENIZER_DIR names there. A null text counts as empty. part_crcs
    holds the CRC-32 of each power-of-two part of the piece.
    """
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            rows, texts = [], (text.decode("utf-8", "replace") for text in values(batch.column(1)))
            encoded = itertools.chain.from_iterable(map(encode, iter(lambda: list(itertools.islice(texts, TEXTS)), [])))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                data = ids + end
                for start in range(0, len(data), 4 * window):
                    piece, parts, at = memoryview(data)[start:start + 4 * window], [], 0
                    for size in powers(len(piece) // 4):
                        parts.append(zlib.crc32(piece[at:at + 4 * size]))
                        at += 4 * size
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4, parts))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part_crcs"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part_crcs array<long>")


def combinations(window: int) -> np.ndarray:
    """Rows of three lengths, 0 for none, that add up to ``window``; middle lengths of triples lie on a coarse grid."""
    pairs = [(window - b, b, 0) for b in range(1, window // 2 + 1)]
    step = max(1, window // (2 * MIDDLES))
    triples = {tuple(sorted((a, b, window - a - b), reverse=True))
               for b in range(step, window // 2 + 1, step) for a in range(1, window - b)}
    return np.array([(window, 0, 0), *pairs, *sorted(triples)])


def repeat_counts(lengths: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares, by multiplicative steps, of how often to repeat each combination."""
    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(lengths[:, i], x, len(histogram)) for i in range(3))
        total[0] = 0
        return total

    aim = histogram[lengths].sum(axis=1)
    x = aim / max(1, len(lengths))
    for _ in range(ROUNDS):
        x *= aim / np.maximum(used(x)[lengths].sum(axis=1), 1e-12)
    return x


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> tuple[list[tuple], int, int]:
    """Where pieces go, from the number of pieces per length (index 0 unused).

    Returns entries (length, low, high, part, part_start, part_length, base,
    stride), and the first position and the size of the tail. The piece of rank r, low <= r < high,
    lies at position base + (r - low) * stride, and position p is offset
    p % window of sequence p // window. part is -1 for whole pieces. The tail
    after the last full window consists of sequences of power-of-two sizes.
    """
    left, taken = histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
    left[0] = 0
    entries: list[tuple] = []
    at = 0

    def place(pattern: list[int], times: int) -> None:
        nonlocal at
        offset = 0
        for length in pattern:
            entries.append((length, int(taken[length]), int(taken[length]) + times, -1, 0, length, at * window + offset, window))
            taken[length] += times
            left[length] -= times
            offset += length
        at += times

    choices = combinations(window)
    counts = repeat_counts(choices, left.astype(float))
    for i in np.argsort(-counts, kind="stable"):
        pattern = [int(x) for x in choices[i] if x]
        times = min(int(np.ceil(counts[i])), *(int(left[x]) // pattern.count(x) for x in pattern), 1 << 62)
        if times > 0:
            place(pattern, times)
    to_cut: list[tuple[int, int, int]] = []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        pattern, gap, rest = [longest], window - longest, left.copy()
        rest[longest] -= 1
        while gap > 0 and len(fits := np.flatnonzero(rest[:gap + 1])):
            pattern.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap <= MAX_GAP:
            place(pattern, min(int(left[x]) // pattern.count(x) for x in set(pattern)))
        else:
            times = int(left[longest])
            to_cut.append((longest, int(taken[longest]), times))
            taken[longest] += times
            left[longest] = 0
    parts = []
    for length, low, times in to_cut:
        start = 0
        for number, size in enumerate(powers(length)):
            parts.append((size, length, low, times, number, start))
            start += size
    position = tail = at * window
    for size, length, low, times, number, start in sorted(parts, key=lambda p: -p[0]):
        entries.append((length, low, low + times, number, start, size, position, size))
        position += size * times
    tail += (position - tail) // window * window
    return entries, tail, position - tail


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give each piece, or each part of one that was cut, its sequence and offset.

    ``pieces`` comes from token_pieces. Rows that repeat are packed each on
    their own; an empty table gives an empty result.
    """
    pieces = cut(pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS))))
    sizes = cut(pieces.groupBy("length", "salt").agg(F.count("*").alias("n")))
    histogram = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    entries, tail, rest = plan_windows(histogram, window)
    schema = "length long, low long, high long, part long, part_start long, part_length long, base long, stride long"
    plan = pieces.sparkSession.createDataFrame(entries, schema)
    before = sizes.select("length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before"))
    ranked = (pieces.withColumn("at", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start")))
              .join(F.broadcast(before), ["length", "salt"]).withColumn("rank", F.col("before") + F.col("at") - 1))
    # Both small tables are bounded by the window's length, whatever the corpus.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    place = F.col("base") + (F.col("rank") - F.col("low")) * F.col("stride")
    ends = np.cumsum([0, *powers(rest)])[:-1].tolist() if rest else [0]
    in_tail = F.col("place") - F.lit(tail)
    number, begin = F.lit(0), F.lit(0)
    for end in ends[1:]:
        number = number + (in_tail >= end).cast("int")
        begin = F.when(in_tail >= end, F.lit(end)).otherwise(begin)
    sequence, offset = F.floor(F.col("place") / window), F.col("place") % window
    return placed.withColumn("place", place).select(
        "doc_id", (F.col("start") + F.col("part_start")).alias("start"), F.col("part_length").alias("length"),
        F.when(F.col("part") < 0, F.col("ids_crc32")).otherwise(F.get("part_crcs", F.col("part").cast("int"))).alias("ids_crc32"),
        "doc_tokens", F.when(in_tail < 0, sequence).otherwise(F.lit(tail // window) + number).cast("long").alias("sequence_id"),
        F.when(in_tail < 0, offset).otherwise(in_tail - begin).cast("long").alias("offset"))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(token_pieces(read_table(spark, folder, "documents")))
