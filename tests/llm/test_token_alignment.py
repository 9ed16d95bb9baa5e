"""Token groups and links against comparing the byte ranges of all tokens."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.token_alignment import PIECE_TOKENIZER, align, count_links, overlaps
from tests.llm.rows import documents, sentence, vocabulary

# Made-up texts with blanks, signs and strings that the tokenizers might treat in their own ways.
ODD = [None, "", "a", " ", "  ", "a  b\n\nc \n d", "it's 's\n's x", "▁x y", "<|endoftext|> <s> <unk>", "é日本 語　x\xa0y", "\x00", "tab\tx",
       "end\n", "\nstart", "\n\nstart", "a " * 700, "ﬁ", "\x1c a", "👍🏽 ok", "word " * 20_000]


class Plain:
    """Groups and links of one text from the tokenizers' own results for the whole text."""

    def __init__(self):
        folder = os.environ["TOKENIZER_DIR"]
        self.first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))

    def tokens(self, text):
        whole = (" " + text).encode()
        encoded = self.first.encode(" " + text, add_special_tokens=False)
        # A character's tokens share its range, so their bytes are told apart by their letters, one for each byte.
        a = [(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]
        b = []
        for i in self.second.encode(text):
            piece = self.second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or b"".join(p for _, p in b) != whole:
            return [], []
        return a, [(i, len(p)) for i, p in b]

    def align(self, text):
        ranges = []
        for tokens in self.tokens(text or ""):
            ends = np.cumsum([n for _, n in tokens]).tolist()
            ranges.append([(i, end - n, end) for (i, n), end in zip(tokens, ends)])
        a, b = ranges
        links = Counter((i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)) if len(a) < 2000 else None
        groups, start = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in ranges) if links is not None else "")
            start = end
        return len(a), len(b), groups, links


def test_shares_of_any_size_give_the_same_overlaps():
    rng = np.random.default_rng(8)
    for _ in range(100):
        a, b = (np.append(np.unique(rng.integers(1, 60, rng.integers(1, 40))), 60) for _ in "ab")
        a, b = np.unique(a), np.unique(b)
        plain = [(i, j, e == f) for i, e in enumerate(a) for j, f in enumerate(b)
                 if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(e, f)]
        for share in (1, 2, 7, 256):
            assert [(int(i), int(j), bool(c)) for i, j, c in zip(*overlaps(a, b, share))] == plain


@pytest.mark.parametrize("sent_pairs", [1 << 21, 50, 0])
def test_texts_and_corpus_counts(spark, scratch, sent_pairs):
    rng = random.Random(9)
    texts = ODD + [sentence(rng, vocabulary(9) + ["Don't", "x.y,z\nnew", "123", "Été"], 60) for _ in range(30)]
    rows = [(n if n % 7 else None, t) for n, t in enumerate(texts)]
    found = align(documents(spark, rows).repartition(5)).withColumn("key", F.hash("groups"))
    found.write.parquet(f"{scratch}/found")
    got = count_links(spark.read.parquet(f"{scratch}/found"), sent_pairs).collect()
    plain = Plain()
    wanted = [plain.align(t) for t in texts]
    short = [w for w in wanted if w[3] is not None]
    assert len(got) == len(texts) and len(short) == len(texts) - 1
    shown = Counter((r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for r in got if r.n_a < 2000)
    assert shown == Counter((a, b, len(groups), sum(links.values()), ";".join(groups)) for a, b, groups, links in short)
    # The long text links one pair, which the shorter texts made of single words do not change.
    [long] = [r for r in got if r.n_a >= 2000]
    repeated = plain.align("word " * 600)[3]
    counts, best = Counter(p for w in short for p in w[3]) + Counter(dict.fromkeys(repeated, 1)), defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    sums = Counter((r.groups, r.n_best, r.count_sum) for r in got if r is not long)
    assert sums == Counter((";".join(groups), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
                            sum(n * counts[p] for p, n in links.items())) for _, _, groups, links in short)


def test_empty_table(spark, scratch):
    align(documents(spark, [])).write.parquet(f"{scratch}/none")
    assert count_links(spark.read.parquet(f"{scratch}/none")).count() == 0
