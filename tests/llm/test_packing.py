"""Packed sequences hold every token once, without gaps and with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.packing import TOKENIZER, Encoder, pack, plan_windows, token_pieces
from tests.llm.rows import documents, sentence, vocabulary

ODD = [None, "", " ", "word " * 9000, "café CAFÉ it's 2024!", "<|endoftext|> special", "a\x1cb c d", "\U0001f600İΣ"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def padding(total):
    return 0 if total & (total - 1) == 0 else 2048 - total


def test_encoder_agrees_with_the_tokenizer_on_whole_texts(tokenizer_path):
    rng, encoder, plain = random.Random(2), Encoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    texts = [t or "" for t in ODD] + [sentence(rng, vocabulary(2) + ["Don't", "x.y,z", "123", "Été"], 50) for _ in range(20)]
    for text, ids in zip(texts, encoder.ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_encoder_agrees_on_every_kind_of_word(tokenizer_path):
    rng, encoder, plain = random.Random(4), Encoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    letters = "abcdefghijklmnopqrstuvwxyzABCXYZéÉñßÿÀ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 12))) + "".join(rng.choice(".,;!|$") for _ in range(rng.choice([0, 0, 1, 3])))
             for _ in range(20_000)] + ["don't", "x1", "2024", "a.b", "日本", "Σ", "İ", "\x00a", "a\x00"]
    words = sorted({w for w in words if w})
    encoder.learn(words)
    for word, found in zip(words, plain.encode_batch_fast(words, add_special_tokens=False)):
        assert np.frombuffer(encoder.known[word], "<u4").tolist() == found.ids


def test_packing_places_every_token_once(spark, tokenizer_path):
    rng, words = random.Random(3), vocabulary(3)
    texts = ODD + [sentence(rng, words, int(rng.expovariate(1 / 400)) + 1) for _ in range(150)]
    rows = list(enumerate(texts))
    got = pack(token_pieces(documents(spark, rows), tokenizer=tokenizer_path)).collect()
    plain, pieces, sequences = Tokenizer.from_file(tokenizer_path), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    totals = []
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        totals.append(at)
    assert max(totals) <= 2048 and sum(map(padding, totals)) < 0.01 * sum(totals)


@pytest.mark.parametrize("sizes", [{}, {1: 1}, {1500: 10_000}, {2048: 5, 1: 3}, {700: 999, 800: 10, 3: 4}, {n: 2049 - n for n in range(1, 2048, 7)}])
def test_plan_covers_each_piece_without_overlap(sizes):
    histogram = np.zeros(2049, np.int64)
    for length, n in sizes.items():
        histogram[length] = n
    entries, tail, rest = plan_windows(histogram)
    held, spans = defaultdict(int), []
    for length, low, high, part, _, size, base, stride in entries:
        held[length, part] += high - low
        spans.append(np.column_stack([base + np.arange(high - low) * stride, np.full(high - low, size)]))
    for length, n in sizes.items():
        whole = held[length, -1]
        cut = {held[length, p] for p in range(bin(length).count("1"))}
        assert len(cut) == 1 and whole + cut.pop() == n
    if spans:
        places = np.concatenate(spans)
        places = places[np.argsort(places[:, 0])]
        assert (places[1:, 0] >= places[:-1].sum(axis=1)).all() and places[-1].sum() <= tail + 2048
        assert (places[:, 0] // 2048 == (places.sum(axis=1) - 1) // 2048).all()
        tokens = places[:, 1].sum()
        assert tail + rest - tokens <= 16 * (tail // 2048)


def test_empty_table_gives_no_sequence(spark, tokenizer_path):
    assert pack(token_pieces(documents(spark, []), tokenizer=tokenizer_path)).count() == 0
