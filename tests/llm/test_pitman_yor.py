"""The language model: exact counts, probabilities that add up to one, and better scores than single words give."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from blotter.llm import pitman_yor
from blotter.llm.pitman_yor import PULLS, SEATED, STRENGTH, Model, Seating, Totals, sample_tables, score_texts
from tests.llm.rows import documents, vocabulary


def corpus(n):
    """Texts in which each word is mostly followed by one of three others."""
    rng, words = random.Random(9), vocabulary(9, 300)
    after = {w: rng.sample(words, 3) for w in words}
    rows = []
    for i in range(n):
        text = [rng.choice(words)]
        while len(text) < 60:
            text.append(rng.choice(after[text[-1]]) if rng.random() < 0.9 else rng.choice(words))
        rows.append((i, " ".join(text)))
    return rows


def test_counts_are_exact_and_order_of_words_helps(spark):
    rows = corpus(300) + [(900, None), (901, ""), (902, "Never Seen-before " + " ".join(f"rare{i}" for i in range(3000))), (None, "a null id")]
    docs = documents(spark, rows).selectExpr("*", "coalesce(doc_id % 5 != 1, false) as train")
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    train = {r.doc_id for r in docs.where("train").select("doc_id").collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    counts = Counter(t for i in train for t in tokens[i])
    n, v = sum(counts.values()), len(counts)
    assert got.keys() == tokens.keys()
    for i, ts in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in counts for t in ts), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in ts))
        assert r.score < 0
    held_out = [r for i, r in got.items() if i not in train and i is not None and i < 900]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_every_word_has_its_own_followers(spark):
    """Each of 6,000 words is always followed by the same one; no other word's followers may blur that."""
    rng, after = random.Random(4), list(range(6000))
    rng.shuffle(after)
    rows = []
    for i in range(1500):
        at = i * 4 % 6000
        text = []
        while len(text) < 40:
            text.append(f"w{at}")
            at = after[at]
        rows.append((i, " ".join(text)))
    scores = [r.score / r.n_tokens for r in score_texts(documents(spark, rows).selectExpr("*", "doc_id % 5 != 1 as train")).collect()]
    assert sum(scores) / len(scores) > math.log10(0.5)


def test_scores_do_not_depend_on_how_words_are_spread(spark, monkeypatch):
    rng, words = random.Random(6), vocabulary(6, 3000)
    rows = [(i, " ".join(words[int(3000 * rng.random() ** 2)] for _ in range(50))) for i in range(300)]
    docs = documents(spark, rows).selectExpr("*", "doc_id % 5 != 1 as train")
    whole = {r.doc_id: r for r in score_texts(docs).collect()}
    monkeypatch.setattr(pitman_yor, "BUCKET_TOKENS", 2000)
    spread = {r.doc_id: r for r in score_texts(docs).collect()}
    assert whole.keys() == spread.keys()
    for i, r in whole.items():
        assert spread[i][:4] == r[:4] and spread[i][4:] == pytest.approx(r[4:], rel=1e-5)


def test_rare_words_are_scored_like_frequent_ones():
    """The same pairs give the same totals and shares whether they come in one part or two."""
    rng = np.random.default_rng(1)
    n = rng.poisson(0.7, (50, 20)).astype(float)
    word, context = np.divmod(np.arange(n.size), 20)
    model = Model(50)
    first = model.sums(word, context, n.ravel(), 50)
    halves = [model.sums(word[word // 25 == h] - 25 * h, context[word // 25 == h], n.ravel()[word // 25 == h], 25) for h in (0, 1)]
    assert np.allclose(first, sum(halves))


def test_shares_of_all_words_add_up_to_one():
    rng = np.random.default_rng(2)
    words, contexts = 60, 12
    n = rng.poisson(1.5, (words, contexts)).astype(float)
    word, context = np.divmod(np.arange(n.size), contexts)
    size = pitman_yor.CONTEXTS

    def totals(found):
        return Totals(found[:size], found[size:2 * size], *found[2 * size:2 * size + 2])

    model = Model(words, Seating.fit(0.6), Seating.fit(0.4))
    model.rounds = (totals(model.sums(word, context, n.ravel(), words)),)
    model.rounds = (*model.rounds, totals(model.sums(word, context, n.ravel(), words)))
    shares = 10 ** model.log_shares(word, context, n.ravel(), words).reshape(words, contexts)
    unseen = 10 ** model.log_shares(np.zeros(contexts, np.int64), np.arange(contexts), np.zeros(contexts), 1)
    assert np.allclose(shares.sum(axis=0) + unseen, 1)


def exact_tables(customers, pull, discount):
    """Mean tables over all seatings of a few customers, weighted by their probability."""
    total = weight = 0.0
    for seats in product(range(customers), repeat=customers):
        if any(s > max(seats[:i], default=-1) + 1 for i, s in enumerate(seats)):
            continue
        sizes = Counter(seats).values()
        p = pull ** len(sizes) * math.prod(math.prod(j - discount for j in range(1, s)) for s in sizes)
        total, weight = total + p * len(sizes), weight + p
    return total / weight


def test_sampled_tables_agree_with_all_seatings():
    got = sample_tables(0.5)
    for i, customers in enumerate(SEATED[:6]):
        for j in range(0, len(PULLS), 3):
            assert got[i, j] == pytest.approx(exact_tables(int(customers), PULLS[j], 0.5), abs=0.35)


def test_no_text_gives_no_score(spark):
    assert score_texts(documents(spark, []).selectExpr("*", "true as train")).count() == 0


def seated_shares(n, discounts, sweeps=400, burn_in=100):
    """Predictive probabilities of every (word, context), averaged over Gibbs samples that seat each single customer."""
    rng = random.Random(1)
    words, contexts = n.shape
    below, top = discounts
    tables = [[[] for _ in range(contexts)] for _ in range(words)]  # customers at each table
    root = [[] for _ in range(words)]
    customers = [(w, c) for w in range(words) for c in range(contexts) for _ in range(int(n[w, c]))]

    def root_share(w):
        seated, held = sum(map(sum, root)), sum(map(len, root))
        return (sum(root[w]) - top * len(root[w]) + (STRENGTH + top * held) / (words + 1)) / (STRENGTH + seated)

    def sit(at, discount, pull):
        x = rng.random() * (sum(at) - discount * len(at) + pull)
        for i, size in enumerate(at):
            x -= size - discount
            if x < 0:
                at[i] += 1
                return False
        at.append(1)
        return True

    def leave(at):
        i = rng.choices(range(len(at)), at)[0]
        at[i] -= 1
        return at[i] == 0 and at.pop(i) == 0

    def enter(w, c):
        opened = sum(len(tables[v][c]) for v in range(words))
        if sit(tables[w][c], below, (STRENGTH + below * opened) * root_share(w)):
            sit(root[w], top, (STRENGTH + top * sum(map(len, root))) / (words + 1))

    for w, c in customers:
        enter(w, c)
    total = np.zeros(n.shape)
    for sweep in range(sweeps):
        for w, c in customers:
            if leave(tables[w][c]):
                leave(root[w])
            enter(w, c)
        if sweep >= burn_in:
            held = np.array([[len(t) for t in row] for row in tables])
            shares = np.array([root_share(w) for w in range(words)])
            total += (n - below * held + (STRENGTH + below * held.sum(axis=0)) * shares[:, None]) / (STRENGTH + n.sum(axis=0))
    return total / (sweeps - burn_in)


def test_scores_are_close_to_seating_every_customer():
    rng = np.random.default_rng(7)
    words, contexts = 12, 5
    n = rng.poisson(rng.gamma(0.4, 4, (words, contexts))).astype(float)
    n[0] += 1
    word, context = np.divmod(np.arange(n.size), contexts)
    size = pitman_yor.CONTEXTS
    model = Model(words, Seating.fit(0.6), Seating.fit(0.4))
    for _ in range(2):
        found = model.sums(word, context, n.ravel(), words)
        model.rounds = (*model.rounds, Totals(found[:size], found[size:2 * size], *found[2 * size:2 * size + 2]))
    got = model.log_shares(word, context, n.ravel(), words).reshape(n.shape)
    gap = got - np.log10(seated_shares(n, (0.6, 0.4)))
    assert abs(np.average(gap, weights=n)) < 0.01 and np.abs(gap).max() < 0.1
