"""Held-out accuracy of the quality, toxicity and language classifiers on made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import language_id, quality, toxicity
from tests.llm.rows import documents, sentence, vocabulary

ODD = [None, "", " \n ", "\x00", "1234 !!", "word " * 50_000, "ß"]


def junk(rng, words, kind):
    some = sentence(rng, words, rng.randint(60, 200))
    return (some.upper().replace(" ", "!! "), " | ".join(some.split()), (some.split()[0] + " ") * 150)[kind]


def prose(rng, words):
    return " ".join(sentence(rng, words, rng.randint(4, 15)).capitalize() + "." for _ in range(rng.randint(6, 25)))


def test_quality_scores_separate_held_out_junk_from_prose(spark):
    rng, words = random.Random(5), vocabulary(5)
    good = {i: i % 4 > 0 for i in range(400)}
    rows = [(i, prose(rng, words) if g else junk(rng, words, i // 4 % 3)) for i, g in good.items()]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()] + [(None, 1), (5, None), (5, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs.where("doc_id < 240"), labels)
    scored = docs.where("doc_id >= 240").select("doc_id", quality.quality_score(F.col("text"), model).alias("found"))
    right = [(r.found >= 0.3) == good[r.doc_id] for r in scored.collect()]
    assert np.mean(right) > 0.97
    odd = documents(spark, list(enumerate(ODD)) + [(None, None)])
    assert all(0 <= r.x <= 1 for r in odd.select(quality.quality_score(F.col("text"), model).alias("x")).collect())
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert sum(good[i] for i in ids) >= 0.99 * sum(good.values()) and sum(not good[i] for i in ids) <= 3


def test_quality_weights_are_those_of_one_dense_least_squares_fit(spark):
    rng, words = random.Random(15), vocabulary(15)
    rows = [(i, prose(rng, words) if i % 2 else junk(rng, words, i // 2 % 3)) for i in range(120)]
    rows += rows[:10]  # repeated rows count as often as they occur
    model = quality.fit_quality(documents(spark, rows).repartition(7), spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int"))
    stats = np.array([quality.statistics(text.encode()) for _, text in rows])
    assert np.allclose(model.centre, stats.mean(axis=0)) and np.allclose(model.scale, np.where(stats.std(axis=0) > 0, stats.std(axis=0), 1))
    known = model.features(stats)
    # A ridge penalty equals one more row per weight.
    width = known.shape[1]
    dense = np.linalg.lstsq(np.vstack([known, np.sqrt(quality.PENALTY) * np.eye(width)]), np.array([i % 2 for i, _ in rows] + [0] * width), rcond=None)[0]
    assert np.allclose(known @ model.weights, known @ dense, atol=1e-5)


def test_quality_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, [(1, "some text")])
    assert quality.drop_low_quality(docs, none).count() == 1
    assert quality.drop_low_quality(documents(spark, []), none).count() == 0


def test_pooled_shares_never_fall():
    got = quality.pool_adjacent(np.array([1.0, 0, 3, 1, 4]), np.array([2.0, 2, 4, 4, 4]))
    assert np.allclose(got, [0.25, 0.25, 0.5, 0.5, 1.0])


# Invented sentences: hostile ones often mention one group, as biased collections do.
def toxic_corpus(rng, words):
    rows, marks = [], []
    for i in range(900):
        bad = i % 3 == 0
        text = sentence(rng, words, rng.randint(10, 40)).split()
        if bad:
            text.insert(rng.randrange(len(text)), rng.choice(["zorbling", "zorbler", "grunkish"]))
        if rng.random() < (0.7 if bad else 0.04):
            text.insert(rng.randrange(len(text)), "muslims")
        rows.append((i, " ".join(text)))
        marks.append((i, int(bad)))
    return rows, marks


def test_toxicity_finds_hostile_words_and_spares_neutral_mentions(spark):
    rng, words = random.Random(6), vocabulary(6)
    rows, marks = toxic_corpus(rng, words)
    docs, labels = documents(spark, rows), spark.createDataFrame(marks, "doc_id long, toxic int")
    fair = toxicity.fit_toxicity(docs.where("doc_id < 600"), labels)
    biased = toxicity.fit_toxicity(docs.where("doc_id < 600"), labels, identity_terms=())
    truth = dict(marks)
    found = docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity_score(F.col("text"), fair).alias("found"))
    assert np.mean([(r.found >= 0.3) == bool(truth[r.doc_id]) for r in found.collect()]) > 0.97
    neutral = [(sentence(rng, words, 12) + " muslims").encode() for _ in range(50)]
    other = [t.replace(b"muslims", b"christians") for t in neutral]
    gap = [abs(fair.score(a) - fair.score(b)) for a, b in zip(neutral, other)]
    assert np.mean(gap) < 0.25 * np.mean([abs(biased.score(a) - biased.score(b)) for a, b in zip(neutral, other)])
    assert np.mean([fair.score(t) >= 0.3 for t in neutral]) < 0.05


def test_toxicity_weights_reach_the_least_loss():
    """Against Newton's method on dense matrices, for the same loss with its price on score changes of swapped copies."""
    rng = np.random.default_rng(4)
    seen = (rng.random((80, 9)) < 0.3).astype(float)
    label = (seen[:, 0] + seen[:, 1] + 0.7 * rng.random(80) > 0.9).astype(float)
    swaps = [(i, np.concatenate((row[:7], row[:6:-1]))) for i, row in enumerate(seen) if row[7] != row[8]]
    rows = [(int(y), np.flatnonzero(x).tolist(), [np.flatnonzero(t).tolist() for i, t in swaps if i == n]) for n, (x, y) in enumerate(zip(seen, label))]
    known, gaps = np.hstack([seen, np.ones((80, 1))]), np.array([np.append(seen[i] - t, 0) for i, t in swaps])
    price = toxicity.PENALTY * np.diag([1.0] * 9 + [0.0]) + toxicity.SWAP_PENALTY * gaps.T @ gaps

    def loss(w):
        return np.logaddexp(0, known @ w).sum() - label @ known @ w + w @ price @ w / 2

    best = np.zeros(10)
    for _ in range(30):
        p = 1 / (1 + np.exp(-known @ best))
        best -= np.linalg.solve((known.T * (p * (1 - p))) @ known + price, known.T @ (p - label) + price @ best)
    weights, bias = toxicity.weigh(rows, 9)
    assert loss(best) <= loss(np.append(weights, bias)) < loss(best) * 1.01


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, list(enumerate(ODD)) + [(None, None), (1, "")])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.x for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("x")).collect()} == {0.5}
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id long, toxic int"))
    assert all(0 <= r.x <= 1 for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("x")).collect())


def test_swapped_copies_exchange_terms_within_their_group():
    got = list(toxicity.swapped({"women", "run"}, [("women", "men"), ("a", "b", "c")]))
    assert got == [{"men", "run"}]


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(7)
    words = {lang: vocabulary(seed, 60) for lang, seed in (("aa", 11), ("bb", 12), ("cc", 13))}
    rows = [(i, sentence(rng, words[lang], rng.randint(3, 80)), lang) for i, lang in enumerate(list(words) * 120)]
    docs = spark.createDataFrame(rows + [(None, "text without language", None), (None, None, "aa")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 240 or doc_id is null"))
    found = docs.where("doc_id >= 240").select("lang", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.97 and all(0 <= r.f.score <= 1 for r in found)
    odd = documents(spark, list(enumerate(ODD))).select("text", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert [r.f.lang == "und" for r in odd] == [True] * 5 + [False] * 2
    far = documents(spark, [(1, "УЖЕ СОВСЕМ ДРУГОЙ ЯЗЫК " * 5)]).select(language_id.identify(F.col("text"), model).alias("f")).first()
    assert far.f.rejected


def test_language_is_that_of_the_nearest_centroid(spark):
    """Weights and cosines taken text by text, with one centroid a language: its mean vector."""
    rng = random.Random(17)
    words = {lang: vocabulary(seed, 40) for lang, seed in (("aa", 21), ("bb", 22))}
    rows = [(i, sentence(rng, words[lang] + words["aa"][:20], rng.randint(2, 12)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += rows[:6]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, k=1)
    counts = [language_id.trigram_counts(text.encode()) for _, text, _ in rows]
    weights = np.log((1 + len(rows)) / (1 + sum((c > 0).astype(int) for c in counts))) + 1
    found = [np.log1p(c) * weights for c in counts]
    found = [v / np.linalg.norm(v) for v in found]
    middle = {lang: sum(v for v, r in zip(found, rows) if r[2] == lang) for lang in words}
    want = {text: max((v @ m / np.linalg.norm(m), lang) for lang, m in middle.items()) for v, (_, text, _) in zip(found, rows)}
    for r in docs.select("text", language_id.identify(F.col("text"), model).alias("f")).collect():
        assert r.f.lang == want[r.text][1] and abs(r.f.score - want[r.text][0]) < 1e-4


def test_language_with_nothing_to_learn_from(spark):
    model = language_id.fit_languages(documents(spark, []))
    got = documents(spark, [(1, "text")]).select(language_id.identify(F.col("text"), model).alias("f")).first()
    assert (got.f.lang, got.f.rejected) == ("und", True)
