"""Benchmark passages in documents, against a plain edit distance over all windows."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm import decontaminate
from blotter.llm.decontaminate import benchmark_matches, drop_contaminated, fewest_edits
from tests.llm.rows import documents, sentence, vocabulary


def edits_within(item, text):
    """Least edit distance between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def changed(rng, words, item, n):
    out = list(item)
    for _ in range(n):
        at, kind = rng.randrange(len(out)), rng.randrange(3)
        out[at:at + (kind != 0)] = [] if kind == 1 else [rng.choice(words)]
    return out


def test_matches_agree_with_brute_force(spark):
    rng, words = random.Random(8), vocabulary(8, 150)
    items = [(i, sentence(rng, words, rng.randint(6, 50)).split()) for i in range(25)]
    rows = []
    for i in range(160):
        text = sentence(rng, words, rng.randint(0, 120)).split()
        if i % 2:
            item = rng.choice(items)[1]
            at = rng.randint(0, len(text))
            text[at:at] = changed(rng, words, item, rng.randint(0, int(0.3 * len(item))))
        rows.append((i, " ".join(text).capitalize().replace(" ", ", ", 1)))
    benchmark = spark.createDataFrame([(i, " ".join(w) + ".") for i, w in items] + [(90, None), (91, ""), (92, "the"), (93, "one two three")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    want = {}
    for d, text in rows:
        plain = text.lower().replace(",", " ").split()
        for i, w in items:
            if (n := edits_within(w, plain)) <= int(0.2 * len(w)):
                want[d, i] = n
    assert got.keys() <= want.keys() and len(got) >= 0.98 * len(want) > 20
    assert all(want[k] <= n for k, n in got.items())
    assert {k for k, n in want.items() if not n} <= got.keys()


def test_items_in_several_passes_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 2)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(5)] + [(0, " ".join(f"w0x{j}" for j in range(12)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, items[4][1]), (1, items[4][1]), (None, items[0][1]), (3, None), (4, ""), (5, "clean " * 30_000 + items[2][1])]
    docs = documents(spark, rows)
    assert sorted(map(str, ((r.doc_id, r.item_id, r.first_word) for r in benchmark_matches(docs, benchmark).collect()))) == sorted(map(str, [
        (1, 4, 0), (1, 4, 0), (None, 0, 0), (None, 0, 0), (5, 2, 30_000)]))
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6 and benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_rows_that_share_an_id_are_decided_apart(spark):
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(None, item), (None, "clean"), (None, None), (7, "x " + item), (7, "clean too")]
    kept = drop_contaminated(documents(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == ["(7, 'clean too')", "(None, 'clean')", "(None, None)"]


def test_short_items_and_text_without_spaces(spark):
    chinese, thai = "水在标准大气压下的沸点是多少摄氏度", "เมืองหลวงของประเทศไทยคือเมืองอะไร"
    items = [(1, "Capital of Peru?"), (2, chinese + "？"), (3, thai), (4, "zygote"), (5, "capital of"), (6, "...")]
    rows = [(1, "The capital of Peru, Lima"), (2, "capital of old Peru"), (3, "问题：" + chinese.replace("标准", "正常") + "。答案"), (4, "ก " + thai + "ครับ"),
            (5, "a zygote"), (6, "zygotes"), (7, "今天天气很好，我们去公园散步吧"), (8, "the capital"), (9, "of Peru")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    assert got == {(1, 1, 0), (1, 5, 0), (2, 5, 0), (3, 2, 2), (4, 3, 0), (5, 4, 0)}
    # Short items drop a document only as a whole line or sentence.
    rows += [(10, "First line\nZygote!\nlast line"), (11, "What is it? Zygote"), (12, "Capital of Peru?")]
    assert sorted(r.doc_id for r in drop_contaminated(documents(spark, rows), benchmark).collect()) == [1, 2, 5, 6, 7, 8, 9]


def test_fewest_edits_equals_the_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(50):
        item, texts = rng.integers(1, 5, rng.integers(1, 9)), rng.integers(1, 5, (4, rng.integers(1, 14)))
        assert fewest_edits(item, texts).tolist() == [edits_within(item, t) for t in texts.tolist()]
