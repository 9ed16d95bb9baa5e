"""Runs of repeated words against a plain search of every period."""

from __future__ import annotations

import random

from blotter.llm import repeated_runs as runs_module
from blotter.llm.repeated_runs import repeated_runs, run_report, search
from tests.llm.rows import documents, sentence, vocabulary


def plain_runs(words):
    """Every maximal stretch with its smallest period, and the words left without repeats."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    runs = sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_words(rng):
    """Words of a tiny vocabulary, often periodic and sometimes broken in one place."""
    size = rng.choice([0, 1, 5, 6, 7, 20, 60, 150])
    words = [b"%d" % rng.randint(1, rng.randint(1, 4)) for _ in range(size)]
    if size and rng.random() < 0.5:
        period = rng.randint(1, size)
        words = [words[i % period] for i in range(size)]
    if size > 10 and rng.random() < 0.3:
        words[rng.randrange(size)] = b"x"
    return words


def test_search_agrees_with_trying_every_period(monkeypatch):
    rng = random.Random(5)
    for probes in (runs_module.PROBES, 10):
        monkeypatch.setattr(runs_module, "PROBES", probes)
        for _ in range(300):
            texts = [made_up_words(rng) for _ in range(rng.randint(1, 4))]
            for text, found, kept in zip(texts, *search(texts)):
                assert ([tuple(r) for r in found.tolist()], kept) == plain_runs(text)


def test_rows_with_nulls_repeats_and_long_texts(spark):
    rng = random.Random(6)
    long = sentence(rng, vocabulary(6), 30_000) + " la" * 250_000
    texts = [None, "", " \t\n", "a b " * 4, "a b " * 4, "é é é é é é", "one two", long]
    rows = [(n if n != 3 else None, t) for n, t in enumerate(texts)]
    got = sorted(repeated_runs(documents(spark, rows)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    by_text = dict(zip([0, 1, 2, 4, 5, 6, 7, None], got))
    assert [r.n_words for r in got[:3]] == [0, 0, 0] and not any(r.runs for r in got[:3])
    assert [tuple(r) for r in by_text[4].runs] == [tuple(r) for r in by_text[None].runs] == [(0, 8, 2)]
    assert by_text[4].collapsed_text == "a b" and by_text[5].collapsed_text == "é" and by_text[6].collapsed_text == "one two"
    assert [tuple(r) for r in by_text[7].runs] == [(30_000, 250_000, 1)]
    assert repeated_runs(documents(spark, [])).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a a a a a a x b c b c b c b c y d d d d d d d d"
    [row] = run_report(documents(spark, [(1, text)])).collect()
    assert tuple(row)[:6] == (1, 3, 7, 8, 2, 4000)
    [row] = run_report(documents(spark, [(1, None)])).collect()
    assert tuple(row)[:6] == (1, 0, None, None, None, None) and row.runs_sha256 == row.collapsed_sha256
