"""Exact and near duplicates against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import exact_dedup, simhash_dedup
from blotter.llm.components import connected_components
from tests.compare import duck
from tests.llm.rows import documents, sentence, vocabulary

ODD = [(1, "a b"), (2, "a b"), (2, "a b"), (3, None), (4, ""), (None, "a b"), (5, "A b"), (6, "x" * 200_000), (None, "alone"), (7, " ")]


def by_text(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return groups


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("same")])
def test_exact_groups_match_brute_force_even_when_digests_collide(spark, digest):
    got = exact_dedup.exact_groups(documents(spark, ODD), salts=3, digest=digest).collect()
    groups = by_text(ODD)
    want = [(i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""])) for i, t in ODD]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in got)


def test_exact_duplicate_report_matches_its_sql(spark, data_dir):
    want = duck(f"{data_dir}/sf0.01").execute(exact_dedup.EXACT_DUPLICATE_REPORT_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_duplicate_report(spark, f"{data_dir}/sf0.01").collect())) == sorted(want)


def test_exact_dedup_keeps_one_whole_row_per_text(spark):
    docs = documents(spark, ODD)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(str((r.doc_id, r.text and r.text[:3])) for r in rows) == sorted(map(str, [
        (2, "a b"), (4, ""), (5, "A b"), (6, "xxx"), (None, "alo"), (7, " ")]))
    assert {r.digest for r in rows} == {"kept as is"}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    assert exact_dedup.exact_groups(none).count() == 0 and exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash_dedup.near_duplicate_groups(none).count() == 0 and simhash_dedup.drop_near_duplicates(none).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def near_copies():
    rng, words, rows = random.Random(1), vocabulary(1), []
    for i in range(60):
        text = sentence(rng, words, rng.randint(200, 400))
        rows.append((len(rows), text))
        for _ in range(i % 4):
            changed = text.split()
            changed[rng.randrange(len(changed))] = "changed"
            rows.append((len(rows), " ".join(changed)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One"), (905, "one two three four"), (905, "one two three four")]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = near_copies()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components_of(prints, linked)
    got = simhash_dedup.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    kept = simhash_dedup.drop_near_duplicates(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_near_dedup_decides_per_row_where_ids_are_null_or_shared(spark):
    rng, words = random.Random(5), vocabulary(5)
    texts = [sentence(rng, words, 300) for _ in range(8)]
    near = [t + " more" for t in texts]
    assert all((plain_fingerprint(a) ^ plain_fingerprint(b)).bit_count() <= 4 for a, b in zip(texts, near))
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, near[2]), (7, texts[3]), (7, texts[4]), (7, near[4]),
            (8, texts[5]), (None, near[5]), (None, texts[6]), (None, texts[6]), (9, texts[7])]
    kept = simhash_dedup.drop_near_duplicates(documents(spark, rows)).collect()
    group = {t: i for i in range(8) for t in (texts[i], near[i])}
    assert sorted(group[r.text] for r in kept) == list(range(8))
    assert {group[r.text]: r.doc_id for r in kept} == {0: None, 1: None, 2: None, 3: 7, 4: 7, 5: 8, 6: None, 7: 9}


@pytest.mark.parametrize("crowded", [4, 4096])
def test_comparison_finds_every_close_pair_in_crowded_cells(crowded):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30, np.uint64)
    flips = np.zeros(600, np.uint64)
    for _ in range(3):
        flips ^= np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)
    bits = np.unique(np.repeat(base, 20) ^ flips)
    labels = simhash_dedup.Labels(len(bits))
    packed = simhash_dedup.embed(bits)
    for mask in simhash_dedup.choices(4, 6):
        cell = packed & np.uint64(mask)
        order = np.argsort(cell, kind="stable")
        simhash_dedup.compare(cell[order], order, bits, 4, labels, crowded)
    linked = [(a, b) for a, b in itertools.combinations(range(len(bits)), 2) if (int(bits[a]) ^ int(bits[b])).bit_count() <= 4]
    assert dict(enumerate(labels.fold().tolist())) == components_of(range(len(bits)), linked)


def test_manhattan_distance_of_counts_never_exceeds_bit_distance():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 1 << 63, (2, 1000), np.uint64)
    got = simhash_dedup.manhattan(simhash_dedup.embed(a), simhash_dedup.embed(b))
    for x, y, d in zip(a.tolist(), b.tolist(), got.tolist()):
        assert d == sum(abs((x >> s & 3).bit_count() - (y >> s & 3).bit_count()) for s in range(0, 64, 2)) <= (x ^ y).bit_count()


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 40)] + [(7, 7), (10, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components_of({n for e in edges for n in e if e != (7, 7)}, [e for e in edges if e != (7, 7)])
