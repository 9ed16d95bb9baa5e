"""Main text of pages, and archives that give back what was written."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.llm import warc
from blotter.llm.main_text import extract, main_text, minimum_cut

LONG = "This is a sentence of an article that goes on for a while, as sentences do. " * 3
LONG_TEXT = LONG.strip()

# Made-up pages with the furniture that real ones carry.
PAGES = {
    "article": (f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><a href=/>Home</a></header>
        <nav><ul><li><a href=a>A</a><li><a href=b>B</a></ul></nav><div class="cookie-notice"><p>We use cookies. Accept them all, please.</p></div>
        <article><h1>A &amp; B</h1><p>{LONG}<p>Short.<form><input><label>Mail me</label></form>
        <aside class=related><p>{LONG}</p></aside><p>Last<br>line &#8212; <a href=x>linked</a> <b>bold</p>
        <section id="comments"><h2>Comments</h2><p>{LONG}</p></section></article>
        <footer>&copy; Us</footer></body></html>""", f"A & B\n{LONG_TEXT}\nShort.\nLast line — linked bold"),
    "plain": (f"<div id=top><a href=1>One</a> <a href=2>Two</a></div><div><p>{LONG}</p><p>And so on.</p><p>{LONG}</p></div>"
              "<div><a href=3>Imprint</a></div>", f"{LONG_TEXT}\nAnd so on.\n{LONG_TEXT}"),
    "script": (f"<article><script>if (a < b) document.write('</p><p>no</p>')</script><p>{LONG}</p><!-- <p>no</p> --></article>", LONG_TEXT),
    "hidden": (f"<main><p hidden>no</p><p style='display:none'>no</p><p>{LONG}</p></main>", LONG_TEXT),
    "broken": (f"<article><p>{LONG}<b>1 < 2</article", f"{LONG_TEXT} 1 < 2</article"),
    "open head": (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{LONG}</p></article></body></html>", LONG_TEXT),
    "open head, no body": (f"<head><title>T</title><noscript><img src=x></noscript><article><p>{LONG}</p></article>", LONG_TEXT),
    "form around the page": (f"<body><form id=aspnetForm><nav><a href=1>One</a></nav><div><p>{LONG}</p><p>{LONG}</p></div></form></body>",
                             f"{LONG_TEXT}\n{LONG_TEXT}"),
    "layout with a sidebar": (f"<div class='layout has-sidebar'><div><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", LONG_TEXT),
    "article in furniture": (f"<div class=sidebar-layout><div class=widgets><article><p>{LONG}</p></article></div></div>", LONG_TEXT),
    "content in furniture": (f"<div class=header-wrap><div class=content><p>{LONG}</p></div></div>", LONG_TEXT),
    "comments as articles": (f"<article><p>{LONG}</p><p>{LONG}</p></article><section id=comments><article><p>{LONG}</p></article></section>",
                             f"{LONG_TEXT}\n{LONG_TEXT}"),
    "teasers": (f"<article><p>{LONG}</p><p>{LONG}</p></article><div class=related-posts><article class=card><p>{LONG}</p></article></div>",
                f"{LONG_TEXT}\n{LONG_TEXT}"),
    "article in a sidebar": (f"<div class=content><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><article><p>{LONG}</p></article></div>",
                             f"{LONG_TEXT}\n{LONG_TEXT}"),
    "advert between paragraphs": (f"<article><p>{LONG}</p><div class=ad-slot><p>{LONG}</p></div><p>{LONG}</p></article>", f"{LONG_TEXT}\n{LONG_TEXT}"),
    "notice with content": (f"<div class=cookie-banner><div class=content><p>{LONG}</p></div></div><article><p>{LONG}</p></article>", LONG_TEXT),
    "comments open": (f"<div class='post comments-open'><p>{LONG}</p></div>", LONG_TEXT),
    "empty": ("", ""),
    "menu only": ("<nav><a href=1>One</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert main_text(page) == want


def test_extract_handles_nulls_and_very_long_pages(spark):
    page = "<article>" + f"<p>{LONG}</p>" * 3000 + "</article>"
    got = spark.createDataFrame([(1, None), (2, ""), (3, page), (3, page)], "page_id long, html string").select(extract(F.col("html")).alias("t"))
    assert [len(r.t) for r in got.collect()] == [0, 0, *[3000 * (len(LONG_TEXT) + 1) - 1] * 2]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 8)
        leans = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(keep):
            return (sum(x if not k else 0 for x, k in zip(leans, keep) if x > 0) - sum(x for x, k in zip(leans, keep) if x < 0 and k)
                    + sum(w for a, b, w in edges if keep[a] != keep[b]))

        assert cost(minimum_cut(leans, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


@pytest.fixture
def pages(spark):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nWARC-Type: x", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 1_500_000),
            (None, "u", "same"), (6, "u", "WARC/1.1\r\n\r\nend"), (7, "u", "tiny\n")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")


def test_archives_give_back_every_payload(spark, pages, scratch):
    table = warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()
    originals = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    for page, payload in originals.items():
        rows = sorted((r for r in table if r.page_id == page), key=lambda r: r.chunk)
        last = rows[-1]
        assert [r.last for r in rows] == [False] * (len(rows) - 1) + [True]
        assert last.payload_bytes == len(payload)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last.record_type == "response":
            assert last.intact and b"".join(r.data for r in rows) == payload
            assert all(len(r.data) <= warc.CHUNK and r.payload_bytes == sum(len(x.data) for x in rows[:i + 1]) for i, r in enumerate(rows))
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in table if r.last}
    assert kinds == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None),
                     None: ("revisit", 1), 6: ("response", None), 7: ("response", None)}
    assert len([r for r in table if r.page_id == 5]) == 3


def test_small_payloads_can_stay_whole_and_members_are_plain_gzip(spark, pages, scratch):
    warc.write_archives(pages, scratch, min_bytes=5).collect()
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch).glob("*.warc.gz"))
    assert data.count(b"WARC-Type: response\r\n") == 8 and b"WARC-Type: revisit" not in data


def test_no_page_gives_no_archive(spark, pages, scratch):
    archives = warc.write_archives(pages.where("page_id > 99"), scratch)
    assert archives.count() == 0 and warc.read_archives(archives, scratch).count() == 0
