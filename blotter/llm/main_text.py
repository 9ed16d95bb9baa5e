"""Main text of web pages, found as a minimum cut between content and boilerplate.

A page becomes a list of text blocks. What a block looks like and which
elements hold it give the cost of calling it content or boilerplate. Blocks
that follow each other, or share a parent element, are joined by edges, so a
label that differs from its surroundings costs extra. The cheapest labelling
is the minimum cut of that graph, computed as a maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_table, values

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[!?/][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
RAW = frozenset("script style title textarea iframe noframes noembed xmp".split())
DROPPED = frozenset("head script style title textarea iframe noframes noembed noscript template svg math canvas audio "
                    "video object select button datalist dialog".split())
# What may stand in a head; anything else begins the body, also where </head> is left out.
HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
LANDMARKS = frozenset("nav footer aside menu".split())
CONTENT = frozenset("article main".split())
# What an opening tag closes when it is still open within the nearest of the boundary elements.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
BOUNDARY = frozenset("ul ol dl table article main section div body nav aside footer header form blockquote".split())

# Parts of class, id and role values that mark page furniture, and those that mark the article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|comments?|commentlist|replies|"
    r"respond|disqus|discussion|sidebar|side|widgets?|menu\w*|nav\w*|breadcrumbs?|foot\w*|masthead|topbar|toolbar|header|share\w*|"
    r"social|related|recommend\w*|newsletter|subscribe|signup|login|search|popup|modal|overlay|pagination|pager|tags|"
    r"copyright|complementary|contentinfo|dialog|form)(?=$|[\s_-])", re.I)
# Names that begin like this hold nothing of an article, whatever else they say or hold.
UNWANTED = re.compile(
    r"(?:^|\s)(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|comments?|commentlist|replies|respond|disqus|related|"
    r"recommend\w*|newsletter|subscribe|popup|modal)(?=$|[\s_-])|sidebar(?=$|\s))", re.I)
# Parts that say what a layout has or lacks, not what the element is.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)(?=$|\s)", re.I)
UNREAD = re.compile(r"<(script|style|template|noscript)\b.*?</\1", re.I | re.S)
ARTICLE_ENDS = re.compile(r"<(/?)article\b", re.I)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article\w*|content|main|post|entry|story|body|text|prose)(?=$|[\s_-])", re.I)

FOLLOWS, SIBLINGS = 0.6, 0.6
# What each element around a block adds to the cost of calling it content. Forms may span a whole page.
LANDMARK_COST, UNWANTED_COST, NAME_COST, FORM_COST = 8.0, 8.0, 3.0, 1.0


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    linked: int
    parent: int
    tag: str
    furniture: float
    content: bool


def letters(part: str) -> int:
    """About how much text a piece of a page has."""
    return sum(map(len, TAG.sub(" ", UNREAD.sub(" ", part)).split()))


def holds_most(page: str, at: int) -> bool:
    """Whether the article element opened before ``at`` has more than half of the page's text."""
    depth, end = 1, len(page)
    for match in ARTICLE_ENDS.finditer(page, at):
        depth += -1 if match[1] else 1
        if not depth:
            end = match.start()
            break
    return 2 * letters(page[at:end]) > letters(page)


def blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, without those inside dropped or hidden elements."""
    found: list[Block] = []
    # Open elements as (tag, number, dropped, furniture, content, nearest block element's number and tag).
    stack: list[tuple[str, int, bool, float, bool, int, str]] = [("", 0, False, 0.0, False, 0, "")]
    parts: list[str] = []
    linked = links = number = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                top = stack[-1]
                found.append(Block(text, min(linked, len(text)), top[5], top[6], top[3], top[4]))
            parts.clear()
        linked = 0

    def put(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1][2]:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if links:
                linked += len(text)

    def close(depth: int) -> None:
        nonlocal links
        if any(e[0] not in INLINE for e in stack[depth:]):
            flush()
        links -= sum(e[0] == "a" for e in stack[depth:])
        del stack[depth:]

    def leave_head(tag: str) -> None:
        if stack[-1][0] == "head" if tag != "body" else any(e[0] == "head" for e in stack):
            close(next(i for i, e in enumerate(stack) if e[0] == "head"))

    while match := TAG.search(page, at):
        if stack[-1][0] == "head" and page[at:match.start()].strip():
            leave_head("")
        put(page[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if tag not in HEAD:
            leave_head(tag)
        if tag not in INLINE:
            flush()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p" or stack[depth][0] in CLOSES.get(tag, ()):
                    close(depth)
                elif stack[depth][0] in BOUNDARY:
                    break
        if tag in VOID:
            if tag in ("br", "wbr", "img", "hr"):
                parts.append(" " if tag != "wbr" else "")
            continue
        attributes = match[3] or match[6] or ""
        top = stack[-1]
        number += 1
        dropped, furniture, content = top[2] or tag in DROPPED, top[3], top[4]
        if furniture and tag in CONTENT and (tag == "main" or not any(e[0] in CONTENT or e[0] in LANDMARKS for e in stack)
                                             and holds_most(page, at)):
            # The page's own article, whatever wraps it; others within furniture are comments and teasers.
            furniture = 0.0
        own = 0.0
        if attributes:
            dropped = dropped or HIDDEN.search(attributes) is not None
            names = LAYOUT.sub("", " ".join(a or b or c for a, b, c in NAMES.findall(attributes)))
            if names:
                if tag not in ("body", "html"):
                    own += UNWANTED_COST if UNWANTED.search(names) else NAME_COST if FURNITURE.search(names) else 0.0
                content = content or ARTICLE.search(names) is not None
        if tag in LANDMARKS or tag == "header" and not content:
            own += LANDMARK_COST
        own += FORM_COST * (tag == "form")
        # Furniture within an article is no part of it.
        furniture += own
        content = (content or tag in CONTENT) and not own and furniture < UNWANTED_COST
        inline = tag in INLINE
        stack.append((tag, number, dropped, furniture, content, top[5] if inline else number, top[6] if inline else tag))
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    put(page[at:])
    flush()
    return found


def lean(block: Block) -> float:
    """How much cheaper it is to call the block content (above zero) or boilerplate (below), before its surroundings count."""
    score = (4.0 if block.content else -1.0) - block.furniture
    score += min(2.0, len(block.text) / 80) - 3.5 * block.linked / len(block.text)
    if block.text[-1] in ".!?:;\"'”»…。":
        score += 0.5
    return score + (0.5 if block.tag in ("p", "h1", "h2", "h3", "h4", "pre", "blockquote") else 0.0)


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the content side of the cheapest cut.

    ``leans`` are the nodes' terminal capacities: to the content terminal where
    positive, to the boilerplate terminal where negative. Undirected ``edges``
    carry their capacity both ways.
    """
    n = len(leans)
    if all(x > 0 for x in leans) or all(x <= 0 for x in leans):
        return [x > 0 for x in leans]
    near: list[list[int]] = [[] for _ in range(n)]
    to, room = [], []
    for a, b, w in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += [b, a]
        room += [w, w]
    supply = [max(0.0, x) for x in leans]
    demand = [max(0.0, -x) for x in leans]
    while True:
        # Distances from all nodes that still have supply, then blocking flow along them.
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue = deque(i for i in range(n) if not level[i])
        reached = False
        while queue:
            i = queue.popleft()
            reached = reached or demand[i] > 1e-9
            for e in near[i]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        next_edge = [0] * n
        for start in range(n):
            while supply[start] > 1e-9:
                path, i = [], start
                while demand[i] <= 1e-9:
                    while next_edge[i] < len(near[i]):
                        e = near[i][next_edge[i]]
                        if room[e] > 1e-9 and level[to[e]] == level[i] + 1:
                            break
                        next_edge[i] += 1
                    else:
                        if not path:
                            break
                        i = to[path.pop() ^ 1]
                        next_edge[i] += 1
                        continue
                    path.append(e)
                    i = to[e]
                if demand[i] <= 1e-9:
                    break
                flow = min(supply[start], demand[i], *(room[e] for e in path))
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                supply[start] -= flow
                demand[i] -= flow


def main_text(page: str) -> str:
    """The page's article text: content blocks in page order, one per line."""
    found = blocks(page)
    edges, last = [(i, i + 1, FOLLOWS) for i in range(len(found) - 1)], {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    keep = minimum_cut([lean(b) for b in found], edges)
    return "\n".join(b.text for b, k in zip(found, keep) if k)


def extract(page: Column) -> Column:
    """Main text of each page; empty where the page is null, empty or has none.

    A page is read as a whole, however long. Pages that repeat give equal texts.
    """

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.decode("utf-8", "replace")) for p in values(pages)], pa.string())

    return text(page)


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's address, main text and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
