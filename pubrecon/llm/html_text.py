"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at block-level tags. Each block is described by its own word count and
link density, those of the blocks before and after it, whether it ends like a sentence, and the kind of
element it lies in. A decision tree, trained when the module is first used on the small labelled table
below, keeps the blocks of the article and drops menus, adverts, notices, comments and lists of links,
wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

FEATURES = ("place", "sentence", "words", "links", "words_before", "links_before", "words_after", "links_after")
#: Labelled blocks: ``FEATURES``, then 1 for main text. ``place`` is 1 inside an article or main
#: element, -1 inside page furniture (nav, footer, a "comments" division, ...), 0 elsewhere;
#: ``sentence`` is 1 if the block ends like one; ``links`` is the share of words inside links.
LABELLED_BLOCKS = """
1 0 9 0 12 0 60 0 1
1 0 4 0 8 0 45 0 1
1 0 3 0 1 1 50 0 1
1 0 2 0 0 0 0 0 1
1 0 6 0 40 0 5 0 1
1 0 11 0 8 0 16 0 1
1 0 14 0 30 0 12 0 1
1 0 8 0 9 0 3 0 1
1 0 16 0.1 20 0 25 0 1
1 0 5 1 40 0 35 0 1
1 0 30 0 25 0 4 1 1
1 0 22 0 3 1 2 1 1
1 1 60 0 9 0 45 0 1
1 1 3 0 40 0 2 1 1
1 1 2 0 80 0 25 0 1
1 1 4 0 3 1 2 1 1
1 1 25 0.1 60 0 2 1 1
1 1 8 1 30 0 30 0 1
1 1 9 1 7 0 30 0 1
1 1 6 1 12 0 8 0 1
1 1 9 0.8 45 0 0 0 1
1 1 14 0.5 22 0.1 9 0 1
1 1 30 0.9 30 1 40 0.9 1
1 1 24 0.8 35 0.7 28 0.9 1
1 0 2 1 40 0 2 1 0
1 0 2 1 2 1 35 0 0
1 0 5 1 6 1 7 1 0
1 0 7 1 2 0 6 1 0
1 0 6 1 7 1 0 0 0
1 0 1 1 1 1 1 1 0
1 0 9 0.9 8 1 20 0 0
1 1 1 1 2 1 1 1 0
1 1 7 1 8 1 9 1 0
1 1 8 1 6 1 30 0 0
1 0 2 0 50 0 2 1 0
1 0 3 0 25 0 7 1 0
1 0 2 0 3 1 4 1 0
-1 0 8 1 0 0 1 1 0
-1 0 1 1 1 1 1 1 0
-1 0 3 0 4 0 50 0 0
-1 0 30 0.1 12 0 14 0.5 0
-1 1 11 0 6 1 9 0 0
-1 1 16 0.2 70 0 0 0 0
-1 1 45 0 60 0 30 0 0
-1 1 120 0 90 0 80 0 0
-1 1 8 1 30 0 30 0 0
0 0 7 0 2 0 60 0 1
0 0 8 0 5 1 60 0 1
0 0 3 0 1 1 45 0 1
0 0 5 0 70 0 65 0 1
0 0 10 0 4 0 20 0 1
0 0 15 0 25 0 9 0 1
0 0 9 0 3 1 14 0 1
0 0 2 0 0 0 0 0 1
0 0 35 0.1 60 0 4 1 1
0 0 20 0 4 1 3 1 1
0 0 6 1 45 0 50 0 1
0 1 70 0 8 0 55 0 1
0 1 90 0.02 4 1 5 1 1
0 1 4 0 50 0 1 1 1
0 1 3 0 60 0.02 2 1 1
0 1 12 0.1 45 0 20 0 1
0 1 8 0.9 40 0 45 0 1
0 1 10 1 6 0 20 0 1
0 1 7 0.7 30 0 25 0 1
0 1 9 0.6 50 0 1 1 1
0 1 28 0.8 40 0.6 35 0.7 1
0 0 6 1 5 1 7 1 0
0 0 1 1 1 1 1 1 0
0 0 3 1 2 1 70 0 0
0 0 2 1 60 0 2 1 0
0 0 8 1 0 0 6 1 0
0 0 4 1 5 1 0 0 0
0 1 1 1 1 1 1 1 0
0 1 1 1 1 1 8 0 0
0 1 6 1 5 1 7 1 0
0 1 2 1 0 0 1 1 0
0 0 25 0.8 4 1 12 0.7 0
0 0 14 0.6 8 1 3 0 0
0 0 10 0.5 40 0 5 1 0
0 0 4 0 3 1 2 1 0
0 0 3 0 2 1 4 1 0
0 0 2 0 55 0 2 1 0
0 0 3 0 40 0 6 1 0
0 0 2 0 0 0 1 1 0
"""
#: A block that ends like this, closing quotes and brackets aside, ends a sentence.
SENTENCE_END = re.compile(r"""[.!?:;\u2026\u3002\uff01\uff1f\u0964\u061f]["'\u2019\u201d\u00bb)\]]*$""")

BLOCK_TAGS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HIDDEN_TAGS = frozenset("script style noscript template title textarea select button iframe object svg math datalist".split())
RAW_TAGS = frozenset("script style title textarea".split())  # hold no tags; without an end tag they take the rest of the page
NESTING_TAGS = frozenset("template object svg math".split())  # hidden elements that may hold others of their name
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
VOID_TAGS = frozenset("hr p li dd dt td th tr tbody thead tfoot".split())  # need no closing tag, so they open no place
#: Words in ``class``, ``id`` or ``role`` that mark page furniture.
FURNITURE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent disqus footer header login masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?/a-zA-Z](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""", re.S)
NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Za-z]+")


class Block(NamedTuple):
    text: str
    place: int
    words: int
    links: float


class Element(NamedTuple):
    name: str
    parent: int
    most: float  # furniture unless it holds more than this share of the page's words; 0 for other elements


def _most(name: str, tag: str) -> float:
    """A wrapper may only mention furniture ("with-sidebar"), so the more it holds, the less it is furniture."""
    if name in ("body", "html"):
        return 0
    hints = [WORD.findall(h.lower()) for m in HINTS.finditer(tag) for h in (m[1] or m[2] or m[3] or "").split()] if "=" in tag else []
    if name in FURNITURE_TAGS - {"form", "header"}:
        return 1
    if any(h and h[0] in FURNITURE_WORDS for h in hints):
        return 0.9
    return 0.5 if name == "form" or any(not FURNITURE_WORDS.isdisjoint(h) for h in hints) else 0


def _places(elements: list[Element], held: list[int], wrapped: bool) -> list[int]:
    """The place inside each element. With ``wrapped``, the main text may lie inside a wrapper that looks like furniture."""
    places = [0]
    for e, words in zip(elements[1:], held[1:]):
        around = places[e.parent]
        main = e.name in ("article", "main")
        if e.most and not (wrapped and e.most < 1 and words > e.most * held[0]) or e.name == "header" and around <= 0:
            places.append(-1)
        else:
            places.append(1 if main and (around >= 0 or wrapped) else around)
    return places


def _end_of_raw(html: str, name: str, at: int) -> int:
    end = re.compile(f"</{name}\\b[^>]*>?", re.I).search(html, at)
    return end.end() if end else len(html)


def _end_of_hidden(html: str, name: str, at: int, unclosed: set[int]) -> int:
    """Where the hidden element ends whose start tag ends at ``at``; ``at`` if nothing closes it inside the enclosing block.

    ``unclosed`` collects the start tags found to have no end, so that none is looked up again.
    """
    if name in RAW_TAGS:
        return _end_of_raw(html, name, at)
    if at in unclosed:
        return at
    begun, inner, here = [at], dict.fromkeys(BLOCK_TAGS, 0), at
    while tag := TAG.search(html, here):
        here = tag.end()
        named = NAME.match(tag[0])
        if not named:
            continue
        ends, other = named[1], named[2].lower()
        if other == name and ends:
            begun.pop()
            if not begun:
                return here
        elif other in HIDDEN_TAGS:
            if ends or tag[0].endswith("/>"):
                continue
            if other in RAW_TAGS:
                here = _end_of_raw(html, other, here)
            elif other == name:
                if name not in NESTING_TAGS:
                    break
                begun.append(here)
        elif other in BLOCK_TAGS and other != "hr":
            inner[other] += -1 if ends else 1
            if inner[other] < 0:
                break
    unclosed.update(begun)
    return at


def blocks(html: str) -> list[Block]:
    """The page's visible text, cut at block-level tags, in page order."""
    out: list[Block] = []
    parts: list[str] = []
    linked = 0  # words inside links in the block so far
    in_link = False
    elements = [Element("", 0, 0)]  # the page, then all elements that may decide a place
    inside = at = 0  # ``inside`` numbers the innermost open element; blocks hold it as their place until the end
    depth: dict[str, int] = {}
    unclosed: set[int] = set()

    def close() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            out.append(Block(" ".join(words), inside, len(words), min(1.0, linked / len(words))))
        parts.clear()
        linked = 0

    while True:
        tag = TAG.search(html, at)
        piece = html[at : tag.start() if tag else len(html)]
        if piece:
            parts.append(piece)
            if in_link:
                linked += len(piece.split())
        if not tag:
            break
        at = tag.end()
        named = NAME.match(tag[0])
        if not named:
            continue
        ends, name = named[1], named[2].lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not ends
        elif name in HIDDEN_TAGS:
            if not ends and not tag[0].endswith("/>"):
                at = _end_of_hidden(html, name, at, unclosed)
        elif name in BLOCK_TAGS:
            close()
            in_link = False
            if name in VOID_TAGS:
                continue
            if not ends:
                elements.append(Element(name, inside, _most(name, tag[0])))
                inside = len(elements) - 1
                depth[name] = depth.get(name, 0) + 1
            elif depth.get(name):
                while True:
                    last, inside, _ = elements[inside]
                    depth[last] -= 1
                    if last == name:
                        break
    close()
    held = [0] * len(elements)
    for b in out:
        held[b.place] += b.words
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    places = _places(elements, held, False)
    unlinked = {-1: 0.0, 0: 0.0, 1: 0.0}
    for b in out:
        unlinked[places[b.place]] += b.words * (1 - b.links)
    if not unlinked[1] and unlinked[-1] > unlinked[0]:
        places = _places(elements, held, True)
    return [b._replace(place=places[b.place]) for b in out]


class Split(NamedTuple):
    feature: int
    limit: float
    below: Split | float
    above: Split | float


def grow(rows: list[list[float]]) -> Split | float:
    """A decision tree over rows of features and a final 0 or 1; leaves hold the share of ones."""
    share = sum(r[-1] for r in rows) / len(rows)
    if share in (0, 1):
        return share

    def impurity(part: list[list[float]]) -> float:
        ones = sum(r[-1] for r in part)
        return ones * (len(part) - ones) / len(part)

    best = None
    for f in range(len(rows[0]) - 1):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            below, above = [r for r in rows if r[f] < limit], [r for r in rows if r[f] >= limit]
            cost = impurity(below) + impurity(above)
            if best is None or cost < best[0] - 1e-12:
                best = cost, f, limit, below, above
    return Split(best[1], best[2], grow(best[3]), grow(best[4])) if best else share


@cache
def trained_tree() -> Split | float:
    return grow([[float(v) for v in line.split()] for line in LABELLED_BLOCKS.split("\n") if line])


def is_main(features: tuple[float, ...], tree: Split | float | None = None) -> bool:
    node = trained_tree() if tree is None else tree
    while isinstance(node, Split):
        node = node.below if features[node.feature] < node.limit else node.above
    return node >= 0.5


def described(page: list[Block]) -> Iterator[tuple[float, ...]]:
    """The ``FEATURES`` of each block."""
    edge = Block("", 0, 0, 0.0)
    for before, b, after in zip([edge, *page], page, [*page[1:], edge]):
        sentence = SENTENCE_END.search(b.text, max(0, len(b.text) - 8)) is not None
        yield b.place, sentence, b.words, b.links, before.words, before.links, after.words, after.links


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty for a page without any."""
    page = blocks(html or "")
    return "\n".join(b.text for b, features in zip(page, described(page), strict=True) if is_main(features))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns ``page_id, url, text, n_chars`` for every row of ``pages``; null html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
