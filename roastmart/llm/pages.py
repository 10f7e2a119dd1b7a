"""Main text of web pages by tag-path ratios.

A page's tag paths, from the root to each text, separate its article from the rest:
article paths carry long texts with punctuation, menus and link lists short ones without.
Per path, the text length and the punctuation per text node are aggregated, multiplied and
smoothed along the page; paths above a share of the mean select the content nodes.  The
article is all sections that hold them, with their short headings and lines.  Where a page
marks no article, lists of mere links are left out first.  Elements that name themselves as something else (menus, footers, forms, adverts, comments) do not count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart.sources.feeds import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLES = frozenset(("article", "main"))
SECTIONS = ARTICLES | {"body", "div", "html", "section", "td"}
#: Elements that never hold main text.
SKIPPED = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
#: Names in ``class``, ``id`` or ``role`` that page templates give to what is not the article.
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs alert alerts comment commentlist comments complementary contentinfo cookie "
    "cookies consent disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo related replies search "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: What those names are combined with, as in ``cookie-notice`` or ``site-footer``.  States such as ``has-sidebar`` name no part.
BESIDE = frozenset(
    "area bar block bottom box buttons column container entry form global header icons inner item left links list main media page post posts primary "
    "reader readers right secondary section site slot top unit wrap wrapper".split()
)
#: A start tag of the key's kind ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = ".,;:!?…。，、"
NAME = re.compile(r"[a-z]+")
SMOOTHING = np.array([1, 4, 6, 4, 1]) / 16


@lru_cache(1 << 14)
def names_other_part(name: str) -> bool:
    """Whether a whole class, id or role says that its element is not the article."""
    words = NAME.findall(name)
    return not OTHER_PARTS.isdisjoint(words) and all(w in OTHER_PARTS or w in BESIDE for w in words)


class _Page(HTMLParser):
    """Collects text nodes with their tag path, block and enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}
        self.parent, self.tag = [0], [""]
        #: Elements whose names say that they are not the article.
        self.other: set[int] = set()
        # Open elements: tag, path, element number, whether skipped.
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        self.count: dict[str, int] = defaultdict(int)
        self.block = 0
        self.nodes: list[tuple[int, int, int, str]] = []

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            if self.count["p"]:
                self.handle_endtag("p")
        for other in ENDS.get(tag, ()):
            if self.open[-1][0] == other:
                self.handle_endtag(other)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        _, path, element, skipped = self.open[-1]
        if not skipped:
            inside = self.count["article"] or self.count["main"]
            skipped = tag in SKIPPED or (tag == "header" and not inside)
            if tag not in ("html", "body") and any(names_other_part(name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()):
                self.other.add(len(self.tag))
        self.parent.append(element)
        self.tag.append(tag)
        self.count[tag] += 1
        self.open.append((tag, self.paths.setdefault((path, tag), len(self.paths) + 1), len(self.tag) - 1, skipped))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if self.count[tag]:
            while True:
                closed = self.open.pop()[0]
                self.count[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        _, path, element, skipped = self.open[-1]
        if not skipped:
            self.nodes.append((path, element, self.block, data))


def _leave_out_other_parts(page: _Page) -> None:
    """Drop the text of elements that name themselves as something else than the article.

    A name does not count for an element around the article itself: one that holds most of
    the text and a main heading, or nearly all text of a page without such a heading.
    """
    if not page.other:
        return
    size, heads = [0] * len(page.tag), [int(tag == "h1") for tag in page.tag]
    for _, element, _, data in page.nodes:
        if page.tag[element] != "a":
            size[element] += len(data.strip())
    for e in range(len(size) - 1, 0, -1):
        size[page.parent[e]] += size[e]
        heads[page.parent[e]] += heads[e]
    # The nearest element around the article, or -1 in other parts.
    around = [0] * len(size)
    for e in range(1, len(size)):
        top = around[e] = around[page.parent[e]]
        if top >= 0 and e in page.other:
            holds = size[e] > 0.5 * size[top] if heads[e] else size[e] > 0.8 * size[top] and not heads[top]
            around[e] = e if holds else -1
    page.nodes = [n for n in page.nodes if around[n[1]] >= 0]


def _inside(page: _Page, tops: set[int]) -> list[bool]:
    """Whether each element is one of ``tops`` or in one."""
    inside = [e in tops for e in range(len(page.tag))]
    for e in range(1, len(inside)):
        inside[e] = inside[e] or inside[page.parent[e]]
    return inside


def _link_lists(page: _Page) -> set[int]:
    """Elements that hold three links or more and hardly any other text, as menus without a name do."""
    in_link = _inside(page, {e for e, tag in enumerate(page.tag) if tag == "a"})
    size, linked, links, longest = ([0] * len(page.tag) for _ in range(4))
    for e in {n[1] for n in page.nodes if page.tag[n[1]] == "a" and not n[3].isspace()}:
        links[e] = 1
    for _, e, _, data in page.nodes:
        letters = sum(map(str.isalnum, data))
        size[e] += letters
        if in_link[e]:
            linked[e] += letters
        else:
            longest[e] = max(longest[e], letters)
    for e in range(len(size) - 1, 0, -1):
        longest[page.parent[e]] = max(longest[page.parent[e]], longest[e])
        for held in (size, linked, links):
            held[page.parent[e]] += held[e]
    return {e for e, n in enumerate(links) if n >= 3 and linked[e] >= 0.9 * size[e] and longest[e] <= 10}


def _article(page: _Page) -> list[bool]:
    """Whether the text of each element belongs to the article."""
    nodes = [n for n in page.nodes if not n[3].isspace()]
    if not nodes:
        return _inside(page, set())
    path = np.array([n[0] for n in nodes])
    length = np.array([len(n[3]) for n in nodes], float)
    marks = np.array([sum(map(n[3].count, PUNCTUATION)) for n in nodes], float)
    times = np.maximum(np.bincount(path), 1)
    ratio = (np.bincount(path, length) / times) * (1 + np.bincount(path, marks) / times)
    along = ratio[path]
    smooth = np.convolve(np.concatenate((along[:1], along[:1], along, along[-1:], along[-1:])), SMOOTHING, "valid")
    fused = np.bincount(path, smooth * length) / np.maximum(np.bincount(path, length), 1)
    chosen = fused[path] >= 0.5 * np.dot(fused[path], length) / length.sum()
    # Text length below every element; children have larger numbers than their parents.
    held = [0.0] * len(page.tag)
    for (_, element, _, _), n, yes in zip(nodes, length, chosen, strict=True):
        held[element] += n if yes else 0.0
    for e in range(len(held) - 1, 0, -1):
        held[page.parent[e]] += held[e]
    # All articles that the page marks, or else the deepest element with most of the content and the sections of the rest.
    named = {e for e, tag in enumerate(page.tag) if tag in ARTICLES and held[e]}
    if named:
        return _inside(page, named)
    lists = _inside(page, _link_lists(page))
    if any(lists):
        page.nodes = [n for n in page.nodes if not lists[n[1]]]
        return _article(page)
    best = max(e for e in range(len(held)) if held[e] >= 0.8 * held[0])
    while best and page.tag[best] not in SECTIONS:
        best = page.parent[best]
    inside, around = _inside(page, {best}), {0}
    while best:
        best = page.parent[best]
        around.add(best)
    rest = {e for (_, e, _, _), yes in zip(nodes, chosen, strict=True) if yes and not inside[e] and page.tag[e] != "a"}
    tops = set()
    for e in rest - around:
        while page.tag[e] not in SECTIONS and page.parent[e] not in around:
            e = page.parent[e]
        tops.add(e)
    # Of an element around them all, only its own text counts, not the menus beside them.
    return [a or b or e in rest for e, (a, b) in enumerate(zip(inside, _inside(page, tops), strict=True))]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line, with single spaces inside; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _leave_out_other_parts(page)
    inside = _article(page)
    blocks: dict[int, list[str]] = {}
    for _, element, block, data in page.nodes:
        if inside[element]:
            blocks.setdefault(block, []).append(data)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


@F.pandas_udf(T.StringType())
def main_text_column(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``main_text`` of a column; missing pages have an empty text."""
    for html in pages:
        yield html.map(main_text)


def extract_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages`` and its length in code points."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    read = pages.select("page_id", "url", main_text_column("html").alias("text"))
    return read.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
