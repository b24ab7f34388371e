"""Extracts the main text of web pages by scoring the page's tree.

Each paragraph earns points for its length and commas and passes them to the
elements around it: all to its parent, half to the next one up, and less
further up. An element's points are discounted by its share of link text. The
best element is the article's container, and what stands beside it and isn't mostly
links is kept with it. Where the page marks the article itself, that is the container. Elements that by their tag, role or class are no
part of an article (menus, adverts, forms, scripts, comments) are left out
before anything is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# These end an open paragraph and separate blocks of text; other tags stand inside a line.
BLOCK = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
NEVER_TEXT = frozenset("""aside button canvas datalist dialog embed footer form head iframe input menu nav noscript object
script select style svg template textarea title video audio""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class or id that mark an element as no part of the article, whatever else they say.
NOT_ARTICLE = frozenset("""ad ads adv advert adverts advertisement advertising adsense advertorial banner breadcrumb breadcrumbs
comment comments commenting consent cookie cookies discussion disqus foot footer masthead menu modal nav navbar navigation
newsletter notice overlay pager pagination popup promo promoted promotion recommended related replies reply respond share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# These mark the page's frame, unless they belong to the article (its headline, for instance).
PAGE_FRAME = frozenset("bottom head header top".split())
ARTICLE = frozenset("article blog content entry post story".split())
# A class that begins so tells what stands beside an element or is missing.
_BESIDE = re.compile(r"(?:has|no|with|without)[-_A-Z]")

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Element:
    __slots__ = ("tag", "parent", "skipped", "in_article", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent, skipped: bool, in_article: bool):
        self.tag, self.parent, self.skipped, self.in_article = tag, parent, skipped, in_article
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


class _Page(HTMLParser):
    """Collects a page's blocks of text with the element that each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, False, False)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self.pieces: list[str] = []
        self.links = self.link_chars = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars = [], 0

    def _close(self, at: int) -> None:
        self._end_block()
        del self.open[at:]

    def _unwanted(self, tag: str, attrs: list, parent: _Element) -> bool:
        if tag in NEVER_TEXT:
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        if tag == "header" and not parent.in_article:
            return True
        if not attrs:
            return False
        values = dict(attrs)
        if "hidden" in values or (values.get("aria-hidden") or "").lower() == "true" or \
                (values.get("role") or "").lower() in ROLES or _HIDDEN.search(values.get("style") or ""):
            return True
        names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
        words = {w.lower() for name in names if not _BESIDE.match(name) for w in _WORD.findall(name)}
        return bool(words & NOT_ARTICLE) or not parent.in_article and bool(words & PAGE_FRAME) and not words & ARTICLE

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID and tag != "hr" or tag not in BLOCK and tag not in NEVER_TEXT:
            if tag not in VOID and attrs and not self.open[-1].skipped and self._unwanted(tag, attrs, self.open[-1]):
                self._push(tag, True)
            return
        self._end_block()
        if tag == "hr":
            return
        # A paragraph ends where a block begins, and an item where the next one does.
        if self.open[-1].tag == "p" and tag in BLOCK or self.open[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
            self._close(len(self.open) - 1)
        self._push(tag, self.open[-1].skipped or self._unwanted(tag, attrs, self.open[-1]))

    def _push(self, tag: str, skipped: bool) -> None:
        self._end_block()
        parent = self.open[-1]
        self.open.append(_Element(tag, parent, skipped, parent.in_article or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCK and self.open[-1].tag == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return
            if self.open[at].tag in ("article", "main", "table") and tag not in ("body", "html", "article", "main", "table"):
                break
        if tag in BLOCK:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.pieces.append(data)
            if self.links:
                self.link_chars += len(data)


def _best(blocks: list[tuple[_Element, str, int]]) -> _Element:
    seen: dict[int, _Element] = {}
    for element, text, link_chars in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        # A paragraph hands its points on; text right inside a container is a paragraph of its own.
        share = 1.0 if element.tag in ("div", "section", "article", "main", "body", "td", "") else 0.0
        while element is not None:
            seen[id(element)] = element
            element.points += points * share
            element.chars += len(text)
            element.link_chars += link_chars
            share = 1.0 if not share else share / 2 if share > 0.3 else share * 2 / 3
            element = element.parent
    return max(seen.values(), key=_Element.score)


def main_text(html: str | None) -> str:
    """The article's blocks of text in page order, one per line.

    White space within a block becomes one space. A page without an article,
    or no page at all, gives an empty text.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    if not page.blocks:
        return ""
    best = _best(page.blocks)
    above: list[_Element] = []  # the elements around the container
    element = best
    while element is not None:
        if element.tag in ("article", "main"):  # the article is marked as such
            best, above = element, []
            break
        element = element.parent
        above.append(element)

    def kept(element: _Element) -> bool:
        while element is not None and element is not best:
            if element.parent is not None and element.parent in above:  # beside the container
                return 2 * element.link_chars < element.chars
            element = element.parent
        return element is best

    return "\n".join(text for element, text, _ in page.blocks if kept(element))


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``out_col``, the main text of the
    whole page. Every row is kept; a null page has an empty text. A column that is
    already named ``out_col`` is replaced."""
    others = [c for c in pages.columns if c not in (html_col, out_col)]
    columns = pages.select(*others, F.col(html_col).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, out_col])

    return columns.mapInArrow(run, columns.drop(html_col).withColumn(out_col, F.lit("")).schema)
