"""Main-text extraction by line-block distribution.

Markup is stripped so that every block element becomes a line. The text lengths of a few
neighbouring lines are summed in a sliding window; where the sum surges, the article
starts, and where it dives to nothing, it ends. Links add nothing to the sums. Lines of
menus, notices and other page furniture, told by their elements, are taken out first, so
that they don't tear an article apart. Elements that mark an article only change how much
a line weighs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm import corpus
from assayflow.session import ship_package

WINDOW_LINES = 3
#: Characters in a window from which on an article can start.
SURGE_CHARS = 80
#: What a character counts inside and outside articles, on pages that mark any.
INSIDE_WEIGHT, OUTSIDE_WEIGHT = 2, 0.25
_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_TAG_STOP = re.compile(r"""[>"']""")
#: Elements whose content is not text of the page.
UNREAD = frozenset("script style textarea title noscript template svg iframe select".split())
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html head legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold page furniture, and words in a class, id or role that mark it.
FURNITURE = frozenset("nav aside footer button dialog menu head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACE = re.compile(r"\s+")


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article"):
        return False
    words = re.split(r"[^a-z0-9]+", " ".join(_ATTRIBUTE.findall(attributes)).lower()) if attributes else ()
    return not FURNITURE_NAMES.isdisjoint(words)


@dataclass
class Line:
    text: str
    #: Characters outside links.
    plain: int
    furniture: bool
    in_article: bool
    in_form: bool


def _tag_end(page: str, at: int, quotes: bool) -> tuple[int, bool]:
    """Where the first > outside quotes is. After a quote that never ends, quotes no longer count."""
    place = at
    while quotes and (mark := _TAG_STOP.search(page, place)):
        if mark[0] == ">":
            return mark.start(), True
        place = page.find(mark[0], mark.end()) + 1
        quotes = place > 0
    return page.find(">", at), False


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, lower-case name, whether an end tag, and attributes of every tag.

    Comments and declarations have no name, and elements of UNREAD come as one nameless piece.
    Every character is looked at a fixed number of times, however broken the page is.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while 0 <= (start := page.find("<", at)):
        if page.startswith("<!--", start):
            stop = page.find("-->", start + 4)
            at = stop + 3 if stop >= 0 else len(page)
            yield start, at, "", False, ""
            continue
        if start > last:
            return
        found = _NAME.match(page, start)
        if not found:
            at = page.find(">", start) + 1 if page[start + 1:start + 2] in ("!", "?") else start + 1
            if at > start + 1:
                yield start, at, "", False, ""
            continue
        stop, quotes = _tag_end(page, found.end(), quotes)
        name, closing = found[2].lower(), bool(found[1])
        at = stop + 1
        if name in UNREAD and not closing:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            yield start, at, "", False, ""
        else:
            yield start, at, name, closing, page[found.end():stop]


def lines(page: str) -> list[Line]:
    """The text lines of a page, one for every run of text between block elements."""
    found: list[Line] = []
    parts: list[str] = []
    # Open elements that matter: name, whether page furniture, whether an article.
    stack: list[tuple[str, bool, bool]] = []
    opened: Counter[str] = Counter()
    furniture = article = link = linked = at = 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(Line(text, max(0, len(text) - linked), furniture > 0, article > 0, opened["form"] > 0))
        parts.clear()
        linked = 0

    for start, stop, name, closing, attributes in tags(page):
        if at < start:
            parts.append(page[at:start])
            linked += link and start - at
        at = stop
        if name in BLOCKS:
            close()
            link = 0
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            link = int(not closing)
        if not name or name in VOID or not closing and attributes.endswith("/") and name not in BLOCKS:
            continue
        if not closing:
            bad = _is_furniture(name, attributes, article > 0)
            if bad or name in BLOCKS and name != "p":
                stack.append((name, bad, name in ARTICLE))
                opened[name] += 1
                furniture += bad
                article += name in ARTICLE
        elif opened[name]:
            # An end tag also closes what was left open inside.
            while True:
                top, bad, is_article = stack.pop()
                opened[top] -= 1
                furniture -= bad
                article -= is_article
                if top == name:
                    break
    parts.append(page[at:])
    close()
    return found


def article_lines(lengths: np.ndarray, marked: np.ndarray, surge: int) -> np.ndarray:
    """Which lines lie between a surge of the window sums and the next dive.

    A dive is a window without text. Lines in and outside ``marked`` elements have window
    sums and distances of their own, so that neither surges by its neighbours' text, nor is
    torn apart by it. If no window reaches
    ``surge``, the region with the largest sum is taken, so a short article is not lost.
    """
    keep = np.zeros(len(lengths), bool)
    regions = []
    for part in (np.flatnonzero(marked), np.flatnonzero(~marked)):
        filled = np.flatnonzero(lengths[part])
        if len(filled):
            sums = np.convolve(lengths[part], np.ones(WINDOW_LINES))[WINDOW_LINES - 1:]
            for r in np.split(filled, np.flatnonzero(np.diff(filled) > WINDOW_LINES) + 1):
                span = slice(r[0], r[-1] + 1)
                regions.append((sums[span].max(), part[span]))
    enough = min([surge, max((peak for peak, _ in regions), default=surge)])
    for peak, own in regions:
        if peak >= enough:
            keep[own] = True
    return keep


def extract(page: str | None) -> str:
    """Main text of a whole page: its blocks, divided by empty lines; empty if there is none.

    Where the page marks an article, text inside weighs more than text outside, but a story
    outside still surges: the marked elements may be mere teasers.
    """
    found = [x for x in lines(page or "") if not x.furniture]
    # Forms are furniture, too, unless the page's text is mostly inside them.
    inside = sum(x.plain for x in found if x.in_form)
    if 2 * inside <= sum(x.plain for x in found):
        found = [x for x in found if not x.in_form]
    marked = np.array([x.in_article for x in found], bool)
    lengths = np.array([x.plain for x in found], float)
    if marked.any():
        lengths = np.where(marked, np.maximum(lengths, 1) * INSIDE_WEIGHT, lengths * OUTSIDE_WEIGHT)
    keep = article_lines(lengths, marked, SURGE_CHARS)
    return "\n\n".join(x.text for x, k in zip(found, keep) if k)


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to ``pages``, from column ``html``.

    A null page has empty text. Columns of the same names are replaced; repeated rows get
    equal results.
    """

    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(page) for page in batch], dtype=object)

    return corpus.without(pages, "text", "n_chars").withColumn("text", found("html")).withColumn("n_chars", F.length("text").cast("long"))
