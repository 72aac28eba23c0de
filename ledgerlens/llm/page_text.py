"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of a site share its template.  Pages are ordered by host and URL path, each is paired
with the one before it (the first of a host with the second), their lines are aligned by
longest common subsequence, and shared lines are deleted.  Markup then corrects what a pair
cannot show: menus, adverts and notices that differ on every page go, and lines of a marked
article stay even where the neighbour carries the same article.
"""

from __future__ import annotations

import functools
import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_positions
from .host_reputation import url_host, url_path
from .words import hash_strings, text_chunks

# An element is closed by its own tag if that ends in a slash which is no part of a value.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b"
    r"(?:/>|(?:[^>\"'/]++|/(?!>)|\"[^\"]*\"|'[^']*')*+(?:(?<=[\s\"'])/>|.*?(?:</\1\s*>|\Z)))"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>?"
    r"|<[!?/][^>]*>?|([^<]+|<)", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose text runs on within a line.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text.
_FRAME = set("nav footer aside form button select menu dialog head object video audio canvas".split())
# Words in the names of such blocks: what readers write, and other matter.
_COMMENT_NAMES = set("comment comments discussion disqus replies reply respond".split())
_FRAME_NAMES = _COMMENT_NAMES | set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer gdpr menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promoted promotion recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription toolbar widget widgets".split())
_MASTHEAD_NAMES = {"banner", "header", "masthead", "topbar"}
# Words that say only where a block stands or what it is made of.
_LAYOUT_NAMES = set(
    "area article articles bar block body bottom box btn button buttons card center col column container content entry form "
    "global group icons info inner item items left links list main outer page panel post posts primary region right row "
    "secondary section site slot stories sticky text top unit wrap wrapper".split())
FRAME, BODY, MAIN, ARTICLE, DOUBTFUL = "0123?"
COPY_SHARE = 0.8


@functools.lru_cache(maxsize=10_000)
def _frame_words(name: str) -> frozenset[str]:
    """The words by which a class or id names a block of the page's frame.  All its words must
    speak of frame or layout: ``related-posts`` does, ``related-work`` and ``share-price`` do not."""
    words = {word.lower() for word in _NAME_WORDS.findall(name)}
    known = words <= _FRAME_NAMES | _MASTHEAD_NAMES | _LAYOUT_NAMES
    return frozenset(words & (_FRAME_NAMES | _MASTHEAD_NAMES)) if known else frozenset()


def _place_inside(tag: str, attributes: str, in_article: bool) -> str | None:
    """FRAME if an element holds no article text, DOUBTFUL if only its name says so, else null."""
    if tag in _FRAME or tag == "header" and not in_article:
        return FRAME
    if not attributes or tag in ("html", "body", "main", "article"):
        return None
    own = {name.lower(): html.unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    if "hidden" in own or own.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(own.get("style", "")):
        return FRAME
    names = [*own.get("class", "").split(), own.get("id", ""), own.get("role", ""), own.get("aria-label", "")]
    words = set().union(*map(_frame_words, names))
    if in_article:
        words -= _MASTHEAD_NAMES - _FRAME_NAMES
    if not words:
        return None
    return DOUBTFUL if in_article and not words & _COMMENT_NAMES else FRAME


def page_lines(page: str) -> tuple[list[str], str]:
    """The lines of text of ``page``, a line to a block, and for each one where it stands:
    in the page's frame, its body, its main part or an article.

    A block inside an article that only its name calls part of the frame is believed to be one
    unless such blocks hold more text outside links than all the rest of the article."""
    lines, places, parts = [], [], []
    frame, depth, inside = "", 0, FRAME
    articles = mains = links = linked = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            lines.append(text)
            own = FRAME if inside == DOUBTFUL and 2 * linked > len(text) else inside
            places.append(own if frame else ARTICLE if articles else MAIN if mains else BODY)
        linked = 0

    for token in _TOKEN.finditer(page):
        raw, closing, tag, attributes, text = token.groups()
        if text:
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        elif tag:
            tag = tag.lower()
            whole = tag in _VOID or attributes[-1:] == "/" and attributes[-2:-1] in ("", " ", "\n", "\t", '"', "'")
            place = None if frame or closing or whole else _place_inside(tag, attributes, articles > 0)
            if tag == "br":
                parts.append(" ")
            elif tag not in _INLINE or frame == tag or place:
                end_line()
            if tag == "a" and not whole:
                links = 0 if closing else 1
            if frame and not closing and tag in ("article", "main", "body") and frame != tag:
                frame = ""  # an element that was never closed ends here
            if whole:
                continue
            if frame:
                depth += (tag == frame) * (-1 if closing else 1)
                frame = frame if depth else ""
            elif place:
                frame, depth, inside = tag, 1, place
            elif tag == "article":
                articles = max(0, articles + (-1 if closing else 1))
            elif tag == "main":
                mains = max(0, mains + (-1 if closing else 1))
        elif raw:
            end_line()
    end_line()
    size = dict.fromkeys((ARTICLE, DOUBTFUL), 0)
    for line, place in zip(lines, places):
        if place in size:
            size[place] += len(line)
    return lines, "".join(places).replace(DOUBTFUL, ARTICLE if size[DOUBTFUL] > size[ARTICLE] else FRAME)


def common_lines(own: np.ndarray, other: np.ndarray) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    where: dict[int, list[int]] = {}
    for j, line in enumerate(other.tolist()):
        where.setdefault(line, []).append(j)
    ends: list[int] = []
    last: list[tuple] = []
    for i, line in enumerate(own.tolist()):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            step = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(step)
            else:
                ends[k], last[k] = j, step
    found, step = [], last[-1] if last else None
    while step:
        found.append(step[0])
        step = step[1]
    return found[::-1]


def _main_text(lines: list[str], places: str, neighbour: np.ndarray) -> str:
    shared = common_lines(hash_strings(lines).view(np.int64), neighbour)
    if sum(len(lines[i]) for i in shared if places[i] != FRAME) > COPY_SHARE * sum(
            len(line) for line, place in zip(lines, places) if place != FRAME):
        shared = []  # the neighbour is a copy of the page, which says nothing about the template
    best = max(places, default=BODY)
    gone = set() if best == ARTICLE else set(shared)
    return " ".join(line for i, (line, place) in enumerate(zip(lines, places))
                    if place == best != FRAME and i not in gone)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``, ``url``, ``html``).

    Blocks of text are joined by single spaces in page order.  A page without text, an empty or
    a null one gives an empty text; pages without a host are neighbours of each other.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [page_lines(page) for chunk in text_chunks(batch["html"]) for page in chunk]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "lines": ["\n".join(lines) for lines, _ in parsed],
                                "places": [places for _, places in parsed]})

    def hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [page_lines(page)[0] for chunk in text_chunks(batch["html"]) for page in chunk]
            yield pd.DataFrame({"page_id": batch["page_id"], "hashes": [hash_strings(x).tobytes() for x in parsed]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [_main_text(lines.split("\n") if lines else [], places, np.frombuffer(other or b"", np.int64))
                     for lines, places, other in zip(batch["lines"], batch["places"], batch["hashes"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    placed = global_positions(pages.select("page_id", url_host(F.col("url")).alias("host"),
                                           url_path(F.col("url")).alias("path")), ["host", "path", "page_id"])
    placed = placed.select("page_id", "host", "position")
    before = placed.select((F.col("position") + 1).alias("position"), F.col("host").alias("host_before"),
                           F.col("page_id").alias("id_before"))
    after = placed.select((F.col("position") - 1).alias("position"), F.col("host").alias("host_after"),
                          F.col("page_id").alias("id_after"))
    neighbours = (placed.join(before, "position", "left").join(after, "position", "left")
                  .select(F.col("page_id").alias("of_page"),
                          F.when(F.col("host_before") == F.col("host"), F.col("id_before"))
                          .when(F.col("host_after") == F.col("host"), F.col("id_after")).alias("page_id")))
    hashes = pages.mapInPandas(hash_lines, "page_id long, hashes binary")
    # Rows that share a page_id have one neighbour between them.
    other_lines = (neighbours.join(hashes, "page_id").groupBy(F.col("of_page").alias("page_id"))
                   .agg(F.min("hashes").alias("hashes")))
    lines = pages.mapInPandas(parse, "page_id long, url string, lines string, places string")
    return (lines.join(other_lines, "page_id", "left")
            .mapInPandas(compare, "page_id long, url string, text string, n_chars long"))
