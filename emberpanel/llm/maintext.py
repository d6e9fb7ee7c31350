"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams through a page. Text up to the next block-level tag is a line;
its ratio is its characters over the tags met in it. Menus and link lists have many tags for little
text, articles the reverse. Ratios are smoothed with a Gaussian along the page, so that a short
paragraph counts with its neighbours, and lines above the page's spread of ratios form clusters. Each
cluster selects the region it lies in: the article, or else the nearest section of the page. Where no
article is selected, sections are parts of one text: the page's main element is kept whole, or without
one everything inside the smallest region around all selected ones. All lines of a kept region stay,
however short.

Parts that are named for what they are (navigation, footers, forms, scripts, adverts, notices,
comments and the like) are left out of lines and ratios from the start. Names settle small parts only: an
element that holds the page's article or nearly all its text stays, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGMA = 1.5

# Elements without article text.
SKIPPED = frozenset("""aside button canvas datalist dialog embed footer form head iframe input math menu nav noscript
object script select style svg template textarea title""".split())
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; any other tag ends it.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt
s samp small span strike strong sub sup time tt u var wbr""".split())
REGIONS = frozenset("article main section div td body".split())
# Words in class, id and role attributes that mark a part as no article text.
OTHER_PARTS = frozenset("""ad ads adsense advert advertisement adverts advertising banner breadcrumb breadcrumbs byline-ad
comment comments consent contentinfo cookie cookies copyright disclaimer discussion disqus donate footer gdpr masthead menu
menubar modal nav navbar navigation newsletter notice notices notification overlay pagination paywall popup promo promoted
promotion recommended related reply replies search share sharing sidebar sidenav signup skip social sponsor sponsored
subscribe subscription teaser toolbar widget""".split())
# Some of these words also name sections of an article, as in "related-work". There, links decide.
TOPICS = frozenset("donate recommended related search share sharing social".split())
# These also tell how a page is laid out, as in "with-sidebar".
LAYOUTS = TOPICS | frozenset("ad ads banner menu nav navbar notice sidebar toolbar".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An element with this share of a page's text is no small part of it. A topic has a paragraph's text at least.
NEARLY_ALL, PARAGRAPH = 0.8, 80


def _other_part(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element holds something else than article text."""
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        tag_words = {v.lower() for k, v in attrs if k in ("class", "id") and v for v in v.split()}
        return tag == "article" and bool(tag_words & {"comment", "reply", "ad", "advert", "teaser"})
    for key, value in attrs:
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        if key in ("class", "id", "role") and value and any(w.lower() in OTHER_PARTS for w in _WORD.findall(value)):
            return True
    return False


def _named_by(tag: str, attrs: list[tuple[str, str | None]], words: frozenset[str]) -> bool:
    """Whether a section or div is set apart by nothing but some of these ``words``."""
    found = {w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in _WORD.findall(v)} & OTHER_PARTS
    return tag in ("section", "div") and bool(found) and found <= words


class _Holders(HTMLParser):
    """Finds elements that are named as other parts of a page and yet hold its text, by their places in the source."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: name, place if suspect, whether its text may save it, text and link text before it.
        self.open: list[tuple[str, tuple[int, int] | None, bool, int, int]] = []
        self.count = Counter()
        self.suspects: list[tuple[int, int]] = []
        self.chars = self.links = 0
        self.topics: dict[tuple[int, int], int] = {}
        self.large: dict[tuple[int, int], int] = {}
        self.best: tuple[int, int] | None = None
        self.around_best: list[tuple[int, int]] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            return
        in_article = self.count["article"] + self.count["main"] > 0
        suspect = self.getpos() if _other_part(tag, attrs, in_article) else None
        open_to_doubt = suspect is not None and (tag == "form" or _named_by(tag, attrs, TOPICS if in_article else LAYOUTS))
        self.open.append((tag, suspect, open_to_doubt, self.chars, self.links))
        self.count[tag] += 1
        if suspect:
            self.suspects.append(suspect)

    def handle_endtag(self, tag):
        if self.count[tag]:
            while self.leave() != tag:
                pass

    def leave(self) -> str:
        tag, suspect, open_to_doubt, chars, links = self.open.pop()
        self.count[tag] -= 1
        chars, links = self.chars - chars, self.links - links
        if suspect:
            self.suspects.pop()
            if open_to_doubt and chars >= PARAGRAPH and 3 * links < chars:
                (self.topics if self.count["article"] + self.count["main"] else self.large)[suspect] = chars
        elif tag in ("article", "main"):
            rank = (-len(self.suspects), chars)
            if self.best is None or rank > self.best:
                self.best, self.around_best = rank, self.suspects.copy()
        return tag

    def handle_data(self, data):
        if not self.open or self.open[-1][0] not in ("script", "style", "title"):
            size = len(data) - data.count(" ")
            self.chars += size
            if self.count["a"]:
                self.links += size

    def found(self) -> set[tuple[int, int]]:
        while self.open:
            self.leave()
        if self.best is None:
            return {place for place, chars in self.large.items() if chars > NEARLY_ALL * self.chars}
        return {*self.topics, *self.around_best}


class _Lines(HTMLParser):
    """Collects lines of text with their tag counts and the region each lies in.

    ``holders`` are places of elements that stay whatever they are called. ``doubt`` tells that there may be some.
    """

    def __init__(self, holders: set[tuple[int, int]] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.holders, self.doubt = holders, False
        self.inside = Counter()  # open elements by name
        self.kept_chars = self.skipped_chars = 0
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self.open: list[tuple[str, bool, int]] = []  # element, whether it is skipped, its region
        self.parts: list[str] = []
        self.count = 0
        # Of every region: its element, and the region around it. Region 0 is the page.
        self.names, self.around = ["page"], [0]

    def end_line(self):
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.texts.append(text)
            self.tags.append(self.count)
            self.regions.append(self.open[-1][2] if self.open else 0)
            self.count = 0

    def _open(self, tag: str, skipped: bool, region: int):
        self.open.append((tag, skipped, region))
        self.inside[tag] += 1

    def _drop(self, depth: int):
        self.inside.subtract(name for name, _, _ in self.open[depth:])
        del self.open[depth:]

    def _close(self, depth: int):
        self.end_line()
        self._drop(depth)

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1][1]:  # inside a skipped part only its nesting matters
            if self.open[-1][0] in ("head", "title") and tag == "body":
                self._close(0)
            elif self.open[-1][0] == "p" and tag not in INLINE:
                self._close(len(self.open) - 1)
            else:
                self.doubt |= tag in ("article", "main")
                if tag == self.open[-1][0] and tag not in VOID:
                    self._open(*self.open[-1])
                return
        if tag not in INLINE:
            self.end_line()
        self.count += 1
        if tag in VOID:
            return
        in_article = self.inside["article"] + self.inside["main"] > 0
        region = self.open[-1][2] if self.open else 0
        if _other_part(tag, attrs, in_article) and self.getpos() not in self.holders:
            self.doubt |= in_article and _named_by(tag, attrs, TOPICS)
            if tag in INLINE:
                self.parts.append(" ")
            self._open(tag, True, region)
        elif tag in REGIONS:
            if not self.inside["article"]:
                self.names.append(tag)
                self.around.append(region)
                region = len(self.names) - 1
            self._open(tag, False, region)

    def handle_endtag(self, tag):
        skipped = bool(self.open) and self.open[-1][1]
        if not skipped:
            self.count += 1
            if tag not in INLINE:
                self.end_line()
        if not self.inside[tag] or (skipped and tag not in (self.open[-1][0], "article", "main", "body")):
            return
        depth = len(self.open) - 1
        while self.open[depth][0] != tag:
            depth -= 1
        if skipped:
            self._drop(depth)
        else:
            self._close(depth)

    def handle_data(self, data):
        if self.open and self.open[-1][1]:
            self.skipped_chars += len(data) * (self.open[-1][0] not in ("script", "style", "head"))
        else:
            self.kept_chars += len(data)
            self.parts.append(data)


def content_regions(ratios: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Regions that hold a line whose smoothed ratio stands out on its page."""
    reach = int(3 * SIGMA)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SIGMA**2))
    weight = np.convolve(np.ones(len(ratios)), kernel, "same" if len(ratios) > 2 * reach else "full")
    smooth = np.convolve(ratios, kernel, "same" if len(ratios) > 2 * reach else "full")
    if len(smooth) > len(ratios):
        smooth, weight = smooth[reach:-reach], weight[reach:-reach]
    smooth = smooth / weight
    return np.unique(regions[smooth >= min(smooth.std(), smooth.max())])


def whole_regions(chosen: list[int], names: list[str], around: list[int]) -> set[int]:
    """All regions to keep for the chosen ones. Regions are numbered from the outside in."""
    if any(names[region] == "article" for region in chosen):
        return set(chosen)

    def with_inner(outer: list[bool]) -> list[bool]:
        for region in range(1, len(outer)):
            outer[region] |= outer[around[region]]
        return outer

    in_main = with_inner([name == "main" for name in names])
    if any(in_main[region] for region in chosen):
        return set(chosen) | {region for region, held in enumerate(in_main) if held}
    holds = [0] * len(names)
    for region in chosen:
        holds[region] = 1
    for region in range(len(names) - 1, 0, -1):
        holds[around[region]] += holds[region]
    top = max(region for region, n in enumerate(holds) if n == len(chosen))
    while names[top] == "section":  # a part of what is around it
        top = around[top]
    return {region for region, held in enumerate(with_inner([region == top for region in range(len(names))])) if held}


def _read(parser: HTMLParser, html: str | None) -> HTMLParser:
    parser.feed(html or "")
    parser.close()
    return parser


def main_text(html: str | None) -> str:
    """Article text of one page: lines of its content regions, in order, joined by one space."""
    parser = _read(_Lines(), html)
    if parser.doubt or parser.skipped_chars > parser.kept_chars:
        holders = _read(_Holders(), html).found()
        if holders:
            parser = _read(_Lines(holders), html)
    parser.end_line()
    if not parser.texts:
        return ""
    ratios = np.array([len(t) / max(n, 1) for t, n in zip(parser.texts, parser.tags)])
    regions = np.array(parser.regions)
    kept = whole_regions(content_regions(ratios, regions).tolist(), parser.names, parser.around)
    return " ".join(t for t, r in zip(parser.texts, parser.regions) if r in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars (code points); one row per input row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty page, or
    one without article text, gives an empty text. Markup may be unclosed or wrongly nested.
    """
    def rows(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    return (
        pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                     F.col("html").cast("string").alias("html"))
        .mapInArrow(rows, "page_id long, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def main_text_report(spark, data_dir: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
