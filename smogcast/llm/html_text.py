"""Main text of web pages.

The standard library's parser streams through a page once. Its events give lines (blocks of text between
block-level tags), each with its text-to-tag ratio and the elements around it. What menus, headers,
footers, sidebars, notices, adverts, forms, scripts and comments hold is left out. But forms, and blocks
that only a class, id or role marks, may also wrap the whole page: one that holds the main element or most
of the dense text stays. The ratios of the other lines are smoothed with a Gaussian and split by a threshold between their two clusters; the
lines above it are dense text and show which element is the content region. All of that region's lines
make up the result, short ones too, so headings and one-word paragraphs stay.

A null or empty html gives an empty text. Repeated pages each get a result. Other columns take no part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import read_table

#: Elements that never hold main text.
LEFT_OUT = frozenset("nav footer aside script style noscript template head title button select option textarea iframe object svg canvas dialog menu".split())
#: Elements that a head can hold; any other ends it, as its end tag is optional.
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
#: Classes, ids and roles that mark such elements when the tag doesn't, alone or joined as in "cookie-banner".
MARKS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer contentinfo complementary search cookie cookies consent gdpr notice alert popup modal newsletter subscribe "
    "comment comments disqus share sharing social related recommended widget pagination".split()
)
#: Those of them whose text may be longer than the page's own.
LONG_MARKS = frozenset("comment comments disqus cookie cookies consent gdpr related recommended".split())
#: Elements that can be a content region.
REGIONS = frozenset("html body main article section div td table".split())
#: Elements that go on within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements of running text; what they are called says nothing about the page's parts.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Share of the dense text that an element must hold to be the region.
MOST = 0.8
#: The same for a form or marked block with an article in it to stay.
WITH_ARTICLE = 0.5


class _Lines(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, bool]] = []  # tags that leave out or enclose, whether they leave out, and whether they have a number
        self.around: list[int] = []  # numbers of the open regions and wrappers
        self.kinds: list[str] = []  # tag of each of these by number
        self.wrappers: dict[int, bool] = {}  # forms and marked blocks by number, and whether they may be long
        self.silent = 0
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, max(self.tags, 1), tuple(self.around)))
            self.tags = 0
        self.parts.clear()

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()
            self.silent -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in IN_HEAD:
            self.end_head()
        if tag in INLINE and not attrs:
            return
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        out = tag in LEFT_OUT or tag == "header" and "article" not in (t for t, _, _ in self.open)
        wrapper, long = tag == "form", False
        if attrs and not out and tag not in ("html", "body", "main", "article"):
            named = dict(attrs)
            names = [re.findall(r"[a-z]+", name) for k in ("class", "id", "role") for name in (named.get(k) or "").lower().split()]
            marks = {word for words in names if MARKS.issuperset(words) for word in words}
            out = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in (named.get("style") or "").replace(" ", "")
            if tag in INLINE:
                out = out or bool(marks)
            elif tag not in PROSE:
                wrapper, long = wrapper or bool(marks), not marks.isdisjoint(LONG_MARKS)
        numbered = tag in REGIONS or wrapper and not out
        if out or numbered:
            self.open.append((tag, out, numbered))
            self.silent += out
            if numbered:
                if wrapper:
                    self.wrappers[len(self.kinds)] = long
                self.around.append(len(self.kinds))
                self.kinds.append(tag)
        elif any(t == tag for t, _, _ in self.open):
            self.open.append((tag, False, False))  # so that its end tag does not close the outer one

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if any(t == tag for t, _, _ in self.open):
            while True:
                closed, out, numbered = self.open.pop()
                self.silent -= out
                if numbered:
                    self.around.pop()
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.silent and not data.isspace():
            self.end_head()
        if not self.silent:
            self.parts.append(data)


def _dense(lines: list[tuple[str, int, tuple[int, ...]]], sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the upper cluster of the smoothed text-to-tag ratios."""
    ratios = np.array([len(text) / tags for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), "valid")
    threshold = smooth.mean()
    for _ in range(20):
        upper = smooth >= threshold
        if upper.all():
            break
        middle = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(middle - threshold) < 1e-9:
            break
        threshold = middle
    return smooth >= threshold


def _left_out(parser: _Lines) -> set[int]:
    """Forms and marked blocks that do not hold the page's content."""
    if not parser.wrappers or not parser.lines:
        return set()
    weight: dict[int, int] = defaultdict(int)
    inside: dict[int, set[str]] = defaultdict(set)
    total = 0
    for (text, _, around), dense in zip(parser.lines, _dense(parser.lines)):
        total += len(text) * int(dense)
        for i, n in enumerate(around):
            if n in parser.wrappers:
                weight[n] += len(text) * int(dense)
                inside[n].update(parser.kinds[m] for m in around[i + 1 :])

    def stays(n: int, long: bool) -> bool:
        least = 1 if long else WITH_ARTICLE if "article" in inside[n] else MOST
        return "main" in inside[n] or weight[n] >= least * total

    return {n for n, long in parser.wrappers.items() if not stays(n, long)}


def extract_text(html: str) -> str:
    """The main text: the lines of the content region, one space apart."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    out = _left_out(parser)
    lines = [x for x in parser.lines if out.isdisjoint(x[2])]
    if not lines:
        return ""
    articles = {n for n, kind in enumerate(parser.kinds) if kind in ("article", "main")}
    if inside := [text for text, _, around in lines if not articles.isdisjoint(around)]:
        return " ".join(inside)
    weight: dict[int, int] = defaultdict(int)
    total = 0
    for (text, _, around), dense in zip(lines, _dense(lines)):
        if dense:
            total += len(text)
            for n in around:
                weight[n] += len(text)
    # Regions are numbered from the outside in, so the last heavy one is the innermost.
    region = max((n for n, w in weight.items() if w >= MOST * total), default=None)
    return " ".join(text for text, _, around in lines if region is None or region in around)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [extract_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
