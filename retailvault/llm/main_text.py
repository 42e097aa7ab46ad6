"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Every element gets the number of characters per tag below it,
lowered where much of the text is link text.  The element whose children have the largest sum of
densities holds the article; the smallest density on the path from it up to the body is the
threshold that its neighbours must reach to count as article too.  An ``article`` or ``main`` element
around the densest part is taken whole, short paragraphs and headline included.

Names such as ``sidebar`` only take small parts out.  A form or a ``content sidebar`` element that holds
nearly all text of its page is what the page is about, and stays.

Defined results: a null or empty page, and one without text, gives the empty text; unclosed tags,
stray end tags and cut-off pages are read as far as they go.  Repeated rows stay repeated.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"'<]+|"[^"<]*"|'[^'<]*')*+>|[^>]*(?:>|\Z))""", re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s>/=])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg object".split())
#: Elements that never belong to an article.
NEVER_TAGS = frozenset("nav footer button select menu head audio video canvas".split())
#: Elements that belong to it only if they hold nearly all text of the page.
SELDOM_TAGS = frozenset("aside form dialog".split())
#: The same for words in an element's class, id or role.
NEVER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu nav navbar navigation newsletter notice notices pagination related reply respond".split())
SELDOM_WORDS = frozenset(
    "alert banner login modal popup promo search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that turn a name into a remark on the layout, as in ``with-sidebar``.
LAYOUT_WORDS = frozenset("no non has with without".split())
#: The same for a page header; inside an article, such elements hold its headline.
HEADER_WORDS = frozenset("header masthead topbar".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr "
    "html legend li main ol option p pre section summary table caption tbody tfoot thead tr ul".split())
#: An open element of the second kind ends where an element of the first kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}} | {b: {"p"} for b in BLOCKS - {"li", "dt", "dd", "tr", "option", "body", "html"}}
#: Elements that an end tag or an implied end inside them does not close.
WALLS = frozenset("article main section div table td th ul ol dl body html blockquote".split())


NEVER, SELDOM = 2, 1
#: A part named as boilerplate stays if it holds this many times the text outside all such parts, in three paragraphs or more.
WRAPS = 4


def part_kind(tag: str, attributes: str, in_article: bool) -> int:
    """NEVER or SELDOM if an element's name, or what it is called, speaks against its being part of the article, else 0."""
    if tag in NEVER_TAGS or (tag == "header" and not in_article):
        return NEVER
    kind = SELDOM if tag in SELDOM_TAGS else 0
    if len(attributes) < 4:
        return kind
    if HIDDEN.search(" " + attributes):
        return NEVER
    if tag in ("html", "body", "article", "main"):
        return kind
    for m in MARKS.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = WORDS.findall(name)
            if LAYOUT_WORDS.isdisjoint(words):
                if not NEVER_WORDS.isdisjoint(words) or (not in_article and not HEADER_WORDS.isdisjoint(words)):
                    return NEVER
                if not SELDOM_WORDS.isdisjoint(words):
                    kind = SELDOM
    return kind


class Page:
    """A page's elements in document order; an element's number is larger than its parent's."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.kinds, self.inside = ["html"], [0], [0], [False]
        self.texts: list[tuple[int, str]] = []  # element and text; "\n" between blocks
        self.stack = [0]
        at = 0
        while True:
            m = TOKEN.search(html, at)
            if (m.start() if m else len(html)) > at:
                self.text(html[at:m.start() if m else len(html)])
            if not m:
                break
            at = m.end()
            if m[2]:
                tag = m[2].lower()
                if m[1]:
                    self.end(tag)
                elif tag in RAW and not (tag == "svg" and m[3].endswith("/>")):
                    close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                    at = close.end() if close else len(html)
                else:
                    self.start(tag, m[3])
        self.drop_named_parts()

    def text(self, raw: str) -> None:
        if self.kinds[self.stack[-1]] != NEVER:
            self.texts.append((self.stack[-1], SPACE.sub(" ", unescape(raw))))

    def drop_named_parts(self) -> None:
        """Leave out the text of parts that are SELDOM article, unless they hold nearly all text."""
        if SELDOM not in self.kinds:
            return
        n = len(self.tags)
        part = [0] * n  # the innermost such part that an element lies in
        for i in range(1, n):
            part[i] = i if self.kinds[i] == SELDOM else part[self.parents[i]]
        chars, paragraphs = [0] * n, [0] * n
        for i, text in self.texts:
            chars[part[i]] += len(text.strip())
        for i, tag in enumerate(self.tags):
            paragraphs[part[i]] += tag == "p" and self.kinds[i] != NEVER
        dropped = [False] * n
        for i in range(1, n):
            wraps = chars[i] > WRAPS * chars[0] and paragraphs[i] > 2
            dropped[i] = not wraps if part[i] == i else dropped[self.parents[i]]
        self.texts = [(i, text) for i, text in self.texts if text == "\n" or not dropped[i]]

    def block(self) -> None:
        if self.texts and self.texts[-1][1] != "\n":
            self.texts.append((self.stack[-1], "\n"))

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "td", "th", "hr"):
            self.text(" ")
        ended = ENDS.get(tag, ())
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.tags[self.stack[depth]] in ended:
                del self.stack[depth:]
                break
            if self.tags[self.stack[depth]] in WALLS:
                break
        if tag in BLOCKS:
            self.block()
        if tag in VOID:
            return
        up = self.stack[-1]
        self.tags.append(tag)
        self.parents.append(up)
        self.inside.append(self.inside[up] or tag in ("article", "main"))
        self.kinds.append(NEVER if self.kinds[up] == NEVER else part_kind(tag, attributes, self.inside[up]))
        self.stack.append(len(self.tags) - 1)

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block()
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.tags[self.stack[depth]]
            if open_tag == tag:
                del self.stack[depth:]
                return
            if open_tag in WALLS and tag not in WALLS:
                return


def densities(page: Page) -> tuple[list[float], list[float]]:
    """Each element's link-adjusted characters per tag, and the sum of them over its children and own text."""
    n = len(page.tags)
    chars, own, tags, link_chars, link_tags = [0] * n, [0] * n, [1] * n, [0] * n, [0] * n
    for i, text in page.texts:
        own[i] += len(text.strip())
    for i in range(n - 1, -1, -1):
        chars[i] += own[i]
        if page.tags[i] == "a":
            link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
        if i:
            up = page.parents[i]
            for counts in (chars, tags, link_chars, link_tags):
                counts[up] += counts[i]
    page_links = link_chars[0] / max(1, chars[0])
    density, sums = [0.0] * n, [float(x) for x in own]
    for i in range(n):
        c, linked = chars[i], link_chars[i]
        if c:
            base = math.log(c * linked / max(1, c - linked) + page_links * c + math.e)
            ratio = c / max(1, linked) * tags[i] / max(1, link_tags[i])
            density[i] = c / tags[i] * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base + 1e-9), 1.0)
            if i:
                sums[page.parents[i]] += density[i]
    return density, sums


def main_text(html: str | None) -> str:
    """The article's text: one line for each block, in page order."""
    if not html:
        return ""
    page = Page(html)
    density, sums = densities(page)
    best = max(range(len(sums)), key=lambda i: (sums[i], -i))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    floor = min(density[i] for i in path)
    for kind in ("main", "article"):
        best = next((i for i in reversed(path) if page.tags[i] == kind), best)
    bounded = page.tags[best] in ("article", "main")
    above = set(path[path.index(best) + 1:])

    def joins(i: int) -> bool:
        """Whether a neighbour of the path belongs to the article: a headline, or dense enough where no element bounds it."""
        return page.tags[i] in ("h1", "h2") or (density[i] >= floor > 0 and not bounded)

    chosen = [False] * len(page.tags)
    for i, up in enumerate(page.parents):
        chosen[i] = i == best or (i > 0 and (chosen[up] or (up in above and i not in above and joins(i))))
    blocks = "".join(text if text == "\n" or chosen[i] else "" for i, text in page.texts).split("\n")
    return "\n".join(b for b in (SPACE.sub(" ", x).strip() for x in blocks) if b)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """The given pages with the column ``text`` added (or replaced) and the column ``html`` left out.

    Pages are read where they lie: no shuffle, one page in memory at a time beside its Arrow batch.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    schema = pages.select(*[F.col(f"`{c}`") for c in kept]).withColumn(text, F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, text])

    return pages.select(*[F.col(f"`{c}`") for c in [*kept, html]]).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
