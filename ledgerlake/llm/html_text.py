"""Main text of web pages.

The page is read as a stream of parser events and cut into lines, one per
block of text. Each line has a text-to-tag ratio; the ratios are smoothed with
a Gaussian and clustered in two, and the upper cluster marks where the content
is. The smallest element that holds nearly all of it lies in the article, often
below its title or as one of its sections. The article is the outermost element
so named around it; its blocks are returned whole, short ones too, without the
parts that markup names as menus, notices, adverts, forms or comments.

Such names also stand on elements around the whole article (``has-sidebar``) and
on the article itself (``tag-search``), so they are judged by what the element
holds once the content is marked.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Elements that stand inside a block of text as a word does: controls, media, scripts and formulas.
WITHIN = set("audio button canvas embed iframe input map math noscript object picture progress meter script select source style "
             "svg template textarea track video annotation mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup "
             "msup mtable mtd mtext mtr munder munderover semantics rp rt ruby".split())
#: Elements of running text: they are parts of an article, never the article itself.
TEXT = set("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split())
#: Elements that never hold article text.
NEVER = set("aside button dialog footer head iframe menu nav noscript object script select style svg template "
            "textarea title".split())
#: Words of a class, id or role that name a part around the article.
AROUND = set("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
             "complementary consent contentinfo cookie cookies disqus gdpr login menu modal nav navbar navigation "
             "newsletter notice pagination popup promo promoted promotion recommended related search share sharing sidebar "
             "signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split())
#: Words of ``AROUND`` that name what readers wrote; it can be longer than the article.
REPLIES = {"comment", "comments", "disqus"}
#: Words that name the page's own top and bottom, unless they belong to the article.
PAGE_ENDS = {"header", "footer", "masthead", "copyright"}
ARTICLE = {"article", "post", "entry", "story"}


def names_article(attrs: dict[str, str | None]) -> bool:
    """Whether a class or id names a whole article (``blog-post``, ``post-12``), not a part of one (``entry-content``)."""
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
    return any(words and words[-1] in ARTICLE for words in (re.findall(r"[a-z]+", name) for name in names))


@dataclass
class Element:
    tag: str
    skipped: bool
    article: bool
    number: int
    #: Whether it stands inside a block, as an element of ``WITHIN`` or a part of one.
    within: bool = False
    #: Elements from here outwards whose names call them parts around the article, and those that are whole articles.
    doubtful: tuple[int, ...] = ()
    articles: tuple[int, ...] = ()


@dataclass
class Line:
    """A block of text: its characters so far, the tags met in it, the elements around it, and whether it is running
    text: in an element for such, and not all links."""

    parts: list[str] = field(default_factory=list)
    tags: int = 1
    around: tuple[int, ...] = ()
    prose: bool = False
    doubtful: tuple[int, ...] = ()
    articles: tuple[int, ...] = ()


class PageReader(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.lines: list[Line] = []
        self.line, self.count = Line(), 0
        self.named: set[int] = set()
        self.whole: dict[int, Element] = {}
        self.doubtful: dict[int, tuple[Element, bool]] = {}

    def end_line(self) -> None:
        if any(part.strip() for part in self.line.parts):
            self.lines.append(self.line)
            self.line = Line()
        self.line.parts = []
        self.line.tags += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.line.tags += 1
            if tag == "br":
                self.handle_data(" ")
        elif tag in WITHIN or self.open and self.open[-1].within:
            self.line.tags += 1
        else:
            self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li"):
            self.leave(tag, within=("ul", "ol") if tag == "li" else ("article", "blockquote", "div", "li", "section", "td"))
        self.count += 1
        outer = self.open[-1] if self.open else Element("", False, False, 0)
        values = dict(attrs)
        tokens = [set(re.findall(r"[a-z0-9]+", token)) for key in ("class", "id", "role")
                  for token in (values.get(key) or "").lower().split()]
        names = set().union(*tokens)
        page = tag in ("html", "body")
        # "post-comments" is no article, "post has-comments" is.
        named = tag in ("article", "main") or not page and any(t & ARTICLE and not t & AROUND for t in tokens)
        in_article = outer.article or named
        around = not page and tag != "main" and bool(
            names & AROUND or tag == "form" or not in_article and (tag == "header" or names & PAGE_ENDS))
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or not page and tag != "main" and bool(
            re.search(r"display\s*:\s*none", values.get("style") or ""))
        skipped = outer.skipped or tag in NEVER or hidden or around and tag in INLINE
        within = tag in WITHIN or skipped and outer.within
        element = Element(tag, skipped, in_article, self.count, within, outer.doubtful, outer.articles)
        self.open.append(element)
        if named:
            self.named.add(self.count)
        if tag in ("article", "main") or named and names_article(values):
            self.whole[self.count] = element
            element.articles += (self.count,)
        if around and not skipped:
            self.doubtful[self.count] = element, bool(names & REPLIES)
            element.doubtful += (self.count,)

    def leave(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and all inside it, without leaving an element of ``within``."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.line.tags += 1
            self.leave(tag, within=tuple(e.tag for e in self.open[-1:] if e.tag not in INLINE))
        elif tag in WITHIN or self.open and self.open[-1].within:
            self.line.tags += 1
            self.leave(tag)
        else:
            self.end_line()
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].skipped:
            return
        if not self.line.parts:
            self.line.around = tuple(e.number for e in self.open if e.tag not in INLINE and e.tag not in TEXT)
            self.line.prose = False
            if self.open:
                self.line.doubtful, self.line.articles = self.open[-1].doubtful, self.open[-1].articles
        self.line.parts.append(data)
        if not self.line.prose and data.strip():
            inline = [e.tag for e in takewhile(lambda e: e.tag in INLINE, reversed(self.open))]
            self.line.prose = "a" not in inline and len(inline) < len(self.open) and self.open[-1 - len(inline)].tag in TEXT


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Which values fall in the upper of two clusters on the line."""
    cut, last = (values.min() + values.max()) / 2, None
    while cut != last:
        above = values > cut
        if above.all() or not above.any():
            return np.ones(len(values), bool)
        last, cut = cut, (values[~above].mean() + values[above].mean()) / 2
    return above


def whole_article(inner: int, reader: PageReader) -> int:
    """The article around the element ``inner``.

    It is the outermost element named as an article. Without one, it is the
    highest element that adds nothing but running text to ``inner``.
    """
    path = next(line.around for line in reader.lines if inner in line.around)
    path = path[:path.index(inner) + 1]
    for number in path:
        if number in reader.whole and reader.whole[number].tag != "main":
            return number
    other = [line.around for line in reader.lines if not line.prose and inner not in line.around]
    return next(number for number in path if not any(number in around for around in other))


def marked_content(lines: list[Line], texts: list[str], spread: float) -> np.ndarray:
    """The length of each line in the upper cluster of smoothed text-to-tag ratios, and 0 for the others."""
    sizes = np.array([len(t) for t in texts], float)
    ratios = sizes / np.array([line.tags for line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / spread) ** 2)
    smooth = np.convolve(ratios, kernel, "full")[3:3 + len(ratios)] / np.convolve(np.ones(len(ratios)), kernel, "full")[3:3 + len(ratios)]
    return np.where(upper_cluster(smooth), sizes, 0.0)


def parts_around(reader: PageReader, content: np.ndarray) -> set[int]:
    """Which doubtful elements are parts around the article.

    The others are the article, hold it, or hold most of the content that is
    marked within it or, on a page that names no article, on the page. Replies
    are left out unless nothing else is marked.
    """
    held: Counter = Counter()
    for line, size in zip(reader.lines, content):
        for number in {*line.doubtful, *line.articles}:
            held[number] += size
    outside = lambda e: [n for n in e.doubtful if n != e.number]
    first = min((n for n, e in reader.whole.items() if held[n] and e.tag != "main"), default=0)
    # Replies follow the article: the first one is none, whatever the elements around it are called.
    reply = lambda e: e.number > first and any(reader.doubtful[n][1] for n in outside(e))
    main = min((e for n, e in reader.whole.items() if held[n]), default=None,
               key=lambda e: (len(outside(e)), e.tag == "main", reply(e), -held[e.number]))
    around = set()
    for number, (element, replies) in reader.doubtful.items():
        nested = any(n != number and reader.whole[n].tag != "main" for n in element.articles)
        if main and number in main.doubtful or number in reader.whole and not nested:
            continue
        whole = held[main.number] if main else content.sum()
        within = main is None or main.number in element.articles
        if not within or held[number] < whole * (1.0 if replies else 0.5) or not held[number]:
            around.add(number)
    return around


def main_text(html: str | None, spread: float = 1.0, enough: float = 0.8) -> str:
    """The article's blocks, each with single spaces, joined by an empty line.

    Smoothing uses a standard deviation of ``spread`` lines; the article is
    looked for around the smallest element (of more than one line, or named as
    an article) with ``enough`` of the content that the clusters mark. Null,
    empty and textless pages give an empty string; character references are
    decoded; a comment or tag that is never closed ends the page.
    """
    reader = PageReader()
    reader.feed(html or "")
    # What the parser could not finish: text, or markup without its end.
    if re.match("<[a-zA-Z/!?]", reader.rawdata):
        reader.rawdata = ""
    reader.close()
    reader.end_line()
    texts = [" ".join("".join(line.parts).split()) for line in reader.lines]
    if reader.doubtful and texts:
        around = parts_around(reader, marked_content(reader.lines, texts, spread))
        kept = [k for k, line in enumerate(reader.lines) if around.isdisjoint(line.doubtful)]
        reader.lines, texts = [reader.lines[k] for k in kept], [texts[k] for k in kept]
    if not texts:
        return ""
    content = marked_content(reader.lines, texts, spread)
    held: dict[int, float] = {}
    lines = Counter(number for line in reader.lines for number in line.around)
    for line, size in zip(reader.lines, content):
        for number in line.around:
            held[number] = held.get(number, 0.0) + size
    article = max((n for n, size in held.items() if size >= enough * content.sum() and (lines[n] > 1 or n in reader.named)),
                  default=None)
    if article is not None:
        article = whole_article(article, reader)
    return "\n\n".join(t for t, line in zip(texts, reader.lines) if article is None or article in line.around)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its length n_chars in code points."""
    @F.pandas_udf("string")
    def of_pages(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return (pages.select("page_id", "url", of_pages(F.coalesce(F.col("html"), F.lit(""))).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
