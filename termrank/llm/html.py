"""Main text of web pages by the density of text among tags.

The standard library's parser streams a page's events. Each block-level element starts a new line,
which holds its text and the number of tags in it. The ratio of text to tags is high in an article and
low in menus and lists of links. The ratios are smoothed with a Gaussian, so that a short paragraph
among long ones counts as article, and split in two clusters. Starting from the whole page, the search goes
down into the part that holds the dense text. An ``<article>`` needs most of it; any other part needs all of
it, with nothing but links beside it. All lines of the part that is reached are kept in page order, without
lists of links and reader comments.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import whole_text
from termrank.sources.tables import table

BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset(
    "aside button dialog footer form head header iframe nav noscript object script select style svg template textarea title".split()
)
#: Words in class, id or role that mark such an element.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|header|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
#: Of these, the ones that some sites wrap around the whole page.
WRAPPERS = frozenset(["form"])
#: Elements that may hold an article as a whole.
REGIONS = frozenset("article main section div td body".split())
#: Heads of articles; inside an article, elements named so belong to it.
HEADS = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
COMMENTS = re.compile(r"(?:\d+ )?(?:\w+ )?comments?(?: ?\(\d+\))?:?", re.I)
BLANK = re.compile(r"\s+")
SMOOTHING = 1.0


class _Open(NamedTuple):
    """An open element: whether its text is hidden, the innermost region, marked element, list and link around its text."""

    tag: str
    hidden: bool = False
    region: int = 0
    marked: int = 0
    listed: int = 0
    linked: bool = False


class _Lines(HTMLParser):
    """Collects (text, tags, region) lines; a region is the innermost element that may hold an article."""

    def __init__(self, shown=None):
        """``shown`` holds the numbers of elements to show despite their name or tag; None hides them all."""
        super().__init__(convert_charrefs=True)
        self.shown = shown or frozenset()
        self.lines: list[tuple[str, int, int]] = []
        #: For each line the innermost marked element and list around it, and whether all of it is links.
        self.within: list[tuple[int, int, bool]] = []
        self.marks = [0]  # the marked element around each marked element
        self.lists = 0
        self.parent = [0]
        self.named = [False]
        self.comments: set[int] = set()
        self.open = [_Open("")]
        self.count: Counter[str] = Counter()
        self.text: list[str] = []
        self.plain = False
        self.tags = 1

    def end_line(self) -> None:
        text = BLANK.sub(" ", "".join(self.text)).strip()
        if text:
            top = self.open[-1]
            self.lines.append((text, self.tags, top.region))
            self.within.append((top.marked, top.listed, not self.plain))
            if top.tag in HEADINGS and COMMENTS.fullmatch(text):
                self.comments.add(top.region)
        self.text, self.tags, self.plain = [], 1, False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        if tag in BLOCKS and self.count["p"]:
            self.handle_endtag("p")
        top = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        inside = self.named[top.region]
        aside = tag in ASIDE and not (tag == "header" and inside)
        marked = top.marked
        if not aside or tag in WRAPPERS:
            if inside:
                names = HEADS.sub(" ", names)
            if aside or tag not in ("html", "body", "article", "main") and names and ASIDE_NAMES.search(names):
                self.marks.append(marked)
                marked = len(self.marks) - 1
                aside = marked not in self.shown
        region, listed = top.region, top.listed
        if tag in REGIONS:
            self.parent.append(region)
            self.named.append(tag in ("article", "main"))
            region = len(self.parent) - 1
        if tag in ("ul", "ol"):
            listed = self.lists = self.lists + 1
        self.open.append(_Open(tag, top.hidden or aside, region, marked, listed, top.linked or tag == "a"))
        self.count[tag] += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if not self.count[tag]:
            return
        end = next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag)
        if any(x.tag in BLOCKS for x in self.open[end:]):
            self.end_line()
        self.count.subtract(x.tag for x in self.open[end:])
        del self.open[end:]

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.text.append(data)
            self.plain = self.plain or not self.open[-1].linked and not data.isspace()


def dense(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines lie in the upper of two clusters of smoothed text-to-tag ratios."""
    ratio = np.array([len(text) / tags for text, tags, _ in lines], float)
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), "valid")
    threshold = smooth.mean()
    for _ in range(20):
        upper = smooth >= threshold
        if upper.all():
            break
        new = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(new - threshold) < 1e-6:
            break
        threshold = new
    return smooth >= threshold


def _parsed(html: str, shown=None) -> _Lines:
    parser = _Lines(shown)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def _summed(weight: np.ndarray, parent: list[int]) -> np.ndarray:
    """The weight of each element with all elements inside it; these have higher numbers."""
    for inner in range(len(weight) - 1, 0, -1):
        weight[parent[inner]] += weight[inner]
    return weight


def _wrappers(html: str, count: int) -> set[int]:
    """The numbers of those elements that hold most of the page's dense text, whatever their name or tag."""
    parser = _parsed(html, range(1, count + 1))
    held = np.zeros(len(parser.marks))
    for (text, _, _), (marked, _, _), keep in zip(parser.lines, parser.within, dense(parser.lines) if parser.lines else ()):
        held[marked] += len(text) * bool(keep)
    held = _summed(held, parser.marks)
    return set(np.flatnonzero(held[1:] > held[0] / 2) + 1)


def _content(parser: _Lines) -> int:
    """The innermost region that holds the article as a whole."""
    thick, prose = np.zeros(len(parser.parent)), np.zeros(len(parser.parent))
    for (text, _, region), (_, _, linked), keep in zip(parser.lines, parser.within, dense(parser.lines)):
        thick[region] += len(text) * bool(keep)
        prose[region] += len(text) * (not linked)
    thick, prose = _summed(thick, parser.parent), _summed(prose, parser.parent)
    for region in range(1, len(thick)):
        if parser.named[region] and thick[region] > thick[0] / 2:
            return region
    best = 0
    # An inner region has a higher number, so one pass goes all the way down.
    for region in range(1, len(thick)):
        if parser.parent[region] == best and thick[region] == thick[best] > 0 and prose[region] == prose[best]:
            best = region
    return best


def main_text(html: str) -> str:
    """The article of a page, one line a block; empty if the page has no text outside menus and the like."""
    parser = _parsed(html)
    # Beside a visible article, long comments are still comments.
    if len(parser.marks) > 1 and not any(parser.named[region] for _, _, region in parser.lines):
        if shown := _wrappers(html, len(parser.marks) - 1):
            parser = _parsed(html, shown)
    if not parser.lines:
        return ""
    best = _content(parser)
    chosen = {best}
    for region in range(best + 1, len(parser.parent)):
        if parser.parent[region] in chosen and region not in parser.comments:
            chosen.add(region)
    items = Counter(listed for _, listed, _ in parser.within)
    links = Counter(listed for _, listed, linked in parser.within if linked)
    menus = {listed for listed, n in items.items() if listed and n > 1 and n == links[listed]}
    return "\n".join(text for (text, _, region), (_, listed, _) in zip(parser.lines, parser.within) if region in chosen and listed not in menus)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each; null html counts as empty."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", extract(whole_text(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length."""
    pages = with_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
