"""Main text of web pages from text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one for each block of text, and
counts the tags in each. The text-to-tag ratio of the lines is smoothed with a Gaussian, and lines
above a threshold mark the content. Lines come in clusters, one for each section of the page;
a cluster with marked lines is kept whole, so that short headings and paragraphs between long
ones stay. Menus, footers, adverts and the like are left out by their element or class name, but
such a name may also stand on a wrapper of the whole page: an article in it that holds most of the
text stays, and on pages without an article the ratio decides about these elements too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("head script style noscript template nav header footer aside button select textarea iframe svg canvas dialog menu object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
SECTIONS = frozenset("article main section div td body".split())
ROOTS = frozenset(("article", "main"))
#: How text is held: plainly, by an article in a doubtful element, by a doubtful element, as a doubtful part of a line, or left out.
PLAIN, RESCUED, DOUBTFUL, LABEL, OUT = range(5)
#: Words of a class, id or role that name something other than the article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|menu|nav\w*|newsletter"
    r"|notices?|pagination|pop-?up|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)


class _Lines(HTMLParser):
    """Collects (section, text, tags, how it is held) for each block of text outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # element, how it is held, section
        self.lines: list[tuple[int, str, int, int]] = []
        self.parents, self.roots = [-1], [False]  # of each section
        self.text: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            held = next((e[1] for e in reversed(self.open) if e[1] != LABEL), PLAIN)
            self.lines.append((self.open[-1][2] if self.open else 0, text, self.tags, held))
            self.tags = 0
        self.text = []

    def _close(self, at: int) -> None:
        if any(e[0] not in INLINE for e in self.open[at:]):
            self._end_line()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if tag not in INLINE:  # a new block ends an open paragraph; a new item ends the last
            ended = ("li",) if tag == "li" else ("p",)
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ended:
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE and self.open[at][0] != "p":
                    break
        _, held, section = self.open[-1] if self.open else ("", PLAIN, 0)
        doubtful = False
        if tag in SKIPPED:
            held = OUT
        elif held != OUT:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            doubtful = tag == "form" or tag != "body" and bool(named) and bool(BOILERPLATE.search(named))
            if tag in ROOTS:
                if held in (DOUBTFUL, LABEL):
                    held = DOUBTFUL if doubtful and tag == "article" else RESCUED
            elif doubtful:
                held = LABEL if tag in INLINE else DOUBTFUL
            elif held == LABEL and tag not in INLINE:
                held = DOUBTFUL
        if tag in SECTIONS or held == DOUBTFUL and doubtful:
            self.parents.append(section)
            self.roots.append(tag in ROOTS)
            section = len(self.parents) - 1
        self.open.append((tag, held, section))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag):
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close(at)
        if tag not in INLINE:
            self._end_line()

    def handle_data(self, data):
        if not self.open or self.open[-1][1] < LABEL:
            self.text.append(data)


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    padded = np.pad(values, reach, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def main_text(page: str | None, sigma: float = 1.0) -> str:
    """The article of one page: its blocks in page order, joined by one space."""
    if not page:
        return ""
    parser = _Lines()
    for at in range(0, len(page), 1 << 16):
        parser.feed(page[at : at + (1 << 16)])
    parser.close()
    parser._end_line()
    if not parser.lines:
        return ""

    def cluster_of(section):  # an article or main element is one cluster with all that it holds
        root, at = section, section
        while at >= 0:
            root, at = (at if parser.roots[at] else root), parser.parents[at]
        return root

    lines = [(cluster_of(section), *line) for section, *line in parser.lines]
    plain, rescued = (sum(len(text) for c, text, _, held in lines if parser.roots[c] and held == kind) for kind in (PLAIN, RESCUED))
    if plain or rescued:
        lines = [line for line in lines if line[3] <= (RESCUED if rescued > plain else PLAIN)]
    cluster, texts, tags, held = zip(*lines)
    ratios = np.array([len(t) / max(1, n) for t, n in zip(texts, tags)])
    # Long neighbours do not speak for a doubtful element.
    ratios = np.where(np.array(held) == DOUBTFUL, ratios, _smoothed(ratios, sigma))
    marked = ratios >= min(ratios.mean(), 20.0)
    articles = {c for c in cluster if parser.roots[c]}
    kept = {c for c, m in zip(cluster, marked.tolist()) if m and (c in articles or not articles)} or articles
    return " ".join(t for c, t in zip(cluster, texts) if c in kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points of the text) for every page.

    A null, empty or text-free page has the text "". Character references are decoded and white
    space in a block becomes one space. Unclosed and stray tags are read as a browser would;
    other columns are ignored and repeated rows stay.
    """
    def extract(ids, urls, pages):
        for page_id, url, page in zip(ids, urls, pages):
            text = main_text(page)
            yield page_id, url, text, len(text)

    return map_columns(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html")), extract,
                       f"page_id {pages.schema[id_col].dataType.simpleString()}, url {pages.schema[url_col].dataType.simpleString()}, text string, n_chars long")
