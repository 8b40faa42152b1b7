"""The main text of web pages, from parser events and text density.

The standard library's parser streams a page once.  Its text falls into lines,
one per block element, each with the number of tags in it.  Text per tag, smoothed
over neighbouring lines with a Gaussian, separates running text from
lists of links; the region with most running text is the article.  Parts that
the page itself marks as menus, adverts, comments and the like do not count, but
an article or main element inside such a part is a region like any other: the
mark may only say what else a wrapper holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricepulse.llm.text_arrays import parts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style "
                       "svg template textarea title".split())
ARTICLES = frozenset(("article", "main"))
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table select menu".split())
#: Words in class, id and role that mark a part as something other than the article.
MARKS = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies dialog disqus login menu modal nav navbar navigation newsletter notice "
                  "notices pagination popup promo promoted promotion related replies search share sharing sidebar signup "
                  "social sponsor sponsored subscribe toolbar".split())
#: Of these, words for texts by others than the article's author, which may be article elements too.
OTHERS = frozenset("ad ads advert advertisement adverts comment comments disqus promo promoted promotion related replies "
                   "sponsor sponsored".split())
SHOWN, DOUBTFUL, OTHER, NEVER = range(4)
"""How a part counts: as text; only where it holds an article; so only if there is no other article; not at all."""
OUTSIDE, IN_FORM = range(2)
"""Regions outside of article elements; those after them are articles."""
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Collects lines as [text pieces, tags in them, region, characters in links], skipping marked parts outside of the articles in them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = [[[], 1, OUTSIDE, 0]]
        self.open: list[tuple[str, int, int]] = []
        self.by_others = [False, False]

    def _region(self) -> int:
        return self.open[-1][2] if self.open else OUTSIDE

    def _break(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 1, self._region(), 0])
        else:
            self.lines[-1][2] = self._region()

    def _close_open(self, names: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost of ``names`` and all inside it, looking no farther out than ``within``."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                del self.open[i:]
                if self.open and self.open[-1][0] in names:
                    self._close_open(names, within)
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close_open(("p",), ENDS_PARAGRAPH - {"p"})
        elif tag in ENDS_ITSELF:
            self._close_open(ENDS_ITSELF[tag], LISTS)
        if tag not in INLINE:
            self._break()
        self.lines[-1][1] += 1
        if tag in VOID:
            return
        region, around = self._region(), self.open[-1][1] if self.open else SHOWN
        counts = self._marked(tag, attrs)
        articles = [name for name, _, _ in self.open if name in ARTICLES]
        if tag == "form" and counts == SHOWN:
            counts = DOUBTFUL if articles else SHOWN
            region = region if articles else IN_FORM
        elif tag in NEVER_TEXT or tag == "header" and not articles:
            counts = NEVER
        # An article within an article is a comment on it or the like.
        if tag in ARTICLES and counts == SHOWN and around != NEVER and (
                not articles or around != SHOWN and "article" not in articles):
            region = len(self.by_others)
            self.by_others.append(around == OTHER)
            around = SHOWN
        self.open.append((tag, max(around, counts), region))
        if tag not in INLINE:
            self._break()

    @staticmethod
    def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in ("html", "body"):
            return SHOWN
        counts = SHOWN
        for name, value in attrs:
            if name in ("class", "id", "role"):
                words = MARKS.intersection(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value or "").lower()))
                if words:
                    counts = max(counts, NEVER if name == "role" else DOUBTFUL if OTHERS.isdisjoint(words) else OTHER)
            elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value or "", re.I):
                return NEVER
        return counts

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] not in INLINE and tag in INLINE:
                break
        if tag not in INLINE:
            self._break()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] == SHOWN:
            self.lines[-1][0].append(data)
            if any(name == "a" for name, _, _ in self.open):
                self.lines[-1][3] += len(data.strip())


def main_text(html: str | None) -> str:
    """The article of a page with white space made single; empty if there is none.

    Within the chosen region every line counts, however short.  On a page
    without an article element, lines count from the first to the last one among
    dense lines that is not mostly links, so a headline or a short last
    paragraph stays with the text beside it.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = [(" ".join("".join(pieces).split()), tags, region, linked) for pieces, tags, region, linked in parser.lines]
    lines = [line for line in lines if line[0]]
    if not lines:
        return ""
    ratio = np.array([len(text) / tags for text, tags, _, _ in lines])
    weight = np.convolve(np.ones(len(lines)), SMOOTHING)[2:-2]
    dense = np.convolve(ratio, SMOOTHING)[2:-2] / weight
    region = np.array([line[2] for line in lines])
    running = np.bincount(region, np.where(dense >= dense.mean() / 2, [len(line[0]) for line in lines], 0))
    articles = np.flatnonzero(running[IN_FORM + 1:]) + IN_FORM + 1
    if len(articles):
        own = [i for i in articles if not parser.by_others[i]]
        chosen = np.flatnonzero(region == max(own or articles, key=lambda i: running[i]))
    else:
        chosen = np.flatnonzero(region == int(np.argmax(running)))
        links = np.array([2 * linked > len(text) for text, _, _, linked in lines])
        cluster = np.flatnonzero((dense[chosen] >= dense[chosen].mean() / 2) & ~links[chosen])
        chosen = chosen[cluster[0]:cluster[-1] + 1] if len(cluster) else chosen
    return " ".join(lines[i][0] for i in chosen)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of the main text of every page; null html is empty."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
