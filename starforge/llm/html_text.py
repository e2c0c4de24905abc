"""Extract the main text of web pages.

The standard library's streaming parser turns a page into lines: the text of each block, with the
number of tags that surround it. Menus and adverts have many tags for little text, articles the
reverse, so the text-to-tag ratio of each line is smoothed with a Gaussian over its neighbours,
and lines above a threshold taken from the page itself are content. Each article element that holds
such lines stays whole, so that its headings and short paragraphs do; on a page without one, lines
are chosen one by one, and a heading goes with the line after it. Elements that name themselves as
furniture (footers, comments, forms) are left out wherever they stand. Those named like a list of
links stay if they stand in an article and are dense text: "related work" may be a chapter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, text_or_empty

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
                   "summary table tbody tfoot thead title tr ul".split())
FURNITURE = frozenset("aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style "
                      "svg template textarea title".split())
ARTICLES = frozenset("article main".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement banner comment comments consent cookie cookies disqus footer masthead "
                            "modal newsletter notice notices popup promo promoted replies sidebar sponsor sponsored subscribe widget".split())
LINK_LIST_NAMES = frozenset("breadcrumb breadcrumbs menu nav navbar navigation pagination related share sharing social toolbar".split())
NO, LINK_LIST, YES = range(3)  # if an element is furniture; the second only if it is not dense text
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: A new element of the first kind ends an open one of these.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}} | {tag: {"p"} for tag in BLOCKS - {"p", "li", "dt", "dd", "tr", "option"}}
STOPS = BLOCKS | {"td", "th"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SMOOTHING = 1.5  # the Gaussian's standard deviation in lines
KERNEL = np.exp(-0.5 * (np.arange(-4, 5) / SMOOTHING) ** 2)
SCHEMA = "page_id long, url string, text string, n_chars long"


def _names(attributes: dict[str, str | None]) -> set[str]:
    """The words of an element's class and id; ``post-comments`` gives post and comments."""
    named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))


def without_broken_end(html: str) -> str:
    """Drop a comment or tag that a cut-off page never closes."""
    comment = html.rfind("<!--")
    if comment >= 0 and "-->" not in (rest := html[comment:]) and "</script" not in rest:
        html = html[:comment]
    last = html.rfind("<")
    return html[:last] if last >= 0 and re.fullmatch("</?([a-zA-Z!][^>]*)?", html[last:]) else html


class Lines(HTMLParser):
    """Collects ``lines``: text, number of tags, if all is linked, if a heading, if furniture, enclosing article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool, bool, int, int]] = []
        self.open: list[tuple[str, int, int]] = []  # tag, furniture, number of the article
        self.stops: list[int] = []  # places in ``open`` of the tags in STOPS
        self.count: Counter[str] = Counter()  # open elements by tag
        self.articles, self.tags, self.parts, self.linked = 0, 0, [], True
        self.feed(without_broken_end(html))
        self.close()
        self.end_line()

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            tag, furniture, article = self.open[-1] if self.open else ("", NO, 0)
            self.lines.append((text, self.tags, self.linked, tag in HEADINGS, furniture, article))
            self.tags = 0
        self.parts.clear()
        self.linked = True

    def close_from(self, place: int) -> None:
        self.count.subtract(tag for tag, *_ in self.open[place:])
        del self.open[place:]
        while self.stops and self.stops[-1] >= place:
            self.stops.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        for place in reversed(self.stops if tag in ENDS else ()):
            if self.open[place][0] in ENDS[tag]:
                self.close_from(place)
                break
            if self.open[place][0] in BLOCKS:
                break
        _, furniture, article = self.open[-1] if self.open else ("", NO, 0)
        named = dict(attrs)
        names = _names(named) if "class" in named or "id" in named else set()
        whole_page = tag in ("html", "body")
        is_article = tag in ARTICLES or named.get("role") in ("main", "article") or bool(names & ARTICLE_NAMES)
        listed = bool(names & LINK_LIST_NAMES) and not whole_page and tag not in ARTICLES
        if (tag in FURNITURE or tag == "header" and not article or named.get("role") in FURNITURE_ROLES
                or bool(names & FURNITURE_NAMES) and not whole_page and tag not in ARTICLES
                or listed and not article
                or "hidden" in named or named.get("aria-hidden") == "true"
                or "display:none" in (named.get("style") or "").replace(" ", "")):
            furniture = YES
        elif listed:
            furniture = max(furniture, LINK_LIST)
        if is_article and not article and not whole_page and not furniture:
            self.articles += 1
            article = self.articles
        if tag in STOPS:
            self.stops.append(len(self.open))
        self.count[tag] += 1
        self.open.append((tag, furniture, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if self.count[tag] > 0:
            place = len(self.open) - 1
            while self.open[place][0] != tag:
                place -= 1
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] in ("script", "style"):
            return
        self.parts.append(data)
        if self.linked and not data.isspace():
            self.linked = self.count["a"] > 0


def _smoothed(ratios: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The weighted mean of the ratios around each line of ``among``, of which only these count."""
    weights = np.convolve(among, KERNEL)[4:-4]
    return np.convolve(ratios * among, KERNEL)[4:-4] / np.where(among, weights, 1)


def main_text(html: str) -> str:
    lines = Lines(html).lines
    if not any(not furniture for *_, furniture, _ in lines):
        return ""
    lengths = np.array([len(text) for text, *_ in lines], float)
    ratios = lengths / np.array([max(1, tags) for _, tags, *_ in lines])
    furniture = np.array([furniture for *_, furniture, _ in lines])
    kept = furniture == NO
    articles = np.array([article for *_, article in lines])
    smooth = _smoothed(ratios, np.ones(len(lines), bool))
    threshold = min(smooth.std(), smooth[kept].max())
    regions = np.setdiff1d(articles[kept & (smooth >= threshold)], [0])
    outside = kept & (articles == 0) & (len(regions) == 0)
    linked = np.array([linked for _, _, linked, *_ in lines])  # a link beside the text is no part of it
    kept |= (furniture == LINK_LIST) & ~linked & (ratios >= threshold)
    dense = (ratios >= threshold) | ~linked & (_smoothed(ratios, outside) >= threshold)
    chosen = kept & np.isin(articles, regions) | outside & dense
    places = np.flatnonzero(outside)
    for place, following in zip(places[-2::-1], places[:0:-1]):
        if lines[place][3]:  # a heading goes with what it heads
            chosen[place] = chosen[following]
    return "\n".join(text for (text, *_), choose in zip(lines, chosen) if choose)


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): the article's text and its number of characters.

    Blocks are in page order, one to a line; white space inside a block is one space. A null or
    empty page, or one without an article, gives an empty text. Repeated rows are extracted each;
    other columns are ignored.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
            .mapInArrow(extract, SCHEMA))


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(read_corpus_table(spark, folder, "pages"))
