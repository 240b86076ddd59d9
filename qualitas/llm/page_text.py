"""Main text of web pages by text density.

A standard-library parser streams tags and text. Block tags end a line; each line knows its
text, the tags in it and the container it stands in. The ratio of text to tags per line is
smoothed with a Gaussian, so a short paragraph between long ones counts as text and a long
link in a menu does not. Two clusters of smoothed ratios are told apart by a threshold. The
content region is the article or main element around the main heading or, on pages without one, the smallest
part that holds the main heading and all lines above the threshold. All its lines are kept, short ones too,
except those in parts that never are article text: menus, sidebars, footers, notices, adverts,
form controls, scripts, styles and comments. Some of these parts are known by their names only; one
around the main heading is a wrapper of the article, whatever its name, and stays.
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

from ..sources.tables import read_table

# Elements whose start or end begins a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer head iframe label menu nav noscript object script select style svg template textarea title".split()
)
# Elements whose end closes whatever was left open inside them.
CONTAINERS = frozenset("article aside body div footer form header main nav section table td ul ol".split())
# Containers that can bound an article; lists, tables and sections are pieces of one.
REGIONS = frozenset("article body div main".split())
# Elements that another one of the same kind, or a new block, closes.
AUTO_CLOSED = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Whole class names, identifiers and roles of parts that are not article text. A name may add
# words for the kind or place of the part, as in "site-footer" or "related-posts".
REPLIES = r"comments?|discussion|disqus|repl(?:y|ies)|respond"
NOISE_WORDS = (
    rf"ads?|advert|adverts|advertisement|advertising|alerts?|banner|breadcrumbs?|{REPLIES}|consent|cookies?|footer|gdpr|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|overlay|paywall|popup|privacy|promo|related|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget|complementary|contentinfo"
)
PLACE_WORDS = (
    r"area|articles?|bar|block|bottom|box|buttons?|container|form|header|icons?|inner|item|left|links?|list|main|page|posts?|primary"
    r"|right|secondary|section|signup|site|slot|thread|top|unit|wrap|wrapper|\d+"
)
NOISE = re.compile(rf"(?:(?:{PLACE_WORDS})[_-]+)*(?:{NOISE_WORDS})(?:[_-]+(?:{NOISE_WORDS}|{PLACE_WORDS}))*", re.IGNORECASE)
REPLY = re.compile(rf"(?:.*[_-])?(?:{REPLIES})(?:[_-].*)?", re.IGNORECASE)
SIGMA = 1.0


class LineParser(HTMLParser):
    """Collects ``(text, tags, container)`` per line from the parser's events.

    Containers are numbered as they open, so those inside one follow it without a gap. All steps take
    constant time per event on average, however deeply a broken page nests.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents = [0]
        self.kinds = [""]
        self.headings: set[int] = set()  # places of the lines in h1 elements
        self.noise: dict[int, bool] = {}  # containers with a name of NOISE, and whether they hold replies
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, dropped
        self._places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self._bounds = [0]  # where containers are open
        self._text: list[str] = []
        self._tags = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if`` are comments up to the next '>' or the end, as browsers read them."""
        end = self.parse_bogus_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def _inside(self, *tags: str) -> bool:
        return any(self._places[tag] for tag in tags)

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            if self._inside("h1"):
                self.headings.add(len(self.lines))
            self.lines.append((text, self._tags, self._open[-1][1]))
            self._tags = 0
        self._text = []

    def _close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self._open) > place:
            self._places[self._open.pop()[0]].pop()
        while self._bounds[-1] >= place:
            self._bounds.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCKS:
            self.end_line()
            if self._open[-1][0] in AUTO_CLOSED and (tag == self._open[-1][0] or self._open[-1][0] == "p"):
                self._close(len(self._open) - 1)
        if tag in EMPTY:
            return
        _, container, dropped = self._open[-1]
        site_header = tag == "header" and not self._inside("article", "main")
        hidden = any(k == "hidden" for k, _ in attrs)
        dropped = dropped or tag in DROPPED or site_header or hidden
        noise = [name for name in self._names(tag, attrs) if NOISE.fullmatch(name)]
        if tag in CONTAINERS or noise:
            self.parents.append(container)
            self.kinds.append(tag)
            container = len(self.parents) - 1
            if noise:
                self.noise[container] = any(REPLY.fullmatch(name) for name in noise)
        self._places[tag].append(len(self._open))
        if tag in CONTAINERS:
            self._bounds.append(len(self._open))
        self._open.append((tag, container, dropped))

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> list[str]:
        """The names that tell what an element is for. Headings, and sections of an article, have
        identifiers made from their titles, which say nothing about that."""
        if tag in ("html", "body", "main") or (tag == "article" and not self._inside("article")):
            return []
        titled = tag in HEADINGS or (tag == "section" and self._inside("article", "main"))
        kinds = ("class", "role") if titled else ("class", "id", "role")
        return [name for k, v in attrs if k in kinds and v for name in v.split()]

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
        # An end tag closes nothing outside the container it stands in, unless it ends a container.
        if self._places[tag] and (tag in CONTAINERS or tag == "html" or self._places[tag][-1] > self._bounds[-1]):
            self._close(self._places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)


def dense_lines(lines: list[tuple[str, int, int]]) -> list[bool]:
    """Which lines are above the threshold between the two clusters of smoothed ratios."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    padded = np.pad(ratio, 3, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two clusters on a line
        middle = (low + high) / 2
        below, above = smooth[smooth <= middle], smooth[smooth > middle]
        if not len(above) or (below.mean(), above.mean()) == (low, high):
            break
        low, high = below.mean(), above.mean()
    return (smooth >= (low + high) / 2).tolist()


def drop_noise(page: LineParser) -> None:
    """Take out the lines of parts with a name of noise, however long they are.

    Such a part stays only as a wrapper: around the first main heading or, on a page without one, around
    the first article. Without either it stays if the page has no text outside it, unless it holds replies.
    """
    if not page.noise:
        return
    parents, kinds = page.parents, page.kinds
    replies = [False] * len(parents)
    for part in range(1, len(parents)):
        replies[part] = page.noise.get(part, replies[parents[part]])
    if page.headings:
        wrapped = page.lines[min(page.headings)][2]
    else:
        wrapped = next((c for c in range(1, len(parents)) if kinds[c] in ("article", "main") and not replies[c]), 0)
    wrappers = set(_around(wrapped, parents))
    if not wrapped and not page.headings:
        first, last = (choose(container for _, _, container in page.lines) for choose in (min, max))
        ends = _ends(parents)
        wrappers = {part for part in _around(first, parents) if ends[part] >= last and not replies[part]}
    gone = [False] * len(parents)
    for part in range(1, len(parents)):
        gone[part] = gone[parents[part]] or (part in page.noise and part not in wrappers)
    kept = [i for i, (_, _, container) in enumerate(page.lines) if not gone[container]]
    page.headings = {place for place, i in enumerate(kept) if i in page.headings}
    page.lines = [page.lines[i] for i in kept]


def content_region(page: LineParser) -> list[bool]:
    """Which lines of the page belong to the content region.

    The article or main element around the first main heading is the region. Without one, it is the smallest part
    of the page with all main headings and dense lines; where there are articles, dense lines outside them don't count.
    """
    lines, parents, kinds = page.lines, page.parents, page.kinds
    article = [0] * len(parents)  # the outermost article or main element around each container
    for part in range(1, len(parents)):
        article[part] = article[parents[part]] or (part if kinds[part] in ("article", "main") else 0)
    ends = _ends(parents)
    region = article[lines[min(page.headings)][2]] if page.headings else 0
    if not region:
        dense = {container for (_, _, container), is_dense in zip(lines, dense_lines(lines), strict=True) if is_dense}
        dense = {container for container in dense if article[container]} or dense
        wanted = dense | {lines[i][2] for i in page.headings}
        region, last = min(wanted), max(wanted)
        while region and not (kinds[region] in REGIONS and ends[region] >= last):
            region = parents[region]
        region = article[region] or region
    return [region <= container <= ends[region] for _, _, container in lines]


def _ends(parents: list[int]) -> list[int]:
    """The last container inside each one."""
    ends = list(range(len(parents)))
    for part in range(len(parents) - 1, 0, -1):
        ends[parents[part]] = max(ends[parents[part]], ends[part])
    return ends


def _around(container: int, parents: list[int]) -> Iterator[int]:
    """The container and those it stands in, from the inside out."""
    while container:
        yield container
        container = parents[container]


def main_text(html: str | None) -> str:
    """The article's lines in page order, joined by spaces; empty for a page without text."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if parser.lines:
        drop_noise(parser)
    if not parser.lines:
        return ""
    keep = content_region(parser)
    return " ".join(text for (text, _, _), kept in zip(parser.lines, keep, strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    NULL and empty pages give an empty text. Broken markup is read as far as it goes; nothing
    is cut off. Repeated rows are extracted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
