"""Main text of web pages, from parser events and the density of text between tags.

The page is read as a stream of parser events. Each run of text between block elements is one
line, with the number of tags in it. The text-to-tag ratio of the lines is smoothed by a Gaussian
and split into two clusters; lines of the denser one mark the content region. The region is the
innermost article or main element that holds most of the marked text, or else the innermost section
of the page that holds nearly all of it and of other long lines, with the headings above. All its lines are the result, short
ones included, except those in elements for navigation, headers, footers, adverts, notices, forms and
reader comments. Such elements are told by their tag, or by a class, id or role. Names also stand on
elements around the whole content ("has-sidebar"), so they count only once it is known where most
text is. Inside an article, ids often repeat a heading ("related-work", "search"). There only names that
always mean something else count ("comments"), and the others on elements that are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.llm.texts import map_batches

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object canvas audio video math".split())
# Elements that can stand in head; any other, or text, ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())
NOISE = frozenset("nav footer aside form menu button select textarea dialog".split()) | HIDDEN
CONTENT = frozenset(("article", "main"))
SECTIONS = frozenset("html body div section center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new element of the same kind ends.
ENDS_ITSELF = frozenset("p li dt dd option tr td th".split())
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|social|related|comments?|respond|disqus\w*|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog".split())
# Names that mean noise even inside an article.
CLEAR_NAMES = re.compile(
    r"(?:(?:post|article|user|reader)[_-])?comments?(?:[_-](?:area|list|section|wrapper|container|form))?|respond|disqus\w*|"
    r"ads?|ad[_-](?:slot|unit|box|banner|container|wrapper)|advert\w*|sponsor(?:ed)?|newsletter|subscribe|promo|cookies?|consent|popup|modal",
    re.IGNORECASE,
)
LINKED = 0.5  # share of link text from which an element named like noise is noise inside an article
LEAST = 0.1  # share of the text that lines under the same noise names must hold to be the content
MOST = 0.6  # share of the marked text that an article or main element must hold to be the content region
NEARLY_ALL = 0.95  # the same for any other section, of the marked text and all long lines
LONG = 0.25  # length of a long line, as a share of the mean marked line


class Line(NamedTuple):
    """Text of one block with its tags and the number of the innermost block element around it.

    links: characters in links. noise: an element around it is noise by its tag. named: the classes, ids
    and roles around it that suggest noise.
    """

    text: str
    tags: int
    links: int
    block: int
    noise: bool
    named: tuple[str, ...]


class Element(NamedTuple):
    """An open element. block: the innermost block element, itself included; content: an article or
    main element is around it; paragraph: it is in a paragraph, with no other block between."""

    tag: str
    block: int
    noise: bool
    hidden: bool
    named: tuple[str, ...]
    content: bool
    paragraph: bool


PAGE = Element("", 0, False, False, (), False, False)


class LineReader(HTMLParser):
    """Collects the lines of a page; unclosed elements end with the element around them.

    Block elements are numbered from 1 in page order, so parents come before their children; 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.stack: list[Element] = [PAGE]
        self.opened: Counter[str] = Counter()
        self.names = [""]
        self.parents = [0]
        self.doubtful: set[int] = set()  # elements in articles whose names may suggest noise
        self.text: list[str] = []
        self.tags = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            top = self.stack[-1]
            self.lines.append(Line(text, self.tags, self.links, top.block, top.noise, top.named))
            self.tags = self.links = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self.end_line()
            if tag in ENDS_ITSELF:
                self._close(tag)
            elif self.stack[-1].paragraph:
                self._close("p")
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in EMPTY:
            return
        above, block = self.stack[-1], self.stack[-1].block
        if tag in BLOCKS:
            self.parents.append(block)
            self.names.append(tag)
            block = len(self.names) - 1
        named = self._noise_names(attrs)
        if tag in CONTENT or tag in HEADINGS or tag in ("html", "body"):
            named = ()
        elif above.content or tag == "section":
            if named:
                self.doubtful.add(block)
            named = tuple(name for name in named if CLEAR_NAMES.fullmatch(name))
        self.opened[tag] += 1
        self.stack.append(Element(
            tag, block, above.noise or tag in NOISE or tag == "header" and not above.content, above.hidden or tag in HIDDEN,
            above.named + named, above.content or tag in CONTENT, tag == "p" or tag not in BLOCKS and above.paragraph,
        ))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag != "p" or self.stack[-1].paragraph:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.stack[-1].hidden:
            self.text.append(data)
            if self.opened["a"]:
                self.links += len(data.strip())

    def close(self) -> None:
        super().close()
        self.end_line()

    @staticmethod
    def _noise_names(attrs) -> tuple[str, ...]:
        names = []
        for name, value in attrs:
            if value and name in ("class", "id") and NOISE_NAMES.search(value):
                names += [part for part in value.split() if NOISE_NAMES.search(part)]
            elif value and name == "role" and value.lower() in NOISE_ROLES:
                names.append(value.lower())
        return tuple(names)

    def _end_head(self) -> None:
        """End a head that the page leaves open."""
        if self.stack[-1].tag == "head":
            self._close("head")

    def _close(self, tag: str) -> None:
        """End the innermost open element of a kind and all within it."""
        if not self.opened[tag]:
            return
        for at in range(len(self.stack) - 1, 0, -1):
            name = self.stack[at].tag
            if name == tag:
                self.opened.subtract(element.tag for element in self.stack[at:])
                del self.stack[at:]
                return
            if tag in ENDS_ITSELF and name in BLOCKS and name not in ENDS_ITSELF:
                return

    def held(self, lines: list[Line], sizes: list[int]) -> list[int]:
        """Sum of the lines' sizes within every block element."""
        total = [0] * len(self.names)
        for line, size in zip(lines, sizes):
            total[line.block] += size
        for block in range(len(total) - 1, 0, -1):
            total[self.parents[block]] += total[block]
        return total

    def within(self, blocks: set[int]) -> list[bool]:
        """Whether each block element is one of the given ones or inside one."""
        inside = [0 in blocks]
        for block in range(1, len(self.names)):
            inside.append(block in blocks or inside[self.parents[block]])
        return inside


def read_lines(html: str) -> LineReader:
    """Parse a page; its lines include those of navigation and other noise, but no hidden text."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    return reader


def dense_lines(lines: list[Line]) -> np.ndarray:
    """Whether the smoothed text-to-tag ratio of each line is in the upper of two clusters."""
    ratio = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    weights = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), weights / weights.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth >= (low + high) / 2


def content_lines(reader: LineReader) -> list[Line]:
    """Lines outside noise. Names around the content itself don't make it noise."""
    lines = [line for line in reader.lines if not line.noise]
    if reader.doubtful:
        sizes, links = reader.held(lines, [len(line.text) for line in lines]), reader.held(lines, [line.links for line in lines])
        linked = reader.within({block for block in reader.doubtful if links[block] >= LINKED * sizes[block]})
        lines = [line for line in lines if not linked[line.block]]
    if not any(line.named for line in lines):
        return lines
    articles = reader.within({block for block, name in enumerate(reader.names) if name in CONTENT})
    counted = [articles[line.block] for line in lines]
    named_sizes: dict[tuple[str, ...], int] = {}
    for line, counts in zip(lines, counted if any(counted) else dense_lines(lines)):
        if counts:
            named_sizes[line.named] = named_sizes.get(line.named, 0) + len(line.text)
    large = [named for named, size in named_sizes.items() if size >= LEAST * sum(named_sizes.values())]
    content = set(min(large or named_sizes, key=lambda named: (len(named), -named_sizes[named])))
    return [line for line in lines if content.issuperset(line.named)]


def holders(reader: LineReader, lines: list[Line], counted: np.ndarray, share: float, names: frozenset[str]) -> list[int]:
    """Elements of some names that hold at least a share of the text of the counted lines."""
    held = reader.held(lines, [len(line.text) if counts else 0 for line, counts in zip(lines, counted)])
    return [block for block, size in enumerate(held) if size >= share * held[0] and reader.names[block] in names]


def main_text(html: str) -> str:
    """Lines of the content region, joined by blank lines; '' if there are none."""
    reader = read_lines(html)
    lines = content_lines(reader)
    if not lines:
        return ""
    marked = dense_lines(lines)
    sizes = np.array([len(line.text) for line in lines])
    long = sizes >= LONG * sizes[marked].mean()
    content = holders(reader, lines, marked, MOST, CONTENT)
    region = max(content or holders(reader, lines, marked | long, NEARLY_ALL, SECTIONS), default=0)
    inside = reader.within({region})
    above, block = {0}, region
    while block:
        block = reader.parents[block]
        above.add(block)
    first = next(i for i, line in enumerate(lines) if inside[line.block])
    headings = [
        line.text for line in lines[:first]
        if not content and reader.names[line.block] in HEADINGS and reader.parents[line.block] in above
    ]
    return "\n\n".join(headings + [line.text for line in lines[first:] if inside[line.block]])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of (page_id, url, html), with its length in code points.

    A null page, or one without content, has the text ''.
    """

    def extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = pa.array([main_text(html.as_py() or "") for html in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(rows, extract, "page_id bigint, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
