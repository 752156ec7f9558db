"""The main text of web pages, freed from what their sites repeat.

Menus, notices and footers are written once per site and copied into its pages.
So every element of a page is hashed with all it holds, the hashes are counted
per host, and elements that recur on many pages of their host are deleted. What
is left may still hold parts of a page that change from page to page, such as
adverts and comments; they are told by the names that HTML and authors give them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.llm.host_trust import url_host
from talentscan.session import work_dir

#: An element is a template of its site if pages with this many titles hold it,
TEMPLATE_TITLES = 5
#: and at least this share of the titles on its host. A host has few templates then, whatever its size.
TEMPLATE_SHARE = 0.01
#: Elements nested more deeply are read as part of the one around them, as browsers do.
MAX_DEPTH = 512

#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Blocks that hold running text, which may recur because an article quotes or copies another.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr caption figcaption summary".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no text of the page.
SILENT = frozenset("script style template noscript title head iframe object svg math canvas audio video datalist".split())
#: Elements beside the main text.
ASIDE = frozenset("nav footer aside form button select textarea menu dialog search".split())
#: Words in ``class`` and ``id`` that mark parts beside the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe "
    "comment comments respond replies disqus share sharing social related recommended login signup".split()
)
#: Words beside them that make a name speak of the page around such a part, as ``no-sidebar`` does.
LAYOUT_WORDS = frozenset("no not has with without layout".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
MAIN = frozenset(("article", "main"))
#: An opening tag ends an open element of these kinds, if no other block stands between them.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"tr", "tbody", "thead"}}

PARSED = "title long, blocks array<struct<text:string,main:boolean,inside:array<long>>>"


def _names_aside(names: str) -> bool:
    """Whether a ``class`` or ``id`` marks a part beside the main text."""
    words = [set(re.split(r"[^a-z0-9]+", name)) for name in names.lower().split()]
    return any(ASIDE_WORDS & found and not LAYOUT_WORDS & found for found in words)


class _Element:
    __slots__ = ("tag", "silent", "aside", "main", "content", "number")

    def __init__(self, tag: str, attributes: Sequence[tuple[str, str | None]], parent: _Element | None) -> None:
        self.tag = tag
        self.main = tag in MAIN or (parent is not None and parent.main)
        self.silent = tag in SILENT or (parent is not None and parent.silent)
        self.aside = (parent is not None and parent.aside) or tag in ASIDE or (tag == "header" and not self.main)
        for name, value in attributes:
            if name in ("class", "id") and value and tag not in ("html", "body"):
                self.aside |= _names_aside(value)
            elif name == "hidden" or (name == "role" and value and value.lower() in ASIDE_ROLES):
                self.aside = True
        self.content = xxhash.xxh3_64(tag)
        self.number = -1


class PageParser(HTMLParser):
    """Cuts a page into blocks of text and notes which elements hold each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title = xxhash.xxh3_64()
        self._open = [_Element("", (), None)]
        self._tags = Counter()
        self._line: list[str] = []
        self._hashes: list[int] = []
        self._found: list[tuple[str, bool, bool, list[int]]] = []

    def handle_starttag(self, tag: str, attributes: Sequence[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag == "hr":
            self._end_line()
            self._end_open(_ENDED_BY.get(tag, ()))
        elif tag in ("br", "td", "th"):
            self._line.append(" ")
        if tag in EMPTY or len(self._open) >= MAX_DEPTH:
            return
        parent = self._open[-1]
        element = _Element(tag, attributes, parent)
        if tag in BLOCKS and tag not in ("html", "body") and tag not in MAIN and not (parent.main and tag in PROSE):
            element.number = len(self._hashes)
            self._hashes.append(0)
        self._open.append(element)
        self._tags[tag] += 1

    def _end_open(self, kinds: Sequence[str]) -> None:
        """Ends a paragraph, or an element of the given kinds, that a new block leaves without an end tag."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag == "p" or tag in kinds:
                return self._close(depth)
            if tag in BLOCKS:
                return None
        return None

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        if not self._tags[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                return self._close(depth)
            if tag not in BLOCKS and self._open[depth].tag in BLOCKS:
                return  # a block does not end with an inline element around it

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._tags[element.tag] -= 1
            self._open[-1].content.update(element.content.digest())
            if element.number >= 0:
                self._hashes[element.number] = element.content.intdigest() - 2**63

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title.update(data)
        if not element.silent:
            self._line.append(data)
            if not data.isspace():
                element.content.update(data)

    def _end_line(self) -> None:
        text = " ".join("".join(self._line).split())
        self._line = []
        if text:
            element = self._open[-1]
            inside = [e.number for e in self._open if e.number >= 0]
            self._found.append((text, element.main, element.aside, inside))

    def blocks(self) -> list[dict]:
        """The blocks in page order, after the last of the page was read."""
        self.close()
        self._end_line()
        self._close(1)
        named = any(main for _, main, _, _ in self._found)  # the author marks the main text
        return [
            {"text": text, "main": (main or not named) and not aside, "inside": [self._hashes[i] for i in inside]}
            for text, main, aside, inside in self._found
        ]


def _parsed(kept: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"text": pa.string(), "main": pa.bool_(), "inside": pa.list_(pa.int64())}))
        for whole in batches:
            for start in range(0, whole.num_rows, 200):  # bounds the memory of parsed pages
                batch, titles, blocks = whole.slice(start, 200), [], []
                for html in batch.column("html_"):
                    page = PageParser()
                    page.feed(html.as_py() or "")
                    blocks.append(page.blocks())
                    titles.append(page.title.intdigest() - 2**63)
                columns = [*[batch.column(name) for name in kept], pa.array(titles, pa.int64()), pa.array(blocks, kind)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "title", "blocks"])

    return run


def site_templates(pages: DataFrame) -> DataFrame:
    """The elements (array ``templates`` of hashes) that recur on many pages of each ``host``.

    Counts titles rather than pages: copies of one article repeat all that it
    holds, but no template. Pages without a host belong to no site.
    """
    pages = pages.filter("host <> ''")
    elements = F.array_distinct(F.flatten("blocks.inside"))
    counted = pages.select("host", "title", F.explode(elements).alias("element")).distinct().groupBy("host", "element").count()
    titles = pages.select("host", "title").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("titles"))
    many = F.greatest(F.lit(TEMPLATE_TITLES), F.col("titles") * TEMPLATE_SHARE)
    return counted.filter(F.col("count") >= TEMPLATE_TITLES).join(titles, "host").filter(F.col("count") >= many).groupBy("host").agg(
        F.collect_list("element").alias("templates")
    )


def main_texts(pages: DataFrame, keep: Sequence[str], url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The columns ``keep`` of every page and its main ``text``, blocks in page order with an empty line between them.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, and one without main text, has an empty text.
    Repeated rows stay, and a kept column named ``text`` is replaced.

    Pages are parsed once and their blocks written to the shared checkpoint
    folder. The templates are written too, so Spark knows their size and sends
    them to all tasks if they are few; otherwise it joins by host and splits large hosts.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "page_text")
    names = [f"given_{i}" for i in range(len(keep))]
    rows = pages.select(
        *[F.col(column).alias(name) for column, name in zip(keep, names)],
        url_host(F.col(url_column)).alias("host"), F.col(html_column).alias("html_"),
    )
    kept = [*names, "host"]
    schema = T.StructType([*[rows.schema[c] for c in kept], *T.StructType.fromDDL(PARSED)])
    rows.mapInArrow(_parsed(kept), schema).write.option("compression", "zstd").parquet(f"{folder}/pages")
    parsed = spark.read.parquet(f"{folder}/pages")
    site_templates(parsed).write.parquet(f"{folder}/templates")
    found = parsed.join(spark.read.parquet(f"{folder}/templates"), "host", "left")
    templates = F.coalesce("templates", F.array().cast("array<long>"))
    left = F.filter("blocks", lambda block: block["main"] & ~F.arrays_overlap(block["inside"], templates))
    text = F.array_join(F.transform(left, lambda block: block["text"]), "\n\n")
    return found.select(*[F.col(name).alias(column) for column, name in zip(keep, names) if column != "text"], text.alias("text"))
