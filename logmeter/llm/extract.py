"""Main text of web pages by wrapper induction.

Pages of one host share templates. The outline that most of a host's pages
have is its wrapper; the trees of all its pages are aligned with it by simple
tree matching. A text that most pages have in the same place is template, any
other is content. Near copies of a story count as one page. The text of a page
is the content of its article, or of its body if it has none, apart from
elements that their tag, role or name marks as menu, header, footer, advert
and the like, whatever their size.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from logmeter.llm import trees
from logmeter.llm.columns import unused_name
from logmeter.llm.dom import Node, parse
from logmeter.llm.urlfilter import url_parts

LEAST_PAGES = 4  # a text on fewer different pages is not template
WRAPPER_LINES = 500  # pages with longer outlines are aligned, but are no wrappers
LARGEST_SHARE = 1000  # no task joins more than one part in so many of all pages to one host's template
TEXT_BITS = 40  # of a key; the others tell the place
MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())  # their ids are often made from their titles
UNNAMED = frozenset("html body h1 h2 h3 h4 h5 h6".split())  # their names tell of the page or the topic
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption".split())  # an article's own, even if others share it
SERIES = frozenset("h1 h2 h3 h4 h5 h6 li dt dd tr td th".split())  # content where a neighbour is
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar".split())
# The whole name must say what the element is: has-sidebar, content-sidebar-wrap and related-work do not.
SIDE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|post|entry|article|blog|wp|google|user)[-_]*)*"
    r"(?:ads?|advert\w*|sponsor(?:s|ed)?|promos?|promotions?|banners?|nav|navbar|navigation|menu|breadcrumbs?|(?P<header>header)|"
    r"footer|sidebar|aside|comments?|respond|notices?|cookies?|consent|popup|modal|newsletter|subscribe|shar(?:e|ing)|social|related)"
    r"(?:[-_]*(?:ads?|area|articles?|banner|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|left|links|"
    r"list|media|menu|notice|popup|posts?|right|section|share|slot|stories|text|top|unit|widgets?|wrap|wrapper|\d+))*")


def _text_key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 64 - TEXT_BITS or 1


@lru_cache(maxsize=256)
def _places(outline: str, wrapper: str) -> np.ndarray:
    """The key of the place of every line of an outline, with no text in it."""
    names = trees.slots(outline, wrapper)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    return (hashes >> np.uint64(TEXT_BITS) << np.uint64(TEXT_BITS)).view(np.int64)


def _side(node: Node, inside_main: bool) -> bool:
    """Whether tag, role or name say that the element stands beside the main text."""
    # An article's own header holds its title.
    if node.tag in SIDE_TAGS and not (inside_main and node.tag == "header") or node.role in SIDE_ROLES:
        return True
    if not node.names or node.tag in UNNAMED:
        return False
    names = node.names.split()
    titled = node.tag in TITLED or "section" in names
    found = (SIDE_NAME.fullmatch(name) for name in names if not (titled and name == node.id))
    return any(match and not (inside_main and match["header"]) for match in found)


class Page:
    """A page with its main nodes and the elements beside them."""

    def __init__(self, page: str):
        self.root = parse(page)
        self.sides: set[int] = set()
        self.mains: list[Node] = []
        self.wrapped: list[Node] = []  # articles inside elements that only their names put aside
        top = self.root
        while not top.text() and len(inner := [n for n in top.children() if n.content]) == 1:
            top = inner[0]  # what holds the whole page stands beside nothing
            if top.tag in MAIN_TAGS:
                break
        self._sort(top, False, False)
        if not self.mains:
            self.mains = self.wrapped or [top]
        self.articles = {id(n) for n in self.mains if n is not top or n.tag in MAIN_TAGS}

    def _sort(self, top: Node, inside_main: bool, inside_side: bool) -> None:
        if not inside_main and (top.tag in MAIN_TAGS or top.role in MAIN_TAGS):
            (self.wrapped if inside_side else self.mains).append(top)
            inside_main = True
        for node in top.children():
            if not _side(node, inside_main):
                self._sort(node, inside_main, inside_side)
                continue
            self.sides.add(id(node))
            if not inside_main and node.tag not in SIDE_TAGS and node.role not in SIDE_ROLES:
                self._sort(node, False, True)

    def blocks(self, constant: set[int] | frozenset[int] = frozenset()) -> list[tuple[str, str]]:
        """Tag and text of the main text's blocks, without those of nodes whose text is template."""
        found: list[tuple[str, str]] = []
        beside = self.sides | constant

        def collect(node: Node, in_article: bool, shown: bool) -> None:
            varying = any(id(n) not in beside and n.text() for n in node.children())
            for part in node.content:
                if not isinstance(part, Node):
                    if shown:
                        found.append((node.tag, part))
                elif id(part) not in self.sides:
                    collect(part, in_article, id(part) not in constant or in_article and part.tag in PROSE
                            or part.tag in SERIES and varying)

        for node in self.mains:
            collect(node, id(node) in self.articles, id(node) not in constant)
        return found


def main_text(html: str, wrapper: str = "", template: frozenset[int] = frozenset()) -> str:
    """The blocks of the main text, joined by blank lines."""
    page, constant = Page(html), set()
    if template:
        outline, line_of = trees.outline(page.root)
        places, waiting = _places(outline, wrapper), [page.root]
        while waiting:
            node = waiting.pop()
            waiting += node.children()
            if (text := node.text()) and int(places[line_of[id(node)]]) + _text_key(text) in template:
                constant.add(id(node))
    return "\n\n".join(text for _, text in page.blocks(constant))


def describe(html: str) -> tuple[str, int, list[int]]:
    """The outline of a page, a key of its story, and its texts as keys with their lines in the outline.

    The story is known by the longest paragraph of the main text (or other block
    if it has none), which versions of it share.
    """
    page = Page(html)
    outline, line_of = trees.outline(page.root)
    _, story = max(page.blocks(), key=lambda block: (block[0] in PROSE, len(block[1])), default=("", ""))
    filled, waiting = set(), [page.root]
    while waiting:
        node = waiting.pop()
        waiting += node.children()
        if text := node.text():
            filled.add((line_of[id(node)] << TEXT_BITS) + _text_key(text))
    return outline, xxhash.xxh64_intdigest(story) >> 1, sorted(filled)


@F.arrow_udf(StructType().add("outline", StringType()).add("story", LongType()).add("filled", ArrayType(LongType())))
def _described(pages: pa.Array) -> pa.Array:
    outlines, stories, filled = zip(*map(describe, pages.to_pylist())) if len(pages) else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(outlines, pa.string()), pa.array(stories, pa.int64()), pa.array(filled, pa.list_(pa.int64()))],
        names=["outline", "story", "filled"])


@F.arrow_udf(ArrayType(LongType()))
def _placed(outlines: pa.Array, wrappers: pa.Array, filled: pa.Array) -> pa.Array:
    """Keys of all places of a page that hold text, and of the texts in them."""
    keys = []
    for outline, wrapper, texts in zip(outlines.to_pylist(), wrappers.to_pylist(), filled.to_pylist()):
        texts = np.array(texts, np.int64)
        places = _places(outline, wrapper or "0")[texts >> TEXT_BITS]
        keys.append(np.unique(np.append(places, places + (texts & (1 << TEXT_BITS) - 1))))
    return pa.array(keys, pa.list_(pa.int64()))


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array, wrappers: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p, w or "0", frozenset(t or ())) if p else "" for p, w, t in
                     zip(pages.to_pylist(), wrappers.to_pylist(), templates.to_pylist())], pa.string())


def large_hosts(pages: DataFrame, host: Column) -> DataFrame:
    """Hosts with more than one in ``LARGEST_SHARE`` pages, so fewer hosts than that, and the parts to split them into."""
    share = F.lit(max(1, pages.count())) / LARGEST_SHARE
    return (pages.groupBy(host.alias("host")).count().where(F.col("count") > F.greatest(share, F.lit(LEAST_PAGES)))
            .select("host", F.ceil(F.col("count") / share).cast("int").alias("parts")))


def join_by_host(rows: DataFrame, host: Column, spread: Column, per_host: DataFrame, large: DataFrame) -> DataFrame:
    """Add the columns of ``per_host``, which has one row per ``host``, to all rows.

    Rows of large hosts are spread over parts by the hash ``spread``; each part gets the host's row.
    """
    at, part, of_host, parts, of_part = (unused_name(rows, n) for n in ("host", "part", "of_host", "parts", "of_part"))
    large = F.broadcast(large.toDF(of_host, parts))
    split = (rows.withColumn(at, host).join(large, F.col(at) == F.col(of_host), "left")
             .withColumn(part, F.pmod(spread, F.coalesce(parts, F.lit(1)))).drop(of_host, parts))
    copies = (per_host.withColumnRenamed("host", at).join(large, F.col(at) == F.col(of_host), "left")
              .withColumn(of_part, F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1)))
              .withColumnRenamed(at, f"{of_part}_host").drop(of_host, parts))
    return (split.join(copies, (F.col(at) == F.col(f"{of_part}_host")) & (F.col(part) == F.col(of_part)), "left")
            .drop(at, part, of_part, f"{of_part}_host"))


def host_templates(pages: DataFrame, host: Column, html: Column, large: DataFrame) -> DataFrame:
    """The ``wrapper`` and the ``template`` keys of every ``host`` that has a template.

    All pages count, those with one story once. As a template text is on most
    pages with its place, a template has at most twice the texts of a page.
    """
    stories = (pages.where(html.isNotNull()).select(host.alias("host"), _described(html).alias("page"))
               .groupBy("host", F.col("page.story").alias("story"))
               .agg(F.min(F.struct("page.outline", "page.filled")).alias("page")))
    wrappers = (stories.where(F.size(F.split("page.outline", " ")) <= WRAPPER_LINES)
                .groupBy("host", F.col("page.outline").alias("wrapper")).count()
                .groupBy("host").agg(F.max_by("wrapper", F.struct("count", "wrapper")).alias("wrapper"), F.sum("count").alias("n"))
                .where(F.col("n") >= LEAST_PAGES).drop("n"))
    placed = join_by_host(stories, F.col("host"), F.col("story"), wrappers, large)
    counts = (placed.select("host", F.explode(_placed("page.outline", "wrapper", "page.filled")).alias("key"))
              .groupBy("host", "key").agg(F.count("*").alias("n"))
              .where(F.col("n") >= LEAST_PAGES).withColumn("place", F.shiftright("key", TEXT_BITS)))
    # A place is filled on at least as many pages as have any one text there.
    on_pages = F.max("n").over(Window.partitionBy("host", "place"))
    return (counts.withColumn("pages", on_pages)
            .where((2 * F.col("n") > F.col("pages")) & (F.shiftleft("place", TEXT_BITS) != F.col("key")))
            .groupBy("host").agg(F.sort_array(F.collect_list("key")).alias("template"))
            .join(wrappers, "host", "left").select("host", "wrapper", "template"))


def extract(pages: DataFrame, output: str = "text", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add the main text of every page as column ``output``.

    NULL and empty pages, and pages without main text, give an empty text.
    Pages with a NULL URL, or one without a host, share the empty host. All
    rows and other columns stay, repeated rows too.
    """
    host, html = url_parts(F.col(url_column))[0], F.col(html_column)
    large = large_hosts(pages, host)
    wrapper, keys = unused_name(pages, "wrapper"), unused_name(pages, "template")
    templates = host_templates(pages, host, html, large).toDF("host", wrapper, keys)
    whole_row = F.xxhash64(*(pages[f"`{name}`"] for name, kind in pages.dtypes if "map<" not in kind))
    found = join_by_host(pages, host, whole_row, templates, large)
    return found.withColumn(output, _main_texts(html, F.col(wrapper), F.col(keys))).drop(wrapper, keys)
