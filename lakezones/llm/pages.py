"""Main text of web pages, from the container that a host's pages agree on.

Every page scores its containers by the paragraphs they hold and votes for the
best one's path of tags and classes.  Votes are added up per host, and each
page's text is then taken from the container that won on its host, so a page
with little text of its own isn't misread.

Classes such as ``with-sidebar`` also stand on elements around an article.  An
element named like page furniture therefore counts as such only beside the text
that its host's pages vote for, not around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakezones.session import read_table, ship_package, stored

# Elements whose text is never part of an article.
DROPPED_TAGS = frozenset(
    "head title script style noscript template nav footer aside button select option textarea svg iframe "
    "object canvas audio video dialog menu".split()
)
# Words in a class, id or role that mark page furniture, unless the main text is inside.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices alert popup modal overlay nav navbar navigation menu menubar breadcrumb breadcrumbs sidebar aside "
    "complementary contentinfo footer masthead comment comments reply replies disqus share sharing social related "
    "recommended recommendations newsletter subscribe subscription signup login search pagination pager toolbar widget".split()
)
# Of these, words for what readers write, which may be longer than the article.
COMMENT_NAMES = frozenset("comment comments reply replies disqus".split())
CONTAINERS = frozenset("html body main article section div header td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure figcaption hr "
    "address details summary fieldset legend hgroup form".split()
)
# Elements that a head may hold; any other one ends it, as text does.
HEAD_TAGS = frozenset("title script style noscript template base link meta".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the first kind ends where one of the second begins.
IMPLIED_ENDS = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
_NAME = re.compile(r"[a-z]+")


class PageBlocks(HTMLParser):
    """The text blocks of a page.

    ``blocks`` has (containers, text, linked characters) of each in page order;
    a container is the number of an element in ``paths``, where its generalised
    path stands: tags with their classes, digits left out.  ``named`` has the
    containers that look like furniture, and whether they look like comments.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.paths: list[str] = []
        self.blocks: list[tuple[tuple[int, ...], str, int]] = []
        self.named: dict[int, bool] = {}
        self._articles: dict[int, tuple[int, ...]] = {}  # with the containers around each
        self._titled: set[int] = set()
        self._open: list[tuple[str, bool, int | None]] = []  # tag, dropped, container
        self._text: list[str] = []
        self._linked = self._links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._inside(), text, self._linked))
        self._text, self._linked = [], 0

    def _inside(self) -> tuple[int, ...]:
        return tuple(c for _, _, c in self._open if c is not None)

    def _end_head(self) -> None:
        """End an open head, whose end tag may be left out."""
        if self._open and self._open[-1][0] == "head":
            self._open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._text.append(" ")
        if tag not in BLOCKS and tag not in DROPPED_TAGS:
            return
        self._end_block()
        if tag in VOID:
            return
        while self._open and tag in IMPLIED_ENDS.get(self._open[-1][0], ()):
            self._open.pop()
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        names = set(_NAME.findall(" ".join(values.values()).lower()))
        dropped = tag in DROPPED_TAGS or bool(self._open) and self._open[-1][1]
        # Headings in an article's own header belong to it; other headers don't.
        in_article = any(t in ("article", "main") for t, _, _ in self._open)
        named = tag == "form" or tag not in ("html", "body") and bool(names & DROPPED_NAMES)
        named = named or (tag == "header" or "header" in names) and not in_article
        container = None
        if (tag in CONTAINERS or named) and not dropped:
            parent = next((c for _, _, c in reversed(self._open) if c is not None), None)
            classes = ".".join(sorted(_NAME.findall(values.get("class", "").lower())))
            here = f"{tag}.{classes}" if classes else tag
            self.paths.append(here if parent is None else f"{self.paths[parent]}>{here}")
            container = len(self.paths) - 1
            if named:
                self.named[container] = bool(names & COMMENT_NAMES)
            if tag in ("article", "main") and not names & COMMENT_NAMES:
                self._articles[container] = (*self._inside(), container)
        if tag == "h1" and not dropped:
            self._titled.update(self._inside())
        self._open.append((tag, dropped, container))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in VOID or tag not in BLOCKS and tag not in DROPPED_TAGS:
            return
        self._end_block()
        at = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag), None)
        if at is not None:
            del self._open[at:]

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self._open and self._open[-1][1]:
            return
        self._text.append(data)
        if self._links:
            self._linked += len(data)

    def _furniture(self) -> set[int]:
        """The containers named like furniture that don't hold the page's main text.

        Those around the longest article do, and those that, with others of
        their path, hold most text outside links, unless they stand beside an
        article with the page's title.  Comments may be most of a page, so they
        must also hold its title, or all there is.
        """
        held: Counter[int] = Counter()
        total = 0
        if not self.named:
            return set()
        for inside, text, linked in self.blocks:
            worth = max(0, len(text) - 2 * linked)
            total += worth
            for container in inside:
                held[container] += worth
        together: Counter[str] = Counter()
        for container in self.named:
            together[self.paths[container]] += held[container]
        longest = max(self._articles, key=lambda c: held[c], default=None)
        around = self._articles[longest] if longest is not None else ()
        article = f"{self.paths[longest]}>" if longest in self._titled else ""
        found = set()
        for container, comments in self.named.items():
            share = together[self.paths[container]] if self.paths[container].startswith(article) else 0
            main = 2 * share > total and (not comments or container in self._titled or share == total)
            if not main and container not in around:
                found.add(container)
        return found

    def _named_around(self, inside: tuple[int, ...]) -> str | None:
        """The path of the innermost container around a block that is named like furniture."""
        return next((self.paths[c] for c in reversed(inside) if c in self.named), None)

    def best_path(self) -> tuple[str | None, str]:
        """(path, core) of the container whose own paragraphs hold most text.

        A block counts for the container it stands in, and half for the one
        around that; text in links counts against it.  ``core`` is the path of
        the innermost element named like furniture around most of that text,
        empty if there is none.
        """
        furniture = self._furniture()
        blocks = [block for block in self.blocks if furniture.isdisjoint(block[0])]
        score: Counter[int] = Counter()
        for inside, text, linked in blocks:
            worth = len(text) - 2 * linked
            for share, container in zip((1.0, 0.5), reversed(inside)):
                score[container] += share * worth
        for container in score:
            if self.paths[container].rpartition(">")[2].split(".")[0] in ("article", "main"):
                score[container] = 2 * score[container] + 25
        best = max(score, key=lambda c: (score[c], -c), default=None)
        if best is None:
            return None, ""
        cores: Counter[str] = Counter()
        if self.named:
            for inside, text, _ in blocks:
                if best in inside:
                    cores[self._named_around(inside) or ""] += len(text)
        return self.paths[best], max(cores, key=lambda c: (cores[c], c), default="")

    def layout(self) -> list[str]:
        """The distinct paths of all containers that hold text, sorted."""
        return sorted({self.paths[c] for c in {c for inside, _, _ in self.blocks for c in inside}})

    def sections(self) -> list[dict]:
        """The text in page order, with the paths of the innermost container it stands in and of that named like furniture."""
        found: list[dict] = []
        for inside, text, _ in self.blocks:
            path, named = self.paths[inside[-1]] if inside else "", self._named_around(inside)
            if found and (found[-1]["path"], found[-1]["named"]) == (path, named):
                found[-1]["texts"].append(text)
            else:
                found.append({"path": path, "named": named, "texts": [text]})
        return [{"path": s["path"], "named": s["named"], "text": " ".join(s["texts"])} for s in found]


def _parsed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            page = PageBlocks(row.pop("html"))
            best, core = page.best_path()
            rows.append(row | {"best": best, "core": core, "layout": page.layout(), "sections": page.sections()})
        yield pa.RecordBatch.from_pylist(rows, schema)


def layout_choices(parsed: DataFrame) -> DataFrame:
    """(host, layout_id, chosen): the container (path, core) to read on pages of each layout.

    Of the containers that a layout has, it is the one that most of the host's
    pages vote for.  Pages of one layout choose alike, so only distinct layouts
    meet the votes, however many there are on a host.
    """
    votes = parsed.where("best IS NOT NULL").groupBy("host", F.col("best").alias("path"))
    votes = votes.agg(F.count(F.lit(1)).alias("votes"), F.mode("core", True).alias("core"))
    layouts = parsed.select("host", "layout_id", "layout").distinct()
    return (
        layouts.select("host", "layout_id", F.explode("layout").alias("path"))
        .join(votes, ["host", "path"])
        .groupBy("host", "layout_id")
        .agg(F.min(F.struct((-F.col("votes")).alias("rank"), "path", "core")).alias("top"))
        .select("host", "layout_id", F.struct("top.path", "top.core").alias("chosen"))
    )


def page_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every row of (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out.  Character references are decoded, white space
    within a block becomes one blank, and blocks are joined by one.  ``text`` is
    empty if there is none or the html is null.  Pages without a url vote as one
    host.
    """
    ship_package(pages.sparkSession)
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    named = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    columns = (
        f"page_id {kind}, url string, host string, best string, core string, layout array<string>, "
        "sections array<struct<path:string,named:string,text:string>>"
    )
    schema = to_arrow_schema(StructType.fromDDL(columns))
    # Pages are parsed once; what follows picks among their sections.
    parsed = named.mapInArrow(lambda batches: _parsed(batches, schema), columns)
    parsed = stored(parsed.withColumn("layout_id", F.xxhash64("layout")), "pages")

    def within(inner: Column, outer: Column) -> Column:
        return F.concat(inner, F.lit(">")).startswith(F.concat(outer, F.lit(">")))

    # Text outside any container has no path to choose and is taken whole.
    # Elements named like furniture count as such unless they are around the core.
    picked = F.filter(
        "sections",
        lambda s: (F.col("chosen.path").isNull() | within(s["path"], F.col("chosen.path")))
        & (s["named"].isNull() | within(F.col("chosen.core"), s["named"])),
    )
    # Stored, the choices have a known size: Spark broadcasts them while they are
    # small, so the texts stay in place, and shuffles both sides beyond that.
    choices = stored(layout_choices(parsed), "layout-choices")
    return (
        parsed.join(choices, ["host", "layout_id"], "left")
        .select("page_id", "url", F.array_join(F.transform(picked, lambda s: s["text"]), " ").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_main_text(spark: SparkSession, source_root: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return page_text(read_table(spark, source_root, "pages"))
