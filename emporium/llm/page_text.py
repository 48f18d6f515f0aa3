"""The main text of web pages, without what the pages of a site have in common.

One pass parses each page into blocks of text and hashes every container element with the text that it
holds. The hashes are counted per host over different pages: a subtree that recurs on many of them
belongs to the site's template, and its blocks go, inside the article as well as around it. If what recurs is
the larger part of an article, the article itself was copied, and stays whole.

Some parts of a page change from one page to the next, such as menus, adverts and comments. They go by their tag or role,
or if all words of a class or id name such a part. Where a page marks its article, only the article's
blocks count as text. Layout around an article may have a telling class too: the article in it stays, unless the page
has another.

Null and empty pages have an empty text. Broken markup is read as browsers do: open elements end
with the page. Time and memory grow with a page's length, however deep its elements nest. Repeated pages
count once for their host and each have their own row; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import small_batches, stored
from .url_templates import host_of

#: Different pages of a host on which a subtree must stand to belong to its template, and their share of all its
#: different pages: an article that is copied to some pages of a large site is not template.
MANY_PAGES, LEAST_SHARE = 10, 0.2

#: Why an element is removed: by its class or id, or by its tag, role or a removed element around it.
BY_NAME, BY_KIND = 1, 2
#: What marks a block as article: an <article> within something removed by name, <main>, or <article>.
RESCUED, MAIN, MARKED = 1, 2, 3

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
NOT_TEXT = set(
    "head script style noscript template nav footer aside form iframe svg canvas object audio video button select"
    " textarea dialog menu".split()
)
CONTAINERS = set("div section nav header footer aside ul ol dl table form center fieldset details figure".split())
ARTICLE = {"article", "main"}
ROLES = set("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
#: Words that name parts of a page other than its article, and words that say nothing beside them. A class or id tells
#: if it holds one of the first and no others: "comments-area" does, "share-price" doesn't.
PARTS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe share sharing social"
    " comment comments disqus replies respond related recommended login signup masthead skip".split()
)
BESIDE = set("area bar block box buttons container form icons left links list main right section site slot top unit wrap wrapper".split())
#: Elements that end when one of these begins.
ENDS = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}


@lru_cache(maxsize=10_000)
def names_part(names: str) -> bool:
    """Whether one of these classes or ids names a part of the page other than its article."""
    words = [set(re.split("[-_]+", name)) for name in names.lower().split()]
    return any(w & PARTS and w <= PARTS | BESIDE for w in words)


SUBTREE = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32()), ("inside", pa.bool_())])


class Element:
    __slots__ = ("article", "digest", "first", "gone", "tag")

    def __init__(self, tag: str, gone: int, article: int, first: int) -> None:
        self.tag, self.gone, self.article, self.first = tag, gone, article, first
        self.digest = xxhash.xxh3_64(tag) if tag in CONTAINERS and not gone else None


#: A container's hash, its first block, the one after its last, and whether it stands in an article.
Subtree = tuple[int, int, int, bool]


class PageParser(HTMLParser):
    """Collects blocks (text, what marks it as article) and the containers that hold any."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()
        #: Places in `open` of the elements that aren't inline, and the containers among them.
        self.outline: list[int] = []
        self.around: list[Element] = []
        self.subtrees: list[Subtree] = []
        self.blocks: list[tuple[str, int]] = []
        self.pieces: list[str] = []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces.clear()
            if text:
                self.blocks.append((text, self.open[-1].article if self.open else 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.outline and tag in ENDS.get(self.open[self.outline[-1]].tag, ()):
                self.close_from(self.outline[-1])
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        above = self.open[-1] if self.open else None
        article, gone = (above.article, above.gone) if above else (0, 0)
        named = dict(attrs)
        if tag in ARTICLE and article in (0, MAIN):  # articles within an article are its comments
            article = MAIN if tag == "main" else RESCUED if gone else MARKED
            gone = 0 if gone == BY_NAME else gone
        if tag in NOT_TEXT or (tag == "header" and not article) or "hidden" in named or (named.get("role") or "").lower() in ROLES:
            gone = BY_KIND
        elif not gone and tag not in ARTICLE | {"html", "body"} and any(names_part(named.get(key) or "") for key in ("class", "id")):
            gone = BY_NAME
        element = Element(tag, gone, article, len(self.blocks))
        if tag not in INLINE:
            self.outline.append(len(self.open))
        if element.digest is not None:
            self.around.append(element)
        self.open.append(element)
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self.close_from(at)

    def close_from(self, at: int) -> None:
        if self.outline and self.outline[-1] >= at:
            self.end_block()
        while len(self.open) > at:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            if element.tag not in INLINE:
                self.outline.pop()
            if element.digest is not None:
                self.around.pop()
                value = element.digest.intdigest()
                if element.first < len(self.blocks):
                    self.subtrees.append((value - (1 << 63), element.first, len(self.blocks), element.article > 0))
                if self.around:
                    self.around[-1].digest.update(value.to_bytes(8, "little"))

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1].gone:
            self.pieces.append(data)
            if self.around:
                self.around[-1].digest.update(data.encode("utf-8", "replace"))


def parse(html: str) -> tuple[list[str], list[Subtree]]:
    """The page's blocks of text, and the containers, with their places among these blocks."""
    page = PageParser()
    page.feed(html)
    page.close()
    page.end_block()
    page.close_from(0)
    # The best mark and the next one stay: without <article>, rescued ones are as good as <main> or unmarked text.
    least = max((article for _, article in page.blocks), default=0) - 1
    before = list(accumulate((article >= least for _, article in page.blocks), initial=0))
    subtrees = [(value, before[first], before[end], inside) for value, first, end, inside in page.subtrees]
    return [text for text, article in page.blocks if article >= least], subtrees


def without(blocks: list[str], spans: list[tuple[int, int]]) -> list[str]:
    kept, at = [], 0
    for first, end in sorted(spans):
        kept += blocks[at:first]
        at = max(at, end)
    return kept + blocks[at:]


def cut_template(blocks: list[str], template: list[dict]) -> list[str]:
    """The blocks outside the template's subtrees. A copied article, most of which recurs, loses nothing inside."""
    around = without(blocks, [(s["first"], s["end"]) for s in template if not s["inside"]])
    kept = without(blocks, [(s["first"], s["end"]) for s in template])
    return kept if 2 * sum(map(len, kept)) >= sum(map(len, around)) else around


def main_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one for each page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [parse(html or "") for html in batch.column("html").to_pylist()]
            whole = [xxhash.xxh3_64_intdigest("\n".join([*f[0], repr(f[1])]).encode("utf-8", "replace")) - (1 << 63) for f in found]
            subtrees = [[dict(zip(SUBTREE.names, s, strict=True)) for s in f[1]] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array(whole, pa.int64()),
                 pa.array([f[0] for f in found], pa.list_(pa.string())), pa.array(subtrees, pa.list_(SUBTREE))],
                ["page_id", "url", "host", "page", "blocks", "subtrees"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs = zip(batch.column("blocks").to_pylist(), batch.column("template").to_pylist(), strict=True)
            texts = pa.array(["\n".join(cut_template(*pair)) for pair in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    schema = (
        "page_id long, url string, host string, page long, blocks array<string>,"
        " subtrees array<struct<subtree:long,first:int,end:int,inside:boolean>>"
    )
    rows = stored(pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html").mapInArrow(read, schema), "page-blocks")
    subtrees = rows.select("host", "page", F.inline("subtrees"))
    sizes = rows.groupBy("host").agg(F.count_distinct("page").alias("all_pages"))
    recurring = (
        subtrees.select("host", "page", "subtree")
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= MANY_PAGES)
        .join(sizes, "host")
        .where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
        .select("host", "subtree")
    )
    template = (
        subtrees.where("first < end")
        .join(recurring, ["host", "subtree"])
        .groupBy("host", "page")
        .agg(F.collect_set(F.struct("first", "end", "inside")).alias("template"))
    )
    # Only pages with containers around some of their text can lose any.
    may_lose = F.exists("subtrees", lambda s: s["first"] < s["end"])
    whole = rows.where(~may_lose).select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
    held = rows.where(may_lose).join(template, ["host", "page"], "left").select("page_id", "url", "blocks", F.coalesce("template", F.array()).alias("template"))
    return whole.unionAll(held.mapInArrow(cut, "page_id long, url string, text string")).withColumn("n_chars", F.length("text").cast("long"))
