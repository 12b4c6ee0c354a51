"""The main text of web pages, without the site's templates.

Elements that repeat from page to page of a site, such as banners, boxes and menus, are
its template. Every container element is hashed with all it holds, and the hashes are
counted per host. A subtree that occurs on several pages with different texts, and on a
fair share of the host's, is deleted from all pages of the host. Copies of one article do
not count as different texts, so a page that is published often keeps its content. Near
copies do, so a subtree that is most of a page only goes if it recurs so widely that the
pages' own texts together outweigh it.

What a page itself marks as something else than text (navigation, footers, forms, adverts
and the like) is left out in any case, and where a page marks its article, only that is
taken.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.support import map_batches, read_table, stored

#: Pages with different texts that make a subtree part of the template, and the share of the
#: host's different texts that they must be.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|svg)\b.*?(?:</\1\s*>|\Z)"
                  r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"'=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+|[\"'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
                  re.IGNORECASE | re.DOTALL)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOXES = frozenset("aside button details dialog div dl fieldset figure footer form header iframe menu nav noscript ol "
                   "section select table ul".split())
_CONTAINERS = _BOXES | _HEADINGS | {"article", "main", "body", "p"}
_NO_TEXT = frozenset("aside button dialog footer form iframe menu nav noscript select".split())
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.IGNORECASE)
_MARK = re.compile(r"(?:(?:ad|bottom|cookie|main|page|related|site|social|top)[-_])?"
                   r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
                   r"footer|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|"
                   r"sponsor\w*|subscribe|widget)"
                   r"(?:[-_](?:area|banner|bar|box|buttons?|form|links?|list|menu|posts?|section|\d+))?", re.IGNORECASE)


#: Words that name a block of reader comments wherever they stand in a name, and words that
#: turn such a name into a property of the page.
_COMMENTS = frozenset("comment comments commentlist discussion disqus replies reply respond responses".split())
_PROPERTY = frozenset("closed disabled has hide no off open show with without".split())


def _is_marked(attributes: str) -> bool:
    """Whether a class, id or role is, as a whole, a name for something else than text, or has
    a word for reader comments."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = set(re.split(r"[-_]+", name.lower()))
            if _MARK.fullmatch(name) or words & _COMMENTS and not words & _PROPERTY:
                return True
    return False


@dataclass
class _Element:
    tag: str
    start: int
    first: int
    no_text: bool
    marked: bool = False
    end: int = 0
    last: int = 0


@dataclass
class _Page:
    """Text pieces in order and the container elements, each with its range of the source
    and of the pieces."""

    source: str
    pieces: list[str] = field(default_factory=list)
    elements: list[_Element] = field(default_factory=list)


def _parse(source: str) -> _Page:
    page, opened, counts, at = _Page(source), [], Counter(), 0

    def close(tag: str, end: int) -> None:
        while counts[tag]:
            element = opened.pop()
            counts[element.tag] -= 1
            element.end, element.last = end, len(page.pieces)
            if element.tag == tag:
                return

    for m in _TAG.finditer(source):
        if m.start() > at:
            page.pieces.append(unescape(source[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        page.pieces.append(" ")
        if m[2]:
            close(tag, at)
        elif tag in _CONTAINERS:
            if tag == "p" and opened and opened[-1].tag == "p":
                close(tag, m.start())
            marked = tag in _BOXES | {"p"} and bool(m[4]) and tag not in _NO_TEXT and _is_marked(m[4])
            page.elements.append(_Element(tag, m.start(), len(page.pieces), tag in _NO_TEXT or marked, marked))
            opened.append(page.elements[-1])
            counts[tag] += 1
    page.pieces.append(unescape(source[at:]))
    while opened:
        close(opened[-1].tag, len(source))
    if any(e.marked for e in page.elements):
        _keep_wrappers(page)
    return page


def _outermost(elements: Iterable[_Element]) -> list[_Element]:
    found: list[_Element] = []
    for element in elements:
        if not found or element.first >= found[-1].last:
            found.append(element)
    return found


def _keep_wrappers(page: _Page) -> None:
    """Keep marked containers around the page's main element or article.

    Comments and teasers can be articles too. So one inside a marked container is only the
    page's if none is outside, and if it is alone and longer than all text outside, or there
    is no such text.
    """
    def outside(dropped: list[_Element], tag: str) -> list[_Element]:
        found, at = [], 0
        for element in page.elements:
            if element.tag == tag:
                while at < len(dropped) and dropped[at].last <= element.first:
                    at += 1
                if at == len(dropped) or element.first < dropped[at].first:
                    found.append(element)
        return _outermost(found)

    def unmark(around: list[_Element]) -> None:
        starts = [e.first for e in around]
        for element in page.elements:
            next_one = bisect_left(starts, element.first)
            if element.marked and next_one < len(around) and element.last >= around[next_one].last:
                element.no_text = False

    def length(first: int, last: int) -> int:
        return sum(len(piece.strip()) for piece in page.pieces[first:last])

    never = _outermost(e for e in page.elements if e.no_text and not e.marked)
    unmark(outside(never, "main")[:1])
    articles = outside(never, "article")
    dropped = _outermost(e for e in page.elements if e.no_text)
    if not articles or outside(dropped, "article"):
        return
    rest = length(0, len(page.pieces)) - sum(length(e.first, e.last) for e in dropped)
    if not rest or (len(articles) == 1 and length(articles[0].first, articles[0].last) > rest):
        unmark(articles)


def _template_boxes(page: _Page, inside: list[_Element], gone: list[_Element], regions: list[tuple[int, int]],
                    marked: bool, template: Mapping[int, int]) -> list[_Element]:
    """The outermost of the containers ``inside`` that are in ``template``, without those that
    are the page's content.

    In a marked article or main element, all stay if they are most of its text. Elsewhere all
    stay if only headings would be left, and so does one that is longer than the text beside
    it on all pages together that have it, if they have as much as this one.
    """
    boxes: list[_Element] = []
    for element in inside:
        if element.tag in _BOXES and (not boxes or element.first >= boxes[-1].last) and _hash(page, element) in template:
            boxes.append(element)
    if not boxes:
        return []
    shown = [0] * len(page.pieces)
    for first, last in regions:
        shown[first:last] = [len("".join(piece.split())) for piece in page.pieces[first:last]]
    for element in gone:
        shown[element.first:element.last] = [0] * (element.last - element.first)
    total, sizes = sum(shown), [sum(shown[e.first:e.last]) for e in boxes]
    if marked:
        return boxes if 2 * sum(sizes) <= total else []
    for element in boxes + [e for e in page.elements if e.tag in _HEADINGS]:
        shown[element.first:element.last] = [0] * (element.last - element.first)
    if not any(shown):
        return []
    return [e for e, size in zip(boxes, sizes) if size <= (total - size) * template[_hash(page, e)]]


def _main_text(page: _Page, template: Mapping[int, int]) -> tuple[str, list[_Element]]:
    """The text, and the containers inside it that could be template."""
    dropped, articles, mains, kept = 0, [], [], []
    reach = 0
    gone: list[_Element] = []
    for element in page.elements:
        if element.first < dropped:
            continue
        if element.no_text or (element.tag == "header" and element.first >= reach):
            gone.append(element)
            dropped = element.last
            continue
        if element.tag in ("article", "main"):
            found = articles if element.tag == "article" else mains
            if not found or element.first >= found[-1].last:
                found.append(element)
            reach = max(reach, element.last)
        kept.append(element)
    regions = [(e.first, e.last) for e in articles or mains] or [(0, len(page.pieces))]
    starts = [first for first, _ in regions]
    inside = [e for e in kept if e.tag in _BOXES and starts[0] <= e.first < regions[bisect_right(starts, e.first) - 1][1]]
    if template:
        gone = sorted(gone + _template_boxes(page, inside, gone, regions, bool(articles or mains), template),
                      key=lambda e: e.first)
    text = []
    starts = [e.first for e in gone]
    for first, last in regions:
        for element in gone[bisect_left(starts, first):bisect_left(starts, last)]:
            text += page.pieces[first:element.first]
            first = element.last
        text += page.pieces[first:last]
    return " ".join("".join(text).split()), inside


def _hash(page: _Page, element: _Element) -> int:
    digest = xxhash.xxh64_intdigest(page.source[element.start:element.end].encode("utf-8", "surrogatepass"))
    return digest - (1 << 64) if digest >> 63 else digest


def main_text(source: str | None, template: Mapping[int, int] | None = None) -> str:
    """The main text of a page, leaving out subtrees whose hash is in ``template``, which tells
    on how many pages each occurs. White space becomes single spaces, also between blocks; character references are decoded."""
    return _main_text(_parse(source or ""), template or {})[0]


def _outlines(pages: DataFrame) -> DataFrame:
    """Per page the hash of its text and of every container that could be template;
    ``inside`` are those that its text contains."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source in batch.column(2):
                page = _parse(source.as_py() or "")
                text, inside = _main_text(page, {})
                rows.append((xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1,
                             [_hash(page, e) for e in page.elements if e.tag in _BOXES],
                             [_hash(page, e) for e in inside]))
            texts, hashes, inside = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.int64()), pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(inside, pa.list_(pa.int64()))], ["id", "host", "text", "subtrees", "inside"])

    kind = pages.schema["id"].dataType.simpleString()
    return map_batches(pages, f"id {kind}, host string, text long, subtrees array<long>, inside array<long>", work)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """One row (id, url, ``text``, ``n_chars``) per page. A null page has an empty text; pages
    without a readable host form a site of their own. Ids play no part, so they may repeat
    or be null."""
    host = F.coalesce(F.try_parse_url(F.col(url_col), F.lit("HOST")), F.lit(""))
    # Pages of a host with the same source lose the same subtrees, so this is what they are told apart by.
    source = F.md5(F.concat_ws("\0", host, F.col(html_col)))
    outlines = stored(_outlines(pages.select(source.alias("id"), host.alias("host"), F.col(html_col))), "outlines")
    inside = outlines.select("id", "host", F.explode("inside").alias("subtree"))
    repeated = stored(outlines.select("host", "text", F.explode("subtrees").alias("subtree")).distinct()
                      .groupBy("host", "subtree").count().where(F.col("count") >= template_pages), "repeated")
    texts = stored(outlines.select("host", "text").distinct().groupBy("host").agg(F.count("*").alias("texts"))
                   .where(F.col("texts") >= template_pages), "hosts")
    template = stored(repeated.join(texts, "host").where(F.col("count") >= template_share * F.col("texts"))
                      .select("host", "subtree", "count"), "template")
    deleted = stored(inside.join(template, ["host", "subtree"]).groupBy("id")
                     .agg(F.collect_set(F.struct("subtree", "count")).alias("gone")), "deleted")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), {box["subtree"]: box["count"] for box in gone.as_py() or ()})
                     for html, gone in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], [id_col, url_col, "text", "n_chars"])

    rows = pages.select(source.alias("id"), F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html"))
    kind = pages.schema[id_col].dataType.simpleString()
    return map_batches(rows.join(deleted, "id", "left").select("page", "url", "html", "gone"),
                       f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long", work)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` of every page."""
    return extract_pages(read_table(spark, root, "pages"))
