"""Main text of web pages, with a site style tree to find what is no content.

Pages of one host share their templates.  The containers of all pages of a
host are merged into one tree: each place in it (the chain of elements with
their classes) knows how many pages have it and how much it varies between
them.  The importance of a place is the entropy over the pages of what it
says and, with less weight, of how that is laid out, from 0 (the same
everywhere) to 1 (different on every page).  Branches of low importance are
menus, notices or adverts of the site and are removed from each page, next to
those that HTML itself marks as such.  Such a mark alone never removes an
element that holds the article, nor a form or part of the layout that holds
most of the page's text; there only the importance decides.  Comments always
go, however long they are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import stored

LEAST_IMPORTANCE = 0.2
LAYOUT_WEIGHT = 0.1  # share of the layout in the importance of a place; the contents have the rest
BROADCAST_PLACES = 2_000_000  # removed places of all hosts, 8 bytes each, up to which they are broadcast
LEAST_PAGES = 8  # a host needs this many different pages with a place before its importance counts

# Elements whose content is never shown as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea button datalist".split())
# Elements that frame the article.
FRAME = frozenset("nav footer aside form menu dialog".split())
# Words in a class, id or role that name what stands beside an article.  Only words for parts of a layout may follow in the
# same name ("related-posts", not "related-work"), and "has-sidebar" or "with-banner" name what an element has, not what it is.
ASIDE = re.compile(
    r"(?:^|\s)(?!(?:\S*[_-])?(?:has|with|without|no)[_-])(?:[^\s_-]*[_-])*?"
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|promoted|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-]+(?:ads?|area|articles?|banner|bar|block|body|bottom|box|buttons?|column|comments?|container|content|footer|form|group|header|icons?|inner|items?|left|links?|list|main"
    r"|media|menu|modal|nav|news|notice|outer|overlay|pages?|panel|popup|posts?|primary|right|row|secondary|section|sidebar|slot|stories|text|title|top|unit|widgets?|wrap(?:per)?|\d+(?:x\d+)?))*+"
    r"[_-]*(?:$|\s)",
    re.IGNORECASE,
)
# Words for reader comments, and for lists of links; the latter wrap a page's article only where it has an element of its own.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)
LINKS = re.compile(r"(?:^|[\s_-])(?:breadcrumbs?|menu|nav|navbar|navigation|related)(?:$|[\s_-])", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li"
    " main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("aside center details div dl figure footer form header menu nav ol search section table ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening of one of these ends an open element of the named kinds.
ENDS = {
    **dict.fromkeys(BLOCKS - {"body", "html"}, frozenset({"p"})),
    "li": frozenset({"li", "p"}),
    "dt": frozenset({"dt", "dd", "p"}),
    "dd": frozenset({"dt", "dd", "p"}),
    "tr": frozenset({"tr", "td", "th", "p"}),
    "td": frozenset({"td", "th", "p"}),
    "th": frozenset({"td", "th", "p"}),
    "body": frozenset({"head"}),
}
RAW = frozenset({"script", "style", "textarea", "title", "iframe", "noscript"})
MARK = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|$)", re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACES = re.compile(r"\s+")


@dataclass(frozen=True)
class Place:
    """A container of a page; ``number`` stands for the chain of elements and classes down to it."""

    number: int
    around: Place | None


@dataclass(frozen=True)
class Mark:
    """An element that HTML or a name marks as no content."""

    at: int
    kind: str  # "comments", "links" or "other"
    around: Mark | None


@dataclass
class Element:
    tag: str
    place: Place | None
    hidden: bool
    mark: Mark | None
    main: int | None  # where the article or main element around it starts


@dataclass
class Block:
    text: str
    tag: str
    place: Place | None  # innermost container
    mark: Mark | None  # innermost marked element
    main: int | None


def chain(inner: Place | Mark | None) -> Iterator[Place | Mark]:
    """``inner`` and what lies around it, from the inside out."""
    while inner is not None:
        yield inner
        inner = inner.around


def place_number(around: int, tag: str, names: str) -> int:
    """Number of an element's place, from that of the container around it (0: none)."""
    return int.from_bytes(blake2b(f"{around}/{tag}.{names}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def blocks(page: str) -> list[Block]:
    """The shown text blocks of a page in order, each with the containers and marked elements around it.

    A quote opens an attribute's value only directly after its equals sign.
    """
    found: list[Block] = []
    stack = [Element("", None, False, None, None)]
    text: list[str] = []

    def close_block() -> None:
        joined = SPACES.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        top = stack[-1]
        if joined and not top.hidden:
            found.append(Block(joined, top.tag, top.place, top.mark, top.main))

    at = 0
    while at < len(page):
        mark = MARK.search(page, at)
        text.append(page[at : mark.start()] if mark else page[at:])
        if not mark:
            break
        at = mark.end()
        tag = (mark[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS or tag in HIDDEN:
            close_block()
        if mark[1]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in EMPTY:
            continue
        ends = ENDS.get(tag, frozenset())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ends:
                del stack[depth:]
            elif stack[depth].tag in CONTAINERS or stack[depth].tag in ("article", "main", "body"):
                break
        names = " ".join(a or b or c for _, a, b, c in NAMES.findall(mark[3])) if "=" in mark[3] else ""
        top = stack[-1]
        comments = bool(names) and tag not in ("html", "body", "main") and bool(ASIDE.search(names)) and bool(COMMENTS.search(names))
        in_comments = comments or any(m.kind == "comments" for m in chain(top.mark))
        main = at if top.main is None and tag in ("article", "main") and not in_comments else top.main
        named = comments or (bool(names) and tag not in ("html", "body", "article", "main") and bool(ASIDE.search(names)))
        mark_around = top.mark
        if named or tag in FRAME or (tag == "header" and main is None):
            kind = "comments" if comments else "links" if tag in ("nav", "menu") or (named and LINKS.search(names)) else "other"
            mark_around = Mark(at, kind, top.mark)
        place = Place(place_number(top.place.number if top.place else 0, tag, names), top.place) if tag in CONTAINERS else top.place
        stack.append(Element(tag, place, top.hidden or tag in HIDDEN, mark_around, main))
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            stack.pop()
    close_block()
    return found


def _sums(page: str) -> dict[int, tuple[int, int]]:
    """Checksums of what each container place of a page says and of how that is laid out."""
    sums: dict[int, tuple[int, int]] = {}
    for block in blocks(page):
        text, layout = block.text.encode("utf-8", "replace"), f"{block.tag} {block.place.number if block.place else 0} ".encode()
        for place in chain(block.place):
            said, laid_out = sums.get(place.number, (0, 0))
            sums[place.number] = crc32(text, said), crc32(layout, laid_out)
    return sums


def _spared(found: list[Block]) -> set[int]:
    """Marked elements that stay all the same: those that hold the article or, but for comments and links, most of the text.

    Inside an article only its own text counts, and only elements within it.
    """
    spared: set[int] = set()
    in_main = [b for b in found if b.main is not None]
    for some, inside in ((found, False), (in_main, True)):
        held: Counter[int] = Counter()
        kinds: dict[int, str] = {}
        with_main: set[int] = set()
        for block in some:
            for mark in chain(block.mark):
                if inside and mark.at < block.main:
                    break
                held[mark.at] += len(block.text)
                kinds[mark.at] = mark.kind
                if block.main is not None and mark.at < block.main:
                    with_main.add(mark.at)
        whole = sum(len(b.text) for b in some)
        spared |= {at for at, n in held.items() if 2 * n > whole and (kinds[at] == "other" or (kinds[at] == "links" and at in with_main))}
        if not inside:  # an element around all articles of the page is a wrapper, however long the rest is
            around = [{m.at for m in chain(b.mark) if m.at < b.main} for b in in_main]
            spared |= set.intersection(*around) if around else set()
    return spared


def main_text(page: str, unimportant: frozenset[int] = frozenset()) -> str:
    """The page's article: blocks in order, with an empty line between them.

    If the page has an ``article`` or ``main`` element, only what is inside
    such an element counts.  ``unimportant`` holds numbers of places to leave out.
    """
    found = blocks(page)
    spared = _spared(found)
    kept = [b for b in found if all(m.at in spared for m in chain(b.mark)) and not (unimportant and any(p.number in unimportant for p in chain(b.place)))]
    if any(b.main is not None for b in kept):
        kept = [b for b in kept if b.main is not None]
    return "\n\n".join(b.text for b in kept)


def style_tree(pages: DataFrame) -> DataFrame:
    """``(host, place, importance)`` from ``(host, html)``; pages that repeat each other count once."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (host, page, place, of_layout, content)
                for host, page, text in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True)
                for place, sums in _sums(text or "").items()
                for of_layout, content in zip((False, True), sums, strict=True)
            ]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "page", "place", "of_layout", "content"])

    n = F.col("n").cast("double")
    pages = pages.select("host", F.xxhash64("html").alias("page"), "html")
    found = pages.mapInArrow(places, "host string, page long, place long, of_layout boolean, content long")
    counted = found.groupBy("host", "place", "of_layout", "content").agg(F.count_distinct("page").alias("n"))
    totals = counted.groupBy("host", "place", "of_layout").agg(F.sum(n).alias("pages"), F.sum(n * F.log(n)).alias("repeats"))
    entropy = (F.log("pages") - F.col("repeats") / F.col("pages")) / F.log("pages")
    weight = F.when(F.col("of_layout"), LAYOUT_WEIGHT).otherwise(1 - LAYOUT_WEIGHT)
    return totals.filter(F.col("pages") >= LEAST_PAGES).groupBy("host", "place").agg(F.sum(weight * entropy).alias("importance"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; the text is empty if the page has none.

    A null page counts as empty.  Pages without a host share one tree.
    Other columns of ``pages`` are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html"))
    low = style_tree(rows).filter(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.sort_array(F.collect_set("place")).alias("low"))
    low = stored(low)  # it is counted and then joined
    if (low.agg(F.sum(F.size("low") + 1)).first()[0] or 0) <= BROADCAST_PLACES:
        low = F.broadcast(low)

    @F.arrow_udf("string")
    def text(html_pages: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", frozenset(low or ())) for page, low in zip(html_pages.to_pylist(), places.to_pylist(), strict=True)], pa.string())

    joined = rows.join(low, "host", "left")
    return joined.select("page_id", "url", text("html", "low").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
