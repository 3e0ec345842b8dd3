"""Main text of web pages, by landmarks and by differencing similar pages.

Pages are cut into lines of text. Elements whose role is known, such as menus,
forms or adverts, are left out, and an article element marks its lines as the
main text. Lines that neither rule settles are compared with those of the page
nearest by URL on the same host: lines that both pages have, in the same order,
belong to the site's frame and are deleted. Lines of a marked article are never
deleted that way, since sites do repeat articles under several URLs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.text import table

# Elements that never hold main text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog".split()
)
# Words in class, id and role attributes that mark such parts as well.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Host and path of a URL with or without a scheme.
ADDRESS = r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*))?([^?#]*)"

KEEP, HEADER, DROP = 0, 1, 2
OPEN, MAIN, ARTICLE = 0, 1, 2


class _Lines(HTMLParser):
    """Collects ``(standing, text)`` of each line that may be main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.lines: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def _state(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (KEEP, OPEN)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append((self._state()[1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag == "body":
            self.open.clear()
        drop, standing = self._state()
        given = dict(attrs)
        marks = set(re.findall(r"[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()))
        if tag in LEFT_OUT or "hidden" in given or (marks & LEFT_OUT_WORDS and tag not in ("html", "body", "article", "main")):
            drop = DROP
        elif tag == "article" and marks & {"comment", "comments"}:
            drop = DROP
        elif drop == KEEP and (tag == "header" or "masthead" in marks):
            drop = HEADER
        elif drop == HEADER and tag in HEADINGS and standing == ARTICLE:
            drop = KEEP
        if tag == "article" or given.get("itemprop") == "articleBody":
            standing = ARTICLE
        elif tag == "main" or given.get("role") == "main":
            standing = max(standing, MAIN)
        self.open.append((tag, drop, standing))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in ("article", "body") and tag in INLINE | {"p", "li", "div"}:
                break  # a stray end tag does not close what is around it

    def handle_data(self, data: str) -> None:
        if self._state()[0] == KEEP:
            self.parts.append(data)


def page_lines(html: str) -> tuple[list[str], bool]:
    """The lines of a page that may be main text, and whether it marks them as
    such. The most specific mark counts: an article, else a main element."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    best = max((standing for standing, _ in parser.lines), default=OPEN)
    return [text for standing, text in parser.lines if standing == best], best > OPEN


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Matches are visited in the order of ``a``; the best sequences are told by
    the last position in ``b``, so each match costs one binary search.
    """
    where: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def own_lines(lines: list[str], neighbour: list[str]) -> list[str]:
    """``lines`` without those shared with the neighbour. A page that shares
    all of them is a copy and keeps them."""
    shared = common_lines(lines, neighbour)
    return [line for i, line in enumerate(lines) if i not in shared] if len(shared) < len(lines) else lines


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(h.as_py() or "") for h in batch.column("html")]
        columns = [batch.column(c) for c in ("page_id", "url", "host", "path")]
        marked = pa.array([m for _, m in pages], pa.bool_())
        yield pa.record_batch([*columns, pa.array([x for x, _ in pages], pa.list_(pa.string())), marked], _PARSED)


_PARSED = ["page_id", "url", "host", "path", "lines", "marked"]


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page with the one before it in URL order, and the first
    page of a host with the one after it."""
    before: dict | None = None
    first: dict | None = None  # waits for its neighbour

    def text(page: dict, neighbour: dict | None) -> tuple[int, str, str]:
        near = neighbour["lines"] if neighbour and neighbour["host"] == page["host"] else []
        kept = page["lines"] if page["marked"] or not near else own_lines(page["lines"], near)
        return page["page_id"], page["url"], " ".join(kept)

    def out(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
        ids, urls, texts = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    for batch in batches:
        rows = []
        for page in (dict(zip(_PARSED, values)) for values in zip(*(c.to_pylist() for c in batch.columns))):
            if first:
                rows.append(text(first, page))
                first = None
            if before and before["host"] == page["host"]:
                rows.append(text(page, before))
            else:
                first = page
            before = page
        yield out(rows)
    if first:
        yield out([text(first, None)])


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url,
    html``). White space in a line becomes one space, as does each line's end.
    Null and empty pages have an empty text. A page at the edge of a task is
    compared with the neighbour it has there."""
    address = F.coalesce("url", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.lower(F.regexp_extract(address, ADDRESS, 1)).alias("host"),
        F.regexp_extract(address, ADDRESS, 2).alias("path"), "html",
    )
    parsed = rows.mapInArrow(_parse, "page_id long, url string, host string, path string, lines array<string>, marked boolean")
    near = parsed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return near.mapInArrow(_difference, "page_id long, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = extract_texts(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
