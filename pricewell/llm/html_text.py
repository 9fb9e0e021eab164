"""The main text of web pages, with what neighbouring pages share taken out.

Pages are put in order of their URL path within each host, so a page's neighbour was
most likely made from the same template. The text lines of both are aligned by their
longest common subsequence, and lines that both have are the template's, not the
page's. Markup that names its purpose decides first: text inside an article element is
never template, and menus, footers, forms and the like never are main text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTICLE, MAIN, PLAIN, ASIDE = 3, 2, 1, 0

#: Elements that never hold main text, and names in class, id or role that say the same.
ASIDE_TAGS = frozenset("aside button dialog footer form head header iframe menu nav noscript object "
                       "script select style svg template textarea".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
                        "complementary contentinfo cookie cookies disqus footer header menu nav navbar navigation "
                        "newsletter notice notices popup promo related search share sharing sidebar social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: Words that such a name may be joined with, as in "comment-list"; others change what it means.
NAME_PARTS = frozenset("area articles bar block body box button buttons col column consent container group icons inner item "
                       "items left link links list module outer panel posts right section slot stories thread top unit "
                       "wrap wrapper".split())
ARTICLE_TAGS = {"article": ARTICLE, "main": MAIN}
#: Elements whose names say nothing about their text: they style the page, or title it.
UNNAMED_TAGS = frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Elements that start and end a block of text.
BLOCK_TAGS = ASIDE_TAGS | ARTICLE_TAGS.keys() | frozenset(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html li ol p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Blocks whose end tag is often left out; nothing depends on where they end.
OPEN_ENDED = frozenset("caption dd dt hr li p tbody td tfoot th thead tr".split())


def names_aside(name: str) -> bool:
    """Whether a class, id or role says that an element is no main text."""
    parts = [p for p in re.split(r"[-_]+", name) if p and not p.isdigit()]
    return not ASIDE_NAMES.isdisjoint(parts) and all(p in ASIDE_NAMES or p in NAME_PARTS for p in parts)


class Blocks(HTMLParser):
    """Collects the text blocks of a page and the kind of place that each stands in.

    An element named like a menu or an advert holds no main text, unless an article element
    is found in it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.kinds: list[int] = []
        self._open: list[tuple[str, int, tuple[int, ...]]] = []  # tag, kind, numbers of the named elements around
        self._within: list[tuple[int, ...]] = []
        self._named = 0
        self._around_article: set[int] = set()
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        self.kinds = [kind if self._around_article.issuperset(within) else ASIDE
                      for kind, within in zip(self.kinds, self._within, strict=True)]

    def _place(self) -> tuple[int, tuple[int, ...]]:
        return self._open[-1][1:] if self._open else (PLAIN, ())

    def _end_block(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append(line)
            kind, within = self._place()
            self.kinds.append(kind)
            self._within.append(within)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in BLOCK_TAGS:
            if tag == "br":
                self._text.append(" ")
            return
        self._end_block()
        if tag in OPEN_ENDED:
            return
        kind, within = self._place()
        if tag in ARTICLE_TAGS:
            self._around_article.update(within)
        if kind == ASIDE or (tag in ASIDE_TAGS and not (tag == "header" and kind >= MAIN)):
            kind = ASIDE
        else:
            kind = max(kind, ARTICLE_TAGS.get(tag, PLAIN))
        names = {w for k, v in attrs if k in ("class", "id", "role") for w in (v or "").lower().split()}
        if tag not in UNNAMED_TAGS and any(map(names_aside, names)):
            within = (*within, self._named)
            self._named += 1
        self._open.append((tag, kind, within))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "/>" ends an element in XML only

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCK_TAGS:
            return
        self._end_block()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...`` of any kind; kinds that are not HTML are comments to browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self._open or self._open[-1][0] not in ("script", "style"):
            self._text.append(data)


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    where: dict[str, list[int]] = {}
    for j in range(len(b) - end - 1, start - 1, -1):
        where.setdefault(b[j], []).append(j)
    last: list[int] = []  # for each length, the earliest place in b where such a subsequence ends
    chain: list[tuple] = []
    for i in range(start, len(a) - end):
        for j in where.get(a[i], ()):
            k = bisect_left(last, j)
            link = (i, chain[k - 1] if k else None)
            if k == len(last):
                last.append(j)
                chain.append(link)
            else:
                last[k], chain[k] = j, link
    found = {*range(start), *range(len(a) - end, len(a))}
    link = chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[str], kinds: list[int], neighbour: list[str] | None) -> tuple[str, int]:
    """The page's own text, and how many of its lines the neighbour shares."""
    shared = common_lines(lines, neighbour) if neighbour is not None else set()
    place = max(kinds, default=PLAIN)
    if place >= MAIN:  # an article within the main element, rather than all of that
        own = [line for line, kind in zip(lines, kinds, strict=True) if kind == place]
    else:
        own = [line for i, (line, kind) in enumerate(zip(lines, kinds, strict=True)) if kind == PLAIN and i not in shared]
    return "\n\n".join(own), len(shared)


def differenced(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Pages (host, lines, kinds, *rest) in URL order, as (*rest, text, shared lines).

    A page is compared with the nearest page before it on its host that reads
    differently; those that have none before are compared with the next one.
    """
    host = lines = before = answer = None
    waiting: list[tuple] = []
    for page in pages:
        if host is not None and page[0] != host:
            yield from ((*w[3:], *main_text(w[1], w[2], None)) for w in waiting)
            host, waiting = None, []
        if host is None:
            host, lines, before, answer = page[0], page[1], None, None
            waiting = [page]
        elif page[1] == lines and before is None:
            waiting.append(page)
        elif page[1] == lines:
            yield (*page[3:], *answer)
        else:
            yield from ((*w[3:], *main_text(w[1], w[2], page[1])) for w in waiting)
            waiting, before, lines = [], lines, page[1]
            answer = main_text(page[1], page[2], before)
            yield (*page[3:], *answer)
    yield from ((*w[3:], *main_text(w[1], w[2], None)) for w in waiting)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main ``text`` of every page: its blocks in page order, with an empty line between.

    Character references are decoded and white space inside a block becomes one space.
    ``shared_lines`` counts the lines that the neighbouring page has too. NULL and empty
    pages have an empty text. Pages without a URL are neighbours of each other. Copies
    of a page are compared with the nearest other page, so they keep their text.
    Other columns than id and URL are left out.
    """
    schema = pages.select(page_id, url).schema

    address = F.coalesce(F.col(url), F.lit(""))
    # sorted before parsing, so that pages cross the network once and are parsed once
    placed = pages.select(
        F.regexp_extract(address, r"^[^:/?#]+://([^/?#]*)", 1).alias("host"),
        F.regexp_extract(address, r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.col(page_id).alias("page"), F.col(url).alias("address"), F.col(html).alias("html"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((r.host, (found := Blocks(r.html or "")).lines, found.kinds, r.page, r.address)
                for b in batches for r in b.itertuples())
        held = []
        for row in differenced(rows):
            held.append(row)
            if len(held) == 1000:
                yield pd.DataFrame(held, columns=names)
                held = []
        if held:
            yield pd.DataFrame(held, columns=names)

    names = [page_id, url, "text", "shared_lines"]
    kinds = [schema[0].dataType.simpleString(), schema[1].dataType.simpleString(), "string", "int"]
    return (placed.repartitionByRange("host", "path", "page").sortWithinPartitions("host", "path", "page")
            .select("host", "page", "address", "html")
            .mapInPandas(compare, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True))))
