"""Main text of web pages, by the container that a site's pages agree on.

Each page's containers are scored by the text they hold outside menus, adverts and the like. The pages of a
host vote with the generalised tag and class path of their best container; all pages of the host are
then extracted from the winning path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import slices
from quarry.operators.joins import broadcast_small
from quarry.session import shared_dir

#: A comment, a declaration or a tag. A tag that another one interrupts is text, so no page is searched twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
WORD = re.compile(r"\w")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

CONTAINERS = {"body", "main", "article", "section", "div", "td", "center", "blockquote"}
ARTICLES = {"main", "article"}
ARTICLE_SHARE, OTHER_SHARE, NEARLY_ALL = 0.4, 0.7, 0.8
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: An opening tag ends an open element of the same kind, unless one of the listed elements stands between.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
DROPPED = {"nav", "footer", "aside", "form", "head", "button", "select", "svg", "canvas", "object", "audio", "video", "dialog", "menu"} | RAW
#: Words in a class, id or role that mark what is not the article. A wrapper may have one too ("has-sidebar"), so an element
#: with most of the page's prose may stay.
MARKING_WORDS = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
                 "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "header", "masthead", "footer", "contentinfo",
                 "sidebar", "aside", "complementary", "widget", "related", "recommended", "notice", "cookie", "cookies", "consent", "gdpr", "popup",
                 "modal", "overlay", "newsletter", "subscribe", "signup", "login", "search", "form", "share", "sharing", "social"}
#: The same for readers' comments, which may be longer than the article.
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "reply", "replies", "respond"}
#: With one of these words, a header is that of the article.
ARTICLE_WORDS = {"post", "entry", "article", "story"}


def _attributes(text: str) -> tuple[str, bool, bool]:
    """The generalised class of a tag (its first class or id, digits as one sign), whether it is dropped, and whether it is marked."""
    found = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(text)}
    words = set(re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(found.get(k, "") for k in ("class", "id", "role"))).lower()))
    if words & ARTICLE_WORDS:
        words.discard("header")
    dropped = not COMMENT_WORDS.isdisjoint(words) or "hidden" in found or found.get("aria-hidden") == "true"
    named = (found.get("class") or found.get("id") or "").split()
    return re.sub(r"\d+", "#", named[0]) if named else "", dropped, not MARKING_WORDS.isdisjoint(words)


class PageText:
    """A page's text outside dropped elements, in page order, and the paths of the containers that hold it.

    ``pieces`` are (path, text, whether it is a link). Paths are numbered, a parent before its children; ``parents`` and ``steps``
    say how each goes on from its parent, and path 0 is the page. Blocks are set apart by white space. A heading is no link
    even if it leads somewhere. The time is in proportion to the page's length, however its elements are nested.
    """

    def __init__(self, page: str):
        self.parents, self.steps = [0], [""]
        self._numbers: dict[tuple[int, str], int] = {}
        self._marks = [0]  # for each marked element, the one around it; 0 is none
        self._titled = {0}  # marked elements with a heading or an article inside
        pieces: list[tuple[int, str, bool, int]] = []
        # tag, innermost container, dropped, link, marked element around it, within an article, within a heading
        stack = [("", 0, False, False, 0, False, False)]
        opened: Counter[str] = Counter()

        def close(tag: str, limits: set[str] | None) -> None:
            """End the innermost open ``tag``, unless an element of ``limits`` (None: any but inline ones) stands before it."""
            k = len(stack) - 1
            while opened[tag] and stack[k][0] != tag:
                if stack[k][0] in limits if limits is not None else stack[k][0] not in INLINE:
                    return
                k -= 1
            if opened[tag]:
                opened.subtract(x[0] for x in stack[k:])
                del stack[k:]

        at = 0
        while at < len(page):
            token = TOKEN.search(page, at)
            end = token.start() if token else len(page)
            _, path, dropped, link, mark, inside, heading = stack[-1]
            if end > at and not dropped:
                pieces.append((path, page[at:end], link, mark))
            if not token:
                break
            at = token.end()
            closing, tag, rest = token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag not in INLINE and not dropped:
                pieces.append((path, " ", False, mark))
            if closing:
                close(tag, None if tag in INLINE else set())
                continue
            if tag in VOID:
                continue
            if tag in RAW:
                ended = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = ended.end() if ended else len(page)
                continue
            if tag not in INLINE:  # a block ends an open paragraph
                close("p", CONTAINERS | {"li", "th", "dd"})
            if tag in SIBLINGS:
                close(tag, SIBLINGS[tag])
            _, path, dropped, link, mark, inside, heading = stack[-1]
            if not dropped:
                name, dropped, marked = _attributes(rest) if rest and not rest.isspace() else ("", False, False)
                if tag in ("html", "body"):
                    dropped = marked = False
                dropped = dropped or tag in DROPPED or tag == "header" and not inside
                if marked:
                    self._marks.append(mark)
                    mark = len(self._marks) - 1
                if tag in HEADINGS or tag in ARTICLES:
                    self._titled.add(mark)
                if tag in CONTAINERS:
                    path = self._number(path, f"{tag}.{name}" if name else tag)
            link = tag not in HEADINGS and (link or tag == "a" and not heading)
            stack.append((tag, path, dropped, link, mark, inside or tag in ARTICLES, heading or tag in HEADINGS))
            opened[tag] += 1
        self.pieces = self._unmarked(pieces)

    def _number(self, parent: int, step: str) -> int:
        if (parent, step) not in self._numbers:
            self._numbers[parent, step] = len(self.steps)
            self.parents.append(parent)
            self.steps.append(step)
        return self._numbers[parent, step]

    def _unmarked(self, pieces: list[tuple[int, str, bool, int]]) -> list[tuple[int, str, bool]]:
        """The pieces without those of marked elements, but for wrappers: a wrapper holds most of the page's prose, and a
        heading or article as well unless it holds nearly all."""
        prose = [0] * len(self._marks)
        for _, piece, link, mark in pieces:
            if not link and WORD.search(piece):
                prose[mark] += len(piece.strip())
        for mark in range(len(prose) - 1, 0, -1):
            prose[self._marks[mark]] += prose[mark]
            if mark in self._titled:
                self._titled.add(self._marks[mark])
        kept = [True]
        for mark in range(1, len(prose)):
            kept.append(kept[self._marks[mark]] and prose[mark] > prose[0] * (0.5 if mark in self._titled else NEARLY_ALL))
        return [(path, piece if kept[mark] else " ", link) for path, piece, link, mark in pieces]

    def find(self, path: str) -> int | None:
        """Number of a path given as text, None if the page doesn't have it."""
        number = 0
        for step in path.split(">")[1:]:
            if (number := self._numbers.get((number, step))) is None:
                return None
        return number

    def name(self, number: int) -> str:
        steps = []
        while number:
            steps.append(self.steps[number])
            number = self.parents[number]
        return "".join(">" + step for step in reversed(steps))

    def within(self, number: int | None) -> str:
        """Text of all containers at a path, character references decoded and white space made single spaces."""
        inside = [False] * len(self.steps)
        for i, parent in enumerate(self.parents):
            inside[i] = i == number or i > 0 and inside[parent]
        return " ".join(html.unescape("".join(piece if inside[path] else " " for path, piece, _ in self.pieces)).split())


def best_container(page: PageText) -> int:
    """The path of the container that holds the article.

    It is the first article on the way down that has ARTICLE_SHARE of what is around it; the way leads through
    containers that have OTHER_SHARE. Without one, it is the smallest of these containers that leaves only links outside.
    """
    held, prose = [0] * len(page.steps), [0] * len(page.steps)
    for path, piece, link in page.pieces:
        if size := len(piece.strip()):
            held[path] += size
            if not link and WORD.search(piece):
                prose[path] += size
    largest: dict[int, int] = {}
    for path in range(len(held) - 1, 0, -1):
        parent = page.parents[path]
        held[parent] += held[path]
        prose[parent] += prose[path]
        if held[path] and held[path] >= held[largest.get(parent, path)]:
            largest[parent] = path
    article = lambda path: page.steps[path].partition(".")[0] in ARTICLES
    best = whole = 0
    while not article(best):
        inner = largest.get(best)
        if inner is None or held[inner] < (ARTICLE_SHARE if article(inner) else OTHER_SHARE) * held[best]:
            return whole
        best = inner
        if prose[best] == prose[0] > 0:
            whole = best
    return best


def article_text(html_page: str, path: str | None) -> str:
    """Text of the page at ``path``, or at its own best container if it has nothing there or has more of the article around it."""
    page = PageText(html_page)
    own = best_container(page)
    marked = path and path.rpartition(">")[2].partition(".")[0] in ARTICLES
    if not path or not marked and path.startswith(page.name(own) + ">"):
        return page.within(own)
    return page.within(page.find(path)) or page.within(own)


def voted_path(html_page: str) -> str:
    page = PageText(html_page)
    return page.name(best_container(page))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        paths = [voted_path(page) if page else "" for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [article_text(page or "", path)
                 for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article without menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
    readers' comments. A page without the path its host voted for, or with more of the article around it, uses its own best container. A NULL or empty
    html gives an empty text; pages without a host vote together.
    """
    shared_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1)).alias("host")
    pages = pages.select("page_id", "url", "html", host)
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string").where("path <> ''").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))
    return pages.join(broadcast_small(winners.checkpoint()), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _extract, "page_id long, url string, text string")
