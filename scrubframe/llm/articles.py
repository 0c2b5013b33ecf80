"""The main text of web pages, by scoring the tree of their elements.

Every paragraph passes points for its length and commas to the elements around
it, and an element's points are discounted by the share of its text that is in
links.  The best element shows where the article is: the article is all of the
element around it that the page marks as such, or that adds few links, and
siblings that read like it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

RAW = "script|style|noscript|textarea|title|template|iframe|xmp|noembed|noframes"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:"[^"]*"|'[^']*'|[^>"'])*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never belong to an article.
ASIDE = frozenset("nav header footer aside form button select option input label svg canvas object audio video dialog menu head".split())
#: Words that tell the same where a whole class, id or role is made of them.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
                        "breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent notice gdpr popup modal overlay "
                        "comment comments disqus discussion replies reply respond share sharing social related recommended newsletter "
                        "subscribe subscription signup login pagination pager widget toolbar search contentinfo complementary".split())
#: Words that may stand beside those without changing what a name tells.
FILLERS = frozenset("site page top bottom left right inner outer primary secondary global list lists item items link links bar box block area section "
                    "container wrapper wrap form post posts article articles story stories content thread icons buttons".split())
#: One of these among other words is enough.
TELLING = frozenset("ad ads adsbygoogle advert adverts advertisement comments cookie cookies disqus gdpr".split())
#: Of ASIDE_NAMES, the ones that sections of an article have as titles, from which ids are made.
TITLES = frozenset("advertising sponsor sponsored promotion navigation menu notice banner comment discussion reply replies share sharing social related "
                   "recommended newsletter subscription search".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What an open element of the first kind is closed by.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: An open element is not closed from inside these.
_FENCE = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "p": {"table", "td", "th", "button"}}
_START = {"article": 25.0, "main": 15.0, "section": 5.0, "div": 5.0, "blockquote": 3.0, "td": 3.0, "ul": -3.0, "ol": -3.0, "form": -3.0}


@dataclass
class Element:
    tag: str
    up: Element | None
    aside: bool = False   # left out, with everything inside
    home: bool = False    # an article or main element, or inside one
    link: bool = False
    inside: list = field(default_factory=list)   # elements and strings in page order
    points: float = 0.0
    length: int = 0
    linked: int = 0


def _is_aside(tag: str, more: str, home: bool) -> bool:
    """Whether an element's tag or names say that it is no part of an article;
    ``home`` if it stands inside an article or main element."""
    if tag in ASIDE:
        return not (home and tag == "header")   # there it holds the title
    if tag in ("html", "body", "article", "main") or tag in HEADINGS or "=" not in more:
        return False
    for kind, names in _NAMES.findall(more):
        for name in names.strip("\"'").split():
            parts = {p.lower() for p in _PART.findall(name) if not p.isdigit()}
            told = parts & ASIDE_NAMES
            if home and (told == {"header"} or kind.lower() == "id" and len(parts) == 1 and parts <= TITLES):
                continue
            if parts & TELLING or told and parts <= ASIDE_NAMES | FILLERS:
                return True
    return False


def parse(page: str) -> Element:
    """The tree of a page's elements; end tags that are left out are supplied."""
    root = here = Element("#page", None)
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            here.inside.append(html.unescape(page[at:m.start()]))
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["end"]:
            seek = here
            while seek and seek.tag != tag:
                seek = seek.up
            if seek:
                here = seek.up
            continue
        if tag in BLOCKS:
            for kind in ("p", *(k for k, by in _CLOSED_BY.items() if tag in by)):
                seek = here
                while seek and seek.tag != kind and seek.tag not in _FENCE.get(kind, ()):
                    seek = seek.up
                if seek and seek.tag == kind:
                    here = seek.up
        new = Element(tag, here, _is_aside(tag, m["more"], here.home), here.home or tag in ("article", "main"), here.link or tag == "a")
        here.inside.append(new)
        if tag not in VOID and not m["more"].endswith("/"):
            here = new
        elif tag not in VOID and tag in BLOCKS:
            here = new   # a slash does not close an HTML element
    if at < len(page):
        here.inside.append(html.unescape(page[at:]))
    return root


def blocks(top: Element, asides: bool = False) -> list[tuple[Element, str, int]]:
    """The blocks of text under an element, without asides unless asked for: the
    element that holds each, its text with single spaces, and how much of it is
    in links."""
    out: list[tuple[Element, str, int]] = []
    words: list[str] = []
    linked, holder = 0, top

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(words).split()):
            out.append((holder, text, min(linked, len(text))))
        words.clear()
        linked = 0

    # Pages nest deeper than Python's stack allows, so the walk keeps its own.
    todo: list[tuple[Element, Iterator]] = [(top, iter(top.inside))]
    while todo:
        element, rest = todo[-1]
        for x in rest:
            if isinstance(x, str):
                words.append(x)
                linked += len(x) if element.link else 0
            elif asides or not x.aside:
                if x.tag in BLOCKS:
                    close()
                    holder = x
                elif x.tag == "br":
                    words.append(" ")
                todo.append((x, iter(x.inside)))
                break
        else:
            todo.pop()
            if element.tag in BLOCKS:
                close()
                holder = next((e for e, _ in reversed(todo) if e.tag in BLOCKS), top)
    close()
    return out


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else 0.2


def spare_asides(root: Element) -> None:
    """Take back the mark of asides that hold what the page is about.

    Those are the ones around every main element, around every article if the
    page has no main element, and around most points of the page's paragraphs.
    Comments can outweigh the article they are on, so articles that stand
    outside, or other paragraphs in a main element, keep them aside.
    """
    every, at = [root], 0
    while at < len(every):
        every += [x for x in every[at].inside if isinstance(x, Element)]
        at += 1
    if not any(e.aside for e in every):
        return

    def cut() -> set[int]:
        out: set[int] = set()
        for e in every:   # parents come before their children
            if e.aside or e.up and id(e.up) in out:
                out.add(id(e))
        return out

    within = cut()
    mains, stories = ([e for e in every if e.tag == tag] for tag in ("main", "article"))
    if any(id(e) not in within for e in stories):
        return
    wanted = mains or stories
    if wanted and all(id(e) in within for e in wanted):
        for e in wanted:
            while e:
                e.aside, e = False, e.up
        within = cut()
        if any(id(e) not in within for e in stories):
            return
    points: dict[int, float] = {}
    prose = False   # in a main element and not aside
    for holder, text, linked in blocks(root, asides=True):
        if len(text) >= 25 and linked < len(text) / 2:
            points[id(holder)] = points.get(id(holder), 0.0) + _points(text)
            prose = prose or holder.home and id(holder) not in within
    if prose:
        return
    for e in reversed(every):
        if e.up:
            points[id(e.up)] = points.get(id(e.up), 0.0) + points.get(id(e), 0.0)
    for e in every:
        if e.aside and points.get(id(e), 0.0) > points[id(root)] / 2:
            e.aside = False


def _count_articles(top: Element) -> int:
    """The article elements under ``top`` that are neither aside nor in another."""
    n, todo = 0, [top]
    while todo:
        for x in todo.pop().inside:
            if isinstance(x, Element) and not x.aside:
                if x.tag == "article":
                    n += 1
                else:
                    todo.append(x)
    return n


def whole_article(best: Element) -> Element:
    """The element that holds all of the article of which ``best`` is a part.

    That is the outermost article element around it, or the main element if
    there is no other article in it; without either, the highest element that
    adds little linked text.
    """
    around = [best]
    while around[-1].up:
        around.append(around[-1].up)
    article, main = ([e for e in around if e.tag == tag][-1:] for tag in ("article", "main"))
    if article or main:
        return main[0] if main and (not article or _count_articles(main[0]) == 1) else article[0]
    most = best.linked + 0.1 * best.length
    return [e for e in around if e.linked <= most][-1]


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty for a page without text."""
    if not page:
        return ""
    root = parse(page)
    spare_asides(root)
    found = blocks(root)
    scored: dict[int, Element] = {}
    for holder, text, linked in found:
        points = _points(text)
        near = holder.up if holder.tag in ("p", "pre", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote") and holder.up else holder
        share, up = 1.0, near
        while up:
            up.length += len(text)
            up.linked += linked
            if share > 0.2:
                if id(up) not in scored:
                    scored[id(up)] = up
                    up.points += _START.get(up.tag, 0.0)
                up.points += points * share
                share /= 2
            up = up.up
    if not scored:
        return ""
    value = lambda e: e.points * (1 - e.linked / max(1, e.length))
    best = whole_article(max(scored.values(), key=value))
    kept = {id(best)}
    for x in best.up.inside if best.up else []:
        if isinstance(x, Element) and id(x) in scored and x is not best and value(x) >= max(10.0, 0.2 * value(best)):
            kept.add(id(x))
    if best.up:
        for holder, text, linked in found:
            if holder.up is best.up and holder.tag == "p" and len(text) >= 80 and linked < 0.25 * len(text):
                kept.add(id(holder))
    lines = []
    for holder, text, _ in found:
        up = holder
        while up and id(up) not in kept:
            up = up.up
        if up:
            lines.append(text)
    return "\n".join(lines)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page's main text.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A page that is null, empty or without text gives an empty string, repeated
    rows are answered one by one, and pages of any length are read whole.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 200):
                p = b.slice(at, 200)
                yield pa.RecordBatch.from_arrays([p["page_id"], p["url"], pa.array([main_text(x.as_py()) for x in p["html"]], pa.string())],
                                                 ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
