"""The main text of web pages by the distribution of text over their lines.

A page is stripped to lines, one for each block of text, and weighed: a line counts its characters outside
links. Over windows of three lines the weight surges where an article begins and dives to nothing where it
ends; the text between such points is kept. Parts that their markup names as something else (menus,
footers, adverts, comments, forms) are replaced by empty lines first, which separates what stands around
them. Where a page marks its article, only lines inside it count.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read
from quarry.session import ship_package

WINDOW = 3
SURGE = 80
# Elements whose content is no text of the page.
_RAW = "script|style|noscript|template|textarea|select|svg|iframe|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*>", re.S | re.I)
# Elements that flow inside a line; every other tag ends it.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
_CONTAINERS = {"body", "main", "article", "section", "div", "td", "th"}
_OTHER_PARTS = {"nav", "footer", "aside", "form", "button", "dialog", "head"}
# Words in a class, id or role that name a part which is not the article.
_OTHER_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
                   "promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary "
                   "contentinfo".split())
# Names of a part that is never the article, however long it is.
_COMMENTS = {"comment", "comments", "disqus", "disqus_thread"}
# Of these only adverts and hidden ones are no text, whatever else their names say.
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_ADVERTS = set("ad ads advert advertisement advertising sponsor sponsored promo promotion".split())
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def _is_other_part(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main") or tag in _EMPTY:
        return False
    if tag in _OTHER_PARTS or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    others = _ADVERTS if tag in _PARAGRAPHS else _OTHER_NAMES
    return not others.isdisjoint(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())) \
        or bool(_HIDDEN.search(attributes))


def _may_wrap_text(tag: str, attributes: str) -> bool:
    """Whether only a word in its names tells the part from the article, as in ``content has-sidebar``."""
    names = {n.lower() for found in _NAMES.findall(attributes) for n in "".join(found).split()}
    return tag not in _OTHER_PARTS and tag != "header" and not _HIDDEN.search(attributes) and names.isdisjoint(_COMMENTS)


def _wrappers(page: str) -> set[int]:
    """Where elements start that hold most of the page's text, though a word in their names speaks against them."""
    total = at = 0
    opened: list[tuple[str, int, int]] = []
    waiting: dict[str, int] = {}
    sizes: list[tuple[int, int]] = []
    for mark in _MARKUP.finditer(page):
        total += len(page[at: mark.start()].strip())
        at = mark.end()
        tag, attributes = (mark[3] or "").lower(), mark[4] or ""
        if not tag or tag in _EMPTY or attributes.endswith("/"):
            continue
        if not mark[2]:
            named = attributes and _is_other_part(tag, attributes, True) and _may_wrap_text(tag, attributes)
            opened.append((tag, mark.start() if named else -1, total))
            waiting[tag] = waiting.get(tag, 0) + 1
        elif waiting.get(tag):
            # elements inside that nobody closed end here, too
            last = ""
            while last != tag:
                last, start, before = opened.pop()
                waiting[last] -= 1
                sizes.append((start, total - before))
    total += len(page[at:].strip())
    sizes += [(start, total - before) for _, start, before in opened]
    return {start for start, size in sizes if start >= 0 and 2 * size > total}


def _lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines in order: text, characters outside links, and whether an article holds it.
    Parts that are not the article leave empty lines, unless they hold most of the page's text."""
    wrappers = _wrappers(page)
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    free = articles = links = skipped = at = 0
    skip = ""
    opened, last = [("", -1)], ("", -2)

    def end_line() -> None:
        nonlocal free, last
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            # text goes on behind a part that stands inside its container
            while opened[-1] == last and not lines[-1][0]:
                lines.pop()
            last = opened[-1]
            lines.append((text, free, articles > 0))
        parts.clear()
        free = 0

    for mark in _MARKUP.finditer(page):
        if not skip and mark.start() > at:
            parts.append(page[at: mark.start()])
            free += 0 if links else mark.start() - at
        at = mark.end()
        closing, tag, attributes = mark[2], (mark[3] or "").lower(), mark[4] or ""
        if not tag:
            continue
        if skip:
            # an article or the body never lies in a menu that somebody forgot to close
            if not closing and (tag in _ARTICLE and not _is_other_part(tag, attributes, False) or tag == "body"):
                skip = ""
            elif tag == skip and not attributes.endswith("/"):
                skipped += -1 if closing else 1 if tag not in ("p", "li") else 0
                if not skipped:
                    skip = ""
                continue
            else:
                continue
        other = not closing and mark.start() not in wrappers and _is_other_part(tag, attributes, articles > 0)
        if tag == "article" and not articles and not _HIDDEN.search(attributes):
            other = False
        if tag in _INLINE and not other:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_line()
        links = 0
        if tag in _CONTAINERS and not other:
            if not closing:
                opened.append((tag, at))
            elif opened[-1][0] == tag:
                opened.pop()
        if closing:
            articles -= tag in _ARTICLE and articles > 0
        elif other:
            skip, skipped = tag, 1
            lines += [("", 0, articles > 0)] * WINDOW
        elif tag in _ARTICLE:
            articles += 1
    if not skip:
        parts.append(page[at:])
        free += len(page) - at
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; white space in a block becomes one space."""
    lines = _lines(page or "")
    marked = any(inside and text for text, _, inside in lines)
    if marked:
        # the page says where its article is, so each of its lines is worth a surge
        weights = [SURGE if inside and text else 0 for text, _, inside in lines]
    else:
        weights = [free if 2 * free >= len(text) else 0 for text, free, _ in lines]
    windows = [sum(weights[i: i + WINDOW]) for i in range(len(weights))]
    level = min(SURGE, max(windows, default=0))
    kept, inside = [], False
    for (text, *_), weight, window in zip(lines, weights, windows):
        inside = window > 0 if inside else weight > 0 and window >= level
        # links lower a line's weight, but do not remove it from the middle of a text
        if inside and text and (weight or not marked):
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``name``; empty for null pages and pages without any."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(name, extract(F.coalesce(F.col(html_col), F.lit(""))))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    found = extract_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
