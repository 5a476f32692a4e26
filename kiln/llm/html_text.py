"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page becomes a line.  The text
lengths of a few neighbouring lines are summed; where the sums surge the article
begins, and where they dive for the last time it ends.  Everything between stays,
and so do the lines around it in the same part of the page, such as a short heading.
Lines of menus, notices, adverts, forms and the like count as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns

#: Lines whose lengths are summed.
WINDOW = 3
#: Where no element marks the article, it surges at this many characters in a window, or half the fullest window if that is less.
SURGE = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|title)\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
#: Elements that never hold article text.
_APART = {"nav", "header", "footer", "aside", "menu", "dialog", "button"}
#: Elements set apart unless they hold the article, as a form around a whole page does.
_FORMS = {"form", "fieldset"}
#: Elements whose end tag may be missing, and the open ones that each of them ends.
_ENDS = {
    "p": {"p"}, "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "option": {"option"},
    "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"},
}
#: Elements that run on within a line.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
_ARTICLE_TAG = re.compile(r"<article\b", re.I)
#: Whole class names, ids and roles that mark a part of a page as something other than its article.
_OTHER_PARTS = set(
    "ad ads advert adverts advertisement sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside complementary"
    " header masthead footer contentinfo cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login search"
    " share sharing social related recommended widget comment comments commentlist respond replies disqus"
    " site-header site-footer site-nav main-nav main-menu nav-menu ad-banner cookie-banner cookie-notice comment-list related-posts share-buttons".split()
)
#: Those of the page's head, whose first heading may name the site and not the article.
_HEADS = {"banner", "header", "masthead", "site-header"}
#: Elements that hold a piece of text; any other element is a part of the page.
_PIECES = set("html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption hgroup address".split())
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_SPACE = re.compile(r"\s+")


def _attributes(tag: str) -> dict[str, str]:
    """The attributes of a tag by name in lower case; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), "".join(values).strip())
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("hidden", "until-found").lower() != "until-found"
        or attributes.get("aria-hidden", "").lower() == "true"
        or bool(_NOT_SHOWN.search(attributes.get("style", "")))
    )


def page_lines(html: str) -> tuple[list[str], list[bool], list[bool], list[tuple[int, ...]]]:
    """The text of each block in page order, whether it is set apart from the article, whether an article element holds it, and the parts of the page around it.

    A class name, id or role sets no element apart that holds the page's main
    element, only article or first heading, and none at all if nothing else would be left.
    """
    lines: list[str] = []
    apart: list[bool] = []
    inside: list[bool] = []
    named: list[list[int]] = []  # of each line, the elements around it that their names set apart
    holders: set[int] = set()  # those of them that hold the article
    parts: list[tuple[int, ...]] = []
    open_: list[tuple[str, bool, bool, int, int]] = []  # name, set apart, article, number if set apart by its names (negative for a page's head), number
    here: list[str] = []
    one_article = len(_ARTICLE_TAG.findall(html)) == 1

    def close_line() -> None:
        text = _SPACE.sub(" ", unescape("".join(here))).strip()
        here.clear()
        if text:
            lines.append(text)
            apart.append(any(x[1] for x in open_))
            inside.append(any(x[2] for x in open_))
            named.append([x[3] for x in open_ if x[3]])
            parts.append(tuple(x[4] for x in open_ if x[0] not in _PIECES and x[0] not in _INLINE))

    at = 0
    while found := _MARKUP.search(html, at):
        here.append(html[at : found.start()])
        at = found.end()
        if dropped := found[1]:
            end = re.compile(rf"</{dropped}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if not found[3]:
            continue
        name = found[3].lower()
        if name not in _INLINE:
            close_line()
        if found[2]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    if any(x[1] or x[3] for x in open_[i:]):
                        close_line()
                    del open_[i:]
                    break
                if open_[i][0] in _ARTICLE | _APART and name in ("p", "div", "span", "li") and open_[i][0] != name:
                    break  # a stray end tag does not close the part around it
        elif name not in _EMPTY and not found[4].endswith("/"):
            has = _attributes(found[4]) if found[4] else {}
            names = f"{has.get('class', '')} {has.get('id', '')} {has.get('role', '')}".lower().split() if has else ()
            whole = name in ("html", "body")
            while open_ and open_[-1][0] in _ENDS.get(name, ()):
                open_.pop()
            # An article's own header holds its title.
            own_header = name == "header" and any(x[2] for x in open_)
            other = name in _APART and not own_header or bool(has and not whole and _hidden(has))
            by_name = at if not whole and name not in _ARTICLE and (name in _FORMS or not _OTHER_PARTS.isdisjoint(names)) else 0
            by_name = by_name if _HEADS.isdisjoint(names) else -by_name
            article = name in _ARTICLE or "articleBody" in has.get("itemprop", "").split()
            if article and (name != "article" or one_article):
                holders.update(x[3] for x in open_)
            if name == "h1":
                holders.update(x[3] for x in open_ if x[3] > 0)
            if name not in _INLINE or other or by_name:
                if other or by_name:
                    close_line()
                open_.append((name, other, article, by_name, at))
    here.append(html[at:])
    close_line()
    strict = [a or any(n not in holders for n in some) for a, some in zip(apart, named)]
    return lines, apart if all(strict) else strict, inside, parts


def _with_neighbours(start: int, end: int, counts: np.ndarray, parts: list[tuple[int, ...]], window: int) -> tuple[int, int]:
    """``start`` and ``end`` moved outwards over the lines in the same part of the page as the fullest line near each."""
    lines_in = Counter(part for some in parts for part in some)

    def around(i: int) -> tuple[int, ...]:
        """The parts around a line, without those that hold nothing else."""
        some = parts[i]
        while some and lines_in[some[-1]] == 1:
            some = some[:-1]
        return some

    def move(at: int, near: range, beyond: range) -> int:
        own = around(max(near, key=lambda i: counts[i]))
        for i in beyond:
            if counts[i]:
                if (parts[i][: len(own)] if own else around(i)) != own:
                    break
                at = i
        return at

    first = move(start, range(start, min(start + window, len(counts))), range(start - 1, -1, -1))
    return first, move(end, range(end, max(end - window, -1), -1), range(end + 1, len(counts)))


def main_text(html: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    lines, apart, inside, parts = page_lines(html or "")
    marked = any(i and not a for i, a in zip(inside, apart))
    counts = np.array([len(t) if not a and (i or not marked) else 0 for t, a, i in zip(lines, apart, inside)], np.int64)
    if not counts.any():
        return ""
    # Sums over the window that starts at each line and over the one that ends there.
    total = np.concatenate((np.zeros(window, np.int64), np.cumsum(counts), np.full(window, counts.sum())))
    ahead = total[2 * window - 1 :][: len(counts)] - total[window - 1 :][: len(counts)]
    back = total[window:][: len(counts)] - total[: len(counts)]
    least = 1 if marked else min(surge, int(ahead.max()) // 2)
    full = np.flatnonzero((ahead >= least) & (counts > 0))
    dive = np.flatnonzero((back >= least) & (counts > 0))
    start, end = int(full[0]), int(dive[-1])
    if not marked:
        start, end = _with_neighbours(start, end, counts, parts, window)
    return " ".join(lines[i] for i in range(start, end + 1) if counts[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is empty for a null or empty page and for one without an article;
    ``n_chars`` counts its code points.  The whole page is read, and no text
    between the article's ends is left out for its length.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        texts = [main_text(h) for h in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_columns(pages.select("page_id", F.col("url").cast("string").alias("url"), "html"), extract, f"page_id {id_type}, url string, text string, n_chars long")
