"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element leaves one line and every boundary between larger
parts an empty one. The lengths of neighbouring lines are summed over a sliding window: where the
sums surge a text begins, where they dive to nothing it ends. Stretches that rise high enough are
the main text, with all their lines however short; menus, notices and the like stay low.
"""

from __future__ import annotations

import html
import re
from bisect import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed at a time; as many empty ones end a stretch of text.
WINDOW = 2
#: A stretch is kept if its highest sum is at least this share of the page's highest.
SURGE = 1 / 3
#: How much more a line counts inside elements that declare the main text.
DECLARED = 10

#: What is no part of the text: comments, declarations, elements without markup inside, a tag cut off at the end.
_RAW = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|iframe|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[a-zA-Z/][^<>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)

MAIN = {"article", "main"}
#: Elements that never hold the main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "label", "fieldset", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Words in a class, id or role that say the same of any element.
ASIDE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice popup promo "
    "related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements inside a line of text; all others end it.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Blocks that follow each other within one text.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figure figcaption caption thead tbody tfoot hr address".split())


def _is_aside(name: str, attributes: str, inside_main: bool, holds_title: bool) -> bool:
    if name in ASIDE and name != "form" or (name == "header" and not inside_main):
        return True
    if name in ("html", "body", "main") or holds_title:
        return False  # a part named after the sidebar beside it, or a form around the whole page
    words = {w for names in _NAMES.findall(attributes) for w in re.findall(r"[a-z]+", names.lower())}
    if name == "article":
        return "comment" in words
    return name == "form" or not words.isdisjoint(ASIDE_WORDS) or bool(_HIDDEN.search(attributes))


def _ends(tags: list[tuple[bool, str]]) -> dict[int, int]:
    """For each opened element that is closed, the place of its end tag."""
    ends, opened = {}, {}
    for place, (closing, name) in enumerate(tags):
        if not closing:
            opened.setdefault(name, []).append(place)
        elif opened.get(name):
            ends[opened[name].pop()] = place
    return ends


def text_lines(page: str) -> list[tuple[str, int]]:
    """The lines of a page outside its side matter, each with what it counts; '' for boundaries.

    Text of links counts only inside elements that declare the main text: lists of links are menus.
    """
    page = _RAW.sub("", page)
    found = list(_TAG.finditer(page))
    tags = [(bool(m[1] or m[4]), (m[2] or m[5]).lower()) for m in found]
    ends = _ends(tags)
    titles = [place for place, (closing, name) in enumerate(tags) if name in ("main", "h1") and not closing]
    lines, parts, weight = [], [], 0
    skipped_to, main_to, link_to = -1, -1, -1

    def end_line() -> None:
        nonlocal weight
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, weight))
        parts.clear()
        weight = 0

    starts = [0, *(m.end() for m in found)]
    for place, at in enumerate(starts):
        last = place == len(found)
        if place > skipped_to:
            text = page[at:] if last else page[at : found[place].start()]
            parts.append(text)
            weight += len(text.strip()) * (DECLARED if place <= main_to else place > link_to)
        if last:
            end_line()
        if last or place <= skipped_to:
            continue
        (closing, name), inside = tags[place], place < main_to
        if name not in INLINE:
            end_line()
        elif name == "br":
            parts.append(" ")
        elif name == "a" and not closing:
            link_to = ends.get(place, link_to)
        # An element that is never closed hides nothing.
        end = ends.get(place, place)
        if end > place and _is_aside(name, found[place][3] or found[place][6] or "", inside, bisect(titles, place) < bisect(titles, end)):
            skipped_to = end
        elif name in MAIN and not inside:
            lines += [("", 0)] * WINDOW
            main_to = main_to if closing else ends.get(place, len(found))
            continue
        if name not in INLINE and name not in PARAGRAPHS and not inside:
            lines.append(("", 0))
    return lines


def main_text(page: str) -> str:
    """The lines between each high enough surge of text and the dive after it, joined by newlines."""
    lines = [*text_lines(page), ("", 0)]
    sums = [sum(weight for _, weight in lines[i : i + WINDOW]) for i in range(len(lines))]
    least, kept, begin = SURGE * max(sums), [], None
    for at, total in enumerate(sums):
        if total and begin is None:
            begin = at
        elif not total and begin is not None:
            counted = [i for i in range(begin, at) if lines[i][1]]
            if max(sums[begin:at]) >= least:
                kept += [text for text, _ in lines[counted[0] : counted[-1] + 1] if text]
            begin = None
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``row`` (the input row, whatever its columns) and ``text``, the main text of the page.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by newlines. NULL and empty pages, and those of side matter alone, give an empty text;
    text without any markup is all main text. Every row is read by itself and as a whole, so repeated
    rows give the same text.
    """

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(lambda value: main_text(value) if value else "")

    return pages.select(F.struct("*").alias("row"), extracted(F.col(page)).alias("text"))
