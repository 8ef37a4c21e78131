"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element becomes a line. Elements that are
never part of an article (menus, footers, adverts, forms, comments) are left
out, unless the article itself is in them; borders of page regions outside the
article become empty lines. The text length of a few neighbouring lines is summed for every
position: it surges where running text begins and dives where it ends. The
stretch between surge and dive with most text is the article, in full.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines whose lengths are summed. As many empty lines end a stretch of text.
WINDOW = 3

# Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section select summary table
tbody td tfoot th thead title tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is never article text.
DROPPED = frozenset("aside button dialog footer iframe nav noscript select svg template".split())
# Names in class, id or role that mark such content.
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Names of page headers, which also mark the heading of an article.
HEADERS = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
# Names of readers' comments, which may be longer than the article.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
# Names that say what a page has or allows, not what the element is.
STATES = re.compile(r"(?<!\S)(?:(?:\S*[_-])?(?:has|with|no|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Page regions: text before and after them does not run on.
REGIONS = frozenset("article body main nav footer".split())
# Inside these, a menu or footer belongs to the text around it.
TEXT_HOLDERS = ("article", "main", "blockquote", "figure")

# End tags may be left out: which open elements a start tag ends, and the elements it does not look beyond.
_CELLS = frozenset("button caption html object table td template th".split())
_ITEMS = BLOCKS - {"address", "div", "p", "li", "dd", "dt"}
_ENDS = {tag: (frozenset(["p"]), _CELLS) for tag in BLOCKS - set("body caption head html legend option select tbody td tfoot th thead title tr".split())}
_ENDS_TOO = {
    "li": (frozenset(["li"]), _ITEMS), "dd": (frozenset(["dd", "dt"]), _ITEMS), "dt": (frozenset(["dd", "dt"]), _ITEMS),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])), "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "tr": (frozenset(["td", "th", "tr"]), frozenset(["table"])), "body": (frozenset(["head"]), frozenset()),
} | {tag: (frozenset("caption tbody td tfoot th thead tr".split()), frozenset(["table"])) for tag in ("tbody", "tfoot", "thead")}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass(slots=True)
class _Element:
    """An element that may be left out or may be the article, as a range of the page's parts."""

    kind: str  # page, region, dropped, named, header or readers
    parent: int
    begin: int
    end: int = -1
    chars: int = 0  # of text, without dropped elements and readers' comments inside
    nested: bool = False  # below the top level of the page
    titled: bool = False  # a nested header with a heading


def _kind(tag: str, attrs: str) -> str | None:
    if tag in DROPPED:
        return "dropped"
    if tag in ("body", "html"):
        return None
    names = [STATES.sub(" ", "".join(v)) for v in _NAMED.findall(attrs)] if "=" in attrs else ()
    readers = any(map(READERS.search, names))
    if tag in ("article", "main"):  # each comment may be an article element, too
        return None if readers else "region"
    if readers:
        return "readers"
    if tag == "form" or any(map(DROPPED_NAMES.search, names)):
        return "named"
    return "header" if tag == "header" or any(map(HEADERS.search, names)) else None


def _parts(page: str) -> tuple[list[str | int], list[_Element]]:
    """Texts of the page, with a number of empty lines wherever a line ends, and its elements in order."""
    parts: list[str | int] = []
    elements = [_Element("page", 0, 0)]
    # Open elements: tag, the innermost listed element, and whether that is this one.
    tags, inside, own = ["#"], [0], [False]
    n_open: dict[str, int] = defaultdict(int)
    # Where the last article inside main ended, and where regions began between paragraphs, by the parent's depth.
    article_end = None
    borders: dict[int, list[int]] = {}
    at = 0

    def border(tag: str) -> int:
        """Empty lines where a region begins or ends: none inside the article."""
        return WINDOW if tag in REGIONS and not any(n_open[x] for x in TEXT_HOLDERS) else 0

    def close(i: int) -> None:
        """End the open elements from the i-th on."""
        for j in range(i, len(tags)):
            if own[j]:
                elements[inside[j]].end = len(parts)
            n_open[tags[j]] -= 1
            borders.pop(j, None)
        del tags[i:], inside[i:], own[i:]

    def end_open(names: frozenset[str], limits: frozenset[str]) -> None:
        found, left = 0, sum(n_open[x] for x in names)
        for i in range(len(tags) - 1, 0, -1):
            if not left:
                break
            if tags[i] in names:
                found, left = i, left - 1
            elif tags[i] in limits:
                break
        if found:
            close(found)

    def add(text: str) -> None:
        if text:
            parts.append(text)
            elements[inside[-1]].chars += len(text.strip())

    page += ">"  # ends a tag that is still open at the end of the page
    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["close"]:
            if tag in BLOCKS:
                parts.append(0)
            if n_open[tag]:
                limits = frozenset() if tag in ("body", "html", "table") else frozenset(["table"]) if tag in _ENDS_TOO and tag[0] == "t" \
                    else _CELLS - {tag} if tag in BLOCKS or tag in DROPPED else BLOCKS
                i = len(tags) - 1
                while tags[i] != tag and tags[i] not in limits and i:
                    i -= 1
                if tags[i] == tag:
                    close(i)
                elif tag == "form":  # ends wherever its end tag stands
                    i = len(tags) - 1 - tags[::-1].index(tag)
                    if own[i]:
                        elements[inside[i]].end = len(parts)
                    n_open[tag] -= 1
                    del tags[i], inside[i], own[i]
            if tag == "article" and n_open["main"] and not n_open["article"]:
                article_end = len(parts)
            if tag in REGIONS:
                if tag in ("nav", "footer") and len(tags) - 1 in borders:
                    borders[len(tags) - 1].append(len(parts))
                parts.append(border(tag))
            continue
        if n_open["p"] and tag in _ENDS:
            end_open(*_ENDS[tag])
        if tag in _ENDS_TOO:
            end_open(*_ENDS_TOO[tag])
        if tag == "p":
            # Text goes on behind a menu or footer that stands between paragraphs.
            for i in borders.get(len(tags) - 1, ()):
                parts[i] = 0
            borders[len(tags) - 1] = []
        elif tag in ("nav", "footer") and len(tags) - 1 in borders:
            borders[len(tags) - 1].append(len(parts))
        elif tag == "article" and n_open["main"] and not n_open["article"] and article_end is not None:
            parts[article_end] = WINDOW  # one of several articles
        if tag in BLOCKS:
            parts.append(border(tag))
        elif tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        kind = _kind(tag, m["attrs"]) if elements[inside[-1]].kind != "dropped" else None
        if kind:
            elements.append(_Element(kind, inside[-1], len(parts), nested=tags[-1] not in ("#", "html", "body")))
        elif tag in HEADINGS and elements[inside[-1]].kind == "header":
            elements[inside[-1]].titled = elements[inside[-1]].nested
        tags.append(tag)
        n_open[tag] += 1
        inside.append(len(elements) - 1 if kind else inside[-1])
        own.append(kind is not None)
    add(page[at:-1])
    close(0)
    elements[0].end = len(parts)
    return parts, elements


def _left_out(elements: list[_Element]) -> list[_Element]:
    """The elements that are no part of the article: named ones stay if they hold it or most of its text.

    Headers also stay inside an article element. Where a page has none, one with
    a heading stays unless it stands at the top level, as a site's header does.
    """
    for e in reversed(elements[1:]):
        if e.kind not in ("dropped", "readers"):
            elements[e.parent].chars += e.chars
    regions = [e for e in elements if e.kind == "region"]
    most = max((e.chars for e in regions), default=0)
    # The innermost region with most of the text of the largest one.
    article = next((e for e in reversed(regions) if 2 * e.chars > most), elements[0])
    out = []
    for e in elements:
        if e.kind in ("named", "header", "readers"):
            holds = e.begin <= article.begin and article.end <= e.end and article is not elements[0]
            within = article.begin <= e.begin and e.end <= article.end
            if e.kind == "header" and within and (e.titled or article is not elements[0]):
                continue
            if holds or within and e.chars > article.chars * (9 if e.kind == "readers" else 0.5):
                continue
        elif e.kind != "dropped":
            continue
        out.append(e)
    return out


def _lines(page: str) -> list[str]:
    """The page's text, a line per block element; region borders as empty lines."""
    parts, elements = _parts(page)
    lines, text, at = [], [], 0
    for begin, end in [*((e.begin, e.end) for e in _left_out(elements)), (len(parts), len(parts))]:
        for part in [*parts[at:begin], *([0] if begin == len(parts) else [])]:
            if isinstance(part, str):
                text.append(part)
                continue
            line = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if line:
                lines.append(line)
            lines.extend([""] * part)
        at = max(at, end)
    return lines


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by an empty line; empty if there is none."""
    lines = _lines(page or "")
    if not any(lines):
        return ""
    length = np.array([len(x) for x in lines])
    # Text in the window that ends at each line.
    block = np.convolve(length, np.ones(WINDOW, int))[:len(length)]
    full = np.concatenate(([0], (block > 0).astype(int), [0]))
    surges, dives = np.flatnonzero(np.diff(full) == 1), np.flatnonzero(np.diff(full) == -1)
    before = np.concatenate(([0], np.cumsum(length)))
    most = int(np.argmax(before[dives] - before[surges]))
    return "\n\n".join(x for x in lines[surges[most]:dives[most]] if x)


def extract_main_text(page: Column) -> Column:
    """``main_text`` of each whole page; null pages give an empty text."""
    @F.pandas_udf(T.StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)
    return extract(page)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """page_id, url, main text and its number of characters for the pages table."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
