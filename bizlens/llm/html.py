"""Main text of web pages: blocks labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import read
from bizlens.session import ship_to_executors

#: Comments (one left open runs to the end), declarations, then tags with quoted attributes.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
#: Elements whose content is no text of the page; it ends at their own end tag only.
RAW = frozenset("script style noscript template textarea title iframe svg math canvas object select audio video".split())
#: Of these, the ones that a slash before the end of their tag closes; after a value without quotes it belongs to the value.
SELF_CLOSING = frozenset(["svg", "math"])
UNQUOTED_END = re.compile(r"""=\s*[^\s"']+\Z""")
#: Elements that start and end a block. Cells and line breaks only part words.
BLOCK = frozenset(
    "html body head main article section header footer nav aside form fieldset menu dialog div p h1 h2 h3 h4 h5 h6 "
    "ul ol li dl dt dd table caption thead tbody tfoot tr blockquote pre figure figcaption address details summary hr center".split())
PARTING = frozenset("br td th wbr option img input".split())
VOID = frozenset("br hr img input meta link wbr area base col embed source track param".split())
#: Elements that an opening block element closes when they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
#: Elements and roles that hold something else than the article.
ASIDE = frozenset("nav header footer aside form menu dialog button label head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu menubar".split())
#: Words in class and id names of such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs header footer masthead comment comments commentlist disqus respond reply replies "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended recommendations widget toolbar pagination pager copyright legal "
    "disclaimer skip".split())
COMMENTS = frozenset("comment comments commentlist disqus respond reply replies".split())
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Evidence for content: per word up to ``LONG`` words, for the end of a sentence, for a heading, and where a text starts from.
PER_WORD, LONG, SENTENCE, HEADING, SHORT = 0.12, 30, 0.6, 1.2, -1.0
#: Evidence of the place: inside a side element, inside the article.
IN_ASIDE, IN_ARTICLE = -5.5, 1.5
#: Evidence of a text that is all links, which is common in an article and rare beside menus.
LINKED, LINKED_IN_ARTICLE = -4.0, -1.5
#: What it costs to part two siblings of one kind, and two blocks that follow each other.
SIBLINGS, NEXT_TO = 0.8, 0.3


class _Open:
    __slots__ = ("tag", "number", "aside", "article", "comments", "names")

    def __init__(self, tag: str, number: int, aside: bool, article: bool, comments: bool, names: frozenset[str] = frozenset()):
        self.tag, self.number, self.aside, self.article, self.comments, self.names = tag, number, aside, article, comments, names


def _enter(tag: str, attributes: str, number: int, parent: _Open) -> _Open:
    aside, article, comments = parent.aside, parent.article, parent.comments
    words: set[str] = set()
    if attributes and "=" in attributes:
        for name, *values in NAMES.findall(attributes):
            value = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(values)).lower()))
            if name.lower() == "role":
                aside = aside or bool(value & ASIDE_ROLES)
            else:
                words |= value
    comments = comments or bool(words & COMMENTS)
    if tag == "main" or tag == "article" and not comments:
        # A wrapper may be named after the side bar beside the article; the article itself is none.
        return _Open(tag, number, parent.aside and parent.tag in ASIDE, True, comments, frozenset(words))
    aside = aside or tag in ASIDE or comments or tag not in ("html", "body") and bool(words & ASIDE_NAMES)
    if attributes and HIDDEN.search(attributes):
        aside = True
    return _Open(tag, number, aside, article, comments, frozenset(words))


def _evidence(text: str, linked: float, place: _Open) -> float:
    """How much speaks for content in a block whose share ``linked`` lies in links; below zero for boilerplate."""
    score = SHORT + PER_WORD * min(text.count(" ") + 1, LONG) + SENTENCE * text.endswith((".", "!", "?", "…", "。"))
    score += HEADING * (place.tag in ("h1", "h2", "h3"))
    if place.aside and not (place.tag == "h1" and place.article and not place.comments):
        return score + IN_ASIDE + LINKED * linked
    return score + (IN_ARTICLE + LINKED_IN_ARTICLE * linked if place.article else LINKED * linked)


def blocks(html: str) -> list[tuple[str, tuple[int, str, frozenset[str]], float]]:
    """The text blocks of a page in order: text, family (parent element, own tag and names), evidence for content."""
    stack = [_Open("", 0, False, False, False)]
    out: list[tuple[str, tuple[int, str, frozenset[str]], float]] = []
    parts: list[str] = []
    links = [0, 0]  # characters inside links, and how many links are open
    at, number = 0, 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            top = stack[-1]
            family = (stack[-2].number if len(stack) > 1 else 0, top.tag, top.names)
            out.append((text, family, _evidence(text, min(1.0, links[0] / len(text)), top)))
        links[0] = 0

    size = len(html)
    while at < size:
        m = MARKUP.search(html, at)
        text = html[at:m.start() if m else size]
        if text:
            parts.append(text)
            if links[1]:
                links[0] += len(text)
        if not m:
            break
        at = m.end()
        tag = m[2] or m[5]
        if not tag:
            continue
        tag, ends = tag.lower(), bool(m[1] or m[4])
        if tag in SELF_CLOSING and (m[3] or "").endswith("/") and not UNQUOTED_END.search(m[3]):
            parts.append(" ")
        elif tag in RAW and not ends:
            close = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, at)
            at = close.start() if close else size
            parts.append(" ")
        elif tag == "a":
            links[1] = 0 if ends else 1
        elif tag in PARTING:
            parts.append(" ")
        elif tag in BLOCK or tag in ASIDE:
            flush()
            if ends:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == tag:
                        del stack[i:]
                        break
            elif tag not in VOID:
                while len(stack) > 1 and (stack[-1].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or stack[-1].tag in CLOSES.get(tag, ())):
                    stack.pop()
                number += 1
                stack.append(_enter(tag, m[3] or m[6] or "", number, stack[-1]))
    flush()
    return out


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes content (True) or boilerplate at the least total cost.

    A node labelled against its evidence costs the evidence's size, an edge between different labels
    its weight. The labels are the source side of a maximum flow, found by blocking flows over
    shortest paths from nodes with evidence left for content to nodes with evidence left against.
    """
    n = len(evidence)
    ends: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n)]
    for a, b, weight in edges:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += (b, a)
        room += (weight, weight)
    left = list(evidence)
    while True:
        level = [0 if x > 1e-9 else -1 for x in left]
        queue = deque(i for i, x in enumerate(level) if x == 0)
        reached = False
        while queue:
            i = queue.popleft()
            for e in out[i]:
                j = ends[e]
                if level[j] < 0 and room[e] > 1e-9:
                    level[j] = level[i] + 1
                    if left[j] < -1e-9:
                        reached = True
                    queue.append(j)
        if not reached:
            return [x >= 0 for x in level]
        pointer = [0] * n
        for start in range(n):
            path: list[int] = []
            i = start
            while left[start] > 1e-9:
                if left[i] < -1e-9:
                    flow = min(left[start], -left[i], *(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    left[start] -= flow
                    left[i] += flow
                    path, i = [], start
                    continue
                while pointer[i] < len(out[i]):
                    e = out[i][pointer[i]]
                    if room[e] > 1e-9 and level[ends[e]] == level[i] + 1:
                        break
                    pointer[i] += 1
                if pointer[i] < len(out[i]):
                    path.append(e)
                    i = ends[e]
                elif path:
                    i = ends[path.pop() ^ 1]
                    pointer[i] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The article of one page: its content blocks, one per line."""
    found = blocks(html or "")
    edges = []
    last: dict[tuple[int, str, frozenset[str]], int] = {}
    for i, (_, family, _) in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if family in last:
            edges.append((last[family], i, SIBLINGS))
        last[family] = i
    content = minimum_cut([x[2] for x in found], edges)
    return "\n".join(text for (text, _, _), keep in zip(found, content) if keep)


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``: the main text of the whole page.

    Every text block gets a cost for being called content and one for being boilerplate, from its
    place in the page, its length and its share of links. Blocks next to each other and siblings of
    one kind pay for different labels, so a short or linked line inside running text stays with its
    neighbours. The cheapest labelling is a minimum cut. Null, empty and
    text-free pages give an empty string; a column named ``out`` is replaced.
    """
    ship_to_executors(pages.sparkSession)

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn(out, text(F.col(html).cast("string")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its main text and that text's number of characters."""
    pages = with_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
