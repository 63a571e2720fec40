"""Main text of web pages by minimum cut.

A page is cut into blocks of text. A classifier says how much each block looks
like content or like boilerplate; these costs are the capacities between the
block and the two terminals of a graph. Blocks that follow each other, or that
share a parent element, are joined by edges that cost something to cut. The
minimum cut labels all blocks of the page at once.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|svg|iframe|object|textarea|select"
#: A comment, an unseen element, or a tag. What is never closed runs to the end of the page, as in browsers.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)|"
    r"<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+(?:\"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Elements that stay within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("nav header footer aside form dialog button menu head".split())
CONTENT_ROLES = frozenset("main article".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split()
)
#: Words in a class or id that tell boilerplate from content.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising promo promotion sponsor sponsored".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer footer header login masthead "
    "menu modal nav navbar navigation newsletter notice notification pager pagination popup related reply replies respond "
    "share sharing sidebar signup social subscribe tags toolbar widget".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: First words of classes that describe the layout or subject of an element, not what it is: no-sidebar, tag-social.
DESCRIBING = frozenset("no without with has hide show tag category format status type".split())
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"']++))", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Costs, as log odds for content: elements that surely tell, words (up to a limit), links and headings.
MARKED = 5.0
CONTENT_NAME = 0.6
LONG_TEXT = 0.8
LONGEST = 4.0
LINKS = 3.0
HEADING = 0.5
PRIOR = -1.2
#: Price of cutting between blocks that follow each other, and that share a parent.
ADJACENT = 0.8
SIBLINGS = 1.4
#: Capacities below this are rounding errors.
LEAST_FLOW = 1e-9


@dataclass
class Block:
    """A stretch of text, the element that holds it, and what speaks for content."""

    text: str
    parent: int
    score: float


def _named(value: str) -> float:
    """What one class or id tells, from -1 for boilerplate to 1 for content.

    Words that say nothing weaken those that do, so neighbours and text can outweigh them.
    """
    names = [word.lower() for word in NAME.findall(value)]
    if not names or names[0] in DESCRIBING:
        return 0.0
    content = sum(name in CONTENT_NAMES for name in names)
    against = sum(name in BOILERPLATE_NAMES for name in names)
    if against:
        return -1.0 if against + content == len(names) else -against / len(names)
    return CONTENT_NAME * content / len(names)


def _evidence(tag: str, attributes: str, inside: float) -> float:
    """What an element itself tells, from -1 for boilerplate to 1 for content."""
    # An article within an article may be a comment.
    told = 1.0 if tag in CONTENT and inside <= 0 else 0.0
    # An article's own header holds its title.
    if tag in BOILERPLATE and not (tag == "header" and inside > 0):
        told = -1.0
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "role":
            told += (value.lower() in CONTENT_ROLES) - (value.lower() in BOILERPLATE_ROLES)
        else:
            told += sum(map(_named, value.split()))
    return max(-1.0, min(1.0, told))


def _mark(tag: str, attributes: str, inside: float) -> float:
    """What an element and those around it tell together, from -1 to 1.

    The surer an element is, the less its surroundings count. But boilerplate
    has contents too: a comment's text stays a comment.
    """
    if tag in ("html", "body"):
        return inside
    told = _evidence(tag, attributes, inside)
    return inside + told / 2 if told > 0 > inside else told + inside * (1 - abs(told))


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with white space and character references resolved.

    An advert within a line is a block of its own, and the line around it stays one block.
    """
    found: list[Block] = []
    stack = [("", 0, 0.0)]  # tag, number and mark of every open element
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    around: tuple[list[str], int] | None = None  # the line around an advert
    advert, depth = "", 0
    number = linked = links = heading = at = 0

    def emit(parent: int, mark: float) -> None:
        text = " ".join("".join(pieces).split())
        if text:
            score = PRIOR + MARKED * mark + min(LONGEST, LONG_TEXT * math.log1p(text.count(" ") + 1)) + HEADING * heading
            found.append(Block(text, parent, round(score - LINKS * min(1.0, linked / len(text)), 2)))

    def end_advert() -> None:
        nonlocal pieces, linked, around, number
        number += 1
        emit(number, -1.0)
        (pieces, linked), around = around, None

    def close() -> None:
        nonlocal pieces, linked
        if around:
            end_advert()
        emit(*stack[-1][1:])
        pieces, linked = [], 0

    def leave() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if links else 0

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag, ends, attributes = (token[3] or "").lower(), token[2], token[4]
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if ends else 1
            elif tag == "br":
                pieces.append(" ")
            if around:
                depth += (tag == advert) * (-1 if ends else 1)
                if not depth:
                    end_advert()
            elif attributes and not ends and tag not in EMPTY and _is_advert(attributes):
                around, advert, depth = (pieces, linked), tag, 1
                pieces, linked = [], 0
            continue
        close()
        links = 0
        if tag in HEADINGS:
            heading = 0 if ends else 1
        if ends:
            while opened[tag] and leave() != tag:
                pass
            continue
        if stack[-1][0] == "p":
            leave()
        if tag in EMPTY:
            continue
        if tag in ("li", "tr", "td", "th", "dd", "dt", "option") and stack[-1][0] == tag:
            leave()
        _, parent, inside = stack[-1]
        mark = _mark(tag, attributes, inside)
        # Plain paragraphs and headings belong to the element around them.
        if tag != "p" and tag not in HEADINGS or mark != inside:
            number += 1
            parent = number
        stack.append((tag, parent, mark))
        opened[tag] += 1
    add(page[at:])
    close()
    return found


def _is_advert(attributes: str) -> bool:
    """Whether a class or id of an element within a line names an advert."""
    values = ("".join(values) for name, *values in ATTRIBUTE.findall(attributes) if name.lower() != "role")
    return any(_named(one) < 0 and ADVERT_NAMES.intersection(map(str.lower, NAME.findall(one))) for value in values for one in value.split())


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the content terminal in the minimum cut.

    A positive score is the capacity from that terminal, a negative one the
    capacity to the other. Each pass finds every node's distance from the
    content terminal and fills all shortest paths at once; what that terminal
    still reaches when none is left is content.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, price in edges:
        near[a][b] = near[a].get(b, 0.0) + price
        near[b][a] = near[b].get(a, 0.0) + price
    left = list(scores)
    while True:
        sources = [i for i, rest in enumerate(left) if rest > LEAST_FLOW]
        far = dict.fromkeys(sources, 0)
        queue, open_end = deque(sources), False
        while queue:
            node = queue.popleft()
            for other, room in near[node].items():
                if room > LEAST_FLOW and other not in far:
                    far[other] = far[node] + 1
                    if left[other] < -LEAST_FLOW:
                        open_end = True
                    else:
                        queue.append(other)
        if not open_end:
            return [i in far for i in range(len(scores))]
        untried = {node: list(near[node]) for node in far}
        for source in sources:
            _fill(source, near, left, far, untried)


def _fill(source: int, near: list[dict[int, float]], left: list[float], far: dict[int, int], untried: dict[int, list[int]]) -> None:
    """Send what a node has left along shortest paths; ways found closed are not tried again."""
    path = [source]
    while path and left[source] > LEAST_FLOW:
        node = path[-1]
        if left[node] < -LEAST_FLOW:
            steps = list(zip(path, path[1:]))
            flow = min(left[source], -left[node], *(near[a][b] for a, b in steps))
            left[source] -= flow
            left[node] += flow
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
            path = [source]
            continue
        while untried[node]:
            other = untried[node][-1]
            if far.get(other) == far[node] + 1 and near[node][other] > LEAST_FLOW:
                path.append(other)
                break
            untried[node].pop()
        else:
            path.pop()
            if path:
                untried[path[-1]].pop()


def main_text(page: str | None) -> str:
    """The page's content blocks, one to a line.

    Takes whole pages of any length, in time that grows with the length.
    """
    found = blocks(page or "")
    edges = [(i, i + 1, ADJACENT) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    kept = content_side([block.score for block in found], edges)
    return "\n".join(block.text for block, keep in zip(found, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; a null or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
