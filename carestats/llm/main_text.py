"""The main text of web pages: flat text blocks, classified with their neighbours.

A page is cut into blocks at its block-level tags. Each block is described by its number of
words and the part of them that are links, by the same figures of the blocks before and after
it, and by the region it lies in. A decision tree, grown from a small labelled table, keeps the
blocks of the article. Names such as "sidebar" put a container beside the main text, but never
one that holds the article itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.text_arrays import add_columns

#: Comments, elements whose content is no text of the page, and tags. Scripts and the like run to
#: the end of the page if nothing closes them; other elements are empty then, or if they close themselves.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|select|button|svg|iframe|object)\b[^>]*(?<!/)>.*?</\2\s*>"
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that form regions; others only separate blocks.
CONTAINERS = frozenset("article aside blockquote body dialog div fieldset figure footer form header li main menu nav ol section table ul".split())
NOT_MAIN = frozenset("aside dialog footer menu nav".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Parts of class, id and role names that tell what a container holds.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disqus modal newsletter notice notices popup promo promoted recommended related respond share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
FRAME_NAMES = frozenset("contentinfo footer header masthead menu nav navbar navigation topbar".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: Words that names of such containers are joined with: cookiebanner, adbox, adsbygoogle, footerlinks.
JOINED = "area bar block bottom box button buttons by container content form google holder inner item items left links list message overlay panel post posts right section slot top unit wrap wrapper zone"
#: A name that begins so tells what a container has or deals with, not what it is: has-sidebar, category-social.
QUALIFIERS = frozenset("category has hide no show tag with without".split())

#: The labelled table. Region: 1 in the article, 0 where nothing tells, -1 beside the main text. Then
#: words and link density of the block before, the block itself and the one after; last, whether
#: the block is main text. Blocks past either end of a page have no words and no links.
LABELLED_BLOCKS = """
1   0 0.0  12 0.0  80 0.0 1
1  12 0.0  80 0.0  60 0.0 1
1  80 0.0   1 0.0   2 0.0 1
1   1 0.0   2 0.0  40 0.0 1
1  60 0.1  45 0.1   0 0.0 1
1  40 0.0   3 1.0  55 0.0 1
1   0 0.0   1 0.0   0 0.0 1
1   0 0.0   6 0.0   4 1.0 1
1   5 1.0   6 1.0   5 1.0 0
1  50 0.0   4 1.0   5 1.0 0
1   6 1.0   5 1.0   0 0.0 0
1   3 1.0  30 0.0  20 0.0 1
1   3 1.0   4 0.0  60 0.0 1
1   5 1.0   3 0.0   0 0.0 1
1   3 1.0   2 0.0   4 1.0 1
1   9 1.0   8 1.0   9 1.0 0
1  60 0.0   9 1.0   8 1.0 0
1   1 1.0   3 0.0   1 1.0 1
1   2 1.0   4 0.0   0 0.0 1
1   7 1.0   4 0.0   8 1.0 1
1  12 0.0   6 1.0  20 0.0 1
1  70 0.0   2 1.0  90 0.0 1
1   8 0.0   5 1.0   8 0.0 1
1  60 0.0   4 1.0   0 0.0 0
0   0 0.0   2 1.0   1 1.0 0
0   2 1.0   1 1.0   3 1.0 0
0   1 1.0   5 0.0   2 1.0 0
0   2 1.0   8 0.0  70 0.0 1
0   0 0.0   9 0.0  60 0.0 1
0   8 0.0  70 0.0  50 0.0 1
0  70 0.0  50 0.1   4 0.0 1
0  50 0.1   4 0.0  65 0.0 1
0  65 0.0  25 0.2  12 0.5 1
0  25 0.2  12 0.6   3 1.0 0
0  40 0.0   6 0.0   0 0.0 1
0  60 0.0  18 0.0   0 0.0 1
0  50 0.0   8 0.0   2 1.0 1
0  30 0.0   5 0.8   0 0.0 0
0   0 0.0   4 0.0   5 0.0 1
0   4 0.0   5 0.0   3 0.0 1
0   5 0.0   3 0.0   0 0.0 1
0   0 0.0  10 0.0  14 0.0 1
0  10 0.0  14 0.0   9 0.0 1
0  14 0.0   9 0.0  20 0.0 1
0   9 0.0  20 0.0  12 0.0 1
0  20 0.0  12 0.0   0 0.0 1
0   2 1.0  10 0.0  12 0.0 1
0  12 0.0  11 0.0   2 1.0 1
0   2 1.0  16 0.0   2 1.0 1
0   0 0.0   7 0.0   0 0.0 1
0   2 1.0   4 0.0   0 0.0 0
0   1 1.0   3 0.0   0 0.0 0
0   2 1.0  14 0.0   0 0.0 1
0   2 0.0   2 0.0   1 0.0 1
0   1 0.0   3 0.0   2 0.0 1
0   0 0.0   2 0.0   1 0.0 1
0   1 0.0   1 0.0   0 0.0 1
0   9 1.0   8 1.0   9 1.0 0
0  20 1.0  12 1.0  15 1.0 0
0   1 1.0   3 1.0   8 1.0 0
0   8 1.0   1 1.0   7 1.0 0
0   2 1.0   5 1.0   8 0.0 0
0  12 1.0   5 1.0   9 0.0 0
0  25 1.0  20 1.0  30 1.0 0
0  30 1.0   6 1.0  12 0.0 0
0   5 0.0   4 1.0   6 0.0 1
0  15 0.0   5 1.0   5 0.0 1
0  60 0.0   9 1.0   8 1.0 0
0   9 1.0   8 1.0  60 0.0 0
0   1 1.0  40 0.0   0 0.0 1
0   3 1.0  90 0.0   0 0.0 1
0   1 1.0   6 0.0  50 0.0 1
0   2 1.0   5 0.0  70 0.0 1
0   2 1.0   3 0.0  12 0.0 1
0   3 1.0   2 0.0   4 0.0 1
0  12 1.0   4 0.0   3 0.0 1
0   4 1.0   3 0.0   1 0.0 1
0   2 1.0   2 0.0   3 1.0 0
0   2 1.0   4 0.0   6 1.0 0
0   7 1.0   4 0.0   8 1.0 0
0   6 1.0   3 0.0   0 0.0 0
0   1 1.0   4 0.0   6 0.0 1
0   1 1.0   3 0.0   2 0.0 1
0   1 1.0   2 1.0  60 0.0 0
0   0 0.0   1 1.0  70 0.0 0
0  12 0.0   3 1.0  10 0.0 1
0  60 0.0   4 1.0  70 0.0 1
0  10 0.0   6 1.0   0 0.0 0
0   0 0.0  40 0.0   0 0.0 1
0   3 1.0  20 0.9   2 1.0 0
0  22 0.0  18 0.0  24 0.0 1
-1  0 0.0   1 1.0   1 1.0 0
-1  1 1.0   8 0.0  12 0.0 0
-1 60 0.0  12 0.0   0 0.0 0
-1  0 0.0  70 0.0  10 0.0 0
-1 80 0.0  35 0.1  20 0.0 0
-1 35 0.0  60 0.0  45 0.0 0
-1  4 0.0   3 0.0   5 0.5 0
"""


def _compounds(names: frozenset[str]) -> re.Pattern:
    """Two or more words written as one, the first of them from ``names``."""
    first, others = ("|".join(sorted(words, key=len, reverse=True)) for words in (names, {*names, *JOINED.split()}))
    return re.compile(f"({first})(?:{others})+")


ASIDE_COMPOUND, FRAME_COMPOUND = _compounds(ASIDE_NAMES), _compounds(FRAME_NAMES)


def name_parts(name: str) -> set[str]:
    """The words of a class, id or role name; of a compound that tells an aside also its first word."""
    parts = re.findall("[a-z]+", name.lower())
    if not parts or parts[0] in QUALIFIERS:
        return set()
    compounds = [pattern.fullmatch(part) for part in parts for pattern in (ASIDE_COMPOUND, FRAME_COMPOUND)]
    return {*parts, *(found[1] for found in compounds if found)}


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8) -> tuple | int:
    """A decision tree by Gini impurity: a label, or (feature, limit, tree up to it, tree above it)."""
    if depth == 0 or y.min() == y.max():
        return int(2 * y.sum() >= len(y))
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:
        return int(2 * y.sum() >= len(y))
    _, feature, limit, low = best
    return feature, float(limit), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@cache
def block_tree() -> tuple | int:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(block: tuple[float, ...]) -> bool:
    tree = block_tree()
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return bool(tree)


@dataclass
class Container:
    """An element that forms a region.

    ``rank`` tells what marks it as main: 1 a name, 2 <main>, 3 <article>. ``words`` are the unlinked
    ones in it that lie in no aside, ``tagged`` and ``named`` those of the longest article in it.
    """

    parent: int
    tag: str
    rank: int = 0
    aside: bool = False
    frame: bool = False
    words: int = 0
    tagged: int = 0
    named: int = 0


def _container(parent: int, tag: str, attributes: str) -> Container:
    names: set[str] = set()
    if attributes and tag != "body":
        for found in NAMES.findall(attributes):
            for name in "".join(found).split():
                names |= name_parts(name)
    rank = {"article": 3, "main": 2}.get(tag, int(bool(names & ARTICLE_NAMES)))
    return Container(parent, tag, rank, tag == "form" or bool(names & ASIDE_NAMES), tag == "header" or bool(names & FRAME_NAMES and not names & ARTICLE_NAMES))


def find_regions(containers: list[Container], blocks: list[tuple[str, int, int, int]]) -> list[int]:
    """The region of each container: -1 beside the main text, 0 unknown, or the highest rank around it.

    What marks a container as aside does not count if it holds an article longer than those outside
    all asides. If only a name marks that article, it must be longer than all text outside them. On a
    page that marks no article and has no text outside them, no such mark counts.
    """
    for _, words, linked, own in blocks:
        containers[own].words += words - linked
    clear = 0
    is_clear = [True] * len(containers)
    for i, own in enumerate(containers[1:], 1):
        is_clear[i] = is_clear[own.parent] and not (own.aside or own.frame or own.tag in NOT_MAIN)
    for i in range(len(containers) - 1, 0, -1):
        own, outer = containers[i], containers[containers[i].parent]
        beside = own.aside or own.frame
        tagged, named = own.tagged, own.named
        if own.rank > 1:
            own.tagged = max(tagged, own.words)
        elif own.rank:
            own.named = max(named, own.words)
        if own.tag in NOT_MAIN:
            continue
        if own.rank and is_clear[i]:
            clear = max(clear, own.words)
        # An article that is marked as aside itself, such as a comment, tells nothing of what is around it.
        outer.tagged = max(outer.tagged, tagged if beside else own.tagged)
        outer.named = max(outer.named, named if beside else own.named)
        if not beside:
            outer.words += own.words
    unmarked = not containers[0].words and not any(own.rank for own in containers)
    regions = [0]
    for own in containers[1:]:
        outer = regions[own.parent]
        beside = own.aside or own.frame and outer < 2
        holds_article = unmarked or own.tagged > clear or own.named > containers[0].words
        regions.append(-1 if outer < 0 or own.tag in NOT_MAIN or beside and not holds_article else max(outer, own.rank))
    return regions


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The page's blocks in order: text with white space as single spaces, words, linked words, region."""
    blocks: list[tuple[str, int, int, int]] = []
    containers = [Container(0, "")]
    stack = [0]
    parts: list[str] = []
    linked = link_from = 0
    in_link = False

    def close() -> None:
        nonlocal linked, link_from
        if parts:
            if in_link:
                linked += len(" ".join(parts[link_from:]).split())
            words = html.unescape("".join(parts)).split()
            if words:
                blocks.append((" ".join(words), len(words), min(linked, len(words)), stack[-1]))
            parts.clear()
        linked = link_from = 0

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if tag == "a":
            if in_link:
                linked += len("".join(parts[link_from:]).split())
            in_link, link_from = not found[3], len(parts)
        elif tag and tag not in INLINE:
            close()
            if tag in CONTAINERS:
                if not found[3]:
                    containers.append(_container(stack[-1], tag, found[5]))
                    stack.append(len(containers) - 1)
                elif any(tag == containers[own].tag for own in stack):
                    while containers[stack.pop()].tag != tag:
                        pass
    parts.append(page[at:])
    close()
    regions = find_regions(containers, blocks)
    return [(text, words, linked, regions[own]) for text, words, linked, own in blocks]


def main_text(page: str) -> str:
    """The article of ``page``: its main blocks in page order, joined by single spaces.

    Of the marks of main text, that with the most unlinked words under it marks the article. In one
    marked by its tag every block stays, links included, unless a container in it tells otherwise.
    """
    blocks = text_blocks(page)
    size = Counter({rank: 0 for rank in (3, 2, 1)})
    for _, words, linked, region in blocks:
        size[region] += words - linked
    article = max((3, 2, 1), key=size.__getitem__)
    figures = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in blocks), (0, 0.0)]
    return " ".join(
        text for i, (text, _, _, region) in enumerate(blocks)
        if region == article > 1 or is_main((int(region == article) if region >= 0 else -1, *figures[i], *figures[i + 1], *figures[i + 2]))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; a null or empty page has an empty one."""
    return add_columns(pages, {"text": "string"}, lambda found: [pa.array([main_text(x or "") for x in found.to_pylist()], pa.string())], "html")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
