"""The main text of web pages, by composite text density.

A page becomes a tree of its blocks.  Menus, adverts, forms, comments and the
like are cut off where their tags or names tell.  Every block that is left has a
density: its characters per tag, raised for texts and lowered for lists of links,
measured against the links of the whole page.  The block whose parts have the
highest densities together holds the article, or the largest part of it.  The
lowest density on the way from there up to the body is the threshold: other blocks
that reach it belong to the text too, and so does all that stands between them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, tags and declarations.  Whatever is not closed ends with the page, so no part of it is read twice.
MARKUP = re.compile(
    r"<!--(?:.*?--!?>|.*)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)

#: Tags whose content is text up to their own end tag.
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags that end an open one of the same kind, and the tags that keep them apart.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}
CUT = set("template head nav header footer aside form button select object svg canvas dialog menu".split())
#: Words in the class, id or role of blocks that are not part of an article.
CUT_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion related search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
COMMENTS = set("comment comments commentlist disqus discussion replies reply respond responses".split())


@dataclass
class Node:
    tag: str
    parent: int
    cut: bool = False
    comments: bool = False
    pieces: list[tuple[int, str]] = field(default_factory=list)  # own texts and their places in the page
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    total: float = 0.0  # densities of the parts


def read_blocks(html: str) -> list[Node]:
    """The page's blocks, each behind the one that holds it.  Inline tags only separate links from other text."""
    nodes, at, links, place, last = [Node("body", -1)], 0, 0, 0, 0
    unclosed = Counter()

    def add(text: str) -> None:
        nonlocal place
        if text:
            node, size = nodes[at], len("".join(text.split()))
            node.pieces.append((place, text))
            node.chars += size
            node.link_chars += size * (links > 0)
            place += 1

    def close(names: set[str], walls: set[str]) -> None:
        """Leave the nearest open block of these names, unless a wall stands before it."""
        nonlocal at, links
        node = at
        if not any(unclosed[name] for name in names):
            return
        while nodes[node].tag not in names:
            if nodes[node].tag in walls:
                return
            node = nodes[node].parent
        outer, links = nodes[node].parent, 0
        while at != outer:
            unclosed[nodes[at].tag] -= 1
            at = nodes[at].parent

    for found in MARKUP.finditer(html):
        if found.start() < last:
            continue
        add(unescape(html[last : found.start()]))
        last, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if name == "a":
                links = max(0, links - 1)
            elif name not in INLINE and name not in ("html", "body"):
                close({name}, set())
                add(" ")
            continue
        if name in RAW:
            # Skip to the end tag; a page that lacks it ends here.
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, last)
            last = end.start() if end else len(html)
            continue
        if name == "a":
            links = 1
            nodes[at].link_tags += 1
            nodes[at].tags += 1
        if name in INLINE or name in ("html", "body"):
            continue
        if name in EMPTY:
            add(" ")
            continue
        close({"p"}, {"table", "td", "th", "button", "object"})
        if name in SIBLINGS:
            close(*SIBLINGS[name])
        words = set(re.split(r"[^a-z]+", " ".join("".join(x) for x in NAMES.findall(found["rest"])).lower()))
        own_header = name == "header" and unclosed["article"] > 0  # an article's header holds its title
        nodes.append(Node(name, at, name in CUT and not own_header or bool(words & CUT_NAMES), bool(words & COMMENTS)))
        at, links = len(nodes) - 1, 0
        unclosed[name] += 1
        add(" ")
    add(unescape(html[last:]))
    return nodes


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty if there is none."""
    nodes = read_blocks(html or "")
    holds_article = [node.tag in ("article", "main") and not node.comments for node in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        holds_article[nodes[k].parent] |= holds_article[k]
    # A menu that seems to hold the article was not closed.
    gone = [node.comments or node.cut and not article for node, article in zip(nodes, holds_article)]
    gone[0] = False
    for k in range(1, len(nodes)):
        gone[k] |= gone[nodes[k].parent]

    own = [(node.chars, node.link_chars) for node in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        if not gone[k]:
            node, parent = nodes[k], nodes[nodes[k].parent]
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(parent, name, getattr(parent, name) + getattr(node, name))
    share = nodes[0].link_chars / max(1, nodes[0].chars)
    for k in range(len(nodes) - 1, -1, -1):
        node = nodes[k]
        if gone[k] or not node.chars:
            continue
        scale = log(log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + share * node.chars + e) + 1)
        links = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
        node.density = node.chars / node.tags * log(max(1.0, links)) / scale
        node.total += own[k][0] - own[k][1]
        if k:
            nodes[node.parent].total += node.density

    best = max((k for k in range(len(nodes)) if not gone[k]), key=lambda k: nodes[k].total)
    path = [best]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    bar = min(nodes[k].density for k in path)
    # Inside an article element all is text; elsewhere it reaches from the first to the last block that is dense enough.
    root = next((k for tag in ("article", "main") for k in reversed(path) if nodes[k].tag == tag), best)
    inside = [False] * len(nodes)
    for k, node in enumerate(nodes):
        inside[k] = not gone[k] and (k == root or k > 0 and inside[node.parent])
        if nodes[root].tag not in ("article", "main") and not gone[k] and own[k][0]:
            inside[k] |= node.density >= bar or node.tag == "h1"
    places = [node.pieces[at][0] for k, node in enumerate(nodes) if inside[k] and node.pieces for at in (0, -1)]
    first, last = min(places, default=0), max(places, default=-1)
    pieces = sorted(piece for k, node in enumerate(nodes) if not gone[k] for piece in node.pieces if first <= piece[0] <= last)
    return " ".join("".join(text for _, text in pieces).split())


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array((main_text(html.as_py()) for html in batch.column("html")), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, from its whole markup.

    Reads ``page_id``, ``url`` and ``html`` (null: an empty page); other columns
    are ignored, and every input row gives one row.  Character references are
    decoded, blocks stand in page order, and any white space is one space.

    Returns ``page_id``, ``url``, ``text`` (empty if there is none) and
    ``n_chars``, its code points.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    found = rows.mapInArrow(extract, "page_id long, url string, text string")
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
