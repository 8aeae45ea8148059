"""Main text of web pages: paragraphs score their ancestors, the best container is kept."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp "
                    "s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements whose content is never part of an article.
_NEVER = frozenset("head script style title nav footer aside menu dialog template noscript iframe object svg "
                   "math canvas audio video button select input textarea label legend noembed noframes xmp".split())

#: Words in a class, id or role that mark page furniture, whatever it holds.
_CERTAIN = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored "
    "breadcrumb breadcrumbs pagination pager footer notice cookie cookies consent gdpr popup alert disclaimer "
    "comment comments disqus respond reply replies subscribe subscription signup login".split())

#: Words that mark page furniture, but are also given to wrappers of a whole page.
_FURNITURE = _CERTAIN | frozenset(
    "banner promo promotion nav navbar navigation menu toolbar header masthead sidebar aside widget related "
    "recommended modal overlay discussion share sharing social newsletter search form".split())

#: Words that an article's own headings and paragraphs may bear.
_OF_TEXT = frozenset("header masthead notice alert disclaimer discussion search form menu navigation".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT = _HEADINGS | frozenset("p pre blockquote li dt dd td th figcaption caption".split()) | _INLINE

#: A class such as "with-sidebar" or "has-comments" tells what an element has, not what it is.
_HAS = frozenset("with without has have no not".split())

#: Text below an element with a furniture name counts so much.
_NAMED_SHARE = 0.2

#: Sections beside the best one are kept if a smaller share of their text is links.
_LINKED_SHARE = 1 / 3

#: Elements that end when the next one of the same group opens.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section main body div td th".split())

#: Comments, tags and declarations. Quotes count only after an equals sign, and what is never closed ends with
#: the page. No part of a page is read twice.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"""|<[!?][^>]*+>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    words = [[name.lower() for name in _NAME.findall(mark)]
             for name, *values in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")
             for mark in "".join(values).split()]
    return {name for own in words if own and own[0] not in _HAS for name in own}


class Node:
    """An element with its children (nodes and pieces of text) in page order."""

    __slots__ = ("certain", "children", "furniture", "in_article", "layers", "named", "parent", "spared", "tag")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent, self.children, self.spared = tag, parent, [], False
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        names = _names(attributes) if attributes and tag not in ("html", "body") else set()
        if tag in _HEADINGS or self.in_article and tag in _TEXT:
            names -= _OF_TEXT
        elif self.in_article:
            names.discard("header")
        self.certain = not names.isdisjoint(_CERTAIN)
        self.named = tag == "form" or not names.isdisjoint(_FURNITURE)
        self.layers = self.named + (parent.layers if parent else 0)  # elements with furniture names, with this one
        self.furniture = self.named or tag in _NEVER or tag == "header" and not self.in_article
        if tag in ("article", "main") and not self.named:
            # A name such as "with-sidebar" on a wrapper of the article says nothing against it.
            while parent is not None and parent.tag not in _NEVER and not parent.spared:
                parent.furniture, parent.spared, parent = False, True, parent.parent


class _Path:
    """The open elements, with the places of each tag among them."""

    def __init__(self, root: Node):
        self.nodes, self.places = [root], {}

    def open(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def _last(self, tags: Iterable[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, tags: Iterable[str], scopes: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` with all in it, unless one of ``scopes`` lies between."""
        at = self._last(tags)
        if at and at >= self._last(scopes):
            for node in self.nodes[at:]:
                self.places[node.tag].pop()
            del self.nodes[at:]


def parse(html: str) -> list[Node]:
    """The page's elements in page order, the root first; missing and stray end tags are tolerated."""
    root = Node("", None)
    nodes, path = [root], _Path(root)
    at = 0
    while at < len(html):
        found = _TOKEN.search(html, at)
        path.nodes[-1].children.append(unescape(html[at:found.start() if found else len(html)]))
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            path.close((tag,))
            continue
        if tag in _SIBLINGS:
            path.close(_SIBLINGS[tag], _SCOPES)
        elif tag not in _INLINE and tag != "br":
            path.close(("p",), _SCOPES)
        own = Node(tag, path.nodes[-1], found[3])
        nodes.append(own)
        own.parent.children.append(own)
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID:
            path.open(own)
    return nodes


def _blocks(root: Node, named: bool = False) -> list[tuple[Node, str, int]]:
    """``element, text, characters within links`` of each block of text under ``root``, in page order.

    With ``named`` also those of elements that only their names mark as furniture.
    """
    blocks: list[tuple[Node, str, int]] = []
    held: list[str] = []
    linked = 0
    owner = root

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            blocks.append((owner, text, min(linked, len(text))))
        held.clear()
        linked = 0

    # Entered elements wait as (element, whether it is left, whether within a link).
    stack: list[tuple[Node | str, bool, bool]] = [(root, False, False)]
    while stack:
        node, leaving, link = stack.pop()
        if isinstance(node, str):
            held.append(node)
            linked += len(node) if link else 0
        elif leaving:
            flush()
            owner = node.parent or root
        elif node.tag == "br":
            held.append(" ")
        elif not node.furniture or named and node.named and node.tag not in _NEVER:
            if node.tag not in _INLINE:
                flush()
                owner = node
                stack.append((node, True, link))
            stack.extend((child, False, link or node.tag == "a") for child in reversed(node.children))
    flush()
    return blocks


def _above(node: Node | None) -> Iterator[Node]:
    """The element and those around it, innermost first."""
    while node is not None:
        yield node
        node = node.parent


def _below(nodes: list[Node], tops: set[Node]) -> set[Node]:
    """The elements of ``tops`` and all in them."""
    found = set(tops)
    for node in nodes if found else ():
        if node.parent in found:
            found.add(node)
    return found


def _best_container(blocks: list[tuple[Node, str, int]]) -> Node | None:
    """The element with the most points from paragraphs directly or one level below it."""
    scores: dict[Node, float] = {}
    best = None
    for node, text, linked in blocks:
        container = node.parent if node.tag in ("p", "pre", "blockquote", "li") and node.parent else node
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        points *= _NAMED_SHARE ** node.layers
        for share in (1, 0.5):
            if container is not None:
                scores[container] = scores.get(container, 0.0) + points * share
                if best is None or scores[container] > scores[best]:
                    best = container
                container = container.parent
    return best


def _spare_wrappers(nodes: list[Node], scope: Node) -> bool:
    """Whether elements with furniture names hold most of the text in ``scope``; they then stay in the page."""
    if not any(node.named and node.furniture and not node.certain for node in nodes):
        return False
    sizes: dict[Node, int] = {}
    for node, text, linked in _blocks(scope, named=True):
        sizes[node] = sizes.get(node, 0) + len(text) - linked
    for node in reversed(nodes):
        if node in sizes and node.parent:
            sizes[node.parent] = sizes.get(node.parent, 0) + sizes[node]
    spared = [node for node, size in sizes.items()
              if node.named and node.furniture and not node.certain and 2 * size > sizes[scope]]
    for node in spared:
        node.furniture = False
    return bool(spared)


def main_text(html: str | None) -> str:
    """The article of a page as plain text, its blocks joined by single spaces.

    Each paragraph gives its parent points for its length and commas, and its
    grandparent half of them, less the share of its text that is links. The article
    element around the best container is kept whole. On a page without one, the
    best container is kept with its siblings that are not mostly links. An element
    whose name marks furniture is left out; if the name is one that wrappers of whole
    pages have too and the element holds most of the text, it only loses points.
    The time taken grows with the length of the page, however broken it is.
    """
    if not html:
        return ""
    nodes = parse(html)
    scope = nodes[0]
    blocks = _blocks(scope)
    best = _best_container(blocks)
    article = next((node for node in _above(best) if node.tag in ("article", "main")), None)
    if article is not None:
        scope = article
        blocks = _blocks(scope)
    if _spare_wrappers(nodes, scope):
        blocks = _blocks(scope)
        best = _best_container(blocks)
    if best is None:
        return ""
    around = set(_above(best))
    left_out = _below(nodes, {node for node in nodes if node.named and node not in around})
    blocks = [block for block in blocks if block[0] not in left_out]
    if article is not None:
        return " ".join(text for _, text, _ in blocks)
    section: dict[Node, Node | None] = {}  # what holds each element beside the best container
    for node in nodes:
        section[node] = node if node.parent is best.parent else section.get(node.parent)
    sizes: dict[Node | None, list[int]] = {}
    for node, text, linked in blocks:
        size = sizes.setdefault(section[node], [0, 0])
        size[0] += len(text)
        size[1] += linked
    kept = {best, *(node for node, (size, linked) in sizes.items()
                    if node and (linked < _LINKED_SHARE * size or node.tag in ("p", "h1", "h2", "h3")))}
    return " ".join(text for node, text, _ in blocks if section[node] in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (page_id, url, html).

    Text is empty for a null or empty page and one without an article. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out. Character references are decoded and white
    space within a block becomes one space. Repeated rows are kept, other columns
    ignored.
    """

    @F.pandas_udf("string")
    def extract(html):
        return html.map(main_text, na_action=None)

    return (pages.select("page_id", "url", extract.asNondeterministic()("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
