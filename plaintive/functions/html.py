"""Lenient HTML reading for stored complaint pages (standard-library parser).

These helpers work on one document at a time and are called from Arrow
batched pandas UDFs (see :mod:`plaintive.operators.pages`); Spark spreads
the pages over tasks. Markup is parsed leniently: unclosed tags are closed
by the nearest matching end tag, stray end tags are ignored, entities are
decoded, and script, style and template text is never treated as content.
"""

from __future__ import annotations

from html.parser import HTMLParser

from ..schemas import NOT_FOUND_BODY

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NON_CONTENT = frozenset(("script", "style", "template"))


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def has_class(self, token: str) -> bool:
        return token in (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def texts(self):
        """Descendant text nodes in document order, skipping non-content elements."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node is _BOUNDARY:
                continue
            elif node.tag not in _NON_CONTENT:
                stack.extend(reversed(node.children))


_BOUNDARY = object()  # a comment: ends a text node and holds no text


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        first: dict[str, str | None] = {}
        for k, v in attrs:
            first.setdefault(k, v)
        node = Node(tag, first)
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser may deliver one text node in several pieces; a DOM text
        # node is the whole run between two tags or comments.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_BOUNDARY)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _stripped(node: Node) -> list[str]:
    return [s for s in (t.strip() for t in node.texts()) if s]


def listing_cards(html: str | None) -> list[dict]:
    """Complaint cards of a listing page: ``card_pos``, ``title``, ``href``.

    A card is an ``article`` whose class has the token ``card-v2``; cards are
    numbered from 0 in document order, skipped ones included. Its anchor is
    the first ``a`` inside an ``h3`` with class token ``complaint-title``.
    Cards without an anchor are skipped; an anchor without ``href`` ends the
    page (that card and all later ones give nothing). The title is the
    anchor's stripped text nodes joined with no separator.
    """
    if html is None:
        return []
    cards = []
    articles = [n for n in parse(html).iter() if n.tag == "article" and n.has_class("card-v2")]
    for pos, card in enumerate(articles):
        anchor = None
        for h3 in card.iter():
            if h3.tag == "h3" and h3.has_class("complaint-title"):
                anchor = next((a for a in h3.iter() if a.tag == "a"), None)
                if anchor is not None:
                    break
        if anchor is None:
            continue
        href = anchor.attrs.get("href")
        if "href" not in anchor.attrs:
            break
        cards.append({"card_pos": pos, "title": "".join(_stripped(anchor)), "href": href if href is not None else ""})
    return cards


# Body selectors of a complaint detail page, by priority (not document order):
# a div with class token complaint-detail-description, a div with
# itemprop="description", a section with class token complaint-detail-description.
BODY_SELECTORS = (
    ("div_class", lambda n: n.tag == "div" and n.has_class("complaint-detail-description")),
    ("div_itemprop", lambda n: n.tag == "div" and n.attrs.get("itemprop") == "description"),
    ("section_class", lambda n: n.tag == "section" and n.has_class("complaint-detail-description")),
)


def detail_body(html: str | None) -> tuple[str, str]:
    """``(body, source)`` of a detail page.

    The first element in document order matching the highest-priority
    selector that matches anything gives the body: its stripped text nodes
    joined with one space. No match gives the not-found sentinel with source
    ``none``; NULL html gives it with source ``null_html``.
    """
    if html is None:
        return NOT_FOUND_BODY, "null_html"
    elements = list(parse(html).iter())
    for source, matches in BODY_SELECTORS:
        for node in elements:
            if matches(node):
                return " ".join(_stripped(node)), source
    return NOT_FOUND_BODY, "none"
