"""Parse an HTML page into an element tree and a sequence of visible text leaves.

A leaf is the text of a block, or the portion of it inside or between named inline elements (such as
those with a class or id). This module does not classify leaves as main content or boilerplate.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags and attributes, grouped by their HTML behavior.
CONTROL_TAGS = set("button label select textarea ins".split())
INLINE_TAGS = CONTROL_TAGS | set(
    """a abbr b bdi bdo big cite code data del dfn em font i kbd mark nobr picture q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
INLINE_VOID_TAGS = set("img source wbr".split())
VOID_TAGS = set("area base br col embed hr input link meta param track".split())
INVISIBLE_TAGS = set(
    "script style title template noscript svg iframe object canvas audio video".split()
)
AUTO_CLOSING_TAGS = set("li dt dd td th tr option".split())
NAME_ATTRIBUTES = set("class id role itemprop".split())
TRUNCATED_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """An HTML element spanning ``leaves[first:end]``. ``names`` holds its classes, id, role and any custom tag name."""

    tag: str
    names: str
    parent: int
    first: int
    end: int = 0


class Leaf(NamedTuple):
    """A run of visible text.

    ``spaced`` is false if it directly adjoins the previous leaf, and ``continues`` is true if both are
    in the same block.
    """

    text: str
    holder: int
    link_share: float
    spaced: bool
    continues: bool


class Page(NamedTuple):
    """A parsed page. The first element is the root, which spans the whole page and is its own parent."""

    elements: list[Element]
    leaves: list[Leaf]

    def text(self, mask) -> str:
        """Join the leaves selected by ``mask``, with one space wherever whitespace or a block boundary separates them."""
        parts, needs_space = [], False
        for leaf, keep in zip(self.leaves, mask, strict=True):
            needs_space |= leaf.spaced
            if keep:
                parts.append(" " * (needs_space and bool(parts)) + leaf.text)
                needs_space = False
        return "".join(parts)


class _OpenTag(NamedTuple):
    """An entry on the open tag stack. ``block`` is the stack index of the innermost non-inline tag."""

    tag: str
    element: int
    block: int
    visible: bool
    linked: bool


class _PageParser(HTMLParser):
    """HTML parser that implicitly closes tags as browsers do and ignores unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.page = Page([Element("", "", 0, 0)], [])
        self._stack = [_OpenTag("", 0, 0, True, False)]
        self._places = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._spaced = True
        self._continues = False

    def handle_starttag(self, tag, attrs):
        if tag in INLINE_VOID_TAGS:
            return
        if not (is_inline := tag in INLINE_TAGS):
            self._end_block()
            if tag in VOID_TAGS:
                return
            enclosing = self._stack[self._stack[-1].block]
            if (
                enclosing.tag == "p"
                and tag not in INVISIBLE_TAGS
                or enclosing.tag == tag
                and tag in AUTO_CLOSING_TAGS
            ):
                self._close_from(enclosing.block)
        _, element, block, visible, in_link = self._stack[-1]
        names = tag if "-" in tag else ""
        for name, value in attrs:
            if name in NAME_ATTRIBUTES and value:
                names += f" {value}"
            elif (
                name == "hidden"
                or name == "style"
                and HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                visible = False
            in_link |= name == "href"
        if names or not is_inline or tag in CONTROL_TAGS:
            self._end_leaf()
            self.page.elements.append(
                Element(tag, names, element, len(self.page.leaves))
            )
            element = len(self.page.elements) - 1
        self._places[tag].append(depth := len(self._stack))
        self._stack.append(
            _OpenTag(
                tag,
                element,
                block if is_inline else depth,
                visible and tag not in INVISIBLE_TAGS,
                in_link,
            )
        )

    def handle_endtag(self, tag):
        if not (is_inline := tag in INLINE_TAGS or tag in INLINE_VOID_TAGS):
            self._end_block()
        if (depths := self._places.get(tag)) and (
            not is_inline or depths[-1] > self._stack[-1].block
        ):
            self._close_from(depths[-1])

    def handle_data(self, data):
        if self._stack[-1].visible:
            self._pieces.append(data)
            self._link_chars += len(data) * self._stack[-1].linked

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which is unused."""
        return j

    def close(self):
        if not TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()
        self._close_from(1)
        self.page.elements[0].end = len(self.page.leaves)

    def _close_from(self, depth: int):
        while len(self._stack) > depth:
            if (element := self._stack[-1].element) != self._stack[-2].element:
                self._end_leaf()
                self.page.elements[element].end = len(self.page.leaves)
            self._places[self._stack.pop().tag].pop()

    def _end_block(self):
        self._end_leaf()
        self._spaced, self._continues = True, False

    def _end_leaf(self):
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        self._spaced |= raw_text[:1].isspace()
        if text := " ".join(raw_text.split()):
            parent = self._stack[-1].element
            link_density = self._link_chars / len(raw_text)
            self.page.leaves.append(
                Leaf(text, parent, link_density, self._spaced, self._continues)
            )
            self._spaced, self._continues = raw_text[-1].isspace(), True
        self._pieces, self._link_chars = [], 0


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace within each leaf."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page
