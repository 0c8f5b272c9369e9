"""Parse an HTML page into text blocks and their enclosing elements, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags that prevent this if open in between).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("menu", "ol", "ul")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_DIGITS = re.compile(r"[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate numeric character references that could exceed Python's integer conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``box`` is its nearest block-level ancestor, or None if it is block-level itself."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    is_unread: bool = False
    is_link: bool = False

    @property
    def class_name(self) -> str:
        """The class attribute with digits removed, since they usually just number elements of the same kind."""
        return _DIGITS.sub("", self.attributes.get("class") or "")


class Block(NamedTuple):
    """Text between block boundaries, the outermost element directly containing any of it, and its link density."""

    text: str
    element: Element
    link_share: float

    @property
    def box(self) -> Element:
        return self.element.box or self.element

    @property
    def plain_length(self) -> float:
        return len(self.text) * (1 - self.link_share)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements (root first, parents before children) and the non-blank blocks in document order."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def around(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def compute_subtree_totals(elements: Sequence[Element], values: Counter) -> Counter:
    """Sum ``values`` over each element of a page and its descendants."""
    totals = Counter(values)
    for element in reversed(elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {})]
        self.blocks = []
        self._open = self.elements[:]
        self._depths_of_tag = defaultdict(list)
        self._pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self._close(
                ("p", *HEADING_TAGS) if tag in HEADING_TAGS else ("p",), ("table",)
            )
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            attributes,
            parent,
            box=None if tag in _BLOCK_TAGS else parent.box or parent,
            depth=len(self._open),
            is_unread=parent.is_unread or tag in _IGNORED_TAGS or is_hidden,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
        )
        self._depths_of_tag[tag].append(element.depth)
        self._open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if sizes := [
            (len(data), element) for data, element in fragments if data.strip()
        ]:
            link_density = sum(
                size for size, element in sizes if element.is_link
            ) / sum(size for size, _ in sizes)
            outermost = min(
                (element for _, element in sizes), key=lambda element: element.depth
            )
            self.blocks.append(
                Block(
                    " ".join("".join(data for data, _ in fragments).split()),
                    outermost,
                    link_density,
                )
            )

    def _close(
        self, tags: tuple[str, ...] | frozenset[str], boundary_tags: tuple[str, ...]
    ) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths_of_tag[self._open.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths_of_tag[tag])],
            default=0,
        )
