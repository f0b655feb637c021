"""Parse a web page into text blocks, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")

# HTML tag categories: block-level elements that delimit text blocks, void elements, and elements
# whose content is not rendered as text.
_BLOCK_TAGS = HEADING_TAGS | _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video"
)

# Maps a start tag to the tags it implicitly closes and the ancestor tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": (_parse_name_set("li"), _parse_name_set("ul ol menu")),
    "dt": (_parse_name_set("dt dd"), _parse_name_set("dl")),
    "dd": (_parse_name_set("dt dd"), _parse_name_set("dl")),
    "td": (_parse_name_set("td th"), _parse_name_set("table")),
    "th": (_parse_name_set("td th"), _parse_name_set("table")),
    "tr": (_parse_name_set("tr"), _parse_name_set("table")),
    "a": (_parse_name_set("a"), _BLOCK_TAGS),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LABEL_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass
class Element:
    """An HTML element. `labels` joins its class, id, role and itemprop, `end` is the exclusive end
    index of its subtree, and `box` is the index of its nearest block-level ancestor or itself.
    """

    tag: str
    parent: int
    depth: int
    box: int
    classes: str = ""
    labels: str = ""
    hidden: bool = False
    in_link: bool = False
    end: int = 0

    @property
    def kind(self) -> tuple[str, str]:
        """The `(tag, classes)` signature shared by elements with the same purpose in a page."""
        return self.tag, self.classes


@dataclass
class Block:
    """A run of text between block-level tags, with its innermost enclosing `element`."""

    text: str
    link_share: float
    element: int


@dataclass
class Page:
    """A parsed page: its elements (root at index 0) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)

    def box(self, block: Block) -> Element:
        """Return the nearest block-level element containing `block`."""
        return self.elements[self.elements[block.element].box]


def parse_page(html: str) -> Page:
    """Parse HTML leniently, inferring missing end tags and ignoring unmatched ones.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A single `<br>` counts as whitespace, while two in a row end the block.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("", parent=0, depth=0, box=0)])
        self._open = [0]
        self._open_tags = Counter()
        self._start_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            if self._open_tags["p"] and not self._current.hidden:
                self._end_nearest({"p"})
            self._end_block_if_shown()
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._end_nearest({tag})

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.hidden:
            return
        self._pieces.append(data)
        if n_chars := len(data.strip()):
            self._chars += n_chars
            self._link_chars += n_chars * element.in_link
            self._after_break = False
            self._widen_holder()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...>` like a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        for index in self._open:
            self.page.elements[index].end = len(self.page.elements)

    @property
    def _current(self) -> Element:
        return self.page.elements[self._open[-1]]

    def _begin(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._current
        index = len(self.page.elements)
        box = index if tag in _BLOCK_TAGS else parent.box
        element = Element(tag, self._open[-1], len(self._open), box)
        element.hidden = parent.hidden or tag in _NON_CONTENT_TAGS
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        if attrs:
            element.classes = attrs.get("class") or ""
            element.labels = " ".join(filter(None, map(attrs.get, _LABEL_ATTRIBUTES)))
            if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
                attrs.get("style") or ""
            ):
                element.hidden = element.hidden or tag not in ("html", "body")
        self.page.elements.append(element)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _end_nearest(
        self, tags: set[str], stop_tags: frozenset[str] = frozenset()
    ) -> None:
        """Close the innermost open element matching `tags`, along with its open descendants."""
        if not any(map(self._open_tags.get, tags)):
            return
        elements = self.page.elements
        for index in reversed(self._open):
            if elements[index].tag in tags:
                break
            if elements[index].tag in stop_tags:
                return
        while self._open[-1] >= index:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                self._end_block_if_shown()
            element.end = len(elements)
            self._open_tags[element.tag] -= 1
            self._open.pop()

    def _widen_holder(self) -> None:
        """Move the block's enclosing element up the tree until it contains the current element."""
        elements = self.page.elements
        if self._holder is None:
            self._holder = self._open[-1]
        while elements[self._holder].end:
            self._holder = elements[self._holder].parent

    def _break_line(self) -> None:
        if self._after_break:
            self._end_block_if_shown()
        self._pieces.append(" ")
        self._after_break = True

    def _start_block(self) -> None:
        self._pieces: list[str] = []
        self._holder: int | None = None
        self._chars = self._link_chars = 0
        self._after_break = False

    def _end_block_if_shown(self) -> None:
        if self._pieces and not self._current.hidden:
            self._end_block()

    def _end_block(self) -> None:
        if self._chars:
            text = " ".join("".join(self._pieces).split())
            self.page.blocks.append(
                Block(text, self._link_chars / self._chars, self._holder)
            )
        self._start_block()
