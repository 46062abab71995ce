"""Parse possibly malformed HTML into an element tree and blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from starloom.llm.html_marks import HEADINGS, MarkupLabel, mark_of

# Tags grouped by how browsers handle them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TITLE_PATTERN = re.compile(r"<title[^<>]*+>([^<]*+)", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``box`` is its nearest block-level ancestor.

    It contains the page's text blocks from index ``first`` up to, but not including, ``end``.
    """

    tag: str
    attributes: str
    mark: MarkupLabel
    box: Element | None
    depth: int
    first: int = 0
    end: int = 0

    @property
    def numbers(self) -> range:
        return range(self.first, self.end)

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.attributes


@dataclass(slots=True)
class TextBlock:
    """A block of visible text. ``distance`` is its tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block-level elements and non-empty text blocks, both in document order.

    Character references are decoded, and whitespace within a block is collapsed. A single line
    break counts as whitespace, and two consecutive line breaks end a block.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    parser.text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.end(tag[1:].lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    while parser.box:
        parser.close_box()
    return parser.elements, parser.blocks


def extract_title(html: str) -> str:
    """Return the page title, or an empty string if there is none."""
    match = _TITLE_PATTERN.search(html)
    return " ".join(unescape(match[1]).split()) if match else ""


class _PageParser:
    def __init__(self) -> None:
        self.box = Element("html", "", MarkupLabel.NONE, None, 0)
        self.elements = [self.box]
        self.blocks: list[TextBlock] = []
        # Stack of open tags as (tag, is_block, is_hidden).
        self.open: list[tuple[str, bool, bool]] = []
        self.open_counts: Counter[str] = Counter(a=0)
        self.hidden = 0
        self.pieces: list[str] = []
        self.link_length = 0
        self.after_break = False
        self.shallowest = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self.box.tag == "p" or self.box.tag in tags_to_close:
                self.end(self.box.tag)
        elif tag == "a":
            self.end("a")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            if tag in ("br", "hr") and not self.hidden:
                self._line_break(ends_block=tag == "hr" or self.after_break)
            return

        label = mark_of(tag, attributes)
        is_hidden = label is MarkupLabel.HIDDEN
        # Treat inline boilerplate between blocks, such as an ad in a <span>, as block-level.
        is_standalone = (
            label in (MarkupLabel.HEADER, MarkupLabel.FURNITURE)
            and not self._in_running_text()
        )
        is_block = tag in _BLOCK_TAGS or is_standalone
        self.open.append((tag, is_block, is_hidden))
        self.open_counts[tag] += 1
        self.hidden += is_hidden
        if is_block:
            self.end_block()
            depth = self.box.depth + 1
            self.box = Element(
                tag, attributes, label, self.box, depth, len(self.blocks)
            )
            self.elements.append(self.box)

    def end(self, tag: str) -> None:
        if tag in HEADINGS and self.box.tag in HEADINGS:
            tag = self.box.tag
        closed_tag = None
        while closed_tag != tag and self.open_counts.get(tag):
            closed_tag, is_block, is_hidden = self.open.pop()
            self.open_counts[closed_tag] -= 1
            if is_block:
                self.close_box()
                self.shallowest = min(self.shallowest, self.box.depth)
            self.hidden -= is_hidden

    def close_box(self) -> None:
        self.end_block()
        self.box.end = len(self.blocks)
        self.box = self.box.box

    def text(self, raw_text: str) -> None:
        is_blank = raw_text.isspace()
        if self.hidden or (is_blank and not self.pieces):
            return
        decoded = unescape(raw_text)
        self.pieces.append(decoded)
        self.after_break &= is_blank
        if self.open_counts["a"]:
            self.link_length += len(decoded.strip())

    def end_block(self) -> None:
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        if text:
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + self.box.depth - 2 * self.shallowest
            link_density = min(self.link_length / len(text), 1.0)
            self.blocks.append(TextBlock(text, link_density, self.box, distance))
            self.shallowest = self.box.depth
        self.pieces, self.link_length = [], 0

    def _line_break(self, ends_block: bool) -> None:
        if ends_block:
            self.end_block()
        self.text(" ")
        self.after_break = True

    def _in_running_text(self) -> bool:
        return (
            bool(self.pieces)
            or self.box.tag in HEADINGS
            or self.box.tag in ("p", "pre")
        )
