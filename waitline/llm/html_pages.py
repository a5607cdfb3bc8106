"""Parse real-world HTML, including malformed markup, into block elements, text blocks and links."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Element categories, based on the HTML standard.
_RAW_TEXT_TAGS = "script style textarea title noscript iframe noembed noframes".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol pre search section summary table td th tr ul""".split()
)
# Each start tag implicitly closes open elements of the listed types, unless a nested list or table is in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_SCOPE_TAGS = frozenset(["dl", "menu", "ol", "table", "ul"])

_TAG_ATTRIBUTES_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:({'|'.join(_RAW_TEXT_TAGS)})(?![^\s/>]){_TAG_ATTRIBUTES_PATTERN}((?:[^<]++|<(?!/\1))*+)"
    rf"|(/?[a-z][^\s/>]*+){_TAG_ATTRIBUTES_PATTERN}|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's text blocks from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    stop: int = 0


class Block(NamedTuple):
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int
    parent: Element


@dataclass
class Page:
    """A parsed page.

    ``elements`` is in document order, root first. ``outline`` lists each element twice, before and after its contents.
    """

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    outline: list[Element | Block] = field(default_factory=list)
    anchors: list[tuple[str, list[str]]] = field(default_factory=list)
    title: str | None = None

    def links(self) -> list[tuple[str, str]]:
        """Return the unresolved ``href`` and the anchor text of every link."""
        candidates = (
            (parse_attributes(attributes).get("href"), parts)
            for attributes, parts in self.anchors
        )
        return [
            (href, _normalize_whitespace(parts))
            for href, parts in candidates
            if href is not None
        ]


def parse_page(source: str) -> Page:
    """Parse a page, tolerating missing and unmatched end tags. Scripts, styles and controls produce no text."""
    parser = _PageParser()
    leading_text, *rest = _MARKUP_PATTERN.split(source)
    parser.add_text(leading_text)
    for raw_tag, _, content, tag, attributes, text in zip(*[iter(rest)] * 6):
        if tag:
            parser.add_tag(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title" and parser.page.title is None:
            parser.page.title = _normalize_whitespace([_unescape_html(content)])
        if text:
            parser.add_text(text)
    return parser.finish()


def parse_attributes(source: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


class _PageParser:
    def __init__(self):
        root = Element("html", "", None, 0)
        self.page = Page([root], [], [root])
        self._open, self._open_tags = [root], Counter()
        self._open_items = []
        self._parts = []
        self._link_chars = 0
        self._anchor = None
        self._skipped_tag = None

    def add_text(self, text: str) -> None:
        if self._skipped_tag is None:
            self._parts.append(text := _unescape_html(text))
            if self._anchor is not None:
                self._anchor.append(text)
                self._link_chars += len(text.strip())

    def add_tag(self, tag: str, attributes: str) -> None:
        if self._skipped_tag is not None:
            if tag == f"/{self._skipped_tag}" or tag == "/form":
                self._skipped_tag = None
            else:
                return
        if tag == "a":
            self._anchor = [] if "href" in attributes.lower() else None
            if self._anchor is not None:
                self.page.anchors.append((attributes, self._anchor))
        elif tag == "/a":
            self._anchor = None
        elif tag in _BLOCK_TAGS:
            self._start(tag, attributes)
        elif tag[0] == "/" and tag[1:] in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags[tag[1:]]:
                self._end_through(tag[1:])
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
            self._skipped_tag = tag

    def finish(self) -> Page:
        self._end_block()
        self._end_through("html")
        return self.page

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        if self._open_items and self._open_items[-1] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_through(self._open_items[-1])
        elif tag == "tr" and self._open_items[-2:-1] == ["tr"]:
            self._end_through("tr")
        elif self._open[-1].tag in _PARAGRAPH_TAGS:
            self._end_through(self._open[-1].tag)
        element = Element(tag, attributes, self._open[-1], len(self.page.blocks))
        self.page.elements.append(element)
        self.page.outline.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _IMPLIED_END_TAGS or tag in _SCOPE_TAGS:
            self._open_items.append(tag)

    def _end_through(self, tag: str) -> None:
        self._anchor = None
        while True:
            element = self._open.pop()
            element.stop = len(self.page.blocks)
            self.page.outline.append(element)
            self._open_tags[element.tag] -= 1
            if element.tag in _IMPLIED_END_TAGS or element.tag in _SCOPE_TAGS:
                self._open_items.pop()
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._parts:
            if text := _normalize_whitespace(self._parts):
                block = Block(text, min(self._link_chars, len(text)), self._open[-1])
                self.page.blocks.append(block)
                self.page.outline.append(block)
            self._parts, self._link_chars = [], 0


def _unescape_html(text: str) -> str:
    """Decode character references. Overlong numeric references are replaced with U+FFFD."""
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _normalize_whitespace(parts: list[str]) -> str:
    return " ".join("".join(parts).split())
