"""A lenient HTML parser that keeps only what extraction needs: elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories, as defined by the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Unterminated markup matches to the end of the page, which keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element, indexed in document order so that a parent precedes its children."""

    tag: str
    parent: int
    attributes: dict[str, str]


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, as (element index, text fragment) pairs."""

    owner: int
    pieces: list[tuple[int, str]]


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements (with the root at index 0) and text blocks, in document order."""
    builder = _TreeBuilder()
    for token_type, value, attributes in _tokenize(page):
        if token_type == "text":
            builder.add_text(value)
        elif token_type == "start":
            builder.start(value, attributes)
        else:
            builder.end(value)
    builder.end_block()
    return builder.elements, builder.blocks


def _tokenize(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield text, start tags and end tags, skipping comments and raw text elements like scripts."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            yield "text", _decode_entities(page[position : markup.start()]), ""
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _RAW_TEXT_TAGS and not markup["end"]:
            if not markup["attributes"].endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
                position = end_match.start() if end_match else len(page)
        elif tag:
            yield "end" if markup["end"] else "start", tag, markup["attributes"]
    yield "text", _decode_entities(page[position:]), ""


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))


class _TreeBuilder:
    """Builds the element tree, closing unclosed elements and ignoring unmatched end tags."""

    def __init__(self) -> None:
        self.elements = [Element("", 0, {})]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[int, str]] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        self._pieces.append((self._open[-1], text))
        self._after_break = self._after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.end("a")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.elements[self._open_blocks[-1]].tag
            ) == "p" or open_tag in tags_to_close:
                self.end(open_tag)
        if tag not in _VOID_TAGS and not _is_self_closing(attributes):
            self._push(tag, attributes)

    def end(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            if self._open[-1] == self._open_blocks[-1]:
                self.end_block()
                self._open_blocks.pop()
            self._open_tags[self.elements[self._open.pop()].tag] -= 1

    def end_block(self) -> None:
        if self._pieces:
            self.blocks.append(Block(self._open_blocks[-1], self._pieces))
            self._pieces = []

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def _push(self, tag: str, attributes: str) -> None:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.elements.append(Element(tag, self._open[-1], values))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])


def _is_self_closing(attributes: str) -> bool:
    """Return True for tags like ``<svg/>``, unless the slash ends an unquoted attribute value."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
