"""Parse HTML into text blocks in linear time, tolerating unclosed and unmatched tags."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import partial
from html import unescape
from itertools import accumulate, pairwise
from typing import NamedTuple
from zlib import Z_BLOCK, compressobj, crc32, decompress

# Elements whose content is never part of the page text.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
# Root elements, whose attributes describe the whole page rather than a section of it.
_ROOT_TAGS = ("html", "body")
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that delimit text blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements and ARIA roles that mark non-article content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words in a class or id that usually indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe widget""".split()
)
# Words that mark a header as part of the article.
_ARTICLE_WORDS = frozenset("article content entry post story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
        |<(?P<unread>{_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unread)\s*>|\Z)
        |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
        |<[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_to_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode


class ElementKind(IntEnum):
    """An element's classification, based on its markup.

    FURNITURE is boilerplate. SUSPECT looks like boilerplate, but might be a wrapper around the whole page.
    """

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    SUSPECT = auto()
    FURNITURE = auto()


_KIND_BY_VALUE = {kind.value: kind for kind in ElementKind}

# Templates repeat their start tags, so results for short tags are kept in a bounded cache.
_MAX_CACHED_TAG_LENGTH = 200
_TAG_CACHE_SIZE = 4096
_tag_cache: dict[tuple[str, str], tuple[ElementKind, bytes]] = {}


class Element(NamedTuple):
    """A parsed HTML element.

    `parent` and `block` (the nearest block-level ancestor or the element itself) are indices into `Page.elements`.
    `slot` is a checksum of the tag and class path from the root, which is stable across pages that share a template.
    """

    tag: str
    kind: ElementKind
    parent: int
    block: int
    slot: int


class Block(NamedTuple):
    text: str
    element: int
    link_share: float


# Constructors that take all fields as one tuple, at half the cost of the default ones.
_element = partial(tuple.__new__, Element)
_block = partial(tuple.__new__, Block)


@dataclass(frozen=True)
class Page:
    """A parsed page: its elements in start-tag order after a synthetic root, and its non-empty blocks in page order."""

    elements: list[Element]
    blocks: list[Block]

    def holders(self) -> list[Element]:
        """Return the element containing each block."""
        return [self.elements[block.element] for block in self.blocks]

    def to_bytes(self) -> bytes:
        """Serialize and compress the page for a shuffle. Indices are delta-encoded, since deltas repeat in lists."""
        elements = [
            (e.tag, e.kind, e.slot, i - e.block, i - e.parent)
            for i, e in enumerate(self.elements)
        ]
        deltas = [
            current - previous
            for previous, current in pairwise(
                [0, *(block.element for block in self.blocks)]
            )
        ]
        metadata = _to_json(
            [elements, deltas, [block.link_share for block in self.blocks]]
        )
        lines = "".join(f"\n{block.text}" for block in self.blocks)
        compressor = compressobj()
        # Metadata and text use different characters, so each gets its own Huffman code.
        header = compressor.compress(metadata.encode()) + compressor.flush(Z_BLOCK)
        return header + compressor.compress(lines.encode()) + compressor.flush()


class DecompressedPage:
    """The decompressed output of `Page.to_bytes`, whose blocks can be read without building a full `Page`."""

    def __init__(self, compressed: bytes):
        metadata, *self._texts = decompress(compressed).split(b"\n")
        self._elements, deltas, self._link_shares = json.loads(metadata.decode())
        self._holders = list(accumulate(deltas))

    def slots_and_texts(self) -> list[tuple[int, bytes]]:
        """Return the slot and UTF-8 text of each block."""
        return [
            (self._elements[index][2], text)
            for index, text in zip(self._holders, self._texts)
        ]

    def page(self) -> Page:
        elements = [
            _element(
                (tag, _KIND_BY_VALUE[kind], i - parent_delta, i - block_delta, slot)
            )
            for i, (tag, kind, slot, block_delta, parent_delta) in enumerate(
                self._elements
            )
        ]
        return Page(
            elements,
            list(
                map(
                    _block,
                    zip(
                        map(bytes.decode, self._texts), self._holders, self._link_shares
                    ),
                )
            ),
        )


def parse(html: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and trimming and collapsing whitespace in each block."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        start, stop = match.span()
        if start > position:
            parser.text(html[position:start])
        position, (_, is_end_tag, tag, attributes) = stop, match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page([Element("", ElementKind.PLAIN, 0, 0, 0)], [])
        self._elements = self.page.elements
        self._current = 0
        self._open = defaultdict(int)
        self._parts, self._link_chars = [], 0
        self._muted_by = None

    def text(self, text: str) -> None:
        if self._muted_by is None:
            if "&" in text:
                # Truncate numeric references: Python rejects very long integers, and eight digits exceed Unicode.
                text = unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text))
            self._parts.append(text)
            if self._open["a"]:
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._muted_by = None
            while (
                enclosing_tag := self._block_around().tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(enclosing_tag)
        elif tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self._elements[self._current]
        index = len(self._elements)
        kind, path_segment = _tag_cache.get((tag, attributes)) or _describe_element(
            tag, attributes
        )
        block = index if tag in _BLOCK_TAGS else parent.block
        self._elements.append(
            _element(
                (tag, kind, self._current, block, crc32(path_segment, parent.slot))
            )
        )
        self._current = index
        self._open[tag] += 1
        # Skip inline boilerplate, such as a button, here because it has no block of its own to filter out later.
        if (
            tag not in _BLOCK_TAGS
            and kind in (ElementKind.FURNITURE, ElementKind.SUSPECT)
            and self._muted_by is None
        ):
            self._muted_by = index

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            element = self._elements[self._current]
            if element.tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS:
                    break
                self.end_block()
            if self._muted_by == self._current:
                self._muted_by = None
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                break

    def end_block(self) -> None:
        if self._parts:
            text = "".join(self._parts).strip()
            # The ASCII space is the only whitespace character that counts as printable.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            if text:
                element_index = self._elements[self._current].block
                self.page.blocks.append(
                    _block((text, element_index, min(self._link_chars / len(text), 1)))
                )
            self._parts, self._link_chars = [], 0

    def _block_around(self) -> Element:
        return self._elements[self._elements[self._current].block]


def _describe_element(tag: str, attributes: str) -> tuple[ElementKind, bytes]:
    """Return an element's kind and the path segment it contributes to its slot checksum."""
    attribute_map = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = (
        [] if tag in _ROOT_TAGS else _NAME_WORD.findall(attribute_map.get("class", ""))
    )
    description = (
        _classify_element(tag, attribute_map),
        ".".join([tag, *classes]).encode(),
    )
    if len(tag) + len(attributes) <= _MAX_CACHED_TAG_LENGTH:
        if len(_tag_cache) >= _TAG_CACHE_SIZE:
            _tag_cache.clear()
        _tag_cache[tag, attributes] = description
    return description


def _classify_element(tag: str, attributes: dict[str, str]) -> ElementKind:
    if tag in _ROOT_TAGS:
        return ElementKind.PLAIN
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).lower().replace(" ", "")
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return ElementKind.FURNITURE
    if tag == "main" or role == "main":
        return ElementKind.MAIN
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
    }
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return ElementKind.SUSPECT
    if tag == "article" or role == "article":
        return ElementKind.ARTICLE
    is_header = tag == "header" or "header" in words
    return (
        ElementKind.HEADER
        if is_header and words.isdisjoint(_ARTICLE_WORDS)
        else ElementKind.PLAIN
    )
