"""A lenient HTML parser that extracts blocks of visible text along with their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.I)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
# Start tags that implicitly close elements with optional end tags. Any block element also closes <p> and <head>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None

    @property
    def inline(self) -> bool:
        return self.tag in _INLINE_TAGS


class TextFragment(NamedTuple):
    """Decoded text and its innermost element. Fragments with the same ``block`` number form contiguous text."""

    block: int
    element: Element
    text: str


def parse(page: str) -> tuple[list[Element], list[TextFragment]]:
    """Parse a page into its elements (in pre-order from a synthetic root) and text fragments (in document order).

    Unmatched end tags are ignored, and unclosed elements are closed with their parent. Parsing is iterative, so there
    is no limit on nesting depth.
    """
    elements = [Element("", {}, None)]
    stack = elements.copy()
    open_blocks = elements.copy()
    open_tags = Counter()
    fragments, block_id = [], 0

    def close_element(tag: str) -> None:
        while True:
            closed = stack.pop()
            open_tags[closed.tag, open_blocks[-1] if closed.inline else None] -= 1
            if not closed.inline:
                open_blocks.pop()
            if closed.tag == tag:
                return

    for text, is_end_tag, tag, attributes in _tokenize(page):
        if text:
            fragments.append(TextFragment(block_id, stack[-1], _decode(text)))
        if tag == "br":
            fragments.append(TextFragment(block_id, stack[-1], " "))
        if tag in ("", "br"):
            continue
        is_inline = tag in _INLINE_TAGS
        block_id += not is_inline
        if is_end_tag:
            # An inline end tag can only close an element opened within the current block element.
            if open_tags[tag, open_blocks[-1] if is_inline else None]:
                close_element(tag)
        elif tag not in _VOID_TAGS and not _is_self_closing(attributes):
            while not is_inline and (
                (block_tag := open_blocks[-1].tag) in ("p", "head")
                or tag in _IMPLICITLY_CLOSED_BY.get(block_tag, ())
            ):
                close_element(block_tag)
            parsed_attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            elements.append(Element(tag, parsed_attributes, stack[-1]))
            stack.append(elements[-1])
            open_tags[tag, open_blocks[-1] if is_inline else None] += 1
            if not is_inline:
                open_blocks.append(elements[-1])
    return elements, fragments


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag.

    The name is empty for skipped markup such as comments, declarations and raw text elements.
    """
    position = 0
    while markup := _MARKUP.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_ENDS:
            if not slash:
                end_match = _RAW_TEXT_ENDS[tag].search(page, position)
                position = end_match.start() if end_match else len(page)
            tag = ""
        yield text, bool(slash), tag, attributes
    yield page[position:], False, "", ""


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _decode(text: str) -> str:
    """Unescape character references, truncating long numeric ones to stay within Python's int conversion limit."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
