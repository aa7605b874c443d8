"""Lenient, non-recursive HTML parser that extracts elements and text nodes in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Void elements have no content; block-level elements start a new block of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes. Block tags not listed here close only an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(["dd", "dt"], ("p", "dd", "dt")),
    **dict.fromkeys(["td", "th"], ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
    "br": (),
}
_ROOT_TAGS = ("html", "head", "body")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{99,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` and `block` (nearest block-level ancestor or self) index into the element list."""

    tag: str
    markup: str
    parent: int
    block: int

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.markup)
        }


def parse_html(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Return the elements in document order (root first) and the text nodes as (element index, decoded text) pairs.

    Block boundaries are marked by the separator node `(0, " ")`. Scripts, styles and comments are dropped.
    """
    elements, text_nodes, open_tags, current = (
        [Element("body", "", 0, 0)],
        [],
        Counter(),
        0,
    )

    def close_element(tag: str) -> int:
        index = current
        while True:
            element = elements[index]
            open_tags[element.tag] -= 1
            index = element.parent
            if element.tag == tag:
                return index

    parts = [None] * 4 + _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    for closing, tag, markup, text in zip(
        *(parts[offset::5] for offset in range(1, 5))
    ):
        if tag and (tag := tag.lower()) not in _ROOT_TAGS:
            if is_block := tag in BLOCK_TAGS:
                text_nodes.append((0, " "))
            if open_tags[tag] and (closing or tag == "a"):
                if not is_block and elements[current].block == current:
                    text_nodes.append((0, " "))
                current = close_element(tag)
            if not closing:
                while is_block and (
                    enclosing_tag := elements[elements[current].block].tag
                ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    current = close_element(enclosing_tag)
                if tag not in VOID_TAGS and not (
                    markup.endswith(('"/', "'/", " /")) or markup == "/"
                ):
                    block = len(elements) if is_block else elements[current].block
                    elements.append(Element(tag, markup, current, block))
                    open_tags[tag] += 1
                    current = len(elements) - 1
        if text:
            text_nodes.append(
                (
                    current,
                    (
                        unescape(_OVERLONG_CHAR_REFERENCE.sub("&#xFFFD;", text))
                        if "&" in text
                        else text
                    ),
                )
            )
    return elements, text_nodes
