"""Extract raw text from the weather history site's HTML.

Spark's XML functions reject ordinary HTML, and a regex cannot match on an ancestor path, so this step
runs in Python on Arrow batches. It only extracts text; trimming and casting stay in Spark. A single
regex tokenises each page, several times faster than ``html.parser``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from html import unescape
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Selector paths to the data: child selectors from <body> for days, descendant selectors for links.
DAY_PATH = ("div.main.clearfix", "div.main_left.inleft", "div.tian_three", "ul", "li")
LINK_PATH = ("div.tablebox", "table", "tr", "td", "li", "a")
# Results use several times more memory as Python objects than in Arrow, so convert them in small batches.
_PAGES_PER_BATCH = 64

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?:
        <(div)(?=[\s/>])({_ATTRIBUTES_PATTERN})>([^<]*)</div>       # a whole plain cell, by far the commonest markup
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        .*?(?:</\4(?=[\s/>])[^>]*>|\Z)                      # an element whose content is not markup
      | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>               # any other tag
      | <!(?=--).*?(?:--!?>|\Z) | <[a-z!?/][^>]*>? | \A     # a comment, a declaration, or the start
    )((?:[^<]+|<(?![a-z!?/]))*+)                            # the text that follows""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Tag groups from the tree-construction rules of the HTML standard.
_DOCUMENT_TAGS = {"html", "head", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_CELL_TAGS = {"td", "th"}
_TABLE_PART_TAGS = _TABLE_SECTION_TAGS | _CELL_TAGS | {"tr", "caption"}
_SCOPE_TAGS = _CELL_TAGS | {"table", "caption", "object"}
_BLOCK_TAGS = _TABLE_PART_TAGS | set(
    "address article aside blockquote center dd details div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _BLOCK_TAGS - {"address", "div", "p"}),
    "a": ({"a"}, _BLOCK_TAGS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, {"table"})),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS, {"table"})),
}
# Maps an end tag to its scope boundaries. For inline tags, every block tag is a boundary.
_END_TAG_BOUNDARIES = {
    **dict.fromkeys(_BLOCK_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_PART_TAGS | {"table"}, {"table"}),
    "li": _SCOPE_TAGS | {"ul", "ol"},
}


class Element:
    """An HTML element with a tag, unparsed attributes and children (elements, raw text, or None for a comment)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = "", text: str = ""):
        self.tag = tag
        self.attributes = attributes
        self.children = [text] if text else []

    def elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def descendants(self) -> Iterator[Element | str | None]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            if isinstance(node, Element):
                stack.extend(reversed(node.children))

    def attribute(self, attribute_name: str) -> str | None:
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if name.lower() == attribute_name:
                return unescape("".join(value_groups))
        return None

    def matches(self, selector: str) -> bool:
        tag, *classes = selector.split(".")
        return self.tag == tag and all(
            name in (self.attribute("class") or "").split() for name in classes
        )


def extract_day_cells(body: Column) -> Column:
    """Extract the text of each cell for every day listed on a monthly page."""
    return _apply_page_extractor(find_days, body)


def extract_link_parts(body: Column) -> Column:
    """Extract the text and ``href`` of every area link on an index page."""
    return _apply_page_extractor(find_links, body)


def _apply_page_extractor(extractor: Callable[[str], list], body: Column) -> Column:
    # Pickle this module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def extract_batch(pages: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.list_(pa.string()))
        results = (
            extractor((page.as_py() or b"").decode(errors="replace")) for page in pages
        )
        chunks = [
            pa.array(batch, arrow_type) for batch in batched(results, _PAGES_PER_BATCH)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Pass pages as binary, since a page truncated mid-character is not valid UTF-8.
    return arrow_udf(extract_batch, "array<array<string>>")(body.cast("binary"))


def find_days(page: str) -> list[list[str | None]]:
    """Return each day's cells: the first direct text node of each child element, or None if it is not a ``div``."""
    matched = [_parse_html(page)]
    for selector in DAY_PATH:
        matched = [
            child
            for parent in matched
            for child in parent.elements()
            if child.matches(selector)
        ]
    return [
        [
            _first_text(cell.children) if cell.tag == "div" else None
            for cell in day.elements()
        ]
        for day in matched
    ]


def find_links(page: str) -> list[list[str | None]]:
    """Return ``[text, href]`` for each area link, where the text is its first text node at any depth."""
    links = []
    stack = [(_parse_html(page), 0)]
    while stack:
        element, selector_index = stack.pop()
        if element.matches(LINK_PATH[selector_index]):
            if selector_index + 1 < len(LINK_PATH):
                selector_index += 1
            else:
                links.append(
                    [_first_text(element.descendants()), element.attribute("href")]
                )
        stack.extend((child, selector_index) for child in reversed(element.elements()))
    return links


def _first_text(nodes: Iterable) -> str | None:
    for node in nodes:
        if isinstance(node, str):
            return unescape(node)
    return None


def _parse_html(page: str) -> Element:
    """Parse a page and return its body element, recovering from unclosed and unmatched tags as browsers do."""
    stack = [Element("body")]
    for (
        cell_tag,
        cell_attributes,
        cell_text,
        raw_text_tag,
        end_slash,
        tag,
        attributes,
        text,
    ) in _TOKEN_PATTERN.findall(page):
        if cell_tag:
            _close_element(stack, ("p",), _BLOCK_TAGS)
            stack[-1].children.append(Element("div", cell_attributes, cell_text))
        elif not tag:
            stack[-1].children.append(
                Element(raw_text_tag.lower()) if raw_text_tag else None
            )
        elif (tag := tag.lower()) in _DOCUMENT_TAGS:
            pass
        elif end_slash:
            _close_element(stack, (tag,), _END_TAG_BOUNDARIES.get(tag, _BLOCK_TAGS))
        else:
            _open(stack, tag, attributes)
        if text:
            siblings = stack[-1].children
            siblings.append(
                siblings.pop() + text
                if siblings and isinstance(siblings[-1], str)
                else text
            )
    return stack[0]


def _open(stack: list[Element], tag: str, attributes: str) -> None:
    if tag in _TABLE_PART_TAGS and not any(element.tag == "table" for element in stack):
        return
    if tag in _IMPLIED_END_TAGS:
        _close_element(stack, *_IMPLIED_END_TAGS[tag])
    if tag in _BLOCK_TAGS:
        _close_element(stack, ("p",), _BLOCK_TAGS)
    if tag in _CELL_TAGS and stack[-1].tag != "tr":
        _open(stack, "tr", "")
    element = Element(tag, attributes)
    stack[-1].children.append(element)
    if tag not in _VOID_TAGS:
        stack.append(element)


def _close_element(
    stack: list[Element], tags: Collection[str], boundary_tags: Collection[str]
) -> None:
    """Close the innermost open element matching ``tags``, unless one of ``boundary_tags`` is open inside it."""
    depth = len(stack) - 1
    while depth and stack[depth].tag not in tags:
        if stack[depth].tag in boundary_tags:
            return
        depth -= 1
    if depth:
        del stack[depth:]
