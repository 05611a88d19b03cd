"""Single-pass HTML parser that extracts text blocks and hashed subtrees and tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import xxhash

# Page zones inferred from the markup alone. FURNITURE marks boilerplate.
UNMARKED = "unmarked"
MAIN = "main"
ARTICLE = "article"
FORM = "form"
FURNITURE = "furniture"

# Matches comments, non-content elements, tags and declarations. An unclosed construct
# consumes the rest of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Tag categories: elements treated as void, block-level elements, boilerplate elements, and elements whose
# end tag may be omitted before the listed start tags.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Classes, ids and roles that commonly mark boilerplate. Names with a state suffix, such as "comments-open",
# are excluded because they describe the page rather than the element itself.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?!.*[-_](?:closed|disabled|enabled|free|open)$)"
    r"(?:(?:site|page|main|top|left|right|user|reader|post|article|inline)[-_]?)?"
    r"(?:ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share"
    r"|sidebar|sponsored|subscribe)"
    r"s?(?:[-_].*|area|banner|bar|box|container|list|notice|section|slot)?"
)
_HEADER_NAMES = frozenset({"header", "site-header", "page-header"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_MENU_LINK_DENSITY = 0.7


class Block(NamedTuple):
    """A block of text. ``is_menu`` is true for non-heading blocks with high link density."""

    text: str
    zone: str
    is_menu: bool
    is_heading: bool


class Subtree(NamedTuple):
    """An element spanning the blocks in ``[first, end)``. Its digest covers tags and text, but not attributes."""

    digest: int
    first: int
    end: int


class _Element(NamedTuple):
    name: str
    zone: str
    block_depth: int
    first_block: int
    first_part: int


def digest(parts: list[str]) -> int:
    """Hash a list of strings to an integer that fits in a Spark long."""
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode()) >> 1


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    attr_values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
    ):
        return FURNITURE
    if tag == "main" or attr_values.get("role") == "main":
        return MAIN
    # Ignore heading ids, which are usually slugs of the heading text.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    names = [
        token
        for key in keys
        if key in attr_values
        for token in attr_values[key].split()
    ]
    is_page_header = parent_zone != ARTICLE and not _HEADER_NAMES.isdisjoint(
        [tag, *names]
    )
    if (
        parent_zone == FURNITURE
        or is_page_header
        or any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, names))
    ):
        return FURNITURE
    if tag == "article" or attr_values.get("itemprop") == "articlebody":
        return ARTICLE
    return FORM if tag == "form" else parent_zone


class Page:
    """A parsed page, with text ``blocks`` in document order and ``subtrees`` for all block elements containing text.

    ``articles`` is the subset of subtrees rooted at an ``article`` element.
    """

    def __init__(self, markup: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self.articles: list[Subtree] = []
        self._open = [_Element("", UNMARKED, 0, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        # The texts and child digests of the open elements, outermost first.
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        tokens = _MARKUP_PATTERN.split(markup)
        self._text = [html.unescape(tokens[0].removeprefix("\ufeff"))]
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            current = self._open[-1]
            if text and (
                current.zone != FURNITURE
                or self._open[current.block_depth].zone == FURNITURE
            ):
                self._text.append(html.unescape(text))
                if self._in_link:
                    self._linked += len(" ".join(self._text[-1].split())) + 1
        self._end_block()
        self._close_down_to(1)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].name, ()
            ):
                self._close_down_to(self._open[-1].block_depth)
        elif tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            parent, depth = self._open[-1], len(self._open)
            zone = _classify_zone(tag, attributes, parent.zone)
            block_depth = depth if tag in _BLOCK_TAGS else parent.block_depth
            self._depths[tag].append(depth)
            self._open.append(
                _Element(tag, zone, block_depth, len(self.blocks), len(self._parts))
            )

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_down_to(depths[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[self._open[-1].block_depth]
            is_heading = element.name in _HEADING_TAGS
            is_menu = self._linked >= _MENU_LINK_DENSITY * len(text) and not is_heading
            self.blocks.append(Block(text, element.zone, is_menu, is_heading))
            self._parts.append(text)
        self._text, self._linked, self._in_link = [], 0, False

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].name in _BLOCK_TAGS:
                self._end_block()
            tag, _, _, first_block, first_part = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS and first_block < len(self.blocks):
                subtree = Subtree(
                    digest([tag, *self._parts[first_part:]]),
                    first_block,
                    len(self.blocks),
                )
                self.subtrees.append(subtree)
                if tag == "article":
                    self.articles.append(subtree)
                self._parts[first_part:] = [f" {subtree.digest}"]
