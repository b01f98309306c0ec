"""Split an HTML page into text blocks annotated with roles inferred from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntFlag
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag categories: block-level, grouping (within a text), void, and ignored (no body text).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote dl figure li ol table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply responses share side sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
_STORY_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# A class such as has-sidebar or tag-cookies describes the content and not the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate numeric references: eight digits already exceed Unicode, and thousands make int() fail.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(IntFlag):
    """Semantic roles inferred from an element's markup. ``FURNITURE`` denotes boilerplate."""

    NONE = 0
    ARTICLE = 1
    STORY = 2
    MAIN = 4
    HEADER = 8
    FURNITURE = 16


@dataclass(eq=False)
class Element:
    """A block-level element. ``marks`` holds its own roles and ``within`` adds inherited ones.
    ``flow`` is the nearest ancestor that is not a grouping element (e.g. list, table, blockquote).
    """

    tag: str
    parent: "Element | None"
    marks: Role
    flow: "Element | None" = None
    classes: str | None = None
    within: Role = Role.NONE
    chars: int = 0

    def is_like(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or a sibling with the same tag and classes.

        Siblings without classes match only if they are ``section`` elements.
        """
        is_matching_sibling = (self.tag, self.classes, self.parent) == (
            other.tag,
            other.classes,
            other.parent,
        )
        return self is other or (
            is_matching_sibling and bool(self.classes or self.tag == "section")
        )


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries, with the fraction of it that is link text."""

    text: str
    link_density: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    _propagate_roles(parser.elements)
    return parser.blocks


def _propagate_roles(elements: list[Element]) -> None:
    """Populate ``within`` and the ``chars`` totals. Elements must be in document order."""
    root, content_ancestors = elements[0], set()
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        if element.tag in ("h1", "main") or element in content_ancestors:
            content_ancestors.add(element.parent)
    _inherit_roles(elements)
    if all(e.within & Role.FURNITURE for e in elements if e.tag in ("h1", "main")):
        # A form or layout wrapper around the headline and most of the page isn't boilerplate.
        for element in content_ancestors:
            if element.tag != "header" and 2 * element.chars > root.chars:
                element.marks &= ~(Role.FURNITURE | Role.HEADER)
        _inherit_roles(elements)


def _inherit_roles(elements: list[Element]) -> None:
    for element in elements[1:]:
        element.within = element.parent.within | element.marks
        is_in_article = element.within & (Role.ARTICLE | Role.STORY | Role.MAIN)
        if element.marks & Role.HEADER and not is_in_article:
            element.within |= Role.FURNITURE


def _infer_roles(tag: str, attributes: dict[str, str | None]) -> Role:
    if tag in ("html", "body"):
        return Role.NONE
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    # Use only the class for headings, since their ids are generated from their text.
    names = attributes.get("class") or "" if tag in HEADING_TAGS else names
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }
    roles = Role.HEADER if tag == "header" or "header" in words else Role.NONE
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or _is_hidden(attributes):
        roles |= Role.FURNITURE
    if tag == "article" or "articleBody" in names:
        roles |= Role.ARTICLE
    if words & _STORY_WORDS:
        roles |= Role.STORY
    if tag == "main" or words & _MAIN_WORDS:
        roles |= Role.MAIN
    return roles


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


class _BlockParser(HTMLParser):
    """Collects text blocks. An unclosed link or ignored element ends with its enclosing element."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, Role.NONE)]
        self._current = self.elements[0]
        self._open = Counter()
        self._current.flow = self._current
        self._parts: list[str] = []
        self._link_chars, self._link_owner = 0, None
        self._muted: list[str] = []
        self._is_after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self._muted:
            if tag == self._muted[0] or tag in _BLOCK_TAGS:
                self._muted.append(tag)
        elif tag in _BLOCK_TAGS:
            self._begin(tag, attributes)
        elif tag == "hr" or (tag == "br" and self._is_after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._is_after_break = True
        elif tag in _IGNORED_TAGS or (
            attrs and tag not in _VOID_TAGS and self._is_aside(tag, attributes)
        ):
            self._muted.append(tag)
        elif tag == "a" and "href" in attributes:
            self._link_owner = self._current

    def handle_endtag(self, tag: str) -> None:
        if tag in self._muted:
            while self._muted.pop() != tag:
                pass
        elif self._open[tag]:
            self._muted.clear()
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._link_owner = None
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._parts.append(data)
            self._is_after_break &= data.isspace()
            self._link_chars += len("".join(data.split())) if self._link_owner else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush the buffered text as a block, unless it is blank."""
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, self._current))
            self._current.chars += len(text)
        self._parts, self._link_chars = [], 0

    def _is_aside(self, tag: str, attributes: dict[str, str | None]) -> bool:
        # Syntax-highlighted code in <pre> has spans with class "comment" that aren't boilerplate.
        return not self._open["pre"] and bool(
            _infer_roles(tag, attributes) & Role.FURNITURE
        )

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_block()
        tags_to_close = {"p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ())}
        while self._current.tag in tags_to_close:
            self._end_element()
        parent = self._current
        flow = parent.flow if parent.tag in _GROUPING_TAGS else parent
        self._current = Element(
            tag, parent, _infer_roles(tag, attributes), flow, attributes.get("class")
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end_element(self) -> str:
        self.end_block()
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        if self._link_owner is closed_element:
            self._link_owner = None
        return closed_element.tag
