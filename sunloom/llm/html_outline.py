"""Parsing of a page's HTML, even if malformed, into text blocks and the hashed subtrees that contain them."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Void elements, and the subset that ends a block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Open elements that each start tag implicitly closes; any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# Elements and roles that identify a page's main content.
_CONTENT_ROLES = frozenset(("article", "main"))
# Tags and class, id or role prefixes that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|global|user|reader|post|article)[-_]?)?"
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|search|"
    r"share|sidebar|social|sponsor\w*|subscribe|widget|(?P<header>header))(?![a-z])",
    re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])""", re.IGNORECASE
)
# Unterminated markup matches to the end of the page instead of failing, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)

# Markup-based block classes, ordered from boilerplate to definite main content.
FURNITURE, UNMARKED, IN_MAIN, IN_ARTICLE = range(4)


class Block(NamedTuple):
    """A text block with its markup-based class and whether it contains only links."""

    text: str
    marking: int
    is_links: bool


class Subtree(NamedTuple):
    """An element spanning blocks ``start`` to ``end`` (exclusive). The digest covers its tags and text."""

    digest: int
    start: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int = 0
    marking: int = UNMARKED
    is_furniture: bool = False
    in_header: bool = False
    may_wrap: frozenset[str] = _CONTENT_ROLES
    content: list[str] = field(default_factory=list)

    @property
    def text_marking(self) -> int:
        return FURNITURE if self.is_furniture or self.in_header else self.marking


class Outline:
    """The parsed ``blocks`` and ``subtrees`` of a page, excluding scripts, styles and inline boilerplate."""

    def __init__(self, page: str | None):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._pieces = []
        self._marking = UNMARKED
        self._in_link = False
        self._has_plain_text = False

        page = (page or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        position = 0
        for markup in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(page[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()

    @property
    def content_digest(self) -> int:
        """Hash of the page's content, identical for pages that differ only in boilerplate."""
        return _digest(
            block.text for block in self.blocks if block.marking != FURNITURE
        )

    def _add_text(self, text: str) -> None:
        if text and (
            self._open[-1].tag in _BLOCK_TAGS
            or self._open[-1].text_marking != FURNITURE
        ):
            self._marking = self._open[-1].text_marking
            self._pieces.append(_decode_entities(text))
            self._has_plain_text |= not self._in_link and any(map(str.isalnum, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        self._in_link |= tag == "a"
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _BLOCK_TAGS):
            return
        while tag in _BLOCK_TAGS and self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        parent = self._open[-1]
        inherited = (
            parent.marking,
            parent.is_furniture,
            parent.in_header,
            parent.may_wrap,
        )
        element = _Element(tag, len(self.blocks), *inherited)
        if element.may_wrap:
            _classify_element(element, attributes)
        if tag in _BLOCK_TAGS or element.is_furniture or element.in_header:
            self._open.append(element)
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self._n_open[tag]:
            while self._close() != tag:
                pass

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_link_only = not self._has_plain_text and any(map(str.isalnum, text))
            self.blocks.append(Block(text, self._marking, is_link_only))
            self._open[-1].content.append(text)
        self._pieces, self._has_plain_text = [], False

    def _close(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.content:
            digest = _digest([element.tag, *element.content])
            self.subtrees.append(Subtree(digest, element.first_block, len(self.blocks)))
            self._open[-1].content.append(f"\t{digest}")
        return element.tag


def _classify_element(element: _Element, attributes: str) -> None:
    """Classify an element in place from its tag and attributes. Article headings are kept even inside a header.

    Some sites wrap the whole page in a form or in a class such as "sidebar-left", so ``main`` counts as content
    inside either. An ``article`` counts inside a form, but under such a class it may be a comment or a teaser.
    """
    parsed_attrs = {
        name.lower(): "".join(value).lower()
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = _HIDDEN_PATTERN.match(attributes) or "display:none" in parsed_attrs.pop(
        "style", ""
    ).replace(" ", "")
    boilerplate_match = (
        None
        if element.tag in ("html", "body", "main")
        else _BOILERPLATE_NAME_PATTERN.search(" ".join(parsed_attrs.values()))
    )
    roles = element.may_wrap & {element.tag, parsed_attrs.get("role")}
    if element.tag == "header" or (boilerplate_match and boilerplate_match["header"]):
        element.in_header = True
    elif is_hidden or element.tag in _BOILERPLATE_TAGS:
        element.is_furniture, element.may_wrap = True, frozenset()
    elif boilerplate_match:
        element.is_furniture, element.may_wrap = True, frozenset(("main",))
    elif element.tag == "form":
        element.is_furniture = True
    elif roles:
        element.marking = (
            IN_ARTICLE if "article" in roles else max(element.marking, IN_MAIN)
        )
        element.is_furniture = element.in_header = False
        element.may_wrap = _CONTENT_ROLES
    if element.tag in _HEADING_TAGS and element.marking != UNMARKED:
        element.in_header = False


def _digest(lines: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(lines)) - 2**63


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first replacing invalid numeric ones that could exceed Python's integer digit limit."""
    return (
        html.unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
