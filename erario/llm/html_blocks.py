"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python limits the digits in an int conversion. Eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
MAX_CACHED_TAG_LENGTH = 256

# Standard HTML element names, grouped by layout role.
TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
CONTAINER_TAGS = set(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main
    menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
NO_CONTENT_TAGS = set(
    "area base body col embed head html img input link meta source wbr".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open block elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Boilerplate indicators: element names and ARIA roles, followed by id and class keywords.
BOILERPLATE_ELEMENTS = set(
    """alert aside banner button complementary contentinfo dialog footer menu nav navigation search
    select svg template""".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer menu modal nav navbar navigation newsletter notice pagination popup promo
    related share sidebar social sponsor sponsored subscribe widget""".split()
)


@dataclass(frozen=True, slots=True)
class Tag:
    """A parsed start tag. ``label`` is its style signature: name, id and classes without digits."""

    name: str
    label: bytes
    is_block: bool
    is_article: bool
    is_main: bool
    is_header: bool
    is_furniture: bool
    # Likely boilerplate: a form or a keyword match, though either may also wrap the whole page.
    is_suspect: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``path`` is a hash of the labels from the root to this element."""

    tag: Tag
    parent: "Element | None"
    path: int
    seen_labels: dict[bytes, int] = field(default_factory=dict)


@dataclass(frozen=True, slots=True)
class Block:
    """The text between block tags, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    is_link: bool


def _parse_tag(name: str, attribute_text: str) -> Tag:
    attrs = {
        key: "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    tokens = re.findall("[a-z]+", f"{attrs.get('id', '')} {attrs.get('class', '')}")
    roles = {name, attrs.get("role")}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return Tag(
        name,
        label=" ".join([name, *tokens]).encode(),
        is_block=name in TEXT_BLOCK_TAGS or name in CONTAINER_TAGS,
        is_article="article" in roles or attrs.get("itemprop") == "articlebody",
        is_main="main" in roles,
        is_header=not {"header", "masthead"}.isdisjoint([name, *tokens]),
        is_furniture=is_hidden or not BOILERPLATE_ELEMENTS.isdisjoint(roles),
        is_suspect=name == "form" or not BOILERPLATE_KEYWORDS.isdisjoint(tokens),
    )


_parse_tag_cached = lru_cache(maxsize=1 << 12)(_parse_tag)


class Page:
    """A page's block ``elements`` and text ``blocks`` in document order, parsed in linear time."""

    def __init__(self, html: str):
        self.elements = [Element(_parse_tag("body", ""), None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: list[Tag] = []
        self._n_open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._linked = self._muted = 0

        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, name, attributes, text in zip(
            *(parts[offset::5] for offset in (2, 3, 4, 5))
        ):
            if slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(
                text := unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            )
            if self._n_open.get("a"):
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, 3 * self._linked > 2 * len(text))
                )
            self._pieces, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in ("br", "hr"):
            self._add_text(" ")
            return
        if name in NO_CONTENT_TAGS:
            return
        parse = (
            _parse_tag_cached
            if len(name) + len(attributes) <= MAX_CACHED_TAG_LENGTH
            else _parse_tag
        )
        tag = parse(name, "" if name == "a" else attributes)
        if attributes.endswith("/") and not tag.is_block and name != "a":
            return
        if tag.is_block:
            while (
                open_name := self._current.tag.name
            ) == "p" or open_name in IMPLIED_END_TAGS.get(name, ()):
                self._end(open_name)
            self._end_block()
            parent, ordinal = self._current, 0
            # Same-label sibling containers are distinguished by position; text blocks share a path.
            if name in CONTAINER_TAGS:
                ordinal = parent.seen_labels[tag.label] = (
                    parent.seen_labels.get(tag.label, 0) + 1
                )
            self._current = Element(
                tag, parent, xxh3_64_intdigest(tag.label, parent.path ^ ordinal)
            )
            self.elements.append(self._current)
        else:
            self._muted += tag.is_furniture
        self._open.append(tag)
        self._n_open[name] = self._n_open.get(name, 0) + 1

    def _end(self, name: str) -> None:
        if not self._n_open.get(name):
            if name in ("p", "br"):
                self._add_text(" ")
            return
        while True:
            tag = self._open.pop()
            self._n_open[tag.name] -= 1
            if tag.is_block:
                self._end_block()
                self._current = self._current.parent
            else:
                self._muted -= tag.is_furniture
            if tag.name == name:
                return

    def article_blocks(self) -> list[Block]:
        """Return the main content blocks, using only this page's markup to remove boilerplate."""
        n_chars = dict.fromkeys(self.elements, 0)
        has_h1_or_main = set()
        for block in self.blocks:
            n_chars[block.element] += len(block.text)
        for element in self.elements[:0:-1]:
            n_chars[element.parent] += n_chars[element]
            if (
                element in has_h1_or_main
                or element.tag.name == "h1"
                or element.tag.is_main
            ):
                has_h1_or_main |= {element, element.parent}

        boilerplate = set()
        in_article = set()
        in_main = set()
        for element in self.elements[1:]:
            tag, parent = element.tag, element.parent
            wraps_page = (
                element in has_h1_or_main
                and 2 * n_chars[element] > n_chars[self.elements[0]]
            )
            is_page_header = (
                tag.is_header and parent not in in_article and parent not in in_main
            )
            is_likely_boilerplate = (
                tag.is_suspect or is_page_header
            ) and not wraps_page
            if parent in boilerplate or tag.is_furniture or is_likely_boilerplate:
                boilerplate.add(element)
            if tag.is_article or parent in in_article:
                in_article.add(element)
            if tag.is_main or parent in in_main:
                in_main.add(element)

        blocks = [block for block in self.blocks if block.element not in boilerplate]
        article = [block for block in blocks if block.element in in_article]
        # An article that contains only links is a teaser for another page.
        if not all(block.is_link for block in article):
            return article
        main = [block for block in blocks if block.element in in_main]
        return [block for block in main or blocks if not block.is_link]
