"""Parse a possibly malformed HTML page into a tree of block-level elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their effect on text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "p li ul ol dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr th address details "
    "summary hgroup header".split()
)
_BOILERPLATE_TAGS = frozenset(
    "head nav aside footer menu dialog button select label".split()
)
_BLOCK_TAGS = _FLOW_TAGS | frozenset(
    "html head body main article section div td center form fieldset nav aside footer".split()
)
_BLOCK_TAGS |= {"menu", "dialog"}
_CONTAINER_TAGS = ("div", "td", "section")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}
)
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("p", "head"), _BLOCK_TAGS) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS | {"p"}
)

# Keywords in a class, id or role attribute that indicate menus, notices, ads and comments.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d{2,}\b")
# Eight digits already exceed the maximum code point, and Python's int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's `blocks[first:end]`. `role` is a hash of its path from the root."""

    tag: str
    parent: "Element | None"
    first: int
    place: int
    name: str = ""
    hidden: bool = False
    end: int = 0
    branches: bool = False
    has_title: bool = False
    has_main: bool = False
    ordinal: int = 0
    role: int = 0
    furniture: bool = False
    in_header: bool = False
    article: "Element | None" = None
    container: "Element | None" = None

    def role_as(self, ordinal: int) -> int:
        """Return the role this element would have at position `ordinal` among similar elements."""
        return _hash_token(self.parent.role, f"<{self.tag} {self.name} {ordinal}")


@dataclass(slots=True)
class Block:
    """A text block. `token` hashes the text with its element's role, and `prose` counts characters outside links."""

    element: Element
    place: int
    text: str
    prose: int
    token: int = 0

    @property
    def furniture(self) -> bool:
        return self.element.furniture or (
            self.element.in_header and self.element.tag not in HEADING_TAGS
        )


def _parse_name_and_hidden(attributes: str) -> tuple[str, bool]:
    values = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _NUMERIC_SUFFIX_PATTERN.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    name = " ".join(_NAME_WORD_PATTERN.findall(names)).lower()
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return name, bool(hidden)


def _hash_token(role: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(), role) >> 1


def _is_paragraph_wrapper(element: Element) -> bool:
    return (
        element.tag == "div" and not element.name and element.end - element.first == 1
    )


class Page:
    """A parsed page with its `elements` and `blocks` in document order. The first element is an unnamed root."""

    def __init__(self, html: str):
        self.elements = [Element("", None, 0, 0)]
        self.blocks = []
        self._top = self.elements[0]
        self._open = Counter()
        self._runs = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._top:
            self._close()
        self._assign_roles()

    def _add_text(self, text: str) -> None:
        if self._top.tag in _BLOCK_TAGS or self._top.parent is None:
            self._runs.append(
                text := unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            )
            self._linked += len(text) * self._in_link
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            position = len(self.elements) + len(self.blocks)
            self.blocks.append(
                Block(self._top, position, text, max(len(text) - self._linked, 0))
            )
        self._runs, self._linked, self._after_break = [], 0, False

    def _close(self) -> Element:
        element = self._top
        if element.tag in _BLOCK_TAGS or element.parent is None:
            self._end_block()
            self._in_link = False
        element.end, self._top = len(self.blocks), element.parent
        self._open[element.tag] -= 1
        if element.parent:
            element.parent.has_title |= element.has_title or element.tag == "h1"
            element.parent.has_main |= element.has_main or element.tag == "main"
        return element

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._runs.append(" ")
                self._after_break = True
            return
        name, hidden = (
            _parse_name_and_hidden(attributes)
            if attributes and tag not in ("html", "body")
            else ("", False)
        )
        self._in_link |= tag == "a"
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._top.tag, ()):
                self._close()
            self._end_block()
            self._top.branches = True
        elif not (
            hidden
            or tag in _BOILERPLATE_TAGS
            or self._open[tag]
            or _BOILERPLATE_KEYWORDS.intersection(name.split())
        ):
            return
        # Inline elements are added to the tree only so that their text can be excluded.
        position = len(self.elements) + len(self.blocks)
        self._top = Element(
            tag,
            self._top,
            len(self.blocks),
            position,
            name,
            hidden or tag not in _BLOCK_TAGS,
        )
        self.elements.append(self._top)
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag] > 0:
            while self._close().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def _is_furniture(self, element: Element, prose_offsets: list[int]) -> bool:
        if (
            element.hidden
            or element.tag in _BOILERPLATE_TAGS
            or element.parent.furniture
        ):
            return True
        likely_boilerplate = (
            element.tag == "form"
            or _BOILERPLATE_KEYWORDS.intersection(element.name.split())
        )
        has_most_prose = (
            2 * (prose_offsets[element.end] - prose_offsets[element.first])
            > prose_offsets[-1]
        )
        is_article = element.has_title and (has_most_prose or element.tag == "article")
        has_main_content = element.tag == "main" or element.has_main or is_article
        return bool(likely_boilerplate) and not has_main_content

    def _assign_roles(self) -> None:
        """Assign roles by DOM path. Layout containers are also distinguished by their ordinal among similar ones."""
        root = self.elements[0]
        container_counts = Counter()
        prose_offsets = [0]
        root.container = root
        for block in self.blocks:
            prose_offsets.append(prose_offsets[-1] + block.prose)
        wrappers = Counter(
            element.parent
            for element in self.elements
            if _is_paragraph_wrapper(element)
        )
        for element in self.elements[1:]:
            parent = element.parent
            tag = element.tag
            name = element.name
            is_layout = tag in _CONTAINER_TAGS and (
                element.branches or element.end - element.first > 1
            )
            # Treat single-paragraph wrappers that make up most of their parent as one continuous text.
            is_layout &= not (
                _is_paragraph_wrapper(element)
                and wrappers[parent] >= max(2, 0.6 * (parent.end - parent.first))
            )
            if is_layout:
                element.ordinal = container_counts[parent.container, name] = (
                    container_counts[parent.container, name] + 1
                )
            element.role = element.role_as(element.ordinal)
            element.furniture = self._is_furniture(element, prose_offsets)
            element.in_header = (
                parent.in_header or tag == "header" or name.endswith("header")
            )
            element.article = element if tag == "article" else parent.article
            is_flow = tag in _FLOW_TAGS or (
                tag in _CONTAINER_TAGS and not name and not is_layout
            )
            element.container = parent.container if is_flow else element
        for block in self.blocks:
            block.token = _hash_token(block.element.role, f">{block.text}")
