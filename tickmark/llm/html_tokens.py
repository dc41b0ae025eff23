"""Parse HTML, including malformed markup, into an element tree and token list in linear time."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_NODE = "#text"

# Block (line-breaking) elements, void elements (no end tag), and elements not rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|iframe"
# Embedded content is not part of the surrounding text. A block inside it never closes one outside.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<unshown>{_NON_RENDERED_TAGS})(?=[\s/>])
      (?:[^<>]*+(?<=/)> | .*?(?:</(?P=unshown)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that is already outside the Unicode range, and Python raises an error
# when parsing an integer with thousands of digits.
_DECIMAL_ENTITY = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, or a node of decoded text when `name` is `TEXT_NODE`."""

    name: str
    parent: "Element | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    block: str = "body"
    is_shown: bool = True


class Token(NamedTuple):
    """A text node, start tag or end tag, with its offset in the HTML source."""

    start: int
    element: Element


class Page:
    """A parsed page: its visible `tokens` and their `elements` in document order, root first.

    Comments, scripts, styles, hidden elements, embedded objects and unmatched end tags are omitted.
    """

    def __init__(self, html: str):
        self._current = Element("")
        self._open_names = Counter()
        self.elements = [self._current]
        self.tokens: list[Token] = []
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(position, html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._close(markup.start(), markup["name"].lower())
            elif markup["name"]:
                self._open(markup.start(), markup["name"].lower(), markup["attributes"])
        self._add_text(position, html[position:])

    def _add_text(self, start: int, raw_text: str) -> None:
        if raw_text and self._current.is_shown:
            text = (
                unescape(_DECIMAL_ENTITY.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._add(start, Element(TEXT_NODE, self._current, text=text))

    def _add(self, start: int, element: Element) -> None:
        self.elements.append(element)
        self.tokens.append(Token(start, element))

    def _open(self, start: int, name: str, raw_attrs: str) -> None:
        if name in BLOCK_TAGS and name != "br":
            while (
                self._current.block == "p"
                or self._current.block in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._leave(self._current.block)
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        element = Element(
            name,
            self._current,
            attributes,
            block=(
                name
                if name in BLOCK_TAGS or name in _EMBEDDED_TAGS
                else self._current.block
            ),
            is_shown=self._current.is_shown and _is_visible(name, attributes),
        )
        if element.is_shown:
            self._add(start, element)
        if name not in _VOID_TAGS and (
            name in BLOCK_TAGS or not _is_self_closing(raw_attrs)
        ):
            self._current = element
            self._open_names[name] += 1

    def _close(self, start: int, name: str) -> None:
        if self._open_names[name]:
            if (element := self._leave(name)).is_shown:
                self.tokens.append(Token(start, element))
        elif name in ("p", "br"):
            self._open(start, "br", "")

    def _leave(self, name: str) -> Element:
        while True:
            element, self._current = self._current, self._current.parent
            self._open_names[element.name] -= 1
            if element.name == name:
                return element


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    if not raw_attrs.endswith("/"):
        return False
    return not any(
        value.endswith("/") for _, value in _ATTRIBUTE.findall(raw_attrs)[-1:]
    )


def _is_visible(name: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is visible. Assumes scripts unhide a hidden `html` or `body`."""
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    return name in ("html", "body") or not (is_hidden or name in _EMBEDDED_TAGS)
