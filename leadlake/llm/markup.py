"""Parse possibly malformed HTML into a well-formed tree of block elements and text nodes.

Inline elements are merged into the surrounding text. Scripts, styles and comments are dropped.
"""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements beyond this depth are flattened, preserving their text. Boilerplate may nest one level
# deeper so that it can still be filtered out.
MAX_DEPTH = 60

# Prose elements contain body text; layout elements contain other blocks.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADINGS.union(
    "p blockquote pre ul ol li dl dt dd figure figcaption caption address details summary".split()
)
_LAYOUT_TAGS = (
    "div section article main hgroup center table thead tbody tfoot tr td th".split()
)
# Tags that are always boilerplate, and class, id and role keywords that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog search button select label fieldset template svg canvas "
    "object audio video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Any block closes an open paragraph or heading. List and table items also close open siblings.
_CLOSED_BY_ANY_BLOCK = _HEADINGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PROSE_TAGS.union(_LAYOUT_TAGS)

_TOKEN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*[\s"']/>)
        .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or comments-open describe an element's state, not its role.
_DESCRIPTIVE = re.compile(
    r"(?<!\S)(?:(?:has|is|no|with|tag|category)[-_]\S*|\S+-(?:open|closed|enabled|disabled))(?!\S)"
)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Text(NamedTuple):
    """A decoded, whitespace-normalized text node and the number of its characters inside links."""

    value: str
    linked: int


@dataclass(slots=True)
class Element:
    """A block element. ``label`` combines the tag with the words in its class, id and role."""

    tag: str
    label: str
    is_furniture: bool = False
    # Set for forms and elements with boilerplate-like names. Either may also wrap the whole page.
    is_suspect: bool = False
    in_link: bool = False
    children: list["Element | Text"] = field(default_factory=list)


def parse_page(html: str) -> Element:
    """Parse ``html`` into a block tree, inferring missing end tags and ignoring unmatched ones."""
    builder, position = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        builder.add_text(html[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_text()
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body", "body")]
        self._pieces, self._linked = [], 0

    def add_text(self, raw_text: str) -> None:
        if "&#" in raw_text:
            raw_text = _DECIMAL_REFERENCE.sub(r"&#\1", raw_text)
        if raw_text:
            self._pieces.append(unescape(raw_text))
            if self.open[-1].in_link:
                self._linked += len(self._pieces[-1])

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.open[-1].children.append(Text(text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        parent = self.open[-1]
        if tag in ("br", "hr"):
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = _build_element(tag, attributes)
        if tag not in _BLOCK_TAGS:
            # Inside <pre>, classes such as "comment" are only syntax highlighting.
            maybe_boilerplate = element.is_suspect and parent.tag != "pre"
            if not (element.is_furniture or maybe_boilerplate or tag == parent.tag):
                parent.in_link |= tag == "a" and "href" in attributes.lower()
                return
        self.end_text()
        self._imply_ends(tag)
        if (self.open[-1].label, tag) == ("tr header", "th"):
            # This is a table header row, not the site header.
            self.open[-1].is_suspect = False
        depth_limit = MAX_DEPTH + (element.is_furniture or element.is_suspect)
        if len(self.open) < depth_limit and not _SELF_CLOSING.search(attributes):
            element.in_link = self.open[-1].in_link
            self.open[-1].children.append(element)
            self.open.append(element)

    def _imply_ends(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self.open[-1].tag in _CLOSED_BY_ANY_BLOCK:
            self.open.pop()
        for depth in (
            range(len(self.open) - 1, 0, -1) if tag in _IMPLIED_END_TAGS else ()
        ):
            if self.open[depth].tag in ("ul", "ol", "dl", "table"):
                return
            if self.open[depth].tag in _IMPLIED_END_TAGS[tag]:
                del self.open[depth:]

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        elif tag == "a":
            self.open[-1].in_link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.end_text()
                del self.open[depth:]
                return


def _build_element(tag: str, attributes: str) -> Element:
    element = Element(tag, tag, tag in _BOILERPLATE_TAGS, tag == "form")
    if attributes:
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attr_values[name] for name in ("class", "id", "role") if name in attr_values
        )
        words = [
            word.lower() for word in _NAME_PART.findall(_DESCRIPTIVE.sub("", names))
        ]
        element.is_furniture |= "hidden" in attr_values or bool(
            _HIDDEN.search(attr_values.get("style", ""))
        )
        # Skip headings, whose ids are often generated from the heading text.
        if tag not in _HEADINGS:
            element.label = " ".join([tag, *words])
            element.is_suspect |= not _BOILERPLATE_NAMES.isdisjoint(words)
    return element
