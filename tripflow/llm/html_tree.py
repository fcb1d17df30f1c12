"""Parse HTML into a tree of block elements with visible text blocks as leaves. Accepts any string as input."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_NODE = "#text"

# HTML tags grouped by layout behavior. All other tags are inline and do not split a text block.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr input label legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements implicitly closed by each start tag. Every block tag except a form control also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_FORM_CONTROL_TAGS = frozenset("button input label".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?/]))*+)
    (?: <(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>?
            ((?:[^<]++|<(?!/\2[\s/>]))*+)(?:<[^>]*+>?)?
      | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[^>]*+>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits, and no valid code point needs more than seven.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass
class Page:
    """Nodes in document order, stored as parallel lists. Node 0 is the root; only ``TEXT_NODE`` nodes have text.

    A text node inherits the attributes of the inline element that wraps all of its text, if there is one.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: list[str] = field(default_factory=lambda: [""])
    linked_chars: list[int] = field(default_factory=lambda: [0])
    title: str = ""
    anchors: list[str] = field(default_factory=list)

    def blocks(self) -> list[str]:
        """Return the visible text blocks in document order."""
        return [text for text in self.texts if text]

    def links(self) -> list[str]:
        """Return the href of each link, without resolving relative URLs."""
        return [
            attrs["href"]
            for attrs in map(parse_attributes, self.anchors)
            if "href" in attrs
        ]


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): _decode_char_refs(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(attributes)
        )
    }


def parse_page(html: str) -> Page:
    """Parse HTML into a tree in a single pass, recovering from missing and unmatched end tags.

    Scripts, styles, comments and hidden elements are skipped. Character references are decoded once, and
    whitespace within a block is collapsed. A single ``<br>`` becomes a space, and two in a row end the block.
    """
    builder = _TreeBuilder()
    for text, raw_tag, raw_text, slash, tag, attributes in _TOKEN.findall(
        html.removeprefix("\ufeff")
    ):
        if text:
            builder.add_text(text)
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif raw_tag.lower() == "title" and not builder.page.title:
            builder.page.title = " ".join(_decode_char_refs(raw_text).split())
    builder.end_block()
    return builder.page


def _decode_char_refs(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        # Stack of open elements as (tag, node index). The index is None for hidden elements and their descendants.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = self._after_break = self._has_text = False
        self._wrapper_tag = self._wrapper_attributes = ""

    def add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(text := _decode_char_refs(text))
            if not text.isspace():
                self._has_text, self._after_break = True, False
                self._linked_chars += len(text.strip()) if self._in_link else 0
                if not self._wrapper_tag:
                    self._wrapper_attributes = ""

    def start(self, tag: str, attributes: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        is_block = tag in _BLOCK_TAGS or ("-" in tag and self._open[-1][0] != "p")
        if is_block and tag not in _FORM_CONTROL_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if (
            self._open[-1][1] is None
            or tag in _IGNORED_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            if not attributes.endswith("/"):
                self._push(tag, None)
        elif is_block:
            self.end_block()
            self._push(tag, self._add_node(tag, attributes, "", 0))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self.page.anchors.append(attributes)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif attributes and not (
            self._has_text or self._wrapper_tag or tag in _VOID_TAGS
        ):
            self._wrapper_tag, self._wrapper_attributes = tag, attributes

    def end(self, tag: str) -> None:
        if tag == self._wrapper_tag:
            self._wrapper_tag = ""
        if tag == "a":
            self._in_link = False
        if tag in _HEADING_TAGS and self._open[-1][0] in _HEADING_TAGS:
            self._close()
        elif self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._pieces and self._open[-1][1] is not None:
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(
                    TEXT_NODE,
                    self._wrapper_attributes,
                    text,
                    min(self._linked_chars, len(text)),
                )
            self._pieces, self._linked_chars, self._has_text, self._wrapper_tag = (
                [],
                0,
                False,
                "",
            )

    def _push(self, tag: str, node: int | None) -> None:
        if tag not in _VOID_TAGS:
            self._open.append((tag, node))
            self._open_tags[tag] += 1

    def _close(self) -> str:
        self.end_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _add_node(self, tag: str, attributes: str, text: str, linked_chars: int) -> int:
        page = self.page
        page.parents.append(self._open[-1][1])
        page.depths.append(len(self._open))
        page.tags.append(tag)
        page.attributes.append(attributes)
        page.texts.append(text)
        page.linked_chars.append(linked_chars)
        return len(page.tags) - 1


def _is_hidden(attributes: str) -> bool:
    if not _HIDDEN_HINT.search(attributes):
        return False
    attrs = parse_attributes(attributes)
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
