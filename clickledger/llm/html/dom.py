"""Parse HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s
    samp small span strike strong sub sup time tt u var html head body""".split()
)
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
CONTROL_TAGS = set("button input label select textarea".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. `p` is omitted because every block element closes it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing an integer with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element, or a `text` block with an empty `tag`. Its subtree spans from its index to `end` (exclusive)."""

    tag: str
    parent: int
    depth: int
    end: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order under a single root, recovering from unclosed and unmatched tags.

    Character references are decoded, and whitespace within each block is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", (html or "").removeprefix("\ufeff")))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("root", parent=0, depth=0, end=1)]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = None
        self._hidden_tag = None
        self._hidden_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden_tag and self._stays_hidden_at(tag):
            self._hidden_tags[tag] += 1
            return
        self._hidden_tag = None
        attributes = dict(attrs)
        parent = self.nodes[self._open[-1]]
        parent.controls += tag in CONTROL_TAGS
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in UNRENDERED_TAGS or (
            is_hidden and tag not in VOID and tag not in ("html", "body")
        ):
            self._hidden_tag, self._hidden_tags = tag, Counter([tag])
        elif tag in INLINE_TAGS or tag in VOID:
            parent.inline_tags += 1
            if tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)
        else:
            self._open_element(
                tag,
                " ".join(
                    attributes.get(name) or "" for name in ("class", "id", "role")
                ),
            )

    def handle_endtag(self, tag: str) -> None:
        if self._hidden_tag and self._hidden_tags[tag]:
            self._hidden_tags[tag] -= 1
            self._hidden_tag = (
                self._hidden_tag if self._hidden_tags[self._hidden_tag] else None
            )
        elif self._open_tags[tag]:
            self._hidden_tag = None
            self._end_block()
            while self._close_element() != tag:
                pass
        elif tag == "a":
            self._link_depth = None
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._hidden_tag:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._close_element()

    def _stays_hidden_at(self, tag: str) -> bool:
        """Return whether a start tag is nested in the hidden element rather than implicitly closing it."""
        if self._hidden_tag == "p":
            return tag in INLINE_TAGS or tag in VOID or tag in UNRENDERED_TAGS
        is_nested = any(
            self._hidden_tags[container] for container in ("ul", "ol", "dl", "table")
        )
        return is_nested or self._hidden_tag not in _IMPLICITLY_CLOSED_BY.get(tag, ())

    def _open_element(self, tag: str, names: str) -> None:
        self._end_block()
        while (
            innermost := self.nodes[self._open[-1]].tag
        ) == "p" or innermost in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close_element()
        self.nodes.append(
            Node(tag, self._open[-1], len(self._open), end=0, names=names)
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if self._link_depth and self._link_depth > len(self._open):
            self._link_depth = None
        return node.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            position = {
                "parent": self._open[-1],
                "depth": len(self._open),
                "end": len(self.nodes) + 1,
            }
            self.nodes.append(
                Node(
                    "",
                    **position,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0
