"""A lenient HTML parser that keeps only what layout analysis needs: blocks, text and links.

Crawled pages are often truncated or malformed. The standard library's parser fails on some of them
and takes quadratic time on others; this parser accepts any input and runs in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape

# Block-level elements. All other elements are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void or no-op elements, raw text elements (whose content is not markup), and elements that are
# skipped because their content is not readable text.
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that prevent the close).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "li": (["li"], ["menu", "ol", "ul"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Node:
    """A block element or, if the tag is empty, a run of ``text`` between block boundaries."""

    def __init__(self, tag: str, parent: Node | None, attributes: dict[str, str]):
        self.tag = tag
        self.parent = parent
        self.attributes = attributes
        self.children: list[Node] = []
        self.text = ""
        self.links = self.link_chars = 0
        if parent:
            parent.children.append(self)

    def walk(self) -> list[Node]:
        """Return this node and its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack += reversed(nodes[-1].children)
        return nodes

    def path(self) -> list[Node]:
        """Return this node and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_style
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = self._block = Node("body", None, {})
        # Stack of open elements: (tag, enclosing block, whether the content is skipped).
        self._open: list[tuple[str, Node, bool]] = [("body", self.body, False)]
        self._depths: dict[str, list[int]] = {}
        self._run: list[str] = []
        self._links = self._link_chars = 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, enclosing_block, _ = self._open.pop()
            self._depths[tag].pop()
            if enclosing_block is not self._block:
                self.end_run()
                self._block = enclosing_block

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS and (paragraph_depths := self._depths.get("p")):
            if self._open[paragraph_depths[-1]][2] == self._open[-1][2]:
                self._close_from(paragraph_depths[-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            text_node = Node("", self._block, {})
            text_node.text, text_node.links = text, self._links
            text_node.link_chars = min(self._link_chars, len(text))
        self._run, self._links, self._link_chars = [], 0, 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _EMPTY_TAGS:
            if tag in ("br", "hr") and not self._open[-1][2]:
                self.end_run()
            return
        self._end_implied(tag)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_skipped = (
            self._open[-1][2]
            or tag in _SKIPPED_TAGS
            or bool(raw_attrs and _is_hidden(attributes))
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, self._block, is_skipped))
        if tag in BLOCK_TAGS and not is_skipped:
            self.end_run()
            self._block = Node(tag, self._block, attributes)
        self._links += tag == "a"

    def end_tag(self, tag: str) -> None:
        if self._depths.get(tag):
            self._close_from(self._depths[tag][-1])
        elif tag in HEADING_TAGS and (depth := self._innermost(HEADING_TAGS)):
            self._close_from(depth)

    def add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._run.append(text)
            if self._depths.get("a"):
                self._link_chars += len(text.strip())


def parse(html: str) -> Node:
    """Parse a page and return its body node. Tags may be unclosed, unmatched or nested to any depth."""
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        slash, tag, raw_attrs = match.groups("")
        tag = tag.lower()
        if slash:
            builder.end_tag(tag)
        elif raw_attrs.endswith("/") and (
            tag in _RAW_TEXT_END_PATTERNS or tag in _SKIPPED_TAGS
        ):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            builder.start_tag(tag, raw_attrs)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.body
