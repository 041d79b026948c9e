"""Parse HTML pages into simplified DOM trees of block elements and text nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Tag names and keywords in class, id and role attributes that hint at an element's purpose.
CUE_KEYWORDS = {
    "content": "article articlebody content entry main post story text prose body hentry",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip topbar links",
    "header": "header masthead banner logo branding head top",
    "footer": "footer contentinfo copyright colophon legal foot bottom",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending teaser tags",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer paywall notification",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond responses discussion feedback",
    "share": "share sharing social follow",
}
_CUE_BITS = {
    word: 1 << bit
    for bit, words in enumerate(CUE_KEYWORDS.values())
    for word in words.split()
}
CONTENT_CUE = _CUE_BITS["content"]

# Each tag group defines a node kind. Two extra kinds cover text nodes and all other elements.
_TAG_GROUPS = [
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table tbody tr",
    "td th",
    "blockquote pre figure",
]
_TAG_GROUPS += [
    "article",
    "main",
    "section",
    "header",
    "nav aside footer dialog",
    "form",
]
TAG_TO_GROUP = {
    tag: kind for kind, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
TEXT_KIND = len(_TAG_GROUPS)
_OTHER_KIND = len(_TAG_GROUPS) + 1

_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp small
    span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_FORM_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_IGNORED_TAGS = _FORM_CONTROL_TAGS | set(
    "script style title template noscript svg iframe object canvas audio video".split()
)
_CUE_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]
# Maximum number of unclosed inline elements to scan for a matching start tag. Keeps parsing linear on malformed HTML.
_MAX_UNCLOSED_INLINE = 64

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest(NamedTuple):
    """Columnar DOM nodes for a batch of pages, in document order. Node ``i``'s subtree spans ``[i, end[i])``.

    A page's root is its own parent. Only text nodes have non-empty ``texts``. ``marked`` flags nodes inside
    an element with a ``data-main`` attribute, which is how training pages are labelled.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    style: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    marked: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        builder = _TreeBuilder()
        for html in pages:
            builder.add_page(html)
        columns = np.array(
            list(map(attrgetter(*cls._fields[1:]), builder.nodes)), np.int64
        ).T
        return cls(
            [node.text for node in builder.nodes], *np.ascontiguousarray(columns)
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to the page root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


@dataclass(slots=True)
class _Node:
    parent: int
    end: int
    depth: int
    kind: int
    marked: bool
    text: str = ""
    link_chars: int = 0
    cues: int = 0
    style: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    """An element that has not been closed yet. ``block`` is the index of the node that receives its text."""

    tag: str
    block: int
    is_block: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    """Non-recursive HTML parser that tolerates missing or unmatched end tags and skips hidden content."""

    def __init__(self):
        super().__init__()
        self.nodes: list[_Node] = []
        self.styles: dict[str, tuple[int, int]] = {}

    def add_page(self, html: str) -> None:
        self.reset()
        self.stack, self.open_tags = [
            _OpenElement("", len(self.nodes), True, False)
        ], Counter()
        self.pending, self.link_chars, self.in_link = [], 0, False
        self.nodes.append(_Node(len(self.nodes), 0, 0, _OTHER_KIND, False))
        self.feed(html)
        self.close()
        while self.stack:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self.stack[-1].block].controls += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.pending.append(" ")
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_within_block(implied_tag)
        style_key = tag
        is_hidden = tag in _IGNORED_TAGS
        is_marked = False
        for name, value in attrs:
            if name in _CUE_ATTRIBUTES:
                style_key += f" {value}"
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
            elif name == "data-main":
                is_marked = True
        style, cues = self.styles.get(style_key) or self._new_style(style_key)
        enclosing = self.stack[-1]
        self.in_link |= tag == "a"
        # Treat inline elements with boilerplate cues (e.g. ads or menus) as separate blocks, except inside code.
        is_inline = tag in _INLINE_TAGS and (
            cues <= CONTENT_CUE or self.open_tags["pre"] or self.open_tags["code"]
        )
        if is_inline or is_hidden or enclosing.unseen:
            self.stack.append(
                _OpenElement(tag, enclosing.block, False, is_hidden or enclosing.unseen)
            )
        else:
            self._end_run()
            parent = self.nodes[enclosing.block]
            self.stack.append(_OpenElement(tag, len(self.nodes), True, False))
            kind = TAG_TO_GROUP.get(tag, _OTHER_KIND)
            self.nodes.append(
                _Node(
                    enclosing.block,
                    0,
                    parent.depth + 1,
                    kind,
                    is_marked or parent.marked,
                    "",
                    0,
                    cues,
                    style,
                )
            )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if tag in _INLINE_TAGS:
            self._close_within_block(tag)
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br", "div"):
            self.pending.append(" ")

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.pending.append(data)
            self.link_chars += len(data) * self.in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def _new_style(self, style_key: str) -> tuple[int, int]:
        cue_bits = {
            _CUE_BITS.get(word.lower(), 0)
            for word in _NAME_PART_PATTERN.findall(style_key)
        }
        return self.styles.setdefault(style_key, (len(self.styles) + 1, sum(cue_bits)))

    def _close_within_block(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, unless another block is still open inside it."""
        if not self.open_tags[tag]:
            return
        for element in islice(reversed(self.stack), _MAX_UNCLOSED_INLINE):
            if element.tag == tag:
                while self._pop() != tag:
                    pass
            if element.tag == tag or element.tag not in _INLINE_TAGS:
                return

    def _pop(self) -> str:
        element = self.stack[-1]
        if element.is_block:
            self._end_run()
            self.nodes[element.block].end = len(self.nodes)
        self.in_link &= element.tag != "a"
        self.open_tags[element.tag] -= 1
        return self.stack.pop().tag

    def _end_run(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                block = self.stack[-1].block
                parent = self.nodes[block]
                link_chars = min(self.link_chars, len(text))
                node = _Node(
                    block,
                    len(self.nodes) + 1,
                    parent.depth + 1,
                    TEXT_KIND,
                    parent.marked,
                    text,
                    link_chars,
                )
                self.nodes.append(node)
            self.pending, self.link_chars = [], 0
