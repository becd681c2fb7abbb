"""Parse a web page into its text blocks and its portion of the site style tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

FURNITURE, MAIN = "furniture", "main"

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "th", "td"},
    "th": {"th", "td"},
    "td": {"th", "td"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Classes such as has-sidebar or tag-cookies describe the page, not the element.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


def fingerprint(*parts: object) -> int:
    """Return a 63-bit hash that fits in Spark's signed long type."""
    return xxh3_64_intdigest(repr(parts).encode()) >> 1


@dataclass
class Node:
    """Style tree node for the elements sharing a tag/class path. ``key`` is stable across a site's pages."""

    key: int
    parent: int
    tag: str
    names: str
    role: str
    children: list[int] = field(default_factory=list)


@dataclass
class TextBlock:
    """Text between two block-level tags. ``plain_chars`` counts the characters outside links."""

    node: int
    text: str
    plain_chars: int


@dataclass
class _OpenElement:
    tag: str
    node: int
    unseen: bool
    linked: bool
    seen_children: Counter


class PageOutline(HTMLParser):
    """Parses a page into ``nodes`` (root first, parents before children) and text ``blocks`` (in document order)."""

    def __init__(self, site: str, html: str):
        super().__init__()
        self.nodes = [Node(fingerprint(site), -1, "body", "", "")]
        self.blocks = []
        self._numbers: dict[tuple, int] = {}
        self._open = [_OpenElement("", 0, False, False, Counter())]
        self._open_tags = Counter()
        self._pieces, self._linked_chars = [], 0
        # Overlong numeric character references are invalid and can exceed Python's digit limit for int conversion.
        self.feed(_OVERLONG_REFERENCE.sub("�", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        role = _infer_role(tag, attributes)
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if _is_block(tag) and not self._open[-1].unseen:
            self._end_block()
            self._end_implied({"p", *IMPLIED_END_TAGS.get(tag, ())})
            node = self._node(tag, attributes, role)
            child_counts = Counter()
        else:
            node = self._open[-1].node
            child_counts = self._open[-1].seen_children
            is_hidden = is_hidden or role == FURNITURE
        parent = self._open[-1]
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(tag, node, parent.unseen or is_hidden, in_link, child_counts)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if _is_block(tag) else "")
            return
        depth = next(
            depth
            for depth in reversed(range(len(self._open)))
            if self._open[depth].tag == tag
        )
        self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked_chars += len(data) * self._open[-1].linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as HTML does. Some versions of the base class raise on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _node(self, tag: str, attributes: dict[str, str], role: str) -> int:
        """Return the element's node index. Matching prose siblings share a node; containers are keyed by position."""
        parent = self._open[-1]
        classes_and_id = [
            *sorted(attributes.get("class", "").split()),
            *attributes.get("id", "").split(),
        ]
        names = re.sub(r"\d+", "0", " ".join(classes_and_id))
        parent.seen_children[tag, names] += tag not in PROSE_TAGS
        path = parent.node, tag, names, role, parent.seen_children[tag, names]
        if path not in self._numbers:
            self._numbers[path] = len(self.nodes)
            self.nodes.append(
                Node(
                    fingerprint(self.nodes[parent.node].key, *path[1:]),
                    parent.node,
                    tag,
                    names,
                    role,
                )
            )
        self.nodes[parent.node].children.append(self.nodes[self._numbers[path]].key)
        return self._numbers[path]

    def _end_implied(self, tags: set[str]) -> None:
        for depth in reversed(range(1, len(self._open))):
            if not any(self._open_tags[tag] for tag in tags):
                return
            if self._open[depth].tag in tags:
                self._close_from(depth)
            elif _is_block(self._open[depth].tag):
                return

    def _close_from(self, depth: int) -> None:
        if self._open[depth - 1].node != self._open[-1].node:
            self._end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(
                    self._open[-1].node, text, max(0, len(text) - self._linked_chars)
                )
            )
        self._pieces, self._linked_chars = [], 0


def _is_block(tag: str) -> bool:
    return (
        tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS and tag not in VOID_TAGS
    )


def _infer_role(tag: str, attributes: dict[str, str]) -> str:
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return FURNITURE
    # Ignore ids on headings and inline anchors, since they usually repeat the element's text.
    names = (
        attributes.get("class", "")
        + " "
        + (
            ""
            if tag in HEADING_TAGS or tag in INLINE_TAGS
            else attributes.get("id", "")
        )
    )
    for name in names.split():
        words = {word.lower() for word in _NAME_WORDS.findall(name)}
        if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
            return FURNITURE
    return ""
