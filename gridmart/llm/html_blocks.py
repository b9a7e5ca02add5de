"""Parse HTML into a tree of block elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers. Siblings of the same kind serve different purposes, so they are numbered.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section table tbody td tfoot th thead tr".split()
)
_PROSE_TAGS = HEADING_TAGS.union(
    "address blockquote caption dd dl dt figcaption figure legend li ol p pre summary ul".split()
)
_SKIPPED_TAGS = (
    "script style title textarea noscript template svg iframe select button".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags). The nearest open element in
# the first set is closed, but the search stops at any element in the second.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# A label such as "has-sidebar" refers to boilerplate without marking the element itself as such.
_MODIFIER_WORDS = frozenset(("has", "no", "with", "without"))

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Its ``path`` hash is stable across pages where it has the same role."""

    tag: str
    role: str
    path: int
    parent: Element | None
    labelled_furniture: bool = False
    children: list[Element] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def token_hash(parent_path: int, token: str) -> int:
    """Hash an element or text token to a non-negative 63-bit ID, seeded with ``parent_path``."""
    return xxh3_64_intdigest(token.encode(), parent_path) >> 1


class Page:
    """A parsed page: ``elements`` (root first) and ``blocks``, both in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", 0, None)]
        self.title = ""
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        self._texts: list[str] = []
        self._link_chars, self._in_link = 0, False
        position, unclosed_tags = 0, set()
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag not in _SKIPPED_TAG_END_PATTERNS:
                self._add_tag(tag, attributes, bool(closing_slash))
            elif not (
                closing_slash or attributes.endswith("/") or tag in unclosed_tags
            ):
                if end_tag := _SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                    if tag == "title":
                        self.title = " ".join(
                            _unescape_html(html[position : end_tag.start()]).split()
                        )
                    position = end_tag.end()
                elif tag in ("script", "style"):
                    position = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._texts.append(_unescape_html(text))
        if self._in_link:
            self._link_chars += len(self._texts[-1])

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            if not is_end_tag:
                self._open_element(tag, attributes)
            elif depth := self._nearest(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            ):
                self._close_from(depth)
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0

    def _open_element(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "p":
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._nearest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        parent, (role, is_boilerplate) = self._open[-1], _classify_element(
            tag, attributes
        )
        if tag in LAYOUT_TAGS:
            parent.seen[role] = parent.seen.get(role, 0) + 1
        path = token_hash(parent.path, f"<{role} {parent.seen.get(role, 0)}>")
        element = Element(tag, role, path, parent, is_boilerplate)
        parent.children.append(element)
        self.elements.append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        self._in_link = False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


class PageStructure(Page):
    """A faster ``Page`` that parses only ``elements`` and skips text blocks."""

    def _add_text(self, text: str) -> None:
        """Ignore text, since it does not affect the element tree."""


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long decimal ones to avoid Python's digit limit."""
    return unescape(
        _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return ``(role, is_boilerplate)``, with page-specific details stripped from the role."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = [re.findall("[a-z]+", label) for label in labels]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    non_modifier_labels = (
        label for label in words if _MODIFIER_WORDS.isdisjoint(label)
    )
    has_keyword = any(
        not _BOILERPLATE_KEYWORDS.isdisjoint(label) for label in non_modifier_labels
    )
    return (
        "-".join([tag, *(words[0] if words else ())]),
        tag in _BOILERPLATE_TAGS or is_hidden or has_keyword,
    )
