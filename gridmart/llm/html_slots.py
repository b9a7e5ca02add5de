"""Select the template slot that contains a page's main content."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Container, Iterable, Mapping

from gridmart.llm.html_blocks import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Element,
    Page,
    token_hash,
)

# Minimum fraction of its parent's content that a child needs to be selected as the article
# container. The lower threshold applies when the child contains the headline.
DOMINANT_RATIO = 0.6
HEADLINE_RATIO = 0.25
MENU_LINK_DENSITY = 0.8

# Siblings with these roles may be unrelated. Siblings sharing any other role are kept together.
_GENERIC_ROLES = ("div", "table", "td", "tr")


class ContentOutline:
    """A page with fixed template text and labelled boilerplate removed.

    Attributes:
        blocks: The retained text blocks.
        prose_chars: The number of retained non-link characters in each element's subtree.
    """

    def __init__(self, page: Page, fixed_texts: Container[int] = ()):
        self._page, self._fixed_texts = page, fixed_texts
        self._in_article = self._below(e for e in page.elements if e.tag == "article")
        self._furniture = self._find_furniture()
        self.blocks = list(filter(self._remains, page.blocks))
        char_counts = (
            (element, len(text) - link_chars)
            for element, text, link_chars in self.blocks
        )
        self.prose_chars = self._totals(char_counts)

    def article(self, data_chars: Mapping[int, float]) -> list[Block]:
        """Return the text blocks in the main content slot.

        ``data_chars`` comes from the template and is empty if there is none. Blocks with high link
        density are dropped as menus unless they are paragraphs or headings.
        """
        main_subtree = self._below([self._main_slot(data_chars)])
        return [
            block
            for block in self.blocks
            if block.element in main_subtree
            and (
                _is_prose(block.element)
                or block.link_chars < MENU_LINK_DENSITY * len(block.text)
            )
        ]

    def _remains(self, block: Block) -> bool:
        """Return whether to retain a block as content.

        Article headings are never treated as template text, and the title is retained even when it
        is inside the article's own header.
        """
        element = block.element
        is_article_heading = element.tag in HEADING_TAGS and element in self._in_article
        if self._fixed_texts and not is_article_heading:
            if token_hash(element.path, block.text) in self._fixed_texts:
                return False
        if element not in self._furniture:
            return True
        is_title = (is_article_heading and element.tag == "h1") or self._repeats_title(
            block
        )
        header = element.parent if element.parent in self._furniture else element
        return (
            is_title
            and "header" in header.role
            and header.parent not in self._furniture
        )

    def _repeats_title(self, block: Block) -> bool:
        if block.element.tag not in HEADING_TAGS:
            return False
        shorter, longer = sorted((block.text, self._page.title), key=len)
        return 2 * len(shorter) > len(longer) and shorter in longer

    def _main_slot(self, data_chars: Mapping[int, float]) -> Element:
        """Find the main content slot by descending while one child clearly contains the article.

        Each child is scored by the geometric mean of its content length on this page and its host
        average. This lets a short article outrank a long comment section and tolerates pages with
        a shifted layout. The traversal prefers an ``<article>`` and stops on reaching one.
        """

        def score(element: Element) -> float:
            page_chars = self.prose_chars[element]
            return math.sqrt(
                page_chars * max(data_chars.get(element.path, page_chars), 0)
            )

        block_counts = self._totals((block.element, 1) for block in self.blocks)
        article_counts = self._totals(
            (e, 1) for e in block_counts if e.tag == "article"
        )
        titles = [block.element for block in self.blocks if self._repeats_title(block)]
        headline_counts = self._totals(
            (e, 1) for e in titles or (e for e in block_counts if e.tag == "h1")
        )

        def select_child(slot: Element) -> Element | None:
            candidates = [
                e
                for e in slot.children
                if (article_counts if article_counts[slot] else block_counts)[e]
            ]
            with_headline = [child for child in candidates if headline_counts[child]]
            best = max(with_headline or candidates, key=score, default=None)
            if best is None or best.tag not in LAYOUT_TAGS:
                return None
            total = sum(map(score, candidates))
            if article_counts[slot]:
                return (
                    best
                    if len(with_headline) == 1 or score(best) >= DOMINANT_RATIO * total
                    else None
                )
            if (
                best.role not in _GENERIC_ROLES
                and sum(e.role == best.role for e in candidates) > 1
            ):
                return None
            total += self.prose_chars[slot] - sum(
                self.prose_chars[child] for child in candidates
            )
            # Keep the headline with the body text. With no headline, keep sibling paragraphs.
            can_descend = (
                len(with_headline) == 1 and block_counts[best] > 1
                if with_headline
                else not any(map(_is_prose, candidates))
            )
            min_ratio = HEADLINE_RATIO if with_headline else DOMINANT_RATIO
            return best if can_descend and score(best) >= min_ratio * total else None

        slot = self._page.elements[0]
        while slot.tag != "article" and (child := select_child(slot)):
            slot = child
        return slot

    def _find_furniture(self) -> set[Element]:
        """Return elements labelled as boilerplate and their descendants, ignoring page wrappers."""
        page = self._page
        char_counts = self._totals(
            (block.element, len(block.text)) for block in page.blocks
        )
        content_markers = self._totals(
            (e, 1) for e in page.elements if e.tag in ("h1", "main")
        )

        def is_page_wrapper(element: Element) -> bool:
            has_main_content = (
                content_markers[element]
                and 2 * char_counts[element] > char_counts[page.elements[0]]
            )
            return has_main_content and element.tag in (
                "article",
                "div",
                "form",
                "main",
                "section",
            )

        return self._below(
            e for e in page.elements if e.labelled_furniture and not is_page_wrapper(e)
        )

    def _below(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _totals(self, counts: Iterable[tuple[Element, int]]) -> Counter[Element]:
        """Sum the counts over each element's subtree, including the element itself."""
        totals: dict[Element, int] = {}
        for element, count in counts:
            totals[element] = totals.get(element, 0) + count
        for element in reversed(self._page.elements):
            if element.parent and element in totals:
                totals[element.parent] = totals.get(element.parent, 0) + totals[element]
        return Counter(totals)


def _is_prose(element: Element) -> bool:
    return element.tag == "p" or element.tag in HEADING_TAGS
