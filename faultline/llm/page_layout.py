"""Page layout analysis that locates the article from markup and text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from faultline.llm.page_blocks import HEADINGS, Block, Element

FURNITURE, OUTSIDE, LIKELY_ARTICLE, MARKED_ARTICLE = range(4)

# Score multiplier for candidate containers inside an element that is marked up as the article.
_MARKED_WEIGHT = 5

# A boilerplate element is a page wrapper if it has a headline and most of the text, exceeding this many characters.
_WRAPPER_CHARS = 200

# Boilerplate titles in English, German, French and Spanish. Section titles match anywhere; box titles match only at
# the start of their own container.
_COMMENTS = "comments?|responses?|replies|kommentare?|commentaires?|comentarios?"
_SECTION_TITLE = re.compile(
    rf"\d+ (?:{_COMMENTS})(?: (?:on|to) [“\"].*)?|(?:{_COMMENTS}) \(\d+\)|(?:reader|user) comments"
    "|leave a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)
_BOX_TITLE = re.compile(
    f"{_COMMENTS}|advertisement|sponsored(?: content)?|anzeige|publicité|publicidad",
    re.IGNORECASE,
)

# A non-heading title only applies to a container with less than this fraction of the page's text.
_LABELLED_BOX_SHARE = 0.25


class Layout:
    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._blocks, self._elements = blocks, elements
        non_link_chars = [len(block.text) * (1 - block.link_share) for block in blocks]
        char_sums = _PrefixSums(non_link_chars)
        inherited = self._inherited_marks(char_sums)
        self._marks = [
            inherited[block.element] | markers
            for block, markers in zip(blocks, self._title_marks(char_sums))
        ]
        self._chars = [
            0 if markers else n for markers, n in zip(self._marks, non_link_chars)
        ]
        self._mass = _PrefixSums(self._chars)

    def placements(self) -> list[int]:
        """Classify each block as ``FURNITURE`` (boilerplate), ``OUTSIDE``, ``LIKELY_ARTICLE`` or ``MARKED_ARTICLE``."""
        article = self._find_article()
        article_placement = MARKED_ARTICLE if article.role else LIKELY_ARTICLE
        placements = []
        for index, block in enumerate(self._blocks):
            markers = self._marks[index]
            in_article = article.first <= index < article.end
            is_headline = block.element.tag in ("h1", "h2") and not block.link_share
            if markers:
                in_article_header = (
                    in_article
                    and article.tag not in ("", "html", "body")
                    and markers == {"header"}
                )
                placements.append(
                    article_placement
                    if is_headline and in_article_header
                    else FURNITURE
                )
            else:
                placements.append(
                    article_placement
                    if in_article or (is_headline and 0 < article.first - index <= 2)
                    else OUTSIDE
                )
        return placements

    def _inherited_marks(
        self, char_sums: _PrefixSums
    ) -> dict[Element | None, frozenset[str]]:
        headline_sums = _PrefixSums(block.element.tag == "h1" for block in self._blocks)
        main_ancestors = set()
        for element in reversed(self._elements):
            if element.role == "main" or element in main_ancestors:
                main_ancestors.add(element.parent)
        wrapper_threshold = max(char_sums.of(self._elements[0]) / 2, _WRAPPER_CHARS)
        markers = {None: frozenset()}
        replies = set(self._nested_replies(char_sums))
        for element in self._elements:
            is_wrapper = element in main_ancestors or (
                headline_sums.of(element) and char_sums.of(element) > wrapper_threshold
            )
            own_markers = (
                element.marks | {"reply"} if element in replies else element.marks
            )
            markers[element] = (
                markers[element.parent]
                if is_wrapper
                else markers[element.parent] | own_markers
            )
        return markers

    def _nested_replies(self, char_sums: _PrefixSums) -> Iterator[Element]:
        """Yield nested articles that follow the outer article's text, the HTML standard's markup for comments."""
        nearest_article, first_nested = {None: None}, {}
        for element in self._elements:
            outer_article = nearest_article[element.parent]
            nearest_article[element] = (
                element if element.tag == "article" else outer_article
            )
            if outer_article and element.tag == "article":
                body_end = first_nested.setdefault(outer_article, element.first)
                if char_sums.between(outer_article.first, body_end) > _WRAPPER_CHARS:
                    yield element

    def _title_marks(self, char_sums: _PrefixSums) -> Iterator[set[str]]:
        """Mark the blocks under a boilerplate title such as "3 comments".

        The marked section ends at the next heading of the same or higher rank, or at the end of its container.
        """
        end = 0
        rank = ""
        max_container_chars = _LABELLED_BOX_SHARE * char_sums.of(self._elements[0])
        for index, block in enumerate(self._blocks):
            tag = block.element.tag
            container = block.element.parent if block.element.is_flow else block.element
            is_heading = tag in HEADINGS
            if is_heading and tag <= rank:
                end = 0
            if index >= end and tag != "h1":
                starts_container = container.first == index and (
                    is_heading or char_sums.of(container) < max_container_chars
                )
                is_container_title = (
                    starts_container
                    and container.tag in ("div", "section")
                    and _BOX_TITLE.fullmatch(block.text)
                )
                if is_container_title or (
                    is_heading and _SECTION_TITLE.fullmatch(block.text)
                ):
                    end = container.end
                    rank = tag if is_heading else "h6"
            yield {"titled"} if index < end else set()

    def _find_article(self) -> Element:
        """Find the container that directly holds the most body text and expand it to cover the full article."""
        containers, marked_ancestors = {}, {None: None}
        for element in self._elements:
            containers[element] = (
                containers[element.parent] if element.is_flow else element
            )
            marked_ancestors[element] = (
                element if element.role else marked_ancestors[element.parent]
            )
        direct_chars = Counter()
        for block, n_chars in zip(self._blocks, self._chars):
            direct_chars[containers[block.element]] += n_chars

        def score_container(container: Element) -> float:
            return direct_chars[container] * (
                _MARKED_WEIGHT if marked_ancestors[container] else 1
            )

        best_container = max(
            direct_chars, key=score_container, default=self._elements[0]
        )
        return marked_ancestors[best_container] or self._widened(
            best_container, direct_chars
        )

    def _widened(self, article: Element, direct_chars: Counter) -> Element:
        """Walk up the DOM while ancestors add substantial text, mostly in direct paragraphs or similar siblings."""
        chars_by_signature = Counter()
        for element in self._elements:
            chars_by_signature[_sibling_signature(element)] += self._mass.of(element)
        node = article
        while parent := node.parent:
            added_chars = self._mass.of(parent) - self._mass.of(node)
            if added_chars >= 1:
                related_chars = (
                    direct_chars[parent]
                    + chars_by_signature[_sibling_signature(node)]
                    - self._mass.of(node)
                )
                if related_chars < max(added_chars / 2, self._mass.of(node) / 4):
                    break
                article = parent
            node = parent
        return article


def _sibling_signature(element: Element) -> tuple:
    """Return a key that groups siblings with the same tag and classes.

    Elements without a class are only grouped if they are sections or contain a single block.
    """
    is_comparable = (
        element.classes or element.tag == "section" or element.end - element.first == 1
    )
    return (
        (element.parent, element.tag, element.classes) if is_comparable else (element,)
    )


class _PrefixSums:
    """Prefix sums of a per-block value, used to look up its total over an element's blocks."""

    def __init__(self, values: Iterable[float]):
        self._before = [0, *accumulate(values)]

    def of(self, element: Element) -> float:
        return self.between(element.first, element.end)

    def between(self, start: int, end: int) -> float:
        return self._before[end] - self._before[start]
