"""Parsing of HTML pages into text blocks annotated with markup metadata."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Flow tags are part of their container's body text; container tags enclose body text.
_FLOW_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption summary address hgroup".split()
)
_CONTAINER_TAGS = set(
    "html body main article section div center header footer nav aside menu form fieldset legend dialog details "
    "table thead tbody tfoot tr td th".split()
)

# Void tags have no content; ignored tags have content that is not rendered as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "script style title noscript template svg iframe object canvas audio video textarea select button".split()
)

# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer foot contentinfo copyright legal disclaimer "
    "aside side sidebar complementary widget related recommended trending share sharing social "
    "notice alert dialog alertdialog popup modal cookie cookies consent gdpr "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo "
    "form search login signup subscribe newsletter comment comments reply replies respond disqus".split()
)

# Class names with these prefixes describe a state or a topic, e.g. "has-sidebar" or "tag-advertising".
_MODIFIER = re.compile(r"(?<!\S)(?:has|is|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``role`` is "article" or "main" if declared in the markup. ``marks`` holds the matched boilerplate keywords.
    """

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    classes: str = ""
    role: str | None = None
    marks: frozenset[str] = frozenset()

    @property
    def is_flow(self) -> bool:
        return self.tag in _FLOW_TAGS


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries. ``link_share`` is its link density, the fraction of text inside links."""

    text: str
    link_share: float
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and the block-level elements, both in page order. Accepts any string.

    Character references are decoded, and whitespace runs are collapsed to a single space. As in a browser, an
    unterminated tag or comment is dropped.
    """
    html = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    parser = _BlockParser()
    # The space flushes trailing text that the parser would otherwise buffer as a possible character reference.
    parser.feed(html + " ")
    parser.close()
    return parser.blocks, parser.elements


@dataclass(frozen=True)
class _OpenTag:
    """An entry on the open tag stack. ``element`` is the innermost block-level element; ``owns`` is false if inline."""

    name: str
    element: Element
    owns: bool
    in_link: bool
    unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0)]
        self._open = [
            _OpenTag("", self.elements[0], owns=True, in_link=False, unseen=False)
        ]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._pending: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag in _FLOW_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_implied_by(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
        markers = _boilerplate_markers(tag, attributes)
        owns_element = is_block or (bool(markers) and not parent.element.is_flow)
        element = parent.element
        if owns_element:
            if not is_hidden:
                self._end_block()
            classes = attributes.get("class", "")
            role = _role(tag, attributes)
            element = Element(
                tag,
                element,
                len(self.blocks),
                classes=classes,
                role=role,
                marks=markers,
            )
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenTag(
                tag,
                element,
                owns_element,
                parent.in_link or (tag == "a" and "href" in attributes),
                is_hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths.get(tag):
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        depth = self._depths[tag][-1]
        open_tag = self._open[depth]
        # A misnested formatting end tag does not close the blocks opened after its start tag.
        if (
            open_tag.owns
            or open_tag.unseen
            or tag == "a"
            or open_tag.element is self._open[-1].element
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pending.append(data)
            if self._open[-1].in_link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        """Close all open tags. The base class would emit unterminated markup as text, in quadratic time."""
        self._close_from(0)

    def _end_implied_by(self, tag: str) -> None:
        while (
            name := self._open[-1].element.tag
        ) == "p" or name in _IMPLIED_END_TAGS.get(tag, ()):
            depth = self._depths[name][-1]
            if self._open[-1].unseen and not self._open[depth].unseen:
                return
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            open_tag = self._open[-1]
            if open_tag.owns:
                if not open_tag.unseen:
                    self._end_block()
                open_tag.element.end = len(self.blocks)
            self._depths[self._open.pop().name].pop()

    def _end_block(self) -> None:
        if words := "".join(self._pending).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / (len(text) - len(words) + 1),
                    self._open[-1].element,
                )
            )
        self._pending, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check if an element is hidden. Exempts ``html`` and ``body``, which some pages hide until a script has run."""
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _role(tag: str, attributes: dict[str, str]) -> str | None:
    if attributes.get("itemprop") == "articleBody":
        return "article"
    return next(
        (role for role in (tag, attributes.get("role")) if role in ("article", "main")),
        None,
    )


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    if tag in ("html", "body", "main"):
        return frozenset()
    # Avoid false positives on headings: the id is usually a slug of the text, and the class may contain "header".
    keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id", "itemprop")
    attribute_text = " ".join(attributes[key] for key in keys if key in attributes)
    words = (
        map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", attribute_text)))
        if attribute_text
        else ()
    )
    markers = frozenset(_BOILERPLATE_KEYWORDS.intersection([tag, *words]))
    return markers - {"header"} if tag in HEADINGS else markers
