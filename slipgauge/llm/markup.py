"""Extract lines of text from a web page, removing HTML markup and boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

# Matches a comment, a raw text element, a tag, or a declaration. Each may be truncated by the end
# of the page, so unterminated markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+>?
      (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
    | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric entities to eight digits: more have no effect, and thousands would fail to parse.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags, grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("article body center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_LAYOUT_TAGS | _HEADING_TAGS).union(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that indicate boilerplate, and prefixes that only describe a state.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())

# Minimum text length for an element to count as the page container, even if named like boilerplate.
_MIN_CONTAINER_CHARS = 300


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its subtree spans the preorder indices ``number`` to ``last``."""

    name: str
    number: int
    parent: Element | None = None
    block: Element | None = None
    article: Element | None = None
    zone: Element | None = None
    look: str = ""
    last: float = float("inf")
    is_furniture: bool = False
    is_link: bool = False
    in_main: bool = False
    has_blocks: bool = False

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Line:
    """The text of one block. ``length`` excludes link text, except in headings."""

    text: str
    length: int
    block: Element
    repeats_title: bool

    @property
    def zone(self) -> Element:
        """The layout container that encloses this line."""
        return self.block.zone

    @property
    def is_headline(self) -> bool:
        return self.repeats_title or self.block.name == "h1"

    @property
    def is_bare(self) -> bool:
        """Whether the text is directly in a container, not in a paragraph, heading or list item."""
        return self.block.name in _LAYOUT_TAGS


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's non-empty lines in order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(
        page := page.removeprefix("\N{BYTE ORDER MARK}")
    ):
        parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["attributes"])
        elif (match["raw"] or "").lower() == "title":
            parser.title = parser.title or _decode_text([match["content"]])
    parser.add_text(page[position:])
    return parser.lines()


class _PageParser:
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        self._current = root = Element("html", 0)
        root.block = root.zone = root
        self.title = ""
        self._elements = [root]
        self._open_names = Counter()
        self._blocks: list[list[tuple[str, Element]]] = [[]]

    def add_text(self, text: str) -> None:
        if text:
            self._blocks[-1].append((text, self._current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (open_tag := self._current.block.name) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(open_tag)
            self._current.block.has_blocks = True
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        parent = self._current
        element = Element(
            tag, len(self._elements), parent, parent.block, parent.article
        )
        _classify_element(element, attributes)
        self._elements.append(element)
        self._open_names[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open_names[tag]:
            closed, self._current = self._current, self._current.parent
            closed.last = len(self._elements) - 1
            self._open_names[closed.name] -= 1
            if closed.name == tag:
                break

    def lines(self) -> list[Line]:
        self._spare_wrappers()
        for element in self._elements[1:]:
            parent = element.parent
            element.is_furniture |= parent.is_furniture
            is_container = element.name in _LAYOUT_TAGS and (
                element.has_blocks or parent.name == "body"
            )
            element.zone = element.article or (element if is_container else parent.zone)
        return [
            line
            for fragments in self._blocks
            if (line := _build_line(fragments, self.title))
        ]

    def _end_line(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])

    def _spare_wrappers(self) -> None:
        """Clear the boilerplate flag on the content elements and their ancestors.

        These are the main element and the first article with an <h1>, or the page container if
        neither exists.
        """
        headlines = [element for element in self._elements if element.name == "h1"]
        article = next(
            (headline.article for headline in headlines if headline.article), None
        )
        main = next((element for element in self._elements if element.in_main), None)
        for element in (article or main or self._frame(headlines), main):
            while element:
                element.is_furniture, element = False, element.parent

    def _frame(self, headlines: list[Element]) -> Element | None:
        """Find the innermost element containing the last headline and most of the page's text."""
        char_counts = Counter()
        for text, element in chain.from_iterable(self._blocks):
            char_counts[element] += 0 if element.is_link else len(text.strip())
        for element in reversed(self._elements[1:]):
            char_counts[element.parent] += char_counts[element]
        min_chars = max(char_counts[self._elements[0]] / 2, _MIN_CONTAINER_CHARS)
        container = headlines[-1] if headlines else None
        while container and char_counts[container] < min_chars:
            container = container.parent
        return container


def _classify_element(element: Element, attributes: str) -> None:
    """Classify a new element in place, based on its tag and attributes."""
    tag, parent = element.name, element.parent
    attr_values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Treat a nested article as a comment or a teaser.
    boilerplate_hints = (
        {tag}
        if tag in _BOILERPLATE_TAGS or (tag == "article" and parent.article)
        else set()
    )
    # Skip heading ids, which repeat the heading text, and syntax highlighting classes inside <pre>.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    labels = (
        ""
        if parent.block.name == "pre"
        else " ".join(attr_values.get(key, "") for key in keys)
    )
    for label in labels.split():
        words = [word.lower() for word in _NAME_PART_PATTERN.findall(label)]
        if _STATE_WORDS.isdisjoint(words[:1]):
            boilerplate_hints.update(_BOILERPLATE_WORDS.intersection(words))
    if parent.article or parent.in_main:
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    )
    element.is_furniture = bool(boilerplate_hints or is_hidden) and tag not in (
        "html",
        "body",
    )
    element.is_link = parent.is_link or (tag == "a" and "href" in attr_values)
    element.in_main = parent.in_main or "main" in (tag, attr_values.get("role"))
    element.look = attr_values.get("class", "")
    if tag in _BLOCK_TAGS:
        element.block = element
    if tag == "article" or (
        attr_values.get("itemprop") == "articleBody" and not parent.article
    ):
        element.article = element


def _decode_text(pieces: Iterable[str]) -> str:
    decoded = (
        html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", piece)) for piece in pieces
    )
    return " ".join("".join(decoded).split())


def _build_line(fragments: list[tuple[str, Element]], title: str) -> Line | None:
    content = [
        (piece, element) for piece, element in fragments if not element.is_furniture
    ]
    text = _decode_text(piece for piece, _ in content)
    if not text:
        return None
    block, length = content[0][1].block, len(text)
    if block.name not in _HEADING_TAGS and any(
        element.is_link for _, element in content
    ):
        non_link_text = _decode_text(
            piece for piece, element in content if not element.is_link
        )
        length = sum(map(str.isalnum, non_link_text))
    repeats_title = (
        block.name in _HEADING_TAGS and len(title) < 2 * len(text) and text in title
    )
    return Line(text, length, block, repeats_title)
