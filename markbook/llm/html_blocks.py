"""Split an HTML page into text blocks annotated with metadata from the markup.

The parser is lenient and runs in linear time: unclosed elements end with their parent, and unmatched end
tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
UNRENDERED_TAGS = frozenset(
    "script style title template noscript textarea iframe".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd ul ol dl pre blockquote figure figcaption".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr option a".split())
WRAPPER_TAGS = frozenset("div section article form table td".split())
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg".split()
)

# Words that mark a class, id or role as boilerplate, and words that show it only describes the layout.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset("has no with without tag category".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block and its position in the element tree. Elements are numbered in start-tag order.

    Attributes:
        text: The block's text, on a single line.
        tag: The tag of the nearest enclosing non-inline element.
        is_furniture: Whether the markup identifies it as boilerplate, such as a menu, advert or comment.
        is_link: Whether it is mostly link text.
        element: The element in which it starts.
        article: The innermost enclosing article element (by tag or role), or 0.
        container: The nearest enclosing structural element that contains other blocks.
        scope_start: The first element in the scope: the container and its siblings with the same tag and class.
        scope_end: The last element in that scope.
    """

    text: str
    tag: str
    is_furniture: bool
    is_link: bool
    element: int
    article: int
    container: int
    scope_start: int
    scope_end: int


def extract_text_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP.search(page, position):
        parser.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in UNRENDERED_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, position)
            position = end_tag.start() if end_tag else len(page)
        else:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    return parser.finish()


@dataclass(slots=True)
class _Element:
    number: int
    tag: str
    parent: int
    classes: str = ""
    is_furniture: bool = False
    article: int = 0
    container: int = 0
    last: int = 0
    chars: int = 0
    block_count: int = 0
    holds_heading: bool = False


class _TextRun(NamedTuple):
    element: _Element
    text: str
    is_link: bool


class _BlockParser:
    """Tracks open elements and buffers text until the next block boundary."""

    def __init__(self) -> None:
        self._elements = [_Element(0, "", 0)]
        self._path = [0]
        self._open: Counter[str] = Counter()
        self._runs: list[_TextRun] = []
        self._blocks: list[list[_TextRun]] = []

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if text and (self._runs or not text.isspace()):
            element = self._elements[self._path[-1]]
            element.chars += len(text)
            element.block_count += not self._runs
            self._runs.append(_TextRun(element, text, self._open["a"] > 0))

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.close("br" if tag == "br" else "p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._elements[self._path[-1]].tag == tag:
            self.close(tag)
        if tag in VOID_TAGS or attributes.endswith((" /", '"/')) or attributes == "/":
            return
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        element_id = len(self._elements)
        element = _Element(
            element_id,
            tag,
            self._path[-1],
            values.get("class", ""),
            _is_boilerplate(tag, values),
        )
        element.holds_heading = tag in ("h1", "main")
        if "article" in (tag, values.get("role")):
            element.article = element_id
        self._elements.append(element)
        self._path.append(element_id)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._runs and tag not in INLINE_TAGS:
            self._blocks.append(self._runs)
            self._runs = []
        while self._open[tag]:
            closed_tag = self._elements[self._path.pop()].tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def finish(self) -> list[Block]:
        self.close("html")
        self._sum_upwards()
        self._inherit_downwards()
        scopes: dict[tuple, tuple[int, int]] = {}
        for element in self._elements:
            scope_key = element.parent, element.tag, element.classes
            scopes[scope_key] = scopes.get(scope_key, (element.number,))[0], max(
                element.number, element.last
            )
        return [self._block(runs, scopes) for runs in self._blocks]

    def _sum_upwards(self) -> None:
        for element in self._elements[:0:-1]:
            parent = self._elements[element.parent]
            parent.chars += element.chars
            parent.block_count += element.block_count
            parent.holds_heading |= element.holds_heading
            parent.last = max(parent.last, element.last, element.number)

    def _inherit_downwards(self) -> None:
        """Propagate the boilerplate flag, article, container and block-level tag from parents to children.

        A structural element or form containing the main heading and most of the text is treated as a page
        wrapper, even if its markup suggests boilerplate.
        """
        root, *elements = self._elements
        for element in elements:
            parent = self._elements[element.parent]
            is_wrapper = (
                element.tag in WRAPPER_TAGS
                and element.holds_heading
                and 2 * element.chars > root.chars
            )
            element.is_furniture = (
                parent.is_furniture or element.is_furniture and not is_wrapper
            )
            if (
                element.tag == "h1"
                and parent.article
                and "header" in f"{parent.tag} {parent.classes}"
            ):
                element.is_furniture = self._elements[parent.parent].is_furniture
            element.article = element.article or parent.article
            is_container = (
                element.block_count > 1
                and element.tag not in TEXT_TAGS
                and element.tag not in INLINE_TAGS
            )
            element.container = element.number if is_container else parent.container
            if element.tag in INLINE_TAGS:
                element.tag = parent.tag

    def _block(
        self, runs: list[_TextRun], scopes: dict[tuple, tuple[int, int]]
    ) -> Block:
        """Build a block from text runs, dropping inline boilerplate if the block also has other text."""
        content_runs = [run for run in runs if not run.element.is_furniture]
        if any(not run.text.isspace() for run in content_runs):
            runs = content_runs
        text = " ".join("".join([run.text for run in runs]).split())
        is_link = 2 * sum(len(run.text.strip()) for run in runs if run.is_link) > len(
            text
        )
        element = runs[0].element
        container = self._elements[element.container]
        scope = scopes[container.parent, container.tag, container.classes]
        location = element.number, element.article, element.container, *scope
        return Block(text, element.tag, element.is_furniture, is_link, *location)


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in BOILERPLATE_TAGS or tag in ("html", "body", "main"):
        return tag in BOILERPLATE_TAGS
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    return any(
        LAYOUT_WORDS.isdisjoint(words) and not BOILERPLATE_WORDS.isdisjoint(words)
        for words in (re.findall("[a-z]+", label) for label in labels)
    )
