"""A minimal DOM tree built on the standard library's HTML tokenizer, with support for common implied end tags."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup hr main menu nav section "
    "table tbody td tfoot th thead tr".split()
)

# For each start tag: the open tags it implicitly closes, and the scope tags that stop the search for them.
_CELL_SCOPE = ("table", "td", "th", "button")
_IMPLIED_END_TAGS = {
    "a": (("a",), _CELL_SCOPE),
    "li": (("li",), ("ul", "ol", "menu", *_CELL_SCOPE)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_CELL_SCOPE))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}

_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{500,};?")
_WHITESPACE = re.compile(r"[ \t-\r]+")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element whose ``children`` are elements and decoded text nodes."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    children: "list[Element | str]" = field(default_factory=list)

    def elements(self) -> "list[Element]":
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def ancestry(self) -> "Iterator[Element]":
        """Yield this element and its ancestors up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse(html: str) -> list[Element]:
    """Parse HTML into elements in document order, parents before children. The first is the root body element."""
    builder = _TreeBuilder()
    # The tokenizer raises on numeric character references with thousands of digits and, in older versions, on "<!["
    # followed by an unknown keyword. Browsers treat the former as U+FFFD and the latter as a comment.
    builder.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html).replace("<![", "<! ["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements.copy()
        # Index the stack depths of open elements by tag so lookups don't have to scan a deep stack.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end(("p",), _CELL_SCOPE)
            if self._open[-1].tag in HEADING_TAGS and tag in PARAGRAPH_TAGS:
                self._end(HEADING_TAGS, ())
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        element.parent.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._depths["p"]:
            self.handle_starttag("br", [])
        elif tag in HEADING_TAGS:
            self._end(HEADING_TAGS, _CELL_SCOPE)
        else:
            self._end((tag,), () if tag == "table" else ("table",))

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _end(self, tags: Iterable[str], scope: Iterable[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()


def extract_text_blocks(
    root: Element, should_drop: Callable[[Element], bool]
) -> list[str]:
    """Return non-empty text blocks under ``root`` in document order, collapsing whitespace. ``<br>`` ends a block."""
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [root]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        else:
            boundary = [None] if node.tag in BLOCK_TAGS or node.tag == "br" else []
            stack += (
                boundary
                if should_drop(node)
                else [*boundary, *reversed(node.children), *boundary]
            )
    return [
        text
        for parts in blocks
        if (text := collapse_whitespace("".join(parts))).strip()
    ]


def collapse_whitespace(text: str) -> str:
    """Trim ``text`` and collapse each whitespace run to one space. Non-breaking spaces are not HTML whitespace."""
    return _WHITESPACE.sub(" ", text).strip(" ")
