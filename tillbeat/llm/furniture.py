"""Detect boilerplate (non-article) elements from a page's markup."""

import re
from collections import Counter

from tillbeat.llm.dom import HEADING_TAGS, Element

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe menu nav noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Keywords in class names and ids that commonly mark reader comments, headers and other boilerplate.
COMMENT_WORDS = frozenset(
    "comment comments disqus replies reply respond responses".split()
)
HEADER_WORDS = frozenset("head header masthead".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs consent cookie cookies foot "
    "footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo related share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Captions that introduce comments, ads or related links, in English, German, French and Spanish.
BOILERPLATE_CAPTION = re.compile(
    r"[\W\d]*((readers?'? |user )?comments?|replies|responses|leave a (comment|reply)|kommentare|commentaires"
    r"|comentarios|advertisement|sponsored|anzeige|werbung|publicité|publicidad|related( articles| posts| stories)?)"
    r"[\W\d]*",
    re.IGNORECASE,
)

# A word in a class or id may have one trailing digit. More digits indicate a generated name such as c7ad91.
_NAME_WORD = re.compile(
    r"(?:(?<![A-Za-z0-9])[a-z]+|[A-Z][a-z]+|(?<![A-Z0-9])[A-Z]+)(?=\d?(?![a-z0-9]))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return a page's boilerplate elements and their descendants.

    Boilerplate tags, roles and hidden elements always count. Class and id keywords and ``<form>`` tags are ignored if
    the element wraps the main content, as in ``class="has-sidebar"``. Headings in an article's own header are kept.
    """
    explicit: set[Element] = set()
    for element in elements:
        if element.parent in explicit or _is_explicit_boilerplate(element):
            explicit.add(element)
    remaining = [element for element in elements if element not in explicit]
    char_counts, subtree_tags = _summarize_subtrees(remaining)
    body = elements[0]

    def wraps_content(element: Element) -> bool:
        if subtree_tags[body] & {"main", "article", "h1"}:
            has_most_text = 2 * char_counts[element] > char_counts[
                body
            ] and subtree_tags[element] & {"article", "h1"}
            return (
                bool(has_most_text)
                or "main" in subtree_tags[element]
                or subtree_tags[element] >= {"article", "h1"}
            )
        return 10 * char_counts[element] > 9 * char_counts[body]

    inferred: set[Element] = set()
    in_content = set()
    in_code = set()
    in_header = set()
    for element in remaining[1:]:
        parent = element.parent
        words = _extract_name_words(element)
        if (
            parent in in_content
            or element.tag in ("article", "main", "section")
            or words & ARTICLE_WORDS
        ):
            in_content.add(element)
        if parent in in_code or element.tag in ("pre", "code"):
            in_code.add(element)
        # Ignore class and id keywords in highlighted code and on headings, where they don't indicate boilerplate.
        words = (
            frozenset() if element in in_code or element.tag in HEADING_TAGS else words
        )
        is_header = (
            element.tag == "header"
            or words & HEADER_WORDS
            and not wraps_content(element)
        )

        if (
            parent in inferred
            or parent in in_header
            and not subtree_tags[element] & HEADING_TAGS
        ):
            inferred.add(element)
        elif (
            words & COMMENT_WORDS or _has_boilerplate_caption(element)
        ) and not subtree_tags[element] & {"main", "h1"}:
            inferred.add(element)
        elif (words & BOILERPLATE_WORDS or element.tag == "form") and not wraps_content(
            element
        ):
            inferred.add(element)
        elif is_header and not (
            element in in_content and subtree_tags[element] & HEADING_TAGS
        ):
            inferred.add(element)
        elif (is_header or parent in in_header) and element.tag not in HEADING_TAGS:
            in_header.add(element)
    return explicit | inferred


def has_article_hint(element: Element) -> bool:
    """Return whether an element's class, id or role marks it as main content."""
    return element.attributes.get("role") == "main" or bool(
        _extract_name_words(element) & ARTICLE_WORDS
    )


def _is_explicit_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in BOILERPLATE_TAGS
        or bool(attributes)
        and (
            attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
    )


def _has_boilerplate_caption(element: Element) -> bool:
    """Return whether a div or section starts with a boilerplate caption, as direct text or in its first child."""
    if element.tag not in ("div", "section"):
        return False
    node = element
    for _ in range(2):
        node = next(
            (
                child
                for child in node.children
                if not isinstance(child, str) or child.strip()
            ),
            "",
        )
        if isinstance(node, str):
            return len(node) < 80 and BOILERPLATE_CAPTION.fullmatch(node) is not None
        if node.tag in ("div", "section"):
            break
    return False


def _summarize_subtrees(
    elements: list[Element],
) -> tuple[Counter, dict[Element, frozenset[str]]]:
    """Return the character count and the heading and landmark tags of each subtree, including its root."""
    char_counts = Counter()
    subtree_tags = dict.fromkeys(elements, frozenset())
    for element in reversed(elements):
        char_counts[element] += sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        if element.tag in HEADING_TAGS or element.tag in ("article", "main"):
            subtree_tags[element] |= {element.tag}
        if element.parent:
            char_counts[element.parent] += char_counts[element]
            subtree_tags[element.parent] |= subtree_tags[element]
    return char_counts, subtree_tags


def _extract_name_words(element: Element) -> frozenset[str]:
    if not element.attributes:
        return frozenset()
    names = " ".join(
        element.attributes.get(attribute) or "" for attribute in ("class", "id")
    )
    return frozenset(word.lower() for word in _NAME_WORD.findall(names))
