"""Extract the main text of web pages using composite text density (Sun, Song and Liao, "DOM based content extraction
via text density", 2011).

Articles have a high text-to-tag ratio and little link text. An element's *density* is its characters per tag,
penalized by its link ratio, and its *density sum* is the total density of its children. The element with the highest
sum is the article container. The minimum density on the path from the body to that element is the threshold for
including additional article sections and for dropping link-heavy containers inside the article.

Density alone can't distinguish an article from a long cookie notice or comment thread, so markup is also used:
boilerplate is excluded, and density sums are weighted higher inside article markup and next to the headline.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillbeat.llm.corpus import read_corpus, sanitize_text
from tillbeat.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    extract_text_blocks,
    parse,
)
from tillbeat.llm.furniture import find_boilerplate, has_article_hint
from tillbeat.llm.tasks import map_slices

ARTICLE_WEIGHT = 8
MAIN_WEIGHT = 3
HEADLINE_WEIGHT = 4
# Minimum fraction of the best density sum that a sibling needs when no class marks it as part of the article.
PART_SHARE = 0.3

CONTAINER_TAGS = ("div", "section", "ul", "ol", "table")


@dataclass(slots=True)
class ElementStats:
    """Subtree statistics. ``tags`` counts only blocks and links, so inline formatting doesn't reduce density."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    headline_chars: int = 0
    paragraph_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(
    chars: float, link_chars: float, tags: float, links: float, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that grows as the link character and tag ratios fall."""
    if chars < 1:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    # Clamp the base: on pages with very few links it approaches 1, which would favour the shortest texts.
    return chars / tags * math.log(inverse_link_ratio, max(base, 2))


class Page:
    """A parsed page with ``ElementStats`` for each non-boilerplate element."""

    def __init__(self, html: str):
        elements = parse(html)
        boilerplate = find_boilerplate(elements)
        self.body = elements[0]
        self.measures = {
            element: ElementStats()
            for element in elements
            if element not in boilerplate
        }
        self._count(self._within(_is_link), self._headlines(elements))
        self._rate()

    def _within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate`` and their descendants."""
        matches = set()
        for element in self.measures:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def _headlines(self, elements: list[Element]) -> set[Element]:
        """Return the headings that match most of the page title, falling back to ``<h1>`` elements."""
        title = next(
            (
                _get_inner_text(element)
                for element in elements
                if element.tag == "title"
            ),
            "",
        )
        headings = [element for element in self.measures if element.tag in HEADING_TAGS]
        matches = {
            node
            for node in headings
            if (text := _get_inner_text(node)) in title and 2 * len(text) > len(title)
        }
        return matches or {node for node in headings if node.tag == "h1"}

    def _count(self, link_elements: set[Element], headlines: set[Element]) -> None:
        for element, stats in reversed(self.measures.items()):
            stats.chars += sum(
                len(child.strip())
                for child in element.children
                if isinstance(child, str)
            )
            stats.link_chars = (
                stats.chars if element in link_elements else stats.link_chars
            )
            stats.headline_chars = (
                stats.chars if element in headlines else stats.headline_chars
            )
            stats.paragraph_chars = (
                stats.chars if element.tag in PARAGRAPH_TAGS else stats.paragraph_chars
            )
            if parent_stats := self.measures.get(element.parent):
                is_link = _is_link(element)
                parent_stats.chars += stats.chars
                parent_stats.link_chars += stats.link_chars
                parent_stats.headline_chars += stats.headline_chars
                parent_stats.paragraph_chars += stats.paragraph_chars
                parent_stats.tags += stats.tags + (is_link or element.tag in BLOCK_TAGS)
                parent_stats.links += stats.links + is_link

    def _rate(self) -> None:
        body_stats = self.measures[self.body]
        page_link_ratio = body_stats.link_chars / max(body_stats.chars, 1)
        for element, stats in reversed(self.measures.items()):
            stats.density = composite_density(
                stats.chars, stats.link_chars, stats.tags, stats.links, page_link_ratio
            )
            if self._is_container(element):
                stats.density_sum = self._density_sum(element, page_link_ratio)

    def _density_sum(self, container: Element, page_link_ratio: float) -> float:
        """Sum the densities of a container's child blocks, treating each line of inline content as a paragraph."""

        def should_drop(element: Element) -> bool:
            return element is not container and (
                element not in self.measures or self._is_block(element)
            )

        stats = self.measures[container]
        block_stats = [
            self.measures[child]
            for child in self._children(container)
            if self._is_block(child)
        ]
        chars = stats.chars - sum(block.chars for block in block_stats)
        link_chars = stats.link_chars - sum(block.link_chars for block in block_stats)
        links = stats.links - sum(block.links for block in block_stats)
        lines = chars and len(extract_text_blocks(container, should_drop)) or 1
        line_density = composite_density(
            chars / lines,
            link_chars / lines,
            links / lines,
            links / lines,
            page_link_ratio,
        )
        return sum(block.density for block in block_stats) + lines * line_density

    def densest(self) -> Element:
        """Return the container with the highest weighted density sum, or its enclosing article element if any."""
        in_article, near_headline = self._within(_is_article), set()
        in_main = self._within(
            lambda element: element.tag == "main" or has_article_hint(element)
        )
        for element in self.measures:
            if self.measures[element].headline_chars and not self._is_headline(element):
                children = self._children(element)
                for child, following in zip(children, [*children[1:], element]):
                    if self._is_headline(child) and not self.measures[child].link_chars:
                        near_headline |= {element, following}

        def score(element: Element) -> float:
            weight = ARTICLE_WEIGHT ** (element in in_article) * MAIN_WEIGHT ** (
                element in in_main
            )
            return (
                self.measures[element].density_sum
                * weight
                * HEADLINE_WEIGHT ** (element in near_headline)
            )

        # Iterate in reverse document order so that ties resolve to the innermost container.
        best = max(filter(self._is_container, reversed(self.measures)), key=score)
        return next(filter(_is_article, best.ancestry()), best)

    def main_text(self) -> str:
        """Return the article text with one block per line."""
        best = self.densest()
        threshold = min(self.measures[element].density for element in best.ancestry())
        is_mostly_paragraphs = (
            2 * self.measures[best].paragraph_chars > self.measures[best].chars
        )

        def should_drop(element: Element) -> bool:
            stats = self.measures.get(element)
            if stats is None:
                return True
            if element is best or element.tag not in CONTAINER_TAGS:
                return False
            # In an article made of paragraphs, treat a div with a link and no paragraph markup as an ad or teaser.
            is_promo = (
                is_mostly_paragraphs
                and element.tag == "div"
                and stats.links > 0
                and not stats.paragraph_chars
            )
            return (
                is_promo
                or 2 * stats.link_chars > stats.chars
                and stats.density < threshold
            )

        return "\n".join(
            block
            for part in self._parts(best, threshold)
            for block in extract_text_blocks(part, should_drop)
        )

    def _parts(self, best: Element, threshold: float) -> list[Element]:
        """Return ``best`` and the siblings that belong to the article: headline, paragraphs and extra sections."""
        chars = self.measures[best].chars
        *_, wrapper = (
            element
            for element in best.ancestry()
            if self.measures[element].chars == chars
        )
        if wrapper is self.body:
            return [best]

        def should_keep(element: Element) -> bool:
            stats = self.measures[element]
            if self._is_headline(element):
                return not stats.link_chars and not self.measures[best].headline_chars
            if _is_article(best):
                return False
            if element.tag in PARAGRAPH_TAGS:
                is_content = (
                    element is previous_sibling
                    if element.tag in HEADING_TAGS
                    else stats.density >= threshold
                )
                return is_content and wrapper.parent is not self.body
            is_prose = all(
                child.tag in PARAGRAPH_TAGS for child in self._children(element)
            )
            if not is_prose or _element_signature(element) != _element_signature(
                wrapper
            ):
                return False
            both_have_headings = all(
                self._opens_with_heading(part) for part in (element, wrapper)
            )
            if (
                both_have_headings
                or element.tag == "section"
                or element.attributes.get("class")
            ):
                return stats.paragraph_chars > 2 * stats.link_chars
            is_large = (
                stats.tags > 1
                and stats.density_sum >= PART_SHARE * self.measures[best].density_sum
            )
            return is_large and stats.density >= threshold

        siblings = self._children(wrapper.parent)
        previous_sibling = dict(zip(siblings[1:], siblings)).get(wrapper)
        return [
            best if part is wrapper else part
            for part in siblings
            if part is wrapper or should_keep(part)
        ]

    def _children(self, element: Element) -> list[Element]:
        return [
            child
            for child in element.elements()
            if child in self.measures and self.measures[child].chars
        ]

    def _is_headline(self, element: Element) -> bool:
        return 0 < self.measures[element].headline_chars == self.measures[element].chars

    def _opens_with_heading(self, element: Element) -> bool:
        """Return whether the element starts with a section heading: an ``<h2>`` that isn't the headline."""
        return any(
            child.tag == "h2" and not self._is_headline(child)
            for child in self._children(element)[:1]
        )

    def _is_block(self, element: Element) -> bool:
        return (
            element.tag in BLOCK_TAGS
            or self.measures[element].tags > self.measures[element].links
        )

    def _is_container(self, element: Element) -> bool:
        return self._is_block(element) and element.tag not in PARAGRAPH_TAGS


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _is_article(element: Element) -> bool:
    return "article" in (element.tag, element.attributes.get("role"))


def _get_inner_text(element: Element) -> str:
    return " ".join(
        extract_text_blocks(
            element, lambda node: node is not element and node.tag in HEADING_TAGS
        )
    )


def _element_signature(element: Element) -> tuple[str, str]:
    """Return an element's tag and class, stripping the numeric suffixes often used to number sections."""
    return element.tag, re.sub(r"[-_]\d+", "", element.attributes.get("class") or "")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_chars`` for each row of ``pages``, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null HTML and boilerplate-only pages produce empty text. Malformed markup and arbitrarily deep nesting are
    supported, and null ids and URLs are preserved. Pages are never truncated, extra columns are ignored, and empty
    input produces no rows. Runs in a single pass with no shuffle.
    """
    df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    extracted = map_slices(
        df, "html", _extract_batch, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _extract_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    texts = pa.array(
        [Page(html).main_text() for html in rows["html"].to_pylist()], rows["html"].type
    )
    return pa.record_batch(
        {"page_id": rows["page_id"], "url": rows["url"], "text": texts}
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, without menus, ads, comments or markup."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
