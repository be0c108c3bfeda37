"""Extract the article from a web page by scoring the containers of its paragraphs.

1. Remove boilerplate: menus, headers, footers, sidebars, notices, adverts, forms, reader comments
   and hidden elements, identified by tag, role, class, id or leading title.
2. Score each paragraph by length and comma count, and propagate the score to its ancestors with
   decreasing weights. Discount each container's score by its link density.
3. Select the top-scoring container and any siblings that continue it, excluding link lists.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from platetrace.llm.batches import map_slices
from platetrace.llm.columns import text_or_empty
from platetrace.llm.html_furniture import (
    ARTICLE_TAGS,
    has_article_marker,
    filter_boilerplate_elements,
)
from platetrace.llm.html_tree import HEADING_TAGS, Element, Page, TextRun, is_block

# These tags mark up prose, so their scores are assigned to the enclosing container.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_ROW_TAGS = frozenset("tbody tfoot thead tr".split())
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_COMMAS = ",،、，"
_FULL_PARAGRAPH_CHARS = 25
# Text directly inside a container, with no paragraph markup, is more likely a label or a slogan.
_BARE_TEXT_WEIGHT = 0.5
_ARTICLE_FACTOR = 1.5
_ARTICLE_TAG_BONUS = 3
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the :func:`main_text` of each page, without a shuffle.

    The text is empty if the HTML is null or has no article. All rows are kept, even duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", map_slices(extract_batch, text_or_empty(html), "string")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with entities decoded.

    Whitespace in a block, including a single ``<br>``, collapses to one space; two ``<br>`` tags
    end a block. Score ties go to the first container in the page. There is no limit on page
    length or nesting depth.
    """
    page = _ScoredPage(Page(html))
    if not page.scores:
        return ""
    article_roots = page.article()
    article_elements: set[Element] = set()
    for element in page.elements:
        if (
            element in article_roots
            or element.parent in article_elements
            and not page.is_link_list(element)
        ):
            article_elements.add(element)
    return "\n".join(
        text
        for _, text in _extract_text_blocks(
            [r for r in page.runs if r.element in article_elements]
        )
    )


class _ScoredPage:
    """A page with boilerplate removed and a content score for each remaining container."""

    def __init__(self, page: Page) -> None:
        content_elements, header_elements = filter_boilerplate_elements(page)
        text_elements = content_elements - header_elements
        self.elements = [
            element for element in page.elements if element in content_elements
        ]
        self.runs = [run for run in page.runs if run.element in text_elements]
        lengths = [
            len(run.text.strip()) * (run.element in text_elements) for run in page.runs
        ]
        self._chars = [0, *accumulate(lengths)]
        self._link_chars = [
            0,
            *accumulate(n * run.in_link for n, run in zip(lengths, page.runs)),
        ]

        root = page.elements[0]
        self._container = {root: root}
        for element in self.elements[1:]:
            is_container = is_block(element.tag) and element.tag not in _PROSE_TAGS
            self._container[element] = (
                element if is_container else self._container[element.parent]
            )

        raw_scores: dict[Element, float] = defaultdict(float)
        for run, text in _extract_text_blocks(self.runs):
            block_score = min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + min(
                len(text) / 100, 3
            )
            block_score += sum(map(text.count, _COMMAS))
            if run.element is self._container[run.element]:
                block_score *= _BARE_TEXT_WEIGHT
            for ancestor, weight in zip(
                self._containers_of(run.element), _ANCESTOR_WEIGHTS
            ):
                raw_scores[ancestor] += block_score * weight
        self.scores = {
            element: (
                raw_scores[element] + _ARTICLE_TAG_BONUS * (element.tag in ARTICLE_TAGS)
            )
            * (1 - self.link_density(element))
            * (_ARTICLE_FACTOR if has_article_marker(element) else 1)
            for element in self.elements
            if element in raw_scores and self.link_density(element) < 1
        }

    def article(self) -> set[Element]:
        """Return the top container, expanded to its enclosing article, and related siblings."""
        best = max(self.scores, key=self.scores.get)
        min_score = _SIBLING_SCORE_RATIO * self.scores[best]
        for ancestor in self._containers_of(best):
            if ancestor.tag == "article":
                best = ancestor
                break
        else:
            while best.parent and best.tag != "main" and self._is_part(best):
                best = best.parent
        siblings = (
            element for element in self.elements if element.parent is best.parent
        )
        return {
            best,
            *(
                sibling
                for sibling in siblings
                if self._continues(best, sibling, min_score)
            ),
        }

    def chars(self, element: Element) -> int:
        return self._chars[element.end] - self._chars[element.first]

    def link_density(self, element: Element) -> float:
        link_chars = self._link_chars[element.end] - self._link_chars[element.first]
        return link_chars / max(self.chars(element), 1)

    def is_link_list(self, element: Element) -> bool:
        is_grouping_tag = element.tag in ("div", "dl", "ol", "section", "table", "ul")
        return is_grouping_tag and self.link_density(element) > _MAX_LINK_DENSITY

    def _containers_of(self, element: Element | None) -> Iterator[Element]:
        while element:
            yield (element := self._container[element])
            element = element.parent

    def _is_part(self, element: Element) -> bool:
        """Return whether the element is a table row or row group, or has all its parent's text."""
        return element.tag in _ROW_TAGS or self.chars(element.parent) == self.chars(
            element
        )

    def _continues(self, best: Element, sibling: Element, min_score: float) -> bool:
        if self.link_density(sibling) > _MAX_LINK_DENSITY:
            return False
        same_tag = sibling.tag == best.tag
        if best.tag in ARTICLE_TAGS:
            return same_tag and self.scores.get(sibling, 0) >= min_score
        best_class = best.attributes.get("class")
        if same_tag and (
            best.tag == "section" or best_class == sibling.attributes.get("class", "")
        ):
            return True
        return sibling.tag in _PROSE_TAGS or self.scores.get(sibling, 0) >= min_score


def _extract_text_blocks(runs: list[TextRun]) -> list[tuple[TextRun, str]]:
    """Return the first run and whitespace-normalised text of each non-empty block."""
    groups = (list(group) for _, group in groupby(runs, key=lambda run: run.block))
    blocks = (
        (group[0], " ".join("".join(run.text for run in group).split()))
        for group in groups
    )
    return [(run, text) for run, text in blocks if text]
