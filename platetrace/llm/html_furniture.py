"""Separate candidate article content from boilerplate: menus, notices, adverts and comments."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Set
from itertools import accumulate

from platetrace.llm.html_tree import HEADING_TAGS, Element, Page

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object search select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
# Class or id words that indicate boilerplate. These match exactly; stems also match in compounds.
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsense adslot aside consent foot gdpr login modal notice pager promo "
    "recommended related replies reply respond share sharing side social".split()
)
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|copyright|disqus|footer|masthead|menu|nav$|"
    "navbar|navigation|newsletter|pagination|popup|sidebar|signup|sponsor|subscribe$|toolbar|"
    "topbar|widget"
)
# On a wrapper around the page's only article, these describe the layout (e.g. sidebar-left).
_LAYOUT_WORDS = frozenset("footer form menu nav navbar side sidebar widget".split())
ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as has-sidebar or tag-cookies describe state or topic, not the element type.
_MODIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:and|has|no|with|without)[-_]\S*|(?<!\S)(?:category|tag)[-_]\S*"
    r"|(?<!\S)(?:ads?|comments?|menu|nav|sidebar)[-_]+(?:closed|disabled|enabled|free|open)(?!\S)"
)
# Titles of comment threads, adverts and link sections in English, German, French and Spanish.
_BOILERPLATE_TITLE_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader |readers' |user )?comments|leave a (?:comment|reply)|advertisement"
    r"|sponsored(?: content| links)?|related (?:articles|posts|stories)|share this(?: article)?"
    r"|kommentare|anzeige|commentaires|publicité|comentarios|publicidad)[\d\W]*"
    r"|\d+ (?:comment|reply|replies|responses)",
    re.IGNORECASE,
)
_MAX_TITLE_CHARS = 40
_CONTAINER_TAGS = frozenset(("div", "section"))
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _PageOutline:
    """Title and article locations, used to override or supplement the class and id heuristics."""

    def __init__(self, page: Page) -> None:
        self._runs = page.runs
        self._chars = [0, *accumulate(len(run.text.strip()) for run in page.runs)]
        self._with_paragraph = _with_ancestors(
            element for element in page.elements if element.tag == "p"
        )
        self._with_title = _with_ancestors(
            element for element in page.elements if element.tag == "h1"
        )
        self._with_main = _with_ancestors(filter(_is_declared_main, page.elements))
        candidates = [
            element for element in self._with_paragraph if has_article_marker(element)
        ]
        innermost = set(candidates) - _with_ancestors(
            element.parent for element in candidates
        )
        articles = [
            element for element in innermost if not _is_likely_boilerplate(element)
        ]
        self._with_only_article = _with_ancestors(
            articles if len(articles) == 1 else []
        )
        self._with_only_article &= _with_ancestors(
            element for element in candidates if element.tag == "article"
        )

    def wraps_page(self, element: Element) -> bool:
        """Return whether the element wraps the article and is exempt from name-based filtering."""
        if element in self._with_main:
            return True
        text_length = self._chars[element.end] - self._chars[element.first]
        if element not in self._with_paragraph or 2 * text_length <= self._chars[-1]:
            return False
        is_wrapper = element in self._with_only_article and not _is_likely_boilerplate(
            element, _LAYOUT_WORDS
        )
        return is_wrapper or element in self._with_title

    def has_furniture_title(self, element: Element) -> bool:
        """Return whether a title like "12 Comments" is a container's lead heading or only text."""
        first_index = self._next_shown(element.first)
        if (
            element.tag not in _CONTAINER_TAGS
            or first_index >= element.end
            or element in self._with_title
        ):
            return False
        run = self._runs[first_index]
        next_index = self._next_shown(first_index + 1)
        if next_index < element.end:
            is_heading = (
                run.element.tag in HEADING_TAGS and run.element.parent is element
            )
            if not is_heading or self._runs[next_index].block == run.block:
                return False
        title_length = self._chars[first_index + 1] - self._chars[first_index]
        return title_length <= _MAX_TITLE_CHARS and bool(
            _BOILERPLATE_TITLE_PATTERN.fullmatch(run.text.strip())
        )

    def _next_shown(self, run_index: int) -> int:
        return bisect_right(self._chars, self._chars[run_index]) - 1


def filter_boilerplate_elements(page: Page) -> tuple[set[Element], set[Element]]:
    """Return the non-boilerplate elements and the article headers kept only for their headings."""
    outline = _PageOutline(page)
    with_heading = _with_ancestors(
        element for element in page.elements if element.tag in HEADING_TAGS
    )
    content_elements = {page.elements[0]}
    article_elements = set()
    header_elements = set()
    for element in page.elements[1:]:
        parent = element.parent
        if parent not in content_elements or _is_boilerplate(element):
            continue
        if not outline.wraps_page(element):
            if _is_likely_boilerplate(element) or outline.has_furniture_title(element):
                continue
            if element.tag not in HEADING_TAGS and (
                parent in header_elements or _is_header(element)
            ):
                if parent not in article_elements or element not in with_heading:
                    continue
                header_elements.add(element)
        if parent in article_elements or has_article_marker(element):
            article_elements.add(element)
        content_elements.add(element)
    return content_elements, header_elements


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _is_likely_boilerplate(
    element: Element, ignored_words: Set[str] = frozenset()
) -> bool:
    """Check for weak boilerplate signals, which can also appear on a whole-page wrapper."""
    if element.tag == "form":
        return "form" not in ignored_words
    words = (word for word in _get_class_id_words(element) if word not in ignored_words)
    return any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(word)
        for word in words
    )


def _is_declared_main(element: Element) -> bool:
    role = element.attributes.get("role")
    itemprop = element.attributes.get("itemprop")
    return element.tag == "main" or role == "main" or itemprop == "articlebody"


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in _get_class_id_words(element)


def has_article_marker(element: Element) -> bool:
    has_article_word = not _ARTICLE_WORDS.isdisjoint(_get_class_id_words(element))
    return has_article_word or element.tag in ARTICLE_TAGS or _is_declared_main(element)


def _get_class_id_words(element: Element) -> list[str]:
    """Return class and id words, skipping heading ids (topic names) and syntax highlighting."""
    if not element.attributes or element.parent.tag in ("code", "pre"):
        return []
    keys = ("class",) if element.tag in HEADING_TAGS else ("class", "id")
    names = " ".join(element.attributes.get(key, "") for key in keys)
    return re.findall("[a-z]+", _MODIFIER_PATTERN.sub("", names))
