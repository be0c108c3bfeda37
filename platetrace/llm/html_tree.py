"""Parse HTML, including malformed markup, into a tree of elements and their text runs."""

import re
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# A misnested end tag for one of these elements does not close the current block.
_FORMATTING_TAGS = frozenset("b big code em font i s small span strong u".split())
_IGNORED_TAGS = frozenset(("body", "head", "html"))
# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# This pattern never backtracks. As in browsers, unterminated markup consumes the rest of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text runs from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    first: int
    end: int = 0


@dataclass(slots=True)
class TextRun:
    """Text between two tags. Runs with the same ``block`` number render as one block."""

    text: str
    element: Element
    block: int
    in_link: bool


class Page:
    """A parsed page, with ``elements`` in pre-order and text ``runs`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", {}, None, 0)]
        self.runs: list[TextRun] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        self._block = 0
        self._after_break = False

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or tag in _IGNORED_TAGS:
                continue
            if markup["end"]:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, markup["attributes"])
            elif not markup["attributes"].endswith("/"):
                end_tag_pattern = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                position = end_tag_pattern.search(html, position).start()
        self._text(html[position:])
        self._close_from(0)

    def _text(self, text: str) -> None:
        if text:
            # Truncate long charrefs: int() rejects thousands of digits; eight is still out of range.
            text = (
                unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.runs.append(
                TextRun(text, self._open[-1], self._block, self._depth("a") > 0)
            )
            self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._block += self._after_break
            self._text(" ")
            self._after_break = True
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close_from(self._depth(*tags_to_close))
        if is_block(tag):
            self._block += 1
            if unclosed_depth := self._depth(
                "p", *(HEADING_TAGS if tag == "p" or tag in HEADING_TAGS else ())
            ):
                self._close_from(unclosed_depth)
        is_self_closing = raw_attributes.endswith("/") and not is_block(tag)
        if tag not in _VOID_TAGS and not is_self_closing:
            attributes = {
                k.lower(): v.strip("\"'").lower()
                for k, v in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(Element(tag, attributes, self._open[-1], len(self.runs)))
            self.elements.append(self._open[-1])

    def _end(self, tag: str) -> None:
        depth = self._depth(*(HEADING_TAGS if tag in HEADING_TAGS else (tag,)))
        if not depth:
            self._block += tag == "p"
        elif tag not in _FORMATTING_TAGS or not is_block(self._open[-1].tag):
            self._close_from(depth)

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of ``tags``, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.runs)
            self._block += is_block(element.tag)
            if element.parent:
                self._depths[element.tag].pop()


def is_block(tag: str) -> bool:
    """Return whether the tag is block-level, i.e. it starts and ends a block of text."""
    return tag in _BLOCK_TAGS
