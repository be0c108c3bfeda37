"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platetrace.llm import queries
from platetrace.llm.html_text import extract_main_text, main_text
from tests.comparison import collect_sorted
from tests.llm import corpora

A, B, C = (
    f"{corpora.random_text(12, n)}, {corpora.random_text(12, n + 9)}." for n in range(3)
)
NOISE_HTML = f"<p>{', '.join(corpora.random_text(60, 20).split())}</p>"
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{corpora.random_text(9, n)}, more</a>' for n in range(9)
)


def test_extracts_exact_article_text_from_realistic_pages(spark, medium_dir):
    expected = []
    for page_id, url, page_html in corpora.read(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))

    assert collect_sorted(queries.page_texts(spark, medium_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{NOISE_HTML}</{tag}>"
            for tag in ("nav", "aside", "header", "footer", "form")
        ),
        *(
            f'<div class="{name}">{NOISE_HTML}</div>'
            for name in ("ad", "cookie-notice", "sideBar")
        ),
        *(
            f'<div id="{name}">{NOISE_HTML}</div>'
            for name in ("topnav", "userComments2")
        ),
        f'<section id="comments"><article>{NOISE_HTML}</article><article>{NOISE_HTML}</article></section>',
        f'<div role="navigation">{NOISE_HTML}</div>',
        f'<div style="display: none">{NOISE_HTML}</div><div hidden>{NOISE_HTML}</div>',
        f'<script>var x = "{NOISE_HTML}";</script><style>p {{}}</style><!-- {NOISE_HTML} -->',
        f"<div><ul>{LINKS_HTML}</ul></div>",
        f"<div> <h3>12 Comments</h3><div>{NOISE_HTML}</div><div>{NOISE_HTML}</div></div>",
        f"<section><h2>Kommentare (2)</h2>{NOISE_HTML}{NOISE_HTML}</section>",
        "<div><span>Advertisement</span></div>",
    ],
    ids=lambda boilerplate: boilerplate[:22],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(container, furniture):
    page = f"{furniture}<{container}>{ARTICLE_HTML}{furniture}<p>End.</p></{container}>{furniture}"

    assert main_text(page) == f"Title\n{A}\n{B}\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        f"{ARTICLE_HTML}<p>{C}</p>",
        f"<div>Since 1999</div><div><div>{ARTICLE_HTML}</div><div><p>{C}</p></div></div>",
        f"<div><h1>Title</h1><div id=story><p>{A}<p>{B}</div><p>{C}</p><div>Print</div></div>",
        f"<article><section>{ARTICLE_HTML}</section><section><p>{C}</p></section></article><p>Else</p>",
        f"<article><header><h1>Title</h1><p>By me</p></header><p>{A}<p>{B}<ul><li>{C}</article>",
        f'<div id=post><div class="post-header"><h1>Title</h1>By me</div><p>{A}<p>{B}<p>{C}</div>',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<p>{C}<tr><td>(c) 1999</table>",
        f'<form><div class="has-sidebar">{ARTICLE_HTML}<blockquote>{C}</blockquote></div></form>',
        f"<div>Title<br><br>{A}<br> <br>{B}<hr>{C}</div>",
        f"<HEAD><TITLE>Not this</TITLE><H1>Title<P><B>{A}<P>{B}</B></I></DIV><P>{C}<a href='",
    ],
    ids=range(10),
)
def test_extracts_article_from_varied_layouts(page):
    assert main_text(page) == f"Title\n{A}\n{B}\n{C}"


@pytest.mark.parametrize(
    "frame",
    [
        '<div class="page sidebar-left"><article>{}</article></div>',
        "<form><div><article>{}</article></div></form>",
        '<div class="content-with-sidebar"><div>{}</div></div>',
        f'<article class="post comments-open">{{}}</article><div id=comments>{NOISE_HTML}</div>',
        f'<div class="widget"><div itemprop="articleBody">{{}}</div></div><aside>{NOISE_HTML}</aside>',
        f'<div class="ad-layout"><div role="main">{{}}</div><div class="ad">{NOISE_HTML}</div></div>',
        f'<div>{{}}</div><div id="comments"><article>{NOISE_HTML}</article></div>',
        f'<main>{{}}</main><div class="sidebar"><article>{NOISE_HTML}</article></div>',
        f'<div class="post">{{}}</div><div class="sidebar"><article>{NOISE_HTML}</article></div>',
        "<div><div>Advertisement</div>{}</div>",
    ],
    ids=range(10),
)
def test_article_wrapper_is_not_boilerplate_regardless_of_name(frame):
    assert (
        main_text(frame.format(f"<h2>Title</h2><p>{A}</p><p>{B}</p>"))
        == f"Title\n{A}\n{B}"
    )


@pytest.mark.parametrize(
    "opening, text",
    [
        ("<h2>Comments on the draft</h2>", "Comments on the draft"),
        ("<h2>Comments <i>in C</i></h2>", "Comments in C"),
        ("<p><b>Advertisement</b> pays.</p>", "Advertisement pays."),
        ("<h1>Advertisement</h1>", "Advertisement"),
    ],
)
def test_keeps_content_starting_with_boilerplate_keyword(opening, text):
    assert main_text(f"<section>{opening}<p>{A}</p></section>") == f"{text}\n{A}"


def test_prefers_short_article_element_over_plain_divs():
    assert (
        main_text(f"<div>{A}</div><article><p>Yes.</p></article><div>{B}</div>")
        == "Yes."
    )


def test_headings_and_code_are_not_treated_as_boilerplate():
    page = f'{ARTICLE_HTML}<h2 id="related-work">More</h2><pre>x <span class="comment"># y</span></pre>'

    assert main_text(page) == f"Title\n{A}\n{B}\nMore\nx # y"


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p title="a>b"> 1 &lt; 2 < 3,\n&amp;amp;&nbsp;<b>bo</b>ld<br>&#x1F600; <a>link</a> </p>'

    assert main_text(page) == "1 < 2 < 3, &amp; bold 😀 link"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "</p>", "<main>"]
)
def test_deeply_nested_pages_parse_in_linear_time(opening):
    assert main_text(opening * 30_000 + A) == A


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;='\" !-x9",
                "<p>",
                "</p>",
                "<a>",
                "<li>",
                "<div",
                "</div>",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_handles_malformed_html(parts):
    assert all(
        line == " ".join(line.split()) for line in main_text("".join(parts)).split("\n")
    )


def test_pages_without_article_return_empty_text(spark):
    sources = [None, "", "<nav>menu</nav>", f"<ul>{LINKS_HTML}</ul>"]
    pages = spark.createDataFrame(
        [(page, "old") for page in sources], "html string, text string"
    )

    extracted = extract_main_text(corpora.with_colliding_columns(pages))

    assert collect_sorted(extracted.select("text")) == [("",)] * 4
    corpora.assert_colliding_columns_preserved(extracted)
