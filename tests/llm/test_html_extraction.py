"""Tests for main-text extraction on synthetic HTML pages with known content."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import make_text, with_clashing_columns, words
from tests.support import assert_rows

BLOCKS = ["A title", make_text(80, 1), "Short.", make_text(30, 2), make_text(120, 3)]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(8, "menu"))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{make_text(150, ('remark', n))}</p></div>" for n in range(4)
)
BOILERPLATE_TEXT = make_text(25, "small print")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside>{COMMENTS_HTML}</aside><footer>{BOILERPLATE_TEXT}</footer>""",
    "named blocks": f"""<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div class="user_comments">{COMMENTS_HTML}</div></div>""",
    "unnamed blocks": f"""<div>{NAV_LINKS_HTML}</div><div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div>{BOILERPLATE_TEXT}</div>""",
    "blocks as paragraphs": f"""<div>{NAV_LINKS_HTML}</div><div>{"".join(f"<div>{b}</div>" for b in BLOCKS)}
        </div><div><p>{BOILERPLATE_TEXT}</p></div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td>{"<br><br>".join(BLOCKS)}
        <tr><td>{BOILERPLATE_TEXT}</table>""",
    "furniture inside": f"""<main><article><header><h1>{BLOCKS[0]}</h1></header><p>{BLOCKS[1]}
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{BLOCKS[2]}<p hidden>{BOILERPLATE_TEXT}<p>{BLOCKS[3]}
        <form><label>Name</label><input></form><blockquote><p>{BLOCKS[4]}</blockquote>{NAV_LINKS_HTML}
        <section id="comments"><article>{COMMENTS_HTML}</article></section></article></main>""",
    "all in one form": f"""<form><div class="sidebar-layout"><nav>{NAV_LINKS_HTML}</nav>
        <article>{ARTICLE_HTML}</article></div></form>""",
    "unnamed blocks in one form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "layout named after its sidebar": f"""<div class="sidebar-left"><nav>{NAV_LINKS_HTML}</nav>
        <div>{ARTICLE_HTML.replace("h1", "h2")}</div><div class="sidebar">{COMMENTS_HTML}</div></div>""",
    "two parts": f"""<div>{NAV_LINKS_HTML}</div><div><div><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}<p>{BLOCKS[2]}
        </div><div>{NAV_LINKS_HTML}</div><div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div>""",
    "dense quotation": f"""<div>{NAV_LINKS_HTML}</div><div><h1>{BLOCKS[0]}</h1><blockquote>
        {"".join(f"<p>{block}" for block in BLOCKS[1:])}</blockquote></div>""",
    "unnamed remarks": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><p>{make_text(200, 4)}</article></main>",
    "header of a post": f"""<div class="main-header"><h1>Site</h1></div><div class="post"><header>
        <h1>{BLOCKS[0]}</h1></header>{"".join(f"<p>{block}" for block in BLOCKS[1:])}</div>""",
    "nothing else": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>var t="</p><p>";</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n") == BLOCKS


TEASER_HTML = f"<article><h1>Next</h1><p>{make_text(12, 'teaser')}</p></article>"
LONG_ARTICLES = {
    "titled": f"<div>{ARTICLE_HTML}</div>",
    "untitled": f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "untitled article": f"<article><div>{ARTICLE_HTML.replace('h1', 'h2')}</div></article>",
    "blocks as paragraphs": f"<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "wrapped paragraphs": f"<div>{''.join(f'<div><p>{block}</div>' for block in BLOCKS)}</div>",
}


@pytest.mark.parametrize("story", LONG_ARTICLES)
def test_prefers_long_article_over_teaser_with_heading(story):
    for page in (
        LONG_ARTICLES[story] + TEASER_HTML,
        TEASER_HTML + LONG_ARTICLES[story],
    ):
        assert extract_page_text(page).split("\n") == BLOCKS
        # Navigation links lower the density threshold enough for the teaser to pass it too.
        assert "\n".join(BLOCKS) in extract_page_text(
            f"<div>{NAV_LINKS_HTML}</div>{page}"
        )


@pytest.mark.parametrize(
    "sizes", [(30, 200, 20), (150, 200, 150)], ids=["uneven", "even"]
)
@pytest.mark.parametrize(
    "openings",
    [
        ("div", "div", "div"),
        ("section class=intro", "section class=body", "section class=end"),
        ("div class=intro", "section", "div"),
    ],
    ids=["alike", "classes", "tags"],
)
def test_extracts_article_split_across_sibling_blocks(openings, sizes):
    page = f"<div>{NAV_LINKS_HTML}</div>" * 3
    expected = []
    for tag, n_words, n_paragraphs in zip(openings, sizes, (2, 4, 1)):
        paragraphs = [
            make_text(n_words, (n_paragraphs, n)) for n in range(n_paragraphs)
        ]
        page += (
            f"<{tag}>{''.join(f'<p>{x}</p>' for x in paragraphs)}</{tag.split()[0]}>"
        )
        expected += paragraphs
    assert extract_page_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "sibling",
    [
        "<div class=end>{}</div>",
        "<section>{}</section>",
        "<div><pre>{}</pre></div>",
        "<div><ul><li>{}</ul></div>",
        "<div><div><p>{}</div></div>",
        "<div>{0}<br>{0}</div>",
    ],
)
def test_includes_text_dense_sibling_without_direct_child_paragraphs(sibling):
    sibling_text = make_text(30, "end")
    page = f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>{sibling.format(sibling_text)}"
    assert extract_page_text(page).split("\n") == BLOCKS + [
        sibling_text
    ] * sibling.count("{")


def test_selects_outer_article_when_nested():
    inner_html = "".join(f"<p>{block}" for block in BLOCKS[1:])
    page = f"<article><h1>{BLOCKS[0]}</h1><article>{inner_html}</article></article>"
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt; &#233;&#x1F600;\n\t c&nbsp;d </p>",
            "a &amp; <b> é😀 c d",
        ),
        (
            "<P>un<B>bro</b>ken <a href='a>b'>link</a><br>next<p>last",
            "unbroken link\nnext\nlast",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p>kept</div></span> on<![odd]><?pi?></p><a href=", "kept on"),
        ("<p>kept<svg/> on<svg><text>no</text></svg><!-- cut short <p>no", "kept on"),
        ("<p>kept</p><script>cut short", "kept"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\N{REPLACEMENT CHARACTER}"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        (f"<div>{NAV_LINKS_HTML}</div>", ""),
        (f"<form><p>{BOILERPLATE_TEXT}</p><p><label>Name</label><input></form>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<a b='" * 50_000, ""),
    ],
    ids=lambda value: value[:20],
)
def test_handles_edge_case_markup(html, text):
    assert extract_page_text(html) == text


HTML_FRAGMENTS = "< > </ <p> </p> <div </div> <a> <li> <td> <h1> </h2> <article> <!-- --> <script> = ' & x"


@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", "\n"]), max_size=40).map(
        "".join
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_normalizes_whitespace_for_arbitrary_markup(html):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(html).splitlines()
    )


def test_links_reduce_composite_density():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert composite_density(100, 20, 4, 2, 0.1) == pytest.approx(expected)
    assert composite_density(100, 100, 4, 4, 0.1) == 0
    assert composite_density(100, 0, 4, 0, 0.1) > expected


def test_returns_one_output_row_per_input_row(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, "a", None),
        (2, None, ""),
        (None, "c", "<p>😀"),
        *[(4, "d", f"<p>{long_text}")] * 2,
    ]
    df = create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    pages_df = with_clashing_columns(df)
    expected = [(1, "a", "", 0), (2, None, "", 0), (None, "c", "😀", 1)]
    assert_rows(
        extract_main_text(pages_df),
        expected + [(4, "d", long_text, len(long_text))] * 2,
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
