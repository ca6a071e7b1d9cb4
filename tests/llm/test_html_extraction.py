"""Test main text extraction on synthetic HTML pages with known article text."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import sort_by_id, generate_text, read_sorted_rows, table
from wearline.llm import queries
from wearline.llm.html_extraction import extract_main_text, with_main_text

A, B, C = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 50, 20)}." for seed in range(3)
)
FILLER_HTML = f"<p>{generate_text(7, 60)}, and more, and more.</p>" * 6
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}, with news</a>' for n in range(30)
)
BOILERPLATE = {
    "menu": f"<nav><ul>{LINKS_HTML}</ul></nav>",
    "unmarked menu": f"<div><ul>{LINKS_HTML}</ul></div>",
    "footer": f"<footer>{FILLER_HTML}</footer>",
    "sidebar": f"<aside>{FILLER_HTML}</aside>",
    "named sidebar": f'<div id="rightSidebar">{FILLER_HTML}</div>',
    "notice": f'<div class="cookie-notice">{FILLER_HTML}</div>',
    "dialog": f'<div role="dialog">{FILLER_HTML}</div>',
    "advert": f"<div class=ad>{FILLER_HTML}</div>",
    "form": f"<form><p>{C}</p><input name=mail><button>Send</button></form>",
    "script": f'<script>document.write("</p>{FILLER_HTML}")</script>',
    "style": "<style>p > a { color: red }</style>",
    "comment markup": f"<!-- {FILLER_HTML} -->",
    "reader comments": f'<section id="comments"><article>{FILLER_HTML}</article></section>',
    "hidden": f'<div style="display: none">{FILLER_HTML}</div>',
}


@pytest.mark.parametrize("clutter", BOILERPLATE.values(), ids=BOILERPLATE)
@pytest.mark.parametrize("tag", ["article", "main", "div", "td"])
def test_removes_boilerplate_inside_and_outside_article(clutter, tag):
    article = f"<{tag}><h1>Title</h1><p>{A}</p>{clutter}<p>{B}</p><p>End</p></{tag}>"
    page = f"<html><head><title>Site</title></head><body>{clutter}{article}{clutter}</body></html>"
    assert extract_main_text(page) == f"Title\n\n{A}\n\n{B}\n\nEnd"


def test_removes_site_header_and_keeps_article_header():
    site_header = f"<header><h1>Site</h1><p>{C}</p></header>"
    article = f"<article><header><h2>Title</h2></header><div><p>{A}</p></div></article>"
    assert extract_main_text(site_header + article) == f"Title\n\n{A}"


def test_keeps_sibling_elements_with_article_content():
    first = f"<div><p>{A}</p><p>{B}</p></div>"
    second = f"<div><p>{C}</p></div>"
    page = f"<ul>{LINKS_HTML}</ul><h1>Title</h1>{first}<div>Print</div>{second}<p>So it ends.</p>"
    assert extract_main_text(page) == f"Title\n\n{A}\n\n{B}\n\n{C}\n\nSo it ends."


def test_prefers_prose_over_larger_container_with_high_link_density():
    teasers = f'<p><a href="/">{C}</a></p>' * 9
    assert extract_main_text(f"<div>{teasers}</div><div><p>{A}</p></div>") == A


@pytest.mark.parametrize(
    "wrapper", ["<form>", "<div id=sidebar-layout>", "<body class=nav>"]
)
def test_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert (
        extract_main_text(f"{wrapper}<div><h1>Title</h1><p>{A}<p>{B}</div>")
        == f"Title\n\n{A}\n\n{B}"
    )


def test_prefers_br_separated_article_over_comment_paragraphs():
    page = f"<div>{A}<br><br>{B}</div>{BOILERPLATE['reader comments']}"
    assert extract_main_text(page) == f"{A}\n\n{B}"


@pytest.mark.parametrize("main", ["<main>", "<div role=main>"])
def test_prefers_main_element_over_longer_prose_unless_empty(main):
    other_section = f"<section><div>{f'<p>{A}</p>' * 20}</div></section>"
    assert (
        extract_main_text(f"{other_section}{main}<h1>Title</h1><p>Soon.")
        == "Title\n\nSoon."
    )
    assert extract_main_text(other_section + main) == "\n\n".join([A] * 20)


def test_preserves_anchored_headings_and_highlighted_code():
    title = "<header><h1>Title</h1></header>"
    heading = '<h2 id="side-effects"><a class="header" href="#side-effects">Side effects</a></h2>'
    code = '<pre><code>run() <span class="comment"># once</span></code></pre>'
    page = f"<main>{title}<div>{heading}</div><p>{A}</p>{code}</main>"
    assert extract_main_text(page) == f"Title\n\nSide effects\n\n{A}\n\nrun() # once"


def test_content_takes_precedence_over_class_names():
    article = f'<div class="has-comments tag-cookies"><p>{A}<p>{B}</div>'
    page = f'<section>{article}</section><div><p>Site</div><div><div class="text">Hi</div></div>'
    assert extract_main_text(page) == f"{A}\n\n{B}"


def test_handles_character_references_whitespace_and_unclosed_tags():
    page = (
        "<ARTICLE><p title='a > b'> Fish&nbsp;&amp;\n\tchips &lt;b&gt; &#x1F642; &amp;amp; 1 < 2"
        "<p><b>bo</b>ld<br>line<br> <br>next<ul><li>one<li>two</ul></span>tail"
    )
    blocks = [
        "Fish & chips <b> 🙂 &amp; 1 < 2",
        "bold line",
        "next",
        "one",
        "two",
        "tail",
    ]
    assert extract_main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<a ", "<!--", "<", "</i>", '<a b="', "&#1"]
)
def test_parses_pathological_markup_in_linear_time(opening):
    assert extract_main_text(f"<article><p>{A}</p></article>" + opening * 100_000) == A


def test_replaces_oversized_character_reference():
    assert extract_main_text(f"<p>a&#{'9' * 5000};b") == "a\N{REPLACEMENT CHARACTER}b"


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &x", "<p>", "</p>", "<div>", "</div>", "<li>", "<h1>"]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_null_empty_and_very_long_pages(spark):
    rows = enumerate([None, "", "<nav>Home</nav>", f"<p>{A}</p>" * 10_000])
    pages = with_main_text(table(spark, "page_id long, html string", rows))
    assert [page.text for page in sort_by_id(pages)] == [
        "",
        "",
        "",
        "\n\n".join([A] * 10_000),
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    results = sort_by_id(queries.page_texts(spark, sample_dir))
    for page, row in zip(read_sorted_rows(sample_dir, "pages"), results, strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert row == (page["page_id"], page["url"], expected, len(expected))
