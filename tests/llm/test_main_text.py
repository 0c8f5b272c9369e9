"""Tests for main text extraction from HTML pages with known article content in various layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skipscan.llm import queries
from skipscan.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import make_prose
from tests.support import to_multiset, run_sql

BLOCKS = [
    "The headline",
    make_prose(1, 70),
    "A heading",
    make_prose(2, 50),
    "Yes.",
    "first",
    "second",
    make_prose(3, 60),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}</p><h2>{}</h2><p>{}<p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS[1:]
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose(n, 3)}</a></li>' for n in range(8))
    + "</ul>"
)
NOTICE, ADVERT, SMALL_PRINT = (
    make_prose(name, 25) for name in ("notice", "advert", "small print")
)
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{make_prose(n, 60, 'de')}</p></div>" for n in range(5)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}</header>{BODY}
        <aside>{ADVERT}</aside><footer>{SMALL_PRINT}</footer></article><section>{COMMENTS}</section></main>
        <form><p>{NOTICE}</p><button>Send</button></form>""",
    "named boxes": f"""<body class="has-sidebar"><div id="cookieNotice">{NOTICE}</div>
        <div class="top-menu">{LINKS}</div>
        <div class="post">{HEADLINE}<div class="ad slot">{ADVERT}</div><div class="text">{BODY}</div></div>
        <div id="comments">{COMMENTS * 9}</div><div class="site_footer">{SMALL_PRINT}</div>""",
    "meaningless names": f"""<div class="w"><div class="a">{LINKS}</div><div class="b"><p>{NOTICE}</p></div>
        <div class="c">{HEADLINE}{BODY}</div><div class="d"><h3>More</h3>{LINKS}<p>{ADVERT}</p></div>
        <div class="e">{COMMENTS}</div><div class="f">{SMALL_PRINT}</div></div>""",
    "bare boxes": f"<div>{LINKS}</div>{HEADLINE}<div>{BODY}</div><div><p>{SMALL_PRINT}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<td>{ADVERT}<tr><td>{SMALL_PRINT}</table>",
    "all in a form": f'<form><nav>{LINKS}</nav><div class="with-sidebar">{HEADLINE}{BODY}</div></form>',
    "comments beside the text": f'<div class="c">{HEADLINE}<div>{BODY}</div><div class="e">{COMMENTS}</div></div>',
    "titled boxes": f"""<main>{HEADLINE}<div><b>Advertisement</b><p>{ADVERT}</div>{BODY}
        <div><h3>1 comment</h3><p>{make_prose(1, 60, "de")}</div></main>""",
    "advert first": f"{HEADLINE}<div><div>Advertisement</div>{BODY}</div>",
    "no h1": f'<nav>{LINKS}</nav><div class="post tag-cookies with-sidebar"><h2>{BLOCKS[0]}</h2>{BODY}</div>',
    "unclosed menu": f"<nav>{LINKS}<main>{HEADLINE}{BODY}</main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<p> a&amp;lt; &#x1F525;&nbsp;\n&eacute; <b>b</b>old 1 < 2<br>next",
            "a&lt; \U0001f525 é bold 1 < 2\nnext",
        ),
        (
            '<title>T</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">text',
            "text",
        ),
        (
            "<p>shown <span hidden>no</span><i style='display: none'>no</i>here",
            "shown here",
        ),
        (
            '<p>One, with a <a href="/">link</a> in it.<p><a href="/">A link</a>',
            "One, with a link in it.\nA link",
        ),
        (
            "<div class=a><p>Equal, one.</div><div class=b><p>Equal, two.</div>",
            "Equal, one.\nEqual, two.",
        ),
        (f"<nav>{LINKS}</nav><article></article><footer>{SMALL_PRINT}</footer>", ""),
        (LINKS, ""),
        (
            f"<div>{NOTICE}</div><div class=story><h1>Brief</h1><p>Just this.</div>",
            "Brief\nJust this.",
        ),
        pytest.param("<p>&#" + "9" * 5_000 + ";<![weird]>", "�", id="absurd reference"),
        pytest.param(
            "<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep", id="very deep"
        ),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(LAYOUTS.values()))
            + [*"<>&;#![-\"' a", "x, y."]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n")
    )


def test_extracts_articles_from_sample_corpus(spark, data_root):
    expected = []
    for page_id, url, page in run_sql(
        data_root / "sf0.01", "SELECT page_id, url, html FROM pages"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        queries.page_texts(spark, str(data_root / "sf0.01"))
    ) == to_multiset(expected)


def test_handles_null_empty_duplicate_and_long_pages(table):
    pages = [None, "", "<p>é", "<p>é", "<p>Line, again." * 30_000]
    extracted_df = extract_main_text(
        table(
            [(page, "old", 7) for page in pages], "html string, Text string, other int"
        )
    )
    expected_texts = ["", "", "é", "é", "\n".join(["Line, again."] * 30_000)]
    assert to_multiset(extracted_df) == to_multiset(
        (page, 7, text, len(text)) for page, text in zip(pages, expected_texts)
    )
