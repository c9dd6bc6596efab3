"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.corpus import read_corpus
from hirelake.llm.html_blocks import leaf_blocks
from hirelake.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    extract_text_batch,
)
from tests.comparing import rows
from tests.llm.texts import generate_prose, table, with_clashing_columns

LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><div id=cookie-bar><p>{other}</p></div>
        <main><article>{article}</article>
        <section id=comments><h3>Comments</h3><article><p>{other}</p></article></section>
        </main><aside><h2>More</h2><p>{other}</p></aside><footer><p>{other}</p></footer>""",
    "named": """<body class="has-sidebar"><div class=topbar>{links}</div><div id=content><div class=entry>{article}
        <div class="share-box">Share this</div></div><div class="post-comments"><p>{other}</p></div></div>
        <div class=sideBar><p>{other}</p></div><form><p>Join our list.</p><input></form><div id=footer>© Site</div>""",
    "wrapped": """<form><div class=menu>{links}</div><main>{article}
        <div class=advert><p>{other}</p></div></main></form>""",
    "nested": """<article>{article}<aside><p>{other}</p></aside><footer>Filed today.</footer>
        <div class=comment><p>{other}</p></div></article>""",
    "table": """<table><tr><td>{links}<td>{article}<td class=ads>{other}<tr><td>© Site</table>""",
    "unnamed": """<div class=x1>{links}</div><div class=x2>{article}</div>
        <div class=x3>{links}</div><div>© Site</div>""",
}


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return fit_block_labeller(read_corpus(spark, sample_data, "pages"), max_pages=100)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>c --><p>a<b>b</b> c<p>d",
            ["ab c", "d"],
        ),
        (
            "<p> x &amp;amp;\n\t y&nbsp;&#x1F600;&lt;p&gt; <br>z </p>",
            ["x &amp; y 😀<p> z"],
        ),
        ("a<div>b<ul><li>c<li>d</ul>e</div></span></div>f", list("abcdef")),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button><p>1 < 2",
            ["b", "1 < 2"],
        ),
        ("<![odd[x]]>a &#" + "9" * 5000 + ";", ["a �"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["unseen", "references", "unclosed", "hidden", "malformed", "deep"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in leaf_blocks(page)] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-&#;='[? x",
                "<p>",
                "</p>",
                "<li>",
                "<a ",
                "<script>",
                "<![",
                "</div>",
            ]
        )
    )
)
def test_parses_arbitrary_markup_without_empty_blocks(fragments):
    assert all(block.text for block in leaf_blocks("".join(fragments)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layouts_unseen_in_training(model, layout):
    pages, expected = [], []
    for seed in range(0, 200, 10):
        block_texts = [
            generate_prose(size, seed + i)
            for i, size in enumerate([6, 70, 3, 4, 45, 5, 9, 20, 30])
        ]
        template = (
            "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul>"
        )
        template += "<blockquote>{}</blockquote><p>{}</p>"
        pages.append(
            LAYOUTS[layout].format(
                article=template.format(*block_texts),
                links=LINKS,
                other=generate_prose(50, seed + 9),
            )
        )
        expected.append("\n".join(block_texts))
    assert extract_text_batch(model, pages) == expected


def test_processes_edge_case_rows_independently(spark, model):
    paragraphs = [generate_prose(12, seed) for seed in range(9000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    pages = [
        (1, None, None),
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        (4, "u", f"<nav>{LINKS}"),
    ]
    pages_df = with_clashing_columns(
        table(spark, "pages", [*pages, (None, "u", "<article><p>😀</article>")]),
        "text",
        "n_chars",
    )
    text = "\n".join(paragraphs)
    expected = [
        (1, None, "", 0),
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", text, len(text)),
        (4, "u", "", 0),
    ]
    assert rows(extract_main_text(pages_df, model)) == [*expected, (None, "u", "😀", 1)]


def test_fit_and_extract_on_empty_table_returns_no_rows(spark):
    pages_df = table(spark, "pages", [])
    assert extract_main_text(pages_df, fit_block_labeller(pages_df)).count() == 0


def test_extracts_article_from_every_sample_page(spark, sample_data, model):
    def extract_expected_text(page):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
                    for fragment in fragments
                ),
            )
        )

    pages_df = read_corpus(spark, sample_data, "pages")
    actual = rows(extract_main_text(pages_df, model), "page_id", "text")
    assert actual == [
        (page_id, extract_expected_text(page)) for page_id, _, page in rows(pages_df)
    ]
