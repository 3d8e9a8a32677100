"""Test minimum cuts against brute force, and main text extraction on synthetic HTML pages."""

import re
from html import unescape
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, write_table
from wagepanel.llm import queries
from wagepanel.llm.main_text import (
    PRIOR_WEIGHTS,
    fit_block_classifier,
    extract_page_text,
)
from wagepanel.llm.min_cut import find_min_cut
from wagepanel.storage import read_table

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), **dict.fromkeys(("url", "html", "text"), pa.string())}
)

ONE, TWO, THREE, NOISE = (generate_text(45, seed) + "." for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{name}">{name} page</a>' for name in ("home", "news", "shop")
)
BODY = f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</p><ul><li>first<li>second</ul><p>{THREE}</p>"
CONTENT = f"Title {ONE} Yes. {TWO} first second {THREE}"

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}"
    f'</article><section id="comments"><article><p>{NOISE}</article></section></main>'
    f"<aside><p>{NOISE}</aside><div>{NOISE}</div><footer>{NOISE}",
    "class names": f'<body class="sidebar-left"><div class="page has-sidebar"><div id="topNav">'
    f'{LINKS}</div><div class="cookie-notice"><p>{NOISE}</div><div class="post-body">{BODY}</div>'
    f'<div class="comment-list"><p>{NOISE}</div></div>',
    "no hints": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div><div>Call us"
    f" today</div><ul>{LINKS}</ul></div><div>&copy; 2020 Example</div>",
    "prose around it": f"<div><p>{NOISE}</div><h1>Site</h1><ul>{LINKS}</ul>"
    f"<div>{BODY.replace('h1', 'h2')}</div><div><h3>Yours</h3>{f'<div><p>{NOISE}</div>' * 2}</div>",
    "sections": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{ONE}<p>Yes.</div><div><p>{TWO}<ul>"
    f"<li>first<li>second</ul></div><div><p>{THREE}</div></div><div><div><p>{NOISE}</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "interrupted": f"<article><header><h1><a href=/>Title</a></h1><p>Share this</header><p>{ONE}"
    f'<div class="ad">{NOISE}</div><p>Yes.<span class="sponsored">Buy</span><form><label>Mail'
    f"<input><button>Go</button></form><p hidden>{NOISE}<p>{TWO}<script>x='</p>'</script><ul>"
    f"<li>first<li>second</ul><p>{THREE}</p><ul>{LINKS}</ul></article>",
    "form around the page": f'<form><ul>{LINKS}</ul><div class="content">{BODY}</div>'
    f'<div class="footer">{NOISE}</div></form>',
    "wrappers named after furniture": f'<form><nav>{LINKS}</nav><div class="content-sidebar-wrap">'
    f"<article>{BODY}</article><aside>{f'<p>{NOISE}' * 9}</aside></div></form>",
    "state in a class name": f'<nav>{LINKS}</nav><article class="post comments-open">{BODY}'
    f'</article><div class="comments"><p>{NOISE}</div>',
    "unclosed header": f"<header><ul>{LINKS}</ul><article>{BODY}</article><footer>{NOISE}",
    "unclosed menu": f"<nav><ul>{LINKS}</ul><div>{BODY}</div><footer>{NOISE}",
    "teasers": f"<main><article>{BODY}</article><section><h2>More</h2>"
    f"{f'<article><h3><a href=/x>Other story</a></h3><p>{NOISE}</article>' * 2}</section></main>",
    "replies in the article": f"<article>{BODY}<section>{f'<article><p>{NOISE}</article>' * 2}",
    "prose in the main column": f"<main><div><p>{NOISE}</div><article>{BODY}</article><p>{NOISE}",
    "invisible": f'<article>{BODY}<p style="visibility: hidden">{NOISE}</article>',
}
MARKUP = re.findall(r"<[^<>]*>|[<>&]", "".join(LAYOUTS.values()))


@pytest.fixture(scope="module")
def fitted(spark, sample_corpus):
    return fit_block_classifier(
        read_table(spark, sample_corpus, "pages"), sample_pages=100
    )


def extract_article_text(html):
    article = re.search("(?s)<article>(.*)</article>", html)[1]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


nodes = st.integers(0, 6)


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(nodes, nodes, st.integers(0, 6)), max_size=14),
)
def test_min_cut_cost_matches_brute_force(gains, edges):
    def compute_cost(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(gain for gain, label in zip(gains, labels) if label)

    assert compute_cost(find_min_cut(gains, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_content_from_unseen_layouts(fitted, layout):
    assert fitted != PRIOR_WEIGHTS
    for weights in (PRIOR_WEIGHTS, fitted):
        assert (
            extract_page_text(f"<title>Tab</title>{LAYOUTS[layout]}", weights)
            == CONTENT
        )


def test_extracts_sample_pages_without_semantic_tags(sample_corpus, fitted):
    pages = pq.read_table(f"{sample_corpus}/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub('(article|nav|footer|div class="ad")>', "div>", page) for page in pages
    ]
    exact_matches = [
        extract_page_text(html, fitted) == extract_article_text(page)
        for html, page in zip(stripped_pages, pages)
    ]
    assert sum(exact_matches) > 0.95 * len(pages)


def test_ambiguous_block_is_classified_by_neighbours():
    link = '<p><a href="/more">the full report</a></p>'
    assert "report" in extract_page_text(
        f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>"
    )
    assert "report" not in extract_page_text(
        f"<article><p>{ONE}</p><div><div>{link * 3}</div></div>"
    )


@pytest.mark.parametrize(
    "html",
    [
        "<header><h1>Site</h1><p>All the news of the valley.</header><article></article>",
        f'<header><h1>Site</h1></header><div id="comments">{f"<p>{NOISE}" * 5}</div>',
    ],
)
def test_boilerplate_only_page_returns_empty_text(html):
    assert extract_page_text(html) == ""


def test_prefers_short_article_over_long_header():
    header = f"<header><h1>Site</h1>{f'<p>{NOISE}' * 5}</header>"
    assert (
        extract_page_text(f"{header}<article><p>Closed today.</article>")
        == "Closed today."
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600;&nbsp; un<b>bro</b>ken<br>line"
    assert (
        extract_page_text(html + f"<!-- x --> &#{'9' * 5000};<![x]>")
        == "a&b <i> é😀 unbroken line �"
    )


def test_handles_long_deeply_nested_pages():
    assert extract_page_text("<article>" + "<div><b>word " * 20_000) == " ".join(
        ["word"] * 20_000
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP) | st.text()))
def test_collapses_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_query_returns_article_text_for_each_sample_page(spark, sample_corpus):
    expected = []
    for page in pq.read_table(f"{sample_corpus}/pages.parquet").to_pylist():
        text = extract_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        collect_rows(queries.html_main_text(spark, sample_corpus)), expected
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_query_handles_edge_case_rows_and_empty_table(spark, tmp_path, copies):
    rows = [(1, None, None, ""), (None, "u", "", ""), (3, "u", f"<nav>{ONE}", "")]
    rows += [(4, "u", "<main>😀 é", "😀 é"), (5, "u", ONE, ONE)]
    records = [
        dict(zip(PAGES_SCHEMA.names, (*row[:3], "clash"))) for row in rows * copies
    ]
    corpus_dir = write_table(
        tmp_path, "pages", pa.Table.from_pylist(records, PAGES_SCHEMA)
    )
    expected = [
        (page_id, url, text, len(text)) for page_id, url, _, text in rows * copies
    ]
    assert_same_rows(collect_rows(queries.html_main_text(spark, corpus_dir)), expected)
