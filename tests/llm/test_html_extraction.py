"""Tests that articles are extracted in full and without boilerplate. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from slipgauge.llm import jobs
from slipgauge.llm.html_extraction import extract_article_text, extract_articles
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows, random_text

ONE = random_text(1, 40)
TWO = random_text(2, 30)
ASIDE = random_text(3, 20)
LONG = random_text(4, 150)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>End.</p>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 6)}</a>" for n in range(9))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}"
    f"<footer>{ASIDE}</footer></article><aside>{LONG}</aside></main><form>{ASIDE}</form>",
    "named boxes": f"<div id=topBar class=cookie-note>{ASIDE}</div><div class='post has-sidebar'>"
    f"{BODY}<div class=shareButtons>Share</div></div><div id=comments><p>{LONG}</div>",
    "unnamed boxes": f"<div>{LINKS}</div><div>{ASIDE}</div><div><div>{BODY}</div>"
    f"<div><h3>More</h3><p>{ASIDE}</p></div><div><div><p>{LONG}</p></div></div></div>",
    "misleading names": f"<form><div class=content-sidebar-wrap><div>{BODY}</div>"
    f"<div class=sidebar><p>{LONG}</div></div></form>",
    "no box": f"<div>{ASIDE}</div>{BODY}<div><p>{ASIDE}</div><div>Small print</div>",
    "one box": f"<div>{LINKS}<div>{ASIDE}</div>{BODY}<div>Small print</div></div>",
    "headline apart": f"<div><h2>Title</h2></div><div><p>{ONE}<p>Yes.<p>{TWO}<p>End.</div>",
    "split in two": f"<div><h1>Title</h1><div class=a><p>{ONE}<p>Yes.</div>"
    f"<div class=b><p>Buy</div><div class=c><p>{TWO}<p>End.</div></div><div><p>{ASIDE}</div>",
    "long comment": f"<div>{BODY}</div><div><p>{LONG * 9}</div>",
    "nested comment": f"<article>{BODY}<div><a href=/>Buy</a></div><article>{LONG}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>{ASIDE}<tr><td>Small print</table>",
    "links around": f"<div>{LINKS}{BODY}{LINKS}</div>",
    "interrupted": f"<div><h1>Title</h1><p>{ONE}<div class=ad>{LONG}</div><div><p>Yes.</div>"
    f"{LINKS}<p>{TWO}<p class=promo>Buy<p>End.</div>",
    "sections": f"<div><h1>Title</h1><section><p>{ONE}<p>Yes.</section>"
    f"<section><p>{TWO}<p>End.</section></div>",
    "line breaks": f"<div>{ASIDE}</div><div>Title<br>{ONE}<br/><br>Yes.<BR>{TWO}<br>End.</div>",
    "teasers": f"<article><h2>Other</h2><p>{LONG}</article><article>{BODY}</article>",
    "wrapped in a form": f"<form><nav>{LINKS}<article><header><h1><a href=/>Title</a></h1></header>"
    f"<div>{ONE}</div><div>Yes.</div><p hidden>x<p>{TWO}<p>End.</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Title</title><style>p>a{}</style><script>a='</p><p>x'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body class=sidebar>\n{LAYOUTS[layout]}<!-- <p>x -->"
    assert extract_article_text(page) == f"Title\n{ONE}\nYes.\n{TWO}\nEnd."


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p title='a>b'> A<b>B</b> &amp;lt; &#233;&nbsp;\n<a href=x>link</a> 1 < 2 &lt;p&gt;"
    assert extract_article_text(page) == "AB &lt; é link 1 < 2 <p>"


@pytest.mark.parametrize(
    "page", ["", LINKS, "<script>never closed", "<p", "<nav>Menu</nav>"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article_text(page) == ""


@pytest.mark.parametrize(
    "noise",
    ["<div>", "</p>", "<b><", "<a x='", "<!--", "<p =", "&#1", "&#" + "1" * 5000],
)
def test_handles_long_malformed_markup(noise):
    page = "<article><h1>Title</h1></article>" + noise * (250_000 // len(noise))
    assert extract_article_text(page) == "Title"


def test_boilerplate_keywords_are_ignored_in_heading_anchors_and_code():
    page = (
        "<article><h2 id=related-work>Related</h2><pre>x <i class=comment># y</i></pre>"
    )
    assert extract_article_text(page) == "Related\nx # y"


def test_ties_resolve_to_first_candidate():
    assert (
        extract_article_text("<div><p>first</p></div><div><p>other</p></div>")
        == "first"
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(jobs.article_texts(spark, sample_dir)) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_rows_and_replaces_text_column(spark, rows):
    result_df = extract_articles(make_documents(spark, rows), html_col="text").select(
        "doc_id", "text"
    )
    assert sorted_rows(result_df) == sorted_rows(
        (n, " ".join((text or "").split())) for n, text in rows
    )
