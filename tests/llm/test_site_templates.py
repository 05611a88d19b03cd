"""Tests for main text extraction, using synthetic sites and pages."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_session_with_config, values
from trackwatch.llm import queries
from trackwatch.llm.corpus import read_table
from trackwatch.llm.site_templates import extract_main_text, find_templates

MARKUP_CASES = {
    None: "",
    "": "",
    "bare &amp;amp; text &#x41;&nbsp; 1 < 2": "bare &amp; text A 1 < 2",
    "<P>one\n two<p>th<B>re</b>e<br>four": "one two\n\nthree four",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>no --><p title='a>b'>yes": "yes",
    "<header>top</header><nav>menu</nav><div>body</div><aside>side</aside><footer>end</footer>": "body",
    "<p>out<article><header><h1 id=related-work>title</h1></header><p>in<footer>tags</footer></article>": "title\n\nin",
    "<main><p>a <span class=ad>buy <span>now</span></span>b<div class='x cookie-bar'>ok?</div></main>": "a b",
    "<article>post<section id=comments><article>first!</article></section><form>mail</form></article>": "post",
    "<form><div class=has-sidebar><article>wrapped<p hidden>secret</article></div></form>": "wrapped",
    "<div class='page menu-open'><article class=comments-closed>post<ol class=commentList><li>first!": "post",
    "<div id=cookieBanner>ok?</div><div class='menu menu-open'>home</div><div class=address>body": "body",
    "<ul><li class=share>tweet<li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": "a\n\nb\n\nc\n\nd\n\ne",
    "</div></p><b><p>mis</b>nested</p>tail<p": "misnested\n\ntail",
    "<div><a href=/>Home</a> | <a href=/a>About us</a></div><h1><a href=/t>T</a></h1>see <a href=x>this</a> one": (
        "T\n\nsee this one"
    ),
    "text<!-- never closed <p>gone": "text",
    "<div>" * 20_000 + "deep" + "<a href='" * 20_000: "deep",
}


def extract_page_texts(spark, pages, **options):
    """Return the main text of each (url, html) pair, in input order."""
    columns = {
        "page_id": range(len(pages)),
        "url": [url for url, _ in pages],
        "html": [text for _, text in pages],
    }
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, schema))
    ).selectExpr("*", "1 host", "2 text")
    return [
        text
        for _, text in values(
            extract_main_text(pages_df, find_templates(pages_df), **options),
            "page_id",
            "text",
        )
    ]


def test_extracts_text_from_varied_markup(spark):
    assert extract_page_texts(
        spark, [(None, markup) for markup in MARKUP_CASES]
    ) == list(MARKUP_CASES.values())
    assert extract_page_texts(spark, []) == []


def test_removes_unmarked_templates_only_on_host_where_they_repeat(spark):
    def make_page(page_id):
        menu = f"<div class=x{page_id}><ul><li><b title='visit {page_id}'>Home</b><li>About</ul></div>"
        return f"{menu}<div><p>{generate_text(page_id, 30)}</div><div>Offer {page_id % 3}</div>"

    pages = [
        (f"https://Site.example:{8000 + n}/{n}", make_page(n)) for n in range(60)
    ] + [("//other.example", make_page(60))]
    expected = [generate_text(n, 30) for n in range(60)] + [
        f"Home\n\nAbout\n\n{generate_text(60, 30)}\n\nOffer 0"
    ]
    assert extract_page_texts(spark, pages) == expected
    no_broadcast_session = create_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert extract_page_texts(
        no_broadcast_session, [*pages, (None, "no host")], broadcast_bytes=0
    ) == [*expected, "no host"]


def test_removes_site_wide_notice_but_keeps_quoted_paragraph(spark):
    articles = [[generate_text(n, 30), *["Often quoted."] * (n % 2)] for n in range(50)]
    pages = [
        (
            "http://a.example/",
            f"<article><p>{'<p>'.join(paragraphs)}<p>Subscribe!</article>",
        )
        for paragraphs in articles
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(paragraphs) for paragraphs in articles
    ]


@pytest.mark.parametrize("element", ["article", "main"])
def test_removes_notice_longer_than_article(spark, element):
    articles = [generate_text(n, 20) for n in range(30)]
    notice = f"<p>{generate_text(100, 40)}"
    pages = [
        ("http://a.example/", f"<{element}><p>{article}{notice}")
        for article in articles
    ]
    titled_pages = [
        f"<{element}><h1>Title {n}</h1><p>{article}{notice * 3}"
        for n, article in enumerate(articles)
    ]
    expected = articles + [
        f"Title {n}\n\n{article}" for n, article in enumerate(articles)
    ]
    assert (
        extract_page_texts(
            spark, pages + [("http://b.example/", page) for page in titled_pages]
        )
        == expected
    )


def test_removes_section_menu_but_keeps_page_specific_link(spark):
    menu = "<div><h2>Sport</h2><ul><li><a href=/f>Football</a><li><a href=/t>Tennis</a></ul></div>"
    pages = [
        f"<main>{menu * (n < 25)}<p>{generate_text(n, 30)}<p><a href=/s>Source {n}</a></main>"
        for n in range(100)
    ]
    expected = [f"{generate_text(n, 30)}\n\nSource {n}" for n in range(100)]
    assert (
        extract_page_texts(spark, [("http://a.example/", page) for page in pages])
        == expected
    )


def test_removes_menu_but_keeps_body_of_revisions_with_rewritten_paragraph(spark):
    intro = generate_text(100, 60)
    conclusion = generate_text(101, 60)
    menu = "<p><a href=/>More news</a>"
    edits = [generate_text(n, 20) for n in range(30)]
    pages = [
        ("http://a.example/", f"<article><h1>Title</h1><p>{intro}<p>{edit}{menu}")
        for edit in edits
    ]
    pages += [
        ("http://b.example/", f"<article><p>{intro}<p>{edit}<p>{conclusion}{menu}")
        for edit in edits
    ]
    expected = [f"Title\n\n{intro}\n\n{edit}" for edit in edits] + [
        f"{intro}\n\n{edit}\n\n{conclusion}" for edit in edits
    ]
    assert extract_page_texts(spark, pages) == expected


@pytest.mark.parametrize("revised", [False, True])
def test_keeps_text_of_duplicate_and_revised_articles(spark, revised):
    articles = [[generate_text(0, 50), f"Revision {n * revised}"] for n in range(30)]
    pages = [
        ("http://a.example/", f"<article><p>{'<p>'.join(paragraphs)}</article>")
        for paragraphs in articles
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(paragraphs) for paragraphs in articles
    ]


@pytest.mark.parametrize(
    ("element", "words"), [("div", 80), ("main", 80), ("article", 5)]
)
def test_site_wide_teasers_are_not_extracted_as_main_text(spark, element, words):
    teasers = "".join(
        f"<article><h2>Most read</h2><p>{generate_text(n, 20)}</article>"
        for n in (100, 101)
    )
    texts = [generate_text(n, words) for n in range(30)]
    assert (
        extract_page_texts(
            spark,
            [("http://a.example/", f"{teasers}<{element}>{text}") for text in texts],
        )
        == texts
    )


def test_keeps_article_when_only_adjacent_line_differs(spark):
    pages = [
        (
            "http://a.example/",
            f"<article>{generate_text(0, 50)}</article><p>Visitor {n}",
        )
        for n in range(30)
    ]
    assert extract_page_texts(spark, pages) == [generate_text(0, 50)] * 30


def test_extracts_full_article_from_every_sample_page(spark, corpus):
    def extract_article(markup):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = values(read_table(spark, corpus, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(markup), len(extract_article(markup)))
        for page_id, markup in pages
    ]
    assert (
        values(queries.page_texts(spark, corpus), "page_id", "text", "n_chars")
        == expected
    )
