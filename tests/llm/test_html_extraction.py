"""Tests for main text extraction from HTML. All pages, including the malformed markup, are synthetic."""

import html
import re

import pytest

from sunloom.llm.html_extraction import extract_main_text, find_site_templates
from sunloom.llm.html_outline import FURNITURE, Outline
from sunloom.session import create_small_dataframe
from tests.llm.corpora import sample_rows, with_conflicting_columns
from tests.support import tuples

SCHEMA = "page_id long, url string, html string"


def make_pages(spark, rows: list[tuple]):
    return create_small_dataframe(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMA
    )


def extract_texts(pages_df) -> list[str]:
    return [text for _, text in tuples(extract_main_text(pages_df), "page_id", "text")]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</b>c\n d<p>e<br>f</i></div>", ["a bc d", "e", "f"]),
        ("1 < 2 &amp;amp; &#233;&#x41;&nbsp;&lt;p&gt;", ["1 < 2 &amp; éA <p>"]),
        (
            "<title>t</title><script>x='</p><p>'</SCRIPT ><!-- <p>c --><p title='a>b'>kept<style>open",
            ["kept"],
        ),
        (
            "<ul><li class=ad>buy<li>one<li>two</ul><table><tr><td>a<td>b",
            ["one", "two", "a", "b"],
        ),
        (
            "<p>a <span class='Ad-slot'><span>x</span>y</span>b<p class=address>c<p hidden>d",
            ["a b", "c"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar>a</div><div id=comments><article>b</article></div>",
            ["a"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by me</header>text",
            ["Title", "text"],
        ),
        (
            "<form><p>name</form><aside>x</aside><div role=navigation>y</div>z<svg/>!<a href='open",
            ["z!"],
        ),
        (
            "<div>" * 50_000 + "deep &#" + "9" * 5_000 + ";" + "<a " * 50_000,
            ["deep \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=range(9),
)
def test_outline_parses_malformed_html_and_flags_marked_boilerplate(page, expected):
    assert [
        block.text for block in Outline(page).blocks if block.marking != FURNITURE
    ] == expected


def test_removes_repeated_subtrees_per_host(spark, either_plan):
    render_page = "<div><div>Welcome</div><div>Visit {}</div></div><div>{}</div><div><a href=/{}>Next {}</a></div>".format
    plain_pages = [
        (f"https://me@A.example:80/{n}", render_page("us", f"story {n}", n, n))
        for n in range(30)
    ]
    render_article = (
        "<article><p>news {}<p>{}<div>Tell your friends</div></article>stray".format
    )
    article_pages = [
        (f"http://b.example/{n}", render_article(n, "a common quote" if n % 2 else ""))
        for n in range(10)
    ]
    other_host_pages = [("http://c.example/", render_page("us", "copied", 0, 0))] * 6
    pages_df = make_pages(spark, plain_pages + article_pages + other_host_pages)
    assert extract_texts(pages_df) == [
        *(f"story {n}" for n in range(30)),
        *(f"news {n}" + "\na common quote" * (n % 2) for n in range(10)),
        *["Welcome\nVisit us\ncopied"] * 6,
    ]
    counts = tuples(find_site_templates(pages_df), "host", "n_pages", "share")
    assert counts == [
        *[("a.example", 30, 1)] * 3,
        ("b.example", 5, 0.5),
        ("b.example", 10, 1),
    ]


def test_duplicate_articles_with_different_ads_are_not_templates(spark):
    render_page = (
        "<div class=ad>advert {}</div><article>{}</article><div>Imprint</div>".format
    )
    stories = ["the same story"] * 50 + [f"story {n}" for n in range(5)]
    assert (
        extract_texts(
            make_pages(
                spark,
                [
                    (f"http://a/{n}", render_page(n, story))
                    for n, story in enumerate(stories)
                ],
            )
        )
        == stories
    )


def expected_article_text(page: str) -> str:
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def test_detects_small_section_templates_by_frequency_and_preserves_quotes(spark):
    render_page = "<div>Section {0}</div><div><h1>Title {1}</h1><p>Story {1}<p>Quote {2}</div><div>Editor {0}</div>".format
    pages_df = make_pages(
        spark, [(f"http://a/{n}", render_page(n % 50, n, n % 4)) for n in range(300)]
    )
    assert extract_texts(pages_df) == [
        f"Title {n}\nStory {n}\nQuote {n % 4}" for n in range(300)
    ]


def test_handles_nulls_long_pages_and_conflicting_columns(spark):
    rows = [
        ("http://a/", None),
        ("http://a/", ""),
        *((url, f"<p>same<p>{n}") for n, url in enumerate([None, "?"] * 5)),
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, [*rows, ("http://a/", "<p>line" * 200_000)]),
        "text",
        "_host",
        "_template",
    )
    assert extract_texts(pages_df) == [
        "",
        "",
        *(f"same\n{n}" for n in range(10)),
        "\n".join(["line"] * 200_000),
    ]
    empty_df = extract_main_text(pages_df.limit(0))
    assert empty_df.isEmpty() and empty_df.columns == pages_df.columns


def test_preserves_content_wrapped_in_page_level_form_or_layout_class(spark):
    bodies = [
        "<form><p>Log in</p><article><p>Story</p><form>Reply</form></article></form>",
        '<div class="sidebar-left">Links<main><article>Story</article><p>Teaser</main></div>',
        '<div class="nav-open"><div role="main">Story</div><p>Legal</div>',
        '<p>Story</p><div class="comments"><form><article>First!</article></form></div>',
        "<p>Story</p><form><div hidden><main>Draft</main></div><aside><article>Teaser</article></aside></form>",
    ]
    pages_df = create_small_dataframe(
        spark, [(None, body) for body in bodies], "url string, html string"
    )
    assert tuples(extract_main_text(pages_df), "text") == [("Story",)] * len(bodies)
