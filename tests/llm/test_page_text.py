"""Main text of awkward pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from qualitas.llm.page_text import extract_text, main_text

LONG = "A long paragraph of the article, with more to read. " * 3
ARTICLE = f"<h1>Title</h1><p>{LONG}</p>"
EXPECTED = f"Title {LONG}".strip()


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "{}"])
def test_notices_and_comments_go_however_long_they_are(around):
    page = around.format(ARTICLE)
    for name in ("gdpr", "cookie-consent", "comments", "site-privacy"):
        assert main_text(f"<body>{page}<div class='{name}'><p>{LONG * 20}</p></div></body>") == EXPECTED
    short = around.format("<h1>Title</h1><p>Short news.</p>")
    replies = f"<section id='comments'><article class='comment'><p>{LONG * 20}</p></article></section>"
    assert main_text(f"<body>{short}{replies}</body>") == "Title Short news."
    assert main_text(f"<body>{short.replace('h1', 'p')}{replies}</body>") == "Title Short news."
    assert main_text(f"<body>{replies}</body>") == ""


def test_text_outside_the_article_element_is_left_out():
    assert main_text(f"<body><article>{ARTICLE}</article><div><p>{LONG * 9}</p></div></body>") == EXPECTED


def test_broken_markup_loses_nothing_else():
    for broken in ("<![foo[", "<![if gte mso 9]>", "<![CDATA[x]]>", "<!foo>", "</ >", "<?php x ?>", "<!---->"):
        assert EXPECTED in main_text(f"<body><article>{ARTICLE}<p>{broken}></p></article></body>").replace("> ", "")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(
    ["<![", "<!", "<!--", "-->", "<", ">", "</", "<?", "[", "]]>", "&", "&#", "&#x110000;", "div", " class='ad'", "<p>", "</p>", "<h1>", "<article>",
     "</article>", "<b>", "</b>", "<table>", "</div>", "<script>", "</script>", "text ", "<div id=comments>", "\x00", '"', "</html>", "<body>", "<br/>"]), max_size=30))
def test_any_page_has_a_text(parts):
    assert isinstance(main_text("".join(parts)), str)


@pytest.mark.parametrize("unit", ["<div>x", "<b>x</u>", "<p><i>x", "<div class='ad'>x", "<article>x", "<h1>x", "<table><tr><td>x", "<u><div>x</u>"])
def test_time_grows_with_the_page_only(unit):
    def seconds(times):
        start = time.process_time()
        main_text(unit * times)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 20 * max(seconds(4_000), 0.02)


def test_each_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "<![foo[", "x"), (None, "v", "<p>a  b&amp;c", "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted([(1, "u", "", 0), (1, "u", "", 0), (2, None, "", 0), (None, "v", "a b&c", 5)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
