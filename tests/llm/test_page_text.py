"""Main text of pages with and without marks of their article."""

from __future__ import annotations

import pytest

from quarry.llm.page_text import extract_text, main_text

LONG = "This sentence stands for a paragraph of the article and is long enough to count."
# Made-up pages; the second value is the text expected.
PAGES = [
    (f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
     f"<article><h1>Head &amp; line</h1><p><b>{LONG}<br>More\n text<p>End.</article><footer>&copy; us</footer>",
     f"Head & line\n\n{LONG} More text\n\nEnd."),
    (f"<body><div class='menu'><a href=1>One</a><a href=2>Two</a></div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
     f"<div id=comments><p>{LONG} I agree.</p></div><ul><li><a href=3>Link</a></li></ul></body>", f"{LONG}\n\nShort.\n\n{LONG}"),
    (f"<main><aside>{LONG}</aside><p>Text</p><div class=\"cookie-notice\">{LONG}</div><form><p>{LONG}</p></form><p hidden>x</p>"
     "<p title='a > b'>More</p><!-- <p>no</p> --></main>", "Text\n\nMore"),
    (f"<nav><ul><li>Menu<article><p>{LONG}</p></article>", LONG),
    ("<p>Tiny</p>", "Tiny"), ("1 < 2 and plain", "1 < 2 and plain"), ("", ""), (None, ""), ("<script>never closed <p>x</p>", ""),
    (f"<article class='post comments-open'><p>{LONG}</p></article><div id=comments><article class=comment>{LONG}</article></div>", LONG),
    (f"<div class='content has-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=sidebar>{LONG}</div></div>", f"{LONG}\n\n{LONG}"),
    (f"<div><p>{LONG}</p></div><div id=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    (f"<div><p>{LONG}</p><aside>{LONG}</aside><p>Short end.</p></div><aside>x</aside><div><p>Imprint</p></div>", f"{LONG}\n\nShort end."),
    (f"<div><p>{LONG}</p><p>See <a href=1>this whole other text</a> and <a href=2>that one</a>.</p><p>{LONG}</p></div><p><a href=3>Next</a></p>",
     f"{LONG}\n\nSee this whole other text and that one.\n\n{LONG}"),
    (f"<article><p class=social>{LONG}</p><h2 class='share-title'>Head</h2><p class=ad>Buy</p><div class=share>Share</div></article>", f"{LONG}\n\nHead"),
    ("<div class='has-sidebar'>" * 80 + f"<p>{LONG}</p>" + "</div>" * 80, LONG),
    ("<article></article>", ""), ("<p>a &nbsp;b &#65;</p>", "a b A"),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


def test_every_page_gets_a_text(spark):
    pages = spark.createDataFrame([(i, p, "x") for i, (p, _) in enumerate(PAGES)] + [(99, f"<p>{LONG}</p>" * 20_000, "y")],
                                  "page_id long, html string, n_chars string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [found[i] for i in range(len(PAGES))] == [t for _, t in PAGES]
    assert found[99].count(LONG) == 20_000
    assert extract_text(pages.limit(0)).count() == 0
