"""Pages that no browser would refuse, however broken, take linear time."""

import time

import pytest

from molarflow.llm.html_text import main_text

ARTICLE = "A long enough sentence of plain words that belongs to the article itself and to nothing else. "


@pytest.mark.parametrize("html, expected", [
    (f"<p>{ARTICLE}<![foo[ x ]]>goes on</p>", ARTICLE + "goes on"),
    (f"<![CDATA[ y ]]><p>{ARTICLE}</p><![if IE]>", ARTICLE.strip()),
    (f"<p>{ARTICLE}</p><!-- never <b>ends</b>", ARTICLE.strip()),
    (f"<p>{ARTICLE}1 < 2 <a href='x", ARTICLE + "1 < 2"),
    (f"<p>{ARTICLE}</i></p></nav>", ARTICLE.strip())])
def test_malformed_markup(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize("part", ["<div>x", "<b>x", "<b>x</p>", "<div>x</i>", "<li>x<b>", "<![x", "<!--", "<!x", "<a b='",
                                  "<table><tr><td>x"])
@pytest.mark.parametrize("end", ["", ">"])
def test_large_pages_of_unclosed_markup(part, end):
    start = time.monotonic()
    main_text(part * (300_000 // len(part)) + end)
    # Quadratic time would take minutes.
    assert time.monotonic() - start < 15
