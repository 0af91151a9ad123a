"""Main text of made-up pages whose article is known."""

import time

import pytest

from termrank.llm.html import main_text

LONG = "The river rose slowly through the night and by morning it had covered the lower fields of the valley. " * 3
MENU = "<div><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></div>"
PAGE = f"<html><body>{MENU}%s</body></html>"


@pytest.mark.parametrize("body, expected", [
    (f"<div><div>A short introduction.</div><div><p>{LONG}</p><p>{LONG}</p></div></div>", ["A short introduction.", LONG, LONG]),
    (f"<article><div class='entry-header'><h1>A title</h1></div><p>{LONG}</p></article>", ["A title", LONG]),
    (f"<article><p>{LONG}</p><ul><li><a>Home</a></li><li><a>News</a></li></ul><p>End.</p></article>", [LONG, "End."]),
    (f"<article><p>{LONG}</p><ul><li>A <a>linked</a> word</li><li>Two</li></ul></article>", [LONG, "A linked word", "Two"]),
    (f"<article><p>{LONG}</p><section><h3>12 Comments</h3><p>{LONG}</p></section></article>", [LONG]),
    (f"<article><p>one<br>two</p><p>{LONG}</p></article>", ["one two", LONG]),
    (f"<article><p>Teaser</p></article><div><p>{LONG}</p><p>{LONG}</p></div>", ["Teaser", LONG, LONG]),
    (f"<form><div class='has-sidebar'><p>{LONG}</p></div></form>", [LONG]),
    (f"<p>one<span><i><b><u><s><em><q><small><big><p>{LONG}", ["one", LONG]),
    ("", []),
])
def test_article_is_kept_whole(body, expected):
    lines = main_text(PAGE % body).split("\n") if body else []
    assert [x for x in lines if x] == [" ".join(e.split()) for e in expected]


def test_unclosed_elements_take_time_in_proportion():
    for tag in ("div", "span", "div class=ad", "p"):
        start = time.process_time()
        main_text(f"<{tag}>word</b>" * 20_000)
        assert time.process_time() - start < 10
