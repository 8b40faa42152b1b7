"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from pricepulse.llm.page_text import main_text, page_texts

LONG = "The quick brown fox jumps over the lazy dog and runs on through the wood. " * 3

PAGES = {
    "plain article": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>Home</a>"
        f"</ul></nav><!-- note --><div class='ad'>Buy {LONG}</div><article><h1>Fish &amp; chips</h1><p><b>{LONG}<br><p>Yes.</p>"
        f"<p>{LONG}</p></article><footer>&copy; {LONG}</footer></body></html>",
        f"Fish & chips {LONG}Yes. {LONG}".strip()),
    "marked parts inside": (
        f"<article><h2>Head</h2><p>{LONG}<form>Name <input></form><div id='comment-list'><p>{LONG}</div><aside>x</aside><p>end"
        f"<p class=notice>We use cookies<p>after</article>", f"Head {LONG}end after"),
    "no article element": (
        f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><a href=3>Three</a></div><div><a href=4>Four</a></div>"
        f"<div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>", f"{LONG}Short. {LONG}".strip()),
    "short lines at both ends": (
        f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><h1>A short headline</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>"
        f"<p>Yes.</p><div><a href=3>Three</a></div>", f"A short headline {LONG}{LONG}{LONG}Yes."),
    "wrapper named after its sidebar": (
        f"<p>Top</p><div class='content-sidebar-wrap'><main><h1>Head</h1><p>{LONG}</p></main><div class='sidebar'>{LONG}</div></div>",
        f"Head {LONG}".strip()),
    "article in a marked part of main": (f"<main><p>Top</p><div class='has-sidebar'><article><p>{LONG}</article></div></main>", LONG.strip()),
    "page in a form": (f"<form><nav>Menu</nav><article><p>{LONG}</p></article></form><p>Left over</p>", LONG.strip()),
    "page in a form without article element": (f"<p>Left over</p><form><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}{LONG}".strip()),
    "longer comments": (
        f"<article><p>{LONG}</p><div class='comments'><article>{LONG * 2}</article></div></article>"
        f"<div id='comments'><article>{LONG * 2}</article></div>", LONG.strip()),
    "hidden article": (f"<div hidden><article>{LONG * 2}</article></div><article>Seen</article>", "Seen"),
    "inline tags join": ("<article>un<b>believ</b>able&nbsp; &#233;t&eacute;\n\n x</article>", "unbelievable été x"),
    "unclosed": ("<main><p>Only <i>this", "Only this"),
    "text alone": ("just text", "just text"),
    "nothing": ("<body><nav>Menu</nav></body>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_frame(spark):
    rows = [(1, "u", "<article>né</article>"), (2, None, None), (3, "u", ""), (3, "u", "")]
    df = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in page_texts(df).collect()] == [(1, "u", "né", 2), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0)]
    assert page_texts(df.limit(0)).count() == 0
