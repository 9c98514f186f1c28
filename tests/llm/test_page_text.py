"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from seqforge.llm.page_text import extract_text, main_text

FIRST = "The river rose overnight, and by morning, after hours of rain, the lower road was closed."
SECOND = "Nobody was hurt, the mayor said, but the school stays shut until the water has gone down."
WANTED = f"High water\n{FIRST}\n{SECOND}"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News, today</a></li><li><a href="/s">Sport</a></li></ul>'
BODY = f"<h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p>"

LAYOUTS = {
    "article": f"<nav>{MENU}</nav><div class=ad>Buy, buy, buy</div><article>{BODY}</article><footer>(c) 2020</footer>",
    "no article element": f"<div id=top>{MENU}</div><div id=story>{BODY}</div><div class='side sidebar'><p>{FIRST}</p></div>",
    "straight in the body": f"{MENU}{BODY}<script>if (a < b) document.write('<p>no, no</p>')</script><footer>x</footer>",
    "sections": f"<main><h1>High water</h1><section><p>{FIRST}</p></section><section><p>{SECOND}</p></section></main>",
    "header in the article": f"<header>The Daily</header><article><header><h1>High water</h1></header><p>{FIRST}<p>{SECOND}"
                             "<footer>Tags: rain</footer></article>",
    "reader comments": f"<article>{BODY}<section id=comments><article class=comment><p>{FIRST}</p></article></section>"
                       "</article>",
    "forms and notices": f"<div class='cookie-notice'><p>We use cookies, many.</p></div><article>{BODY}<form><p>Subscribe,"
                         " now</p></form></article><aside><p>Most read, today</p></aside>",
    "open elements": f"<div class=has-sidebar><article><h1>High <b>water</h1><p>{FIRST}<br><p><i>{SECOND}",
    "hidden parts": f"<article><p hidden>Secret, text</p>{BODY}<div style='display: none'>More, more</div></article>",
    "upper case": f"<ARTICLE><H1>High water</H1><P>{FIRST}</P><STYLE>p {{}}</STYLE><P>{SECOND}</P></ARTICLE>",
    "links that form a menu": f"<article>{BODY}{MENU}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    assert main_text(f"<!DOCTYPE html><html><head><title>Daily</title></head><body>{LAYOUTS[layout]}") == WANTED


@pytest.mark.parametrize("source, text", [
    ("", ""), ("   ", ""), ("plain &amp; simple", "plain & simple"), ("<p>", ""), ("<p>a &lt;b&gt;&nbsp; c\n\td</p>", "a <b> c d"),
    ("<article><p>one</p><ul><li>two<li>three</ul><table><tr><td>four<td>five</table></article>", "one\ntwo\nthree\nfour\nfive"),
    ("<article><p>see <a href='x>y'>this</a>, and that</p><!-- <p>no</p> --></article>", "see this, and that"),
    ("<article><p>cut in a ta</p><p clas", "cut in a ta"), ("<article>a<div>b</div>c</article>", "a\nb\nc"),
])
def test_small_pages(source, text):
    assert main_text(source) == text


def test_whole_long_pages():
    paragraphs = [f"Paragraph {i}, short." for i in range(20_000)]
    assert main_text("<div>" * 3000 + "".join(f"<p>{p}" for p in paragraphs)) == "\n".join(paragraphs)
    assert main_text("<article><p>" + "<b " * 100_000).strip() == ""


def test_table_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, "", None), (None, "<p>a</p>", "old"), (2, "<p>a</p>", "x")],
                                  "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == pages.columns
    assert sorted((repr(r["page_id"]), r["text"]) for r in found.collect()) == [("1", ""), ("1", ""), ("2", "a"), ("None", "a")]
    assert extract_text(pages.where("false")).collect() == []
