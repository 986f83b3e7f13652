"""Main texts of pages.  All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from logweave.llm import html_extraction
from logweave.llm.html_extraction import Page

PAGES = "page_id bigint, url string, html string"


def alone(source: str) -> str:
    """The text of a page whose host has no template."""
    return Page(source, {}).main_text(set(), set(), None)


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize("source, text", [
    ("", ""),
    ("plain &lt;text&gt; a < b", "plain <text> a < b"),
    ("<p>one\n\t two&nbsp;three<p>four<br>five</p>six", "one two three\nfour five\nsix"),
    ("<nav>x</nav><article><header><h1>T &amp; U</h1></header><p>a<b>b</b>c<aside>z</aside><footer>f</footer></article><div>out</div>", "T & U\nabc"),
    ("<main><p>body</p><form><p>mail</p></form><div class='comment-list'>c</div></main><p>rest", "body"),
    ("<article><p>text</p><article><p>a reader</p></article></article>", "text"),
    ("<article><p><b>Bold.<br><p>next</article><footer>end", "Bold.\nnext"),
    ("<script>var t='</p>';</script><style>p{}</style><p>ok<!-- <p>no --></p><title>t</title><textarea>u</textarea>", "ok"),
    ("<body class='has-sidebar no-ads'><p>kept</p><div id='cookieNotice'>accept</div><div class=ad>buy</div><p hidden>h</p></body>", "kept"),
    ("<div><a href=/a>Home</a> <a href=/b>News</a></div><div><p>See <a href=/c>this</a> long enough text.</p></div>", "See this long enough text."),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a\nb\nc\nd"),
    ("<p title=\"a > b\">x</p><p class='open>y</p>", "x\ny"),
    ("<article><script>never closed <p>x", ""),
])
def test_single_pages(source, text):
    assert alone(source) == text


def test_unclosed_quotes_and_deep_nesting_take_linear_time():
    assert alone("<a b=\"" * 30_000 + "<p>end") is not None
    assert alone("<b><i>" * 30_000 + "deep" + "</u></i>" * 30_000) == "deep"


def test_template_without_telling_names(spark):
    """Blocks that every page repeats and blocks of links go; content stays, also where many pages share it."""
    rng, rows, want = random.Random(2), [], {}
    shared = words(rng, 40)
    for i in range(60):
        body = [words(rng, 30) for _ in range(rng.randint(1, 5))] + ([shared] if i % 2 else [])
        links = "".join(f"<a href='/{w}'>{w}</a> " for w in words(rng, 6).split())
        rows.append((i, f"https://user@Shop.example:80/{i}", f"<html><body><div class=c1>{links}</div><div class=c2><p>Free delivery today</p></div>"
                     f"<div class=c3>{''.join(f'<p>{t}</p>' for t in body)}</div><div class=c4>All rights reserved</div></body></html>"))
        want[i] = "\n".join(body)
    rows += [(100 + i, "https://same.example/", "<div><p>The only text</p></div>") for i in range(5)]
    want |= {100 + i: "The only text" for i in range(5)}
    rows += [(200, None, None), (201, None, ""), (202, "no address", "<p>x</p>"), (202, "no address", "<p>x</p>")]
    want |= {200: "", 201: "", 202: "x"}
    got = html_extraction.extract(spark.createDataFrame(rows, PAGES).repartition(4)).select("row.page_id", "text").collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want


def test_articles_keep_what_pages_repeat(spark):
    page = "<body><nav><a href=/>x</a></nav><article><h1>Same</h1><p>Copied text.</p></article><footer>f</footer></body>"
    frame = spark.createDataFrame([(i, "https://a.example/", page) for i in range(9)], PAGES)
    assert {r.text for r in html_extraction.extract(frame).collect()} == {"Same\nCopied text."}


def test_empty_tables_and_clashing_names(spark):
    schema = "url string, html string, host string, text int, tags map<string,int>, `row` string"
    assert html_extraction.extract(spark.createDataFrame([], schema)).collect() == []
    found = html_extraction.extract(spark.createDataFrame([("u", "<p>a", "h", 1, {"k": 2}, "r")], schema)).first()
    assert found.text == "a" and found.row.asDict() == {"url": "u", "host": "h", "text": 1, "tags": {"k": 2}, "row": "r"}
