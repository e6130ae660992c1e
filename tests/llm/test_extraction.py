"""Extraction on layouts that the training grammar did not draw, and on odd
pages.  All page texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import extraction
from starmart.llm.page_samples import PageGrammar

LONG = "A first sentence, which is plain. Another one follows it, and a third ends the paragraph here."


@pytest.fixture(scope="module")
def model():
    return extraction.train_extractor()


def page(main, around=("", "")):
    return f"<html><head><title>T</title></head><body>{around[0]}{main}{around[1]}</body></html>"


def test_regions_around_and_inside_the_article_go(model):
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    article = (f"<h1>Title &amp; more</h1><p>{LONG}</p><div class='ad'>Buy this now.</div><p>Some\n <b>bold</b>&nbsp;text,"
               f" a<br>break. {LONG}<script>var a = '</p>';</script></p>")
    rest = ('<section id="comments"><h3>Comments</h3><div class="comment"><p>I do not agree with this at all.</p></div>'
            "</section><aside><h3>Read on</h3><p>More of this here.</p></aside><footer>&copy; A site. Rights.</footer>")
    want = f"Title & more\n\n{LONG}\n\nSome bold text, a break. {LONG}"
    for tag in ("article", 'div class="post-content"', "main"):
        html = page(f"<{tag}>{article}</{tag.split()[0]}>", (menu, rest))
        assert extraction.main_texts([html], model) == [want]


def test_no_text_is_lost_to_quotes_or_formulas(model):
    html = page(f"""<article><h1>It's here</h1><p>{LONG} <a href=/o'brien title="a > b">O'Brien</a> isn't lost.</p>
                <p data-x='1' "odd' class=a=">{LONG}</p><p>Then <math><mi>x</mi><mo>=</mo><mn>5</mn><annotation>x=5</annotation>
                </math> holds. {LONG}</p><p><a title="never closed>word</a> {LONG}</p></article>""")
    want = ["It's here", f"{LONG} O'Brien isn't lost.", LONG, f"Then x=5 holds. {LONG}", f"word {LONG}"]
    assert extraction.main_texts([html], model) == ["\n\n".join(want)]


def test_held_out_pages(model):
    grammar, right = PageGrammar(424242), 0
    for _ in range(200):
        html = grammar.page()
        nodes, runs = extraction.parse(html)
        want = extraction.blocks(runs, np.array([node.label == 1 for node in nodes]))
        got = extraction.main_texts([html], model)[0]
        common = len(set(want.split("\n\n")) & set(got.split("\n\n")))
        right += 2 * common / (len(want.split("\n\n")) + len(got.split("\n\n"))) > 0.8
    assert right >= 180


def test_nothing_is_kept_inside_a_dropped_node():
    nodes, _ = extraction.parse("<div><section><p>a</p></section><p>b</p></div>")
    labels = extraction.decode(nodes, np.array([0, 3.0, -9.0, 4.0, 2.0]))
    assert labels.tolist() == [True, True, False, False, True]


def test_odd_pages(spark, model):
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "</p></div>"), (5, "u", deep), (5, "u", deep),
            (6, "u", "<a href='x>" + "y " * 50_000)]
    out = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model)
    got = sorted((r.page_id, r.text[:1]) for r in out.collect())
    assert [i for i, _ in got] == [1, 2, 3, 4, 5, 5, 6] and got[0][1] == got[1][1] == ""
    assert out.limit(0).count() == 0
