"""Main text of pages: accuracy on pages held out, made-up layouts and the stored pages."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest

from ledgerlens.llm.main_text import Block, BlockField, extract_main_text, learned_field, page_blocks
from ledgerlens.llm.page_examples import MARK, labelled_pages
from ledgerlens.sources.tables import read_table

SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def field():
    return learned_field()


def test_blocks_of_broken_markup():
    markup = ("<!DOCTYPE html><![odd[ x ]]><title>T</title><p>a<b>b</b> &amp; &lt;i&gt;<script>var t='</p>';</script>"
              "<p>one<br>two\n three</div><!-- no --><td>x&nbsp;y<a href='/'>linked</a><style>p{}</style></td>1 < 2 <unknown>z</p>")
    assert [b.text for b in page_blocks(markup)] == ["T", "ab & <i>", "one two three", "x ylinked", "1 < 2 z"]
    assert page_blocks("") == [] and page_blocks("<div> \n </div>") == []


def test_held_out_pages(field):
    pages = [page_blocks(p) for p in labelled_pages(300, seed=2)]  # other random pages than those it learned from
    true = np.concatenate([[b.text.startswith(MARK) for b in p] for p in pages])
    found = field.labels([[Block(b.text.replace(MARK, "") or " ", b.linked, b.around) for b in p] for p in pages])
    assert len(true) > 5000 and (np.concatenate(found) == true).mean() > 0.995


def test_a_whole_page(spark, field):
    # A made-up news page.
    page = """<html><head><title>Bridge reopens</title></head><body>
      <div class="cookie-banner"><p>We use cookies to make this site better for you.</p><button>Accept</button></div>
      <header><a href="/">The Paper</a><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav></header>
      <main><article><h1>Bridge   reopens</h1><p>The old bridge is open again &mdash; after two years.
      <p>Drivers had waited long. <a href="/x">Some</a> came at night.</p><div class="ad">Buy new tyres today!</div>
      <ul><li>It has four lanes</li><li>It is 300 m long</li></ul><p>Yes.</p></article>
      <section class="comments"><h3>Comments</h3><p>I drove over it this morning and it was great.</p></section></main>
      <aside class="sidebar"><h3>Most read</h3><p>A cat sat on the town hall for a week.</p></aside>
      <form><label>Your mail</label><input><button>Send</button></form><footer><p>&copy; The Paper</p></footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (None, "w", "<nav><a href='/'>Home</a></nav>"), (1, "u", page)]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS text"), field).collect()
    text = "\n\n".join(("Bridge reopens", "The old bridge is open again — after two years.", "Drivers had waited long. Some came at night.",
                        "It has four lanes", "It is 300 m long", "Yes."))
    assert sorted((r.page_id or 0, r.url, r.text) for r in got if r.url) == [(0, "w", ""), (1, "u", text), (1, "u", text), (3, "v", "")]
    assert [r.text for r in got if r.page_id == 2] == [""]
    assert extract_main_text(spark.createDataFrame([], SCHEMA), field).collect() == []


def test_stored_pages_give_their_articles(spark, sf001, field):
    pages = read_table(spark, sf001, "pages")
    got = {r.page_id: r.text for r in extract_main_text(pages, field).collect()}
    for row in pages.collect():
        article = re.search("<article>(.*?)</article>", row.html, re.S)[1].replace("<br>", " ")
        parts = (re.sub("</?b>", "", x) for x in re.split("</?(?:p|h1)>", article))
        assert got[row.page_id] == "\n\n".join(" ".join(html.unescape(x).split()) for x in parts if x.strip())


def test_best_labels_are_the_likeliest():
    pages = [[Block(str(i), 0.0, frozenset(x)) for i, x in enumerate(p)] for p in ("ab", "a", "babca", "")]
    field = BlockField(pages, [[0, 1], [0], [1, 0, 1, 1, 0], []], rounds=20)
    field.moves = np.array([[0.3, -2.0], [1.5, 0.1]])
    for page, labels in zip(pages, field.labels(pages)):
        ids, owners = field._features([page]) if page else ([], [])
        scores = field._scores(ids, owners, len(page)) if page else np.zeros((0, 2))

        def total(path):
            return sum(scores[i, k] for i, k in enumerate(path)) + sum(field.moves[a, b] for a, b in itertools.pairwise(path))

        assert tuple(labels) == max(itertools.product((0, 1), repeat=len(page)), key=total)
