"""Main text: blocks as browsers see them, layouts never trained on, gradients, odd pages."""

import numpy as np
import pytest

from crashcast.llm import main_text, page_layouts
from crashcast.llm.main_text import extract_main_text, read_blocks


@pytest.fixture(scope="module")
def labeller(spark):
    return main_text.Labeller(main_text.trained_weights(spark))


def texts(html):
    return [b.text for b in read_blocks(html)]


def test_blocks_of_untidy_pages():
    assert texts("<p>One &amp; two&nbsp;&copy;<br>three <b>four<p>five</b>  \n six") == ["One & two © three four", "five six"]
    assert texts("<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e<hr>f") == ["a", "b", "c", "d", "e", "f"]
    assert texts("x<script>var t = '</p>';</script>y<style>p{}</style><!-- no --><p>z <select><option>1</select></p>") == ["xy", "z"]
    assert texts("<table><tr><td>1<td>2<tr><td>3 &lt;b&gt;</table>") == ["1", "2", "3 <b>"]
    assert texts("") == texts("<p> </p>") == []
    [block] = read_blocks('<div class="siteHeader top-bar" id=x1 role="banner"><a href=/>Home</a> page</div>')
    names = ("div", "site", "header", "top", "bar", "x", "banner")
    assert block.path == (*names, *(f"~{name}" for name in names)) and block.linked == 4


def test_made_up_pages_never_trained_on(labeller):
    pages = list(page_layouts.made_up_pages(300, seed=77))
    found = labeller.is_main([read_blocks(html) for html, _ in pages])
    wanted = np.concatenate([labels for _, labels in pages]) == 1
    assert (found == wanted).mean() > 0.96


# A made-up page in a layout of its own.
PAGE = """<!doctype html><html><head><title>Gulls</title></head><body class="home">
<div class="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<header class="site-header"><a href="/">The Harbour Post</a></header>
<nav class="main-nav"><ul><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
<main><article><h1>Gulls return to the pier</h1><p>The gulls came back   on <em>Monday</em>.</p>
<div class="advert">Buy a boat today. It is cheap.</div>
<p>Nobody knows why &mdash; yet.</p></article></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Boats collide</a></li></ul></aside>
<section class="comments"><h2>Comments</h2><div class="comment"><p>I saw them too. They were loud.</p></div></section>
<form class="newsletter"><p>Get our letter</p><input name="mail"></form>
<footer><p>&copy; The Harbour Post</p></footer></body></html>"""
ARTICLE = "Gulls return to the pier\nThe gulls came back on Monday.\nNobody knows why — yet."


def test_odd_pages_keep_their_rows(spark):
    pages = [(1, PAGE, "own", 5), (1, PAGE, "own", 5), (2, None, None, None), (None, "", "x", 1), (3, "<script>x</script>", "x", 1),
             (4, "plain", "x", 1), (5, "<article>" + "<p>Many words stand here.</p>" * 30_000 + "</article>", "x", 1)]
    table = spark.createDataFrame(pages, "id int, html string, text string, row int")
    got = extract_main_text(table)
    assert got.columns == ["id", "html", "text", "row", "main_text"]
    found = got.collect()
    assert sorted((r[:4] for r in found), key=repr) == sorted(pages, key=repr)
    by_id = {r["id"]: r["main_text"] for r in found}
    assert by_id[1] == ARTICLE and by_id[2] == by_id[None] == by_id[3] == ""
    assert by_id[5] == "\n".join(["Many words stand here."] * 30_000)
    assert extract_main_text(table, out="text").columns == ["id", "html", "row", "text"]
    assert extract_main_text(table.limit(0)).count() == 0


def test_gradients_equal_differences():
    random = np.random.default_rng(1)
    lengths, size = [3, 1, 4], 8
    inputs, labels = random.normal(size=(size, main_text.INPUTS)).astype(np.float32) * 0.1, random.integers(0, 2, size).astype(np.float32)
    hidden = main_text.HIDDEN
    weights = {"out": random.normal(size=2 * hidden)}
    for side in main_text.SIDES:
        weights |= {f"{side}_in": random.normal(size=(main_text.INPUTS, 4 * hidden)) * 0.3, f"{side}_again": random.normal(size=(hidden, 4 * hidden)) * 0.3}

    def loss():
        runs = [main_text.Direction(*main_text._spans(lengths), s == "back").forward(inputs @ weights[f"{s}_in"], weights[f"{s}_again"]) for s in main_text.SIDES]
        sure = 1 / (1 + np.exp(-np.concatenate(runs, axis=1) @ weights["out"]))
        return -np.mean(labels * np.log(sure) + (1 - labels) * np.log(1 - sure))

    gradients = main_text._train_once(weights, inputs, labels, lengths)
    for name, weight in weights.items():
        place = np.unravel_index(np.argmax(np.abs(gradients[name])), weight.shape)
        own = weight[place]
        weight[place] = own + 0.01
        up = loss()
        weight[place] = own - 0.01
        difference = (up - loss()) / 0.02
        weight[place] = own
        assert gradients[name][place] == pytest.approx(difference, rel=0.02)
