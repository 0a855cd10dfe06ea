"""Page texts and nearest vectors (pages and vectors made up for the tests)."""

import numpy as np

from docfold.llm import neighbours, pages
from pyspark.sql import functions as F

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One<br>two&nbsp;<p>Three <script>"</p>"</script>four
<div class="comments"><p>Me too</p></div></article><footer>&copy;</footer></body></html>"""


def test_marked_articles_and_site_style_tree(spark):
    plain = "<div id=x><p>Same words everywhere</p></div><div id=y><p>Only page {}</p></div>"
    rows = [(0, None, PAGE), (1, "http://a.org/", None), (2, "http://a.org/", "")]
    rows += [(10 + i, f"http://b.org/{i}", plain.format(i)) for i in range(12)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & B\nOne two\nThree four"
    assert found[1] == found[2] == ""
    assert [found[10 + i] for i in range(12)] == [f"Only page {i}" for i in range(12)]


def test_teasers_marked_as_articles_do_not_replace_the_body(spark):
    html = "<article><p>Read next</p></article><div id=x><p>{0} is the text of this page, longer than its teasers.</p></div><article><p>{1}</p></article>"
    rows = [(i, f"http://a.org/{i}", html.format(i, "More")) for i in range(12)] + [(20, "http://b.org/", html.format(20, "Teaser"))]
    rows += [(30 + i, f"http://c.org/{i}", f"<article><p>Our terms</p><div><p>Page {i}</p></div></article><p>{i}</p>") for i in range(12)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(12)] == [f"{i} is the text of this page, longer than its teasers." for i in range(12)]
    assert "20 is the text" in found[20]
    assert [found[30 + i] for i in range(12)] == [f"Page {i}" for i in range(12)]


def test_names_that_contain_a_noise_word_are_no_noise():
    html = """<article class="post has-sidebar"><h2 id="related-work">Related work</h2><h2 id="comments">Comments</h2>
    <div class="share-price">Up</div><div class="box sidebar">Links</div></article>"""
    assert [b.text for b in pages.read_blocks(html)] == ["Related work", "Comments", "Up"]


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 1500)
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(0, 12, 3000)] + draw.normal(size=(3000, 16)) * 0.6).astype(float)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0, 20).collect()
    hits = 0
    for q in range(0, 3000, 100):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        best = set(np.argsort(-score, kind="stable")[:20].tolist())
        hits += len(best & {r.vec_id for r in found if r.query_id == q})
    assert hits / 600 >= 0.9
    assert {r.query_id for r in found} == set(range(0, 3000, 100))


def test_small_tables_are_searched_whole(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") == 0, 20).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 2.0), (2, 1, 1.0)]
    assert neighbours.nearest(df.filter("vec_id > 5"), F.col("vec_id") == 0, 20).count() == 0
