"""Page texts where a site says little or its pages repeat (pages made up for the tests)."""

import math

from docfold.llm import pages

SCHEMA = "page_id long, url string, html string, host string, low string, blocks string"


def texts(spark, rows):
    table = spark.createDataFrame([(*r, "h", "l", "b") for r in rows], SCHEMA).repartition(3)
    found = pages.main_text(table).collect()
    assert all((r.host, r.low, r.blocks) == ("h", "l", "b") for r in found)
    return {r.page_id: r.text for r in found}


def test_equal_pages_and_repeated_cells_keep_their_text(spark):
    article = "<article><h1>Title</h1><p>The same article at every address.</p></article>"
    table = "<table>" + "<tr><td>Yes</td></tr>" * 12 + "</table>"
    rows = [(i, f"http://a.org/{i}", article) for i in range(12)] + [(20, "http://b.org/", f"<article><p>Answers</p>{table}</article>")]
    found = texts(spark, rows)
    assert {found[i] for i in range(12)} == {"Title\nThe same article at every address."}
    assert found[20] == "\n".join(["Answers", *["Yes"] * 12])


def test_a_single_page_without_comments_and_notices(spark):
    html = """<div class="site-header"><p>My site</p></div><div class="cookie-banner"><p>We use cookies</p></div>
    <article><p>Body</p><div class="comment-list"><p>First!</p></div><section class="comments-area"><p>Me too</p></section>
    <div class="related-posts"><p>More</p></div><div class="share-price"><p>Up</p></div></article>"""
    assert texts(spark, [(1, "http://a.org/", html), (2, None, None)]) == {1: "Body\nUp", 2: ""}


def test_small_sites_borrow_from_the_same_markup_elsewhere(spark):
    html = "<div class=xq><p>{}</p></div><div class=yq><p>{}</p></div>"
    rows = [(i, f"http://a.org/{i}", html.format("Read our terms", f"Page {i}")) for i in range(40)]
    found = texts(spark, [*rows, (50, "http://b.org/", html.format("Other terms", "A page")), (51, "http://c.org/", "<p>Plain</p>")])
    assert found[3] == "Page 3" and found[50] == "A page" and found[51] == "Plain"


def test_importance_equals_a_plain_version(spark):
    # Texts at one place of 16 pages: one on 12 of them, four on one each.
    rows = [(i, f"http://a.org/{i}", f"<div><p>{'same' if i < 12 else i}</p></div><section><p>{i}</p></section>") for i in range(16)]
    table = spark.createDataFrame([("a.org", r[2]) for r in rows], "host string, html string")
    trees = table.mapInArrow(pages._trees, "host string, page long, blocks array<struct<place: bigint, branch: bigint, markup: bigint, text: bigint>>")
    found = sorted(r.importance for r in pages.place_importance(trees).collect())
    own = [0.9 * (1 - math.log(12) / 5 / math.log(16)), 0.9]
    prior = [(x * 15 + 2) / 17 for x in own]
    assert all(abs(f - (x * 15 + 2 * p) / 17) < 1e-9 for f, x, p in zip(found, own, prior))
