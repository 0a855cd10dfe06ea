"""Main text of web pages, with a site style tree for each host.

A page is read into *blocks*: runs of text between block-level tags, each with
its place in the page's element tree.  What a page itself marks as not part of
the article goes at once: menus, footers, sidebars, adverts, forms, notices,
reader comments, scripts, styles and hidden elements.

Then the site decides.  The element trees of all pages of a host are laid
over each other; a place in this tree matters as far as its pages differ
there.  Presentation counts by the entropy of the mark-up found at the place,
content by how few pages share a text: a text on one page has importance 1, a
text on all pages 0.  Pages with equal content, such as an article with several
addresses, count once, and so does a text that a page repeats.

A site with few pages says little about its own places.  So the importance of
the same mark-up on all sites counts as much as PRIOR_PAGES more pages, and
mark-up that no site tells about is taken to matter.  Blocks at places of low
importance are left out.

If most of what matters on a page stands in elements marked as its article
(``article``, ``main``), the blocks outside them go too.  Where the marks hold
less than half, such as teasers beside a body in a ``div``, they say nothing.

The pages are read twice: first for the trees, of which only numbers are
written, and again for the texts.

Defined results: null and empty html give an empty text; pages with a null url
are one site; a page's blocks are joined by one line break, in page order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.llm.columns import free_name
from docfold.llm.ragged import text_slices
from docfold.session import new_run_folder

#: Pages that the importance of the same mark-up on all sites counts for.
PRIOR_PAGES = 2
LOW_IMPORTANCE = 0.2
#: Share of content in a place's importance; the rest is presentation.
CONTENT_SHARE = 0.9

#: A comment, a raw-text element, a declaration, or a tag with its attributes.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|math|object)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*>
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that no name makes noise.
NEVER_NOISE = ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Elements that are never part of an article, and those that are not when outside it.
NOISE = frozenset("nav footer aside form head button select dialog menu".split())
NOISE_OUTSIDE = frozenset(["header"])
#: A class, id or role that marks what is not the article. Names that only contain such a word are left to the site.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer comment comments disqus cookie cookies consent notice notices popup modal newsletter subscribe "
    "signup login share sharing social related pagination banner".split()
)
#: Outside an article these mark the page's own head, unless one of the others is there too.
HEAD_NAMES = frozenset(["header", "masthead", "topbar"])
CONTENT_NAMES = frozenset("article content entry post story title".split())
#: Words that may stand beside a noise word in a name such as comment-list; with other words it may mean anything.
PARTS_OF_NAMES = frozenset(
    "area bar block box buttons container content form global icons inner item items line links list main outer panel post posts "
    "section site slot top unit widget wrap wrapper".split()
)
#: A start tag ends an open element of its own kind, up to these elements around it.
SIBLINGS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


class Block(NamedTuple):
    """A run of text between block-level tags."""

    #: Number of its place in the element tree, and of the path below the nearest element with a name.
    place: int
    branch: int
    #: Number of the inline tags in it.
    markup: int
    #: Whether it stands in an element marked as the page's article.
    inside: bool
    text: str


def read_blocks(html: str) -> list[Block]:
    """Every block that the page does not mark as noise."""
    blocks: list[Block] = []
    # Open elements: tag, place, noise, within the article.
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    texts: list[str] = []
    inner: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(texts)).split())
        if text:
            _, place, _, inside = stack[-1]
            blocks.append(Block(_number(place), _number(_branch(place)), _number(" ".join(inner)), inside, text))
        texts.clear()
        inner.clear()

    def close(tag: str, within: set[str] | None = None) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return
            if within and stack[k][0] in within:
                return

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at and not stack[-1][2]:
            texts.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            inner.append(tag)
            if tag == "br":
                texts.append(" ")
            # Inline elements are only followed when they are marked as noise.
            if token["end"] or token["end2"]:
                if len(stack) > 1 and stack[-1][0] == tag:
                    stack.pop()
                continue
            if tag in VOID or not _is_noise(tag, token["attributes"] or "", stack[-1][3]):
                if stack[-1][0] == tag and tag not in VOID:  # nested in a noisy one of its kind
                    stack.append(stack[-1])
                continue
            stack.append((tag, stack[-1][1], True, stack[-1][3]))
            continue
        close_block()
        if token["end"] or token["end2"]:
            close(tag)
            continue
        if tag in SIBLINGS:
            close(tag, SIBLINGS[tag])
        elif any(x[0] == "p" for x in stack[-3:]):
            close("p")
        if tag in VOID:
            continue
        attributes = token["attributes"] or ""
        _, place, noise, inside = stack[-1]
        noise = noise or _is_noise(tag, attributes, inside)
        names = " ".join(sorted("".join(x) for x in NAMED.findall(attributes))) if attributes else ""
        stack.append((tag, f"{place}/{tag} {names}", noise, inside or tag in ARTICLE or "role=\"main\"" in attributes))
    if at < len(html) and not stack[-1][2]:
        texts.append(html[at:])
    close_block()
    return blocks


def _branch(place: str) -> str:
    """The path from the nearest element with a name; the whole path if none has one."""
    steps = place.split("/")
    named = [k for k, step in enumerate(steps) if not step.endswith(" ")]
    return "/".join(steps[named[-1] :]) if named else place


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _is_noise(tag: str, attributes: str, inside: bool) -> bool:
    if tag in NOISE or (tag in NOISE_OUTSIDE and not inside):
        return True
    if not attributes:
        return False
    names = {w.lower() for x in NAMED.findall(attributes) for w in "".join(x).split()}
    if tag not in NEVER_NOISE:
        if any(_says(name, NOISE_NAMES) for name in names):
            return True
        if not inside and not names & CONTENT_NAMES and any(_says(name, HEAD_NAMES) for name in names):
            return True
    return bool(HIDDEN.search(attributes))


def _says(name: str, words: frozenset[str]) -> bool:
    """Whether a class name is one of ``words``, alone or with words that only say which part it is."""
    if name in words:
        return True
    parts = set(re.split("[-_]+", name))
    return bool(parts & words) and parts <= words | PARTS_OF_NAMES


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, number of the page's content, its distinct blocks as numbers)."""
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in NUMBERS]))
    for batch in batches:
        for part in text_slices(batch, "html"):
            pages = [read_blocks(x or "") for x in part.column("html").to_pylist()]
            content = [_number("\n".join(b.text for b in blocks)) for blocks in pages]
            found = [[dict(zip(NUMBERS, x)) for x in {(b.place, b.branch, b.markup, _number(b.text)) for b in bs}] for bs in pages]
            columns = [part.column("host"), pa.array(content, pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "blocks"])


NUMBERS = ("place", "branch", "markup", "text")


def place_importance(trees: DataFrame) -> DataFrame:
    """(host, place, importance) of the site style trees of ``trees`` (host, page, blocks)."""
    seen = trees.dropDuplicates(["host", "page"]).select("host", "page", F.explode("blocks").alias("b")).select("host", "page", "b.*")
    place = ["host", "place", "branch"]
    texts = seen.select("page", *place, "text").distinct().groupBy(*place, "text").agg(F.count("*").alias("n"))
    styles = seen.groupBy(*place, "markup").agg(F.count("*").alias("n"))
    pages = seen.select("page", *place).distinct().groupBy(*place).agg(F.count("*").alias("pages"))
    shared = texts.groupBy(*place).agg(F.avg(F.log("n")).alias("shared"))
    spread = styles.groupBy(*place).agg((F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("spread"))
    scale = F.log(F.greatest("pages", F.lit(2)))
    own = CONTENT_SHARE * (1 - F.col("shared") / scale) + (1 - CONTENT_SHARE) * F.least(F.col("spread") / scale, F.lit(1))
    # A single page cannot differ from others: it says nothing.
    told = pages.join(shared, place).join(spread, place).select(*place, own.alias("own"), (F.col("pages") - 1).alias("weight"))
    everywhere = told.groupBy("branch").agg(
        ((F.sum(F.col("own") * F.col("weight")) + PRIOR_PAGES) / (F.sum("weight") + PRIOR_PAGES)).alias("prior")
    )
    both = (F.col("own") * F.col("weight") + PRIOR_PAGES * F.col("prior")) / (F.col("weight") + PRIOR_PAGES)
    return told.join(everywhere, "branch").select("host", "place", both.alias("importance"))


def chosen_text(blocks: list[Block], low: set[int]) -> str:
    """The blocks at places that matter; only those within the article if they are most of them."""
    kept = [b for b in blocks if b.place not in low]
    if sum(len(b.text) if b.inside else -len(b.text) for b in kept) >= 0:
        kept = [b for b in kept if b.inside]
    return "\n".join(b.text for b in kept)


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and others) with the page's main ``text`` in place of html."""
    spark, folder = pages.sparkSession, new_run_folder(pages.sparkSession, "pages")
    others = [c for c in pages.columns if c not in ("html", "text")]
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    host = F.coalesce(host, F.lit(""))
    numbers = ", ".join(f"{c}: bigint" for c in NUMBERS)
    trees = pages.select(host.alias("host"), "html").mapInArrow(_trees, f"host string, page long, blocks array<struct<{numbers}>>")
    trees.write.parquet(f"{folder}/trees")
    important = place_importance(spark.read.parquet(f"{folder}/trees"))
    low = important.filter(F.col("importance") < LOW_IMPORTANCE).groupBy("host").agg(F.collect_set("place").alias("low"))
    # Once written, their size is known: a small table is sent to all tasks, and pages are not shuffled.
    low.write.parquet(f"{folder}/low")
    own_host, own_low = free_name(pages, "host"), free_name(pages, "low")
    low = spark.read.parquet(f"{folder}/low").toDF(own_host, own_low)
    ready = pages.select(*others, "html", host.alias(own_host)).join(low, own_host, "left").drop(own_host)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                rows = zip(part.column("html").to_pylist(), part.column(own_low).to_pylist())
                found = [chosen_text(read_blocks(html or ""), set(low or ())) for html, low in rows]
                yield part.drop_columns(["html", own_low]).append_column("text", pa.array(found, pa.string()))

    return ready.mapInArrow(read, T.StructType([pages.schema[c] for c in others]).add("text", "string"))
