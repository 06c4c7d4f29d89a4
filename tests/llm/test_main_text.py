"""Main text of made-up pages, blocks of random markup, and the tree's verdict on pages it was not trained on."""

from __future__ import annotations

import html
import random
import re

from odd_rows import PROSE
from pricefence.llm import main_text

LONG = PROSE * 3

# Pages made up for the test, with the text that is wanted.
PAGES = {
    "<p>Tom &amp; Eva&nbsp;said:<br>a < b &lt;b&gt;</p>" + f"<p>{LONG}</p>": f"Tom & Eva said: a < b <b>\n{LONG.strip()}",
    f"""<html><head><title>No</title><style>p > a {{}}</style></head><body class="has-sidebar"><header><h1>Daily News</h1></header>
      <nav><ul><li><a href="/a">Home</a><li><a href="/b">World</a></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
      <main><article class="post with-sidebar"><header class="entry-header"><h1>The <i>Old</i> Lights</h1></header><p>{LONG}<p>Short.
      <blockquote>One</blockquote><div class="ad-slot">Buy now</div><form><label>Mail</label><button>Go</button></form></article>
      <section id="comments"><article class="comment"><p>{LONG}</p></article></section></main>
      <aside><p>{LONG}</p></aside><footer>&copy; us</footer></body></html>""": f"The Old Lights\n{LONG.strip()}\nShort.\nOne",
    f"""<body><div><a href=/>Home</a></div><div><a href=/x>About us</a></div><div>Ferry lost in fog</div><div>{LONG}</div><div>{LONG}</div>
      <div><a href=/y>More like this</a></div><div><a href=/z>Next page</a></div></body>""": f"Ferry lost in fog\n{LONG.strip()}\n{LONG.strip()}",
    f"<article><p title='a>b'>{LONG}<script>var t = '</p>';</script><!-- <p>no</p> --><b>cut &am</article><foot": f"{LONG.strip()} cut &am",
    "<nav><a href='/'>Home</a></nav>": "", "": "", "<": "<", "<!-- open": "", "<script>x": "",
}


def test_pages_give_their_article(spark):
    table = spark.createDataFrame([*enumerate(PAGES), (99, None)], "page_id long, html string")
    found = {r.page_id: r.text for r in table.select("page_id", main_text.extract_main_text(spark, "html").alias("text")).collect()}
    assert [found[i] for i in range(len(PAGES) - 4)] == list(PAGES.values())[:-4] and found[99] == ""
    assert all(found[i] == "" for i in (5, 7, 8))


def test_blocks_equal_plain_splitting():
    draw = random.Random(3)
    for _ in range(500):
        bits = [draw.choice(["<p>", "</p>", "<div>", "</div>", "<b>", "</b>", "word", " ", "\n\t", "&eacute;", "&#39;", "é", "<h2>", "</h2>", "<!-- x -->"])
                for _ in range(draw.randint(0, 40))]
        page = "".join(bits)
        parts = (" ".join(html.unescape(re.sub("</?b>|<!-- x -->", "", part)).split()) for part in re.split("</?(?:p|div|h2)>", page))
        assert [b.text for b in main_text.text_blocks(page)] == [part for part in parts if part]


def test_very_deep_and_very_long_pages_take_linear_time():
    assert len(main_text.text_blocks("<div>" * 50_000 + "x" + "</section>" * 50_000)) == 1
    assert len(main_text.text_blocks("<p>a b" * 100_000)) == 100_000


def test_labelled_blocks_are_learned(spark):
    tree = main_text.learn_tree(spark)
    right = [main_text.belongs(tree, features[None])[0] == label for label, features in main_text.labelled_blocks()]
    assert sum(right) >= 0.95 * len(right) > 80


def test_every_page_gives_a_row(spark, data_dir):
    rows = main_text.page_texts(spark, f"{data_dir}/odd").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/odd/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows)
