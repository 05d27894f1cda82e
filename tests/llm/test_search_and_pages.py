"""Lexical search and hard negatives against brute force; main text of pages made up for the tests."""

import collections
import math
import random
import re

import numpy as np

from sensorflow.llm import hard_negatives as hn
from sensorflow.llm import lexical_search as ls
from sensorflow.llm.page_text import main_text, with_main_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, k):
    held = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n // length
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if c[t]}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, i is not None, i, score))
        out += [(item, r, i, s) for r, (_, _, i, s) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return out


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "aBcÉ中x" for b in "1aé-"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 20, 90]))) for _ in range(400)]
    docs = [(i, t) for i, t in enumerate([None, "", " -- ", *texts, texts[5], texts[5], "a1 " * 40_000])] + [(None, "a1 ca")]
    items = [(None, "a1"), (1, None), (2, "--"), (3, "nothing-like zz"), *((10 + i, " ".join(rng.choices(words, k=12))) for i in range(9))]
    monkeypatch.setattr(ls, "BLOCK_TERMS", 30)  # several blocks of items
    monkeypatch.setattr(ls, "PIECE", 1000)
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, score int").repartition(5)
    found = ls.search(frame, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranking(docs, items, 7)))
    assert ls.search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ls.search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_search_stops_early_without_losing_ties():
    rng = np.random.default_rng(3)
    docs = np.repeat(np.arange(3000), 4)
    words = np.tile(np.arange(4), 3000)
    impacts = rng.integers(1, 60, len(docs)) ** 3 // 5000 * 7 + 1
    ids = rng.permutation(3000)
    lists = ls.ImpactLists(docs, words, impacts, 3000, 4)
    whole = impacts.reshape(-1, 4).sum(axis=1)
    looked_up = []
    scores = lists.scores
    lists.scores = lambda d, t: looked_up.append(len(d)) or scores(d, t)
    top, found = lists.best([0, 1, 2, 3], 10, ids)
    assert list(top) == list(np.lexsort((ids, -whole))[:10]) and list(found) == list(whole[top])
    assert sum(looked_up) < 3000


def brute_negatives(rows, anchors, k=5):
    out = []
    for a in anchors:
        others = sorted(((int(np.dot(v, a[2])), i, c) for i, c, v in rows if i != a[0]), key=lambda x: (-x[0], x[1]))
        for score, i, _ in [x for x in others if x[2] == a[1]][:k]:
            fits = [x for x in others if x[2] != a[1] and 80 * score <= 100 * x[0] <= 100 * score][:k]
            out += [(a[0], i, r, n, score, s) for r, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), (rng.normal(size=6) * rng.choice([3, 40, 200])).round().astype(int).tolist()) for i in range(900)]
    rows += [(900 + i, i % 2, rows[7][2]) for i in range(200)] + [(2000, 1, [0] * 6), (2001, 5, [9] * 6)]
    unusable = [(3000, None, [1] * 6), (3001, 1, None), (3002, 1, [1, None, 1, 1, 1, 1])]
    monkeypatch.setattr(hn, "BUCKET", 64)
    monkeypatch.setattr(hn, "ANCHORS", 40)  # several blocks of anchors
    frame = spark.createDataFrame([(*r, "x") for r in rows + unusable], "id long, label int, vector array<long>, rank string")
    found = hn.mine_hard_negatives(frame, frame.where("id % 13 = 0 OR id >= 1990")).collect()
    assert sorted(map(tuple, found)) == brute_negatives(rows, [r for r in rows if r[0] % 13 == 0 or r[0] >= 1990])
    assert hn.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_coordinate_ranges_lose_no_vector():
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(2000, 8)) * 50).round()
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = hn.Bucket(np.arange(2000), vectors, lengths)
    for anchor in vectors[:60]:
        products = vectors @ anchor
        for share in (0.3, 0.6, 0.9, 0.99):
            bound = int(share * products.max())
            ids, _ = bucket.at_least(anchor, float(np.sqrt(anchor @ anchor)), bound)
            assert set(np.flatnonzero(products >= bound)) <= set(ids)


# A page made up for the test: menu, notice, advert, article without an element of its own, comments, footer.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><body class="has-sidebar">
<div id="cookie-notice">We use cookies. Yes, many, and long ones, with commas.</div>
<div class="top-menu"><a href="/">Home</a> <a href=/a>About, us</a></div>
<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>
<div class=wrap><div class="post"><h1>A title</h1><div class="body"><p>First text, which is long enough; it has &amp; marks.
 Two <span class="ad">buy</span>lines.<ul><li>item one<li>item two</ul><h2>Part</h2><p>More text here, and more, &lt;b&gt;.
<script>var t = "</p>";</script><blockquote>Quote.</blockquote></div></div>
<div class="comments"><p>I, a reader, say much: this is great. So great, so long, such a long comment it is.</p></div></div>
<form><p>Your name, please: <input></form><div class=footer>Bye.</div></body></html>"""


def test_main_text_of_a_page_without_landmarks():
    assert main_text(PAGE).split("\n") == [
        "A title", "First text, which is long enough; it has & marks. Two lines.", "item one", "item two", "Part",
        "More text here, and more, <b>.", "Quote.",
    ]


def test_short_article_between_long_menus_and_odd_pages(spark):
    menu = "<nav>" + "<a href=x>A long menu entry, with commas, and more.</a>" * 30 + "</nav>"
    page = f"<html>{menu}<header>Site</header><article><header><h1>Hi</h1></header><p>Yes.</article><footer>{'Long text, here. ' * 90}"
    assert main_text(page) == "Hi\nYes."
    odd = [None, "", " ", "plain  text", "<p", "<div>" * 9000 + "deep", "<a b='" * 5000, "<form><p>All in one form.</form>", page, page]
    expected = ["", "", "", "plain text", "", "deep", "", "All in one form.", "Hi\nYes.", "Hi\nYes."]
    frame = spark.createDataFrame([(i, h, "old") for i, h in enumerate(odd)], "page_id long, html string, text string")
    assert [r.text for r in with_main_text(frame).orderBy("page_id").collect()] == expected
    assert with_main_text(frame.limit(0)).count() == 0
