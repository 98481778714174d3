"""Page texts, URL verdicts, the quality model and nearest neighbours."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxtally.llm import main_text, neighbours, quality_model, queries, url_trust
from fxtally.llm.common import read


def test_main_text_of_odd_markup(spark):
    # Made up for the test: unclosed tags, a script with markup in it, comments and clutter.
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href="/x">Menu</a></nav>
    <div class="ad">Buy</div><article><h1>Head &amp; shoulders</h1><p>One <b>two<br>three<p>Four&nbsp; five</p><div class="comments">Nice!</div>
    <form>mail</form></article><footer>&copy; us</footer>"""
    assert main_text.read_page(page)[0] == "Head & shoulders\nOne two three\nFour five"
    assert main_text.read_page("")[0] == "" and main_text.read_page("plain < text")[0] == "plain < text"


@pytest.mark.parametrize(
    "frame", ['<body class="home no-sidebar"><p>{}</p>', '<article class="post comments-open">{}</article>', '<main class="menu-open">{}</main>', "<div class='has-sidebar'>{}</div>"]
)
def test_names_that_tell_of_the_page_drop_nothing(frame):
    # Made up for the test: clutter under several usual names.
    clutter = """<div class="left-sidebar">a</div><ul id=comment-list><li>b</ul><div class='cookie-notice x'>c</div><section class="comments"><article>d</article></section>
    <article class="comment">e</article><div id="site-header">f</div>"""
    assert main_text.read_page(frame.format("The story") + clutter)[0] == "The story"
    assert main_text.read_page(frame.format('<div class="entry-header">Headline</div>The story'))[0] == "Headline\nThe story"


@pytest.mark.parametrize("piece", ["<a ", "<a>", "<b></i>", "<i><div></div>", '<a title="', "<!", "<p><b>", "<li", "<table><td>", "</b", "<a ='", '= "<a '])
def test_broken_pages_take_no_longer(piece):
    html = "Start <p>" + piece * (400_000 // len(piece))
    started = time.process_time()
    assert main_text.read_page(html)[0].startswith("Start")
    assert time.process_time() - started < 8


def test_large_hosts_are_split(spark):
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", f"<div>Motto</div><p>Story {i}") for i in range(40)] * 2, "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, pages_per_part=7).collect()
    assert sorted(r.text for r in found) == sorted([f"Story {i}" for i in range(40)] * 2)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_each_rule_of_the_query(spark):
    urls = {"http://x.org/a": "allow", "http://example.org/es/1": "block", "http://www.example.org/en/12": "block", "http://example.org/en/2": "allow", "http://x.com/fr/": "allow", "http://x.com/de/1": "block"}
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_trust.judge_urls(pages, queries.URL_RULES).collect()}
    assert [found[i][1] for i in range(len(urls))] == list(urls.values()) and all(rule for rule, _ in found.values())
    assert url_trust.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_recurring_subtrees_go(spark):
    pages = [(i, f"http://a.org/{i}", f"<div>Site motto</div><div>Story {i}</div>", "x") for i in range(8)]
    pages += [(8, None, None, None), (9, "http://b.org/1", "<div>Site motto</div><div>Story</div>", "x")]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()}
    assert [found[i].text for i in range(8)] == [f"Story {i}" for i in range(8)]
    assert (found[8].text, found[8].n_chars, found[9].text) == ("", 0, "Site motto\nStory")


def test_only_what_most_distinct_pages_repeat_goes(spark):
    # Made up for the test: boilerplate inside articles, a passage that some share, and copies of a page.
    shared = lambda i: "<p>A shared passage</p>" if i < 5 else ""
    pages = [(i, f"http://a.org/{i}", f"<article><p>Story <b>so</b> {i}</p>{shared(i)}<div>Subscribe now</div></article>") for i in range(12)]
    pages += [(20 + i, f"http://b.org/{i}", "<html><body><p>The same page</p></body></html>") for i in range(6)]
    pages += [(30 + i, f"http://c.org/{i}", f"<div>Story {i}</div>{shared(i)}") for i in range(20)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    passage = lambda i: "\nA shared passage" if i < 5 else ""
    assert [found[i] for i in range(12)] == [f"Story so {i}{passage(i)}" for i in range(12)]
    assert {found[20 + i] for i in range(6)} == {"The same page"}
    assert [found[30 + i] for i in range(20)] == [f"Story {i}{passage(i)}" for i in range(20)]


def test_trust_spreads_over_links(spark):
    rules = (url_trust.UrlRule("allow", "good.org", "/"), url_trust.UrlRule("block", "bad.org", "/"), url_trust.UrlRule("block", "good.org", "/ads"))
    link = lambda to: f'<a href="https://{to}/">x</a>'
    pages = [
        (1, "http://www.GOOD.org/a?b", link("friend.com")), (2, "https://good.org/ads/1", ""), (3, "http://friend.com/", ""),
        (4, "http://feeder.com/x", link("bad.org")), (5, "http://bad.org/", None), (6, "http://lone.com#top", ""), (7, None, None), (8, "no address", ""),
    ]
    found = {r.page_id: tuple(r)[1:] for r in url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("good.org", "/ads/1", "good.org/ads", "block"), 3: ("friend.com", "/", None, "allow"),
        4: ("feeder.com", "/x", None, "block"), 5: ("bad.org", "/", "bad.org/", "block"), 6: ("lone.com", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
    }


def test_rules_for_parts_of_hosts_spread_distrust(spark):
    link = lambda to: f'<a href="https://{to}/">x</a>'
    pages = [
        (1, "http://shop.com/de/1", ""), (2, "http://shop.com/de/2", ""), (3, "http://shop.com/about", ""), (4, "http://feeder.net/", link("shop.com")),
        (5, "http://fine.org/", link("friend.net")), (6, "http://friend.net/", link("shop.com") + link("fine.org")), (7, "http://lone.net/", ""),
    ]
    found = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), queries.URL_RULES).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "allow"}


def test_pair_terms_equal_all_pairs():
    draw = np.random.default_rng(2)
    machine = quality_model.FactorisationMachine(0.3, draw.normal(size=20), draw.normal(size=(20, 3)))
    slots, values = np.array([1, 4, 7, 12]), draw.normal(size=4)
    pairs = sum(machine.factors[a] @ machine.factors[b] * x * y for i, (a, x) in enumerate(zip(slots, values)) for b, y in list(zip(slots, values))[i + 1 :])
    assert machine.terms(slots, values, np.array([0]))[0][0] == pytest.approx(0.3 + machine.weights[slots] @ values + pairs)


def test_quality_model_on_held_out_documents(spark, sf_mid):
    docs, labels = read(spark, sf_mid, "documents"), read(spark, sf_mid, "labels")
    held = quality_model.held_out(F.col("doc_id"))
    machine = quality_model.fit_quality(docs, labels.where(~held))
    scored = quality_model.score_quality(docs, machine).join(labels, "doc_id").where(held).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None, None, "x"), (2, "", 0, "x"), (None, "a", None, "x")], "doc_id long, text string, n_chars long, score string")
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd, machine).collect())
    assert quality_model.keep_high_quality(odd, machine, 0.0).columns == odd.columns
    assert quality_model.fit_quality(docs, labels.limit(0)).bias == 0


def test_neighbours_recall_and_order(spark):
    draw = np.random.default_rng(3)
    data = (draw.normal(size=(1500, 12)) + draw.integers(0, 5, (1500, 1))).astype("float32")
    data[700:740] = data[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [float("nan")] * 12), (2004, [None] * 12), (2005, [1.0] * 5), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), parts=12, block=100).collect()
    hits = 0
    for q in range(0, 1500, 100):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        far = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(far[r.vec_id]) for r in own)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_queries_search_as_many_parts_as_they_need():
    odds = np.array([[0.01, 0.98, 0.01, 0.0], [0.25, 0.25, 0.25, 0.25], [0.99, 0.0, 0.004, 0.006]])
    found = neighbours.parts_to_search(odds, np.array([3, 50, 50, 6]), k=10, coverage=0.9)
    assert [f.tolist() for f in found] == [[1], [0, 1, 2, 3], [0, 3, 2]]


def test_small_clusters_still_give_k_neighbours(spark):
    # Made up for the test: far more clusters than parts, some of them with fewer rows than neighbours wanted.
    draw = np.random.default_rng(4)
    cluster = np.concatenate([np.repeat(np.arange(12), 60), np.repeat(np.arange(12, 40), 4)])
    data = 20 * draw.normal(size=(40, 8))[cluster] + draw.normal(size=(len(cluster), 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), coverage=0.5).groupBy("query_id").count().collect()
    assert len(found) == -(-len(data) // 20) and {r["count"] for r in found} == {10}
