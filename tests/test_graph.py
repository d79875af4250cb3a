"""Link graph, PageRank, link extraction and crawl against SQL and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of
from trellis.operators import graph as G
from trellis.operators import links as L
from trellis.session import fresh_dir


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_pagerank_worked_example(spark):
    e = _edges(spark, [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("s", "a")])
    one = {r.node: r.rank for r in G.pagerank(e, rounds=1).collect()}
    assert one == pytest.approx({"a": 1.425, "b": 0.575, "c": 1.425, "d": 0.575})
    two = {r.node: r.rank for r in G.pagerank(e, rounds=2).collect()}
    assert two == pytest.approx({"a": 0.755625, "b": 0.755625, "c": 1.244375, "d": 0.755625})
    twenty = {r.node: r.rank for r in G.pagerank(e, rounds=20).collect()}
    assert twenty == pytest.approx({"a": 0.402579, "b": 0.321136, "c": 0.594157, "d": 0.402579}, abs=1e-6)


def test_pagerank_of_a_short_chain_is_empty(spark):
    assert G.pagerank(_edges(spark, [("a", "b"), ("b", "c")]), rounds=3).count() == 0


PAGES = [
    ("http://site.test/",
     '<a href="http://site.test/a">x</a><a href="/rel">x</a><a href="http://other.test/">x</a>'),
    ("http://site.test/a",
     "<A HREF='http://site.test/'>x</A><a class=k href=http://site.test/b>x</a>"),
    ("http://site.test/b",
     '<!-- <a href="http://site.test/c">x</a> --><a href="http://site.test/gone?x=1&amp;y=2">x</a>'),
    ("http://site.test/c", '<a href="http://site.test/a">x</a>'),
]


def test_extract_filter_and_crawl_small_site(spark):
    pages = spark.createDataFrame(PAGES, "url string, html string")
    links = L.extract_links(pages)
    assert links.count() == 7
    scoped = L.filter_links(links, r"site\.test")
    assert scoped.count() == 5
    got = L.crawl(spark, scoped, pages, ["http://site.test/"], fresh_dir(spark, "t-crawl"))
    assert sorted((r.url, r.depth, r.stored) for r in got.collect()) == [
        ("http://site.test/a", 1, True), ("http://site.test/b", 2, True),
        ("http://site.test/gone?x=1&y=2", 3, False)]


def test_anchor_syntax_variants(spark):
    html = ('<abbr href="/no">x</abbr><area href="/no2"><a data-href="/no3" href = "/yes1" >'
            "<a\n  href='/yes2' rel=x><a title=\"a>b\" HREF=/yes3><a name=x>"
            "<script>var s='<a href=\"/no4\">';</script><a href=\"/yes4?a=1&amp;b=2\">")
    pages = spark.createDataFrame([("u", html)], "url string, html string")
    got = [(r.ordinal, r.href) for r in L.extract_links(pages).orderBy("ordinal").collect()]
    assert got == [(1, "/yes1"), (2, "/yes2"), (3, "/yes3"), (4, "/yes4?a=1&b=2")]


def test_crawl_round_limit_raises(spark):
    pages = spark.createDataFrame(PAGES, "url string, html string")
    scoped = L.filter_links(L.extract_links(pages), r"site\.test")
    with pytest.raises(L.CrawlRoundLimit):
        L.crawl(spark, scoped, pages, ["http://site.test/"], fresh_dir(spark, "t-limit"), max_rounds=1)


def test_crawl_ignores_unfinished_round_attempt(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "url string, html string")
    scoped = L.filter_links(L.extract_links(pages), r"site\.test")
    state = str(tmp_path / "crawl")
    L.crawl(spark, scoped, pages, ["http://site.test/"], state, stop_after=1)
    # An interrupted attempt of round 2: a folder without a finished write.
    (tmp_path / "crawl" / "round=2" / "attempt=interrupted").mkdir(parents=True)
    got = L.crawl(spark, scoped, pages, ["http://site.test/"], state)
    assert sorted((r.url, r.depth) for r in got.collect()) == [
        ("http://site.test/a", 1), ("http://site.test/b", 2), ("http://site.test/gone?x=1&y=2", 3)]


@pytest.mark.parametrize("stopped_after", [0, 1, 2, 3])
def test_crawl_resumes_after_any_round(spark, tmp_path, stopped_after):
    pages = spark.createDataFrame(PAGES, "url string, html string")
    scoped = L.filter_links(L.extract_links(pages), r"site\.test")
    state = str(tmp_path / "crawl")
    L.crawl(spark, scoped, pages, ["http://site.test/"], state, stop_after=stopped_after)
    got = L.crawl(spark, scoped, pages, ["http://site.test/"], state)
    assert sorted((r.url, r.depth, r.stored) for r in got.collect()) == [
        ("http://site.test/a", 1, True), ("http://site.test/b", 2, True),
        ("http://site.test/gone?x=1&y=2", 3, False)]


def test_links_of_a_hub_spread_without_changing_ranks(spark, monkeypatch):
    edges = spark.createDataFrame([("hub", f"n{i}") for i in range(60)] + [(f"n{i}", "hub") for i in range(0, 60, 7)] + [("n1", "n2")],
                                  "src string, dst string")
    expected = rows_of(G.pagerank(edges, rounds=7))
    monkeypatch.setattr(G, "LINKS_PER_CHUNK", 5)
    links, _ = G.links_in_chunks(edges)
    parts = links.where("src = 'hub'").groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(parts) > 3 and sum(p["count"] for p in parts) == 60
    assert rows_of(G.pagerank(edges, rounds=7)) == expected
