"""URL rules and their spread over redirects and canonical links, on invented pages."""

from trellis.llm.url_rules import judge_urls

RULES = [("block", "bad.test", "/"), ("allow", "bad.test", "/ok/"), ("block", "site.test", "/x")]


def test_rules_and_aliases(spark):
    link = '<head><LINK rel="canonical"\n href="{}"></head>'.format
    pages = [
        (1, "https://www.bad.test/a?q#f", None, "www.bad.test", "/a", "bad.test/", "block"),
        (2, "http://BAD.test/ok/1", "", "bad.test", "/ok/1", "bad.test/ok/", "allow"),
        (3, "http://notbad.test/", "", "notbad.test", "/", None, "allow"),
        (4, "http://bad.test", "", "bad.test", "", None, "allow"),
        (5, None, link("http://bad.test/z"), "", "", None, "allow"),
        (6, "no scheme", link("http://bad.test/z"), "", "", None, "allow"),
        (7, "http://a.test/1", link("http://b.test/2"), "a.test", "/1", None, "block"),
        (8, "https://b.test/2#top", "<meta content='0; URL=//c.test/3?x=1&amp;y=2' http-equiv=refresh>", "b.test", "/2", None, "block"),
        (9, "http://c.test/3?x=1&y=2", link("https://bad.test/gone"), "c.test", "/3", None, "block"),
        (10, "http://c.test/3", "", "c.test", "/3", None, "allow"),
        (11, "http://d.test/p/q", link("r"), "d.test", "/p/q", None, "allow"),
        (12, "http://d.test/p/r", link("http://bad.test/ok/r"), "d.test", "/p/r", None, "allow"),
        (13, "http://d.test/s", link("/p/r") + link("http://bad.test/t"), "d.test", "/s", None, "allow"),
        (14, "http://site.test/x1", link("/y"), "site.test", "/x1", "site.test/x", "block"),
        (14, "http://site.test/y", "<link " + "a" * 200000 + ">canonical", "site.test", "/y", None, "block"),
    ]
    docs = spark.createDataFrame([(p, u, h, 0) for p, u, h, *_ in pages], "page_id long, url string, html string, host int")
    assert sorted(map(tuple, judge_urls(docs, RULES).collect()), key=str) == sorted([(p, *r) for p, _, _, *r in pages], key=str)
    assert judge_urls(docs.limit(0), RULES).count() == 0
