from obsroll.llm.url_filter import html_links, judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_rules_aliases_and_odd_urls(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, decision string")
    pages = [  # url, html, rule, verdict
        ("http://www.Example.NET/en/1?x#y", None, "example.net/en/", "allow"),
        ("http://a.net/en/", None, "net/", "block"),
        ("http://a.net", None, None, "block"),  # the same address as the next
        ("https://www.a.net/", None, "net/", "block"),
        ("http://notexample.com/de/", None, None, "allow"),
        ("http://b.example.com/de/2", None, "example.com/de/", "block"),
        ("http://x.info/1", '<link href="http://b.example.com/de/2" rel="canonical">', None, "block"),
        ("http://x.info/2", '<META http-equiv=refresh content="0; url=/1">', None, "block"),
        ("http://y.info/", "<link rel=canonical href='http://s.org/fr/?a=1&amp;b=2'>", None, "allow"),
        ("http://s.info/", "<link rel=canonical href='http://y.info/'>", None, "allow"),
        ("http://k.net/z", "<link rel=canonical href='http://y.info/'>", "net/", "block"),
        ("no scheme/net/", None, None, "allow"),
        (None, "<link rel=canonical href='http://a.net/en/'>", None, "allow"),
        ("", None, None, "allow"),
        ("x://H.ORG/fr/" + "a" * 50_000, None, "org/fr/", "allow"),
    ]
    frame = spark.createDataFrame([(i, p[0], p[1], "old") for i, p in enumerate(pages)], "page_id int, url string, html string, host string")
    out = judge_urls(frame.union(frame.limit(1)), rules, html_links(frame)).orderBy("page_id").collect()
    assert len(out) == len(pages) + 1
    by_id = {r.page_id: (r.rule, r.verdict) for r in out}
    assert by_id == {i: p[2:] for i, p in enumerate(pages)}
    hosts = {r.page_id: (r.host, r.path) for r in out}
    assert hosts[0] == ("www.example.net", "/en/1") and hosts[2] == ("a.net", "") and hosts[11] == hosts[12] == ("", "")
    assert judge_urls(frame.limit(0), rules).count() == 0
