from tidewater.llm.url_filter import filter_urls, train


def test_rules_and_model(spark):
    # Invented hosts, made up for this test.
    good = [f"https://news{i}.example.com/en/{i}" for i in range(40)]
    bad = [f"https://lucky-bets{i}.example.com/en/{i}" for i in range(40)]
    labelled = spark.createDataFrame([(u, False) for u in good] + [(u, True) for u in bad] + [("x", None)], "url string, blocked boolean")
    model = train(labelled)
    urls = {
        "https://news99.example.com/en/7": ("news99.example.com", "/en/7", None, "allow"),
        "http://M.Lucky-bets77.example.com/Fr/1?x=/": ("m.lucky-bets77.example.com", "/Fr/1", None, "block"),
        "http://a.example.org/es/2": ("a.example.org", "/es/2", "example.org/es/", "block"),
        "http://lucky-bets.example.org/fr": ("lucky-bets.example.org", "/fr", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://news1.example.org": ("news1.example.org", "", None, "allow"),
        "ftp://news.org#/x": ("news.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    rows = filter_urls(pages, model, allow=("org/",), block=("example.org/es/",)).collect()
    assert {r.row.url: (r.found.host, r.found.path, r.found.rule, r.found.verdict) for r in rows} == urls
    assert filter_urls(pages.limit(0), train(labelled.limit(0))).collect() == []
