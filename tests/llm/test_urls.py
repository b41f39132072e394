import random

from pyspark.sql import functions as F

from drivelog.llm import urls


def test_rules_and_aliases(spark):
    html = {3: "<link href='http://bad.net/x' rel=canonical>", 4: '<META http-equiv="refresh" content="0; url=http://hop.io/1">',
            5: '<link rel="canonical" href="http://a.example.net/en/ok">'}
    pages = [
        (0, "HTTP://WWW.A.Example.NET:80/en/x?y#z"), (1, "http://a.example.net/en/x?y"), (2, "http://a.example.net/EN/x"),
        (3, "http://free.io/a"), (4, "http://free.io/a.html?utm_source=feed"), (5, "http://hop.io/2"), (6, "http://hop.io/1#top"),
        (7, "http://lone.io"), (8, None), (9, "example.com/de/"), (10, "http://example.com/de/é"), (11, "x://y.org/fr/a://net/"),
        (12, "http://net"), (13, "http://notexample.com/de/"), (13, "http://b.net/"), (None, "http://b.net/"), (14, "")]
    df = spark.createDataFrame([(i, u, html.get(i), "clash", 1) for i, u in pages],
                               "page_id long, url string, html string, host string, row int")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = {(r.page_id, r.rule): (r.host, r.path, r.verdict) for r in urls.judge_pages(df, urls.page_links(df), rules).collect()}
    assert got == {
        (0, None): ("www.a.example.net:80", "/en/x", "allow"), (1, "example.net/en/"): ("a.example.net", "/en/x", "allow"),
        (2, "net/"): ("a.example.net", "/EN/x", "block"),
        # 3, 4 and 6 are aliases of a blocked address; 5 is an alias of an allowed one.
        (3, None): ("free.io", "/a", "block"), (4, None): ("free.io", "/a.html", "block"), (5, None): ("hop.io", "/2", "allow"),
        (6, None): ("hop.io", "/1", "block"), (7, None): ("lone.io", "", "allow"), (8, None): ("", "", "allow"),
        (9, None): ("", "", "allow"), (10, "example.com/de/"): ("example.com", "/de/é", "block"),
        (11, "org/fr/"): ("y.org", "/fr/a://net/", "allow"), (12, None): ("net", "", "allow"),
        (13, None): ("notexample.com", "/de/", "allow"), (13, "net/"): ("b.net", "/", "block"),
        (None, "net/"): ("b.net", "/", "block"), (14, None): ("", "", "allow")}
    assert urls.judge_pages(df.limit(0), urls.page_links(df.limit(0)), rules).count() == 0


def test_an_allowed_alias_protects_its_group(spark):
    df = spark.createDataFrame([(1, "http://a.io/"), (2, "http://b.io/")], "page_id long, url string")
    links = spark.createDataFrame([("http://a.io/", "http://x.net/"), ("http://a.io/", "http://example.net/en/"),
                                   ("http://b.io/", "http://x.io/"), ("http://x.io/", "http://y.net/"), (None, "http://a.io/")], "a string, b string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in urls.judge_pages(df, links, rules).collect()} == {1: "allow", 2: "block"}


def test_links_start_from_the_pages_address(spark):
    base = "http://a.io/b/c/d.html?q=1/2#f"
    expected = {
        "/new": "http://a.io/new", "page2.html": "http://a.io/b/c/page2.html", "//net.io/x": "http://net.io/x", "?p=2": "http://a.io/b/c/d.html?p=2",
        "#top": "http://a.io/b/c/d.html?q=1/2#top", "../x?y=../z": "http://a.io/b/x?y=../z", "../../../x/./y/..": "http://a.io/x/",
        "/go?to=http://b.io/": "http://a.io/go?to=http://b.io/", "HTTPS://b.io/x": "HTTPS://b.io/x", "mailto:a@b.io": "", "": ""}
    df = spark.createDataFrame([(t,) for t in expected], "target string")
    assert {r.target: r.full for r in df.select("target", urls.resolve(F.col("target"), F.lit(base)).alias("full")).collect()} == expected
    assert df.select(urls.resolve(F.lit("x"), F.lit("http://a.io")).alias("full")).first().full == "http://a.io/x"


def test_relative_links_share_decisions(spark):
    canonical = "<link rel=canonical href='{}'>".format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        (1, "http://example.com/old", refresh("/de/y")), (2, "http://example.com/de", canonical("de/y")),
        (3, "http://free.io/a/b", refresh("../hub")), (4, "http://free.io/hub", canonical("//bad.net/")),
        (5, "http://free.io/c", refresh("//ok.org/fr/")), (6, "http://free.io/d", canonical("mailto:x@bad.net")),
        (7, "http://free.io/e", "<base href='//bad.net/z/'>" + refresh("y")), (8, "http://free.io/f", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = {r.page_id: r.verdict for r in urls.judge_pages(df, urls.page_links(df), rules).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "block", 8: "allow"}


def test_quoted_and_escaped_addresses(spark):
    html = {"<link rel='canonical' href=\"http://x.io/it's/here?a=1&amp;b=2\">": "http://x.io/it's/here?a=1&b=2",
            '<LINK href = "http://x.io/a b" rel="canonical">': "http://x.io/a b", "<link rel=canonical href=http://x.io/c?d='e'>": "http://x.io/c?d='e'",
            """<meta http-equiv="refresh" content="5; URL='http://x.io/f&#38;g'">""": "http://x.io/f&g",
            "<meta content='0;url=http://x.io/h i' http-equiv=refresh>": "http://x.io/h i"}
    df = spark.createDataFrame([(f"http://p{i}.io/", h) for i, h in enumerate(html)], "url string, html string")
    found = {(r.a, r.b) for r in urls.page_links(df).collect()}
    assert {(f"http://p{i}.io/", target) for i, target in enumerate(html.values())} <= found


def test_fronts_of_a_site_and_sites_of_that_name(spark):
    same = [("http://www.a.io/x", "http://m.a.io/x/"), ("http://a.co.uk", "https://www.a.co.uk/")]
    apart = [("http://m.com", "http://www.com"), ("http://m.co.uk/", "http://www.co.uk/"), ("http://m.io/", "http://io/")]
    df = spark.createDataFrame(same + apart, "a string, b string")
    got = df.select((urls.canonical_form(F.col("a")) == urls.canonical_form(F.col("b"))).alias("same")).collect()
    assert [r.same for r in got] == [True] * 2 + [False] * 3


def test_groups_equal_a_plain_search(spark):
    """Random redirects among made-up sites, with repeated pages and one very long page."""
    rng = random.Random(8)
    site = lambda i: f"http://{['s', 'free.', 'bad.'][i % 3]}{i}.{['io', 'com', 'io', 'io', 'net', 'org'][i % 6]}/{['', 'fr/', 'x'][i % 3]}"
    pages = [(i, site(i), f'<meta http-equiv="refresh" content="0; url={site(rng.randrange(60))}">' if rng.random() < 0.5 else None) for i in range(60)]
    pages += [pages[4], pages[7], (99, site(3), "x" * 1_000_000 + f"<link rel=canonical href={site(4)}>")]
    rules = [("net", "/", "block"), ("org", "/fr/", "allow"), ("s3.io", "/", "block")]
    links = [(u, h.split("url=")[1][:-2] if "url=" in h else h.split("href=")[1][:-1]) for _, u, h in pages if h]

    def own(url):
        host, path = url[7:].split("/", 1)
        fits = [(len(h + p), v) for h, p, v in rules if ("." + host).endswith("." + h) and ("/" + path).startswith(p)]
        return max(fits)[1] if fits else None

    def verdict(url):
        group, size = {url}, 0
        while len(group) > size:
            size = len(group)
            group |= {x for a, b in links for x in (a, b) if a in group or b in group}
        said = {own(u) for u in group}
        return own(url) or ("allow" if "allow" in said or "block" not in said else "block")

    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = urls.judge_pages(df, urls.page_links(df), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted((r.page_id, r.verdict) for r in got.collect()) == sorted((i, verdict(u)) for i, u, _ in pages)
