"""URL verdicts against a search through all rules."""

from itertools import product

from crashcast.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("example.com", "/", "allow")]


def plain_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h), len(p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_verdicts_equal_search_of_all_rules(spark):
    hosts = ["example.net", "WWW.Example.NET", "myexample.com", "a.b.example.com", "x.org", "net", "", "ÄB.org", "a..net", "example.net:80"]
    paths = ["", "/", "/en/x", "/en", "/de/?q=/fr/", "/fr/#a", "?/en/", "#x", "/a://b", "/long" + "x" * 5000]
    urls = [f"http://{h}{p}" for h, p in product(hosts, paths)] + [None, "", "no scheme", "://", "a\n://example.com/de/\nx", "http://x://y/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, word string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 3 and {r["word"] for r in rows} == {"own"}
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(r["url"]), r["url"]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
