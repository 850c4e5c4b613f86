"""URL verdicts against a search through all rules."""

from __future__ import annotations

import re

from shoplake.llm.url_filters import Rule, judge_urls

RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/es/a"), Rule("allow", "net", "/es/ab/"), Rule("block", "b.org", ""),
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: (r.host.count("."), len(r.host), len(r.path)), default=None)


def test_longest_rule_decides(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "xexample.com", "a.net", "net", "b.org", "c.b.org", "com", "", "É.com", "example.com:80"]
    ends = ["", "/", "/en", "/en/", "/en/x?q=/es/", "/es/", "/es/abc", "/es/ab/c#top", "/es/a", "?x=/en/", "#/en/", "//en/", "/en/\nx"]
    urls = [f"{scheme}://{h}{e}" for scheme in ("http", "") for h in hosts for e in ends]
    urls += [None, "", "example.com/en/", "http:/example.com/", "a://b://example.com/en/", "http://" + "a." * 3000 + "com/" + "x/" * 3000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in judge_urls(pages, RULES).collect():
        host, path, rule = plain(r.url)
        assert (r.host, r.path) == (host, path), r.url
        assert r.rule == (rule and rule.host + rule.path), r.url
        assert r.verdict == (rule.verdict if rule else "allow")
    assert judge_urls(pages.limit(0), RULES).collect() == []
