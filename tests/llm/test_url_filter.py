"""URL rules and filter cascades against plain membership."""

from __future__ import annotations

import pytest

from reviewlens.llm.url_filter import build_cascade, hashed, judge_urls, key_hashes

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = ["https://www.Example.ORG/es/12?x#y", "http://example.org/en/1", "http://example.org/en/2", "http://badexample.org/es/1",
        "http://a.b.com/de/", "http://com/de/x", "http://x.com/fr/", "http://x.com/de", "http://x.net/", "http://example.org", "no scheme",
        None, "", "http://É.org/a/b", "http://x.org?a/b", "s://a://b.com/de/", "http://x.com:80/de/", "http:///p", "http://x.org/\n/q",
        "http://" + "a." * 50_000 + "com/de/x"]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = rest[:min([i for i in (rest.find(c) for c in "?#") if i >= 0], default=len(rest))]
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


@pytest.mark.parametrize("rules", [RULES, {}])
def test_verdicts(spark, rules):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").selectExpr("*", "'x' AS host", "1 AS keys")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(url, rules) for i, url in enumerate(URLS)}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), RULES).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    listed = [f"bad{i}.example" for i in range(0, 9000, 3)]
    names = [f"bad{i}.example" for i in range(9000)] + [f"good{i}.example" for i in range(20_000)]
    universe = spark.createDataFrame([(n,) for n in names], "key string").select(hashed("key").alias("h")).select("h.*")
    cascade = build_cascade(listed, universe)
    assert len(cascade.levels) > 2
    assert cascade.holds(key_hashes(names)).tolist() == [n in set(listed) for n in names]
    assert sum(len(level.bits) for level in cascade.levels) < 3 * len(listed)
