"""Address rules against a plain reading of their definition."""

import re

import pytest

from tunesift.llm.url_rules import judge_urls, rule_table

SITES = [("allow", "org/"), ("block", "a.org/x/"), ("block", "a.org/y/1"), ("allow", "com/X"), ("block", "b.org/")]
PATTERNS = ["^casino^", "free*bets", "^a-b^", "*"]
URLS = [None, "", "no scheme casino", "http://A.org/x/1", "https://www.a.org/x?q=1", "http://a.org", "http://za.org/x/",
        "http://a.org/y/123#f", "http://q.com/Xyz", "http://q.com/xyz", "ftp://u@b.org:80/", "http://my-casino.net/",
        "http://casinos.net/", "http://n.net/free-big-bets", "http://n.net/a-b", "http://n.net/a-bc", "x://y://org/",
        "http://n.net/p?u=casino", "http://b.org/\ncasino", "http://b.org/\ncasino", "http://e.net/" + "long/" * 4000]


def _expected(url, patterns):
    host = path = ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = []
    for action, rule in SITES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), action == "block", rule, action))
    if fits:
        return host, path, max(fits)[2], max(fits)[3]
    edge = r"(?:^|[^a-z0-9]|$)"
    found = url is not None and any(
        re.search("".join({"^": edge, "*": ".*"}.get(c, re.escape(c)) for c in p), url.lower()) for p in patterns)
    return host, path, None, "block" if found else "allow"


@pytest.mark.parametrize("patterns", [PATTERNS[:3], PATTERNS, []])
def test_verdicts_equal_the_definition(spark, patterns):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in judge_urls(pages, rule_table(pages, SITES, patterns)).collect()}
    assert got == {i: _expected(url, patterns) for i, url in enumerate(URLS)}


def test_no_rules_no_pages_and_no_python(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, rule_table(pages, SITES, PATTERNS)).count() == 0
    some = spark.range(3).selectExpr("id as page_id", "'http://a.org/x/' as url", "'mine' as verdict")
    judged = judge_urls(some, rule_table(some, [], []))
    assert [r["verdict"] for r in judged.collect()] == ["allow"] * 3
    assert "Python" not in judged._jdf.queryExecution().toString()
