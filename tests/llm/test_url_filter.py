"""Address rules against a plain reading of them; all addresses are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from wxarchive.llm import jobs
from wxarchive.llm.url_filter import judge_urls, pattern_rule, site_rule

URLS = [
    "http://a.example.org/en/123",
    "http://example.org/en/1",
    "http://example.org/en/2",
    "http://Example.ORG/es/x?q=/en/1",
    "http://notexample.org/es/x",
    "http://example.org",
    "http://x.com/fr/a#b",
    "http://x.com/de/a",
    "http://x.com/DE/a",
    "http://org/",
    "http://a.org:80/x",
    "http://u.net/a://b.com/de/",
    "//x.com/de/",
    "https://free-bets.example.net/de/",
    "https://free-bets.example.net/responsible-gambling/",
    "https://free-bets.example.org/x",
    "https://a.free-bets.net?x",
    "https://notfree-bets.net/",
    "http://ads.t.net/img/banner/1",
    "http://ads.t.net/img/banners/1",
    "",
    None,
    "http://",
    "http://example.org/en/1" + "0" * 50_000,
    "http://é.org/\n/x",
]


def plain_host_and_path(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    return lowered, re.match(r"[^?#]*", rest[len(host) :])[0]


def plain_site_rule(url):
    host, path = plain_host_and_path(url)
    fitting = []
    for rule, verdict in jobs.SITE_RULES:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fitting.append((len(rule), rule, verdict))
    return max(fitting)[1:] if fitting else (None, None)


def judged(spark, urls, rules):
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r["page_id"]: r["url_verdict"] for r in judge_urls(frame, rules).collect()}


def test_site_rules_match_a_plain_reading(spark):
    rules = [site_rule(*r) for r in jobs.SITE_RULES] + [pattern_rule(*r) for r in jobs.PATTERN_RULES]
    found = judged(spark, URLS, rules)
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        assert (found[i]["host"], found[i]["path"]) == plain_host_and_path(url), url
        rule, verdict = plain_site_rule(url)
        assert found[i]["rule"] == rule, url
        if rule:
            assert found[i]["verdict"] == verdict and found[i]["pattern"] is None, url


def test_patterns_decide_where_no_site_rule_fits(spark):
    found = judged(spark, URLS, [pattern_rule(*r) for r in jobs.PATTERN_RULES])
    blocked = {URLS[i] for i, v in found.items() if v["verdict"] == "block"}
    assert blocked == {
        "https://free-bets.example.net/de/",
        "https://free-bets.example.org/x",
        "https://a.free-bets.net?x",
        "http://ads.t.net/img/banner/1",
    }


def test_a_rule_without_a_whole_token_is_still_tried(spark):
    found = judged(spark, ["http://a.b/xtrackerx", "http://a.b/"], [pattern_rule("*tracker*", "block")])
    assert [found[i]["verdict"] for i in (0, 1)] == ["block", "allow"]


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    rules = [site_rule("org/", "block")]
    rows = [(1, "http://a.org/", "x"), (1, "http://a.org/", "x"), (None, None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, rule string").withColumn("url_verdict", F.lit(7))
    result = judge_urls(frame, rules)
    assert result.columns == ["page_id", "url", "rule", "url_verdict"]
    assert sorted(r["url_verdict"]["verdict"] for r in result.collect()) == ["allow", "block", "block"]
    assert judge_urls(frame.limit(0), rules).count() == 0
