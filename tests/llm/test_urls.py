"""Verdicts against trying every rule on every address."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.llm.urls import judge_urls, rule_table

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.net", "/en/", "block"), ("a.net", "/en", "block"), ("org", "/fr/", "allow"), ("x.org", "", "block")]
PARTS = ["http", "://", "A.", "a", ".", "b.", "net", "org", "x.", "/", "en", "/en/", "fr/", "?", "#", ":80", "é", "\n"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), min_size=200, max_size=300))
def test_matches_plain_rules(spark, urls):
    urls = [*urls, None, "", "http://a.net/en/x", "http://net", "x://" + "b." * 5000 + "a.net/en/" + "y/" * 50_000, "http://a.net/en/x"]
    pages = spark.createDataFrame([(i // 2, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    got = [(r.url or "", r.host, r.path, r.rule or "", r.verdict) for r in judge_urls(pages, rule_table(spark, RULES)).collect()]
    assert sorted(got) == sorted((u or "", *(x or "" for x in plain(u))) for u in urls)


def test_no_rows_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id bigint, url string")
    rules = rule_table(spark, RULES)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"


def test_columns_of_the_same_names_are_replaced(spark):
    pages = spark.createDataFrame([("x", 1, "http://a.net/en", "y", "z")], "Host string, path int, url string, rule string, verdict string")
    found = judge_urls(pages, rule_table(spark, RULES))
    assert found.columns == ["url", "host", "path", "rule", "verdict"] and tuple(found.first()) == ("http://a.net/en", "a.net", "/en", "a.net/en", "block")
