"""Address rules against a direct search of the whole list."""

from __future__ import annotations

import random

from cardwatch.llm import url_rules
from cardwatch.llm.url_rules import judge_urls

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_judge(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        ends = [i for i in (rest.find(c) for c in "/?#") if i >= 0]
        at = min(ends, default=len(rest))
        host, path = rest[:at].translate(A_TO_Z), rest[at:].split("?")[0].split("#")[0]
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


ODD = [
    None, "", "example.org/es/1", "http://", "http://org", "http://org/", "HTTP://Www.Example.ORG/es/x?y#z", "x://a?b/c",
    "http://example.org/en/17", "http://example.org/en/2", "http://notexample.org/es/", "http://a://b.org/x", "http://a.org#/f",
    "http://ÄÖ.org/É", "http://a..org//", "http://example.org./es/", "http://ex\nample.org/\nes/",
]


def check(spark, rules):
    rng = random.Random(len(rules))
    urls = ODD + [
        f"http://{rng.choice(['www.', 'a.b.', ''])}{rng.choice('abcdef')}.{rng.choice(['org', 'com'])}/{rng.choice('xyz')}/{rng.randrange(30)}"
        for _ in range(300)
    ]
    rows = [(i if i % 7 else None, u, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    listed = spark.createDataFrame([*rules, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    got = sorted((tuple(r) for r in judge_urls(pages, listed).collect()), key=str)
    assert got == sorted(((i, *slow_judge(u, rules)) for i, u, _ in rows), key=str)


def test_few_rules(spark):
    check(spark, [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.org", "", "block")])


def test_many_rules_joined_by_shuffling(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", 10)
    rng = random.Random(1)
    rules = {(f"{rng.choice(['a.b.', ''])}{rng.choice('abcdef')}.org", f"/{rng.choice('xyz')}/{rng.randrange(30)}") for _ in range(400)}
    check(spark, [(h, p, rng.choice(["allow", "block"])) for h, p in sorted(rules)] + [("c.com", "/x", "allow"), ("c.com", "/x", "block")])


def test_no_rules_and_no_pages(spark):
    check(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages, rules).collect() == []
