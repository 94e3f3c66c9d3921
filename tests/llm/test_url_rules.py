"""Site rules and mined token rules, on URLs made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from tidyload.llm import url_rules as U


def test_site_rules(spark):
    urls = {
        "https://a.Example.NET/en/1?x=://b": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://www.example.com/de/x#y": ("www.example.com", "/de/x", "example.com/de/", "block"),
        "ftp://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "mailto:x@example.net/": ("", "", None, "allow"),
        "\n://h?q/": ("h", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in U.judge_urls(rows).collect()}
    assert got == dict(enumerate(urls.values()))
    assert U.judge_urls(rows.limit(0)).count() == 0


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        tokens = rng.sample(["cheap", "pills", "shop", "news", "blog", "en"], rng.randrange(0, 5))
        blocked = {"cheap", "pills"} <= set(tokens) or ("shop" in tokens and rng.random() < 0.5)
        rows.append((f"u{i}", tokens, blocked))
    got = {r.tokens: round(r.confidence, 6) for r in U.mine_rules(spark.createDataFrame(rows, "url string, tokens array<string>, blocked boolean"))}
    sure = {}
    for n in range(1, 6):
        for combo in combinations(["cheap", "pills", "shop", "news", "blog", "en"], n):
            held = [b for _, t, b in rows if set(combo) <= set(t)]
            if sum(held) >= 20 * 0.9 and sum(held) >= 0.9 * len(held):
                share = sum(held) / len(held)
                if not any(share <= c for rule, c in sure.items() if rule < set(combo)):
                    sure[frozenset(combo)] = round(share, 6)
    assert got == sure and frozenset({"cheap", "pills"}) in got


def test_the_surest_rule_matches_and_spreads_to_other_sites(spark):
    rules = [U.TokenRule(frozenset({"a", "b"}), 0.95), U.TokenRule(frozenset({"b"}), 0.9), U.TokenRule(frozenset({"c"}), 1.0)]
    rows = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"]), (3, ["a"]), (4, ["c", "b", "a"]), (5, [])], "id long, tokens array<string>")
    assert {r.id: r.matched for r in U.match_rules(rows, rules).collect()} == {1: "a b", 2: "b", 3: None, 4: "c", 5: None}
    # A site that is nearly always blocked under .net is blocked elsewhere too; ordinary ones are not.
    urls = [f"http://spam.{'net' if i % 50 else 'com'}/de/{i}" for i in range(300)] + [f"http://news.com/de/{i}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = U.judge_urls(pages).filter("rule is null").groupBy(F.col("host")).agg(F.collect_set("verdict").alias("v")).collect()
    assert {r.host: r.v for r in got} == {"spam.com": ["block"], "news.com": ["allow"]}
