"""URL rules on odd addresses, and the models' verdicts on made-up hosts that no rule names."""

from __future__ import annotations

import random

from studyscope.llm import urls


def test_hosts_paths_and_the_longest_rule(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "example.org/es/": ("", "", None),
        "http://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://org": ("org", "", None), "http://org?/x": ("org", "", None), "http://org/": ("org", "/", "org/"),
        "http://É.com/de/://x/fr/": ("É.com", "/de/://x/fr/", "com/de/"), "http://com.net/de/": ("com.net", "/de/", None),
    }
    pages = spark.createDataFrame([(u, "h", "r") for u in cases], "url string, host string, rule string")
    for r in urls.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule) == cases[r.row.url]
        if r.rule:
            assert r.verdict == next(v for v, h, p in urls.RULES if h + p == r.rule)
        assert r.verdict in ("allow", "block")


def test_models_tell_unseen_hosts_apart(spark):
    rng = random.Random(1)

    def url(good, domain):
        parts = ["garden", "library", "museum", "river"] if good else ["casino", "xxx", "win", "bet"]
        return f"http://{rng.choice(parts)}-{rng.choice(parts)}.{domain}/{rng.choice(parts)}/{rng.randrange(1000)}"

    rules = [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    rows = [(url(True, "good.test"), None) for _ in range(200)] + [(url(False, "bad.test"), None) for _ in range(200)]
    rows += [(url(good, "other.test"), good) for good in (True, False) for _ in range(100)]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string, good boolean"), rules=rules).where("row.good is not null")
    right = [(r.verdict == "allow") == r.row.good for r in found.collect()]
    assert len(right) == 200
    assert sum(right) >= 180


def test_empty_table(spark):
    assert urls.judge_urls(spark.createDataFrame([], "url string")).count() == 0
