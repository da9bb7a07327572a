"""Ranked search against scoring every document for every query, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from studyscope.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_search(docs, queries, size=10):
    """Scores of all documents by the formula."""
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    held = [(i, counts, counts.total()) for i, counts in held if counts]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    frequency = Counter(term for _, counts, _ in held for term in counts)
    found = []
    for item, text in queries:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc, counts, n in held:
            length = 25 + 75 * n * n_docs // n_terms
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t, k in asked.items() if t in counts)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:size], start=1)]
    return found


@pytest.mark.parametrize("step", [search.STEP, 3])
@pytest.mark.parametrize("short_share", [search.SHORT_SHARE, 0.0, 5.0])
def test_results_equal_scoring_everything(spark, monkeypatch, step, short_share):
    monkeypatch.setattr(search, "STEP", step)
    monkeypatch.setattr(search, "SHORT_SHARE", short_share)
    monkeypatch.setattr(search, "QUERY_ROWS", 25)
    rng = random.Random(step)
    words = ["the", "of", "And", *(f"w{i}" for i in range(400)), "été", "naïve", "数据"]
    weights = [400, 200, 100, *(300 / (i + 1) for i in range(400)), 3, 2, 1]

    def text(n):
        return rng.choice([" ", ", ", "-", "\n"]).join(rng.choices(words, weights, k=n))

    docs = [(i, text(rng.choice([1, 5, 30, 30, 200]))) for i in range(700)]
    docs += [(700 + i, docs[i][1]) for i in range(30)] + [(800, None), (801, ""), (802, " ?! "), (803, "the " * 5000), docs[3]]
    queries = [(i, text(rng.choice([1, 3, 12, 40]))) for i in range(40)] + [(50, None), (51, "..."), (52, "nowhere"), (53, "THE the")]
    found = search.search(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int").repartition(6),
        spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, doc_id int"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, queries))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id int")
    one = spark.createDataFrame([(1, "a word", 2)], none.schema)
    assert search.search(none, one).collect() == []
    assert search.search(one, none).collect() == []
