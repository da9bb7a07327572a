"""Groups of near duplicates against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from studyscope.llm import jaccard


def plain_groups(rows, n, percent):
    """Every pair compared, then groups by following links."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = {i: i for i, _ in rows}
    pairs = [(a, b) for a, b in combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in pairs:
            least = min(group[rows[a][0]], group[rows[b][0]])
            group[rows[a][0]] = group[rows[b][0]] = least
    return {i: (len(s), group[i]) for (i, _), s in zip(rows, sets)}


def made_up_texts(rng, n_groups, size):
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(n_groups):
        base = [rng.choice(words) for _ in range(rng.choice(size))]
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("n", "similarity", "percent"), [(3, "0.9", 90), (5, "0.8", 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, n, similarity, percent):
    rng = random.Random(n)
    texts = made_up_texts(rng, 45, [9, 10, 11, 12, 14, 20, 22, 30, 60, 61, 100, 150, 400])
    texts += [None, "", " \t", "One", "one", "one two", "ONE\ntwo", "One Two THREE", "one two three", "x " * 5000, "x " * 50]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=10))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, set_id int, region int")
    found = jaccard.near_duplicates(docs.repartition(4), n, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows, n, percent)
    kept = jaccard.keep_one_of_each(docs, n, similarity)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found}


def test_large_regions_split_into_blocks_and_cells_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    text = [rng.choice(words) for _ in range(80)]
    rows = []
    for i in range(300):  # a chain: neighbours are close, its ends have nothing in common
        text[rng.randrange(80)] = rng.choice(words)
        rows.append((i, " ".join(text)))
    expected = plain_groups(rows, 3, 90)
    region = jaccard.Region([np.sort(np.array([hash(g) & 2**62 - 1 for g in zip(*[t.split()[k:] for k in range(3)])], np.uint64))
                             for _, t in rows], jaccard.Fraction("0.9"))
    region.join(np.arange(300))
    groups = [region.find(i) for i in range(300)]
    assert len(set(groups)) == len({g for _, g in expected.values()})
    monkeypatch.setattr(jaccard, "BLOCK_SIZE", 4000)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.near_duplicates(docs, 3, "0.9").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_repeated_rows_and_an_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs, 3, "0.9").collect())
    assert found == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert jaccard.near_duplicates(docs.limit(0), 3, "0.9").count() == 0


def test_rows_that_repeat_an_id_are_kept_or_dropped_by_their_text(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(30)) for letter in "abc"]  # made up for the test
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (3, texts[2] + " x"), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, version string")
    kept = jaccard.keep_one_of_each(docs.repartition(3))
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert len(found) == 5 and (1, texts[0]) in found and (2, texts[1]) in found and (4, None) in found and (5, "") in found
