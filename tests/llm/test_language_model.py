"""Base scores against a plain count, and suffix-tree scores against a plain tree and on held-out texts, all made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studyscope.llm import language_model


def made_up(rng, n):
    parts = ["ba", "ri", "ton", "ek", "sul", "mo"]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.choice([1, 1, 2, 3, 4]))) for _ in range(n))


@pytest.mark.parametrize("common_share", [1e-6, 0.02])
def test_base_scores_equal_a_plain_count(spark, monkeypatch, common_share):
    monkeypatch.setattr(language_model, "COMMON_WORD_SHARE", common_share)
    monkeypatch.setattr(language_model, "FREQUENT_WORD_SHARE", common_share)
    rng = random.Random(5)
    texts = [made_up(rng, rng.randint(1, 200)) for _ in range(60)] + [None, "", " \t", "Ba ba BA É é", "zz " * 9000]
    rows = [(i, t, i % 7 == 0, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, score double").repartition(3)
    found = {r.doc_id: r for r in language_model.score(docs, F.col("held")).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    seen = Counter(w for i, _, held, _ in rows if not held for w in tokens[i])
    total = sum(seen.values())
    assert len(found) == len(rows)
    for i, _, held, _ in rows:
        r = found[i]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(tokens[i]), sum(seen[w] > 0 for w in tokens[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_the_tree_predicts_held_out_texts_better_than_word_counts(spark):
    rng = random.Random(6)
    phrase = "once upon a time there was a king"
    rows = []
    for i in range(300):
        words = made_up(rng, 150).split()
        for _ in range(10):
            words.insert(rng.randrange(len(words)), phrase)
        rows.append((i, " ".join(words), i % 5 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = language_model.score(docs, F.col("held")).where("held_out").collect()
    assert len(found) == 60
    assert all(r.score > r.base_score for r in found)


def test_state_distributions_sum_to_one():
    import numpy as np

    words = [b"the", b"then", b"that", b"hat", b"at"]
    codes = language_model.sequences(words)
    tree = language_model.SuffixTree(*language_model.by_length(codes, np.full(len(codes), 50)))
    for context in (b"", b" ", b" th", b"a", b"zz"):
        after = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** tree.log_probability(after)).sum(), 1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r.n_known for r in language_model.score(docs, F.lit(True)).collect()] == [0, 0]
    assert language_model.score(docs.limit(0), F.lit(False)).count() == 0


def plain_scores(training, texts):
    """The score of texts made of known words, from a plain suffix tree with one word of context."""
    words = Counter(w for t in training for w in t.split())
    total, new = sum(words.values()), max(sum(n == 1 for n in words.values()), 1)
    chance = {w: n / (total + new) for w, n in words.items()}
    after = {}
    for t in training:
        for c, w in zip(t.split(), t.split()[1:]):
            after.setdefault(c, Counter())[w] += 1
    states = {}
    for c, seen in after.items():
        n, gain = sum(seen.values()), 0.0
        for w, k in seen.items():  # how well each occurrence is told by the others
            if k > 1:
                gain += k * math.log(max(k - 1.75, 0.25) / (n - 1) / chance[w])
            elif n > 1:
                gain += math.log(0.75 * max(len(seen) - 1, 0.5) / (n - 1))
        if n > 1 and gain >= language_model.MIN_GAIN:
            states[c] = seen, n, 0.75 * len(seen) / n / (1 - sum(chance[w] for w in seen))
    end = len(training) / (total + len(training))

    def score(text):
        result, before = math.log10(end), None
        for w in text.split():
            seen, n, unseen = states.get(before, ({}, 1, 1.0))
            result += math.log10((1 - end) * ((seen[w] - 0.75) / n if w in seen else unseen * chance[w]))
            before = w
        return result

    return [score(t) for t in texts], len(states)


@pytest.mark.parametrize("frequent, pair", [(1e-5, 1e-6), (0.01, 1e-6), (0.01, 0.01), (1.0, 1.0)])
def test_scores_equal_a_plain_suffix_tree_whatever_is_known_to_every_task(spark, monkeypatch, frequent, pair):
    monkeypatch.setattr(language_model, "FREQUENT_WORD_SHARE", frequent)
    monkeypatch.setattr(language_model, "PAIR_SHARE", pair)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]

    def text(n):
        words = [rng.choice(vocabulary)]
        while len(words) < n:  # most words are followed by one of two others
            at = vocabulary.index(words[-1])
            words.append(vocabulary[(at * 7 + rng.randrange(2)) % 60] if at % 3 and rng.random() < 0.6 else rng.choice(vocabulary))
        return " ".join(words)

    texts = [text(rng.randint(1, 120)) for _ in range(50)]
    expected, n_states = plain_scores(texts[10:], texts)
    assert 0 < n_states < 60
    docs = spark.createDataFrame([(i, t, i < 10) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    found = {r.doc_id: r.score for r in language_model.score(docs.repartition(3), F.col("held")).collect()}
    for i, score in enumerate(expected):
        assert math.isclose(found[i], score, rel_tol=1e-9)
