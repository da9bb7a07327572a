"""Quality measures against a plain count, and verdicts on made-up good and bad texts."""

from __future__ import annotations

import random

from studyscope.llm import quality


def plain_measures(text):
    words = [w.decode() for w in (text or "").encode().split()]
    lines, dup_lines, windows, covered = set(), 0, {}, set()
    for line in (text or "").split("\n"):
        if line.encode().split():
            dup_lines += line in lines
            lines.add(line)
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    for starts in windows.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup_lines, len(covered))


def prose(rng, n):
    common, rare = ["the", "of", "and", "to", "in"], ["river", "stone", "garden", "window", "letter", "morning"]
    return " ".join(rng.choice(common if rng.random() < 0.5 else rare) + ("." if i % 9 == 8 else "") for i in range(n))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [
        None, "", " \t\n\x0b\x0c\r ", "one", "a b c d e f g h", "x " * 40, "a\n\na\n a\na\n",
        "l1 é ü\tß x # | <b>\nl1 é ü\tß x # | <b>", "a b c d e f g h " * 3 + "tail " + "a b c d e f g h",
        " ".join(rng.choice("ab") for _ in range(400)), prose(rng, 20_000),
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in quality.judge(docs, docs.columns).collect():
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == plain_measures(r.row.text)
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert not (q.base_failed and q.kept)


def test_prose_stays_and_shouting_symbols_and_menus_go(spark):
    rng = random.Random(2)
    good = [prose(rng, 120) for _ in range(60)]
    bad = [
        " ".join(w.upper() + "!!" for w in prose(rng, 120).split()),
        " ".join(w + "&&&" for w in prose(rng, 120).split()),
        " | ".join(f"item{i}" for i in range(120)),
    ]
    rows = [(i, t, lang, 1, "x") for i, t in enumerate(good + bad) for lang in ("en", None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, n_words int, quality string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(60), *range(60), 0])


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, lang string"), ["doc_id"]).count() == 0
