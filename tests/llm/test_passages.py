"""Removal of repeated passages, on made-up sentences."""

from __future__ import annotations

import random

from studyscope.llm import passages


def sentence(rng, n=None):
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n or rng.randint(3, 14))).capitalize() + "."


def test_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(1)
    passage = " ".join(sentence(rng) for _ in range(9))
    one_long = sentence(rng, 55)
    formula = "All rights reserved."
    own = [" ".join(sentence(rng) for _ in range(6)) for _ in range(12)]
    rows = [
        (3, f"{own[0]}\n{passage}\n{own[1]}"),
        (5, f"{own[2]} {passage.upper()} {own[3]}"),
        (7, f"{passage}\n{own[4]}"),
        (8, f"{own[5]}\n{one_long}"),
        (9, f"{own[6]}\n{one_long}\n{own[7]}"),
        (10, f"{own[8]} {formula}"),
        (11, f"{own[9]} {formula}"),
        (12, f"{own[10]}  \n\n {formula} \t"),
        (13, f"{own[0]}\n{passage}\n{own[1]}"),
        (14, None), (15, ""), (16, "x"),
        (17, f"{own[11]}\n{own[11]}"),
    ]
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in rows], "doc_id long, text string, row string, id int")
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs.repartition(5)).collect()}
    expected = dict(rows) | {
        5: f"{own[2]} {own[3]}", 7: own[4], 9: f"{own[6]}\n{own[7]}", 13: "", 17: own[11],
    }
    assert left == expected
    assert passages.remove_repeated_passages(docs).columns == docs.columns


def test_repeated_rows_and_an_empty_table(spark):
    rng = random.Random(2)
    text = " ".join(sentence(rng) for _ in range(8))
    docs = spark.createDataFrame([(2, text), (2, text), (1, text)], "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in passages.remove_repeated_passages(docs).collect())
    assert left == [(1, text), (2, ""), (2, "")]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_every_repeated_passage_of_more_than_fifty_words_goes_whole(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for i in range(60):
        passage = ""
        while len(passage.split()) <= 50:
            passage += sentence(rng, rng.choice([1, 1, 2, 5, 9, 17, 30])) + " "
        a, b = sentence(rng), sentence(rng)
        rows += [(i, passage.strip()), (100 + i, f"{a}\n{passage.strip()}\n{b}")]
        expected[100 + i] = f"{a}\n{b}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert left == dict(rows[::2]) | expected


def test_passages_are_found_in_the_middle_of_sentences(spark):
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    rows, passages_at = [], {}
    for i in range(80):
        passage = words(rng.randint(51, 70))
        if i % 2:  # with sentence ends at any place
            passage = [word + "." if rng.random() < 0.1 else word for word in passage]
        for doc in (i, 100 + i):
            before, after = words(rng.randint(1, 40)), words(rng.randint(1, 40))
            rows.append((doc, " ".join([*before, *passage, *after])))
            passages_at[doc] = before, passage, after
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in passages.remove_repeated_passages(docs).collect()}
    for doc, text in rows:
        before, passage, after = passages_at[doc]
        if doc < 100:
            assert left[doc] == text.split()
        else:
            rest = left[doc][len(before) : len(left[doc]) - len(after)]
            assert left[doc] == [*before, *rest, *after]
            assert len(rest) < 2 * passages.WINDOW


def test_a_repeated_id_with_its_own_text_keeps_it(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(80)) + "." for _ in range(2)]  # made up for the test
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[0]), (2, texts[1]), (2, texts[1])], "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in passages.remove_repeated_passages(docs).collect())
    assert left == sorted([(1, texts[0]), (2, ""), (2, texts[1]), (2, texts[1])])
