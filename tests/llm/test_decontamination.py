"""Benchmark overlaps with and without replaced words, on made-up texts."""

from __future__ import annotations

import random

from studyscope.llm import decontamination


def test_copied_passages_are_found_and_clean_texts_stay(spark):
    rng = random.Random(1)

    def text(n):
        return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n))

    items = [(i, text(rng.randint(14, 60))) for i in range(30)] + [(90, None), (91, "too short"), (92, ""), (2, None)]
    rows, planted = [], set()
    for i in range(90):
        item = items[i % 30][1].split()
        if i >= 30:  # every seventh word replaced
            item = ["other" if k % 7 == i % 7 else w for k, w in enumerate(item)]
        before, after = text(rng.choice([0, 80])), text(rng.choice([0, 80]))
        if i < 60:
            rows.append((i, f"{before} {' '.join(item).upper()}! {after}"))
            planted.add((i, i % 30))
        else:
            rows.append((i, f"{before} {' '.join(item[:8])} {after}"))
    rows += [(100, None), (101, ""), (102, "too short"), (0, rows[0][1]), (103, text(20_000))]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, item_id int, seed string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(60, 90), 100, 101, 102, 103])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a " * 30)], "item_id long, text string")
    assert decontamination.overlaps(docs.limit(0), benchmark).count() == 0
    assert decontamination.overlaps(docs, benchmark.limit(0)).count() == 0


def test_copied_parts_and_short_items_are_found(spark):
    def words(name, n):
        return [f"{name}{k}" for k in range(n)]

    long, short = words("long", 59), words("short", 10)
    texts = {
        1: [*long[:15], *words("reworded", 29), *long[-15:]],
        2: [*words("a", 30), *long[20:32], *words("b", 30)],
        3: [*words("c", 30), *short, *words("d", 30)],
        4: [*words("e", 30), *long[20:30], *words("f", 30)],  # too short a part of the item
        5: [*words("g", 30), *short[:9], *words("h", 30)],
        6: [*long[:14], *words("other", 31), *long[45:54], *words("i", 30)],  # a stray hit far from a copied part
        7: long,
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = sorted(map(tuple, decontamination.overlaps(docs, benchmark).collect()))
    assert found == [(1, 1, 0, 15, 15), (1, 1, 44, 15, 15), (2, 1, 30, 12, 12), (3, 2, 30, 10, 10), (6, 1, 0, 14, 14), (7, 1, 0, 59, 59)]
