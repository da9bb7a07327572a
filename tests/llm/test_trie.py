"""The prefix tree of conversations against one built turn by turn, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from studyscope.llm import trie


def plain_tree(conversations):
    """Nodes as ``(conv_id, depth, parent, n_convs, n_children, n_leaves, saved, ends digest)``."""
    members = defaultdict(set)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, some in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(some) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(c for c in some if len(conversations[c]) == len(node)))).encode()).hexdigest())
        for node, some in members.items()
    )


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize(("turns", "conversations", "piece"), [(200_000, 50_000, 2000), (20, 7, 2), (1, 1, 1)])
def test_nodes_equal_a_tree_built_turn_by_turn(spark, monkeypatch, turns, conversations, piece):
    monkeypatch.setattr(trie, "BLOCK_TURNS", turns)
    monkeypatch.setattr(trie, "BLOCK_CONVERSATIONS", conversations)
    monkeypatch.setattr(trie, "PIECE", piece)
    rng = random.Random(turns)
    said = {}
    for conv_id in rng.sample(range(10_000), 300):
        base = list(rng.choice(list(said.values()))) if said and rng.random() < 0.7 else []
        base = base[: rng.randint(0, len(base))] if rng.random() < 0.7 else base
        said[conv_id] = base + [(rng.choice(["user", "assistant", ""]), rng.choice(["a", "bb", "ccc", "", "été"])) for _ in range(rng.randint(0, 3))]
    long = [("user", str(i)) for i in range(150)]
    said |= {20_000 + i: long[: 150 - i % 3] for i in range(40)} | {30_000: []}
    rows = [(i, t, role or None, text or None, "x") for i, some in said.items() for t, (role, text) in enumerate(some)]
    rows.append((None, 0, "user", "lost", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in said], "conv_id long")
    assert in_order(trie.prefix_tree(table, ids).collect()) == plain_tree(said)


def test_an_empty_table_repeated_rows_and_conversations_without_turns(spark):
    schema = "conv_id int, turn int, role string, text string"
    empty = spark.createDataFrame([], schema)
    assert trie.prefix_tree(empty).collect() == []
    ids = spark.createDataFrame([(3,), (2,), (3,)], "conv_id int")
    assert in_order(trie.prefix_tree(empty, ids).collect()) == plain_tree({2: [], 3: []})
    rows = [(1, None, "user", "hi"), (1, 0, "user", "hi"), (2, 5, "user", "hi"), (2, 5, "user", "hi")]
    found = trie.prefix_tree(spark.createDataFrame(rows, schema)).collect()
    assert in_order(found) == plain_tree({1: [("user", "hi")] * 2, 2: [("user", "hi")] * 2})
