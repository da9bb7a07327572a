"""The prefix tree of all conversations: how many share each beginning, and what sharing it saves.

Conversations are sorted by the digests of their turns, so those with a common beginning are neighbours, and every
node of the tree is an interval of them. Tasks go through the sorted conversations in blocks. Between neighbours stands
the number of turns that they share, and a sparse table gives the minimum of any run of these numbers. With it, each
prefix finds its own interval by two binary searches, to the left and to the right; all that is asked about a node
then comes from sums over its interval. An interval that goes on in other blocks gives a part in each, found by the
digest of the prefix; these are few, and they are added up at the end.

The digests of one conversation must fit in a task (its texts need not), and so must a block.

Results for odd input: null roles and texts count as empty; turns with the same number are ordered by their digests;
repeated rows are turns of their own; rows without a conversation are ignored; an empty table gives no nodes.
Ids of conversations must be integers. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.llm.skew import join_per_key
from studyscope.sources.sinks import stored

#: A block is closed when it has this many turns or conversations.
BLOCK_TURNS = 200_000
BLOCK_CONVERSATIONS = 50_000

#: Bytes of a turn's digest.
WIDTH = 16

#: Ids in one piece of the text that a node's digest is made of.
PIECE = 2_000

NO_ENDS = hashlib.sha256().hexdigest()

BLOCK = "number bigint, ids binary, depths binary, path binary, chars binary, before binary, after binary, first binary, last binary"
NODE = ("key binary, parent_key binary, number bigint, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, shared bigint, above bigint, ends array<string>, ends_sha256 string")


def sorted_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations in the order of their turns, packed, each block with the paths of the ones before and after it.

    The first and last blocks of a partition lack one of these and have their own ``first`` or ``last`` path instead.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.md5(role), text)).alias("digest"), F.length(text).alias("chars"))
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.chars").alias("chars"))
    if conversations is not None:
        paths = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("chars", F.array().cast("array<int>")).alias("chars"))

    def packed(batches) -> Iterator[pa.RecordBatch]:
        number, before, size, ids, path, chars = TaskContext.get().partitionId() << 32, None, 0, [], [], []

        def block(after: bytes | None) -> pa.RecordBatch:
            depths = np.array([len(p) // WIDTH for p in path], np.int32)
            return pa.RecordBatch.from_pydict({
                "number": [number], "ids": [np.array(ids, np.int64).tobytes()], "depths": [depths.tobytes()],
                "path": [b"".join(path)], "chars": [np.concatenate(chars).astype(np.int32).tobytes()],
                "before": pa.array([before], pa.binary()), "after": pa.array([after], pa.binary()),
                "first": pa.array([path[0] if before is None else None], pa.binary()),
                "last": pa.array([path[-1] if after is None else None], pa.binary()),
            })

        for batch in batches:
            for conv_id, one, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if size >= BLOCK_TURNS or len(ids) >= BLOCK_CONVERSATIONS:
                    yield block(one)
                    number, before, size, ids, path, chars = number + 1, path[-1], 0, [], [], []
                ids.append(conv_id)
                path.append(one)
                chars.append(lengths.values.to_numpy(zero_copy_only=False))
                size += len(one) // WIDTH
        if ids:
            yield block(None)

    kind = [F.col("conv_id").cast("bigint"), "path", "chars"]
    return paths.select(*kind).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(packed, BLOCK)


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths share; -1 if one of them doesn't exist."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // WIDTH
    same = (np.frombuffer(a, np.uint64)[: 2 * size] == np.frombuffer(b, np.uint64)[: 2 * size]).reshape(-1, 2).all(axis=1)
    return size if same.all() else int(same.argmin())


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each of the path's prefixes up to ``depth`` turns."""
    digest, found = hashlib.sha256(), []
    for at in range(depth + 1):
        found.append(digest.digest())
        digest.update(path[at * WIDTH : (at + 1) * WIDTH])
    return found


class SparseTable:
    """Minima of all runs of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            half = 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each run from ``first`` to ``last``."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            some = level == k
            found[some] = np.minimum(self.levels[k][first[some]], self.levels[k][last[some] + 1 - 2**k])
        return found

    def reach_right(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``at`` are ``depth`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            inside = at + 1 < len(level)
            at[inside & (level[np.minimum(at + 1, len(level) - 1)] >= depth)] += 2**k
        return at

    def reach_left(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first place from which on all values after it, up to ``at``, are ``depth`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, start = self.levels[k], at + 1 - 2**k
            at[(start >= 1) & (level[np.maximum(start, 0)] >= depth)] -= 2**k
        return at


class Block:
    """Sorted conversations of a block."""

    def __init__(self, row: dict):
        self.ids, self.depths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["depths"], np.int32).astype(np.int64)
        self.path, self.n = row["path"], len(self.ids)
        self.starts = np.concatenate([[0], np.cumsum(self.depths)])
        self.chars = np.concatenate([[0], np.cumsum(np.frombuffer(row["chars"], np.int32).astype(np.int64))])
        self.shared = np.concatenate([[common_turns(row["before"], self.path_of(0))], self.between(),
                                      [common_turns(self.path_of(self.n - 1), row["after"])]])

    def path_of(self, i: int) -> bytes:
        """The turns of one conversation."""
        return self.path[self.starts[i] * WIDTH : self.starts[i + 1] * WIDTH]

    def between(self) -> np.ndarray:
        """Turns that each conversation but the first shares with the one before it."""
        turns = np.frombuffer(self.path, np.uint64).reshape(-1, 2)
        size = np.minimum(self.depths[:-1], self.depths[1:])
        ends = np.cumsum(size)
        at = np.arange(size.sum()) - np.repeat(ends - size, size)
        same = (turns[np.repeat(self.starts[:-2], size) + at] == turns[np.repeat(self.starts[1:-1], size) + at]).all(axis=1)
        different = np.append(np.flatnonzero(~same), len(same))
        first = different[np.searchsorted(different, ends - size)]
        return np.minimum(first - (ends - size), size)

    def chars_before(self, i: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Characters in the first ``depth`` turns of each conversation."""
        depth = np.maximum(depth, 0)
        return self.chars[self.starts[i] + depth] - self.chars[self.starts[i]]

    def nodes(self, number: int) -> Iterator[pa.RecordBatch]:
        """The nodes that begin in the block, and the parts of those that began before it."""
        n, shared = self.n, self.shared
        table, least_id = SparseTable(shared[:n]), SparseTable(self.ids)
        new = np.where(np.arange(n) > 0, shared[:n] + 1, 0)  # the first depth at which a conversation has a node of its own
        count = self.depths - new + 1
        at = np.repeat(np.arange(n), count)
        depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + new[at]

        def extent(depth: np.ndarray) -> tuple[np.ndarray, ...]:
            """First and last conversation of each prefix, and whether it goes on before and after the block."""
            first, last = table.reach_left(at, depth), table.reach_right(at, depth)
            return first, last, (first == 0) & (shared[0] >= depth), (last == n - 1) & (shared[n] >= depth)

        first, last, goes_back, goes_on = extent(depth)
        above = extent(np.maximum(depth - 1, 0))
        is_open, parent_open = goes_back | goes_on, above[2] | above[3]
        front, back = prefix_keys(self.path_of(0), shared[0]), prefix_keys(self.path_of(n - 1), shared[n])

        def keys(some: np.ndarray, depth: np.ndarray, in_front: np.ndarray) -> pa.Array:
            found = np.full(len(some), None, object)
            for i in np.flatnonzero(some).tolist():
                found[i] = (front if in_front[i] else back)[depth[i]]
            return pa.array(found, pa.binary())

        def total(values: np.ndarray, start: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[last + 1] - sums[start]

        after_first = np.where(goes_back, first, first + 1)  # the node's first conversation shares it with none before
        longer = np.flatnonzero(self.depths > shared[:n])  # these begin a new child where they leave the one before
        places = np.sort((shared[longer] + 1) * (n + 1) + longer)
        below = (depth + 1) * (n + 1)
        children = np.searchsorted(places, below + last, side="right") - np.searchsorted(places, below + after_first)
        children += ~goes_back & (self.depths[first] > depth)

        changes = np.flatnonzero((shared[1:n] < self.depths[1:]) | (shared[1:n] < self.depths[: n - 1])) + 1
        ends_at = np.append(changes, n)[np.searchsorted(changes, first, side="right")]
        ends, digests = np.full(len(at), None, object), np.full(len(at), NO_ENDS, object)
        for i in np.flatnonzero(self.depths[first] == depth).tolist():
            pieces = [",".join(map(str, some)) for some in batched(self.ids[first[i] : ends_at[i]].tolist(), PIECE)]
            if is_open[i]:
                ends[i] = pieces
            else:
                digests[i] = hashlib.sha256(",".join(pieces).encode()).hexdigest()

        is_root = depth == 0
        parent_id = least_id.least(*above[:2])
        columns = [
            keys(is_open, depth, goes_back), keys(parent_open & ~is_root, depth - 1, above[2]), np.full(len(at), number),
            least_id.least(first, last), pa.array(parent_id, mask=parent_open | is_root), depth, last - first + 1, children,
            total(self.depths > shared[1:], first), total(self.chars_before(np.arange(n), shared[:n]), after_first),
            self.chars_before(first, depth - 1), pa.array(ends, pa.list_(pa.string())), pa.array(digests, pa.string()),
        ]
        names = [column.split()[0] for column in NODE.split(", ")]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns], names=names)


def digests_of_ends(parts: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256``, read piece by piece in the order of the blocks."""
    pieces = parts.where("ends is not null").select("key", "number", F.posexplode("ends").alias("place", "piece"))

    def digested(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for new_key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if new_key != key:
                    done += [] if key is None else [(key, digest.hexdigest())]
                    key, digest = new_key, hashlib.sha256(piece.encode())
                else:
                    digest.update(b"," + piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             names=["key", "digest"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "digest"])

    ordered = pieces.repartition("key").sortWithinPartitions("key", "number", "place")
    return ordered.select("key", "piece").mapInArrow(digested, "key binary, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list all ``conv_id``, so that those
    without turns count too. A node is named by the smallest ``conv_id`` that begins with it and its ``depth`` in turns.
    ``n_convs`` conversations begin with it, ``n_children`` nodes continue it by one turn, and ``n_leaves`` nodes below
    it (or itself) have no continuation. ``saved_tokens`` are the characters of text, from its last turn on, that
    needn't be written again. ``ends_sha256`` is the digest of the ids, in order and joined by commas, of the
    conversations that consist of just these turns.
    """
    spark = turns.sparkSession
    blocks = stored(sorted_blocks(turns, conversations), "sorted-conversations")
    # One first and one last path for each partition.
    edges = blocks.where("before is null or after is null").select("number", "first", "last").orderBy("number").collect()
    firsts, lasts = ([(e["number"], e[side]) for e in edges if e[side] is not None] for side in ("first", "last"))
    outside = {(number, "before"): path for (number, _), (_, path) in zip(firsts[1:], lasts)}
    outside |= {(number, "after"): path for (number, _), (_, path) in zip(lasts, firsts[1:])}
    neighbours = spark.sparkContext.broadcast(outside)

    def found(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for side in ("before", "after"):
                    if row[side] is None:
                        row[side] = neighbours.value.get((row["number"], side))
                yield from Block(row).nodes(row["number"])

    nodes = stored(blocks.mapInArrow(found, NODE), "nodes")
    parts = nodes.where("key is not null")
    summed = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared")]
    opened = parts.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                                      F.max("depth").alias("depth"), *summed, F.max("above").alias("above"))
    opened = stored(opened.join(digests_of_ends(parts), "key", "left").select(
        "*", F.coalesce("digest", F.lit(NO_ENDS)).alias("ends_sha256")).drop("digest"), "shared-nodes")
    columns = ["parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "shared", "above", "ends_sha256"]
    none = F.lit(None).cast("long").alias("parent_conv_id")
    every = nodes.where("key is null").select(*columns, "parent_conv_id").union(opened.select(*columns, none))
    parents = opened.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"), "n_children")
    named = join_per_key(every, parents.withColumnRenamed("n_children", "n_rows"), ["parent_key"], "n_rows")
    return named.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"), "ends_sha256",
    )
