"""Exact Jaccard join of documents on word n-grams, and the groups that its links form.

Two documents link when their sets of distinct word n-grams overlap enough. The join works in the metric space
of Jaccard distances, in three steps that lose no link:

1. Cells. Two linked sets differ in few members. The hash range is cut into more segments than that, so at
   least one segment has the same members in both. Sets with an equal segment share a cell. This step replaces a
   choice of pivots for the whole corpus: nearly all pairs of documents have distance 1, so every region around
   such pivots would hold every document. Sets that share fewer cells than linked ones do, or whose sizes or
   numbers of members in parts of the hash range differ by more, are told apart at once.
2. Regions. Sets that cells still connect form a region. Large regions are dealt out as pairs of blocks.
3. Within a region, pivots split the documents into Voronoi cells. By the triangle inequality, a document can
   link into another cell only if it is at most twice the largest linking distance further from that pivot than
   from its own; such boundary documents are copied there. Cells are joined recursively, and compared exactly
   once they are small or stop shrinking.

Documents with equal sets count as one set throughout, so large groups of copies cost little. Sets and cells are identified by 64-bit hashes.

Results for odd input: words are split at white space and A-Z is lower-cased; a text with fewer words than an
n-gram has its whole word sequence as its only member; a null or empty text has an empty set and links with
nothing; rows that repeat an id with different texts link like separate documents and report the same id, and
:func:`keep_one_of_each` keeps or drops each by its own text; of rows that repeat both, one stays. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.llm import hashing
from studyscope.llm.graph import connected_components
from studyscope.llm.skew import join_per_key
from studyscope.operators.joins import join_small
from studyscope.session import new_work_folder
from studyscope.sources.sinks import stored

#: N-grams that one task compares at a time, at most twice as many for a pair of blocks.
BLOCK_SIZE = 1_000_000

#: Sets below this number are compared directly.
LEAF_SIZE = 200
PIVOTS = 8

#: Parts of a set's profile; a power of two.
PROFILE_SIZE = 64

#: Numbers of segments that there are, and sets from which on a cell counts as crowded.
LEVELS = 64
CROWD = 6


def ngram_sets(texts: list[bytes | None], n: int, hasher: hashing.WordHasher) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams."""
    for _, some in hashing.slices(texts):
        words, bounds = hasher([text.lower() for text in some])
        grams = words
        for k in range(1, n):
            grams = hashing.mix(grams[:-1] + np.uint64(k)) + words[k:]
        grams = hashing.mix(grams)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= n:
                found = np.sort(grams[a : b - n + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = hashing.mix(np.array([whole]) + word)[0]
                yield np.array([whole], dtype=np.uint64)
            else:
                yield np.empty(0, dtype=np.uint64)


def set_id(members: np.ndarray) -> int:
    """A 64-bit identity of a set, the same for equal sets."""
    return int(hashing.mix(np.array([members.sum(dtype=np.uint64) + np.uint64(len(members))])).view(np.int64)[0])


def profile(members: np.ndarray) -> bytes:
    """How many members fall in each of ``PROFILE_SIZE`` parts of the hash range, at most 255.

    Two sets differ in at least as many members as their profiles do in total.
    """
    counts = np.bincount((members >> np.uint64(64 - PROFILE_SIZE.bit_length() + 1)).astype(np.int64), minlength=PROFILE_SIZE)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


class Segments:
    """How many segments sets of a size are cut into, for one similarity."""

    def __init__(self, similarity: str):
        self.similarity = Fraction(similarity)
        self.counts = [2]
        while len(self.counts) < LEVELS:
            self.counts.append(max(self.counts[-1] + 1, self.counts[-1] * 7 // 5))

    def differing(self, a: int, b: int) -> int:
        """Most members in which linked sets of ``a`` and ``b`` members differ."""
        return int((a + b) * (1 - self.similarity) / (1 + self.similarity))

    @cache
    def levels(self, size: int) -> tuple[int, ...]:
        """Numbers of the segment counts under which a set meets every larger partner, and every smaller one.

        There are a seventh more segments than linked sets can differ in, and two to spare.
        """
        largest = int(size / self.similarity)
        if self.differing(size, largest) == 0:  # only equal sets link
            return ()
        needed = [self.differing(b, b) * 8 // 7 + 2 for b in (size, largest)]
        return tuple({next(i for i, c in enumerate(self.counts) if c >= need) for need in needed})

    def fewest_shared(self, level: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Cells that linked sets of ``a`` and ``b`` members share at a level, at least."""
        share = float((1 - self.similarity) / (1 + self.similarity)) + 1e-12
        return np.array(self.counts)[level] - np.floor((a + b) * share).astype(np.int64) - 1

    def cells(self, members: np.ndarray) -> np.ndarray:
        """The hashes of the set's segments at its levels, the level in the lowest bits."""
        found = []
        for level in self.levels(len(members)):
            count = self.counts[level]
            step = np.uint64(2**64 // count)
            segment = np.minimum(members // step, np.uint64(count - 1))
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            content = np.add.reduceat(members, starts)
            label = segment[starts] + np.uint64(count << 32)
            if count - len(starts) > 1:
                # Two segments are to spare, so only a pair with several empty ones could share no others.
                empty = np.setdiff1d(np.arange(count, dtype=np.uint64), segment[starts])
                content = np.append(content, np.zeros_like(empty))
                label = np.append(label, empty + np.uint64(count << 32))
            found.append(hashing.mix(hashing.mix(content) + label) // np.uint64(LEVELS) * np.uint64(LEVELS) + np.uint64(level))
        return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def sketch(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``n_shingles``, ``set_id`` (null for an empty set) and ``profile`` of each row."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(F.col(text_col)).alias("version"))

    def blocks(batches):
        hasher = hashing.WordHasher()
        for batch in hashing.smaller(batches, 1):
            sets = ngram_sets(batch.column(1).to_pylist(), n, hasher)
            rows = [(len(s), set_id(s) if len(s) else None, profile(s)) for s in sets]
            columns = zip(*rows) if rows else ((), (), ())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *arrays],
                                             names=["doc_id", "version", "n_shingles", "set_id", "profile"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(blocks, f"doc_id {kind}, version bigint, n_shingles bigint, set_id bigint, profile binary")


def distinct_places(cells: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a cell and a set once, by cell."""
    order = np.lexsort((owners, cells))
    cells, owners = cells[order], owners[order]
    new = np.ones(len(cells), dtype=bool)
    new[1:] = (cells[1:] != cells[:-1]) | (owners[1:] != owners[:-1])
    return cells[new], owners[new]


def shared_cells(docs: DataFrame, n: int, similarity: str, text_col: str) -> DataFrame:
    """Every cell that several sets share, with its ``level``.

    A row holds a pair ``a``, ``b`` of its sets, or one set ``a`` where the cell is crowded.
    """
    n_ranges = hashing.range_count(docs.sparkSession)

    def placed(batches):
        hasher, segments = hashing.WordHasher(), Segments(similarity)
        for batch in hashing.smaller(batches, 0):
            cells, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for members in ngram_sets(batch.column(0).to_pylist(), n, hasher):
                if len(found := segments.cells(members)):
                    cells.append(found)
                    owners.append(np.full(len(found), set_id(members)))
            cells, owners = distinct_places(np.concatenate(cells), np.concatenate(owners))
            yield hashing.packed_by_range(cells, [cells, owners], n_ranges)

    def met(table):
        cells, owners = distinct_places(*hashing.unpacked(table, [np.uint64, np.int64]))
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else np.empty(0, int)
        counts = np.diff(np.append(starts, len(cells)))
        cell, a, b = [], [], []
        for count in range(2, CROWD):
            some = starts[counts == count]
            for i, j in combinations(range(count), 2):
                cell.append(cells[some])
                a.append(owners[some + i])
                b.append(owners[some + j])
        crowded = np.repeat(counts >= CROWD, counts)
        pairs = sum(map(len, a))
        cell, a = np.concatenate([*cell, cells[crowded]]), np.concatenate([*a, owners[crowded]])
        alone = np.arange(len(a)) >= pairs
        return pa.table({
            "level": (cell % np.uint64(LEVELS)).astype(np.int32), "cell": cell.view(np.int64), "a": a,
            "b": pa.array(np.concatenate([*b, owners[crowded]]), mask=alone),
        })

    blocks = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(placed, "range int, c0 binary, c1 binary")
    return blocks.groupBy("range").applyInArrow(met, "level int, cell bigint, a bigint, b bigint")


def near(sizes, profiles, i, j, share: float) -> np.ndarray:
    """Whether the sizes and profiles of sets ``i`` and ``j`` allow a link."""
    apart = np.abs(profiles[i].astype(np.int16) - profiles[j]).sum(axis=-1)
    return np.maximum(apart, np.abs(sizes[i] - sizes[j])) <= share * (sizes[i] + sizes[j])


def possible_links(shared: DataFrame, sets: DataFrame, similarity: str) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all sets which may link.

    Linked sets share many cells, and chance leads other large sets to share few. Pairs are therefore counted over all
    cells but crowded ones, and stay if crowded cells can make up for what is missing. Sets that have enough
    crowded cells to be linked by those alone are compared within them.
    """
    segments = Segments(similarity)
    share = float((1 - segments.similarity) / (1 + segments.similarity)) + 1e-12
    n_ranges = hashing.range_count(shared.sparkSession)
    crowded = shared.where("b is null").select("level", "cell", F.col("a").alias("set_id"))
    crowds = crowded.groupBy("set_id", "level").agg(F.count("*").alias("crowds"))
    counted = shared.where("b is not null").groupBy("level", "a", "b").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        described = sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("profile").alias(f"profile_{side}"))
        more = crowds.select(F.col("set_id").alias(side), "level", F.col("crowds").alias(f"crowds_{side}"))
        counted = counted.join(described, side).join(more, [side, "level"], "left")
    counted = counted.withColumn("crowds", F.least(F.coalesce("crowds_a", F.lit(0)), F.coalesce("crowds_b", F.lit(0))))

    def often_enough(batches):
        for batch in batches:
            n, level, crowds, *sizes = (batch[c].to_numpy() for c in ("n", "level", "crowds", "size_a", "size_b"))
            profiles = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, PROFILE_SIZE) for c in ("profile_a", "profile_b")]
            kept = near(sizes, profiles, 0, 1, share) & (n >= segments.fewest_shared(level, *sizes) - crowds)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    def connected(table):
        order = np.argsort(table["cell"].to_numpy(), kind="stable")
        cell, ids, sizes, level, crowds = (table[c].to_numpy()[order] for c in ("cell", "set_id", "size", "level", "crowds"))
        profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE_SIZE)[order]
        most = np.floor(sizes / float(segments.similarity) + 1e-9).astype(np.int64)
        kept = np.flatnonzero(crowds >= segments.fewest_shared(level, sizes, most))
        a, b = [ids[:0]], [ids[:0]]
        for left in np.split(kept, np.flatnonzero(np.diff(cell[kept])) + 1):
            ahead = []
            while len(left):
                if not ahead:
                    ahead, left = [left[0]], left[1:]
                i = ahead.pop()
                found = near(sizes, profiles, i, left, share)
                ahead += left[found].tolist()
                a.append(np.full(found.sum(), ids[i]))
                b.append(ids[left[found]])
                left = left[~found]
        links = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()
        return pa.Table.from_pandas(links, preserve_index=False)

    columns = ["level", "n", "crowds", "a", "b", "size_a", "size_b", "profile_a", "profile_b"]
    apart = counted.select(*columns).mapInArrow(often_enough, "a bigint, b bigint")
    within = crowded.join(crowds, ["set_id", "level"]).join(sets.select("set_id", "size", "profile"), "set_id")
    within = within.groupBy(F.pmod(F.xxhash64("cell"), F.lit(n_ranges)).alias("range")).applyInArrow(connected, "a bigint, b bigint")
    return apart.union(within).distinct()


class Region:
    """Sets that may link with one another, and the groups that their links have formed so far."""

    def __init__(self, sets: list[np.ndarray], similarity: Fraction):
        self.sets, self.similarity = sets, similarity
        self.leader = list(range(len(sets)))

    def find(self, i: int) -> int:
        """The leader of a set's group."""
        while self.leader[i] != i:
            self.leader[i] = i = self.leader[self.leader[i]]
        return i

    def join(self, among: np.ndarray) -> None:
        """Link all pairs of the given sets that are similar enough."""
        sizes = np.array([len(self.sets[i]) for i in among])
        members = np.concatenate([self.sets[i] for i in among])
        holder = np.repeat(np.arange(len(among)), sizes)
        order = np.argsort(members, kind="stable")
        new = np.concatenate([[True], members[order][1:] != members[order][:-1]])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(members)))
        code = np.empty(len(members), dtype=np.int64)
        code[order] = np.cumsum(new) - 1
        holder, ends = holder[order], np.cumsum(sizes)

        def shared(i: int) -> np.ndarray:
            """Members that set ``i`` has in common with each other one."""
            own = code[ends[i] - sizes[i] : ends[i]]
            many = counts[own]
            places = np.arange(many.sum()) + np.repeat(starts[own] - np.cumsum(many) + many, many)
            return np.bincount(holder[places], minlength=len(among))

        if len(among) > LEAF_SIZE:
            pivots = np.linspace(0, len(among) - 1, PIVOTS).astype(int)
            common = np.array([shared(i) for i in pivots])
            distance = 1 - common / (sizes[pivots][:, None] + sizes - common)
            reach = distance.min(axis=0) + 2 * (1 - float(self.similarity)) + 1e-9
            cells = [np.flatnonzero(row <= reach) for row in distance]
            if max(map(len, cells)) < 0.7 * len(among):
                for cell in cells:
                    self.join(among[cell])
                return
        for i in range(len(among) - 1):
            common = shared(i)[i + 1 :]
            both = sizes[i] + sizes[i + 1 :] - common
            near = common * self.similarity.denominator >= both * self.similarity.numerator
            for j in np.flatnonzero(near).tolist():
                self.leader[self.find(int(among[i]))] = self.find(int(among[i + 1 + j]))


def region_links(docs: DataFrame, regions: DataFrame, sets: DataFrame, n: int, similarity: str, id_col: str,
                 text_col: str) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that connect every group of linked sets."""
    spark = docs.sparkSession
    members = regions.select(F.col("node").alias("set_id"), F.col("component").alias("region")).join(sets, "set_id")
    blocks = members.groupBy("region").agg(F.ceil(F.sum("size") / BLOCK_SIZE).alias("n_blocks"))
    folder = new_work_folder(spark, "regions")
    members.join(blocks, "region").select("doc_id", "set_id", "region", "n_blocks").write.parquet(folder)
    members = spark.read.parquet(folder)
    texts = join_small(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")), members, "doc_id")

    def read_sets(batches):
        hasher = hashing.WordHasher()
        for batch in hashing.smaller(batches, 0):
            found = list(ngram_sets(batch.column(0).to_pylist(), n, hasher))
            # A row that repeats an id with another text isn't the one that was chosen.
            same = pa.array([len(s) > 0 and set_id(s) == i for s, i in zip(found, batch.column(1).to_pylist())], pa.bool_())
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], packed], names=["set_id", "region", "n_blocks", "members"]).filter(same)

    def linked(table):
        rows = table.select(["region", "set_id", "members"]).to_pandas().drop_duplicates(["region", "set_id"])
        a, b = [], []
        for _, some in rows.groupby("region"):
            region = Region([np.frombuffer(m, np.uint64) for m in some["members"]], Fraction(similarity))
            region.join(np.arange(len(some)))
            ids = some["set_id"].tolist()
            for i in range(len(ids)):
                if (leader := region.find(i)) != i:
                    a.append(ids[leader])
                    b.append(ids[i])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    dealt = texts.select("text", "set_id", "region", "n_blocks").mapInArrow(
        read_sets, "set_id bigint, region bigint, n_blocks bigint, members binary"
    ).withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1))
    )
    n_ranges = hashing.range_count(spark)
    alone = F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("region"), F.lit(n_ranges))).otherwise(F.col("region"))
    tasks = [alone.alias("task"), F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    return dealt.groupBy(*tasks, (F.col("n_blocks") == 1).alias("alone")).applyInArrow(linked, "a bigint, b bigint")


def grouped_rows(docs: DataFrame, n: int, similarity: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``version``, ``n_shingles`` and the ``keeper`` of each row's group: the smallest id and version in it."""
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "sketches")
    sketch(docs, n, id_col, text_col).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "version")).alias("keeper"), F.max("n_shingles").alias("size"), F.max("profile").alias("profile"),
        F.count("*").alias("n_rows"),
    ).withColumn("doc_id", F.col("keeper.doc_id")).write.parquet(f"{folder}-sets")
    sets = spark.read.parquet(f"{folder}-sets")
    shared_cells(docs, n, similarity, text_col).write.parquet(f"{folder}-cells")
    possible = possible_links(spark.read.parquet(f"{folder}-cells"), sets, similarity)
    links = region_links(docs, connected_components(possible, "a", "b"), sets.select("set_id", "doc_id", "size"), n, similarity, id_col, text_col)
    groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "set_id", "component": "linked_set"})
    grouped = stored(sets.select("set_id", "keeper", "n_rows").join(groups, "set_id", "left").withColumn(
        "group", F.coalesce("linked_set", "set_id")), "grouped-sets")
    keepers = stored(grouped.groupBy("group").agg(F.min("keeper").alias("keeper"), F.count("*").alias("n_sets")), "keepers")
    known = stored(join_per_key(grouped.select("set_id", "n_rows", "group"), keepers, ["group"], "n_sets").drop("group"), "kept-sets")
    rows = sketches.select("doc_id", "version", "n_shingles", "set_id")
    linked = join_per_key(rows.where("set_id is not null"), known, ["set_id"], "n_rows").drop("set_id")
    return linked.unionByName(rows.where("set_id is null").select("doc_id", "version", "n_shingles", F.struct("doc_id", "version").alias("keeper")))


def near_duplicates(docs: DataFrame, n: int = 5, similarity: str = "0.8", id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row: the smallest id that links lead to, its own included.

    Two documents link when their sets of ``n``-grams have a Jaccard similarity of ``similarity`` (a decimal, read
    exactly) or more.
    """
    return grouped_rows(docs, n, similarity, id_col, text_col).select("doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, similarity: str = "0.8", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The input rows without the documents that link to one with a smaller id, directly or through others."""
    found = stored(grouped_rows(docs, n, similarity, id_col, text_col), "near-duplicates")
    own = F.struct("doc_id", "version")
    key = ["doc_id", "version"]
    packed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("version"), F.struct("*").alias("row"))
    dropped = stored(found.where(F.col("keeper") != own).select(*key).distinct(), "dropped")
    kept = join_small(packed, dropped, key, "left_anti")
    repeated = stored(found.where(F.col("keeper") == own).groupBy(*key).count().where("count > 1").drop("count"), "repeated")
    if not repeated.isEmpty():
        once = join_small(kept, repeated, key, "left_semi").dropDuplicates(key)
        kept = join_small(kept, repeated, key, "left_anti").unionByName(once)
    return kept.select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 % alike."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, similarity="0.9")
