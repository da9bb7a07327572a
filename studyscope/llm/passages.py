"""Removal of repeated passages: runs of several consecutive sentences, or of many words, that stand elsewhere already.

Each text is cut into sentences, at sentence ends and line breaks; one of more than ``LONGEST`` words counts as
several. From every sentence starts, and at every sentence ends, the shortest run of at least ``SENTENCES``
sentences and ``WORDS`` words. So that passages are also found where they begin or end within a sentence, or have
no sentence ends at all, the words themselves decide on further cuts: before the smallest word hash of every
``WINDOW`` words in a row. Equal words are cut alike wherever they stand; between these cuts, the runs have at
least ``PASSAGE_WORDS`` words. The hashes of all runs meet globally. Of equal runs, the one in the document with
the smallest id, and there the earliest, stays; words that any other one covers are removed. With the default
sizes, a repeated passage of more than 50 words goes whole if it consists of whole sentences, and otherwise but
for fewer than ``WINDOW`` words at its start and at most ``WINDOW`` at its end. Short formulas and stock phrases stay.

A task settles the repeats of its own block first and forwards one run per hash, so a passage that a third of
all documents share costs one row per task. Removed stretches travel merged.

Results for odd input: upper and lower case (A-Z) and white space make no difference; a null text stays null and
an empty one empty; a document that repeats an earlier one whole becomes empty, but its row stays; rows that
repeat an id and its text count as one document and keep or lose the same words, while rows that repeat an id with
another text are documents of their own. Ids must be integers.
Other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.llm import hashing
from studyscope.operators.joins import join_small
from studyscope.session import new_work_folder

SENTENCES = 3
WORDS = 20
LONGEST = 16
WINDOW = 8
PASSAGE_WORDS = 33

ENDS = np.zeros(256, dtype=bool)
ENDS[[ord(mark) for mark in ".!?"]] = True


@dataclass
class Sentences:
    """The words of several texts, one text after the other, and where they are cut."""

    #: Number of the first word of each sentence, over all texts, with the end appended.
    sentences: np.ndarray
    #: The same for the pieces between sentence ends and the cuts that the words decide on.
    pieces: np.ndarray
    #: Where each word begins in the bytes of its own text.
    offsets: np.ndarray
    #: Number of each text's first word, with the end appended.
    bounds: np.ndarray
    #: Hash of each word.
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], hasher: hashing.WordHasher) -> Sentences:
        """Cut texts into sentences and pieces."""
        found = hasher.locate([text.lower() for text in texts])
        n = len(found.starts)
        lines = np.cumsum(found.data == 10)
        broken = ENDS[found.data[found.ends - 1]]
        broken[:-1] |= lines[found.starts[1:]] > lines[found.ends[:-1]]
        first = np.ones(n + 1, dtype=bool)
        first[1:] = np.append(broken[:-1], True) if n else True
        first[found.bounds] = True
        at = np.arange(n + 1)
        sentences = np.flatnonzero((at - np.maximum.accumulate(np.where(first, at, 0))) % LONGEST == 0)
        hashes = hasher.hashes(found)
        offsets = found.starts - np.repeat(found.text_starts[:-1], np.diff(found.bounds))
        return cls(sentences, np.flatnonzero(first | smallest(hashes, first)), offsets, found.bounds, hashes)


def smallest(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest hash (the last of equal ones) of some ``WINDOW`` words of one sentence."""
    found = np.zeros(len(first), dtype=bool)
    if len(hashes) >= WINDOW:
        sentence = np.cumsum(first)
        least = np.lib.stride_tricks.sliding_window_view(hashes[::-1], WINDOW).argmin(axis=1)[::-1]
        at = np.arange(len(least))
        found[(at + WINDOW - 1 - least)[sentence[at] == sentence[at + WINDOW - 1]]] = True
    return found


def shortest(cuts: np.ndarray, bounds: np.ndarray, n_pieces: int, n_words: int) -> np.ndarray:
    """First word and end of the shortest runs from and to every cut that have so many pieces and words."""
    at, limits = np.arange(len(cuts) - 1), np.searchsorted(cuts, bounds)
    text = np.searchsorted(limits, at, side="right") - 1
    stop = np.maximum(at + n_pieces, np.searchsorted(cuts, cuts[:-1] + n_words))
    fits = stop <= limits[text + 1]
    ahead = np.stack([at[fits], stop[fits]])
    start = np.minimum(at + 1 - n_pieces, np.searchsorted(cuts, cuts[1:] - n_words, side="right") - 1)
    fits = start >= limits[text]
    back = np.stack([start[fits], at[fits] + 1])
    return cuts[np.concatenate([ahead, back], axis=1)]


def runs(found: Sentences) -> tuple[np.ndarray, ...]:
    """Hash, text number, first word and end (within the text) of every run."""
    bounds, count = found.bounds, len(found.hashes)
    both = [shortest(found.sentences, bounds, SENTENCES, WORDS), shortest(found.pieces, bounds, 1, PASSAGE_WORDS)]
    begin, end = np.divmod(np.unique(np.concatenate(both, axis=1).T @ np.array([count + 1, 1])), count + 1)
    text = np.searchsorted(bounds, begin, side="right") - 1
    up, down = hashing.powers(hashing.BASE, count + 1), hashing.powers(hashing.INVERSE, count + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * up[:-1])])
    hashes = hashing.mix((sums[end] - sums[begin]) * down[begin])
    return hashes, text, begin - bounds[text], end - bounds[text]


def settle(hashes: np.ndarray, docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first run of each hash, in hash order, and positions of the runs that repeat one elsewhere."""
    order = np.argsort(hashes)
    same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1], [False]])
    shared = (same[1:] | same[:-1])[: len(order)]
    alone, several = order[~shared], order[shared]
    several = several[np.lexsort((begins[several], docs[several], hashes[several]))]
    new = np.ones(len(several), dtype=bool)
    new[1:] = hashes[several][1:] != hashes[several][:-1]
    first = several[new][np.cumsum(new) - 1] if len(several) else several
    repeats = several[(docs[several] != docs[first]) | (begins[several] != begins[first])]
    firsts = np.concatenate([alone, several[new]])
    return firsts[np.argsort(hashes[firsts])], repeats


def merged(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of each document that the given ones cover together."""
    order = np.lexsort((begins, docs))
    docs, begins, ends = docs[order], begins[order].astype(np.int64), ends[order].astype(np.int64)
    if not len(docs):
        return docs, begins, ends
    new_doc = np.concatenate([[True], docs[1:] != docs[:-1]])
    lift = np.cumsum(new_doc) * 2**32  # keeps the running maximum within a document
    reach = np.maximum.accumulate(ends + lift)
    new = np.concatenate([[True], (begins + lift)[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(docs) - 1)
    return docs[new], begins[new], (reach - lift)[last]


def numbered(ids: np.ndarray, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in the order of id and version, equal for equal ones, and where each number stands first."""
    order = np.lexsort((versions, ids))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (versions[order][1:] != versions[order][:-1])
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, order[new]


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``id``, ``version``, ``begin`` and ``end``: the words of each document that repeated runs cover.

    ``docs`` has ``id``, ``version`` (a hash of the text, which tells documents with the same id apart) and ``text``.
    """
    n_ranges = hashing.range_count(docs.sparkSession)
    kinds = [np.uint64, np.int64, np.int64, np.int32, np.int32, np.bool_]

    def placed(batches):
        hasher = hashing.WordHasher()
        for batch in hashing.smaller(batches, 2):
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            numbers, at = numbered(ids, versions)
            parts = [(np.empty(0, np.uint64), numbers[:0], np.empty(0, np.int64), np.empty(0, np.int64))]
            for first, texts in hashing.slices(batch.column(2).to_pylist()):
                hashes, text, begins, ends = runs(Sentences.of(texts, hasher))
                parts.append((hashes, numbers[first + text], begins, ends))
            hashes, owners, begins, ends = map(np.concatenate, zip(*parts))
            firsts, repeats = settle(hashes, owners, begins, ends)
            gone = merged(owners[repeats], begins[repeats], ends[repeats])
            keys = np.concatenate([hashes[firsts], hashing.mix(versions[at[gone[0]]].astype(np.uint64))])
            order = np.argsort(keys)
            owners, begins, ends = (np.concatenate([all_[firsts], some])[order] for all_, some in zip((owners, begins, ends), gone))
            columns = [column.astype(kind) for column, kind in zip((ids[at[owners]], versions[at[owners]], begins, ends), kinds[1:])]
            known = np.arange(len(keys))[order] >= len(firsts)
            yield hashing.packed_by_range(keys[order], [keys[order], *columns, known], n_ranges)

    def met(table):
        hashes, ids, versions, begins, ends, known = hashing.unpacked(table, kinds)
        owners, at = numbered(ids, versions)
        new = np.flatnonzero(~known)
        _, repeats = settle(hashes[new], owners[new], begins[new], ends[new])
        gone = np.concatenate([new[repeats], np.flatnonzero(known)])
        owners, begins, ends = merged(owners[gone], begins[gone], ends[gone])
        return pa.table({"id": ids[at[owners]], "version": versions[at[owners]], "begin": begins, "end": ends})

    source = docs.select("id", "version", F.col("text").cast("binary"))
    blocks = source.mapInArrow(placed, "range int, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary, c5 binary")
    return blocks.groupBy("range").applyInArrow(met, "id bigint, version bigint, begin bigint, end bigint")


def united(batches):
    """Each row's list of stretches with those merged that meet or overlap."""
    for batch in batches:
        ids, versions, gone = batch.columns
        begins, ends = (field.to_numpy(zero_copy_only=False) for field in gone.flatten().flatten())
        rows = np.repeat(np.arange(len(ids)), pc.list_value_length(gone).to_numpy(zero_copy_only=False))
        rows, begins, ends = merged(rows, begins, ends)
        stretches = pa.StructArray.from_arrays([pa.array(begins), pa.array(ends)], ["begin", "end"])
        limits = pa.array(np.searchsorted(rows, np.arange(len(ids) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([ids, versions, pa.ListArray.from_arrays(limits, stretches)], names=["id", "version", "gone"])


def without_stretches(texts: list[bytes], stretches: list[list[dict]], hasher: hashing.WordHasher) -> list[bytes]:
    """Each text without the given words."""
    found, left = Sentences.of(texts, hasher), []
    for i, (text, gone) in enumerate(zip(texts, stretches)):
        offsets = [0, *found.offsets[found.bounds[i] + 1 : found.bounds[i + 1]].tolist(), len(text)]
        kept, at = [], 0
        for stretch in sorted(gone, key=lambda s: s["begin"]):
            if stretch["begin"] > at:
                kept.append(text[offsets[at] : offsets[stretch["begin"]]])
            at = max(at, stretch["end"])
        kept.append(text[offsets[min(at, len(offsets) - 1)] :])
        left.append(b"".join(kept).strip())
    return left


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, their texts without repeated passages."""
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "passages")
    identity = [F.col(id_col).cast("bigint").alias("id"), F.xxhash64(F.col(text_col)).alias("version")]
    found = repeated_stretches(docs.select(*identity, F.col(text_col).alias("text"))).groupBy("id", "version").agg(
        F.collect_set(F.struct("begin", "end")).alias("gone"))
    found.mapInArrow(united, "id bigint, version bigint, gone array<struct<begin: bigint, end: bigint>>").write.parquet(folder)

    @F.pandas_udf("string")
    def rest(texts, stretches):
        hasher, out = hashing.WordHasher(), texts.copy()
        touched = [i for i, text in enumerate(texts) if text is not None]
        for first, some in hashing.slices([texts[i].encode() for i in touched]):
            rows = touched[first : first + len(some)]
            out.iloc[rows] = [t.decode() for t in without_stretches(some, [stretches[i] for i in rows], hasher)]
        return out

    packed = docs.select(*identity, F.struct("*").alias("row"))
    joined = join_small(packed, spark.read.parquet(folder), ["id", "version"], "left")
    text = F.col("row").getField(text_col)
    cleaned = joined.withColumn("rest", rest(F.when(F.col("gone").isNotNull(), text), "gone"))
    columns = [F.coalesce("rest", text).alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return cleaned.select(*columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many characters went."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", F.length("text").alias("before"))
    return remove_repeated_passages(docs).select(
        "doc_id", "text", (F.col("before") - F.length("text")).cast("long").alias("removed_chars")
    )
