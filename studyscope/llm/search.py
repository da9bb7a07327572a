"""Ranked lexical search of a whole corpus for a set of queries.

The corpus is read twice: once for its size and the document frequencies of the queries' terms, and once to rank.
A task takes a block of documents at a time, inverts it for the queries' terms, and answers every query from these
lists in two ways at once. The short lists are added up term by term. Their sums then serve as one more list, whose
bound is the largest sum, beside the long lists. All these are read document by document: once the best results so far
can't be reached any more by what only the lists with the lowest bounds hold, these are looked up only for documents
of the others, and only while a document can still make it. Results carry over to the task's next blocks, so later
ones skip more. A few rows per task and query are left to merge.

Scores are integers, so they don't depend on the order of anything. A term's weight is
``floor(1000 * ln((2N + 2) / (2df + 1)))``, and each of its occurrences in a query counts.

Results for odd input: terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case; a null or
empty text has none and is never found, and a query without terms has no results; rows that repeat an id are documents,
or queries, of their own; equal scores are ordered by id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyscope.llm import hashing
from studyscope.sources.sinks import stored

#: Queries are answered in blocks of so many, each with a pass of its own.
QUERY_ROWS = 20_000

#: Postings in the lists of a query that are added up term by term, as a share of the block's documents.
SHORT_SHARE = 0.25

#: Documents that are looked at together.
STEP = 256

SCALE = 1_000_000_000
LENGTH_PERCENT = 75

#: Maps A-Z to lower case and what is in no term to a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(texts: list[bytes | None], hasher: hashing.WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts in order, and the number of each text's first term, with the end appended."""
    return hasher([(text or b"").translate(TERM_BYTES) for text in texts])


@dataclass
class Queries:
    """A block of queries and the numbers of their terms."""

    #: Distinct term hashes in order.
    vocabulary: np.ndarray
    #: For each query its distinct terms (places in the vocabulary) and how often it has them.
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Queries:
        """Take queries apart."""
        hashes, bounds = terms(texts, hashing.WordHasher())
        vocabulary, number = np.unique(hashes, return_inverse=True)
        parts = [np.unique(number[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        return cls(vocabulary, [p[0] for p in parts], [p[1] for p in parts])


@dataclass
class Postings:
    """A block of documents inverted: for every term of the queries, its documents and occurrences in each."""

    #: Terms in each document.
    sizes: np.ndarray
    docs: np.ndarray
    occurrences: np.ndarray
    #: Where each term's list starts, with the end appended.
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], vocabulary: np.ndarray, hasher: hashing.WordHasher) -> Postings:
        """Invert texts."""
        sizes, keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, some in hashing.slices(texts):
            hashes, bounds = terms(some, hasher)
            sizes.append(np.diff(bounds))
            if len(vocabulary):
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[term] == hashes
                doc = np.repeat(np.arange(first, first + len(some)), sizes[-1])
                key, count = np.unique(term[known] * len(texts) + doc[known], return_counts=True)
                keys.append(key)
                counts.append(count)
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        term, doc = np.divmod(keys[order], max(len(texts), 1))
        return cls(np.concatenate(sizes), doc, counts[order], np.searchsorted(term, np.arange(len(vocabulary) + 1)))


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    n_docs: int
    n_terms: int
    #: Weight of each term of the queries.
    weights: np.ndarray

    def impacts(self, found: Postings) -> np.ndarray:
        """The weighted occurrences of every posting."""
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * found.sizes * self.n_docs // max(self.n_terms, 1)
        occurrences = found.occurrences.astype(np.int64)
        impact = SCALE * occurrences // (1000 * occurrences + 8 * length[found.docs])
        return np.repeat(self.weights, np.diff(found.starts)) * impact


class Best:
    """The best documents of one query so far."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs; one that equals it may still have a smaller id."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of these and the ones so far."""
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def rank_block(best: Best, lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> None:
    """Add a block's documents to a query's results; ``lists`` holds the documents and scores of each term."""
    lists = sorted((one for one in lists if len(one[0])), key=lambda one: len(one[0]))
    budget, n_short = SHORT_SHARE * len(ids), 0
    while n_short < len(lists) and (budget := budget - len(lists[n_short][0])) >= 0:
        n_short += 1
    if n_short > 1:  # term by term: their sums become one list
        docs, at = np.unique(np.concatenate([docs for docs, _ in lists[:n_short]]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, at, np.concatenate([scores for _, scores in lists[:n_short]]))
        lists[:n_short] = [(docs, sums)]
    lists.sort(key=lambda one: int(one[1].max()))
    bounds = np.cumsum([0, *(int(scores.max()) for _, scores in lists)])  # of all lists before each one

    def look_up(among: tuple[np.ndarray, np.ndarray], docs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(among[0], docs), len(among[0]) - 1)
        return np.where(among[0][at] == docs, among[1][at], 0)

    # Document by document: one list after the other ceases to name candidates as the results get better.
    start, n_passed, candidates = 0, -1, np.empty(0, np.int64)
    while True:
        passed = int(np.searchsorted(bounds[1:], best.least))  # what these lists alone can give isn't enough
        if passed >= len(lists):
            return
        if passed != n_passed:
            candidates = np.unique(np.concatenate([docs[np.searchsorted(docs, start) :] for docs, _ in lists[passed:]]))
            n_passed, at = passed, 0
        docs = candidates[at : at + STEP]
        if not len(docs):
            return
        at, start = at + STEP, int(docs[-1]) + 1
        total = np.zeros(len(docs), np.int64)
        for i in range(len(lists) - 1, -1, -1):
            if i < passed:
                able = total + bounds[i + 1] >= best.least
                docs, total = docs[able], total[able]
            total += look_up(lists[i], docs)
        able = total >= best.least
        if able.any():
            best.add(total[able], ids[docs[able]])


def corpus_statistics(docs: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Count documents, terms, and the documents that hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches):
        vocabulary, hasher = shared.value, hashing.WordHasher()
        frequency, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in hashing.smaller(batches, 0):
            found = Postings.of(batch.column(0).to_pylist(), vocabulary, hasher)
            frequency += np.diff(found.starts)
            n_docs, n_terms = n_docs + int((found.sizes > 0).sum()), n_terms + int(found.sizes.sum())
        held = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *held.tolist()], "n": [n_docs, n_terms, *frequency[held].tolist()]})

    found = docs.select("text").mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(found.collect())  # a number per term of the queries
    n_docs = counts.get(-2) or 0
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(vocabulary))]
    return Corpus(n_docs, counts.get(-1) or 0, np.array(weights, np.int64))


def ranked(results: DataFrame, by: list[str], size: int) -> DataFrame:
    """The best ``size`` rows of each group with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def search_block(docs: DataFrame, texts: list[bytes | None], size: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``rank``, ``doc_id`` and ``score`` of each query's best documents."""
    queries = Queries.of(texts)
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus_statistics(docs, queries.vocabulary)))

    def results(batches) -> Iterator[pa.RecordBatch]:
        (queries, corpus), hasher = shared.value, hashing.WordHasher()
        best = [Best(size) for _ in queries.terms]
        for batch in hashing.smaller(batches, 0):
            found = Postings.of(batch.column(0).to_pylist(), queries.vocabulary, hasher)
            ids, impacts = batch.column(1).to_numpy(), corpus.impacts(found)
            parts = [(found.docs[a:b], impacts[a:b]) for a, b in zip(found.starts[:-1].tolist(), found.starts[1:].tolist())]
            for one, held, repeats in zip(best, queries.terms, queries.repeats):
                rank_block(one, [(parts[t][0], parts[t][1] * n) for t, n in zip(held.tolist(), repeats.tolist())], ids)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(one.ids) for one in best])),
            *(pa.array(np.concatenate([np.empty(0, np.int64), *parts])) for parts in ([one.ids for one in best], [one.scores for one in best])),
        ], names=["query", "doc_id", "score"])

    found = docs.mapInArrow(results, "query bigint, doc_id bigint, score bigint")
    some_tasks = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    return ranked(ranked(some_tasks, ["query", "part"], size), ["query"], size).select("query", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``size`` best documents for each row of ``queries``.

    Ids of documents must be integers.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    kind = queries.schema[query_id_col].dataType.simpleString()
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("binary").alias("text"))
    rows, found = stored(asked, "queries").toLocalIterator(), spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    while block := list(islice(rows, QUERY_ROWS)):
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query long, item_id {kind}")
        results = stored(search_block(docs, [row["text"] for row in block], size), "results")
        found = found.union(results.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
