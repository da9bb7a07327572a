"""Benchmark decontamination by spaced seeds: overlaps are found even where words were replaced.

A seed is a fixed mask over consecutive words that ignores some of them. Each text position gives one hash per
mask; those that a benchmark item has too are hits. A replaced word spoils only the seeds that look at it, so a
copied passage leaves hits unless it was rewritten throughout. Around its hits, the item and the text are then
compared word by word, and an overlap counts when enough of the words are the same: over all hits of an alignment
together, or else over each group of hits without a gap, so that a copied part of ``MIN_WORDS`` equal words counts
whatever stands around it. An item of fewer than ``MIN_WORDS`` words counts when all of it is there.

Everything is built-in column expressions. The hashes of the corpus are never shuffled: the benchmark's are
broadcast after a check of their number; beyond it, Spark joins both sides by hash. Hits are gathered by document,
item and alignment before the texts are looked at again.

Results for odd input: words are lower-case runs of letters and digits; null and empty texts, and items of fewer
words than a mask spans, overlap with nothing; equal items are each reported; rows that repeat an id count as one
document; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyscope.operators.joins import join_small
from studyscope.session import new_work_folder

#: The word positions that each mask looks at.
MASKS = [(0, 1, 3, 4, 6, 8), (0, 2, 3, 5, 7, 8), (0, 1, 2, 5, 6, 8)]
SPAN = 9

#: Words compared on either side of the outermost hits, and the share that must be the same.
MARGIN = 4
MIN_SHARE = 0.65
MIN_WORDS = 12


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame) -> DataFrame:
    """``id``, ``at`` and ``seed`` for every mask at every position of the ``words`` of each ``id``."""
    placed = texts.where(F.size("words") >= SPAN).select(
        "id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("at")
    )
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + k) for k in mask]) for m, mask in enumerate(MASKS)]
    return placed.select("id", "at", F.explode(F.array(*hashes)).alias("seed"))


def stretches(hits: Column) -> Column:
    """First and last hit of all the sorted ``hits`` together, and of each group of them without a gap."""
    firsts = F.filter(hits, lambda at, i: (i == 0) | (at - F.get(hits, i - 1) > SPAN))
    lasts = F.filter(hits, lambda at, i: (i == F.size(hits) - 1) | (F.get(hits, i + 1) - at > SPAN))
    groups = F.transform(firsts, lambda first, i: F.struct(first.alias("first"), F.get(lasts, i).alias("last")))
    return F.concat(F.array(F.struct(F.array_min(hits).alias("first"), F.array_max(hits).alias("last"))), groups)


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages that documents share with benchmark items.

    Columns: ``doc_id``, ``item_id``, ``doc_word`` (number of the passage's first word in the document),
    ``n_compared`` and ``n_equal`` words.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_col).alias("id"), words(F.col(item_text_col)).alias("words")).distinct()
    seeds(items).select("seed", F.col("id").alias("item_id"), F.col("at").alias("item_at")).write.parquet(f"{folder}/seeds")
    known = spark.read.parquet(f"{folder}/seeds")

    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    hits = join_small(seeds(texts), known, "seed").groupBy(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift")
    ).agg(F.array_sort(F.collect_set("item_at")).alias("hits"))
    hits.write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    ids = hits.select("doc_id").distinct()
    suspects = join_small(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), ids, "doc_id", "left_semi")
    suspects = suspects.select("doc_id", words(F.col("text")).alias("doc_words"))
    items = items.select(F.col("id").alias("item_id"), F.col("words").alias("item_words"))
    both = suspects.join(join_small(hits, items, "item_id"), "doc_id").select(
        "doc_id", "item_id", "doc_words", "item_words", "shift", F.posexplode(stretches(F.col("hits"))).alias("part", "hit")
    )
    begin = F.greatest(F.col("hit.first") - MARGIN, -F.col("shift"), F.lit(0))
    end = F.least(F.col("hit.last") + SPAN + MARGIN, F.size("item_words"), F.size("doc_words") - F.col("shift"))
    equal = F.filter(
        F.sequence("begin", F.col("end") - 1),
        lambda k: F.get("item_words", k) == F.get("doc_words", k + F.col("shift")),
    )
    compared = both.withColumns({"begin": begin, "end": end}).select(
        "doc_id", "item_id", "shift", "part", "begin", "end", F.size("item_words").alias("size"), equal.alias("equal")
    )

    def enough(least: Column, begin: Column, end: Column) -> Column:
        return (least >= MIN_WORDS) & (F.size("equal") >= MIN_SHARE * (end - begin))

    first, last = F.array_min("equal"), F.array_max("equal") + 1  # without the margins' outer words that differ
    whole = enough(F.col("end") - F.col("begin"), F.col("begin"), F.col("end"))
    part = enough(F.size("equal"), first, last)
    found = compared.where(whole | part | (F.size("equal") == F.col("size"))).select(
        "doc_id", "item_id", "shift", "part", first.alias("begin"), last.alias("end"), F.size("equal").alias("n_equal")
    )
    # Groups of hits matter only where the hits of the alignment don't make one overlap together.
    best = F.min("part").over(Window.partitionBy("doc_id", "item_id", "shift"))
    return found.withColumn("best", best).where("best > 0 or part = 0").select(
        "doc_id", "item_id", (F.col("begin") + F.col("shift")).cast("long").alias("doc_word"),
        (F.col("end") - F.col("begin")).cast("long").alias("n_compared"), F.col("n_equal").cast("long").alias("n_equal"),
    ).distinct()


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without documents that overlap with a benchmark item."""
    folder = new_work_folder(docs.sparkSession, "contaminated")
    found = overlaps(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    found.write.parquet(folder)
    return join_small(docs, docs.sparkSession.read.parquet(folder), id_col, "left_anti")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps of all documents with all benchmark items."""
    return overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
