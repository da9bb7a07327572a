"""Academic-success classifier: exact stratified split, random forest, predictions and confusion matrix.

The split is exact and repeatable without a global sort: rows are ranked by an MD5 hash inside small
hash-prefix buckets whose offsets come from a tiny count table, and identical rows (which share a hash)
are collapsed before ranking, so no task ever holds a whole class or a whole repeated group.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyscope.operators import forest
from studyscope.operators.cleaning import CLEAN_TABLES_SQL
from studyscope.operators.features import MODEL_FEATURES, RUN
from studyscope.session import shared_folder
from studyscope.sources.sinks import append_log_entry, is_published, new_version_id, stored

SPLIT_SEED = 42
TEST_FRACTION = 0.3
ROWS_PER_BUCKET = 100_000
MAX_BUCKET_HEX_DIGITS = 5
# Labelled rows that a regression learns from, at most; beyond it, a fixed pseudo-random part of them.
MAX_TRAINING_ROWS = 5_000_000
TRAINING_ROWS_PER_TASK = 100_000
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_MAX_DEPTH = 30
GENERATE_CHUNK = 1_000_000


def train_quotas(label_counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Training places per label: floors of proportional shares, leftovers by largest remainder.

    Ties in the remainder go to the smaller label. Exact integer arithmetic throughout.
    """
    n = sum(label_counts.values())
    test = math.ceil(round(test_fraction * n, 9))
    train = n - test
    quotas = {lab: train * c // n for lab, c in label_counts.items()}
    remainders = sorted(label_counts, key=lambda lab: (-(train * label_counts[lab] % n), lab))
    for lab in remainders[: train - sum(quotas.values())]:
        quotas[lab] += 1
    return quotas


def bucket_digits(n: int) -> int:
    """Hex digits of the hash prefix that cut ``n`` rows into buckets of about 100,000 rows."""
    digits = math.ceil(math.log(max(n, 1) / ROWS_PER_BUCKET, 16)) if n > ROWS_PER_BUCKET else 1
    return max(1, min(MAX_BUCKET_HEX_DIGITS, digits))


def split_hash(seed: int = SPLIT_SEED) -> F.Column:
    """Lower-case hex MD5 of ``seed|id_student|code_module|code_presentation``."""
    return F.md5(
        F.concat_ws(
            "|", F.lit(str(seed)), F.col("id_student").cast("string"), F.col("code_module"), F.col("code_presentation")
        )
    )


def stratified_split(
    rows: DataFrame, label: str = "label", seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """All columns of ``rows`` plus ``is_test``: exactly ceil(fraction * N) test rows, class shares kept.

    Within a label, rows ordered by :func:`split_hash` ascending fill the label's training quota first.
    Identical rows share a hash, so they are counted once as a group and expanded back at the end.
    """
    cols = rows.columns
    # The collapsed groups feed both the label counts and the ranking; storing them avoids running the
    # whole feature pipeline (and its pass over the click log) twice.
    groups = rows.withColumn("_h", split_hash(seed)).groupBy(*cols, "_h").agg(F.count(F.lit(1)).alias("_c"))
    groups = stored(groups, "split-groups")
    counts = groups.groupBy(label).agg(F.sum("_c").alias("n")).collect()
    label_counts = {r[label]: r["n"] for r in counts}
    if not label_counts:
        return rows.withColumn("is_test", F.lit(False))
    quotas = train_quotas(label_counts, test_fraction)
    quota = F.create_map(*[x for lab, q in quotas.items() for x in (F.lit(lab), F.lit(q))])[F.col(label)]
    groups = groups.withColumn("_b", F.substring("_h", 1, bucket_digits(sum(label_counts.values()))))
    buckets = groups.groupBy(label, "_b").agg(F.sum("_c").alias("_bc"))
    # Rows before each bucket within its label: a window over at most labels * 16^digits rows (the
    # digits bound it), broadcast back to the groups.
    offsets = buckets.select(
        label, "_b", (F.sum("_bc").over(Window.partitionBy(label).orderBy("_b")) - F.col("_bc")).alias("_offset")
    )
    # Rows before each group within its bucket, over collapsed groups only.
    within = Window.partitionBy(label, "_b").orderBy("_h", *cols).rowsBetween(Window.unboundedPreceding, 0)
    ranked = groups.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_start", F.col("_offset") + F.sum("_c").over(within) - F.col("_c")
    )
    ranked = ranked.withColumn("_train", F.least(F.greatest(quota - F.col("_start"), F.lit(0)), F.col("_c")))
    # Each group expands back to its rows: _train training rows, the rest test. Large groups are cut
    # into chunks first so that no single generator call emits a huge repeated group.
    chunks = ranked.select(
        *cols, "_c", "_train",
        F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col("_c") - 1) / GENERATE_CHUNK).cast("bigint"))).alias("_chunk"),
    )
    first = F.col("_chunk") * GENERATE_CHUNK
    size = F.least(F.col("_c") - first, F.lit(GENERATE_CHUNK))
    train_here = F.least(F.greatest(F.col("_train") - first, F.lit(0)), size)
    return chunks.select(
        *cols,
        F.explode(
            F.concat(
                F.array_repeat(F.lit(False), train_here.cast("int")),
                F.array_repeat(F.lit(True), (size - train_here).cast("int")),
            )
        ).alias("is_test"),
    )


def training_layout(train_rows: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The rows that a regression learns from, in partitions and an order that depend on the rows alone.

    Sums are made by partition, so the same rows must always be laid out alike to give the same model on any cluster. Of
    more than ``max_rows`` rows, those with the lowest hashes are kept,
    about that many.
    """
    n, cols = train_rows.count(), sorted(train_rows.columns)
    rows = train_rows.withColumn("label", F.col("label").cast("double")).withColumn("_h", F.md5(F.to_json(F.struct(*cols))))
    if n > max_rows:
        share = F.conv(F.substring("_h", 1, 8), 16, 10).cast("double") / 2**32
        rows = rows.where(share < max_rows / n)
    parts = max(1, math.ceil(min(n, max_rows) / TRAINING_ROWS_PER_TASK))
    return rows.repartition(parts, "_h").sortWithinPartitions("_h").drop("_h")


def train_forest(train_rows: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED,
                 max_depth: int = FOREST_MAX_DEPTH) -> DataFrame:
    """The table of a forest learned from all training rows: Gini impurity, 2 of the 6 features tried per split."""
    return forest.grow_forest(train_rows, MODEL_FEATURES, "label", trees, seed, max_depth)


def default_folder(train_rows: DataFrame) -> str:
    """Where the model of exactly these training rows is kept, in the shared folder."""
    print_ = train_rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*train_rows.columns)), F.sum(F.crc32(F.to_json(F.struct("*")))))
    name = "-".join(str(part) for part in print_.first())
    return f"{shared_folder(train_rows.sparkSession)}/success-forest/{name}"


def has_model(spark: SparkSession, folder: str) -> bool:
    """Whether a model has been published under ``folder``."""
    return is_published(spark, folder)


def save_model(fitted: PipelineModel, folder: str) -> str:
    """Save the fitted model as a new published version under ``folder``; returns its path."""
    folder = folder.rstrip("/")
    version = new_version_id()
    path = f"{folder}/versions/version={version}"
    fitted.write().save(path)
    append_log_entry(SparkSession.getActiveSession(), f"{folder}/published", 0, version)
    return path


def feature_importances(fitted: DataFrame) -> DataFrame:
    """One row per feature with its mean impurity-decrease share (non-negative, summing to 1)."""
    return forest.importances(fitted, MODEL_FEATURES)


def predict_success(fitted: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Class-1 probability and the 0/1 prediction (probability above 0.5) for each row."""
    return forest.forest_chances(fitted, test_rows, MODEL_FEATURES).select(
        *RUN, "id_student", F.col("label").cast("int"), "probability",
        F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


def confusion_matrix(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) over {0, 1} x {0, 1}; empty cells are 0."""
    spark = predictions.sparkSession
    cells = predictions.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cell_list = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)]
    grid = spark.range(1).select(F.explode(F.array(*cell_list)).alias("c")).select("c.actual", "c.predicted")
    return grid.join(cells, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


# Reference SQL (DuckDB) of the split over the raw tables, used by the tests. Identical rows share a
# hash, so their relative order does not change the counts per flag.
STRATIFIED_SPLIT_SQL = CLEAN_TABLES_SQL + f""",
rows AS (
  SELECT code_module, code_presentation, id_student, CASE WHEN final_result_ordinal >= 2 THEN 1 ELSE 0 END AS label,
         md5('{SPLIT_SEED}|' || CAST(id_student AS VARCHAR) || '|' || code_module || '|' || code_presentation) AS h
  FROM features_with_run),
totals AS (SELECT count(*) AS n, CAST(ceil(round({TEST_FRACTION} * count(*), 9)) AS BIGINT) AS t FROM rows),
labels AS (
  SELECT label, count(*) AS c, (n - t) * count(*) // n AS base, ((n - t) * count(*)) % n AS rem, n, t
  FROM rows, totals GROUP BY label, n, t),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos FROM labels),
quotas AS (
  SELECT label, base + CASE WHEN pos <= (SELECT max(n - t) - sum(base) FROM labels) THEN 1 ELSE 0 END AS quota
  FROM ranked)
SELECT code_module, code_presentation, id_student, label,
       row_number() OVER (PARTITION BY label ORDER BY h) > quota AS is_test
FROM rows JOIN quotas USING (label)
"""
