"""URL filter: explicit rules first, then the ratio of two character language models.

Two Markov models of URL characters, one of accepted and one of rejected URLs, estimate each character from up to
``ORDER`` characters before it. Estimates from long contexts are smoothed toward those from shorter ones, so the
effective order varies with the evidence. A URL's score is the difference of its log-likelihoods, divided by
its length. The threshold is calibrated on labelled URLs that the models haven't seen.

Everything is built-in column expressions. URLs and character sequences are reduced to distinct ones with their
counts before anything is joined, so a host that holds a third of all pages costs little.

Results for odd input: a null URL or one without "://" has an empty host and path, fits no rule and scores like an
empty string; repeated rows get the same verdict; without URLs of both labels, everything that no rule blocks is
allowed; an empty table gives an empty result. Other columns pass through packed, so names can't clash.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators.joins import join_small
from studyscope.session import new_work_folder

#: Verdict, host and path prefix. A rule fits its host and all subdomains; the longest fitting rule decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

ORDER = 5

#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 2.0

#: Labelled URLs whose hash falls in one of so many folds calibrate the threshold; the others train.
FOLDS = 5


def host_of(url: Column) -> Column:
    """What follows the first "://", up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits; null where none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(of_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(of_host + of_path).alias("rule"))).otherwise(found)
    return found


def sequences(texts: DataFrame) -> DataFrame:
    """Each row of ``texts`` for every character of ``text``, with the ``gram`` of it and those before it."""
    padded = F.concat(F.lit("\x02" * ORDER), "text", F.lit("\x03"))
    placed = texts.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text") + 1)))
    return placed.withColumn("gram", padded.substr(F.col("at"), F.lit(ORDER + 1))).drop("at")


def log_ratios(labelled: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: the log of how much likelier its last character is in accepted than in rejected URLs."""
    counts = sequences(labelled).groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    order = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order")
    begin = F.lit(ORDER + 1) - F.col("order")
    sequence, context = F.col("gram").substr(begin, F.col("order") + 1), F.col("gram").substr(begin, F.col("order"))

    def tally(part: Column, name: str) -> DataFrame:
        return counts.select("*", order).groupBy("order", part.alias(name)).agg(
            F.struct(F.sum("good").alias("good"), F.sum("bad").alias("bad")).alias(f"{name}_count")
        )

    wanted = grams.select("gram", order).select("gram", "order", sequence.alias("sequence"), context.alias("context"))

    def with_counts(rows: DataFrame, part: Column, name: str, short: int) -> DataFrame:
        """Join the counts; those of the lowest orders, on which all rows meet, are as few as there are characters."""
        is_short, counts, key = F.col("order") <= short, tally(part, name), ["order", name]
        few = rows.where(is_short).join(F.broadcast(counts.where(is_short)), key, "left")
        return few.unionByName(rows.where(~is_short).join(counts.where(~is_short), key, "left"))

    evidence = with_counts(with_counts(wanted, sequence, "sequence", 0), context, "context", 1)

    def smoothed(lower: Column, step: Column, kind: str) -> Column:
        seen, total = (F.coalesce(step[f"{name}_count"][kind], F.lit(0)) for name in ("sequence", "context"))
        return (seen + SMOOTHING * lower) / (total + SMOOTHING)

    steps = F.sort_array(F.collect_list(F.struct("order", "sequence_count", "context_count")))
    start = F.struct(F.lit(1 / 256).alias("good"), F.lit(1 / 256).alias("bad"))
    return evidence.groupBy("gram").agg(steps.alias("steps")).select("gram", F.aggregate(
        "steps", start,
        lambda p, step: F.struct(*[smoothed(p[kind], step, kind).alias(kind) for kind in ("good", "bad")]),
        lambda p: F.ln(p["good"] / p["bad"]),
    ).alias("ratio"))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Each input row packed as ``row``, with ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score``.

    URLs that a rule allows or blocks are the labelled examples; the models decide on the others.
    """
    spark, folder = pages.sparkSession, new_work_folder(pages.sparkSession, "urls")
    located = pages.select(F.struct("*").alias("row"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    located = located.withColumn("found", rule_for(F.col("host"), F.col("path"), RULES if rules is None else rules))
    located = located.withColumn("text", F.concat("host", "path"))

    located.select("text", (F.col("found.verdict") == "allow").alias("accepted")).distinct().write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    labelled = texts.where(F.col("accepted").isNotNull())
    unseen = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    sequences(texts).select("gram").distinct().write.parquet(f"{folder}/grams")
    log_ratios(labelled.where(~unseen), spark.read.parquet(f"{folder}/grams")).write.parquet(f"{folder}/ratios")
    scored = join_small(sequences(texts), spark.read.parquet(f"{folder}/ratios"), "gram")
    scored.groupBy("text").agg(F.avg("ratio").alias("score"), F.first("accepted").alias("accepted")).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    # Halfway between the scores that nearly all accepted URLs exceed and nearly all rejected ones stay below.
    bounds = scores.where(unseen).agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), 0.05).alias("good"),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), 0.95).alias("bad"),
    ).first()
    calibrated = bounds["good"] is not None and bounds["bad"] is not None
    blocked = F.col("score") < (bounds["good"] + bounds["bad"]) / 2 if calibrated else F.lit(False)
    judged = join_small(located, scores.drop("accepted"), "text", "left")
    verdict = F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow"))
    return judged.select("row", "host", "path", "found.rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict", "score")
