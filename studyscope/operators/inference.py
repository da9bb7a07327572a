"""Hypothesis tests over the feature table: one-way ANOVA and Welch's two-sample t-test.

Both reduce the data to a few sufficient statistics in one aggregation; the test statistic and p-value
are expressions over that one row, with tail probabilities from the JVM's incomplete beta function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.functions.formatting import fixed_decimals, shortest_repr
from studyscope.functions.stats import f_upper_tail, t_two_sided
from studyscope.sources.sinks import new_version_id

REPORT_TITLE = "Hypothesis test results (APA style):"


def anova_oneway(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way ANOVA of ``value`` across non-null ``group`` values.

    Columns f, df_between, df_within, p. f and p are null when fewer than two groups, no residual
    degrees of freedom, or no variation within groups.
    """
    x = F.col(value).cast("double")
    groups = (
        df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("ss"))
    )
    # The number of groups is small (distinct outcomes), so the exact two-pass between-group sum of
    # squares runs over one collected list of (n, mean) pairs.
    summary = groups.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("big_n"),
        F.sum("ss").alias("ssw"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.collect_list(F.struct("n", "mean")).alias("g"),
    )
    ssb = F.aggregate(
        "g", F.lit(0.0), lambda acc, g: acc + g["n"] * (g["mean"] - F.col("grand")) * (g["mean"] - F.col("grand"))
    )
    d1 = (F.col("k") - 1).cast("int")
    d2 = (F.coalesce(F.col("big_n"), F.lit(0)) - F.col("k")).cast("int")
    valid = (F.col("k") >= 2) & (d2 >= 1) & (F.col("ssw") > 0)
    f = F.when(valid, (ssb / d1) / (F.col("ssw") / d2))
    return summary.select(f.alias("f"), d1.alias("df_between"), d2.alias("df_within")).select(
        "f", "df_between", "df_within", F.when(F.col("f").isNotNull(), f_upper_tail(F.col("f"), F.col("df_between"), F.col("df_within"))).alias("p")
    )


def welch_ttest(df: DataFrame, group: str, a, b, value: str) -> DataFrame:
    """Two-sided Welch t-test of ``value``: rows with ``group == a`` minus rows with ``group == b``.

    Columns t, df_welch, df_pooled (the pooled figure n_a + n_b - 2), p, n_a, n_b.
    """
    x = F.col(value).cast("double")
    in_a, in_b = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    s = df.agg(
        F.count(F.when(in_a, x)).alias("n_a"),
        F.count(F.when(in_b, x)).alias("n_b"),
        F.avg(F.when(in_a, x)).alias("mean_a"),
        F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_a, x)).alias("var_a"),
        F.var_samp(F.when(in_b, x)).alias("var_b"),
    )
    ua, ub = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((ua + ub) > 0)
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(ua + ub))
    dfw = F.when(valid, (ua + ub) * (ua + ub) / (ua * ua / (F.col("n_a") - 1) + ub * ub / (F.col("n_b") - 1)))
    return s.select(
        t.alias("t"), dfw.alias("df_welch"), (F.col("n_a") + F.col("n_b") - 2).cast("bigint").alias("df_pooled"),
        F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
    ).select(
        "t", "df_welch", "df_pooled",
        F.when(F.col("t").isNotNull(), t_two_sided(F.col("t"), F.col("df_welch"))).alias("p"),
        "n_a", "n_b",
    )


def test_report_lines(anova: DataFrame, welch: DataFrame) -> DataFrame:
    """The two APA-style lines: ANOVA F(d1, d2) = f, p = p and T-Test t(df) = t, p = p."""
    a = anova.select(
        F.lit(1).alias("line_no"),
        F.concat(
            F.lit("ANOVA F("), F.col("df_between").cast("string"), F.lit(", "), F.col("df_within").cast("string"),
            F.lit(") = "), fixed_decimals(F.col("f"), 2), F.lit(", p = "), shortest_repr(F.col("p")),
        ).alias("line"),
    )
    w = welch.select(
        F.lit(2).alias("line_no"),
        F.concat(
            F.lit("T-Test t("), fixed_decimals(F.col("df_welch"), 0), F.lit(") = "), fixed_decimals(F.col("t"), 2),
            F.lit(", p = "), shortest_repr(F.col("p")),
        ).alias("line"),
    )
    return a.unionByName(w)


def write_test_report(lines: DataFrame, folder: str) -> str:
    """Save a title line and the report lines, in order, as one text file in a fresh folder; returns it."""
    path = f"{folder.rstrip('/')}/{new_version_id()}"
    title = lines.sparkSession.range(1).select(F.lit(0).alias("line_no"), F.lit(REPORT_TITLE).alias("line"))
    title.unionByName(lines).orderBy("line_no").coalesce(1).select("line").write.text(path)
    return path
