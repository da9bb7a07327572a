"""Statistical expressions built from Spark's aggregate functions.

Spark's ``skewness`` and ``kurtosis`` return the population values g1 and g2; the summaries here report
the bias-corrected sample values G1 and G2 that statistics packages print. Tail probabilities of the F and
t distributions use the regularised incomplete beta function that ships with Spark (Commons Math), so no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ["mean", "median", "stddev", "skewness", "kurtosis"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_counts(df: DataFrame, value: Column, groups: list[str] = ()) -> DataFrame:
    """Each distinct non-null ``v`` of ``value`` with its number of rows ``w``, per group.

    Exact percentiles read this table instead of the rows: repeats are counted where they are read, and the task that
    ranks a group's values receives each of them once.
    """
    values = df.select(*groups, value.cast("double").alias("v")).where(F.col("v").isNotNull())
    return values.groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("w"))


def percentiles(*shares: float) -> Column:
    """Interpolated percentiles over the rows of :func:`value_counts`, as an array."""
    return F.percentile(F.col("v"), F.array(*[F.lit(share) for share in shares]), F.col("w"))


def moment_aggregates(c: Column | str, name: str) -> list[Column]:
    """Aggregates needed for the summary of one column but its median, named ``<name>__<part>``."""
    x = _c(c).cast("double")
    return [
        F.count(x).alias(f"{name}__n"),
        F.avg(x).alias(f"{name}__mean"),
        F.stddev_samp(x).alias(f"{name}__stddev"),
        F.var_pop(x).alias(f"{name}__m2"),
        F.skewness(x).alias(f"{name}__g1"),
        F.kurtosis(x).alias(f"{name}__g2"),
    ]


def corrected_skewness(n: Column, g1: Column, m2: Column) -> Column:
    """G1 = g1 * sqrt(n(n-1)) / (n-2); null below 3 values, 0 for a constant column."""
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, m2: Column) -> Column:
    """G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); null below 4 values, 0 for a constant column."""
    n = n.cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def summary_values(name: str) -> dict[str, Column]:
    """The five statistics of a column from the aggregates of :func:`moment_aggregates`."""
    n, m2 = F.col(f"{name}__n"), F.col(f"{name}__m2")
    return {
        "mean": F.col(f"{name}__mean"),
        "median": F.col(f"{name}__median"),
        "stddev": F.col(f"{name}__stddev"),
        "skewness": corrected_skewness(n, F.col(f"{name}__g1"), m2),
        "kurtosis": corrected_kurtosis(n, F.col(f"{name}__g2"), m2),
    }


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moment sums; null (not an error) for a constant column."""
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function, evaluated in the JVM."""
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) > f); may underflow to 0."""
    d1, d2 = d1.cast("double"), d2.cast("double")
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided P(|T(df)| > |t|)."""
    df = df.cast("double")
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
