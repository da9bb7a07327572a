"""How long students stay in their courses: survival curves per run, and tests between groups.

Everything is counted by run and day first, so the curves and tests work on a table that the length of the courses
bounds, however many students there are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyscope.functions.codebooks import CODEBOOKS
from studyscope.operators.cleaning import CLEAN_TABLES_SQL
from studyscope.operators.features import ORDINALS, RUN
from studyscope.schemas import NEVER_WITHDRAWN_DAY

ENROLMENT = [*RUN, "id_student"]
WITHDRAWN = 0
FOREVER = 2**31 - 1
N_CODES = max(len(codes) for _, codes in CODEBOOKS.values())


def last_days(student_info: DataFrame, registrations: DataFrame, click_rows: DataFrame) -> DataFrame:
    """Each enrolment with its traits, the day on which it ``left``, and the ``last_day`` on which it is known to be enrolled.

    Students who withdrew on an unknown day are known to be enrolled up to their latest click in the run, or never if
    there is none (null). Where rows of an enrolment differ in a trait, its smallest code counts.
    """
    enrolled = student_info.groupBy(*ENROLMENT).agg(
        *[F.min(c).alias(c) for c in ORDINALS], F.bool_or(F.coalesce(F.col("final_result_ordinal") == WITHDRAWN, F.lit(False))).alias("withdrew"))
    left = registrations.where(F.col("date_unregistration") != NEVER_WITHDRAWN_DAY).groupBy(*ENROLMENT).agg(
        F.min("date_unregistration").alias("left"))
    clicked = click_rows.groupBy(*ENROLMENT).agg(F.max("date_interaction").alias("clicked"))
    known = F.when(F.col("withdrew"), F.col("clicked")).otherwise(FOREVER)
    return enrolled.join(left, ENROLMENT, "left").join(clicked, ENROLMENT, "left").select(
        *ENROLMENT, *ORDINALS, "left", F.coalesce("left", known).alias("last_day"))


def dropout_curves(days: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of a run's students still enrolled after each day on which some left."""
    counted = days.where("last_day is not null").groupBy(*RUN, F.col("last_day").alias("day")).agg(
        F.count("*").alias("n"), F.count("left").alias("n_withdrawn"))
    run = Window.partitionBy(*RUN)
    counted = counted.withColumn("n_at_risk", F.sum("n").over(run.orderBy(F.desc("day")))).where("n_withdrawn > 0")
    so_far, at_risk, gone = run.orderBy("day"), F.col("n_at_risk"), F.col("n_withdrawn")
    spread = F.sum(F.try_divide(gone, at_risk * (at_risk - gone))).over(so_far)
    return counted.withColumn("staying", F.product(1 - gone / at_risk).over(so_far)).select(
        *RUN, "day", "n_at_risk", "n_withdrawn", "staying",
        F.when(F.col("staying") > 0, F.col("staying") * F.sqrt(spread)).alias("std_error"),
    )


def chi_square_tail(x: float, df: int) -> float:
    """Chance that a chi-square variable with a whole number of degrees of freedom is at least ``x``."""
    half = max(x, 0.0) / 2
    if df % 2:
        steps = [math.exp((k - 0.5) * math.log(half) - math.lgamma(k + 0.5) - half) for k in range(1, (df + 1) // 2)] if half else []
        return math.erfc(math.sqrt(half)) + sum(steps)
    return sum(math.exp(k * math.log(half) - math.lgamma(k + 1) - half) if half else float(k == 0) for k in range(df // 2))


def log_rank(differences: np.ndarray, covariance: np.ndarray) -> tuple[float | None, int, float | None]:
    """Test statistic, its degrees of freedom and its p-value; without any degree of freedom there is no test."""
    sizes, directions = np.linalg.eigh(covariance)
    some = sizes > max(sizes.max(), 1.0) * 1e-10
    if not some.any():
        return None, 0, None
    chi2 = float(((directions[:, some].T @ differences) ** 2 / sizes[some]).sum())
    return chi2, int(some.sum()), chi_square_tail(chi2, int(some.sum()))


def dropout_group_tests(days: DataFrame) -> DataFrame:
    """Log-rank tests, stratified by run, of whether the groups of each trait leave at the same rate."""
    codes = range(N_CODES)
    traits = F.explode(F.array(*[F.struct(F.lit(c).alias("trait"), F.col(c).alias("code")) for c in ORDINALS]))
    coded = days.select(*RUN, "left", "last_day", traits.alias("t")).select(*RUN, "left", "last_day", "t.*").where("code is not null")
    counted = coded.groupBy("trait", *RUN, F.col("last_day").alias("day")).agg(
        *[F.count_if(F.col("code") == c).alias(f"n{c}") for c in codes],
        *[F.count_if((F.col("code") == c) & F.col("left").isNotNull()).alias(f"d{c}") for c in codes])
    # At risk on a day are all whose last day isn't before it; those without a last day come in no sum but the counts.
    later = Window.partitionBy("trait", *RUN).orderBy(F.desc("day"))
    at_risk = counted.withColumns({f"r{c}": F.sum(F.when(F.col("day").isNotNull(), F.col(f"n{c}"))).over(later) for c in codes})
    n, d = sum(F.col(f"r{c}") for c in codes), sum(F.col(f"d{c}") for c in codes)
    shares = [F.coalesce(F.try_divide(F.col(f"r{c}"), n), F.lit(0.0)) for c in codes]
    spread = F.coalesce(F.try_divide(d * (n - d), n - 1), F.lit(0.0))
    totals = at_risk.groupBy("trait").agg(
        *[F.sum(f"n{c}").alias(f"n{c}") for c in codes], *[F.sum(f"d{c}").alias(f"d{c}") for c in codes],
        *[F.sum(d * shares[c]).alias(f"e{c}") for c in codes],
        *[F.sum(spread * shares[a] * (int(a == b) - shares[b])).alias(f"v{a}_{b}") for a in codes for b in codes],
    ).collect()  # a row per trait
    rows = []
    for t in totals:
        gone, expected = (np.array([t[f"{part}{c}"] for c in codes], float) for part in "de")
        chi2, df, p_value = log_rank(gone - expected, np.array([[t[f"v{a}_{b}"] for b in codes] for a in codes], float))
        rows += [(t["trait"], c, t[f"n{c}"], t[f"d{c}"], float(expected[c]), chi2, df, p_value) for c in codes if t[f"n{c}"]]
    return days.sparkSession.createDataFrame(rows, "trait string, code int, n_enrolments long, n_withdrawn long, n_expected double, "
                                                   "chi2 double, df int, p_value double")


# Reference SQL (DuckDB) over the raw tables, used by the tests.
LAST_DAYS_SQL = CLEAN_TABLES_SQL + f""",
enrolled AS (
  SELECT code_module, code_presentation, id_student, {', '.join(f'min({c}) AS {c}' for c in ORDINALS)},
         coalesce(bool_or(final_result_ordinal = 0), false) AS withdrew
  FROM student_info GROUP BY ALL),
left_on AS (
  SELECT code_module, code_presentation, id_student, min(date_unregistration) AS left_day
  FROM student_registration WHERE date_unregistration <> 9999 GROUP BY ALL),
clicked AS (
  SELECT code_module, code_presentation, id_student, max(date_interaction) AS clicked FROM click_rows GROUP BY ALL),
days AS (
  SELECT e.*, left_day, CASE WHEN left_day IS NOT NULL THEN left_day WHEN withdrew THEN clicked ELSE 1000000 END AS last_day
  FROM enrolled e LEFT JOIN left_on USING (code_module, code_presentation, id_student)
       LEFT JOIN clicked USING (code_module, code_presentation, id_student))
"""
DROPOUT_CURVES_SQL = LAST_DAYS_SQL + """,
events AS (
  SELECT code_module, code_presentation, left_day AS day, count(*) AS n_withdrawn
  FROM days WHERE left_day IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT e.*, (SELECT count(*) FROM days d WHERE d.code_module = e.code_module AND d.code_presentation = e.code_presentation
               AND d.last_day >= e.day) AS n_at_risk
  FROM events e),
curve AS (
  SELECT *, product(1 - n_withdrawn / n_at_risk) OVER w AS staying,
         sum(n_withdrawn / nullif(n_at_risk * (n_at_risk - n_withdrawn), 0)) OVER w AS spread
  FROM counted WINDOW w AS (PARTITION BY code_module, code_presentation ORDER BY day))
SELECT code_module, code_presentation, day, n_at_risk, n_withdrawn, staying,
       CASE WHEN staying > 0 THEN staying * sqrt(spread) END AS std_error
FROM curve
"""
DROPOUT_GROUP_COUNTS_SQL = LAST_DAYS_SQL + f""",
coded AS (
  {' UNION ALL '.join(f"SELECT code_module, code_presentation, left_day, last_day, '{c}' AS trait, {c} AS code FROM days WHERE {c} IS NOT NULL" for c in ORDINALS)}),
events AS (
  SELECT trait, code_module, code_presentation, left_day AS day, count(*) AS d FROM coded WHERE left_day IS NOT NULL GROUP BY ALL),
at_risk AS (
  SELECT e.trait, e.code_module, e.code_presentation, e.day, e.d, c.code, count(*) AS n
  FROM events e JOIN coded c ON c.trait = e.trait AND c.code_module = e.code_module
       AND c.code_presentation = e.code_presentation AND c.last_day >= e.day GROUP BY ALL),
shares AS (SELECT *, d * n / sum(n) OVER (PARTITION BY trait, code_module, code_presentation, day) AS e FROM at_risk),
expected AS (SELECT trait, code, sum(e) AS n_expected FROM shares GROUP BY ALL)
SELECT trait, code, count(*) AS n_enrolments, count(left_day) AS n_withdrawn, coalesce(any_value(n_expected), 0) AS n_expected
FROM coded LEFT JOIN expected USING (trait, code) GROUP BY ALL
"""
