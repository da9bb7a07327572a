"""The per-enrolment feature table and the per-student measures it is built from.

Both measures are aggregated before they are joined, so clicks and submissions never multiply each
other, and the aggregations combine partial sums before the shuffle (a student with a huge click log
costs one partial row per input partition). The measures are per student across all runs, as the
analysis defines them; :func:`course_grain_features` gives the per-run alternative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.functions.codebooks import success_label
from studyscope.operators.cleaning import CLEAN_TABLES_SQL
from studyscope.operators.joins import join_small

ORDINALS = ["gender_ordinal", "education_ordinal", "age_ordinal", "disability_ordinal"]
MODEL_FEATURES = ORDINALS + ["total_clicks", "avg_score"]
RUN = ["code_module", "code_presentation"]


def mean_score_4dp(score: F.Column) -> F.Column:
    """Exact mean of integer scores rounded half up to four decimals, as a double.

    Averaging a ``decimal(10,0)`` yields ``decimal(14,4)``, which Spark rounds half up from the exact sum.
    """
    return F.avg(score.cast("decimal(10,0)")).cast("double")


def total_clicks_per_student(clicks: DataFrame) -> DataFrame:
    """Total clicks per student over all runs, resources and days."""
    return clicks.groupBy("id_student").agg(F.sum("sum_click").cast("bigint").alias("total_clicks"))


def avg_score_per_student(submissions: DataFrame) -> DataFrame:
    """Unweighted mean score per student (repeats and sentinel zeros count), four decimals."""
    return submissions.groupBy("id_student").agg(mean_score_4dp(F.col("score")).alias("avg_score"))


def student_features(
    student_info: DataFrame,
    clicks: DataFrame,
    submissions: DataFrame,
    keep_run: bool = False,
) -> DataFrame:
    """One row per enrolment: ordinals, outcome, the student's total clicks and mean score (0 if none).

    ``keep_run`` adds the enrolment's ``code_module`` and ``code_presentation`` in front.
    """
    totals = total_clicks_per_student(clicks)
    means = avg_score_per_student(submissions)
    joined = student_info.join(totals, "id_student", "left").join(means, "id_student", "left")
    run_cols = RUN if keep_run else []
    return joined.select(
        *run_cols,
        "id_student",
        *ORDINALS,
        "final_result_ordinal",
        "final_result",
        F.coalesce("total_clicks", F.lit(0).cast("bigint")).alias("total_clicks"),
        F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
    )


def course_grain_features(
    student_info: DataFrame,
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Per enrolment, clicks and submissions counted inside the enrolment's own run only.

    A submission belongs to the run of its assessment; submissions for unknown assessments never count.
    """
    run_clicks = clicks.groupBy(*RUN, "id_student").agg(F.sum("sum_click").cast("bigint").alias("total_clicks"))
    catalogue = assessments.select("id_assessment", *RUN)
    run_scores = (
        join_small(submissions.select("id_assessment", "id_student", "score"), catalogue, "id_assessment")
        .groupBy(*RUN, "id_student")
        .agg(F.count(F.lit(1)).alias("n_submissions"), mean_score_4dp(F.col("score")).alias("avg_score"))
    )
    key = [*RUN, "id_student"]
    return (
        student_info.select(*key, "final_result_ordinal")
        .join(run_clicks, key, "left")
        .join(run_scores, key, "left")
        .select(
            *key,
            "final_result_ordinal",
            F.coalesce("total_clicks", F.lit(0).cast("bigint")).alias("total_clicks"),
            F.coalesce("n_submissions", F.lit(0).cast("bigint")).alias("n_submissions"),
            F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
        )
    )


def model_feature_rows(features_with_run: DataFrame) -> DataFrame:
    """Classifier rows: four ordinals with null as -1, both measures, and the success label."""
    return features_with_run.select(
        *RUN,
        "id_student",
        *[F.coalesce(F.col(c), F.lit(-1)).cast("int").alias(c) for c in ORDINALS],
        "total_clicks",
        "avg_score",
        success_label("final_result_ordinal").alias("label"),
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
STUDENT_FEATURES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_features"
TOTAL_CLICKS_PER_STUDENT_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_totals"
AVG_SCORE_PER_STUDENT_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_means"
COURSE_GRAIN_FEATURES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM course_features"
MODEL_FEATURE_ROWS_SQL = CLEAN_TABLES_SQL + """
SELECT code_module, code_presentation, id_student,
       CAST(coalesce(gender_ordinal, -1) AS INTEGER) AS gender_ordinal,
       CAST(coalesce(education_ordinal, -1) AS INTEGER) AS education_ordinal,
       CAST(coalesce(age_ordinal, -1) AS INTEGER) AS age_ordinal,
       CAST(coalesce(disability_ordinal, -1) AS INTEGER) AS disability_ordinal,
       total_clicks, avg_score, CASE WHEN final_result_ordinal >= 2 THEN 1 ELSE 0 END AS label
FROM features_with_run
"""
