"""Early warning: students at risk of failing or withdrawing, from what is known by an early course day.

A logistic regression learns from earlier presentations, seen as they were on the same day of their course. What
happens later, and how the current presentation ends, is in no column that it reads.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyscope.functions.codebooks import success_label
from studyscope.operators.features import ORDINALS, RUN
from studyscope.operators.joins import join_small
from studyscope.operators.model import training_layout

ENROLMENT = [*RUN, "id_student"]
RECENT_DAYS = 14
REGULARIZATION = 0.01

BACKGROUND = [*ORDINALS, "deprivation", "attempts", "credits"]
ACTIVITY = ["clicks", "recent_clicks", "clicks_before_start", "active_days", "idle_days", "sites"]
WORK = ["submissions", "mean_score", "missed"]
EVIDENCE = [*BACKGROUND, *ACTIVITY, *WORK]


def evidence(day: int, student_info: DataFrame, registrations: DataFrame, assessments: DataFrame, submissions: DataFrame,
             click_rows: DataFrame) -> DataFrame:
    """One row of numbers for every enrolment that hasn't been withdrawn by ``day``, and whether it ``failed`` in the end.

    Clicks and submissions are cut off at ``day`` before they are summed; ``missed`` is the share of assessments due by
    then that the student hasn't handed in.
    """
    lowest_band = F.regexp_extract(F.col("imd_band"), r"^(\d+)", 1).try_cast("int")
    known = {**{c: F.col(c) for c in ORDINALS}, "deprivation": lowest_band, "attempts": F.col("num_of_prev_attempts"),
             "credits": F.col("studied_credits")}
    enrolled = student_info.groupBy(*ENROLMENT).agg(
        *[F.coalesce(F.min(c), F.lit(-1)).cast("double").alias(name) for name, c in known.items()],
        (1 - F.min(success_label("final_result_ordinal"))).alias("failed"))
    gone = registrations.where(F.col("date_unregistration") <= day).select(*ENROLMENT).distinct()

    clicked = F.col("date_interaction")
    activity = click_rows.where(clicked <= day).groupBy(*ENROLMENT).agg(
        F.log1p(F.sum("sum_click")).alias("clicks"),
        F.log1p(F.sum(F.when(clicked > day - RECENT_DAYS, F.col("sum_click")).otherwise(0))).alias("recent_clicks"),
        F.log1p(F.sum(F.when(clicked < 0, F.col("sum_click")).otherwise(0))).alias("clicks_before_start"),
        F.log1p(F.count_distinct(clicked)).alias("active_days"), F.log1p(day - F.max(clicked)).alias("idle_days"),
        F.log1p(F.count_distinct("id_site")).alias("sites"))
    catalogue = assessments.select("id_assessment", *RUN, (F.col("date_assessment").between(0, day)).cast("int").alias("is_due"))
    handed_in = join_small(submissions.where(F.col("date_submitted") <= day), catalogue, "id_assessment")
    work = handed_in.groupBy(*ENROLMENT).agg(
        F.count("*").alias("submissions"), F.avg("score").alias("mean_score"),
        F.count_distinct(F.when(F.col("is_due") == 1, F.col("id_assessment"))).alias("in_time"))
    due = catalogue.groupBy(*RUN).agg(F.sum("is_due").alias("due"))

    rows = join_small(enrolled.join(gone, ENROLMENT, "left_anti"), due, RUN, "left").join(activity, ENROLMENT, "left").join(work, ENROLMENT, "left")
    rows = rows.withColumn("missed", F.coalesce(1 - F.try_divide(F.coalesce("in_time", F.lit(0)), "due"), F.lit(0.0)))
    never = F.log1p(F.lit(day + 365.0))  # idle longer than anyone who has clicked
    return rows.select(*ENROLMENT, *BACKGROUND, *[F.coalesce(F.col(c), never if c == "idle_days" else F.lit(0.0)).cast("double").alias(c)
                                                  for c in (*ACTIVITY, *WORK)], "failed")


def train_warning_model(rows: DataFrame) -> PipelineModel | None:
    """Learn the risk of ``failed``; without any rows there is no model."""
    if rows.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=EVIDENCE, outputCol="features")
    regression = LogisticRegression(labelCol="label", regParam=REGULARIZATION)
    return Pipeline(stages=[assembler, regression]).fit(training_layout(rows.withColumnRenamed("failed", "label")))


def warning_scores(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``risk`` of every enrolment and its ``risk_rank`` in the run; without a model all risks are even."""
    if model is None:
        scored = rows.withColumn("risk", F.lit(0.5))
    else:
        scored = model.transform(rows).withColumn("risk", F.round(vector_to_array("probability")[1], 12))
    order = Window.partitionBy(*RUN).orderBy(F.desc("risk"), "id_student")
    return scored.select(*ENROLMENT, "risk").withColumn("risk_rank", F.row_number().over(order))
