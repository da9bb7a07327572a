"""How hard assessments are, allowing for how able the students were who took them.

A score is taken as the assessment's ease plus the student's ability, fitted by least squares. For given eases, the best
ability of a student is the mean of what their scores exceed the eases by. Put into the equations, that leaves one
equation per assessment, whose coefficients are sums over students. So students are only ever counted and summed, and
what is solved on the driver is as large as the catalogue of assessments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.operators.joins import join_small


def solve_eases(ids: np.ndarray, counts: np.ndarray, sums: np.ndarray, pairs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group and ease of each assessment.

    ``pairs[a, b]`` and ``scores[a]`` are sums over the students who took ``a``: of their share of submissions for ``b``,
    and of their mean score, both once for every submission for ``a``.
    """
    group, eases = ids.copy(), np.zeros(len(ids))
    while True:  # the smallest id spreads along common students
        least = np.where(pairs > 0, group, ids.max(initial=0)).min(axis=1, initial=np.iinfo(np.int64).max)
        least = np.minimum(least, group)
        if (least == group).all():
            break
        group = least
    for one in np.unique(group):
        some = np.flatnonzero(group == one)
        equations = np.diag(counts[some]) - pairs[np.ix_(some, some)]
        eases[some] = np.linalg.lstsq(equations, sums[some] - scores[some], rcond=None)[0]
        eases[some] += (sums[some].sum() - counts[some] @ eases[some]) / counts[some].sum()  # abilities average 0
    return group, eases


def assessment_difficulty(assessments: DataFrame, submissions: DataFrame) -> DataFrame:
    """``id_assessment``, ``group_id``, ``n_submissions``, ``mean_score`` and ``ease`` of every assessment with a submission.

    ``ease`` is the score to expect from a student of average ability. Assessments compare only within a group: those
    that common students link, named by its smallest id.
    """
    known = join_small(submissions, assessments.select("id_assessment").distinct(), "id_assessment", "left_semi")
    taken = known.groupBy("id_student", "id_assessment").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    students = taken.groupBy("id_student").agg(F.sum("n").alias("n_all"), F.sum("score").alias("score_all"))
    both = taken.join(students, "id_student")
    own = both.groupBy("id_assessment").agg(
        F.sum("n").alias("n"), F.sum("score").cast("double").alias("score"),
        F.sum(F.col("n") * F.col("score_all") / F.col("n_all")).alias("means")).orderBy("id_assessment").collect()
    # A student has at most one row per assessment here, so the catalogue bounds the pairs, too.
    other = taken.select("id_student", F.col("id_assessment").alias("other"), F.col("n").alias("m"))
    shared = both.join(other, "id_student").groupBy("id_assessment", "other").agg(
        F.sum(F.col("n") * F.col("m") / F.col("n_all")).alias("share")).collect()
    ids = np.array([r["id_assessment"] for r in own], np.int64)
    place, pairs = {i: at for at, i in enumerate(ids.tolist())}, np.zeros((len(ids), len(ids)))
    for r in shared:
        pairs[place[r["id_assessment"]], place[r["other"]]] = r["share"]
    counts, sums, means = (np.array([r[c] for r in own], float) for c in ("n", "score", "means"))
    group, eases = solve_eases(ids, counts, sums, pairs, means)
    rows = [(r["id_assessment"], g, r["n"], r["score"] / r["n"], e) for r, g, e in zip(own, group.tolist(), eases.tolist())]
    return submissions.sparkSession.createDataFrame(
        rows, "id_assessment long, group_id long, n_submissions long, mean_score double, ease double")


def student_abilities(eases: DataFrame, submissions: DataFrame) -> DataFrame:
    """``id_student``, ``group_id``, ``n_submissions`` and ``ability``: points that a student scores above the average one."""
    joined = submissions.join(F.broadcast(eases.select("id_assessment", "group_id", "ease")), "id_assessment")
    return joined.groupBy("id_student", "group_id").agg(
        F.count("*").alias("n_submissions"), F.avg(F.col("score") - F.col("ease")).alias("ability"))
