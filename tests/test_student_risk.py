"""Early warning, dropout, comparable students and assessment difficulty: against SQL or plain Python, and their laws."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyscope import jobs
from studyscope.operators import difficulty, dropout, peers
from studyscope.plans.tables import Tables
from studyscope.schemas import RAW_SCHEMAS
from studyscope.sources.sinks import read_table
from tests.conftest import assert_same_rows, duck
from tests.rawdata import write_raw_tables

ENROLMENT = ["code_module", "code_presentation", "id_student"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_dropout_curves(spark, data_dir):
    assert_same_rows(jobs.dropout_curves(spark, data_dir).toPandas(), duck(data_dir).execute(dropout.DROPOUT_CURVES_SQL).df())


def test_resource_effect_among_peers(spark, data_dir):
    expected = duck(data_dir).execute(peers.RESOURCE_EFFECT_AMONG_PEERS_SQL).df()
    assert_same_rows(jobs.resource_effect_among_peers(spark, data_dir).toPandas(), expected)


def test_dropout_groups(spark, data_dir):
    found = jobs.dropout_group_tests(spark, data_dir).toPandas()
    assert_same_rows(found.iloc[:, :5], duck(data_dir).execute(dropout.DROPOUT_GROUP_COUNTS_SQL).df())
    for _, trait in found.groupby("trait"):
        assert math.isclose(trait["n_withdrawn"].sum(), trait["n_expected"].sum())
        assert trait["df"].nunique() == 1 and (trait["df"] < len(trait)).all() and trait["p_value"].between(0, 1).all()


def test_log_rank_statistic_of_two_groups(spark):
    rng = random.Random(3)  # made-up students of one trait
    people = [(f"M{i % 3}", i, i % 2, rng.randint(1, 12), rng.random() < 0.6 + 0.3 * (i % 2)) for i in range(200)]
    observed, variance = 0.0, 0.0
    for run in {p[0] for p in people}:
        for day in range(1, 13):
            at_risk = [p for p in people if p[0] == run and p[3] >= day]
            gone = [p for p in at_risk if p[3] == day and p[4]]
            n, d, n1 = len(at_risk), len(gone), sum(p[2] for p in at_risk)
            if n > 1:
                observed += sum(p[2] for p in gone) - d * n1 / n
                variance += d * (n - d) / (n - 1) * n1 / n * (1 - n1 / n)
    rows = [(run, "B", i, code, None, None, None, day if gone else None, day) for run, i, code, day, gone in people]
    schema = ("code_module string, code_presentation string, id_student long, gender_ordinal int, education_ordinal int, "
              "age_ordinal int, disability_ordinal int, left int, last_day int")
    found = dropout.dropout_group_tests(spark.createDataFrame(rows, schema)).collect()
    assert [r["code"] for r in found] == [0, 1] and {r["df"] for r in found} == {1}
    assert math.isclose(found[0]["chi2"], observed**2 / variance, rel_tol=1e-9)
    assert math.isclose(found[0]["p_value"], math.erfc(math.sqrt(observed**2 / variance / 2)), rel_tol=1e-9)


@pytest.mark.parametrize(("x", "df", "p"), [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (9.487729036781154, 4, 0.05),
                                            (11.344866730144373, 3, 0.01), (0.0, 3, 1.0), (0.0, 2, 1.0)])
def test_chi_square_tail(x, df, p):
    assert math.isclose(dropout.chi_square_tail(x, df), p, rel_tol=1e-9)


def test_assessment_difficulty_is_the_least_squares_fit(spark, scratch):
    rng = random.Random(1)
    rows = {(rng.choice(range(0, 9)), rng.randint(0, 30)) for _ in range(120)} | {(a, s) for a in (20, 21, 22) for s in range(100, 110) if (a + s) % 3}
    rows = [(a, s, rng.randint(0, 100)) for a, s in rows] + [(30, 500, 70), (0, 3, 55), (0, 3, 56), (99, 3, 50)]  # 99 isn't in the catalogue
    catalogue = spark.createDataFrame([(a,) for a in [*range(9), 20, 21, 22, 30, 31]], "id_assessment long")
    submissions = spark.createDataFrame(rows, "id_assessment long, id_student long, score int")
    eases = difficulty.assessment_difficulty(catalogue, submissions)
    found = {r["id_assessment"]: r for r in eases.collect()}
    rows = [r for r in rows if r[0] != 99]
    assert found.keys() == {a for a, *_ in rows}
    ids, students = sorted(found), sorted({s for _, s, _ in rows})
    design = np.zeros((len(rows), len(ids) + len(students)))
    for i, (a, s, _) in enumerate(rows):
        design[i, [ids.index(a), len(ids) + students.index(s)]] = 1
    score = np.array([r[2] for r in rows], float)
    best = design @ np.linalg.lstsq(design, score, rcond=None)[0]
    ability = {r["id_student"]: r["ability"] for r in difficulty.student_abilities(eases, submissions).collect()}
    assert np.allclose([found[a]["ease"] + ability[s] for a, s, _ in rows], best, atol=1e-6)
    for group in {r["group_id"] for r in found.values()}:
        some = [ability[s] for a, s, _ in rows if found[a]["group_id"] == group]
        assert abs(sum(some)) < 1e-6
    assert {found[a]["group_id"] for a in (20, 21, 22)} == {20} and found[30]["group_id"] == 30 and found[30]["ease"] == 70


def test_abilities_are_written(spark, data_dir, scratch):
    eases = jobs.assessment_difficulty(spark, data_dir, f"{scratch}/abilities")
    students = read_table(spark, f"{scratch}/abilities")
    assert students.agg(F.sum("n_submissions")).first()[0] == eases.agg(F.sum("n_submissions")).first()[0]
    assert students.count() == students.select("id_student").distinct().count()


def test_warnings_know_nothing_of_the_future(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    tables = Tables(spark, data_dir)
    scores = jobs.early_warning_scores(spark, data_dir, out_dir=f"{scratch}/model").toPandas()
    labels = jobs.model_feature_rows(spark, data_dir).groupBy(*ENROLMENT).agg(F.min("label").alias("label")).toPandas()
    joined = scores.merge(labels, on=ENROLMENT)
    assert len(joined) == len(scores) >= 50 and scores["risk"].between(0, 1).all()
    bad, good = (joined.loc[joined["label"] == label, "risk"].to_numpy() for label in (0, 1))
    assert (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2 > 0.6
    for _, run in scores.groupby(ENROLMENT[:2]):
        ordered = run.sort_values(["risk", "id_student"], ascending=[False, True])
        assert ordered["risk_rank"].tolist() == list(range(1, len(run) + 1))

    now = F.col("code_presentation") == "2025J"
    late = F.coalesce(F.col("date").try_cast("double") > 60, F.lit(False))
    changed = {
        "student_info_raw": tables.raw("student_info_raw").withColumn("final_result", F.when(now, "Fail").otherwise(F.col("final_result"))),
        "student_vle_raw": tables.raw("student_vle_raw").where(~F.coalesce(now, F.lit(False)) | ~late),
    }
    for name in RAW_SCHEMAS:
        changed.get(name, tables.raw(name)).write.parquet(f"{scratch}/changed/{name}.parquet")
    again = jobs.early_warning_scores(spark, f"{scratch}/changed").toPandas()
    assert_same_rows(again, scores)


def test_warnings_without_earlier_presentations(spark, scratch):
    info = ("AAA", "2024B", 7, "F", "R1", "A Level", None, "0-35", 0, 60, "N", "Pass")  # made up for the test
    rows = {name: [] for name in RAW_SCHEMAS} | {
        "student_info_raw": [info, info, (*info[:2], 5, *info[3:])],
        "student_vle_raw": [("AAA", "2024B", 7, 1, "3", "2", 0, datetime(2024, 3, 1))],
    }
    found = jobs.early_warning_scores(spark, write_raw_tables(spark, f"{scratch}/raw", rows), "2024B")
    assert sorted(map(tuple, found.collect())) == [("AAA", "2024B", 5, 0.5, 1), ("AAA", "2024B", 7, 0.5, 2)]
