"""Statistics, distributions and tests on small inputs with known answers and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from studyscope.operators import  inference


def _single(spark, values, name="v", dtype="double"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} {dtype}")


def test_anova_matches_the_closed_form(spark):
    rows = [("x", v) for v in (1, 2, 3)] + [("y", v) for v in (2, 3, 4)] + [("z", v) for v in (3, 4, 5)]
    rows.append((None, 100))
    r = inference.anova_oneway(spark.createDataFrame(rows, "g string, v int"), "g", "v").first()
    assert math.isclose(r["f"], 3.0) and (r["df_between"], r["df_within"]) == (2, 6)
    assert math.isclose(r["p"], (1 + 3.0 / 3) ** -3, rel_tol=1e-9)


def test_anova_is_null_without_variation(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2), ("y", 2)], "g string, v int")
    r = inference.anova_oneway(df, "g", "v").first()
    assert r["f"] is None and r["p"] is None and r["df_between"] == 1


def test_welch_matches_the_closed_form(spark):
    rows = [(1, 1.0), (1, 3.0), (0, 5.0), (0, 5.0), (0, 5.0), (None, 7.0)]
    r = inference.welch_ttest(spark.createDataFrame(rows, "d int, v double"), "d", 1, 0, "v").first()
    assert math.isclose(r["t"], -3.0) and math.isclose(r["df_welch"], 1.0) and r["df_pooled"] == 3
    assert math.isclose(r["p"], 1 - 2 * math.atan(3) / math.pi, rel_tol=1e-9)
    assert (r["n_a"], r["n_b"]) == (2, 3)


def test_report_lines_are_apa_style(spark):
    anova = spark.createDataFrame([(2488.825, 3, 32589, 0.0)], "f double, df_between int, df_within int, p double")
    welch = spark.createDataFrame(
        [(-6.125, 147.5, 32591, 9.41756353815642e-10, 10, 20)],
        "t double, df_welch double, df_pooled bigint, p double, n_a bigint, n_b bigint",
    )
    lines = [r["line"] for r in inference.test_report_lines(anova, welch).orderBy("line_no").collect()]
    assert lines == [
        f"ANOVA F(3, 32589) = {2488.825:.2f}, p = 0.0",
        f"T-Test t({147.5:.0f}) = {-6.125:.2f}, p = 9.41756353815642e-10",
    ]
