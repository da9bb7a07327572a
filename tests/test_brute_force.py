"""Jobs without a reference SQL statement, checked against brute-force NumPy over the same feature rows."""

from __future__ import annotations

import glob
import math

import numpy as np
import pytest

from studyscope import jobs


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return jobs.student_features(spark, sf001).toPandas()


def test_anova_matches_numpy(spark, sf001, feats):
    groups = [g["total_clicks"].to_numpy(float) for _, g in feats.dropna(subset=["final_result"]).groupby("final_result")]
    n, k = sum(len(g) for g in groups), len(groups)
    grand = np.concatenate(groups).mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    r = jobs.anova_clicks_by_result(spark, sf001).first()
    assert (r["df_between"], r["df_within"]) == (k - 1, n - k)
    assert math.isclose(r["f"], (ssb / (k - 1)) / (ssw / (n - k)), rel_tol=1e-9)
    assert 0 <= r["p"] < 1e-3


def test_welch_matches_numpy(spark, sf001, feats):
    a = feats.loc[feats["disability_ordinal"] == 1, "avg_score"].to_numpy(float)
    b = feats.loc[feats["disability_ordinal"] == 0, "avg_score"].to_numpy(float)
    ua, ub = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    r = jobs.welch_score_by_disability(spark, sf001).first()
    assert math.isclose(r["t"], (a.mean() - b.mean()) / math.sqrt(ua + ub), rel_tol=1e-9)
    assert math.isclose(r["df_welch"], (ua + ub) ** 2 / (ua**2 / (len(a) - 1) + ub**2 / (len(b) - 1)), rel_tol=1e-9)
    assert r["df_pooled"] == len(a) + len(b) - 2 and (r["n_a"], r["n_b"]) == (len(a), len(b))
    assert 0 < r["p"] <= 1


def test_report_lines_format_the_test_results(spark, sf001, scratch):
    anova = jobs.anova_clicks_by_result(spark, sf001).first()
    welch = jobs.welch_score_by_disability(spark, sf001).first()
    lines = [r["line"] for r in jobs.hypothesis_test_report(spark, sf001, f"{scratch}/report").orderBy("line_no").collect()]
    assert lines == [
        f"ANOVA F({anova['df_between']}, {anova['df_within']}) = {anova['f']:.2f}, p = {anova['p']!r}",
        f"T-Test t({welch['df_welch']:.0f}) = {welch['t']:.2f}, p = {welch['p']!r}",
    ]
    text = open(glob.glob(f"{scratch}/report/*/part-*")[0]).read().splitlines()
    assert len(text) == 3 and text[1:] == lines


@pytest.mark.parametrize("job,values", [
    ("score_histogram", lambda f: f["avg_score"].to_numpy(float)),
    ("log_clicks_histogram", lambda f: np.log10(f["total_clicks"].to_numpy(float) + 1)),
])
def test_histograms_match_numpy(spark, sf001, feats, job, values):
    v = values(feats)
    counts, edges = np.histogram(v, bins="auto")
    rows = getattr(jobs, job)(spark, sf001).orderBy("bin").collect()
    assert [r["n"] for r in rows] == counts.tolist()
    assert np.allclose([r["lo"] for r in rows], edges[:-1]) and np.allclose([r["hi"] for r in rows], edges[1:])
    assert math.isclose(sum(r["density"] * (r["hi"] - r["lo"]) for r in rows), 1.0)


def test_describe_metrics_file_holds_the_unrounded_rows(spark, sf001, scratch):
    rows = jobs.describe_metrics(spark, sf001, f"{scratch}/summary").collect()
    lines = open(glob.glob(f"{scratch}/summary/*/part-*.csv")[0]).read().splitlines()
    assert lines[0] == "statistic,total_clicks,avg_score" and len(lines) == 6
    assert {line.split(",")[0]: float(line.split(",")[1]) for line in lines[1:]} == {
        r["statistic"]: r["total_clicks"] for r in rows
    }
