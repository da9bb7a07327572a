"""Approximate aggregates within their stated bounds, a hot key, and the plan shapes the jobs rely on."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from studyscope import jobs
from studyscope.operators.cleaning import clean_student_vle
from studyscope.operators.features import student_features
from studyscope.plans import quarantine
from studyscope.plans.tables import Tables
from studyscope.schemas import RAW_SCHEMAS
from tests.conftest import assert_same_rows, duck
from tests.rawdata import clean_raw_rows, write_raw_tables


def _ranks_ok(sorted_values: np.ndarray, value: int, p: float) -> bool:
    """True when some rank (from 1) that ``value`` holds lies within max(1, 0.001 n) of p n."""
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, value, side="left") + 1
    hi = np.searchsorted(sorted_values, value, side="right")
    if lo > hi:
        return False
    target, slack = p * n, max(1.0, 0.001 * n)
    return hi >= target - slack and lo <= target + slack


def test_approx_quantiles_are_within_rank_bounds(spark, sf001):
    values = np.sort(np.array([r[0] for r in jobs.student_features(spark, sf001).select("total_clicks").collect()]))
    rows = jobs.approx_click_quantiles(spark, sf001).orderBy("p").collect()
    assert [r["p"] for r in rows] == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    assert all(_ranks_ok(values, r["total_clicks"], r["p"]) for r in rows)
    assert [r["total_clicks"] for r in rows] == sorted(r["total_clicks"] for r in rows)


def test_approx_quartiles_by_result_are_within_rank_bounds(spark, sf001):
    feats = jobs.student_features(spark, sf001).where(F.col("final_result").isNotNull())
    groups = {}
    for r in feats.select("final_result", "total_clicks").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_median_clicks_by_result(spark, sf001).collect():
        values = np.sort(np.array(groups[r["final_result"]]))
        assert r["n"] == len(values) and r["q1"] <= r["median"] <= r["q3"]
        assert all(_ranks_ok(values, r[c], p) for c, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))


def test_approx_distinct_students_are_within_five_percent(spark, sf001):
    clicks = clean_student_vle(Tables(spark, sf001).raw("student_vle_raw"))
    exact = {
        r["id_site"]: (r["d"], r["rows"], r["clicks"])
        for r in clicks.groupBy("id_site").agg(
            F.countDistinct("id_student").alias("d"), F.count(F.lit(1)).alias("rows"), F.sum("sum_click").alias("clicks")
        ).collect()
    }
    got = jobs.approx_distinct_students_per_site(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        d, rows, total = exact[r["id_site"]]
        assert abs(r["n_students"] - d) <= 0.05 * d and 1 <= r["n_students"] <= rows and r["clicks"] == total


def test_a_student_with_a_third_of_all_clicks_is_summed_exactly(spark, scratch):
    rows = clean_raw_rows()
    t0 = datetime(2024, 3, 1)
    # Made-up hot student: as many click rows as everyone else together, twice over.
    hot = [("AAA", "2024B", 200, 1 + i % 2, str(i % 30), str(1 + i % 5), 3, t0) for i in range(3000)]
    rows["student_vle_raw"] = rows["student_vle_raw"] * 500 + hot
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    con = duck(raw)
    from studyscope.operators.features import STUDENT_FEATURES_SQL

    assert_same_rows(jobs.student_features(spark, raw).toPandas(), con.execute(STUDENT_FEATURES_SQL).df())
    totals = {r["id_student"]: r["total_clicks"] for r in jobs.total_clicks_per_student(spark, raw).collect()}
    assert totals[200] == 500 * 3 + sum(1 + i % 5 for i in range(3000))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_prunes_columns_and_aggregates_before_the_shuffle(spark, sf001):
    tables = Tables(spark, sf001)
    plan = _plan(student_features(tables.student_info, tables.click_rows(), tables.student_assessment))
    click_scan = [line for line in plan.splitlines() if "student_vle_raw" in line][0]
    assert "load_batch" not in click_scan and "loaded_at" not in click_scan and "date" not in click_scan
    assert "isnotnull(id_student" in click_scan.lower()
    assert "partial_sum" in plan


def test_a_reload_checks_clicks_once_and_deals_them_out_before_they_are_grouped(spark, scratch):
    tables = Tables(spark, write_raw_tables(spark, f"{scratch}/raw", clean_raw_rows()))
    clicks, _ = quarantine.sort_out(tables.raw("student_vle_raw"), "student_vle", {"vle": tables.vle})
    after, *before = _plan(clicks).split("Exchange ")
    assert "Aggregate" in after and not any("Aggregate" in part for part in before)
    assert "student_vle_raw" not in _plan(clicks)


def test_catalogue_joins_are_broadcast_after_their_size_check(spark, sf001):
    plan = _plan(jobs.clicks_by_activity_type(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_split_has_no_window_over_all_rows(spark, sf001):
    plan = _plan(jobs.stratified_split(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_b" in line for line in windows)


def test_declared_schema_matches_by_name(spark, scratch):
    # Made-up rows for the test, written with the columns in reverse order.
    schema = RAW_SCHEMAS["courses_raw"]
    df = spark.createDataFrame([("AAA", "2024B", 260)], schema).select(*reversed(schema.names))
    df.write.parquet(f"{scratch}/courses_raw.parquet")
    got = Tables(spark, scratch).courses.collect()
    assert [tuple(r) for r in got] == [("AAA", "2024B", 260)]
