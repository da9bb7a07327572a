"""Jobs on a few made-up rows, with expected values worked out by hand."""

from __future__ import annotations

import os

import pytest

from studyscope import jobs
from tests.rawdata import write_raw_tables

RUN = ("AAA", "2024B")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One run of 20 days, two resources, two assessments and three students, of whom one withdraws on day 9."""
    info = [(*RUN, i, "F", "North", "A Level", "20-30%", "0-35", 0, 60, "N", result)
            for i, result in ((1, "Pass"), (2, "Fail"), (3, "Withdrawn"))]
    clicks = [(1, 10, "-3", "4"), (1, 10, "0", "1"), (1, 11, "8", "5"), (1, 11, "8", "5"), (2, 10, "6", "2"), (2, 10, "?", "7"), (9, 11, "1", "1")]
    rows = {
        "courses_raw": [(*RUN, 20)],
        "vle_raw": [(10, *RUN, "homepage", None, None), (11, *RUN, "quiz", "1", "2.7")],
        "assessments_raw": [(100, *RUN, "TMA", "5", "25"), (101, *RUN, "Exam", None, "75")],
        "student_info_raw": info,
        "student_registration_raw": [(*RUN, 1, "-10", None), (*RUN, 2, "-5", None), (*RUN, 3, "?", "9")],
        "student_assessment_raw": [(100, 1, "5", 0, "80"), (101, 1, "15", 0, "60"), (100, 2, "7", 0, "n/a"), (100, 9, "1", 0, "50")],
        "student_vle_raw": [(*RUN, i, site, day, n, 1, None) for i, site, day, n in clicks],
    }
    return write_raw_tables(spark, str(tmp_path_factory.mktemp("worked")), rows)


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_course_grain_features(spark, folder):
    found = rows_of(jobs.course_grain_features(spark, folder), "id_student", "total_clicks", "n_submissions", "avg_score")
    assert found == [(1, 15, 2, 70.0), (2, 9, 1, 0.0), (3, 0, 0, 0.0)]


def test_weekly_clicks_and_top_sites(spark, folder):
    weekly = rows_of(jobs.weekly_enrolment_clicks(spark, folder), "id_student", "week", "clicks", "active_days", "n_sites")
    assert weekly == [(1, -1, 4, 1, 1), (1, 0, 1, 1, 1), (1, 1, 10, 1, 1), (2, 0, 9, 2, 1), (9, 0, 1, 1, 1)]
    assert rows_of(jobs.top_sites_per_course(spark, folder), "rank", "id_site", "clicks") == [(1, 10, 14), (2, 11, 11)]


def test_late_submissions_and_weighted_scores(spark, folder):
    late = rows_of(jobs.late_submissions(spark, folder), "id_assessment", "n_submissions", "n_late")
    assert late == [(100, 3, 1)]
    scores = rows_of(jobs.weighted_assessment_score(spark, folder), "id_student", "weight_total", "weighted_score")
    assert scores == [(1, 100.0, 65.0), (2, 25.0, 0.0), (9, 25.0, 50.0)]


def test_registrations_and_withdrawals(spark, folder):
    assert rows_of(jobs.registration_summary(spark, folder), "n_registrations", "n_withdrawn") == [(3, 1)]
    assert rows_of(jobs.withdrawal_timing(spark, folder), "week", "n_withdrawals") == [(1, 1)]


def test_data_quality_reports(spark, folder):
    report = {(t, c): v for t, c, *v in rows_of(jobs.coercion_report(spark, folder), "table", "column", "n_rows", "n_null", "n_sentinel", "n_truncated")}
    assert report["student_vle_raw", "date"] == [7, 0, 1, 0]
    assert report["vle_raw", "week_to"] == [2, 1, 0, 1]
    orphans = rows_of(jobs.orphan_student_facts(spark, folder), "id_student", "n_submissions", "n_click_rows", "clicks")
    assert orphans == [(9, 1, 1, 1)]
    repeats = {r["table"]: (r["n_rows"], r["n_distinct"], r["n_repeated"]) for r in jobs.repeated_raw_rows(spark, folder).collect()}
    assert repeats["student_vle_raw"] == (7, 6, 1)
    assert repeats["student_info_raw"] == (3, 3, 0)


def test_weekly_progress_and_resource_gap(spark, folder):
    panel = rows_of(jobs.weekly_progress_panel(spark, folder), "id_student", "week", "registered", "clicks", "idle_days", "n_submissions")
    assert panel == [
        (1, 0, True, 5, 6, 1), (1, 1, True, 15, 5, 1), (1, 2, True, 15, 12, 2),
        (2, 0, True, 9, 0, 0), (2, 1, True, 9, 7, 1), (2, 2, True, 9, 14, 1),
        (3, 0, True, 0, None, 0), (3, 1, False, 0, None, 0), (3, 2, False, 0, None, 0),
    ]
    gap = rows_of(jobs.resource_success_gap(spark, folder), "id_site", "n_users", "n_others", "success_users", "success_others", "gap")
    assert gap == [(10, 2, 1, 0.5, 0.0, 0.5), (11, 1, 2, 1.0, 0.0, 1.0)]
