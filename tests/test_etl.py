"""Full reload: checks before writes, whole-table replacement, reruns, planted violations and CSV input."""

from __future__ import annotations

import os

from studyscope import jobs
from studyscope.plans import etl
from studyscope.schemas import LOAD_ORDER
from studyscope.sources.raw import read_raw_csv
from studyscope.sources.sinks import read_published
from tests.rawdata import clean_raw_rows, write_raw_tables


def _tables(spark, target):
    return {t: read_published(spark, target, t) for t in LOAD_ORDER}


def test_clean_input_is_written_and_a_rerun_is_identical(spark, scratch):
    raw = write_raw_tables(spark, f"{scratch}/raw", clean_raw_rows())
    summary = {r["table"]: r for r in etl.run_etl(spark, raw, f"{scratch}/clean").collect()}
    assert all(r["written"] and r["violations"] == 0 for r in summary.values())
    assert summary["student_vle"]["rows"] == 4
    first = {t: sorted(map(tuple, df.collect())) for t, df in _tables(spark, f"{scratch}/clean").items()}
    etl.run_etl(spark, raw, f"{scratch}/clean")
    second = {t: sorted(map(tuple, df.collect())) for t, df in _tables(spark, f"{scratch}/clean").items()}
    assert first == second
    clicks = dict(((r[0], r[2], r[3], r[4]), r[5]) for r in first["student_vle"])
    assert clicks[("AAA", 100, 1, -3)] == 4 and clicks[("AAA", 100, 2, 0)] == 1


def test_any_violation_blocks_every_write(spark, scratch):
    rows = clean_raw_rows()
    rows["courses_raw"].append(("AAA", "2024B", 260))  # a repeated key
    rows["assessments_raw"].append((13, "TOOLONGMODULE", "2024B", "TMA", "1", "1000"))
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    summary = {r["table"]: r for r in etl.run_etl(spark, raw, f"{scratch}/clean").collect()}
    assert not any(r["written"] for r in summary.values())
    assert summary["courses"]["violations"] == 2
    assert summary["assessments"]["violations"] == 3  # module too long, weight too large, orphan run


def test_planted_violations_are_listed(spark, scratch):
    rows = clean_raw_rows()
    rows["student_assessment_raw"].append((99, 100, "1", 0, "50"))  # unknown assessment
    rows["student_assessment_raw"].append((10, 999, "1", 0, "50"))  # unknown student: not a declared reference
    rows["assessments_raw"].append((14, "AAA", "2024B", "TMA", "1", "1000"))
    rows["courses_raw"].append(("ABCDEFGHIJK", "2024B", 1))
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    orphans = {(r["child"], r["key"]): r["n"] for r in jobs.foreign_key_orphans(spark, raw).collect()}
    assert orphans == {("student_assessment", "99"): 1}
    domains = {(r["table"], r["column"]): r["n_bad"] for r in jobs.column_domain_violations(spark, raw).collect()}
    assert domains == {("assessments", "weight"): 1, ("courses", "code_module"): 1}
    keys = {(r["table"], r["key"]): r["n"] for r in jobs.primary_key_violations(spark, raw).collect()}
    assert keys == {}


def test_load_assessments_refuses_weights_that_do_not_fit(spark, scratch):
    rows = clean_raw_rows()
    rows["assessments_raw"].append((14, "AAA", "2024B", "TMA", "1", "1000"))
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    result = {r["id_assessment"]: r["weight"] for r in jobs.load_assessments(spark, raw, f"{scratch}/assessments").collect()}
    assert result[14] is None and str(result[10]) == "12.50" and str(result[12]) == "0.00"
    assert not os.path.exists(f"{scratch}/assessments")


def test_csv_input_reads_quotes_and_missing_tokens(spark, scratch):
    path = f"{scratch}/courses_raw.csv"
    # Made-up CSV text for the test: a quoted field with doubled quotes, a missing-value token.
    with open(path, "w", encoding="utf-8") as f:
        f.write('code_presentation,code_module,module_presentation_length\n')
        f.write('"x ""q"", y",AAA,NA\n')
        f.write('2024B,BBB,250\n')
    rows = sorted(read_raw_csv(spark, path, "courses_raw").collect(), key=lambda r: r["code_module"])
    assert [tuple(r) for r in rows] == [("AAA", 'x "q", y', None), ("BBB", "2024B", 250)]


def test_given_tables_fail_their_checks_and_write_nothing(spark, sf001, scratch):
    rows = jobs.run_etl(spark, sf001, f"{scratch}/clean").collect()
    assert len(rows) == 7 and not any(r["written"] for r in rows)
    export = {r["table"]: r["rows_written"] for r in jobs.export_tables_to_database(spark, sf001).collect()}
    assert set(export) == set(LOAD_ORDER) and set(export.values()) == {0}


def test_sql_query_source_and_append_sink(spark, scratch):
    from studyscope.sources.sinks import append_table
    from studyscope.sources.sql import scan_sql_query

    # Made-up rows for the test.
    courses = spark.createDataFrame([("AAA", "2024B", 260), ("BBB", "2024J", 250)], "code_module string, code_presentation string, module_presentation_length int")
    got = scan_sql_query(spark, "SELECT code_module FROM {c} WHERE module_presentation_length > 255", {"c": courses})
    assert [r[0] for r in got.collect()] == ["AAA"]
    append_table(courses, f"{scratch}/t")
    append_table(courses, f"{scratch}/t", max_rows_per_file=1)
    assert spark.read.parquet(f"{scratch}/t").count() == 4


def test_reload_from_csv_equals_reload_from_parquet(spark, scratch):
    rows = clean_raw_rows()
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    for name in rows:
        spark.read.parquet(f"{raw}/{name}.parquet").write.option("header", True).csv(f"{scratch}/csv/{name}.csv")
    etl.run_etl(spark, raw, f"{scratch}/from_parquet")
    summary = etl.run_etl(spark, f"{scratch}/csv", f"{scratch}/from_csv", source_format="csv").collect()
    assert all(r["written"] for r in summary)
    for table in LOAD_ORDER:
        a = read_published(spark, f"{scratch}/from_parquet", table)
        b = read_published(spark, f"{scratch}/from_csv", table)
        assert a.schema == b.schema and sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())), table


def test_click_domain_violations_count_rows_the_load_drops(spark, scratch):
    rows = clean_raw_rows()
    t0 = rows["student_vle_raw"][0][-1]
    rows["student_vle_raw"] += [
        ("AAAAAAAAAAAA", "2024B", None, 1, "1", "1", 3, t0),  # too long, and dropped for its null student
        ("AAA", "2024B", 100, 1, "1", "3000000000", 3, t0),  # clicks outside the int range
    ]
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    domains = {(r["table"], r["column"]): r["n_bad"] for r in jobs.column_domain_violations(spark, raw).collect()}
    assert domains == {("student_vle", "code_module"): 1, ("student_vle", "sum_click"): 1}
    summary = {r["table"]: r for r in etl.run_etl(spark, raw, f"{scratch}/clean").collect()}
    assert summary["student_vle"]["violations"] == 2 and not summary["student_vle"]["written"]
    assert summary["student_vle"]["rows"] == 5


def test_reload_counts_equal_the_standalone_checks(spark, sf001, scratch):
    expected = {}
    for r in jobs.primary_key_violations(spark, sf001).collect():
        expected[r["table"]] = expected.get(r["table"], 0) + r["n"]
    for r in jobs.foreign_key_orphans(spark, sf001).collect():
        expected[r["child"]] = expected.get(r["child"], 0) + r["n"]
    for r in jobs.column_domain_violations(spark, sf001).collect():
        expected[r["table"]] = expected.get(r["table"], 0) + r["n_bad"]
    summary = {r["table"]: r for r in jobs.run_etl(spark, sf001, f"{scratch}/clean").collect()}
    assert {t: r["violations"] for t, r in summary.items() if r["violations"]} == expected
    assert summary["student_vle"]["rows"] == jobs.load_student_vle(spark, sf001).count()
