"""Results follow the data alone: replaced inputs, cluster layouts, number ranges, interrupted loads, quarantine."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from studyscope import jobs
from studyscope.functions.coerce import coerce_int
from studyscope.operators import cleaning, model
from studyscope.plans import analysis, etl
from studyscope.schemas import LOAD_ORDER
from studyscope.sources import sinks
from tests.rawdata import clean_raw_rows, write_raw_tables


def test_features_follow_a_replaced_input_file(spark, scratch):
    folders = [write_raw_tables(spark, f"{scratch}/{i}", clean_raw_rows()) for i in range(2)]
    before = jobs.student_features(spark, folders[0]).count()
    jobs.score_density(spark, folders[0]).collect()
    other = spark.read.parquet(f"{folders[1]}/student_info_raw.parquet")
    other.union(other.withColumn("id_student", F.col("id_student") + 1000)).write.mode("overwrite").parquet(
        f"{folders[0]}/student_info_raw.parquet"
    )
    spark.catalog.refreshByPath(folders[0])
    assert jobs.student_features(spark, folders[0]).count() == 2 * before > 0


def test_the_forest_depends_on_its_rows_alone(spark):
    rows = [("M", "2024B", i, i % 2, i % 5, i % 3, 0, i * 37 % 1000, float(i * 13 % 100), int(i * 13 % 100 > 50)) for i in range(400)]
    table = spark.createDataFrame(
        rows, "code_module string, code_presentation string, id_student bigint, gender_ordinal int, education_ordinal int, "
        "age_ordinal int, disability_ordinal int, total_clicks bigint, avg_score double, label int")
    layouts = [table.repartition(1), table.repartition(11).orderBy(F.desc("id_student"))]
    trees = [model.train_forest(t, trees=5, max_depth=4).orderBy("tree", "part").collect() for t in layouts]
    assert trees[0] == trees[1]
    assert 100 < model.training_layout(table, max_rows=200).count() < 300


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_out_of_range_stop_a_load(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        fine = spark.createDataFrame([("2147483647.9",), ("x",), (None,)], "v string")
        assert [r[0] for r in fine.select(coerce_int("v", 7)).collect()] == [2147483647, 7, 7]
        with pytest.raises(PySparkException):
            spark.createDataFrame([("3000000000",)], "v string").select(coerce_int("v", 7)).collect()
        clicks = "code_module string, code_presentation string, id_student bigint, id_site bigint, date string, sum_click string"
        incomplete = spark.createDataFrame([("M", None, 1, 1, "1", "3000000000")], clicks)
        with pytest.raises(PySparkException):
            cleaning.clean_click_rows(incomplete).collect()
        assert cleaning.clean_click_rows(incomplete, strict=False).count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_readers_keep_the_old_tables_until_all_new_ones_are_there(spark, scratch, monkeypatch):
    raw = write_raw_tables(spark, f"{scratch}/raw", clean_raw_rows())
    etl.run_etl(spark, raw, f"{scratch}/clean")
    path = sinks.published_path(spark, f"{scratch}/clean")
    frame, written = type(spark.range(1)), []
    write = frame.write

    class Stops:
        def __init__(self, df):
            self.df = df

        def parquet(self, folder, *args, **kwargs):
            written.append(folder)
            if "/clean/versions/" in folder and folder.endswith("student_info"):
                raise RuntimeError("stopped between two tables")
            return write.fget(self.df).parquet(folder, *args, **kwargs)

        def __getattr__(self, name):
            return getattr(write.fget(self.df), name)

    monkeypatch.setattr(frame, "write", property(Stops))
    with pytest.raises(RuntimeError):
        etl.run_etl(spark, raw, f"{scratch}/clean")
    monkeypatch.undo()
    assert any("/clean/versions/" in folder for folder in written)
    assert sinks.published_path(spark, f"{scratch}/clean") == path
    assert all(sinks.read_published(spark, f"{scratch}/clean", t).count() for t in LOAD_ORDER)


def test_database_tables_are_emptied_by_deletion_children_first():
    log = []

    class Connection:
        def createStatement(self):
            return self

        def executeUpdate(self, sql):
            log.append(sql)

        def commit(self):
            log.append("commit")

        def close(self):
            log.append("close")

    sinks.empty_jdbc_tables(Connection(), list(reversed(LOAD_ORDER)))
    assert log[-2:] == ["commit", "close"]
    tables = [sql.removeprefix("DELETE FROM ") for sql in log[:-2]]
    assert tables == list(reversed(LOAD_ORDER))
    assert tables.index("student_vle") < tables.index("vle") and tables.index("student_info") < tables.index("courses")


def test_quarantine_keeps_every_rejected_row_and_the_rest_is_valid(spark, scratch):
    rows = clean_raw_rows()
    rows["courses_raw"] += [rows["courses_raw"][0], ("TOOLONGMODULE", "2024B", 260)]
    rows["assessments_raw"] += [(901, "AAA", "2024B", "TMA", "1", "1000"), (902, "ZZZ", "2024B", "TMA", "1", "5")]
    raw = write_raw_tables(spark, f"{scratch}/raw", rows)
    found = {r["table"]: r for r in jobs.reload_with_quarantine(spark, raw, f"{scratch}/valid").collect()}
    assert (found["courses"]["n_repeat"], found["courses"]["n_bad_value"]) == (1, 1)
    assert (found["assessments"]["n_bad_value"], found["assessments"]["n_orphan"]) == (1, 1)
    reasons = ["n_bad_value", "n_null_key", "n_repeat", "n_conflict", "n_orphan"]
    for table, r in found.items():
        assert table == "student_vle" or r["n_input"] - sum(r[c] for c in reasons) == r["n_loaded"]
    kept = sinks.read_published(spark, f"{scratch}/valid", "quarantine")
    assert kept.agg(F.sum("copies")).first()[0] == sum(r[c] for r in found.values() for c in reasons)


def test_features_of_loaded_tables_equal_those_of_clean_raw_files(spark, scratch):
    raw = write_raw_tables(spark, f"{scratch}/raw", clean_raw_rows())
    etl.run_etl(spark, raw, f"{scratch}/clean")
    loaded = analysis.loaded_features(spark, f"{scratch}/clean").drop("code_module", "code_presentation")
    assert sorted(map(str, loaded.collect())) == sorted(map(str, jobs.student_features(spark, raw).collect()))


def test_analysis_outputs(spark, sf001, scratch):
    figures = jobs.analyse_loaded_tables(spark, sf001, f"{scratch}/loaded")
    assert figures.columns == ["report", "item", "value"]
    assert figures.select("report", "item").distinct().count() == figures.count() == 69
    outputs = {r["output"]: r["rows"] for r in jobs.run_analysis(spark, sf001, f"{scratch}/analysis").collect()}
    assert outputs["correlation_matrix"] == 49 and outputs["success_model_evaluation"] == 4 and outputs["score_density"] == 200
