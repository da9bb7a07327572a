"""Tables that jobs keep for one another: the features of unchanged raw files, and the merged click table."""

from __future__ import annotations

from studyscope import jobs
from studyscope.plans.tables import Tables
from tests.rawdata import clean_raw_rows, write_raw_tables


def test_features_are_built_once_and_anew_when_a_raw_file_changes(spark, scratch):
    folder = write_raw_tables(spark, f"{scratch}/raw", clean_raw_rows())
    first = jobs.student_features(spark, folder)
    assert Tables(spark, folder).features(keep_run=True).inputFiles() == first.inputFiles()
    info = spark.read.parquet(f"{folder}/student_info_raw.parquet").limit(1).collect()
    spark.createDataFrame(info, Tables(spark, folder).raw("student_info_raw").schema).write.mode("append").parquet(
        f"{folder}/student_info_raw.parquet")
    assert jobs.student_features(spark, folder).count() == first.count() + 1
