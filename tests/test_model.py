"""Split exactness, partition independence, and the classifier's laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from studyscope import jobs
from studyscope.operators import forest, model
from studyscope.plans import analysis
from studyscope.sources.sinks import read_table


def test_train_quotas_follow_largest_remainder():
    assert model.train_quotas({0: 600, 1: 900}, 0.3) == {0: 420, 1: 630}
    q = model.train_quotas({0: 3, 1: 4}, 0.3)
    assert sum(q.values()) == 7 - math.ceil(0.3 * 7)


def test_split_is_exact_and_stratified(spark, sf001):
    split = jobs.stratified_split(spark, sf001).cache()
    n = split.count()
    test = split.where("is_test").count()
    assert test == math.ceil(0.3 * n)
    per_label = {r["label"]: (r["n"], r["t"]) for r in split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    quotas = model.train_quotas({k: v[0] for k, v in per_label.items()}, 0.3)
    assert all(per_label[k][0] - per_label[k][1] == quotas[k] for k in per_label)


def test_split_does_not_depend_on_partitioning(spark, sf001):
    rows = jobs.model_feature_rows(spark, sf001)
    a = model.stratified_split(rows.repartition(1)).where("is_test").select("id_student", "code_module", "code_presentation")
    b = model.stratified_split(rows.repartition(13)).where("is_test").select("id_student", "code_module", "code_presentation")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_identical_rows_share_a_hash_and_keep_counts(spark):
    # Made-up rows for the test: one enrolment repeated five times.
    rows = [("M", "2024B", 1, 0, 0, 0, 0, 10, 50.0, 1)] * 5 + [("M", "2024B", i, 0, 0, 0, 0, i, 1.0, i % 2) for i in range(2, 12)]
    df = spark.createDataFrame(
        rows,
        "code_module string, code_presentation string, id_student bigint, gender_ordinal int, education_ordinal int, "
        "age_ordinal int, disability_ordinal int, total_clicks bigint, avg_score double, label int",
    )
    split = model.stratified_split(df)
    assert split.count() == 15 and split.where("is_test").count() == math.ceil(0.3 * 15)


def test_forest_evaluation_beats_the_majority_class(spark, sf001):
    cells = {(r["actual"], r["predicted"]): r["n"] for r in jobs.success_model_evaluation(spark, sf001).collect()}
    split = jobs.stratified_split(spark, sf001)
    n_test = split.where("is_test").count()
    assert sum(cells.values()) == n_test and len(cells) == 4
    test_by_label = {r["label"]: r["c"] for r in split.where("is_test").groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    for actual in (0, 1):
        assert cells[(actual, 0)] + cells[(actual, 1)] == test_by_label.get(actual, 0)
    accuracy = (cells[(0, 0)] + cells[(1, 1)]) / n_test
    assert accuracy > max(test_by_label.values()) / n_test


def test_importances_are_a_distribution(spark, sf001, scratch):
    rows = jobs.train_success_forest(spark, sf001, f"{scratch}/forest").collect()
    assert len(rows) == 6 and all(r["importance"] >= 0 for r in rows)
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)
    predictions = jobs.predict_success(spark, sf001, f"{scratch}/forest")
    assert predictions.count() == jobs.stratified_split(spark, sf001).where("is_test").count()
    assert predictions.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_bucket_digits_grow_with_the_row_count():
    assert [model.bucket_digits(n) for n in (0, 5_000, 100_000, 2_000_000, 10**9, 10**13)] == [1, 1, 1, 2, 4, 5]


def test_a_forest_is_grown_in_bounded_parts(spark):
    # Made-up points: the label depends on both features, apart from one row in eleven.
    places = [(i, i % 40, i // 40 % 40) for i in range(4800)]
    rows = [(a, b, int(((a > 12) != (b > 25)) != (i % 11 == 0))) for i, a, b in places]
    table = spark.createDataFrame(rows, "a int, b int, label int")
    fitted = forest.grow_forest(table, ["a", "b"], "label", trees=7, seed=1, max_depth=12, part_rows=500)
    parts = forest.with_parts(table, forest.read_tops(fitted), ["a", "b"]).groupBy("tree", "part").count()
    assert parts.count() == fitted.where("part >= 0").count() > 7 * 8
    assert parts.agg(F.max("count")).first()[0] < 700  # 500 rows of a bootstrap sample
    scored = forest.forest_chances(fitted, table, ["a", "b"])
    assert scored.count() == 4800
    assert scored.where((F.col("probability") > 0.5) == (F.col("label") == 1)).count() > 4200


def test_no_file_of_a_forest_holds_many_parts(spark, scratch):
    # Made-up points with labels that follow no rule, so that the trees have many parts.
    rows = spark.range(0, 3000, 1, 1).selectExpr("id as a", "id * 37 % 101 as b", "cast(crc32(cast(id as string)) % 2 as int) as label")
    fitted = forest.grow_forest(rows, ["a", "b"], "label", trees=9, seed=1, max_depth=8, part_rows=200)
    published = spark.read.parquet(forest.publish_forest(fitted, f"{scratch}/forest"))
    for table in (fitted, published):
        per_file = table.groupBy(F.input_file_name()).count()
        assert table.count() > 9 * 8 and per_file.agg(F.max("count")).first()[0] <= forest.ROWS_PER_FILE


def test_the_evaluation_keeps_its_forest_in_small_files(spark, scratch):
    columns = {name: "cast(0 as int)" for name in model.MODEL_FEATURES} | {"total_clicks": "id", "avg_score": "cast(id % 9 as double)"}
    split = spark.range(0, 200, 1, 1).selectExpr(
        "'M' as code_module", "'2024B' as code_presentation", "id as id_student", *[f"{e} as {c}" for c, e in columns.items()],
        "cast(id % 3 > 0 as int) as label", "id % 4 = 0 as is_test")
    assert analysis.evaluate_success_model(split, f"{scratch}/forest").agg(F.sum("n")).first()[0] == 50
    per_file = read_table(spark, f"{scratch}/forest").groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] <= forest.ROWS_PER_FILE


def test_predictions_broadcast_no_table_of_students(spark):
    rows = spark.range(0, 100).selectExpr("id as a", "id % 7 as b", "cast(id > 50 as int) as label")
    fitted = forest.grow_forest(rows, ["a", "b"], "label", trees=3, seed=1, max_depth=5)
    scored = forest.forest_chances(fitted, rows, ["a", "b"])
    assert scored.count() == 100
    scored.collect()
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()


def test_points_are_spread_over_tasks_before_each_tree_takes_them(spark):
    points = spark.range(0, 2 * forest.PLACED_POINTS + 1, 1, 1).select(F.col("id").cast("double").alias("a"))
    leaf = {"feature": [-1], "cut": [0.0], "child": [0]}
    placed = forest.with_parts(points, [leaf] * 3, ["a"])
    tasks = placed.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 3 and sum(task["count"] for task in tasks) == 3 * points.count()


def test_the_tops_of_trees_are_grown_once(spark):
    grown = spark.sparkContext.accumulator(0)

    def top(batches):
        for rows in batches:
            grown.add(len(rows))
            yield rows.assign(part=forest.TOP)

    tops = spark.range(0, 20, 1, 20).selectExpr("cast(19 - id as int) as tree").mapInPandas(top, "tree int, part int")
    assert [row["tree"] for row in forest.read_tops(tops)] == list(range(20)) and grown.value == 20
