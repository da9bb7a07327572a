"""The whole analysis from one feature table.

The feature table is built once and written to the output folder; every later step reads that written
table, which cuts the lineage back to the raw click log (a lost executor never recomputes it) and lets
all steps share one scan-friendly Parquet copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators import describe, distributions, features, forest, inference, model
from studyscope.plans.tables import Tables
from studyscope.sources.sinks import publish_table, read_published, stored, write_single_csv
from studyscope.sources.sql import read_jdbc_query


def evaluate_success_model(split: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Fit the forest once on the training rows and return the confusion matrix on the test rows."""
    split = stored(split, "split")
    fitted = model.train_forest(split.where(~F.col("is_test")))
    if model_dir:
        forest.publish_forest(fitted, model_dir)
    predictions = model.predict_success(fitted, split.where(F.col("is_test")))
    return model.confusion_matrix(predictions)


def run_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every result of the analysis of the raw tables; one row per output with its row count."""
    return analyse_features(Tables(spark, data_dir).features(keep_run=True), out_dir)


def loaded_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of the clean tables that were published together in ``folder``."""
    info, clicks, scores = (read_published(spark, folder, t) for t in ("student_info", "student_vle", "student_assessment"))
    return features.student_features(info, clicks, scores, keep_run=True)


def database_features(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The same feature table from clean tables in a relational database, read by queries."""
    info, clicks, scores = (read_jdbc_query(spark, url, f"SELECT * FROM {t}", properties)
                            for t in ("student_info", "student_vle", "student_assessment"))
    return features.student_features(info, clicks, scores, keep_run=True)


def figures(summary: DataFrame, correlations: DataFrame, anova: DataFrame, welch: DataFrame) -> DataFrame:
    """Every statistic and test result as one row: ``report``, ``item`` and ``value``."""
    parts = [
        summary.select(F.lit("describe_metrics").alias("report"), F.explode(F.array(*[
            F.struct(F.concat(F.col("statistic"), F.lit(f"|{c}")).alias("item"), F.col(c).alias("value"))
            for c in describe.METRICS
        ])).alias("e")).select("report", "e.*"),
        correlations.select(
            F.lit("correlation_matrix").alias("report"), F.concat_ws("|", "x", "y").alias("item"), F.col("r").alias("value")
        ),
    ]
    for name, result in {"anova_clicks_by_result": anova, "welch_score_by_disability": welch}.items():
        items = [F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in result.columns]
        parts.append(result.select(F.lit(name).alias("report"), F.explode(F.array(*items)).alias("e")).select("report", "e.*"))
    return reduce(DataFrame.unionByName, parts)


def analyse_features(features_with_run: DataFrame, out_dir: str) -> DataFrame:
    """Write every result of the analysis of a feature table under ``out_dir``; one row per output."""
    spark, out = features_with_run.sparkSession, out_dir.rstrip("/")
    feats_with_run = spark.read.parquet(publish_table(features_with_run, f"{out}/features"))
    feats = feats_with_run.drop("code_module", "code_presentation")

    # Tables that others are made from are written first and read back.
    anova = inference.anova_oneway(feats, "final_result", "total_clicks")
    welch = inference.welch_ttest(feats, "disability_ordinal", 1, 0, "avg_score")
    first = {
        "describe_metrics": describe.describe_metrics(feats), "correlation_matrix": describe.correlation_matrix(feats),
        "anova_clicks_by_result": anova, "welch_score_by_disability": welch,
    }
    paths = {name: publish_table(df, f"{out}/{name}") for name, df in first.items()}
    summary, correlations, anova, welch = map(spark.read.parquet, paths.values())
    write_single_csv(summary, f"{out}/describe_metrics_csv")
    lines = inference.test_report_lines(anova, welch)
    inference.write_test_report(lines, f"{out}/test_report_txt")
    split = model.stratified_split(features.model_feature_rows(feats_with_run))

    results: dict[str, DataFrame] = {
        "figures": figures(summary, correlations, anova, welch),
        "cohort_sizes": describe.cohort_sizes(feats),
        "score_histogram": distributions.histogram(feats, F.col("avg_score")),
        "log_clicks_histogram": distributions.histogram(feats, distributions.log_clicks()),
        "score_density": distributions.kernel_density(feats, F.col("avg_score")),
        "log_clicks_density": distributions.kernel_density(feats, distributions.log_clicks()),
        "score_box_by_education": distributions.box_stats(feats, "education_ordinal", "avg_score"),
        "clicks_box_by_result": distributions.box_stats(feats, "final_result", "total_clicks"),
        "box_outlier_rows": distributions.box_outliers(
            feats, "education_ordinal", "avg_score", "score_by_education"
        ).unionByName(distributions.box_outliers(feats, "final_result", "total_clicks", "clicks_by_result")),
        "clicks_score_scatter": distributions.scatter_points(feats),
        "hypothesis_test_report": lines,
        "success_model_evaluation": evaluate_success_model(split, f"{out}/success_forest"),
    }
    paths |= {name: publish_table(df, f"{out}/{name}") for name, df in results.items()}
    written = [(name, spark.read.parquet(path).count(), path) for name, path in paths.items()]
    return spark.createDataFrame(written, "output string, rows bigint, path string")
