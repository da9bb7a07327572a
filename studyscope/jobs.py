"""Runnable jobs: each reads the raw tables of one input folder and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write files (clean tables, CSV and text reports,
models) put them in ``out_dir`` when given, else in a fresh folder under the shared checkpoint folder.
The jobs only compose the operators of :mod:`studyscope.operators`; all heavy work runs on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators import (
    approx,
    assessments,
    cleaning,
    cohorts,
    describe,
    difficulty,
    distributions,
    dropout,
    engagement,
    features,
    forest,
    inference,
    model,
    peers,
    progress,
    quality,
    warning,
)
from studyscope.operators.joins import join_small
from studyscope.plans import analysis, etl, quarantine
from studyscope.plans.tables import Tables
from studyscope.schemas import RAW_SCHEMAS
from studyscope.session import new_work_folder
from studyscope.sources.sinks import SUBMISSION_BATCH_ROWS, publish_table, read_table, stored, write_single_csv


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_folder(spark, label)


def _load(spark: SparkSession, df: DataFrame, out_dir: str | None, table: str, max_rows_per_file: int = 0) -> DataFrame:
    """Replace a clean table with ``df`` (by publishing a new version) and return what was written."""
    return spark.read.parquet(publish_table(df, _out(spark, out_dir, table), max_rows_per_file))


# Loads of the clean tables ------------------------------------------------------------------------


def load_courses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Course runs loaded unchanged (repeats kept) into the course table."""
    return _load(spark, Tables(spark, data_dir).courses, out_dir, "courses")


def load_vle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resource catalogue with unreadable planned weeks as -1."""
    return _load(spark, Tables(spark, data_dir).vle, out_dir, "vle")


def load_student_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrolments with the cleaned deprivation band and five ordinal codes."""
    return _load(spark, Tables(spark, data_dir).student_info, out_dir, "student_info")


def load_student_registration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registrations with sentinel days 0 (registration) and 9999 (never withdrew)."""
    return _load(spark, Tables(spark, data_dir).student_registration, out_dir, "student_registration")


def load_assessments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assessment catalogue with the due day renamed.

    A readable weight that does not fit ``decimal(5,2)`` is null in the returned rows and blocks the write:
    the table is then returned without being written.
    """
    tables = Tables(spark, data_dir)
    clean = tables.assessments
    if not clean.where(F.col("weight").isNull()).isEmpty():  # unreadable weights are 0, so null means too large
        return clean
    return _load(spark, clean, out_dir, "assessments")


def load_student_assessment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submissions with sentinel 0 for unreadable scores and days, written in 50,000-row files."""
    return _load(spark, Tables(spark, data_dir).student_assessment, out_dir, "student_assessment", SUBMISSION_BATCH_ROWS)


def load_student_vle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidated click table; the raw log is read in bounded input splits."""
    return _load(spark, Tables(spark, data_dir).student_vle, out_dir, "student_vle")


def run_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full reload of all seven tables, written only when every check passes."""
    return etl.run_etl(spark, data_dir, _out(spark, out_dir, "clean-tables"))


def reload_with_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full reload that publishes all valid rows and keeps the others in quarantine, with their reasons."""
    return quarantine.reload_with_quarantine(spark, data_dir, _out(spark, out_dir, "valid-tables"))


def export_tables_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked load into the database named by the session settings ``studyscope.jdbc.url``/``.user``/``.password``."""
    url = spark.conf.get("studyscope.jdbc.url", None)
    props = {
        k: v
        for k, v in (
            ("user", spark.conf.get("studyscope.jdbc.user", None)),
            ("password", spark.conf.get("studyscope.jdbc.password", None)),
            ("driver", spark.conf.get("studyscope.jdbc.driver", None)),
        )
        if v
    }
    return etl.export_tables_to_database(spark, data_dir, url, props)


# Features and per-student measures ----------------------------------------------------------------


def student_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment: ordinals, outcome, the student's total clicks and mean score."""
    return Tables(spark, data_dir).features()


def total_clicks_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks per student over every run, resource and day."""
    return features.total_clicks_per_student(Tables(spark, data_dir).click_rows())


def avg_score_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean submission score per student, four decimals."""
    return features.avg_score_per_student(Tables(spark, data_dir).student_assessment)


def course_grain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment, clicks and scores counted within the enrolment's own run."""
    return Tables(spark, data_dir).course_features()


def model_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier rows: six features with missing codes as -1 and the success label."""
    return features.model_feature_rows(Tables(spark, data_dir).features(keep_run=True))


# Statistics -------------------------------------------------------------------------------------


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per outcome label."""
    return describe.cohort_sizes(Tables(spark, data_dir).student_info)


def describe_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five summary statistics of clicks and score; also saved as one CSV file."""
    summary = describe.describe_metrics(Tables(spark, data_dir).features())
    result = spark.createDataFrame(summary.collect(), summary.schema)
    write_single_csv(result, _out(spark, out_dir, "describe-metrics"))
    return result


def describe_metrics_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five summary statistics of clicks and score per outcome label."""
    return describe.describe_metrics(Tables(spark, data_dir).features(), group_cols=["final_result"])


def describe_metrics_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five summary statistics of within-run clicks and score per course run."""
    return describe.describe_metrics(
        Tables(spark, data_dir).course_features(), group_cols=["code_module", "code_presentation"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the ordinals, both measures and the outcome code."""
    return describe.correlation_matrix(Tables(spark, data_dir).features())


def anova_clicks_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of total clicks across outcome labels."""
    return inference.anova_oneway(Tables(spark, data_dir).features(), "final_result", "total_clicks")


def welch_score_by_disability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of mean score, disability 1 against 0."""
    return inference.welch_ttest(Tables(spark, data_dir).features(), "disability_ordinal", 1, 0, "avg_score")


def hypothesis_test_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both tests as APA-style lines; also saved with a title line as one text file."""
    feats = Tables(spark, data_dir).features()
    lines = inference.test_report_lines(
        inference.anova_oneway(feats, "final_result", "total_clicks"),
        inference.welch_ttest(feats, "disability_ordinal", 1, 0, "avg_score"),
    )
    lines = spark.createDataFrame(lines.collect(), lines.schema)
    inference.write_test_report(lines, _out(spark, out_dir, "test-report"))
    return lines


# Distributions ------------------------------------------------------------------------------------


def score_histogram(spark: SparkSession, data_dir: str, bins: int | None = None) -> DataFrame:
    """Density histogram of mean score with automatic equal-width bins."""
    return distributions.histogram(Tables(spark, data_dir).features(), F.col("avg_score"), bins)


def log_clicks_histogram(spark: SparkSession, data_dir: str, bins: int | None = None) -> DataFrame:
    """Density histogram of log10(total clicks + 1)."""
    return distributions.histogram(Tables(spark, data_dir).features(), distributions.log_clicks(), bins)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of mean score at 200 points."""
    return distributions.kernel_density(Tables(spark, data_dir).features(), F.col("avg_score"))


def log_clicks_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log10(total clicks + 1) at 200 points."""
    return distributions.kernel_density(Tables(spark, data_dir).features(), distributions.log_clicks())


def score_box_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of mean score per education code."""
    return distributions.box_stats(Tables(spark, data_dir).features(), "education_ordinal", "avg_score")


def clicks_box_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of raw total clicks per outcome label."""
    return distributions.box_stats(Tables(spark, data_dir).features(), "final_result", "total_clicks")


def box_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier points of both box-plot summaries."""
    feats = Tables(spark, data_dir).features()
    return distributions.box_outliers(feats, "education_ordinal", "avg_score", "score_by_education").unionByName(
        distributions.box_outliers(feats, "final_result", "total_clicks", "clicks_by_result")
    )


def clicks_score_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (outcome, clicks, score) points with multiplicity for a log-click scatter plot."""
    return distributions.scatter_points(Tables(spark, data_dir).features())


# Classifier ---------------------------------------------------------------------------------------


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.stratified_split(features.model_feature_rows(Tables(spark, data_dir).features(keep_run=True)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 70/30 split of the classifier rows by label."""
    return _split(spark, data_dir).select("code_module", "code_presentation", "id_student", "label", "is_test")


def train_success_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the 100-tree forest on the training rows, save it, and report feature importances.

    Without ``out_dir`` the model goes where :func:`predict_success` looks for it.
    """
    train = stored(_split(spark, data_dir), "split").where(~F.col("is_test"))
    fitted = model.train_forest(train)
    forest.publish_forest(fitted, out_dir or model.default_folder(train))
    return model.feature_importances(fitted)


def predict_success(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions of the saved forest for every held-out row.

    The model is the latest in ``model_dir``, else the one that :func:`train_success_forest` has saved for the same
    training rows. Only if there is none yet, it is fitted and saved first.
    """
    split = stored(_split(spark, data_dir), "split")
    train = split.where(~F.col("is_test"))
    folder = model_dir or model.default_folder(train)
    if not model_dir and not model.has_model(spark, folder):
        forest.publish_forest(model.train_forest(train), folder)
    return model.predict_success(read_table(spark, folder), split.where(F.col("is_test")))


def success_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the forest, fitted once, on the held-out 30%."""
    return analysis.evaluate_success_model(_split(spark, data_dir))


# Data quality -------------------------------------------------------------------------------------


def _clean_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {t: tables.clean(t) for t in cleaning.CLEANERS}


def _raw_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {name: tables.raw(name) for name in RAW_SCHEMAS}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate or partly-null key values per clean table; the consolidated clicks are unique by construction."""
    return quality.primary_key_violations(_clean_all(spark, data_dir), unique_by_construction={"student_vle"})


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key values with no parent row.

    Only click rows whose resource is missing from the catalogue can be orphans, so the anti join runs
    on the cleaned rows (catalogue broadcast after a size check) and only those rows are consolidated,
    instead of consolidating the whole click log first. The counts are the same.
    """
    tables = Tables(spark, data_dir)
    clean = _clean_all(spark, data_dir)
    sites = tables.vle.select("id_site").distinct()
    clean["student_vle"] = cleaning.consolidate_clicks(join_small(tables.click_rows(), sites, "id_site", "left_anti"))
    return quality.foreign_key_orphans(clean)


def column_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that do not fit the declared clean column types."""
    return quality.column_domain_violations(_raw_all(spark, data_dir))


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, unreadable and truncated inputs per coerced numeric column."""
    return quality.coercion_report(_raw_all(spark, data_dir))


def unmapped_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment labels outside their codebooks."""
    return quality.unmapped_category_labels(Tables(spark, data_dir).raw("student_info_raw"))


def dropped_click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click rows dropped for an incomplete key."""
    return cleaning.dropped_click_rows(Tables(spark, data_dir).raw("student_vle_raw"))


def orphan_student_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions and clicks of students without an enrolment row.

    The orphan ids are found from distinct student ids first; only their click rows are consolidated.
    """
    tables = Tables(spark, data_dir)
    enrolled = tables.raw("student_info_raw").where(F.col("id_student").isNotNull()).select("id_student").distinct()
    rows = tables.click_rows()
    orphan_ids = stored(rows.select("id_student").distinct().join(enrolled, "id_student", "left_anti"), "orphan-students")
    orphan_clicks = cleaning.consolidate_clicks(join_small(rows, orphan_ids, "id_student", "left_semi"))
    return quality.orphan_student_facts(tables.raw("student_info_raw"), tables.student_assessment, orphan_clicks)


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows per raw table."""
    return quality.repeated_rows(_raw_all(spark, data_dir))


# Engagement, assessments and cohorts ------------------------------------------------------------


def clicks_by_activity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, students and resources per run and resource kind."""
    tables = Tables(spark, data_dir)
    return engagement.clicks_by_activity_type(tables.click_rows(), tables.vle)


def daily_course_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks and active students per run."""
    return engagement.daily_course_activity(Tables(spark, data_dir).click_rows())


def weekly_enrolment_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly click series per enrolment."""
    return engagement.weekly_enrolment_clicks(Tables(spark, data_dir).click_rows())


def top_sites_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-clicked resources per run."""
    return engagement.top_sites_per_course(Tables(spark, data_dir).click_rows())


def enrolment_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity span, days, resources and clicks per enrolment."""
    return engagement.enrolment_engagement_summary(Tables(spark, data_dir).click_rows())


def inactive_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments with no click in their own run."""
    tables = Tables(spark, data_dir)
    return engagement.inactive_enrolments(tables.student_info, tables.click_rows())


def multi_enrolment_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students enrolled in more than one run."""
    return engagement.multi_enrolment_students(Tables(spark, data_dir).raw("student_info_raw"))


def assessment_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission counts and score statistics per assessment."""
    tables = Tables(spark, data_dir)
    return assessments.assessment_score_summary(tables.assessments, tables.student_assessment)


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-submission share per assessment with a known due day."""
    tables = Tables(spark, data_dir)
    return assessments.late_submissions(tables.assessments, tables.student_assessment)


def weighted_assessment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-averaged score per student and run."""
    tables = Tables(spark, data_dir)
    return assessments.weighted_assessment_score(tables.assessments, tables.student_assessment)


def assessment_completion_by_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its run's assessments each enrolment submitted."""
    tables = Tables(spark, data_dir)
    return assessments.assessment_completion_by_enrolment(tables.student_info, tables.assessments, tables.student_assessment)


def registration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations, withdrawals and median days per run."""
    return cohorts.registration_summary(Tables(spark, data_dir).student_registration)


def withdrawal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly withdrawals per run."""
    return cohorts.withdrawal_timing(Tables(spark, data_dir).student_registration)


def outcome_distribution_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and shares per run."""
    return cohorts.outcome_distribution_by_course(Tables(spark, data_dir).student_info)


def result_by_education_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education code against outcome code counts."""
    return cohorts.result_by_education_crosstab(Tables(spark, data_dir).features())


def success_rate_by_imd_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per cleaned deprivation band."""
    return cohorts.success_rate_by_imd_band(Tables(spark, data_dir).student_info)


def weekly_progress_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every enrolment at the end of each course week."""
    t = Tables(spark, data_dir)
    return progress.weekly_progress_panel(
        t.courses, t.student_info, t.student_registration, t.assessments, t.student_assessment, t.click_rows()
    )


def resource_success_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rates of enrolments with and without each resource."""
    tables = Tables(spark, data_dir)
    return progress.resource_success_gap(tables.student_info, tables.click_rows())


def resource_effect_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success of each resource's users against equally active students of the same background."""
    tables = Tables(spark, data_dir)
    return peers.resource_effect_among_peers(tables.student_info, tables.click_rows())


def _last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return dropout.last_days(tables.student_info, tables.student_registration, tables.click_rows())


def dropout_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each run's students still enrolled after every day on which some left."""
    return dropout.dropout_curves(_last_days(spark, data_dir))


def dropout_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether groups of students leave their courses at different rates."""
    return dropout.dropout_group_tests(_last_days(spark, data_dir))


def assessment_difficulty(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ease of every assessment, allowing for who took it; every student's ability is written as a table."""
    tables = Tables(spark, data_dir)
    eases = difficulty.assessment_difficulty(tables.assessments, tables.student_assessment)
    publish_table(difficulty.student_abilities(eases, tables.student_assessment), _out(spark, out_dir, "student-abilities"))
    return eases


def early_warning_scores(spark: SparkSession, data_dir: str, presentation: str = "2025J", day: int = 60,
                         out_dir: str | None = None) -> DataFrame:
    """Risk of failing or withdrawing for the students of a presentation on a course day, learned from earlier ones."""
    t = Tables(spark, data_dir)
    rows = warning.evidence(day, t.student_info, t.student_registration, t.assessments, t.student_assessment, t.click_rows())
    rows = stored(rows.where(F.col("code_presentation") <= presentation), "evidence")
    fitted = warning.train_warning_model(rows.where(F.col("code_presentation") < presentation))
    if fitted is not None:
        model.save_model(fitted, _out(spark, out_dir, "warning-model"))
    return warning.warning_scores(fitted, rows.where(F.col("code_presentation") == presentation))


# Approximate aggregates ---------------------------------------------------------------------------


def approx_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of total clicks over the feature rows."""
    return approx.approx_quantiles(Tables(spark, data_dir).features(), "total_clicks")


def approx_distinct_students_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct students and exact clicks per resource."""
    return approx.approx_distinct_students_per_site(Tables(spark, data_dir).student_vle)


def approx_median_clicks_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of total clicks per outcome label."""
    return approx.approx_quartiles_by_group(Tables(spark, data_dir).features(), "final_result", "total_clicks")


# Whole analysis -----------------------------------------------------------------------------------


def run_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table once and write every statistic, chart table, test, report and evaluation."""
    return analysis.run_analysis(spark, data_dir, _out(spark, out_dir, "analysis"))



def analyse_loaded_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the tables, then analyse what was published; every statistic and test result as one row each.

    All outputs of the analysis, its CSV and text reports included, are written beside the tables.
    """
    out = _out(spark, out_dir, "loaded-analysis")
    quarantine.reload_with_quarantine(spark, data_dir, f"{out}/tables")
    analysis.analyse_features(analysis.loaded_features(spark, f"{out}/tables"), f"{out}/analysis")
    return read_table(spark, f"{out}/analysis/figures")
