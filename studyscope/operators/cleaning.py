"""Cleaning and encoding of the seven raw tables into the clean tables the loader writes.

Each function is a narrow, row-by-row projection (no shuffle) except :func:`clean_student_vle`, which
consolidates repeated click keys with one aggregation whose partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.functions.codebooks import CODEBOOKS, encode_ordinal
from studyscope.functions.coerce import (
    coerce_decimal,
    coerce_int,
    fits_int,
    readable_double,
    sql_coerce_int,
    sql_readable,
    sql_strip,
    strip_white_space,
)
from studyscope.operators.joins import dealt_by_key
from studyscope.schemas import CLICK_KEY, NEVER_WITHDRAWN_DAY, UNKNOWN_DUE_DAY, WEIGHT_PRECISION, WEIGHT_SCALE

MISSING_BAND = "Missing"


def clean_courses(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Course runs exactly as given; repeated rows are kept for the key check to find."""
    return raw.select(
        F.col("code_module").cast("string"),
        F.col("code_presentation").cast("string"),
        F.col("module_presentation_length").cast("int"),
    )


def clean_vle(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Resources; missing or unreadable planned weeks become -1."""
    return raw.select(
        F.col("id_site").cast("bigint"),
        "code_module",
        "code_presentation",
        "activity_type",
        coerce_int("week_from", -1, strict).alias("week_from"),
        coerce_int("week_to", -1, strict).alias("week_to"),
    )


def clean_imd_band(c: str = "imd_band") -> F.Column:
    """Null becomes ``Missing``; then surrounding white space is removed (all-space text becomes empty)."""
    return strip_white_space(F.coalesce(F.col(c), F.lit(MISSING_BAND)))


def clean_student_info(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Enrolments with a cleaned deprivation band and five ordinal codes next to their labels."""
    code = {label: encode_ordinal(label, book).alias(name) for label, (name, book) in CODEBOOKS.items()}
    return raw.select(
        "code_module",
        "code_presentation",
        F.col("id_student").cast("bigint"),
        "gender",
        code["gender"],
        "region",
        "highest_education",
        code["highest_education"],
        clean_imd_band().alias("imd_band"),
        "age_band",
        code["age_band"],
        F.col("num_of_prev_attempts").cast("int"),
        F.col("studied_credits").cast("int"),
        "disability",
        code["disability"],
        "final_result",
        code["final_result"],
    )


def clean_student_registration(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Registrations; a missing registration day becomes 0 and a missing unregistration day 9999."""
    return raw.select(
        "code_module",
        "code_presentation",
        F.col("id_student").cast("bigint"),
        coerce_int("date_registration", 0, strict).alias("date_registration"),
        coerce_int("date_unregistration", NEVER_WITHDRAWN_DAY, strict).alias("date_unregistration"),
    )


def clean_assessments(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Assessments; the due day is renamed, unknown days become -1 and unreadable weights 0.00."""
    return raw.select(
        F.col("id_assessment").cast("bigint"),
        "code_module",
        "code_presentation",
        "assessment_type",
        coerce_int("date", UNKNOWN_DUE_DAY, strict).alias("date_assessment"),
        coerce_decimal("weight", WEIGHT_PRECISION, WEIGHT_SCALE, 0.0).alias("weight"),
    )


def clean_student_assessment(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Submissions; missing or unreadable scores and submission days become 0."""
    return raw.select(
        F.col("id_assessment").cast("bigint"),
        F.col("id_student").cast("bigint"),
        coerce_int("date_submitted", 0, strict).alias("date_submitted"),
        F.col("is_banked").cast("int"),
        coerce_int("score", 0, strict).alias("score"),
    )


def clean_click_rows(raw: DataFrame, keep: tuple[str, ...] = (), strict: bool = True, check_dropped: bool = True) -> DataFrame:
    """Click rows with coerced day and clicks, before consolidation; rows with a null key part dropped.

    With ``check_dropped``, a number out of range stops a strict load even if it stands in a row that is dropped. Readers
    that don't load anything go without it, as they needn't parse columns then that they don't use. ``keep`` names extra
    raw columns to carry along (for example ``load_batch``).
    """
    complete = (
        F.col("code_module").isNotNull()
        & F.col("code_presentation").isNotNull()
        & F.col("id_student").isNotNull()
        & F.col("id_site").isNotNull()
    )
    if strict and check_dropped:  # an incomplete row with such a number is kept here, and the parsing below raises
        complete |= F.coalesce(~fits_int(readable_double("date")) | ~fits_int(readable_double("sum_click")), F.lit(False))
    return raw.where(complete).select(
        "code_module",
        "code_presentation",
        F.col("id_student").cast("bigint"),
        F.col("id_site").cast("bigint"),
        coerce_int("date", 0, strict).alias("date_interaction"),
        coerce_int("sum_click", 0, strict).cast("bigint").alias("sum_click"),
        *keep,
    )


def consolidate_clicks(rows: DataFrame) -> DataFrame:
    """One row per click key with the clicks of all its rows added (repeats are summed, never dropped)."""
    return rows.groupBy(*CLICK_KEY).agg(F.sum("sum_click").cast("bigint").alias("sum_click"))


def clean_student_vle(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The consolidated click table: coerced, keys complete, one row per (run, student, site, day)."""
    return consolidate_clicks(dealt_by_key(clean_click_rows(raw, strict=strict), CLICK_KEY, raw.count()))


def dropped_click_rows(raw: DataFrame) -> DataFrame:
    """Raw click rows that the click load drops because a key part is missing, unchanged."""
    return raw.where(
        F.col("code_module").isNull()
        | F.col("code_presentation").isNull()
        | F.col("id_student").isNull()
        | F.col("id_site").isNull()
    )


CLEANERS = {
    "courses": clean_courses,
    "vle": clean_vle,
    "student_info": clean_student_info,
    "student_registration": clean_student_registration,
    "assessments": clean_assessments,
    "student_assessment": clean_student_assessment,
    "student_vle": clean_student_vle,
}


def _sql_code(label: str, book: dict[str, int]) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in book.items())
    return f"CAST(CASE {label} {cases} END AS INTEGER)"


_CODES = {label: _sql_code(label, book) for label, (_, book) in CODEBOOKS.items()}
_WEIGHT_TEXT = sql_readable("weight")
_MEAN_4DP = (
    "(CASE WHEN sum(score) >= 0 THEN (20000 * sum(score) + count(score)) // (2 * count(score)) "
    "ELSE -((20000 * -sum(score) + count(score)) // (2 * count(score))) END)::DOUBLE / 10000"
)

# Reference SQL (DuckDB) of the clean tables, the cleaned click rows and the feature tables, as common
# table expressions over the raw tables; query reference SQL appends its SELECT to this.
CLEAN_TABLES_SQL = f"""
WITH
courses AS (
  SELECT code_module, code_presentation, CAST(module_presentation_length AS INTEGER) AS module_presentation_length
  FROM courses_raw),
vle AS (
  SELECT CAST(id_site AS BIGINT) AS id_site, code_module, code_presentation, activity_type,
         {sql_coerce_int('week_from', -1)} AS week_from, {sql_coerce_int('week_to', -1)} AS week_to
  FROM vle_raw),
student_info AS (
  SELECT code_module, code_presentation, CAST(id_student AS BIGINT) AS id_student,
         gender, {_CODES['gender']} AS gender_ordinal, region,
         highest_education, {_CODES['highest_education']} AS education_ordinal,
         {sql_strip("coalesce(imd_band, 'Missing')")} AS imd_band,
         age_band, {_CODES['age_band']} AS age_ordinal,
         CAST(num_of_prev_attempts AS INTEGER) AS num_of_prev_attempts,
         CAST(studied_credits AS INTEGER) AS studied_credits,
         disability, {_CODES['disability']} AS disability_ordinal,
         final_result, {_CODES['final_result']} AS final_result_ordinal
  FROM student_info_raw),
student_registration AS (
  SELECT code_module, code_presentation, CAST(id_student AS BIGINT) AS id_student,
         {sql_coerce_int('date_registration', 0)} AS date_registration,
         {sql_coerce_int('date_unregistration', 9999)} AS date_unregistration
  FROM student_registration_raw),
assessments AS (
  SELECT CAST(id_assessment AS BIGINT) AS id_assessment, code_module, code_presentation, assessment_type,
         {sql_coerce_int('date', -1)} AS date_assessment,
         CASE WHEN {_WEIGHT_TEXT} IS NULL THEN CAST(0 AS DECIMAL(5,2))
              ELSE TRY_CAST(round(coalesce(TRY_CAST({_WEIGHT_TEXT} AS DECIMAL(38,10)),
                                           CAST(CAST({_WEIGHT_TEXT} AS DOUBLE) AS DECIMAL(38,10))), 2)
                            AS DECIMAL(5,2)) END AS weight
  FROM assessments_raw),
student_assessment AS (
  SELECT CAST(id_assessment AS BIGINT) AS id_assessment, CAST(id_student AS BIGINT) AS id_student,
         {sql_coerce_int('date_submitted', 0)} AS date_submitted, CAST(is_banked AS INTEGER) AS is_banked,
         {sql_coerce_int('score', 0)} AS score
  FROM student_assessment_raw),
click_rows AS (
  SELECT code_module, code_presentation, CAST(id_student AS BIGINT) AS id_student, CAST(id_site AS BIGINT) AS id_site,
         {sql_coerce_int('date', 0)} AS date_interaction, CAST({sql_coerce_int('sum_click', 0)} AS BIGINT) AS sum_click,
         load_batch, loaded_at
  FROM student_vle_raw
  WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL
    AND id_site IS NOT NULL),
student_vle AS (
  SELECT code_module, code_presentation, id_student, id_site, date_interaction, CAST(sum(sum_click) AS BIGINT) AS sum_click
  FROM click_rows GROUP BY ALL),
student_totals AS (
  SELECT id_student, CAST(sum(sum_click) AS BIGINT) AS total_clicks FROM click_rows GROUP BY id_student),
student_means AS (
  SELECT id_student, {_MEAN_4DP} AS avg_score FROM student_assessment GROUP BY id_student),
features_with_run AS (
  SELECT si.code_module, si.code_presentation, si.id_student, gender_ordinal, education_ordinal, age_ordinal,
         disability_ordinal, final_result_ordinal, final_result,
         coalesce(t.total_clicks, 0)::BIGINT AS total_clicks, coalesce(m.avg_score, 0.0)::DOUBLE AS avg_score
  FROM student_info si LEFT JOIN student_totals t USING (id_student) LEFT JOIN student_means m USING (id_student)),
student_features AS (
  SELECT id_student, gender_ordinal, education_ordinal, age_ordinal, disability_ordinal, final_result_ordinal,
         final_result, total_clicks, avg_score
  FROM features_with_run),
run_clicks AS (
  SELECT code_module, code_presentation, id_student, CAST(sum(sum_click) AS BIGINT) AS total_clicks
  FROM click_rows GROUP BY ALL),
run_scores AS (
  SELECT a.code_module, a.code_presentation, s.id_student, count(*) AS n_submissions, {_MEAN_4DP} AS avg_score
  FROM student_assessment s JOIN assessments a USING (id_assessment) GROUP BY ALL),
course_features AS (
  SELECT si.code_module, si.code_presentation, si.id_student, si.final_result_ordinal,
         coalesce(c.total_clicks, 0)::BIGINT AS total_clicks, coalesce(r.n_submissions, 0)::BIGINT AS n_submissions,
         coalesce(r.avg_score, 0.0)::DOUBLE AS avg_score
  FROM student_info si
  LEFT JOIN run_clicks c USING (code_module, code_presentation, id_student)
  LEFT JOIN run_scores r USING (code_module, code_presentation, id_student))
"""

LOAD_COURSES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM courses"
LOAD_VLE_SQL = CLEAN_TABLES_SQL + "SELECT * FROM vle"
LOAD_STUDENT_INFO_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_info"
LOAD_STUDENT_REGISTRATION_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_registration"
LOAD_ASSESSMENTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM assessments"
LOAD_STUDENT_ASSESSMENT_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_assessment"
LOAD_STUDENT_VLE_SQL = CLEAN_TABLES_SQL + "SELECT * FROM student_vle"
DROPPED_CLICK_ROWS_SQL = """
SELECT * FROM student_vle_raw
WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL OR id_site IS NULL
"""
