"""Declared schemas, keys, references and column limits of the learning-analytics tables.

Raw tables are the seven files as the loader receives them: numeric fields that need coercion arrive as
text. Clean tables are what the loaders write. Every reader matches columns by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "courses_raw": _struct(("code_module", S), ("code_presentation", S), ("module_presentation_length", I)),
    "vle_raw": _struct(
        ("id_site", L), ("code_module", S), ("code_presentation", S), ("activity_type", S),
        ("week_from", S), ("week_to", S),
    ),
    "assessments_raw": _struct(
        ("id_assessment", L), ("code_module", S), ("code_presentation", S), ("assessment_type", S),
        ("date", S), ("weight", S),
    ),
    "student_info_raw": _struct(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("gender", S), ("region", S),
        ("highest_education", S), ("imd_band", S), ("age_band", S), ("num_of_prev_attempts", I),
        ("studied_credits", I), ("disability", S), ("final_result", S),
    ),
    "student_registration_raw": _struct(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("date_registration", S),
        ("date_unregistration", S),
    ),
    "student_assessment_raw": _struct(
        ("id_assessment", L), ("id_student", L), ("date_submitted", S), ("is_banked", I), ("score", S),
    ),
    "student_vle_raw": _struct(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("id_site", L), ("date", S),
        ("sum_click", S), ("load_batch", L), ("loaded_at", T.TimestampNTZType()),
    ),
}

# Clean table name -> raw table it is loaded from, in parent-first load order.
CLEAN_FROM_RAW: dict[str, str] = {
    "courses": "courses_raw",
    "vle": "vle_raw",
    "student_info": "student_info_raw",
    "student_registration": "student_registration_raw",
    "assessments": "assessments_raw",
    "student_assessment": "student_assessment_raw",
    "student_vle": "student_vle_raw",
}
LOAD_ORDER: list[str] = list(CLEAN_FROM_RAW)

CLICK_KEY: list[str] = ["code_module", "code_presentation", "id_student", "id_site", "date_interaction"]

PRIMARY_KEYS: dict[str, list[str]] = {
    "courses": ["code_module", "code_presentation"],
    "vle": ["id_site"],
    "student_info": ["id_student", "code_module", "code_presentation"],
    "student_registration": ["code_module", "code_presentation", "id_student"],
    "assessments": ["id_assessment"],
    "student_assessment": ["id_assessment", "id_student"],
    "student_vle": CLICK_KEY,
}

# (child table, child columns, parent table, parent columns), in declaration order.
FOREIGN_KEYS: list[tuple[str, list[str], str, list[str]]] = [
    ("student_info", ["code_module", "code_presentation"], "courses", ["code_module", "code_presentation"]),
    (
        "student_registration",
        ["id_student", "code_module", "code_presentation"],
        "student_info",
        ["id_student", "code_module", "code_presentation"],
    ),
    ("assessments", ["code_module", "code_presentation"], "courses", ["code_module", "code_presentation"]),
    ("student_assessment", ["id_assessment"], "assessments", ["id_assessment"]),
    ("student_vle", ["id_site"], "vle", ["id_site"]),
]

# Declared text limits, in characters, of the clean tables.
VARCHAR_LIMITS: dict[str, dict[str, int]] = {
    "courses": {"code_module": 10, "code_presentation": 10},
    "vle": {"code_module": 10, "code_presentation": 10, "activity_type": 50},
    "student_info": {
        "code_module": 10, "code_presentation": 10, "gender": 5, "region": 50, "highest_education": 100,
        "imd_band": 20, "age_band": 20, "disability": 5, "final_result": 20,
    },
    "student_registration": {"code_module": 10, "code_presentation": 10},
    "assessments": {"code_module": 10, "code_presentation": 10, "assessment_type": 10},
    "student_assessment": {},
    "student_vle": {"code_module": 10, "code_presentation": 10},
}

# Text columns coerced to int while loading: table -> {raw column: sentinel}.
INT_COERCIONS: dict[str, dict[str, int]] = {
    "vle": {"week_from": -1, "week_to": -1},
    "student_registration": {"date_registration": 0, "date_unregistration": 9999},
    "assessments": {"date": -1},
    "student_assessment": {"date_submitted": 0, "score": 0},
    "student_vle": {"date": 0, "sum_click": 0},
}

# Raw integer columns that must fit a 32-bit int in the clean tables.
PLAIN_INT_COLUMNS: dict[str, list[str]] = {
    "courses": ["module_presentation_length"],
    "student_info": ["num_of_prev_attempts", "studied_credits"],
    "student_assessment": ["is_banked"],
}

WEIGHT_PRECISION, WEIGHT_SCALE = 5, 2
NEVER_WITHDRAWN_DAY = 9999
UNKNOWN_DUE_DAY = -1
