"""Small raw tables built inside tests. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from studyscope.schemas import RAW_SCHEMAS


def clean_raw_rows() -> dict[str, list[tuple]]:
    """Seven raw tables whose keys, references and domains all hold, with a few dirty-but-legal values."""
    t0 = datetime(2024, 3, 1, 10, 0, 0)
    return {
        "courses_raw": [("AAA", "2024B", 260), ("BBB", "2024J", 250)],
        "vle_raw": [(1, "AAA", "2024B", "homepage", None, None), (2, "AAA", "2024B", "quiz", "3", "4.7"),
                    (3, "BBB", "2024J", "homepage", "?", " 2 ")],
        "assessments_raw": [(10, "AAA", "2024B", "TMA", "30", "12.5"), (11, "BBB", "2024J", "Exam", None, "100"),
                            (12, "AAA", "2024B", "CMA", "?", "?")],
        "student_info_raw": [
            ("AAA", "2024B", 100, "F", "R1", "A Level", " 10-20 ", "0-35", 0, 60, "N", "Pass"),
            ("BBB", "2024J", 100, "M", "R1", "a level", None, "35-55", 1, 30, "Y", "Fail"),
            ("AAA", "2024B", 200, "M", "R2", "HE Qualification", "20-30%", "55<=", 0, 60, "N", "Withdrawn"),
        ],
        "student_registration_raw": [("AAA", "2024B", 100, "-10", None), ("BBB", "2024J", 100, "?", None),
                                     ("AAA", "2024B", 200, " -3 ", "12.0")],
        "student_assessment_raw": [(10, 100, "25", 0, "80"), (11, 100, "200", 0, "?"), (10, 200, "31", 1, "46.9"),
                                   (12, 300, None, 0, " 70 ")],
        "student_vle_raw": [
            ("AAA", "2024B", 100, 1, "-3", "2", 0, t0), ("AAA", "2024B", 100, 1, "-3", "2", 0, t0),
            ("AAA", "2024B", 100, 2, "?", "1", 1, t0), ("AAA", "2024B", 100, 2, "0", "x", 1, t0),
            ("BBB", "2024J", 100, 3, "5", "7", 1, t0), ("AAA", "2024B", 200, 1, "1", "3.9", 2, t0),
            (None, "2024B", 200, 1, "1", "3", 2, t0),
        ],
    }


def write_raw_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared raw schema."""
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
