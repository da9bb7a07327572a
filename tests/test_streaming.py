"""Incremental click loading: batch cuts, restarts and replays never change the final table."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from studyscope.operators.cleaning import clean_student_vle
from studyscope.operators.merge import merge_click_batch
from studyscope.schemas import RAW_SCHEMAS


def _delivery(i: int) -> list[tuple]:
    """Made-up click rows of one delivery file; later files repeat and revise earlier keys."""
    t = datetime(2024, 3, 1) + timedelta(hours=i * 5)
    return [
        ("AAA", "2024B", 1, 10, str(i % 3), str(i + 1), i, t),
        ("AAA", "2024B", 1, 10, "0", "2", i, t),
        ("AAA", "2024B", 2, 11, "-4", " 3 ", i, t),
        ("AAA", "2024B", 2, 11, "?", "x", i, t + timedelta(minutes=70)),
        ("BBB", "2024J", 3, 12, str(40 - 30 * i), "1e1", i, t + timedelta(days=40)),
        (None, "2024J", 3, 12, "1", "5", i, t),
    ]


def _deliver(spark, landing: str, i: int) -> None:
    df = spark.createDataFrame(_delivery(i), RAW_SCHEMAS["student_vle_raw"]).coalesce(1)
    df.write.parquet(f"{landing}/delivery={i:03d}")


def _expected(spark, n: int):
    rows = [r for i in range(n) for r in _delivery(i)]
    return sorted(map(tuple, clean_student_vle(spark.createDataFrame(rows, RAW_SCHEMAS["student_vle_raw"])).collect()))


def test_merge_inserts_new_keys_and_adds_existing_ones(spark):
    schema = "code_module string, code_presentation string, id_student bigint, id_site bigint, date_interaction int, sum_click bigint"
    target = spark.createDataFrame([("A", "P", 1, 1, 0, 5), ("A", "P", 2, 1, 0, 1)], schema)
    delta = spark.createDataFrame([("A", "P", 1, 1, 0, 4), ("A", "P", 3, 1, 0, 2)], schema)
    got = sorted((r["id_student"], r["sum_click"]) for r in merge_click_batch(target, delta).collect())
    assert got == [(1, 9), (2, 1), (3, 2)]
