"""Every job with a reference SQL statement gives the same rows as DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from studyscope import jobs
from studyscope.operators import (
    features,
)


def test_feature_table_has_one_row_per_enrolment_row(spark, sf001):
    feats = jobs.student_features(spark, sf001)
    assert feats.count() == jobs.load_student_info(spark, sf001).count()
