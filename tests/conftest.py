"""Shared fixtures: a local Spark session, the test-data folders, and a DuckDB reference runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = [
    "courses_raw", "vle_raw", "assessments_raw", "student_info_raw", "student_registration_raw",
    "student_assessment_raw", "student_vle_raw",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("studyscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="studyscope-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _null(v) -> bool:
    if isinstance(v, (list, tuple, np.ndarray)):
        return False
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, (float, np.floating)) and math.isnan(v))


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        out[c] = [
            None if _null(v) else (tuple(v) if isinstance(v, (list, np.ndarray)) else v) for v in df[c].astype(object)
        ]
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns in order and the same multiset of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = _norm(actual), _norm(expected)

    def order(df):
        return df.iloc[df.astype(str).agg("|".join, axis=1).argsort(kind="stable").values].reset_index(drop=True)

    a, b = order(a), order(b)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _null(x) or _null(y):
                assert _null(x) and _null(y), f"{c}[{i}]: {x!r} vs {y!r}"
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{c}[{i}]: {x} vs {y}"
            else:
                assert str(x) == str(y), f"{c}[{i}]: {x!r} vs {y!r}"
