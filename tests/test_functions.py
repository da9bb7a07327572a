"""Column expressions: coercion, white space, codebooks, success label and report number formatting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from studyscope.functions.codebooks import CODEBOOKS, encode_ordinal, success_label
from studyscope.functions.coerce import coerce_decimal, coerce_int, is_fractional, strip_white_space
from studyscope.functions.formatting import fixed_decimals, shortest_repr
from studyscope.operators.cleaning import clean_imd_band


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_coerce_int_reads_numbers_and_truncates(spark):
    got = _values(spark, ["3.7", "-3.7", " 12 ", "1e3", "+5", ".5", "5.", " -12\t", "80.0"], coerce_int("x", -1))
    assert got == [3, -3, 12, 1000, 5, 0, 5, -12, 80]


def test_coerce_int_gives_the_sentinel_for_unreadable_text(spark):
    got = _values(spark, ["?", "", "NaN", "1d", "0x10", "1_000", None, "n/a", "-", "#N/A", "   "], coerce_int("x", 9999))
    assert got == [9999] * 11


def test_coerce_int_fails_outside_the_int_range(spark):
    with pytest.raises(Exception):
        _values(spark, ["3000000000"], coerce_int("x", 0))


def test_coerce_decimal_keeps_fractions_and_rounds_half_up(spark):
    got = _values(spark, ["16.666", "12.5", "?", None, " 100 ", "1000", "0.125"], coerce_decimal("x", 5, 2, 0.0))
    assert [None if v is None else str(v) for v in got] == ["16.67", "12.50", "0.00", "0.00", "100.00", None, "0.13"]


def test_fractional_values_are_detected(spark):
    got = _values(spark, ["3.7", "12.0", "1e3", "?", None, "-0.5"], is_fractional("x"))
    assert got == [True, False, False, False, False, True]


def test_strip_removes_unicode_white_space(spark):
    got = _values(spark, [" a ", "\ta\n", " a　", "a b"], strip_white_space("x"))
    assert got == ["a", "a", "a", "a b"]


def test_imd_band_is_filled_then_stripped(spark):
    got = _values(spark, [None, " 10-20 ", "  ", "?"], clean_imd_band("x"))
    assert got == ["Missing", "10-20", "", "?"]


def test_codebook_lookup_is_exact(spark):
    book = CODEBOOKS["highest_education"][1]
    got = _values(spark, ["A Level", "A Level or Equivalent", "a level", None, "A Level "], encode_ordinal("x", book))
    assert got == [2, None, None, None, None]


def test_success_label_counts_null_as_risk(spark):
    assert _values(spark, [0, 1, 2, 3, None], success_label("x"), "int") == [0, 0, 1, 1, 0]


@pytest.mark.parametrize(
    "value",
    [0.0, 0.125, 9.41756353815642e-10, 1e-05, 0.0001, 0.00012345, 0.5, 1.0, 2.5e-300, 12345678.5, 1e16, 3.0, 0.204833],
)
def test_shortest_repr_matches_python(spark, value):
    assert _values(spark, [value], shortest_repr(F.col("x")), "double") == [repr(value)]


@pytest.mark.parametrize("value", [0.125, 0.135, 2.675, 0.375, 2488.83, -6.13, 3.0, 147.5, 146.5, -0.001])
def test_fixed_decimals_match_python(spark, value):
    got = _values(spark, [value], F.array(fixed_decimals(F.col("x"), 2), fixed_decimals(F.col("x"), 0)), "double")
    assert got == [[f"{value:.2f}", f"{value:.0f}"]]


def test_formatting_writes_nan_for_null(spark):
    assert _values(spark, [None], F.array(shortest_repr(F.col("x")), fixed_decimals(F.col("x"), 2)), "double") == [
        ["nan", "nan"]
    ]
