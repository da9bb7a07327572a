"""Property tests: the coercion rule against a plain-Python statement of it, statistics against pandas."""

from __future__ import annotations

import math
import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from studyscope.functions.coerce import coerce_int

WHITE = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0       　"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_rule(text: str | None, sentinel: int) -> int:
    """The coercion rule written plainly: strip white space, match the pattern, truncate toward zero."""
    if text is None:
        return sentinel
    stripped = text.strip(WHITE)
    if not NUMBER.fullmatch(stripped):
        return sentinel
    value = float(stripped)
    if not math.isfinite(value) or not -2147483649 < value < 2147483648:
        return sentinel
    return int(value)


pieces = st.sampled_from(["0", "7", "12", "-", "+", ".", "e", "E", "5", " ", "\t", "\xa0", "x", "_", "?", "NaN", "1e3", "3.7"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_coercion_matches_the_plain_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    got = [r[0] for r in df.orderBy("i").select(coerce_int("x", -1, strict=False)).collect()]
    assert got == [python_rule(v, -1) for v in values]


samples = st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60)
