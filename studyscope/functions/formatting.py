"""Number formatting for report lines, written the way Python prints floats.

Spark's ``format_string`` rounds exact ties up and Java prints exponents as ``E-10``; report lines round
exact ties to even and read like Python (``0.125``, ``9.41756353815642e-10``, ``1e-05``). Everything is a
built-in expression, so formatting never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN_TEXT = "nan"


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    """p = fl(a * b) and the exact rounding error e, so that a * b = p + e exactly (Dekker)."""
    split = 134217729.0  # 2^27 + 1, Veltkamp's splitting constant for doubles

    def halves(v: Column) -> tuple[Column, Column]:
        c = v * F.lit(split)
        hi = c - (c - v)
        return hi, v - hi

    p = a * F.lit(b)
    a_hi, a_lo = halves(a)
    b_hi, b_lo = halves(F.lit(b))
    e = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    return p, e


def fixed_decimals(c: Column, digits: int) -> Column:
    """Text with ``digits`` decimals of the exact binary value, exact ties to the even digit; null is ``nan``.

    The scaled value's rounding error is recovered exactly, so 0.125 gives 0.12 and 2.675 (stored as
    2.67499...) gives 2.67, as Python prints them.
    """
    x = c.cast("double")
    scale = 10.0**digits
    p, e = _two_product(F.abs(x), scale)
    whole = F.floor(p)
    frac = p - whole
    up = (frac > 0.5) | ((frac == 0.5) & ((e > 0) | ((e == 0) & (F.pmod(whole, F.lit(2)) == 1))))
    q = (whole + F.when(up, 1).otherwise(0)).cast("bigint")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    if digits:
        body = F.concat(
            (q / F.lit(int(scale))).cast("bigint").cast("string"),
            F.lit("."),
            F.lpad(F.pmod(q, F.lit(int(scale))).cast("string"), digits, "0"),
        )
    else:
        body = q.cast("string")
    exact = F.concat(sign, body)
    fallback = F.format_string(f"%.{digits}f", F.bround(x, digits))
    text = F.when(F.abs(x) < 1e15, exact).otherwise(fallback)
    return F.when(x.isNull() | F.isnan(x), F.lit(NAN_TEXT)).otherwise(text)


def shortest_repr(c: Column) -> Column:
    """Shortest text that reads back as the same double, with a lower-case two-digit exponent below 1e-4.

    Java's text of a double (``1.2E-4``, ``0.125``) is rewritten in Python's layout: positional from 1e-4
    up to 1e16, scientific outside, with ``.0`` dropped from a one-digit mantissa.
    """
    x = c.cast("double")
    java = x.cast("string")
    mantissa = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?[0-9]+)$", 1)
    exponent = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?[0-9]+)$", 2).try_cast("int")
    short_mantissa = F.regexp_replace(mantissa, r"\.0$", "")
    sign = F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+"))
    magnitude = F.abs(exponent).cast("string")
    scientific = F.concat(
        short_mantissa, F.lit("e"), sign, F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), magnitude)).otherwise(magnitude)
    )
    digits = F.regexp_replace(short_mantissa, r"[.-]", "")
    negative = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    positional_small = F.concat(negative, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.substring(F.rpad(digits, F.greatest(F.length(digits), exponent + 1), "0"), F.lit(1), exponent + 1)
    fraction = F.coalesce(F.nullif(F.substring(digits, exponent + 2, 400), F.lit("")), F.lit("0"))
    positional_large = F.concat(negative, whole, F.lit("."), fraction)
    text = (
        F.when(exponent.isNull(), java)
        .when((exponent < -4) | (exponent >= 16), scientific)
        .when(exponent < 0, positional_small)
        .otherwise(positional_large)
    )
    return F.when(x.isNull() | F.isnan(x), F.lit(NAN_TEXT)).otherwise(text)
