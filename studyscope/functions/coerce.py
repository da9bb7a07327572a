"""Lenient parsing of numbers that arrive as text.

The loader reads a value as a number only when, after removing surrounding white space, it is an optional
sign, digits with an optional point and fraction (or a point and digits), and an optional exponent. The
number is then truncated toward zero. Anything else (empty, ``?``, ``NaN``, ``n/a``, ``0x10``, ``1_000``)
gets the column's sentinel. Everything here is a built-in Spark expression, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it; the same class works in Java regex and RE2.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
# A plain decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same number inside optional surrounding white space, captured in one pass.
PADDED_NUMBER_PATTERN = (
    f"^{WHITE_SPACE}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITE_SPACE}*$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, newlines, no-break spaces)."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def readable_text(c: Column | str) -> Column:
    """The stripped text when it is a readable number, else null.

    One anchored regular expression both removes the surrounding white space and validates the number,
    so each value is scanned once.
    """
    return F.nullif(F.regexp_extract(_col(c), PADDED_NUMBER_PATTERN, 1), F.lit(""))


def readable_double(c: Column | str) -> Column:
    """The value as a double when it is a readable number, else null."""
    return readable_text(c).try_cast("double")


def coerce_int(c: Column | str, sentinel: int, strict: bool = True) -> Column:
    """Parse, truncate toward zero, and use ``sentinel`` for null or unreadable text.

    A readable value outside the int range raises, whatever the session's ANSI setting, as a load must not
    silently change numbers. With ``strict=False`` it gets the sentinel too, so that checks can count it before
    anything is loaded.
    """
    d = readable_double(c)
    too_large = F.when(d.isNotNull(), F.raise_error("a number is outside the int range").cast("int"))
    return F.coalesce(d.try_cast("int"), *([too_large] if strict else []), F.lit(sentinel))


def coerce_decimal(c: Column | str, precision: int, scale: int, default: float = 0.0) -> Column:
    """Parse keeping the fraction, round half up to ``scale`` places, and default unreadable text.

    A readable value that does not fit ``decimal(precision, scale)`` becomes null, so that the domain
    check can report it instead of the load failing half-way.
    """
    text = readable_text(c)
    rounded = F.round(text.try_cast("decimal(38,10)"), scale).try_cast(f"decimal({precision},{scale})")
    return F.when(text.isNull(), F.lit(default).cast(f"decimal({precision},{scale})")).otherwise(rounded)


def is_fractional(c: Column | str) -> Column:
    """True for readable values that are not whole numbers (3.7 yes; 12.0 and 1e3 no)."""
    d = readable_double(c)
    return d.isNotNull() & ((d % F.lit(1.0)) != F.lit(0.0))


def fits_int(d: Column) -> Column:
    """True when a double truncated toward zero fits a 32-bit int; null stays null."""
    return (d > F.lit(-2147483649.0)) & (d < F.lit(2147483648.0))


# The same rules as SQL text, for reference queries run by DuckDB in tests.


def sql_strip(expr: str) -> str:
    """SQL text removing surrounding Unicode white space from ``expr``."""
    return f"regexp_replace({expr}, '{STRIP_PATTERN}', '', 'g')"


def sql_readable(expr: str) -> str:
    """SQL text: the stripped value when it is a readable number, else NULL."""
    s = sql_strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') THEN {s} END)"


def sql_coerce_int(expr: str, sentinel: int) -> str:
    """SQL text of :func:`coerce_int`."""
    return f"coalesce(CAST(trunc(CAST({sql_readable(expr)} AS DOUBLE)) AS INTEGER), {sentinel})"
