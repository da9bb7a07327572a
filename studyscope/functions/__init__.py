"""Column expressions: number coercion, codebook lookup, statistics and report formatting."""

from studyscope.functions.codebooks import CODEBOOKS, encode_ordinal, is_mapped, success_label
from studyscope.functions.coerce import (
    NUMBER_PATTERN,
    coerce_decimal,
    coerce_int,
    is_fractional,
    readable_double,
    strip_white_space,
)

__all__ = [
    "CODEBOOKS",
    "NUMBER_PATTERN",
    "coerce_decimal",
    "coerce_int",
    "encode_ordinal",
    "is_fractional",
    "is_mapped",
    "readable_double",
    "strip_white_space",
    "success_label",
]
