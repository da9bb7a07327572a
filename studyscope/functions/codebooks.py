"""Ordinal codebooks of the enrolment labels and their lookup expression.

Lookup is exact and case-sensitive on the unchanged label; any other label, and null, gives a null code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# label column -> (ordinal column, {label: code}); the codes the enrolment table declares.
CODEBOOKS: dict[str, tuple[str, dict[str, int]]] = {
    "gender": ("gender_ordinal", {"F": 0, "M": 1}),
    "highest_education": (
        "education_ordinal",
        {
            "No Formal Qualification": 0,
            "Lower Than A Level": 1,
            "A Level": 2,
            "HE Qualification": 3,
            "Post Graduate Qualification": 4,
        },
    ),
    "age_band": ("age_ordinal", {"0-35": 0, "35-55": 1, "55<=": 2}),
    "disability": ("disability_ordinal", {"N": 0, "Y": 1}),
    "final_result": ("final_result_ordinal", {"Withdrawn": 0, "Fail": 1, "Pass": 2, "Distinction": 3}),
}

# Outcome codes that count as academic success (Pass, Distinction).
SUCCESS_MIN_CODE = 2


def encode_ordinal(c: Column | str, codebook: dict[str, int]) -> Column:
    """Exact lookup of a label in a constant codebook; unknown labels and null give null."""
    col = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[x for label, code in codebook.items() for x in (F.lit(label), F.lit(code))])
    return F.try_element_at(mapping, col).cast("int")


def is_mapped(c: Column | str, codebook: dict[str, int]) -> Column:
    """True when the label is one of the codebook's labels."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(list(codebook))


def success_label(ordinal: Column | str) -> Column:
    """1 for Pass or Distinction, else 0; a null outcome counts as risk (0)."""
    col = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return F.when(col >= SUCCESS_MIN_CODE, 1).otherwise(0).cast("int")
