"""Additive upsert of consolidated click tables.

Merging a batch inserts its new keys and adds its clicks to existing ones. Sums commute, so merging
batch by batch, in any grouping, ends at the same table as one full consolidation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.schemas import CLICK_KEY


def merge_click_batch(target: DataFrame, delta: DataFrame, key: list[str] = CLICK_KEY, measure: str = "sum_click") -> DataFrame:
    """One row per key of either side, with the measures added (a missing side counts 0)."""
    cols = [*key, measure]
    return (
        target.select(*cols)
        .unionByName(delta.select(*cols))
        .groupBy(*key)
        .agg(F.sum(measure).cast("bigint").alias(measure))
    )
