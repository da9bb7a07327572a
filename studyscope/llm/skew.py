"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that hold more than one row in so many are frequent; there can't be more frequent keys than this number.
FREQUENT = 1000


def join_per_key(rows: DataFrame, table: DataFrame, on: list[str], n_rows: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per key and says how many of ``rows`` the key has.

    The frequent keys' rows of ``table``, at most ``FREQUENT`` of them, go to every task, so ``rows`` with those keys
    stay where they are; only the others are shuffled. Both sides should be stored, as they are read twice.
    """
    total = table.agg(F.sum(n_rows)).first()[0] or 0
    is_frequent = F.col(n_rows) * FREQUENT > total
    frequent, others = table.where(is_frequent).drop(n_rows), table.where(~is_frequent).drop(n_rows)
    known = rows.join(F.broadcast(frequent), on)
    rest = rows.join(F.broadcast(frequent.select(*on)), on, "left_anti").join(others, on, "left")
    return known.unionByName(rest)
