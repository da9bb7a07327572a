"""Join helpers with an explicit size check before broadcasting.

A side is broadcast only when a bounded count proves it small; otherwise the join stays a shuffle join
that adaptive execution may still re-plan at run time. Catalogues (courses, resources, assessments) and
per-group statistics are the usual small sides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 500_000
# Up to so many partitions, Spark writes rows straight to their files, without holding them in memory to sort them.
MAX_DEALT_PARTITIONS = 200


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``small`` only when it proves to hold at most ``max_rows`` rows."""
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "cross") and is_small(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def dealt_by_key(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """``rows``, about ``n_rows``, dealt out by ``keys`` to tasks of bounded size, for grouping by keys that seldom repeat.

    Grouped where they are read, such rows would fill the memory of a task with nearly as many groups as its file has rows.
    """
    return rows.repartition(max(1, min(MAX_DEALT_PARTITIONS, math.ceil(n_rows / ROWS_PER_TASK))), *keys)
