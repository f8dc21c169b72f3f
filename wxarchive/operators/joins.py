"""Joins of a large table (lines, stored observations) with a small derived one.

Spark's plan-time size estimate of a derived table (an exploded request
list, an aggregate) can be far below its real size, so a broadcast chosen
from it is not proven safe.  The small side is therefore materialized once in
the shared checkpoint folder and its rows are counted: within the bound it is
broadcast and the large table is never shuffled; beyond it the join is forced
to shuffle, and adaptive execution splits hot partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest small side sent whole to every task: short keys and a few numbers
# per row, so about 100 MB at the bound.
MAX_BROADCAST_ROWS = 1_000_000

# Stored observations that one task sorts or groups: about 120 MB.
ROWS_PER_TASK = 500_000


def tasks_for(rows: Column) -> Column:
    """The number of tasks that share so many observations."""
    return F.ceil(rows / ROWS_PER_TASK).cast("int")


def sized_small_side(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The small side of a join, broadcast only when its counted rows are within the bound.

    Runs one job: the side is computed once and saved with ``checkpoint()``,
    so the count and the join read the same rows.
    """
    snapshot = small.checkpoint()
    if snapshot.count() <= max_rows:
        return F.broadcast(snapshot)
    return snapshot.hint("shuffle_merge")
