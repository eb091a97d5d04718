"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so its size must not grow
with the data. :func:`broadcast_if_small` counts the rows of a side that is
small by construction (configuration tables, per-partition summaries) and
hints a broadcast only when the count is within the bound; otherwise the
planner keeps its shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if is_small(df, max_rows) else df
