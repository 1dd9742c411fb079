"""Broadcast hints for join sides of a known size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in narrow rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, known_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it is known to have few rows.

    Without a known count the planner decides by the size in bytes, and splits skewed
    keys where it shuffles.
    """
    return F.broadcast(df) if known_rows is not None and known_rows <= BROADCAST_ROW_LIMIT else df
