"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every executor.  Code lists and
# village hierarchies are far below it; anything larger is joined by shuffle,
# where adaptive execution can still pick a broadcast or split skewed keys.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most limit + 1 rows)."""
    return df.limit(limit + 1).count() <= limit


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, otherwise unchanged."""
    return F.broadcast(df) if is_small(df, limit) else df
