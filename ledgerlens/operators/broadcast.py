"""Size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import MAX_BROADCAST_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small) dimension
    table. Beyond the bound the frame is returned unmarked, and the join
    falls back to a shuffle join that adaptive execution may still convert
    at run time from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
