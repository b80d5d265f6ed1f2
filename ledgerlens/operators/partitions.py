"""Partitions of a steady size, however well the rows compress."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Ledger rows that one task takes after a shuffle.
ROWS_PER_TASK = 500_000


def spread_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of at most ``rows`` rows, partitioned by ``keys`` so that a task gets about ``ROWS_PER_TASK``.

    Adaptive execution merges partitions by their compressed size. Ledger text
    shrinks to a small part of what it takes in memory, so merged partitions
    would grow with the table.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)
