"""Long-to-wide pivots, generic joins, aggregates and lags over ledger frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pivot_concepts(
    tagged: DataFrame,
    concepts: Sequence[str],
    keys: Sequence[str] = ("dt_refer", "cd_cvm", "denom_cia"),
    fill: float | None = 0.0,
) -> DataFrame:
    """Long to wide by conditional sums: one column per concept, per key.

    ``tagged`` has a ``concept`` column, NULL for other rows. With
    ``fill=0.0`` an absent concept reads 0 and repeated matches add up; with
    ``fill=None`` it stays NULL. One aggregation, partial before the shuffle.
    """
    sums = []
    for concept in concepts:
        total = F.sum(F.when(F.col("concept") == concept, F.col("vl_conta")))
        sums.append((F.coalesce(total, F.lit(fill)) if fill is not None else total).alias(concept))
    return tagged.groupBy(*keys).agg(*sums)


def join_statements(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("dt_refer", "cd_cvm")) -> DataFrame:
    """Inner equi-join on reference date and company: unmatched rows drop, duplicates multiply."""
    return left.join(right, list(keys), "inner")


def group_count_min_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Rows, smallest and largest ``column`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
    )


def lag_by_entity(panel: DataFrame, column: str, key: str = "cd_cvm", order: str = "ano") -> DataFrame:
    """The previous row's ``column`` within each company (a plain lag: gaps are bridged)."""
    w = Window.partitionBy(key).orderBy(order)
    return panel.withColumn(f"{column}_anterior", F.lag(column).over(w))
