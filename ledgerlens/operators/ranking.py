"""Exact ranks within large groups without sending a group to one task.

``rank() OVER (PARTITION BY g ORDER BY v)`` sends every row of a group to a
single task; with few groups (years) each task sorts a whole year. Here each
group's values are cut into ranges at approximate quantiles, so rows spread
over ``buckets`` tasks per group. Equal values always share a range, so

    rank = rows of the group in lower ranges + rank within the range

is exact: the quantile sketch only decides how evenly the work is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.session import work_path


def _ordered(value: str, ascending: bool) -> Column:
    """A key that sorts ascending in the wanted order (negated for descending)."""
    return F.col(value) if ascending else -F.col(value)


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    ascending: bool = True,
    name: str = "posicao",
    buckets: int = 64,
) -> DataFrame:
    """Add ``name`` = 1 + rows of the same ``group`` with a strictly better ``value``.

    Rows with a NULL ``value`` must be removed by the caller. Ties share a
    place and the next place is skipped, as ``rank`` does.
    """
    key = "_rank_key"
    keyed = df.withColumn(key, _ordered(value, ascending))
    fractions = [i / buckets for i in range(1, buckets)]
    # The cut points are stored once: a sketch merged in another order after
    # a lost executor could give other cuts, and every task must use the same.
    spark = df.sparkSession
    location = work_path(spark, "rank_cuts")
    keyed.groupBy(group).agg(
        F.percentile_approx(key, fractions, 10_000).alias("_cuts")
    ).write.mode("overwrite").parquet(location)
    cuts = bounded_broadcast(spark.read.parquet(location))
    # Bucket = number of cut points strictly below the value: monotone, and
    # equal values land in the same bucket.
    bucketed = keyed.join(cuts, group, "inner").withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(key)))
    ).drop("_cuts")
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop(
        "_n"
    )
    local = Window.partitionBy(group, "_bucket").orderBy(key)
    ranked = bucketed.join(offsets, [group, "_bucket"], "inner").withColumn(
        name, (F.rank().over(local) + F.col("_offset")).cast("int")
    )
    return ranked.drop(key, "_bucket", "_offset")


def top_k_within(
    df: DataFrame,
    group: str,
    value: str,
    k: int,
    ascending: bool = False,
    name: str = "posicao",
    salt_buckets: int = 64,
    salt_on: str | None = None,
) -> DataFrame:
    """Rows whose rank in their ``group`` is at most ``k`` (ties included), with the rank.

    Each group is first split into ``salt_buckets`` parts by a hash of
    ``salt_on``; a row with rank at most k in its group has rank at most k
    in its part, and every row better than it survives too, so ranking the
    survivors again gives exact places. Only about ``k * salt_buckets`` rows
    per group reach the second window.
    """
    key = "_rank_key"
    salt = F.pmod(F.xxhash64(F.col(salt_on or value)), F.lit(salt_buckets))
    keyed = df.withColumn(key, _ordered(value, ascending)).withColumn("_salt", salt)
    local = Window.partitionBy(group, "_salt").orderBy(key)
    survivors = keyed.withColumn("_local", F.rank().over(local)).filter(F.col("_local") <= k)
    ranked = survivors.withColumn(
        name, F.rank().over(Window.partitionBy(group).orderBy(key)).cast("int")
    ).filter(F.col(name) <= k)
    return ranked.drop(key, "_salt", "_local")
