"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_path

#: Words are runs of anything but the ASCII white space characters.
SPACES = r"[\x20\x09-\x0D]+"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once below the shared checkpoint folder and read back.

    Later readers don't recompute it, and a lost executor costs nothing.
    """
    spark = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_place(frame: DataFrame, group: str, order: list[str], place: str) -> DataFrame:
    """Add ``place``: 0, 1, 2, ... within each ``group``, in no more than a bucket's order.

    A group is numbered in many tasks: its rows are dealt into hashed buckets,
    and each bucket starts where the counts of those before it end. ``group``
    must not be null. ``frame`` is evaluated twice, the first time only for
    ``group`` and ``order``.
    """
    buckets = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, [group, "_bucket"])
        .withColumn(place, F.col("_start") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_start")
    )
