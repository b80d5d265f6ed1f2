"""Filing versions: keep the latest restatement, drop exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.partitions import spread_rows
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_back

FILING_KEYS = ("statement", "cd_cvm", "dt_refer")

# Columns that identical ledger rows share: filing, period and account.
ROW_KEY = ("statement", "cd_cvm", "dt_refer", "versao", "ordem_exerc", "cd_conta")


#: Repeated keys that every task may hold: eight bytes each, so more than rows of a dimension.
MAX_REPEATED_KEYS = 5_000_000


def split_repeated(df: DataFrame, key: Sequence[str], rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in two: rows that no other row can equal, and rows that may have equals.

    Identical rows share ``key`` and so its 64-bit hash, NULL parts included.
    Only the hashes are shuffled and counted; those that repeat are stored
    once and, unless there are very many, sent to the tasks that read the wide
    rows. The few different keys that share a hash are in the second part.
    Callers that know the number of ``rows`` save counting them.
    """
    hashed = df.withColumn("_key", F.xxhash64(*key))
    # Most keys are unique: counting before the shuffle would only take memory.
    spread = spread_rows(hashed.select("_key"), df.count() if rows is None else rows, "_key")
    counted = spread.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    spark = df.sparkSession
    location = work_path(spark, "repeated_keys")
    keys = counted.filter(F.col("_n") > 1).select("_key")
    keys.write.parquet(location)
    repeated = bounded_broadcast(read_back(keys, location), MAX_REPEATED_KEYS)
    return tuple(hashed.join(repeated, "_key", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def drop_exact_repeats(df: DataFrame, key: Sequence[str], rows: int | None = None) -> DataFrame:
    """``df`` with rows equal in every column kept once, moving little data.

    Identical rows share ``key``: only rows of repeated keys are compared on
    every column (:func:`split_repeated`).
    """
    unique, suspects = split_repeated(df, key, rows)
    return unique.unionByName(suspects.dropDuplicates())


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], ledger: DataFrame | None = None
) -> DataFrame:
    """Rows that have the greatest ``order`` columns, compared in turn, among those with the same ``keys``.

    The greatest are looked for in ``ledger`` (default: ``rows``). Rows with a
    NULL in any of these columns are dropped. Most keys have one value only, so
    just the others are stored and looked up: they are few, and the wide rows
    meet them without a shuffle.
    """
    found = (ledger if ledger is not None else rows).select(*keys, *order).distinct()
    value = F.struct(*order)
    spans = found.groupBy(*keys).agg(F.max(value).alias("_best"), F.min(value).alias("_least"))
    several = spans.filter("_least < _best").drop("_least")
    location = work_path(rows.sparkSession, "greatest")
    several.write.parquet(location)
    met = rows.dropna(subset=[*keys, *order]).join(bounded_broadcast(read_back(several, location)), list(keys), "left")
    return met.filter(F.col("_best").isNull() | (F.col("_best") == value)).select(*rows.columns)


def latest_versions(
    rows: DataFrame,
    ledger: DataFrame | None = None,
    keys: Sequence[str] = FILING_KEYS,
    distinct: bool = True,
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``rows`` that belong to the highest version of their filing.

    The highest version is taken over ``ledger`` (default: ``rows``
    themselves), so callers can narrow ``rows`` first (current rows, concept
    rows) and still pick the version from the whole table. With ``distinct``,
    rows equal in all columns (NULL equal to NULL) are kept once; given
    ``row_key`` (columns that identical rows share), only rows with a repeated
    key are compared in full.
    """
    kept = keep_greatest(rows, keys, ("versao",), ledger)
    if not distinct:
        return kept
    return drop_exact_repeats(kept, row_key) if row_key else kept.dropDuplicates()
