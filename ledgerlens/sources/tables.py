"""Stored tables: one Parquet dataset per table below a root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_COLUMNS, STATEMENT_TABLES, STATEMENTS
from ledgerlens.session import is_file


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name (Parquet, with filter and column pushdown)."""
    return spark.read.parquet(table_path(root, name))


def read_statement(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """One ledger table (``DRE``, ``BPP`` or ``BPA``) with its 14 columns."""
    return read_table(spark, root, STATEMENT_TABLES[statement]).select(*LEDGER_COLUMNS)


def read_ledger(
    spark: SparkSession, root: str, statements: Iterable[str] = STATEMENTS
) -> DataFrame:
    """The ledger tables stacked, with a leading ``statement`` column.

    A filter on ``statement`` prunes whole tables: the optimiser folds the
    literal in each branch of the union and drops the branches it excludes.
    """
    frames = [
        read_statement(spark, root, s).select(F.lit(s).alias("statement"), *LEDGER_COLUMNS)
        for s in statements
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_back(frame: DataFrame, path: str) -> DataFrame:
    """What was written from ``frame`` at ``path``; a table without rows has no files to tell its schema."""
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def union_periods(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns become NULL."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` below ``root`` as a stream of its Parquet files.

    A table stored as one file is streamed from its folder with a file-name
    filter (a streaming file source needs a folder); a table stored as a
    folder of parts is streamed from that folder, picking up new parts as
    they land.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root)
    return reader.parquet(path)
