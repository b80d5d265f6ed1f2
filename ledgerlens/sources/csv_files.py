"""CSV readers and writers for regulator members and processed statement files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import path_exists

#: Rows in one written file, which one task reads back.
RECORDS_PER_FILE = 250_000

TEXT_LEDGER = T.StructType([T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS])


def read_latin1_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """``;``-separated Latin-1 CSV with a header, as published by the regulator.

    ``ISO-8859-1`` is the charset name Spark accepts; reading Latin-1 as
    UTF-8 would silently corrupt accents. Doubled quotes escape quotes.
    """
    reader = spark.read.options(
        header=True,
        sep=";",
        encoding="ISO-8859-1",
        quote='"',
        escape='"',
        multiLine=True,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_processed_csv(df: DataFrame, path: str) -> None:
    """UTF-8, comma-separated, header, replacing older output; text kept exactly.

    Spaces at the edges are kept (the writer trims them by default) and
    quotes inside fields are doubled. The files are gzipped: ledger text shrinks
    to a small part, and each is read whole by one task in any case.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def empty_text_ledger(spark: SparkSession) -> DataFrame:
    """No rows, with the statement and the ledger columns as text."""
    return spark.createDataFrame([], T.StructType([T.StructField("statement", T.StringType()), *TEXT_LEDGER.fields]))


def read_processed_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(LEDGER_COLUMNS)
) -> DataFrame | None:
    """Read ``columns`` of a processed statement CSV as text; None when it is absent.

    Columns are found by their header names, in any order; those that the file
    lacks are NULL. A quoted field may span lines, so a file is read by one
    task: the writer bounds its files' sizes, and large files from elsewhere
    should be split too.
    """
    if not path_exists(spark, path):
        return None
    found = spark.read.options(
        header=True,
        quote='"',
        escape='"',
        multiLine=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    ).csv(path)
    names = {c.strip().lower(): c for c in found.columns}
    return found.select(*(
        (F.col(f"`{names[c]}`") if c in names else F.lit(None)).cast("string").alias(c) for c in columns))


def infer_csv_schema(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Column types Spark infers from a CSV file's values, one row per column.

    The inference pass is a Spark job over the whole file; only the
    resulting schema (one entry per column) reaches the driver.
    """
    schema = (
        spark.read.options(
            header=True,
            sep=sep,
            encoding=encoding,
            quote='"',
            escape='"',
            multiLine=True,
            inferSchema=True,
            samplingRatio=1.0,
        )
        .csv(path)
        .schema
    )
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, type string")
