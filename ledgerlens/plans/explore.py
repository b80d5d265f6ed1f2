"""Exploration of the ledger: coverage, label catalogues, name lookups.

These jobs answer the questions asked before any indicator is trusted:
which companies and years a table covers, which labels a company used for
an account, and which codes belong to a company name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import (
    current_rows,
    filter_label_contains,
    filter_reference_date,
    name_matches,
)
from ledgerlens.schema import STATEMENTS
from ledgerlens.sources.tables import read_ledger

# Label fragments searched by the equity and intermediation label searches.
EQUITY_FRAGMENTS = ("Patrimônio Líquido",)
INTERMEDIATION_FRAGMENTS = ("Intermediação", "Resultado Bruto")


def coverage_frame(ledger: DataFrame) -> DataFrame:
    """Rows and first and last reference date per company code and name."""
    return ledger.groupBy("cd_cvm", "denom_cia").agg(
        F.count(F.lit(1)).alias("total_linhas"),
        F.min("dt_refer").alias("primeiro_ano"),
        F.max("dt_refer").alias("ultimo_ano"),
    )


def entity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the income-statement table per code and name, sorted by code.

    Every row counts, comparatives and repeats included; a renamed company
    gives one row per name. The last two columns hold full dates.
    """
    return coverage_frame(read_ledger(spark, root, ("DRE",))).orderBy("cd_cvm")


def label_catalog(
    ledger: DataFrame, date: str, fragments: Sequence[str] | None = None
) -> DataFrame:
    """Distinct (cd_cvm, denom_cia, ds_conta) of current rows at one date."""
    rows = filter_reference_date(current_rows(ledger), date)
    if fragments:
        rows = filter_label_contains(rows, fragments)
    return rows.select("cd_cvm", "denom_cia", "ds_conta").distinct().orderBy("cd_cvm", "ds_conta")


def account_catalog(spark: SparkSession, root: str, date: str = "2024-12-31") -> DataFrame:
    """Distinct labels each company used in its current income statement at one date."""
    return label_catalog(read_ledger(spark, root, ("DRE",)), date)


def equity_label_search(spark: SparkSession, root: str, date: str = "2024-12-31") -> DataFrame:
    """Equity-related labels of current liabilities statements at one date."""
    return label_catalog(read_ledger(spark, root, ("BPP",)), date, EQUITY_FRAGMENTS)


def intermediation_label_search(
    spark: SparkSession, root: str, date: str = "2024-12-31"
) -> DataFrame:
    """Income-statement labels mentioning intermediation or gross result at one date."""
    return label_catalog(read_ledger(spark, root, ("DRE",)), date, INTERMEDIATION_FRAGMENTS)


def company_lookup(spark: SparkSession, root: str, pattern: str = "velmora|banco") -> DataFrame:
    """Codes and names matching a pattern anywhere in the name, ignoring case.

    The whole income-statement table is searched with no entity filter.
    Distinct pairs are formed first (an aggregation with partial
    pre-aggregation), so the regular expression runs once per pair.
    """
    pairs = read_ledger(spark, root, ("DRE",)).select("cd_cvm", "denom_cia").distinct()
    return pairs.filter(name_matches(pattern)).orderBy("denom_cia")


def company_names(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-NULL company names per statement table."""
    ledger = read_ledger(spark, root)
    return (
        ledger.filter(F.col("denom_cia").isNotNull())
        .select("statement", "denom_cia")
        .distinct()
        .orderBy("statement", "denom_cia")
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total rows held per statement table, repeats and NULLs included."""
    ledger = read_ledger(spark, root)
    found = ledger.groupBy("statement").agg(F.count(F.lit(1)).alias("rows"))
    tables = spark.createDataFrame([(s,) for s in STATEMENTS], "statement string")
    counts = tables.join(found, "statement", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
    order = F.array_position(F.array(*[F.lit(s) for s in STATEMENTS]), F.col("statement"))
    return counts.orderBy(order).select("statement", "rows")


def company_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name a company filed under, with first and last date and filings."""
    ledger = read_ledger(spark, root).filter(F.col("denom_cia").isNotNull())
    return ledger.groupBy("cd_cvm", "denom_cia").agg(
        F.min("dt_refer").alias("primeira"),
        F.max("dt_refer").alias("ultima"),
        F.count_distinct("dt_refer", "versao").alias("filings"),
    )
