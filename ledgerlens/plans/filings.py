"""The filing index: delivered versions, deadlines and reconciliation with the ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import filing_deadline_end, year_of
from ledgerlens.schema import CURRENT, PRIOR
from ledgerlens.sources.tables import read_ledger, read_table

FILING = ("cd_cvm", "dt_refer", "versao")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def filing_index_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Indexed filings without ledger lines, and filings with lines but no index entry.

    Both sides are aggregated to one row per filing before a full outer
    join on (cd_cvm, dt_refer, versao).
    """
    index = read_table(spark, root, "dfp_filings").groupBy(*FILING).agg(
        F.count(F.lit(1)).alias("index_rows")
    )
    lines = read_ledger(spark, root).groupBy(*FILING).agg(
        F.sort_array(F.collect_set("statement")).alias("statements")
    )
    both = index.join(lines, list(FILING), "full_outer")
    issue = F.when(F.col("statements").isNull(), F.lit("no_lines")).when(
        F.col("index_rows").isNull(), F.lit("no_index")
    )
    return both.select(
        *FILING,
        issue.alias("issue"),
        F.coalesce("statements", F.array().cast("array<string>")).alias("statements"),
        F.coalesce("index_rows", F.lit(0).cast("bigint")).alias("index_rows"),
    ).filter(F.col("issue").isNotNull())


def filing_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per company and date: deliveries, versions, latest version and arrival span."""
    index = read_table(spark, root, "dfp_filings")
    return index.groupBy("cd_cvm", "dt_refer").agg(
        F.count(F.lit(1)).alias("entregas"),
        F.count_distinct("versao").alias("versoes"),
        F.max("versao").alias("ultima_versao"),
        F.min("dt_receb").alias("primeira_entrega"),
        F.max("dt_receb").alias("ultima_entrega"),
    )


def late_flag(receipt: str = "dt_receb", refer: str = "dt_refer") -> Column:
    """Whether a delivery arrived after the deadline's last day (UTC)."""
    return utc_date(receipt) > filing_deadline_end(refer)


def late_filings(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries received after the three-month filing deadline, with days late."""
    index = read_table(spark, root, "dfp_filings")
    deadline = filing_deadline_end("dt_refer")
    late = index.filter(deadline.isNotNull() & (utc_date("dt_receb") > deadline))
    return late.select(
        "id_doc",
        "cd_cvm",
        "dt_refer",
        "versao",
        "dt_receb",
        F.datediff(utc_date("dt_receb"), deadline).cast("int").alias("dias_atraso"),
    )


def late_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Restated versions that arrived after the next year's filing, which repeats the old values.

    The published filing is the last one for the next year that was delivered
    before the restatement. ``comparativos`` counts the accounts that both
    report for the restated year, ``alterados`` those whose amounts differ.
    Ledger rows are looked up by filing and meet in one aggregation per
    account, so the two filings are never joined line by line.
    """
    index = read_table(spark, root, "dfp_filings").select(
        "id_doc", "cd_cvm", "dt_refer", "versao", "dt_receb", year_of("dt_refer").alias("ano")
    )
    restated = index.filter("versao > 1 AND ano IS NOT NULL").distinct()
    following = index.select(
        "cd_cvm",
        (F.col("ano") - 1).alias("ano"),
        F.struct("dt_receb", "versao", "id_doc", "dt_refer").alias("published"),
    )
    late = (
        restated.join(following, ["cd_cvm", "ano"])
        .filter("published.dt_receb < dt_receb")
        .groupBy("id_doc", "cd_cvm", "dt_refer", "versao", "dt_receb")
        .agg(F.max("published").alias("published"))
    )
    sides = late.select("id_doc", "cd_cvm", F.explode(F.array(
        F.struct("dt_refer", "versao", F.lit(CURRENT).alias("ordem_exerc")),
        F.struct("published.dt_refer", "published.versao", F.lit(PRIOR).alias("ordem_exerc")),
    )).alias("side")).select("id_doc", "cd_cvm", "side.*")
    amount = F.col("vl_conta")
    accounts = (
        read_ledger(spark, root)
        .filter(F.col("ordem_exerc").isin(CURRENT, PRIOR))
        .join(sides, ["cd_cvm", "dt_refer", "versao", "ordem_exerc"])
        .groupBy("id_doc", "statement", "cd_conta")
        .agg(
            (F.min("ordem_exerc") != F.max("ordem_exerc")).alias("both"),
            (F.coalesce(F.min(amount) != F.max(amount), F.lit(False))
             | (F.count(amount).between(1, F.count(F.lit(1)) - 1))).alias("differs"),
        )
        .filter("both")
        .groupBy("id_doc")
        .agg(F.count(F.lit(1)).alias("comparativos"), F.count_if("differs").alias("alterados"))
    )
    return late.join(accounts, "id_doc", "left").select(
        "id_doc",
        "cd_cvm",
        "dt_refer",
        "versao",
        "dt_receb",
        F.col("published.id_doc").alias("id_publicado"),
        F.col("published.dt_receb").alias("publicado_em"),
        F.coalesce("comparativos", F.lit(0)).cast("bigint").alias("comparativos"),
        F.coalesce("alterados", F.lit(0)).cast("bigint").alias("alterados"),
    )
