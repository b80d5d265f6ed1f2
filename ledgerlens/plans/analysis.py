"""Analyses of whole filings and long series, for analysts and backtests.

Only the newest version of each filing counts (unless a job looks back in
time), repeated lines count once, and a company that holds a large share of all
rows is spread over tasks: shuffles carry narrow rows, summed up before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import iso_date
from ledgerlens.functions.metrics import growth_percent, percent_ratio, round_metric
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.concepts import concept_sums, tag_concepts
from ledgerlens.operators.ledger import current_rows, with_year
from ledgerlens.operators.versions import latest_versions
from ledgerlens.plans.indicators import previous_year_value
from ledgerlens.schema import CONCEPTS, CURRENT, PRIOR, STATEMENTS
from ledgerlens.sources.tables import read_ledger, read_table

NARROW = ("statement", "cd_cvm", "dt_refer", "versao", "ordem_exerc", "cd_conta", "ds_conta", "vl_conta")


def quarter_ends(first: int = 2011, last: int = 2025) -> list[dt.date]:
    """The last day of every calendar quarter of the years ``first`` to ``last``."""
    starts = (dt.date(y + m // 12, m % 12 + 1, 1) for y in range(first, last + 1) for m in (3, 6, 9, 12))
    return [d - dt.timedelta(days=1) for d in starts]


def point_in_time_panel(spark: SparkSession, root: str, cutoffs: Sequence[dt.date] | None = None) -> DataFrame:
    """Return on equity of every company as it was known at the end of each cut-off day (UTC).

    A filing is known from its earliest receipt in the filing index on, if the
    income statement or the equity statement holds it. At each cut-off a
    company shows the latest known reference date and its highest known
    version, with that version's own amounts: nothing delivered later changes a
    row. Deliveries become intervals in which one of them is the newest, so each
    meets only the cut-offs that fall into its own interval.
    """
    rows = read_ledger(spark, root, ("DRE", "BPP"))
    keys = ["cd_cvm", "dt_refer", "versao"]
    held = rows.select(*keys).distinct()
    received = read_table(spark, root, "dfp_filings").groupBy(*keys).agg(F.min("dt_receb").alias("recebido_em"))
    known = received.filter(iso_date("dt_refer").isNotNull() & F.col("recebido_em").isNotNull()).join(held, keys, "left_semi")

    # What arrives is the newest only if no earlier arrival has a later date or a higher version.
    filing = F.struct("dt_refer", "versao")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recebido_em") / 86_400).cast("int"))  # in UTC, whatever the session's zone
    by_company = Window.partitionBy("cd_cvm").orderBy("day")
    newest = known.groupBy("cd_cvm", day.alias("day")).agg(F.max(F.struct(filing.alias("filing"), "recebido_em")).alias("own"))
    best = newest.withColumn("best", F.max("own").over(by_company.rowsBetween(Window.unboundedPreceding, 0)))
    best = best.withColumn("until", F.lead("day").over(by_company))
    days = sorted(cutoffs if cutoffs is not None else quarter_ends())
    shown = best.select(
        "cd_cvm", "best.filing.dt_refer", "best.filing.versao", "best.recebido_em",
        F.explode(F.filter(F.lit(days).cast("array<date>"), lambda d: (d >= F.col("day")) & (
            F.col("until").isNull() | (d < F.col("until"))))).alias("corte"))

    wanted = ["lucro_liquido", "patrimonio_liquido"]
    own = tag_concepts(current_rows(rows), read_table(spark, root, "concepts"), wanted).dropDuplicates()
    amounts = own.groupBy(*keys).agg(*concept_sums(wanted))
    return shown.join(amounts, keys, "left").select(
        "corte", *keys, "recebido_em", *wanted, round_metric(percent_ratio(*wanted)).alias("roe"))


#: The account that holds a statement's total: assets, liabilities and equity, revenue.
TOTAL_ACCOUNTS = {"BPA": "1", "BPP": "2", "DRE": "3.01"}


def vertical_horizontal_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every account as a share of its statement's total, and its change on the prior year.

    The total is the current amount of :data:`TOTAL_ACCOUNTS` in the same
    filing; the prior year's amount is the filing's own comparative, so a year
    without a filing doesn't matter. An account's two rows meet in one
    aggregation, and the totals, one per filing, are joined to the accounts: no
    filing is gathered in one task.
    """
    ledger = read_ledger(spark, root).select(*NARROW)
    both = ledger.filter(F.col("ordem_exerc").isin(CURRENT, PRIOR))
    filing = ["statement", "cd_cvm", "dt_refer", "versao"]
    rows = latest_versions(both, ledger, distinct=False)
    now, before = F.col("ordem_exerc") == CURRENT, F.col("ordem_exerc") == PRIOR
    accounts = rows.groupBy(*filing, "cd_conta").agg(
        F.bool_or(now).alias("_current"),
        F.max(F.when(now, F.col("ds_conta"))).alias("ds_conta"),  # repeated lines are equal
        F.max(F.when(now, F.col("vl_conta"))).alias("valor"),
        F.max(F.when(before, F.col("vl_conta"))).alias("anterior"),
    ).filter("_current")
    is_total = F.lit(False)
    for s, account in TOTAL_ACCOUNTS.items():
        is_total |= (F.col("statement") == s) & (F.col("cd_conta") == account)
    totals = rows.filter(now & is_total).groupBy(*filing).agg(F.max("vl_conta").alias("_total"))
    return accounts.join(totals, filing, "left").select(
        "statement", "cd_cvm", "dt_refer", "cd_conta", "versao", "ds_conta", "valor",
        round_metric(percent_ratio("valor", "_total")).alias("participacao"), "anterior",
        round_metric(growth_percent("valor", "anterior")).alias("variacao"))


def _newest_concept_rows(spark: SparkSession, root: str, wanted: Sequence[str], statements: Sequence[str], rows: Column) -> DataFrame:
    """Rows of the wanted concepts in the newest filings, repeats once, with ``ano``."""
    ledger = read_ledger(spark, root, statements)
    tagged = tag_concepts(ledger.filter(rows), read_table(spark, root, "concepts"), wanted)
    return with_year(latest_versions(tagged, ledger)).filter("ano IS NOT NULL")


def completed_series(spark: SparkSession, root: str) -> DataFrame:
    """Annual amounts of every concept per company; gaps are filled from the next filing's comparatives.

    ``origem`` says where a value comes from: the year's own filing
    (``proprio``) or the comparative in the one after it (``comparativo``). A
    company's own amount is never replaced, and nothing is interpolated.
    """
    own, prior = F.col("ordem_exerc") == CURRENT, F.col("ordem_exerc") == PRIOR
    rows = _newest_concept_rows(spark, root, CONCEPTS, STATEMENTS, own | prior)
    described = F.when(own, F.col("ano")).otherwise(F.col("ano") - 1)
    sides = rows.groupBy("cd_cvm", "concept", described.alias("ano")).agg(
        F.sum(F.when(own, F.col("vl_conta"))).alias("_own"), F.sum(F.when(prior, F.col("vl_conta"))).alias("_prior"))
    filled = sides.select(
        "cd_cvm", "concept", "ano", F.coalesce("_own", "_prior").alias("valor"),
        F.when(F.col("_own").isNotNull(), "proprio").otherwise("comparativo").alias("origem"))
    return filled.filter("valor IS NOT NULL")


def roe_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each company's change in return on equity, split into profitability and leverage.

    Return on equity is return on assets times leverage. Each factor's change
    counts at the other's mean of both years, so the two effects add up to the
    whole change. Compared is the year before only; without it they are NULL.
    """
    wanted = ["lucro_liquido", "patrimonio_liquido", "ativo_total"]
    rows = _newest_concept_rows(spark, root, wanted, STATEMENTS, F.col("ordem_exerc") == CURRENT)
    panel = rows.groupBy("cd_cvm", "ano").agg(*concept_sums(wanted))
    panel = panel.filter("lucro_liquido IS NOT NULL AND patrimonio_liquido <> 0 AND ativo_total <> 0")
    factors = panel.select(
        "cd_cvm", "ano", percent_ratio("lucro_liquido", "ativo_total").alias("roa"),
        F.try_divide("ativo_total", "patrimonio_liquido").alias("alavancagem"))
    factors = factors.withColumn("roe", F.col("roa") * F.col("alavancagem"))
    changes = factors.select("*", *(previous_year_value(c).alias(f"_{c}") for c in ("roa", "alavancagem", "roe")))

    def effect(factor: str, other: str) -> Column:
        return (F.col(factor) - F.col(f"_{factor}")) * (F.col(other) + F.col(f"_{other}")) / 2

    return changes.select(
        "cd_cvm", "ano", *(round_metric(c).alias(c) for c in ("roa", "alavancagem", "roe")),
        round_metric(F.col("roe") - F.col("_roe")).alias("variacao"),
        round_metric(effect("roa", "alavancagem")).alias("efeito_rentabilidade"),
        round_metric(effect("alavancagem", "roa")).alias("efeito_alavancagem"))
