"""Comparisons between companies and periods: rankings, sector totals, episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import percent_ratio, round_metric
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.concepts import annual_panel, concept_sums, current_concept_rows
from ledgerlens.operators.ledger import current_rows, with_year
from ledgerlens.operators.ranking import rank_within, top_k_within
from ledgerlens.plans.indicators import cagr_frame, efficiency_panel
from ledgerlens.sources.tables import read_ledger, read_table


def roe_panel(ledger: DataFrame, concepts: DataFrame) -> DataFrame:
    """Unrounded ROE per (cd_cvm, ano) from summed net income and equity amounts.

    One aggregation over the current concept rows of both statements; rows
    exist for company-years with any such row.
    """
    rows = current_concept_rows(ledger, concepts, ["lucro_liquido", "patrimonio_liquido"])
    amounts = rows.groupBy("cd_cvm", "ano").agg(
        *concept_sums(["lucro_liquido", "patrimonio_liquido"])
    )
    return amounts.withColumn("roe", percent_ratio("lucro_liquido", "patrimonio_liquido"))


def roe_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most profitable companies each year by return on equity.

    Ties share a place, so a year may list more than ``k`` companies. The
    top places are found per year in parallel parts before a final ranking
    of the few survivors (:func:`top_k_within`).
    """
    panel = roe_panel(read_ledger(spark, root, ("DRE", "BPP")), read_table(spark, root, "concepts"))
    valid = panel.filter(F.col("roe").isNotNull())
    ranked = top_k_within(valid, "ano", "roe", k, ascending=False, salt_on="cd_cvm")
    return ranked.select("ano", "posicao", "cd_cvm", round_metric("roe").alias("roe"))


def efficiency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked within each year by efficiency ratio, lowest first.

    Every company-year with a ratio gets its place; the exact rank is
    computed over value ranges of each year (:func:`rank_within`), so a year
    is not sorted in one task.
    """
    panel = efficiency_panel(read_ledger(spark, root, ("DRE",)), read_table(spark, root, "concepts"))
    valid = panel.filter(F.col("ratio").isNotNull())
    ranked = rank_within(valid, "ano", "ratio", ascending=True)
    return ranked.select("ano", "cd_cvm", round_metric("ratio").alias("eficiencia"), "posicao")


def growth_ranking(
    spark: SparkSession,
    root: str,
    metric: str = "lucro_liquido",
    k: int = 10,
    start: int = 2016,
    end: int = 2024,
) -> DataFrame:
    """Top ``k`` companies by compound growth of net income or revenue.

    A top-k report: order by unrounded growth descending, ties by code.
    """
    if metric not in ("lucro_liquido", "receita_financeira"):
        raise ValueError(f"unknown metric {metric!r}")
    growth = cagr_frame(
        read_ledger(spark, root, ("DRE",)), read_table(spark, root, "concepts"), metric, start, end
    ).filter(F.col("cagr").isNotNull())
    top = growth.orderBy(F.col("cagr").desc(), F.col("cd_cvm").asc()).limit(k)
    order = Window.orderBy(F.col("cagr").desc(), F.col("cd_cvm").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("posicao"),
        "cd_cvm",
        round_metric("cagr").alias("cagr"),
    )


def listed(df: DataFrame, entities: DataFrame, columns=("cd_cvm",)) -> DataFrame:
    """Join ``df`` to the listed companies (size-checked broadcast)."""
    return df.join(bounded_broadcast(entities.select(*columns)), "cd_cvm", "inner")


def sector_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Sector totals per year for the listed companies, and sector ROE.

    Only company-years with both net income and equity amounts count.
    """
    panel = roe_panel(read_ledger(spark, root, ("DRE", "BPP")), read_table(spark, root, "concepts"))
    both = panel.filter(F.col("lucro_liquido").isNotNull() & F.col("patrimonio_liquido").isNotNull())
    rows = listed(both, read_table(spark, root, "entities"), ("cd_cvm", "sector"))
    totals = rows.groupBy("sector", "ano").agg(
        F.count(F.lit(1)).alias("empresas"),
        F.sum("lucro_liquido").alias("lucro_total"),
        F.sum("patrimonio_liquido").alias("patrimonio_total"),
    )
    return totals.withColumn(
        "roe_setor", round_metric(percent_ratio("lucro_total", "patrimonio_total"))
    )


def margin_vs_policy_rate(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sector financial margin of listed companies beside the policy rate.

    Margin sums gross result over revenue among company-years with non-zero
    revenue; each series also gets its change from the exact previous year,
    in points, from unrounded values.
    """
    ledger = read_ledger(spark, root, ("DRE",))
    panel = annual_panel(
        ledger, read_table(spark, root, "concepts"), ["receita_financeira", "resultado_bruto"]
    )
    rows = listed(panel, read_table(spark, root, "entities"))
    counted = (F.col("receita_financeira").isNotNull()) & (F.col("receita_financeira") != 0)
    yearly = rows.groupBy("ano").agg(
        F.sum(F.when(counted, F.col("resultado_bruto"))).alias("_rb"),
        F.sum(F.when(counted, F.col("receita_financeira"))).alias("_rf"),
        F.max(counted.cast("int")).alias("_any"),
    )
    yearly = yearly.withColumn(
        "margem",
        F.when(F.col("_any") == 1, percent_ratio(F.coalesce("_rb", F.lit(0.0)), "_rf")),
    )
    rates = bounded_broadcast(read_table(spark, root, "rates").select("ano", "rate"))
    previous_rates = rates.select(
        (F.col("ano") + 1).alias("ano"), F.col("rate").alias("_rate_prev")
    )
    # The previous year's margin is joined on ano + 1, so a gap in the years
    # never yields a change; rates come from their own table for both years.
    previous_margin = yearly.select(
        (F.col("ano") + 1).alias("ano"), F.col("margem").alias("_margem_prev")
    )
    both = (
        yearly.join(rates, "ano", "left")
        .join(previous_rates, "ano", "left")
        .join(previous_margin, "ano", "left")
    )
    return both.select(
        "ano",
        round_metric("margem").alias("margem_setor"),
        "rate",
        round_metric(F.col("margem") - F.col("_margem_prev")).alias("margem_variacao"),
        round_metric(F.col("rate") - F.col("_rate_prev")).alias("rate_variacao"),
    )


def crisis_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each company's mean ROE during a crisis period against the year before.

    Episodes are few; they are broadcast and joined to the company-year ROE
    panel on a year range, which Spark runs as a broadcast nested-loop join
    with the range as the condition (no pairs within a company are formed).
    """
    ledger = read_ledger(spark, root, ("DRE", "BPP"))
    concepts = read_table(spark, root, "concepts")
    roe = roe_panel(ledger, concepts).select("cd_cvm", "ano", "roe")
    dre_years = with_year(current_rows(ledger.filter(F.col("statement") == "DRE")))
    years = dre_years.select("cd_cvm", "ano").distinct()
    company_years = years.join(roe, ["cd_cvm", "ano"], "left")
    episodes = bounded_broadcast(read_table(spark, root, "episodes"))
    in_range = (F.col("ano") >= F.col("start_year") - 1) & (F.col("ano") <= F.col("end_year"))
    tagged = company_years.join(episodes, in_range, "inner")
    during = (F.col("ano") >= F.col("start_year")) & F.col("roe").isNotNull()
    per = tagged.groupBy("episode", "cd_cvm").agg(
        F.max(F.when(F.col("ano") == F.col("start_year") - 1, F.col("roe"))).alias("antes"),
        F.avg(F.when(during, F.col("roe"))).alias("durante"),
    )
    return per.select(
        "episode",
        "cd_cvm",
        round_metric("antes").alias("roe_antes"),
        round_metric("durante").alias("roe_durante"),
        round_metric(F.col("durante") - F.col("antes")).alias("variacao"),
    )


def approx_roe_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate ROE quartiles per year (Greenwald-Khanna sketches, mergeable).

    ``percentile_approx`` returns members of the data with a rank error of
    at most ``n / accuracy``.
    """
    panel = roe_panel(read_ledger(spark, root, ("DRE", "BPP")), read_table(spark, root, "concepts"))
    valid = panel.filter(F.col("roe").isNotNull())
    q = valid.groupBy("ano").agg(
        F.count(F.lit(1)).alias("empresas"),
        F.percentile_approx("roe", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "ano",
        "empresas",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def approx_filer_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct filing companies per statement and year (HyperLogLog++)."""
    ledger = with_year(read_ledger(spark, root))
    return ledger.groupBy("statement", "ano").agg(
        F.approx_count_distinct("cd_cvm", rsd).alias("empresas")
    )
