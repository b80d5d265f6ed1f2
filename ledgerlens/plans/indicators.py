"""Indicators per company and period: ROE, margin, efficiency, growth.

Every job reads the stored ledger tables below ``root`` and the concepts
dictionary. Only current rows count (``ordem_exerc = 'ÚLTIMO'``): each filing
repeats the prior year as a comparative, which would otherwise double
every measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import (
    compound_growth,
    growth_percent,
    percent_ratio,
    round_metric,
)
from ledgerlens.operators.concepts import (
    annual_panel,
    concept_amounts,
    concept_sums,
    current_concept_rows,
    tag_concepts,
)
from ledgerlens.operators.ledger import current_rows, with_year
from ledgerlens.operators.versions import ROW_KEY, latest_versions
from ledgerlens.schema import CONCEPTS, LEDGER_COLUMNS
from ledgerlens.sources.tables import read_back, read_ledger, read_table
from ledgerlens.session import work_path


def _concepts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "concepts")


# --- per filing ------------------------------------------------------------


def roe_by_filing(ledger: DataFrame, concepts: DataFrame) -> DataFrame:
    """Pairs of current net-income and same-date equity rows with their ratio.

    One row per matching pair on (dt_refer, cd_cvm): unmatched rows drop out
    and several versions or repeats multiply, as an inner join does. The
    company name comes from the net-income row.
    """
    rows = current_concept_rows(
        ledger.filter(F.col("statement").isin("DRE", "BPP")),
        concepts,
        ["lucro_liquido", "patrimonio_liquido"],
    )
    income = rows.filter(
        (F.col("statement") == "DRE") & (F.col("concept") == "lucro_liquido")
    ).select("dt_refer", "cd_cvm", "denom_cia", F.col("vl_conta").alias("lucro_liquido"))
    equity = rows.filter(
        (F.col("statement") == "BPP") & (F.col("concept") == "patrimonio_liquido")
    ).select("dt_refer", "cd_cvm", F.col("vl_conta").alias("patrimonio_liquido"))
    joined = income.join(equity, ["dt_refer", "cd_cvm"], "inner")
    return joined.select(
        "dt_refer",
        "cd_cvm",
        "denom_cia",
        "lucro_liquido",
        "patrimonio_liquido",
        round_metric(percent_ratio("lucro_liquido", "patrimonio_liquido")).alias(
            "roe_percentual"
        ),
    )


def return_on_equity(spark: SparkSession, root: str) -> DataFrame:
    """Return on equity per company and reference date, in percent.

    Same-date equity is used (not an average), and the result is sorted by
    company name and date.
    """
    ledger = read_ledger(spark, root, ("DRE", "BPP"))
    return (
        roe_by_filing(ledger, _concepts(spark, root))
        .drop("cd_cvm")
        .orderBy("denom_cia", "dt_refer")
    )


def net_income_series(spark: SparkSession, root: str) -> DataFrame:
    """Every current net-income line, no aggregation, sorted by name and date."""
    ledger = read_ledger(spark, root, ("DRE",))
    rows = current_concept_rows(ledger, _concepts(spark, root), ["lucro_liquido"])
    return rows.select(
        "dt_refer", "cd_cvm", "denom_cia", F.col("vl_conta").alias("lucro_liquido")
    ).orderBy("denom_cia", "dt_refer")


def financial_margin(spark: SparkSession, root: str) -> DataFrame:
    """Gross intermediation result over intermediation revenue, in percent.

    One conditional aggregation over current income-statement rows grouped
    by (dt_refer, cd_cvm, denom_cia): every group yields a row even without
    the labels (amounts 0, margin NULL), so labels are not pre-filtered.
    """
    ledger = read_ledger(spark, root, ("DRE",))
    rows = tag_concepts(
        current_rows(ledger),
        _concepts(spark, root),
        ["receita_financeira", "resultado_bruto"],
        how="left",
    )
    sums = rows.groupBy("dt_refer", "cd_cvm", "denom_cia").agg(
        *concept_sums(["receita_financeira", "resultado_bruto"])
    )
    rf = F.coalesce(F.col("receita_financeira"), F.lit(0.0))
    rb = F.coalesce(F.col("resultado_bruto"), F.lit(0.0))
    return sums.select(
        "dt_refer",
        "denom_cia",
        rf.alias("receita_financeira"),
        rb.alias("resultado_bruto"),
        round_metric(percent_ratio(rb, rf)).alias("margem_financeira"),
    ).orderBy("denom_cia", "dt_refer")


def concept_facts_frame(ledger: DataFrame, concepts: DataFrame) -> DataFrame:
    """One amount per company, reference date and concept, whatever the spelling."""
    rows = current_concept_rows(ledger, concepts)
    return rows.groupBy("cd_cvm", "dt_refer", "concept").agg(
        F.sum("vl_conta").alias("valor"),
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("versao").alias("versoes"),
    )


def concept_facts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Harmonised long table, written as a table partitioned by concept.

    Returns the table read back from ``target`` (default: a fresh folder in
    the shared work area).
    """
    facts = concept_facts_frame(read_ledger(spark, root), _concepts(spark, root))
    target = target or work_path(spark, "concept_facts")
    # Rebalance: adaptive execution sizes the files and keeps each concept's
    # rows together, instead of every task writing a file per concept.
    facts.hint("rebalance", "concept").write.mode("overwrite").partitionBy("concept").parquet(target)
    return read_back(facts, target).select(
        "cd_cvm", "dt_refer", "concept", "valor", "linhas", "versoes"
    )


def concept_panel_frame(ledger: DataFrame, concepts: DataFrame) -> DataFrame:
    """Wide panel: one row per (cd_cvm, dt_refer) with a current row in any table."""
    rows = tag_concepts(current_rows(ledger), concepts, how="left")
    return rows.groupBy("cd_cvm", "dt_refer").agg(*concept_sums(CONCEPTS))


def concept_panel(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Wide annual panel for dashboards, written as a table partitioned by year."""
    panel = with_year(concept_panel_frame(read_ledger(spark, root), _concepts(spark, root)))
    target = target or work_path(spark, "concept_panel")
    panel.hint("rebalance", "ano").write.mode("overwrite").partitionBy("ano").parquet(
        target
    )
    return read_back(panel, target).select("cd_cvm", "dt_refer", *CONCEPTS)


# --- growth ----------------------------------------------------------------


def previous_year_value(value: str, keys: tuple[str, ...] = ("cd_cvm",)):
    """The value of the row one year earlier in the same partition, else NULL.

    A plain lag would bridge a missing year; the year check prevents that.
    """
    w = Window.partitionBy(*keys).orderBy("ano")
    return F.when(F.lag("ano").over(w) == F.col("ano") - 1, F.lag(value).over(w))


def concept_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of every harmonised concept per company, in percent."""
    amounts = concept_amounts(read_ledger(spark, root), _concepts(spark, root)).filter(
        F.col("valor").isNotNull()
    )
    out = amounts.withColumn("anterior", previous_year_value("valor", ("cd_cvm", "concept")))
    return out.select(
        "cd_cvm",
        "concept",
        "ano",
        "valor",
        "anterior",
        round_metric(growth_percent("valor", "anterior")).alias("yoy"),
    )


def total_assets_series(spark: SparkSession, root: str) -> DataFrame:
    """Total assets per company and year with yearly growth, from the asset statement."""
    amounts = (
        current_concept_rows(
            read_ledger(spark, root, ("BPA",)), _concepts(spark, root), ["ativo_total"]
        )
        .groupBy("cd_cvm", "ano")
        .agg(F.sum("vl_conta").alias("ativo_total"))
        .filter(F.col("ativo_total").isNotNull())
    )
    out = amounts.withColumn("anterior", previous_year_value("ativo_total"))
    return out.select(
        "cd_cvm",
        "ano",
        "ativo_total",
        "anterior",
        round_metric(growth_percent("ativo_total", "anterior")).alias("crescimento"),
    )


def efficiency_panel(ledger: DataFrame, concepts: DataFrame) -> DataFrame:
    """Administrative expenses over operating revenue per company-year (unrounded)."""
    panel = annual_panel(ledger, concepts, ["despesas_adm", "receitas_operacionais"])
    return panel.withColumn(
        "ratio", percent_ratio(F.abs(F.col("despesas_adm")), F.col("receitas_operacionais"))
    )


def efficiency_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency ratio per company and year, in percent; lower is better."""
    panel = efficiency_panel(read_ledger(spark, root, ("DRE",)), _concepts(spark, root))
    return panel.select(
        "cd_cvm",
        "ano",
        "despesas_adm",
        "receitas_operacionais",
        round_metric("ratio").alias("eficiencia"),
    )


def _yoy_of(spark: SparkSession, root: str, concept: str, names: tuple[str, str, str]):
    value, previous, rate = names
    panel = annual_panel(read_ledger(spark, root, ("DRE",)), _concepts(spark, root), [concept])
    out = panel.withColumnRenamed(concept, value).withColumn(
        previous, previous_year_value(value)
    )
    return out.select(
        "cd_cvm",
        "ano",
        value,
        previous,
        round_metric(growth_percent(value, previous)).alias(rate),
    )


def yoy_net_income(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of net income per company, in percent.

    Divides by the signed previous value, so -50 to 100 is -300%. NULL when
    the previous year is absent (a gap is never bridged) or zero.
    """
    return _yoy_of(spark, root, "lucro_liquido", ("lucro_liquido", "lucro_anterior", "yoy_lucro"))


def yoy_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of intermediation revenue per company, in percent."""
    return _yoy_of(
        spark, root, "receita_financeira", ("receita", "receita_anterior", "yoy_receita")
    )


def cagr_frame(
    ledger: DataFrame, concepts: DataFrame, concept: str, start: int, end: int
) -> DataFrame:
    """Start and end amounts of a concept and their compound annual growth.

    One row per company with any current income-statement row, from a single
    aggregation by company over current rows (partial aggregation first).
    """
    rows = with_year(
        tag_concepts(current_rows(ledger), concepts, [concept], how="left")
    )
    hit = F.col("concept") == F.lit(concept)
    per_company = rows.groupBy("cd_cvm").agg(
        F.sum(F.when(hit & (F.col("ano") == start), F.col("vl_conta"))).alias("inicial"),
        F.sum(F.when(hit & (F.col("ano") == end), F.col("vl_conta"))).alias("final"),
    )
    return per_company.withColumn("cagr", compound_growth("inicial", "final", end - start))


def cagr_net_income(
    spark: SparkSession, root: str, start: int = 2016, end: int = 2024
) -> DataFrame:
    """Compound annual growth of net income between two fixed years, in percent."""
    out = cagr_frame(
        read_ledger(spark, root, ("DRE",)), _concepts(spark, root), "lucro_liquido", start, end
    )
    return out.select(
        "cd_cvm",
        F.col("inicial").alias("lucro_inicial"),
        F.col("final").alias("lucro_final"),
        round_metric("cagr").alias("cagr_lucro"),
    )


def cagr_revenue(spark: SparkSession, root: str, start: int = 2016, end: int = 2024) -> DataFrame:
    """Compound annual growth of intermediation revenue between two fixed years."""
    out = cagr_frame(
        read_ledger(spark, root, ("DRE",)),
        _concepts(spark, root),
        "receita_financeira",
        start,
        end,
    )
    return out.select(
        "cd_cvm",
        F.col("inicial").alias("receita_inicial"),
        F.col("final").alias("receita_final"),
        round_metric("cagr").alias("cagr_receita"),
    )


def indicator_frame(
    ledger: DataFrame, concepts: DataFrame, start: int = 2016, end: int = 2024
) -> DataFrame:
    """Every indicator per company and year with a current income-statement row.

    One aggregation builds the company-year panel from the income statement
    and the equity rows; one window partitioned by company then adds the
    previous year's amounts and the fixed-year growth endpoints.
    """
    wanted = [c for c in CONCEPTS if c != "ativo_total"]
    panel = annual_panel(ledger, concepts, wanted)
    by_company = Window.partitionBy("cd_cvm")

    def at(year: int, concept: str):
        return F.max(F.when(F.col("ano") == year, F.col(concept))).over(by_company)

    return panel.select(
        "cd_cvm",
        "ano",
        round_metric(percent_ratio("lucro_liquido", "patrimonio_liquido")).alias("roe"),
        round_metric(percent_ratio("resultado_bruto", "receita_financeira")).alias("margem"),
        round_metric(
            percent_ratio(F.abs(F.col("despesas_adm")), F.col("receitas_operacionais"))
        ).alias("eficiencia"),
        round_metric(
            growth_percent("lucro_liquido", previous_year_value("lucro_liquido"))
        ).alias("yoy_lucro"),
        round_metric(
            growth_percent("receita_financeira", previous_year_value("receita_financeira"))
        ).alias("yoy_receita"),
        round_metric(
            compound_growth(at(start, "lucro_liquido"), at(end, "lucro_liquido"), end - start)
        ).alias("cagr_lucro"),
        round_metric(
            compound_growth(
                at(start, "receita_financeira"), at(end, "receita_financeira"), end - start
            )
        ).alias("cagr_receita"),
    )


def indicator_view(
    spark: SparkSession,
    root: str,
    name: str = "indicadores",
    target: str | None = None,
    start: int = 2016,
    end: int = 2024,
) -> DataFrame:
    """All indicators in one saved table that later sessions can read.

    The result is written as Parquet to ``target`` (default: a fresh folder
    in the shared work area) and registered in the catalog as table
    ``name`` over that location, replacing an earlier registration.
    """
    frame = indicator_frame(
        read_ledger(spark, root, ("DRE", "BPP")), _concepts(spark, root), start, end
    )
    target = target or work_path(spark, name)
    frame.write.mode("overwrite").parquet(target)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=target, source="parquet")
    return spark.table(name)


def return_on_equity_latest(spark: SparkSession, root: str) -> DataFrame:
    """ROE per company and year from the latest filing version only.

    Restatements and repeated lines do not multiply or add: each table keeps
    its highest version per (cd_cvm, dt_refer) and one copy of repeated rows
    before the amounts are summed.
    """
    ledger = read_ledger(spark, root, ("DRE", "BPP"))
    concept_rows = tag_concepts(
        current_rows(ledger), _concepts(spark, root), ["lucro_liquido", "patrimonio_liquido"]
    )
    rows = latest_versions(concept_rows, ledger)
    per_filing = rows.groupBy("cd_cvm", "dt_refer").agg(
        F.max(F.when(F.col("statement") == "DRE", F.col("versao"))).alias("versao_dre"),
        F.max(F.when(F.col("statement") == "BPP", F.col("versao"))).alias("versao_bpp"),
        *concept_sums(["lucro_liquido", "patrimonio_liquido"]),
    )
    both = per_filing.filter(F.col("versao_dre").isNotNull() & F.col("versao_bpp").isNotNull())
    return both.select(
        "cd_cvm",
        "dt_refer",
        "versao_dre",
        "versao_bpp",
        "lucro_liquido",
        "patrimonio_liquido",
        round_metric(percent_ratio("lucro_liquido", "patrimonio_liquido")).alias("roe"),
    )


def normalise_currency_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger amount in thousands of currency units (``vl_mil``).

    Amounts filed in units are divided by 1000; thousands stay; any other
    scale, or a NULL amount, gives NULL.
    """
    ledger = read_ledger(spark, root)
    scale = F.upper(F.trim(F.col("escala_moeda")))
    vl_mil = (
        F.when(scale == "UNIDADE", F.col("vl_conta") / F.lit(1000.0))
        .when(scale == "MIL", F.col("vl_conta"))
    )
    return ledger.select("statement", *LEDGER_COLUMNS, vl_mil.alias("vl_mil"))


def concept_panel_latest(spark: SparkSession, root: str) -> DataFrame:
    """Wide panel from the latest filing version only, exact repeats counted once.

    Like the concept panel, one row per (cd_cvm, dt_refer) with a current
    row in any table, but restated versions and repeated lines no longer add
    up: each statement keeps its highest version per company and date.
    """
    ledger = read_ledger(spark, root)
    concept_rows = tag_concepts(current_rows(ledger), _concepts(spark, root), how="left")
    rows = latest_versions(concept_rows, ledger, row_key=ROW_KEY)
    return rows.groupBy("cd_cvm", "dt_refer").agg(*concept_sums(CONCEPTS))


def restated_indicators(spark: SparkSession, root: str) -> DataFrame:
    """ROE and financial margin of every filed version of restated filings.

    For each company and reference date filed in more than one version,
    one row per version with the indicators computed from that version's
    own current rows (exact repeats once), and the change in points from
    the version before it. Shows how much a restatement moved the numbers.
    """
    ledger = read_ledger(spark, root, ("DRE", "BPP"))
    wanted = ["lucro_liquido", "patrimonio_liquido", "receita_financeira", "resultado_bruto"]
    rows = tag_concepts(current_rows(ledger), _concepts(spark, root), wanted).dropDuplicates()
    per_version = rows.groupBy("cd_cvm", "dt_refer", "versao").agg(*concept_sums(wanted))
    ratios = per_version.select(
        "cd_cvm",
        "dt_refer",
        "versao",
        percent_ratio("lucro_liquido", "patrimonio_liquido").alias("_roe"),
        percent_ratio("resultado_bruto", "receita_financeira").alias("_margem"),
    )
    filing = Window.partitionBy("cd_cvm", "dt_refer")
    ordered = filing.orderBy("versao")
    out = ratios.select(
        "*",
        F.count(F.lit(1)).over(filing).alias("_versions"),
        F.lag("versao").over(ordered).alias("versao_anterior"),
        (F.col("_roe") - F.lag("_roe").over(ordered)).alias("_roe_change"),
        (F.col("_margem") - F.lag("_margem").over(ordered)).alias("_margem_change"),
    )
    return out.filter(F.col("_versions") > 1).select(
        "cd_cvm",
        "dt_refer",
        "versao",
        "versao_anterior",
        round_metric("_roe").alias("roe"),
        round_metric("_margem").alias("margem"),
        round_metric("_roe_change").alias("roe_variacao"),
        round_metric("_margem_change").alias("margem_variacao"),
    )
