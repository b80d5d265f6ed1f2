"""From raw deliveries to tables that people use: merge, gate and preview.

All jobs open each archive once and stage its rows. Archives and members that
can't be read are reported in a table and in the log; they never stop a job.
Tables of one job are replaced together (:mod:`ledgerlens.sources.published`).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import compound_growth, growth_percent, percent_ratio, round_metric
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.concepts import annual_panel, concept_sums, tag_concepts
from ledgerlens.operators.ledger import current_rows, with_year
from ledgerlens.operators.ranking import rank_within
from ledgerlens.operators.versions import FILING_KEYS, ROW_KEY, drop_exact_repeats, keep_greatest
from ledgerlens.plans.indicators import previous_year_value
from ledgerlens.plans.ingest import code_number, report_problems, stage_members, typed_text_ledger
from ledgerlens.schema import CURRENT, LEDGER_COLUMNS, STATEMENTS
from ledgerlens.session import work_path
from ledgerlens.sources.archives import read_landing_zone
from ledgerlens.sources.published import publish_tables, published_table
from ledgerlens.sources.tables import read_back, read_ledger, read_table

log = logging.getLogger(__name__)

MERGED_NAMES = {s: f"ledger_{s.lower()}" for s in STATEMENTS}
ACCEPTED_NAMES = {s: f"accepted_{s.lower()}" for s in STATEMENTS} | {
    "rejected": "rejected_filings", "unplaced": "rows_without_filing"}


def tells_filing() -> Column:
    """Whether a member's text row tells its filing: reference date, and numbers for company and version."""
    return F.col("dt_refer").isNotNull() & code_number("cd_cvm").isNotNull() & F.col("versao").try_cast("int").isNotNull()


def delivered_rows(staged: DataFrame, *more: Column) -> DataFrame:
    """Typed ledger rows of staged members that tell their filing, with the archive's ``path``."""
    rows = staged.filter(F.col("problem").isNull() & tells_filing())
    return typed_text_ledger(rows.select("path", "statement", *LEDGER_COLUMNS, *more))


def unplaced_rows(staged: DataFrame) -> DataFrame:
    """The other data rows, as they came."""
    return staged.filter(F.col("problem").isNull() & ~tells_filing()).select("path", "statement", *LEDGER_COLUMNS)


def with_deliveries(ledger: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored and delivered rows together; stored ones have an empty ``path``, the least of all."""
    return ledger.withColumn("path", F.lit("")).unionByName(delivered)


def newest_filings(rows: DataFrame) -> DataFrame:
    """Rows of the highest version per statement, company and date, from one source.

    That is the archive with the greatest path that carries it, else the stored
    ledger. Rows equal in all columns stay once. The filings are listed first,
    with their numbers of rows: what follows needs no other look at all rows to
    count them or to find the newest. Repeats are looked for among the rows as
    stored: counting and hashing those takes the least work.
    """
    order = ("versao", "path")
    filings = rows.groupBy(*FILING_KEYS, *order).agg(F.count(F.lit(1)).alias("rows"))
    location = work_path(rows.sparkSession, "filings")
    filings.write.parquet(location)
    filings = read_back(filings, location)
    total = filings.agg(F.sum("rows")).first()[0] or 0
    once = drop_exact_repeats(rows, (*ROW_KEY, "path"), total)
    return keep_greatest(once, FILING_KEYS, order, filings).drop("path")


def _empty_files(archives: DataFrame, statements: Sequence[str]) -> DataFrame:
    """Every statement of the files without a byte, which Spark lists but doesn't open, as missing."""
    listed = [(f.replace("file:///", "file:/", 1),) for f in archives.inputFiles()]
    empty = archives.sparkSession.createDataFrame(listed, "path string").join(archives.select("path"), "path", "left_anti")
    return empty.select("path", F.explode(F.array(*map(F.lit, statements))).alias("statement"), F.lit("missing").alias("problem"))


def _report_unplaced(staged: DataFrame, path: str, job: str) -> None:
    """Write the rows that tell no filing at ``path``; log how many there are."""
    unplaced = unplaced_rows(staged)
    unplaced.write.mode("overwrite").parquet(path)
    if n := read_back(unplaced, path).count():
        log.warning("%s: %s rows without company, date or version, listed in %s", job, n, path)


def merge_deliveries(
    spark: SparkSession,
    root: str,
    landing: str,
    target: str | None = None,
    years: Sequence[int] = tuple(range(2016, 2026)),
    statements: Sequence[str] = STATEMENTS,
) -> DataFrame:
    """Bring the statement tables up to date from the archives in the folder ``landing``.

    Only archives of ``years`` are opened, and in them the members of
    ``statements`` of the archive's own year. Each company and date then keeps
    only its newest filing (:func:`newest_filings`). The first run starts from
    the ledgers below ``root``, later ones from what they find at ``target``.
    All three tables are replaced in one step and named ``ledger_dre``,
    ``ledger_bpp`` and ``ledger_bpa``. Rows that tell no filing, unreadable
    archives and missing members are listed below ``target/reports``.
    """
    target = target or work_path(spark, "merge_deliveries")
    archives = read_landing_zone(spark, landing, years)
    reports = f"{target}/reports/{uuid.uuid4().hex[:16]}"
    staged = stage_members(archives, f"{reports}/members", statements, own_year=True)
    problems = staged.select("path", "statement", "problem").unionByName(_empty_files(archives, statements))
    report_problems(problems, f"{reports}/problems", "merge_deliveries")
    delivered = delivered_rows(staged)
    _report_unplaced(staged, f"{reports}/unplaced", "merge_deliveries")

    def merged(s: str) -> DataFrame:
        held = published_table(spark, target, s)
        ledger = read_ledger(spark, root, (s,)) if held is None else held.withColumn("statement", F.lit(s))
        rows = with_deliveries(ledger, delivered.filter(F.col("statement") == s))
        return newest_filings(rows).select(*LEDGER_COLUMNS)

    with ThreadPoolExecutor(len(STATEMENTS)) as pool:  # no statement's last tasks keep the others waiting
        tables = dict(zip(STATEMENTS, pool.map(merged, STATEMENTS)))
    publish_tables(spark, target, tables, MERGED_NAMES)
    return merged_ledger(spark, target)


def merged_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The tables that :func:`merge_deliveries` published at ``target``, stacked."""
    parts = [published_table(spark, target, s).select(F.lit(s).alias("statement"), *LEDGER_COLUMNS) for s in STATEMENTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- gate ------------------------------------------------------------------------


def _judged_filings(rows: DataFrame) -> DataFrame:
    """Totals, reasons against it and verdict of every delivered filing.

    ``rows`` carry ``_unreadable``, which marks amounts that aren't numbers.
    """

    def total(statement: str, account: str) -> Column:
        mine = (F.col("statement") == statement) & (F.col("cd_conta") == account) & (F.col("ordem_exerc") == CURRENT)
        return F.sum(F.when(mine, F.col("vl_conta")))

    filings = rows.groupBy("cd_cvm", "dt_refer", "versao").agg(
        total("BPA", "1").alias("ativo_total"),
        total("BPP", "2").alias("passivo_total"),
        F.collect_set("statement").alias("_statements"),  # three at most
        F.bool_or("_unreadable").alias("_unreadable"),
    )
    has = {s: F.array_contains("_statements", s) for s in STATEMENTS}
    apart = F.abs(F.col("ativo_total") - F.col("passivo_total"))
    reasons = {
        "desbalanceada": has["BPA"] & has["BPP"] & F.coalesce(apart > 1.0, F.lit(True)),
        **{f"sem_{s}": ~has[s] for s in STATEMENTS},
        "valor_invalido": F.col("_unreadable"),
    }
    found = F.array_compact(F.array(*(F.when(broken, F.lit(code)) for code, broken in reasons.items())))
    return filings.select(
        "cd_cvm", "dt_refer", "versao", "ativo_total", "passivo_total", F.array_sort(found).alias("motivos"),
        (F.size(found) == 0).alias("aceita"))


def accept_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check every delivered filing as a whole, publish sound ones and quarantine the others.

    A filing is a company, reference date and version; each of its statements
    comes from the archive with the greatest path that carries it. It is
    rejected without one of the three statements (``sem_BPA`` and so on), when
    assets and liabilities are more than 1 apart or one total is unknown
    (``desbalanceada``), or for an amount that isn't a number
    (``valor_invalido``). Tables ``accepted_dre``, ``accepted_bpp``,
    ``accepted_bpa``, ``rejected_filings`` (rows with their reasons) and
    ``rows_without_filing`` are replaced together. Returns the verdicts.
    """
    target = target or work_path(spark, "accept_deliveries")
    reports = f"{target}/reports/{uuid.uuid4().hex[:16]}"
    staged = stage_members(read_table(spark, root, "archives"), f"{reports}/members")
    report_problems(staged, f"{reports}/problems", "accept_deliveries")
    unreadable = F.col("_text").isNotNull() & F.col("vl_conta").isNull()
    placed = delivered_rows(staged, F.col("vl_conta").alias("_text")).withColumn("_unreadable", unreadable).drop("_text")
    chosen = keep_greatest(placed, (*FILING_KEYS, "versao"), ("path",)).drop("path")
    kept = drop_exact_repeats(chosen, ROW_KEY)

    verdicts = _judged_filings(kept)
    verdicts.write.parquet(f"{reports}/verdicts")
    verdicts = read_back(verdicts, f"{reports}/verdicts")
    # One small row per filing goes to the rows of that filing.
    judged = kept.drop("_unreadable").join(verdicts.select("cd_cvm", "dt_refer", "versao", "motivos", "aceita"), ["cd_cvm", "dt_refer", "versao"])
    tables = {s: judged.filter(F.col("aceita") & (F.col("statement") == s)).select(*LEDGER_COLUMNS) for s in STATEMENTS}
    tables["rejected"] = judged.filter(~F.col("aceita")).select("statement", *LEDGER_COLUMNS, "motivos")
    tables["unplaced"] = unplaced_rows(staged)
    publish_tables(spark, target, tables, ACCEPTED_NAMES)
    return verdicts


# --- preview ---------------------------------------------------------------------

INDICATOR_CONCEPTS = (
    "lucro_liquido", "patrimonio_liquido", "receita_financeira", "resultado_bruto", "receitas_operacionais", "despesas_adm")


def delivery_impact(spark: SparkSession, root: str) -> DataFrame:
    """What landed filings would change in the indicators of the stored ledgers.

    Indicators are computed twice from one aggregation: from each company's
    newest stored filings, and from the newest ones with the deliveries. One
    row per company, year and indicator that differ, a missing value included.
    Nothing is stored but the staged archives; the ledgers stay as they are.
    """
    wanted = ("DRE", "BPP")
    staged = stage_members(read_table(spark, root, "archives"), work_path(spark, "impact_members"), wanted)
    report_problems(staged, work_path(spark, "impact_problems"), "delivery_impact")
    delivered = delivered_rows(staged)
    companies = bounded_broadcast(delivered.select("cd_cvm").distinct())  # only their indicators can change
    stored = read_ledger(spark, root, wanted).join(companies, "cd_cvm", "left_semi")
    dictionary = read_table(spark, root, "concepts")

    def amounts(rows: DataFrame, state: str) -> DataFrame:
        own = tag_concepts(current_rows(newest_filings(rows)), dictionary, INDICATOR_CONCEPTS)
        return own.select("cd_cvm", "dt_refer", "concept", "vl_conta", F.lit(state).alias("state"))

    both = amounts(stored.withColumn("path", F.lit("")), "antes").unionByName(amounts(with_deliveries(stored, delivered), "depois"))
    panel = with_year(both).filter("ano IS NOT NULL").groupBy("state", "cd_cvm", "ano").agg(*concept_sums(INDICATOR_CONCEPTS))
    indicators = {
        "roe": percent_ratio("lucro_liquido", "patrimonio_liquido"),
        "margem": percent_ratio("resultado_bruto", "receita_financeira"),
        "eficiencia": percent_ratio(F.abs("despesas_adm"), "receitas_operacionais"),
        "yoy_lucro": growth_percent("lucro_liquido", previous_year_value("lucro_liquido", ("state", "cd_cvm"))),
    }
    values = panel.select("state", "cd_cvm", "ano", *(round_metric(v).alias(k) for k, v in indicators.items()))
    long = values.unpivot(["state", "cd_cvm", "ano"], list(indicators), "indicador", "valor")
    sides = long.groupBy("cd_cvm", "ano", "indicador").agg(
        *(F.max(F.when(F.col("state") == s, F.col("valor"))).alias(s) for s in ("antes", "depois")))
    return sides.filter(~F.col("antes").eqNullSafe(F.col("depois")))


# --- comparison ------------------------------------------------------------------


def comparison_frame(panel: DataFrame, rates: DataFrame, start: int, end: int) -> DataFrame:
    """Indicators, place and policy rate from the concept amounts of companies (cd_cvm, name, ano)."""
    by_company = Window.partitionBy("cd_cvm")

    def growth(concept: str) -> Column:
        first, last = (F.max(F.when(F.col("ano") == y, F.col(concept))).over(by_company) for y in (start, end))
        return round_metric(compound_growth(first, last, end - start))

    rows = panel.select(
        "*", percent_ratio("lucro_liquido", "patrimonio_liquido").alias("_roe"),
        growth("lucro_liquido").alias("cagr_lucro"), growth("receita_financeira").alias("cagr_receita"))
    places = rank_within(rows.filter("_roe IS NOT NULL").select("cd_cvm", "ano", "_roe"), "ano", "_roe", ascending=False)
    placed = rows.join(places.select("cd_cvm", "ano", "posicao"), ["cd_cvm", "ano"], "left")
    return placed.join(bounded_broadcast(rates.select("ano", "rate")), "ano", "left").select(
        "cd_cvm", "name", "ano", round_metric("_roe").alias("roe"), "posicao",
        round_metric(percent_ratio("resultado_bruto", "receita_financeira")).alias("margem"), "rate",
        round_metric(percent_ratio(F.abs("despesas_adm"), "receitas_operacionais")).alias("eficiencia"),
        "cagr_lucro", "cagr_receita")


def sector_comparison(
    spark: SparkSession, root: str, target: str | None = None, start: int = 2016, end: int = 2025
) -> DataFrame:
    """Compare the listed companies year by year, newest deliveries included.

    Reads the landed archives and the stored ledgers, keeps each company's
    newest filing per statement and date, and saves return on equity with its
    place among the listed companies, financial margin, the year's policy rate,
    efficiency, and compound growth from ``start`` to ``end`` as table
    ``sector_comparison``. One row per year with a current line of the income
    statement. Unreadable archives are listed below ``target/reports``.
    """
    target = target or work_path(spark, "sector_comparison")
    reports = f"{target}/reports/{uuid.uuid4().hex[:16]}"
    wanted = ("DRE", "BPP")
    staged = stage_members(read_table(spark, root, "archives"), f"{reports}/members", wanted)
    report_problems(staged, f"{reports}/problems", "sector_comparison")
    companies = bounded_broadcast(read_table(spark, root, "entities").select("cd_cvm", "name"))
    rows = with_deliveries(read_ledger(spark, root, wanted), delivered_rows(staged)).join(companies, "cd_cvm")
    panel = annual_panel(
        newest_filings(rows), read_table(spark, root, "concepts"), INDICATOR_CONCEPTS, keys=("cd_cvm", "name", "ano"))
    frame = comparison_frame(panel.filter("ano IS NOT NULL"), read_table(spark, root, "rates"), start, end)
    publish_tables(spark, target, {"comparison": frame}, {"comparison": "sector_comparison"})
    return published_table(spark, target, "comparison")
