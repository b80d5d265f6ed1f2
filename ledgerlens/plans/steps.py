"""Single-step jobs: one ledger operation applied to whole stored tables.

Each job shows one building block of the larger jobs on the real tables:
filters, projections, the statement join, pivots, distinct lists, lags,
sorts, unions, the scalar indicator expressions, and the table and CSV
sinks. They read the tables below ``root`` and return a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import percent_ratio as ratio_expr
from ledgerlens.functions.metrics import round_metric as round_expr
from ledgerlens.operators.concepts import annual_panel, current_concept_rows, tag_concepts
from ledgerlens.operators.ledger import (
    current_rows,
    filter_entities as keep_listed,
    filter_label_contains as keep_fragments,
    filter_reference_date as keep_date,
    name_matches,
    with_year,
)
from ledgerlens.operators.panels import (
    group_count_min_max as count_min_max,
    join_statements as join_frames,
    lag_by_entity as lag_expr,
    pivot_concepts as pivot_frame,
)
from ledgerlens.plans.indicators import cagr_frame
from ledgerlens.plans.ingest import archive_ledger_rows
from ledgerlens.schema import LEDGER_COLUMNS, STATEMENTS
from ledgerlens.session import work_path
from ledgerlens.sources.csv_files import empty_text_ledger, read_processed_csv, write_processed_csv
from ledgerlens.sources.tables import read_back, read_ledger, read_statement, read_table, union_periods as stack


def _concepts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "concepts")


# --- filters and projections ------------------------------------------------


def filter_current_period(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every statement: ``ordem_exerc`` exactly ``ÚLTIMO``."""
    return current_rows(read_ledger(spark, root))


def filter_reference_date(spark: SparkSession, root: str, date: str = "2024-12-31") -> DataFrame:
    """Rows of every statement at one reference date (text comparison)."""
    return keep_date(read_ledger(spark, root), date)


def filter_account_labels(spark: SparkSession, root: str, concept: str = "lucro_liquido") -> DataFrame:
    """Current rows whose label is one of a concept's spellings, with the concept."""
    return current_concept_rows(read_ledger(spark, root), _concepts(spark, root), [concept]).select(
        "statement", *LEDGER_COLUMNS, "concept"
    )


def filter_label_contains(
    spark: SparkSession,
    root: str,
    fragments: Sequence[str] = ("Intermediação", "Resultado Bruto"),
) -> DataFrame:
    """Current income-statement rows whose label contains any fragment (case-sensitive)."""
    return keep_fragments(current_rows(read_ledger(spark, root, ("DRE",))), fragments)


def filter_name_regex(spark: SparkSession, root: str, pattern: str = "velmora|banco") -> DataFrame:
    """Income-statement rows whose company name matches, ignoring case; NULL never matches."""
    return read_ledger(spark, root, ("DRE",)).filter(name_matches(pattern))


def filter_entities(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every statement for the listed companies (size-checked broadcast semi join)."""
    return keep_listed(read_ledger(spark, root), read_table(spark, root, "entities"))


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Current income-statement lines with renamed columns: date, code, name, account, amount."""
    return current_rows(read_ledger(spark, root, ("DRE",))).select(
        F.col("dt_refer").alias("data"),
        "cd_cvm",
        F.col("denom_cia").alias("empresa"),
        F.col("ds_conta").alias("conta"),
        F.col("vl_conta").alias("valor"),
    )


def table_scan(spark: SparkSession, root: str, name: str = "dfp_dre") -> DataFrame:
    """A stored table registered by name and read back through the catalog."""
    read_table(spark, root, name).createOrReplaceTempView(f"scan_{name}")
    return spark.table(f"scan_{name}")


# --- joins, aggregates, windows -------------------------------------------------


def join_statements(spark: SparkSession, root: str) -> DataFrame:
    """Current net-income rows joined to same-date equity rows on date and company."""
    ledger, concepts = read_ledger(spark, root, ("DRE", "BPP")), _concepts(spark, root)
    rows = current_concept_rows(ledger, concepts, ["lucro_liquido", "patrimonio_liquido"])
    income = rows.filter(
        (F.col("statement") == "DRE") & (F.col("concept") == "lucro_liquido")
    ).select("dt_refer", "cd_cvm", "denom_cia", F.col("vl_conta").alias("lucro_liquido"))
    equity = rows.filter(
        (F.col("statement") == "BPP") & (F.col("concept") == "patrimonio_liquido")
    ).select("dt_refer", "cd_cvm", F.col("vl_conta").alias("patrimonio_liquido"))
    return join_frames(income, equity)


def group_count_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Rows and first and last reference date per statement and company."""
    return count_min_max(read_ledger(spark, root), ["statement", "cd_cvm"], "dt_refer")


def pivot_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Current income-statement rows pivoted to one column per concept (absent = 0).

    Labels are matched by a join with the dictionary. Only the concepts'
    names, which become the columns, reach the driver.
    """
    concepts = _concepts(spark, root).filter(F.col("statement") == "DRE")
    names = [r.concept for r in concepts.select("concept").distinct().orderBy("concept").collect()]
    return pivot_frame(tag_concepts(current_rows(read_ledger(spark, root, ("DRE",))), concepts, how="left"), names)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (statement, company code, company name) tuples over all rows."""
    return read_ledger(spark, root).select("statement", "cd_cvm", "denom_cia").distinct()


def distinct_values(spark: SparkSession, root: str, column: str = "denom_cia") -> DataFrame:
    """Sorted distinct values of one income-statement column (company names by default)."""
    ledger = read_ledger(spark, root, ("DRE",))
    return ledger.select(column).distinct().orderBy(column)


def lag_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Net income per company and year beside the previous filed year's (plain lag)."""
    panel = annual_panel(read_ledger(spark, root, ("DRE",)), _concepts(spark, root), ["lucro_liquido"])
    return lag_expr(panel, "lucro_liquido")


def sort_rows(spark: SparkSession, root: str, keys: Sequence[str] = ("cd_cvm", "ds_conta")) -> DataFrame:
    """Current income-statement lines sorted ascending by ``keys`` (a range-partitioned sort)."""
    return current_rows(read_ledger(spark, root, ("DRE",))).orderBy(*keys)


def union_periods(spark: SparkSession, root: str) -> DataFrame:
    """The stored income statement stacked with the landing-zone deliveries, by column name.

    Delivered rows carry the archive path and time; stored rows get NULL
    there. Duplicates are kept.
    """
    stored = read_statement(spark, root, "DRE")
    delivered = archive_ledger_rows(read_table(spark, root, "archives")).filter(
        F.col("statement") == "DRE"
    ).drop("statement")
    return stack([stored, delivered])


# --- scalar expressions ----------------------------------------------------------


def _roe_panel(spark: SparkSession, root: str) -> DataFrame:
    return annual_panel(
        read_ledger(spark, root, ("DRE", "BPP")),
        _concepts(spark, root),
        ["lucro_liquido", "patrimonio_liquido"],
    )


def percent_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Net income over equity per company and year, in percent, unrounded (NULL on 0)."""
    panel = _roe_panel(spark, root)
    return panel.withColumn("percentual", ratio_expr("lucro_liquido", "patrimonio_liquido"))


def round_metric(spark: SparkSession, root: str) -> DataFrame:
    """The same ratio rounded half away from zero to 2 places."""
    panel = _roe_panel(spark, root)
    return panel.withColumn(
        "percentual", round_expr(ratio_expr("lucro_liquido", "patrimonio_liquido"))
    )


def case_when_in(spark: SparkSession, root: str, concept: str = "receita_financeira") -> DataFrame:
    """Current income-statement lines with the amount if the label is the concept's, else 0."""
    rows = tag_concepts(
        current_rows(read_ledger(spark, root, ("DRE",))), _concepts(spark, root), [concept], how="left")
    amount = F.when(F.col("concept").isNotNull(), F.col("vl_conta")).otherwise(F.lit(0.0))
    return rows.select("dt_refer", "cd_cvm", "ds_conta", amount.alias(concept))


def compound_rate(
    spark: SparkSession, root: str, concept: str = "ativo_total", start: int = 2016, end: int = 2024
) -> DataFrame:
    """Compound annual growth of any concept between two years, per company, in percent."""
    statement = {"ativo_total": "BPA", "patrimonio_liquido": "BPP"}.get(concept, "DRE")
    rows = cagr_frame(read_ledger(spark, root, (statement,)), _concepts(spark, root), concept, start, end)
    return rows.select("cd_cvm", "inicial", "final", round_expr("cagr").alias("cagr"))


# --- sinks -----------------------------------------------------------------------


def route_by_statement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the stacked ledger once, partitioned by statement and year; count each table.

    Each statement's table is then read with partition pruning: only its
    folder is listed and scanned.
    """
    target = target or work_path(spark, "route_by_statement")
    routed = with_year(read_ledger(spark, root)).hint("rebalance", "statement", "ano")
    routed.write.mode("overwrite").partitionBy("statement", "ano").parquet(target)
    return read_back(routed, target).groupBy("statement").agg(F.count(F.lit(1)).alias("rows"))


def csv_sink(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The ledger tables written as processed UTF-8 CSV, one output per statement, read back.

    The outputs are ``target/statement=DRE`` and so on; older ones are replaced.
    """
    target = target or work_path(spark, "csv_sink")
    for s in STATEMENTS:  # one write each: a partitioned write would sort all rows first
        write_processed_csv(read_statement(spark, root, s), f"{target}/statement={s}")
    outputs = ((s, read_processed_csv(spark, f"{target}/statement={s}")) for s in STATEMENTS)
    frames = [f.select(F.lit(s).alias("statement"), *LEDGER_COLUMNS) for s, f in outputs if f is not None]
    return stack(frames or [empty_text_ledger(spark)])


def table_overwrite(spark: SparkSession, root: str, name: str = "raw_dre", target: str | None = None) -> DataFrame:
    """Replace a catalog table in full with the income statement and read it back.

    Overwrite mode drops the old contents, so running the load again never
    duplicates rows.
    """
    target = target or work_path(spark, name)
    read_statement(spark, root, "DRE").write.mode("overwrite").option("path", target).saveAsTable(name)
    return spark.table(name)
