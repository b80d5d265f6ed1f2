"""Ingestion: landing-zone archives to typed ledger tables, and their audits.

The archives table (or a ``binaryFile`` scan of the landing zone) is read on
executors; see :mod:`ledgerlens.sources.archives`. Jobs that write take a
``target`` folder; by default a fresh folder in the shared work area below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import iso_date
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, LEDGER_TYPES, STATEMENTS
from ledgerlens.session import path_exists, work_path
from ledgerlens.sources.archives import (
    member_audit,
    member_profiles,
    member_rows,
    read_landing_zone,
    scan_members,
)
from ledgerlens.sources.csv_files import empty_text_ledger, read_processed_csv, write_processed_csv
from ledgerlens.sources.tables import read_back, read_ledger, read_table

log = logging.getLogger(__name__)

FILING_KEYS = ("statement", "cd_cvm", "dt_refer", "versao")


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archives")


def code_number(c: Column | str) -> Column:
    """Company code text (digits, leading zeros allowed) as bigint; else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(col).rlike(r"^\d+$"), F.trim(col).try_cast("bigint"))


def typed_text_ledger(raw: DataFrame) -> DataFrame:
    """Ledger text form: ``versao`` int, ``cd_cvm`` bigint, ``vl_conta`` double.

    Text that does not parse becomes NULL; every other column stays text.
    """
    casts = {
        "versao": F.col("versao").try_cast("int"),
        "cd_cvm": code_number("cd_cvm"),
        # A cast also takes words such as NaN, and digits that end in d or f.
        "vl_conta": F.when(~F.col("vl_conta").rlike("[A-DF-Za-df-z]"), F.col("vl_conta").try_cast("double")),
    }
    return raw.select(
        *[c for c in raw.columns if c not in LEDGER_COLUMNS],
        *[casts.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS],
    )


def _observe_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    metrics = [
        F.sum(F.when(F.col("statement") == s, 1).otherwise(0)).alias(s) for s in STATEMENTS
    ]
    return df.observe(observation, *metrics), observation


# --- manifest and audits ----------------------------------------------------


def archive_manifest(
    spark: SparkSession, root: str, first: int = 2010, last: int = 2025
) -> DataFrame:
    """Which yearly archives exist, for every year in a range.

    Only ``path`` and ``length`` are read (contents are never opened). A
    year without archives gives zeros and ``present = false``.
    """
    files = _archives(spark, root).select("path", "length")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    year = F.regexp_extract(name, r"^dfp_cia_aberta_(\d{4}).*\.zip$", 1)
    per_year = (
        files.withColumn("ano", F.when(year != "", year.cast("int")))
        .filter(F.col("ano").isNotNull())
        .groupBy("ano")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.when(F.col("length") > 0, 1).otherwise(0)).cast("bigint").alias(
                "nonempty_files"
            ),
        )
    )
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("ano"))
    out = years.join(per_year, "ano", "left")
    return out.select(
        "ano",
        F.coalesce("files", F.lit(0).cast("bigint")).alias("files"),
        F.coalesce("nonempty_files", F.lit(0).cast("bigint")).alias("nonempty_files"),
        (F.coalesce("nonempty_files", F.lit(0)) > 0).alias("present"),
    ).orderBy("ano")


def zip_member_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and statement: member ``ok``, ``missing`` or ``corrupt``, header and rows."""
    return member_audit(_archives(spark, root))


def zip_member_scan(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated statement members as raw text rows aligned by column name."""
    return member_rows(_archives(spark, root)).drop("modified")


def duplicate_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives whose bytes equal another archive's.

    Contents are grouped by SHA-256 digest and length (computed on the JVM
    side, so only 40 bytes per archive are shuffled); ``same_as`` is the
    group's first archive by modified time, then path.
    """
    archives = _archives(spark, root).filter(F.col("length") > 0)
    keyed = archives.select(
        "path", "modified", F.sha2("content", 256).alias("_digest"), F.length("content").alias("_n")
    )
    groups = keyed.groupBy("_digest", "_n").agg(
        F.min_by("path", F.struct("modified", "path")).alias("same_as"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") >= 2)
    return keyed.join(groups, ["_digest", "_n"], "inner").select("path", "same_as", "copies")


# --- schema inference ---------------------------------------------------------


def infer_member_schema(spark: SparkSession, root: str) -> DataFrame:
    """A column type for every column of each CSV member, derived from its values.

    Every CSV member counts (statements, index and non-consolidated ones).
    ``int`` or ``bigint`` when every non-empty value is an integer (by
    range), ``double`` when every one is a number, ``date`` or ``timestamp``
    when every one parses as such, else ``string`` (also for a column with
    no values). Chunks of a member are profiled in parallel pieces and
    combined by an aggregation; ``values`` counts the non-empty values.
    """
    profiles = member_profiles(_archives(spark, root))
    per_column = profiles.groupBy("path", "member", "column").agg(
        F.min("position").alias("position"),
        F.sum("values").alias("values"),
        *[F.bool_and(c).alias(c) for c in
          ("all_int", "all_int32", "all_number", "all_date", "all_timestamp")],
    )
    kind = (
        F.when(F.col("values") == 0, "string")
        .when(F.col("all_int") & F.col("all_int32"), "int")
        .when(F.col("all_int"), "bigint")
        .when(F.col("all_number"), "double")
        .when(F.col("all_date"), "date")
        .when(F.col("all_timestamp"), "timestamp")
        .otherwise("string")
    )
    return per_column.select("path", "member", "position", "column", kind.alias("type"), "values")


# --- loading -------------------------------------------------------------------


def ingest_frame(staged: DataFrame, entities: DataFrame) -> DataFrame:
    """Typed ledger rows of the listed companies from the text rows of members."""
    typed = typed_text_ledger(staged.select("statement", *LEDGER_COLUMNS))
    keys = bounded_broadcast(entities.select("cd_cvm"))
    kept = typed.join(keys, "cd_cvm", "left_semi")
    dates = {"dt_refer": iso_date("dt_refer"), "dt_fim_exerc": iso_date("dt_fim_exerc")}
    return kept.select(
        "statement",
        F.year(dates["dt_refer"]).alias("ano"),
        *[dates.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS],
    )


def stage_members(archives: DataFrame, path: str, statements: Sequence[str] = STATEMENTS, own_year: bool = False) -> DataFrame:
    """:func:`scan_members` written at ``path`` and read back: archives are opened once, whoever reads the rows."""
    scanned = scan_members(archives, statements, own_year)
    scanned.write.mode("overwrite").parquet(path)
    return read_back(scanned, path)


def ingest_filings(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    landing: str | None = None,
    years: Sequence[int] | None = None,
    statements: Sequence[str] = STATEMENTS,
) -> DataFrame:
    """Load the consolidated members of the landing zone for the listed companies.

    Archives come from the folder ``landing`` of ZIP files, else from the
    table ``archives`` below ``root``; those of other ``years`` are not
    opened. Writes one table per statement (``target/statement=DRE`` and so
    on), partitioned by ``ano``, replacing them in full. Rows written are
    logged; unreadable archives and missing members go to
    ``target/_problems``. Returns the loaded rows as read back.
    """
    if landing:
        archives = read_landing_zone(spark, landing, years)
    else:
        archives = _archives(spark, root)
        if years is not None:
            named = F.regexp_extract("path", r"dfp_cia_aberta_(\d{4})[^/]*$", 1)
            archives = archives.filter(named.isin([str(y) for y in years]))
    staged = stage_members(archives, work_path(spark, "ingest_members"), statements)
    rows = ingest_frame(staged.filter("problem IS NULL"), read_table(spark, root, "entities"))
    target = target or work_path(spark, "ingest_filings")
    observed, observation = _observe_counts(rows, "ingest_filings")
    # Rebalance by the partition columns: a few well-sized files per year
    # and statement rather than one per task and partition.
    observed.hint("rebalance", "statement", "ano").write.mode("overwrite").partitionBy(
        "statement", "ano"
    ).parquet(target)
    for s in statements:
        log.warning("ingest_filings %s: %s rows written", s, observation.get.get(s) or 0)
    report_problems(staged, f"{target}/_problems", "ingest_filings")
    return read_back(rows, target).select("statement", "ano", *LEDGER_COLUMNS)


def report_problems(staged: DataFrame, path: str, job: str) -> None:
    """Write the members that staged rows report as missing or unreadable; log how many there are."""
    problems = staged.filter("problem IS NOT NULL").select("path", "statement", F.col("problem").alias("status"))
    problems.write.mode("overwrite").parquet(path)
    for status, n in read_back(problems, path).groupBy("status").count().collect():
        log.warning("%s: %s members %s, listed in %s", job, n, status, path)


def archive_ledger_rows(archives: DataFrame) -> DataFrame:
    """Member rows in ledger text form, with the archive ``path`` and ``modified`` time."""
    return typed_text_ledger(member_rows(archives)).drop("ano")


def choose_new_filings(
    rows: DataFrame, held: DataFrame | None, prefer_latest: bool = True
) -> DataFrame:
    """Rows of the filings in ``rows`` that ``held`` does not hold.

    A filing is (statement, cd_cvm, dt_refer, versao). When several archives
    carry the same filing, one archive supplies all its rows: the latest
    modified (then greatest path) with ``prefer_latest``, else the earliest
    (then smallest path). The choice is an aggregation per filing (partial
    per task, so a large filing is not gathered in one place), joined back
    on the filing key and path. Pass staged ``rows``: they are read twice.
    """
    fresh = rows
    if held is not None:
        known = held.select(*(F.col(c).alias(f"_{c}") for c in FILING_KEYS)).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILING_KEYS]  # keys that don't parse are NULL
        fresh = rows.join(known, same, "left_anti")
    order = F.struct("modified", "path")
    pick = F.max_by if prefer_latest else F.min_by
    chosen = (
        fresh.select(*FILING_KEYS, "path", "modified")
        .groupBy(*FILING_KEYS)
        .agg(pick("path", order).alias("_chosen"))
    )
    # Null-safe equality: a key may be NULL when its text does not parse.
    cond = [fresh[c].eqNullSafe(chosen[c]) for c in FILING_KEYS]
    cond.append(fresh["path"] == chosen["_chosen"])
    picked = fresh.join(chosen, cond, "left_semi")
    return picked.select("statement", *LEDGER_COLUMNS)


FILING_SCHEMA = "statement string, cd_cvm bigint, dt_refer string, versao int, load_id string"


def completed_loads(spark: SparkSession, target: str) -> DataFrame:
    """``load_id`` of every load at ``target`` that ran to its end."""
    path = f"{target}/loads"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "load_id string")
    return spark.read.schema("load_id string").parquet(path).distinct()


def appended_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the completed loads at ``target``; what a stopped load left is not read."""
    schema = T.StructType([T.StructField("statement", T.StringType()), *LEDGER_SCHEMA.fields,
                           T.StructField("load_id", T.StringType())])
    path = f"{target}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(completed_loads(spark, target), "load_id", "left_semi")


def stored_filings(spark: SparkSession, target: str) -> DataFrame:
    """Keys of the filings appended at ``target``: a small table beside the ledger."""
    path = f"{target}/filings"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FILING_SCHEMA).select(*FILING_KEYS)
    filings = spark.read.schema(FILING_SCHEMA).parquet(path)
    return filings.join(completed_loads(spark, target), "load_id", "left_semi").select(*FILING_KEYS)


def append_new_filings(
    spark: SparkSession,
    archives: DataFrame,
    target: str,
    held: DataFrame | None,
    load_id: str,
    prefer_latest: bool,
) -> DataFrame:
    """Append the filings of ``archives`` not in ``held`` (nor at ``target``).

    The archive scan is staged once as Parquet (cutting its lineage); what it
    could not read is reported at ``target/problems/<load_id>``. The new
    rows are written at ``target/ledger``, then their filings' keys, and last
    the load's name at ``target/loads``: only then do they count. A load that
    was stopped leaves nothing that is read, and one that runs again under
    its name replaces its own partitions. Returns the rows of this load.
    """
    staged = stage_members(archives, f"{target}/_staging/load_id={load_id}")
    report_problems(staged, f"{target}/problems/{load_id}", load_id)
    rows = typed_text_ledger(staged.filter("problem IS NULL").drop("problem", "ano"))
    already = stored_filings(spark, target)
    held = already if held is None else held.select(*FILING_KEYS).unionByName(already)
    new = choose_new_filings(rows, held, prefer_latest).withColumn("load_id", F.lit(load_id))

    def replace(frame: DataFrame, table: str, *parts: str) -> None:
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(
            f"{target}/{table}")

    replace(new, "ledger", "statement", "load_id")
    written = read_back(new, f"{target}/ledger").filter(F.col("load_id") == load_id)
    replace(written.select(*FILING_KEYS, "load_id").distinct(), "filings", "load_id")
    spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").parquet(f"{target}/loads")
    return written.select("statement", *LEDGER_COLUMNS)


def incremental_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append to the ledgers only the filings they do not hold yet.

    Held filings are those of the loaded ledger tables below ``root`` and
    those already appended at ``target`` (default: a fresh folder in the
    work area). A filing carried by several archives comes from the latest
    one. A rerun appends nothing; unreadable archives are reported. Returns
    the rows appended by this run.
    """
    target = target or work_path(spark, "incremental_ingest")
    held = read_ledger(spark, root).select(*FILING_KEYS)
    archives = _archives(spark, root)
    load_id = f"load-{uuid.uuid4().hex[:16]}"
    return append_new_filings(spark, archives, target, held, load_id, prefer_latest=True)


# --- processed CSV --------------------------------------------------------------

CSV_NAMES = {"BPA": "bpa_bancos", "BPP": "bpp_bancos", "DRE": "dre_bancos"}


def export_statement_csv(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Listed companies' member rows as one UTF-8 CSV output per statement.

    The filtered rows are staged once as Parquet partitioned by statement
    (cutting the lineage of the archive scan); each CSV output then reads
    only its own partition. A statement without rows writes nothing; rows
    written are reported, and the company names found per statement are
    written to ``target/_names``. Returns the outputs read back, with text
    exactly as in the members.
    """
    target = target or work_path(spark, "export_statement_csv")
    raw = member_rows(_archives(spark, root))
    keys = bounded_broadcast(read_table(spark, root, "entities").select("cd_cvm"))
    kept = raw.withColumn("_code", code_number("cd_cvm")).join(
        keys.withColumnRenamed("cd_cvm", "_code"), "_code", "left_semi"
    )
    staged_path = f"{target}/_staged"
    observed, observation = _observe_counts(kept.select("statement", *LEDGER_COLUMNS), "export")
    observed.write.mode("overwrite").partitionBy("statement").parquet(staged_path)
    counts = observation.get
    staged = read_back(kept.select("statement", *LEDGER_COLUMNS), staged_path)
    outputs = []
    for s in STATEMENTS:
        part = staged.filter(F.col("statement") == s).select(*LEDGER_COLUMNS)
        out_path = f"{target}/{CSV_NAMES[s]}"
        if not counts.get(s):
            if path_exists(spark, out_path):
                write_processed_csv(part, out_path)  # older rows must not stay
            continue
        write_processed_csv(part, out_path)
        log.warning("export_statement_csv %s: %s rows", s, counts[s])
        outputs.append((s, out_path))
    # Company names found per statement: a report table beside the outputs
    # (it grows with the companies, so it is not brought to the driver).
    names = staged.filter(F.col("denom_cia").isNotNull()).select("statement", "denom_cia").distinct()
    names.orderBy("statement", "denom_cia").write.mode("overwrite").parquet(f"{target}/_names")
    found = read_back(names, f"{target}/_names").groupBy("statement").count()
    for row in found.collect():
        log.warning("export_statement_csv %s: %s company names", row.statement, row["count"])
    frames = [
        read_processed_csv(spark, path).select(F.lit(s).alias("statement"), *LEDGER_COLUMNS)
        for s, path in outputs
    ]
    if not frames:
        return empty_text_ledger(spark)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_processed_csv(
    spark: SparkSession, files: Mapping[str, str], target: str | None = None
) -> DataFrame:
    """Load processed statement CSVs into tables ``raw_bpa``, ``raw_bpp``, ``raw_dre``.

    ``files`` maps a statement to its CSV location. Each existing file is
    read by column name (an absent one is skipped with a warning);
    ``versao``, ``cd_cvm`` and ``vl_conta`` are cast and other columns stay
    text. Every table with a file is replaced in full, even by no rows, at
    ``target/raw_xxx``, and registered in the catalog under its name. Returns
    one row per loaded table: rows read (observed while writing) and rows
    loaded (counted in the stored table).
    """
    target = target or work_path(spark, "load_processed_csv")

    def load(statement: str) -> tuple[str, int, int] | None:
        path, table = files.get(statement), f"raw_{statement.lower()}"
        frame = read_processed_csv(spark, path) if path else None
        if frame is None:
            log.warning("load_processed_csv: no file for %s, skipped", table)
            return None
        typed = frame.select(*(
            F.col(c).try_cast(LEDGER_TYPES[c]).alias(c) if c in LEDGER_TYPES else F.col(c) for c in LEDGER_COLUMNS))
        observation = Observation(table)
        observed = typed.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").option("path", f"{target}/{table}").saveAsTable(table)
        return table, int(observation.get.get("rows") or 0), read_back(typed, f"{target}/{table}").count()

    with ThreadPoolExecutor(len(STATEMENTS)) as pool:  # Spark runs the three loads side by side
        report = [found for found in pool.map(load, STATEMENTS) if found]
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_loaded bigint")


def loaded_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """One table written by :func:`load_processed_csv` at ``target``."""
    return spark.read.parquet(f"{target}/{table}").select(*LEDGER_COLUMNS)
