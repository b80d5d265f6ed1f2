"""Data checks over the ledger: each returns a table of findings.

The checks cover the dictionary (coverage, unmapped spellings, label
variants), the grid of expected facts (gaps, duplicates, missing
statements), the filing format, arithmetic (balance sheet identity,
account roll-ups) and versions (restatements, prior-year comparatives).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.dates import iso_date
from ledgerlens.functions.labels import normalise_label
from ledgerlens.functions.metrics import percent_ratio, round_metric
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.concepts import concept_dictionary, current_concept_rows, tag_concepts
from ledgerlens.operators.ledger import current_rows, with_year
from ledgerlens.operators.partitions import spread_rows
from ledgerlens.operators.versions import ROW_KEY, latest_versions, split_repeated
from ledgerlens.schema import CURRENT, LEDGER_COLUMNS, LEDGER_SCHEMA, PRIOR, STATEMENTS
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_back, read_ledger, read_table

FILING = ("cd_cvm", "dt_refer", "versao")


def _concepts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "concepts")


# --- dictionary ------------------------------------------------------------


def concept_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per concept and year: filing companies, those using a known spelling, and the share."""
    concepts = _concepts(spark, root)
    rows = with_year(tag_concepts(current_rows(read_ledger(spark, root)), concepts, how="left"))
    pairs = rows.select("statement", "ano", "cd_cvm", "concept").distinct()
    filers = pairs.groupBy("statement", "ano").agg(
        F.count_distinct("cd_cvm").alias("empresas")
    )
    users = (
        pairs.filter(F.col("concept").isNotNull())
        .groupBy("statement", "concept", "ano")
        .agg(F.count(F.lit(1)).alias("com_conceito"))
    )
    per_statement = bounded_broadcast(concepts.select("statement", "concept").distinct())
    grid = filers.join(per_statement, "statement", "inner")
    out = grid.join(users, ["statement", "concept", "ano"], "left")
    com = F.coalesce(F.col("com_conceito"), F.lit(0)).cast("bigint")
    return out.select(
        "concept",
        "ano",
        "empresas",
        com.alias("com_conceito"),
        round_metric(percent_ratio(com, F.col("empresas"))).alias("cobertura"),
    )


def label_synonym_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Unmapped labels used at account codes where others use a concept's spelling.

    An account code is anchored to a concept when some company files a known
    spelling under it. Unmapped labels are first reduced to distinct
    (statement, cd_conta, ds_conta, cd_cvm) before the join to the small
    anchor table.
    """
    concepts = _concepts(spark, root)
    cur = current_rows(read_ledger(spark, root))
    anchors = (
        tag_concepts(cur, concepts).select("statement", "concept", "cd_conta").distinct()
    )
    dictionary = bounded_broadcast(concept_dictionary(concepts).select("statement", "ds_conta"))
    unmapped = (
        cur.filter(F.col("ds_conta").isNotNull())
        .join(dictionary, ["statement", "ds_conta"], "left_anti")
        .select("statement", "cd_conta", "ds_conta", "cd_cvm")
        .distinct()
    )
    hits = unmapped.join(anchors, ["statement", "cd_conta"], "inner")
    return hits.groupBy("statement", "concept", "cd_conta", "ds_conta").agg(
        F.count(F.lit(1)).alias("empresas")
    )


def normalised_label_groups(spark: SparkSession, root: str) -> DataFrame:
    """Labels that differ only in case, accents, Unicode form or spacing.

    The normal form is computed once per distinct label (few, compared with
    ledger rows) in a vectorised UDF; each (label, company) usage row is then
    tagged with it, and one aggregation per normal form collects the exact
    variants and counts the companies.
    """
    ledger = read_ledger(spark, root).filter(F.col("ds_conta").isNotNull())
    usage = ledger.select("statement", "ds_conta", "cd_cvm").distinct()
    normal = (
        usage.select("statement", "ds_conta")
        .distinct()
        .withColumn("label_norm", normalise_label("ds_conta"))
    )
    tagged = usage.join(normal, ["statement", "ds_conta"], "inner")
    groups = tagged.groupBy("statement", "label_norm").agg(
        F.sort_array(F.collect_set("ds_conta")).alias("variantes"),
        F.count_distinct("cd_cvm").alias("empresas"),
    )
    return groups.select(
        "statement",
        "label_norm",
        "variantes",
        F.size("variantes").cast("bigint").alias("n_variantes"),
        "empresas",
    ).filter(F.col("n_variantes") >= 2)


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every current label with its concept (NULL if unmapped), users and date span."""
    cur = current_rows(read_ledger(spark, root)).filter(F.col("ds_conta").isNotNull())
    per_label = cur.groupBy("statement", "ds_conta").agg(
        F.count_distinct("cd_cvm").alias("empresas"),
        F.min("dt_refer").alias("primeiro"),
        F.max("dt_refer").alias("ultimo"),
    )
    dictionary = bounded_broadcast(concept_dictionary(_concepts(spark, root)))
    return per_label.join(dictionary, ["statement", "ds_conta"], "left").select(
        "statement", "ds_conta", "concept", "empresas", "primeiro", "ultimo"
    )


# --- expected facts --------------------------------------------------------


def nonpositive_equity(spark: SparkSession, root: str) -> DataFrame:
    """Current equity rows with zero or negative amounts (ROE undefined or misleading)."""
    rows = current_concept_rows(
        read_ledger(spark, root, ("BPP",)), _concepts(spark, root), ["patrimonio_liquido"]
    )
    return rows.filter(F.col("vl_conta") <= 0).select(
        "cd_cvm", "denom_cia", "dt_refer", "versao", F.col("vl_conta").alias("patrimonio_liquido")
    )


def missing_periods(
    spark: SparkSession,
    root: str,
    first_year: int = 2010,
    last_year: int = 2024,
    concepts: Sequence[str] = ("lucro_liquido", "patrimonio_liquido"),
) -> DataFrame:
    """Expected (company, year, concept) cells of listed companies with no current row.

    The grid is generated per entity row (``explode`` of the years and
    concepts), not by a join; present cells are removed by an anti join. A
    row with a NULL amount still counts as present.
    """
    present = (
        current_concept_rows(read_ledger(spark, root), _concepts(spark, root), concepts)
        .select("cd_cvm", "ano", "concept")
        .distinct()
    )
    grid = (
        read_table(spark, root, "entities")
        .select("cd_cvm")
        .withColumn("ano", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumn("concept", F.explode(F.array(*[F.lit(c) for c in concepts])))
    )
    return grid.join(present, ["cd_cvm", "ano", "concept"], "left_anti")


def duplicate_facts(spark: SparkSession, root: str) -> DataFrame:
    """(company, date, concept) cells with more than one current row."""
    rows = current_concept_rows(read_ledger(spark, root), _concepts(spark, root))
    cells = rows.groupBy("cd_cvm", "dt_refer", "concept").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("versao").alias("versoes")
    )
    return cells.filter(F.col("linhas") > 1)


def entity_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per listed company in each statement and year, zeros included.

    The (statement, year) list is aggregated into one small array row and
    exploded per entity, so the grid grows with entities x years only.
    """
    ledger = with_year(read_ledger(spark, root))
    entities = read_table(spark, root, "entities").select("cd_cvm", "name")
    periods = ledger.select("statement", "ano").distinct().agg(
        F.collect_list(F.struct("statement", "ano")).alias("_periods")
    )
    grid = (
        entities.crossJoin(F.broadcast(periods))
        .select("cd_cvm", "name", F.explode("_periods").alias("_p"))
        .select("_p.statement", "_p.ano", "cd_cvm", "name")
    )
    keys = bounded_broadcast(entities.select("cd_cvm"))
    counts = (
        ledger.join(keys, "cd_cvm", "left_semi")
        .groupBy("statement", "ano", "cd_cvm")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    out = grid.join(counts, ["statement", "ano", "cd_cvm"], "left")
    return out.select(
        "statement", "ano", "cd_cvm", "name", F.coalesce("linhas", F.lit(0)).alias("linhas")
    )


def statement_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Filings that lack one or more of the three statements."""
    ledger = read_ledger(spark, root)
    has = {
        s: F.max((F.col("statement") == s).cast("int")).cast("boolean").alias(f"has_{s.lower()}")
        for s in STATEMENTS
    }
    filings = ledger.groupBy(*FILING).agg(has["DRE"], has["BPP"], has["BPA"])
    return filings.filter(~(F.col("has_dre") & F.col("has_bpp") & F.col("has_bpa")))


# --- format ----------------------------------------------------------------

def validation_reasons(refer: str = "_refer", fim: str = "_fim") -> Column:
    """Sorted array of the format rules a ledger row breaks (empty if none).

    ``refer`` and ``fim`` name columns holding ``dt_refer`` and
    ``dt_fim_exerc`` already parsed (NULL when not a valid ISO date).
    """
    ordem = F.col("ordem_exerc")
    ordem_ok = F.coalesce(ordem.isin(CURRENT, PRIOR), F.lit(False))
    dates_ok = F.col(refer).isNotNull() & F.col(fim).isNotNull()
    expected_end = F.when(ordem == CURRENT, F.col(refer)).otherwise(F.add_months(F.col(refer), -12))
    # Listed in alphabetical order, so the array comes out sorted.
    rules = [
        ("bad_date", ~dates_ok),
        ("bad_ordem", ~ordem_ok),
        ("bad_version", F.col("versao").isNull() | (F.col("versao") < 1)),
        ("no_amount", F.col("vl_conta").isNull()),
        ("no_company", F.col("cd_cvm").isNull()),
        ("no_label", F.col("ds_conta").isNull() | F.col("ds_conta").rlike(r"^\s*$")),
        ("period_mismatch", dates_ok & ordem_ok & (F.col(fim) != expected_end)),
    ]
    # concat_ws skips NULLs; joining and splitting keeps the whole expression
    # inside generated code (array lambdas would be interpreted row by row).
    joined = F.concat_ws(
        ",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]
    )
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def keeps_format(refer: str = "_refer", fim: str = "_fim") -> Column:
    """Whether a ledger row breaks none of the rules of :func:`validation_reasons`.

    As a filter it reads each date once, where the reasons read them for every rule.
    """
    ordem = F.col("ordem_exerc")
    period = F.when(ordem == CURRENT, F.col(fim) == F.col(refer)).when(
        ordem == PRIOR, F.col(fim) == F.add_months(F.col(refer), -12))
    kept = (
        F.col("cd_cvm").isNotNull() & F.col("vl_conta").isNotNull() & (F.col("versao") >= 1)
        & ~F.col("ds_conta").rlike(r"^\s*$") & period
    )
    return F.coalesce(kept, F.lit(False))


def validate_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the ledger into clean rows and a quarantine of rows breaking the format.

    Both are written below ``target``: ``outcome=clean`` and
    ``outcome=quarantine`` (with reasons), each with a folder per statement.
    Each is a write of its own, as a partitioned write would sort all rows
    first. Counts per statement are observed while writing and printed; the
    quarantine is returned as read back.
    """
    parsed = read_ledger(spark, root).select(
        "*", iso_date("dt_refer").alias("_refer"), iso_date("dt_fim_exerc").alias("_fim")
    )
    none = F.array().cast("array<string>")
    outcomes = {"clean": (keeps_format(), none), "quarantine": (~keeps_format(), validation_reasons())}
    target = target or work_path(spark, "validate_ledger")

    def write(part: tuple[str, str]) -> int:
        statement, outcome = part
        belongs, reasons = outcomes[outcome]
        rows = parsed.filter((F.col("statement") == statement) & belongs).select(*LEDGER_COLUMNS, reasons.alias("reasons"))
        observation = Observation(f"{statement}_{outcome}")
        observed = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").parquet(f"{target}/outcome={outcome}/statement={statement}")
        return int(observation.get.get("rows") or 0)

    parts = [(s, outcome) for s in STATEMENTS for outcome in outcomes]
    with ThreadPoolExecutor(len(STATEMENTS)) as pool:  # Spark runs several writes side by side
        counts = dict(zip(parts, pool.map(write, parts)))
    for s in STATEMENTS:
        print(f"validate_ledger {s}: passed={counts[s, 'clean']} quarantined={counts[s, 'quarantine']}")
    checked = parsed.select("statement", *LEDGER_COLUMNS, none.alias("reasons"), F.lit("").alias("outcome"))
    bad = read_back(checked, target).filter(F.col("outcome") == "quarantine")
    return bad.select("statement", *LEDGER_COLUMNS, "reasons")


def clean_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The passing rows written by :func:`validate_ledger` at ``target``."""
    stored = spark.read.schema(StructType([
        StructField("statement", StringType()), *LEDGER_SCHEMA.fields, StructField("outcome", StringType())
    ])).parquet(target)
    return stored.filter(F.col("outcome") == "clean").select("statement", *LEDGER_COLUMNS)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows identical in all 14 columns that occur more than once, with their count.

    Two passes keep the shuffle narrow: rows are first counted by a hash of
    their filing, period and account; only rows whose hash occurs more than
    once are then grouped on every column. Identical rows share it, so the
    result is exact, while rows with a unique key (nearly all) never cross the
    network with their labels.
    """
    ledger = read_ledger(spark, root)
    _, suspects = split_repeated(ledger, ROW_KEY)
    groups = suspects.groupBy("statement", *LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1)


# --- arithmetic ------------------------------------------------------------


def balance_check(spark: SparkSession, root: str, tolerance: float = 1.0) -> DataFrame:
    """Per filing: total assets (BPA ``1``) against liabilities and equity (BPP ``2``)."""
    cur = current_rows(read_ledger(spark, root, ("BPA", "BPP")))
    filings = cur.groupBy(*FILING).agg(
        F.sum(
            F.when((F.col("statement") == "BPA") & (F.col("cd_conta") == "1"), F.col("vl_conta"))
        ).alias("ativo_total"),
        F.sum(
            F.when((F.col("statement") == "BPP") & (F.col("cd_conta") == "2"), F.col("vl_conta"))
        ).alias("passivo_total"),
    )
    diff = F.col("ativo_total") - F.col("passivo_total")
    return filings.select(
        *FILING,
        "ativo_total",
        "passivo_total",
        diff.alias("diferenca"),
        F.coalesce(F.abs(diff) <= F.lit(tolerance), F.lit(False)).alias("balanced"),
    )


def account_rollup_check(spark: SparkSession, root: str) -> DataFrame:
    """Each parent account's amount against the sum of its direct sub-accounts.

    The parent code of ``a.b.c`` is ``a.b``. Every current row is keyed
    twice, as a parent by its own code and as a child by its parent's code,
    and one aggregation per (statement, filing, code) sums both sides; no
    join, and no pairs within a filing are formed.
    """
    cur = current_rows(read_ledger(spark, root)).select(
        "statement", *FILING, "cd_conta", "vl_conta"
    )
    keys = ("statement", *FILING)
    parent_code = F.regexp_extract("cd_conta", r"^(.*)\.[^.]+$", 1)
    as_parent = cur.select(
        *keys,
        F.col("cd_conta").alias("_code"),
        F.lit(True).alias("_is_parent"),
        F.lit(None).cast("string").alias("_child"),
        "vl_conta",
    )
    as_child = cur.filter(F.col("cd_conta").contains(".")).select(
        *keys,
        parent_code.alias("_code"),
        F.lit(False).alias("_is_parent"),
        F.col("cd_conta").alias("_child"),
        "vl_conta",
    )
    both = as_parent.unionByName(as_child).groupBy(*keys, "_code").agg(
        F.max(F.col("_is_parent").cast("int")).alias("_parents"),
        F.sum(F.when(F.col("_is_parent"), F.col("vl_conta"))).alias("valor"),
        F.count_distinct("_child").alias("filhos"),
        F.sum(F.when(~F.col("_is_parent"), F.col("vl_conta"))).alias("soma_filhos"),
    )
    found = both.filter((F.col("_parents") == 1) & (F.col("filhos") > 0))
    return found.select(
        "statement",
        "cd_cvm",
        "dt_refer",
        "versao",
        F.col("_code").alias("cd_conta"),
        "valor",
        "filhos",
        "soma_filhos",
        (F.col("valor") - F.col("soma_filhos")).alias("diferenca"),
    )


# --- versions --------------------------------------------------------------


def latest_version_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Only the latest filed version of each company's statement per date, repeats removed.

    Written below ``target`` as one table per statement (partitioned by
    statement), replacing the previous one, and returned as read back.
    """
    target = target or work_path(spark, "latest_version_ledger")
    for s in STATEMENTS:  # one write each: a partitioned write would sort all rows first
        latest = latest_versions(read_ledger(spark, root, (s,)), row_key=ROW_KEY)
        latest.drop("statement").write.mode("overwrite").parquet(f"{target}/statement={s}")
    return read_back(read_ledger(spark, root), target).select("statement", *LEDGER_COLUMNS)


def restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Account amounts a restated version changed relative to the version before it.

    The versions of each filing are listed (a small table) with the version
    that follows each one. Every current account row then appears twice in
    one aggregation: as the new value under its own version, and as the
    previous value under the version that follows it. Groups holding both
    sides with different values are the changes; no join between versions'
    rows is needed.
    """
    ledger = read_ledger(spark, root)
    keys = ("statement", "cd_cvm", "dt_refer")
    facts = current_rows(ledger).select(*keys, "versao", "cd_conta", "vl_conta")
    # All versions count, also one whose current rows are garbled: nothing is compared across it.
    versions = ledger.select(*keys, "versao").distinct()
    following = versions.withColumn(
        "_next", F.lead("versao").over(Window.partitionBy(*keys).orderBy("versao"))
    ).filter(F.col("_next").isNotNull())
    as_new = facts.select(
        *keys, "cd_conta", F.col("versao").alias("_v"), F.lit(True).alias("_new"), "vl_conta",
        F.lit(None).cast("int").alias("_prev"),
    )
    as_old = facts.join(following, [*keys, "versao"], "inner").select(
        *keys, "cd_conta", F.col("_next").alias("_v"), F.lit(False).alias("_new"), "vl_conta",
        F.col("versao").alias("_prev"),
    )
    sides = as_new.unionByName(as_old).groupBy(*keys, "cd_conta", "_v").agg(
        F.max(F.col("_new").cast("int")).alias("_has_new"),
        F.max((~F.col("_new")).cast("int")).alias("_has_old"),
        F.max("_prev").alias("versao_anterior"),
        F.max(F.when(F.col("_new"), F.col("vl_conta"))).alias("valor"),
        F.max(F.when(~F.col("_new"), F.col("vl_conta"))).alias("valor_anterior"),
    )
    changed = sides.filter(
        (F.col("_has_new") == 1)
        & (F.col("_has_old") == 1)
        & ~F.col("valor").eqNullSafe(F.col("valor_anterior"))
    )
    return changed.select(
        "statement",
        "cd_cvm",
        "dt_refer",
        "cd_conta",
        F.col("_v").alias("versao"),
        "versao_anterior",
        "valor_anterior",
        "valor",
        (F.col("valor") - F.col("valor_anterior")).alias("variacao"),
    )


def comparative_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Prior-year comparatives that disagree with what the company reported that year.

    Only the latest version of each filing counts. A current row of the
    filing of year y and a comparative row of the filing of year y + 1 both
    describe year y, so one aggregation keyed by (statement, company,
    account, year described) brings them together, with flags for which
    sides exist: a single shuffle of seven narrow columns and no join.
    Exact repeats collapse in the aggregation.
    """
    ledger = read_ledger(spark, root).select(
        "statement", "cd_cvm", "dt_refer", "versao", "ordem_exerc", "cd_conta", "vl_conta"
    )
    year_end = F.col("dt_refer").endswith("-12-31")
    latest = latest_versions(ledger.filter(year_end), ledger, distinct=False)
    year = F.year(iso_date("dt_refer"))
    is_current = F.col("ordem_exerc") == CURRENT
    is_prior = F.col("ordem_exerc") == PRIOR
    described = F.when(is_current, year).when(is_prior, year - 1)
    keys = ("statement", "cd_cvm", "cd_conta")
    sides = (
        spread_rows(latest.filter(is_current | is_prior), ledger.count(), *keys)
        .groupBy(*keys, described.alias("ano"))
        .agg(
            F.max(is_current.cast("int")).alias("_has_reported"),
            F.max(is_prior.cast("int")).alias("_has_comparative"),
            F.max(F.when(is_current, F.col("vl_conta"))).alias("reportado"),
            F.max(F.when(is_prior, F.col("vl_conta"))).alias("comparativo"),
        )
    )
    both = sides.filter((F.col("_has_reported") == 1) & (F.col("_has_comparative") == 1))
    differs = both.filter(~F.col("reportado").eqNullSafe(F.col("comparativo")))
    return differs.select(
        "statement",
        "cd_cvm",
        "cd_conta",
        "ano",
        "reportado",
        "comparativo",
        (F.col("comparativo") - F.col("reportado")).alias("diferenca"),
    )


def label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose label set changed from one labelled year to the next."""
    ledger = read_ledger(spark, root)
    cur = with_year(current_rows(ledger)).filter(F.col("ds_conta").isNotNull())
    keys = ("statement", "cd_cvm", "cd_conta")
    # An account has one or two current rows a year, so partial aggregation
    # would save little: partitioning by the account once serves both the
    # yearly label sets and the window over years (one shuffle, not two).
    yearly = (
        spread_rows(cur.select(*keys, "ano", "ds_conta"), ledger.count(), *keys)
        .groupBy(*keys, "ano")
        .agg(F.sort_array(F.collect_set("ds_conta")).alias("labels"))
    )
    w = Window.partitionBy(*keys).orderBy("ano")
    steps = yearly.select(
        *keys,
        "ano",
        F.lag("ano").over(w).alias("ano_anterior"),
        F.lag("labels").over(w).alias("antes"),
        F.col("labels").alias("depois"),
    )
    return steps.filter(
        F.col("ano_anterior").isNotNull() & (F.col("antes") != F.col("depois"))
    ).select("statement", "cd_cvm", "cd_conta", "ano", F.col("ano_anterior").cast("int"),
             "antes", "depois")


def scale_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose currency scale changes from one filed year to the next.

    A switch between thousands (``MIL``) and units (``UNIDADE``) makes
    growth rates jump by a factor of 1000 unless amounts are normalised.
    One row per company, statement and year whose set of scales differs
    from the previous filed year's.
    """
    ledger = with_year(read_ledger(spark, root))
    keys = ("statement", "cd_cvm")
    yearly = ledger.groupBy(*keys, "ano").agg(
        F.sort_array(F.collect_set(F.upper(F.trim("escala_moeda")))).alias("escalas")
    )
    w = Window.partitionBy(*keys).orderBy("ano")
    steps = yearly.select(
        *keys,
        "ano",
        F.lag("ano").over(w).alias("ano_anterior"),
        F.lag("escalas").over(w).alias("antes"),
        F.col("escalas").alias("depois"),
    )
    return steps.filter(F.col("ano_anterior").isNotNull() & (F.col("antes") != F.col("depois")))


def label_normal_form_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Concept coverage by exact spelling against coverage by normal form.

    Per concept and year of its statement: filing companies, those with a
    current row under an exact spelling (``com_conceito``) and those with a
    current row whose label has the same normal form as a spelling
    (``com_forma_normal``: case, accents, Unicode form and spacing folded).
    The gap is what exact matching misses. Normal forms are computed once
    per distinct label.
    """
    concepts = _concepts(spark, root)
    cur = with_year(current_rows(read_ledger(spark, root)))
    usage = cur.select("statement", "ano", "cd_cvm", "ds_conta").distinct()
    labels = usage.select("statement", "ds_conta").distinct().filter(F.col("ds_conta").isNotNull())
    normal = labels.withColumn("label_norm", normalise_label("ds_conta"))
    spellings = bounded_broadcast(
        concepts.select(
            "statement", "concept", "ds_conta", normalise_label("ds_conta").alias("label_norm")
        )
    )
    exact = usage.join(spellings.select("statement", "ds_conta", "concept"), ["statement", "ds_conta"])
    folded = usage.join(normal, ["statement", "ds_conta"]).join(
        spellings.select("statement", "label_norm", "concept").distinct(), ["statement", "label_norm"]
    )
    filers = usage.groupBy("statement", "ano").agg(F.count_distinct("cd_cvm").alias("empresas"))
    by_exact = exact.groupBy("statement", "concept", "ano").agg(
        F.count_distinct("cd_cvm").alias("com_conceito")
    )
    by_form = folded.groupBy("statement", "concept", "ano").agg(
        F.count_distinct("cd_cvm").alias("com_forma_normal")
    )
    grid = filers.join(bounded_broadcast(concepts.select("statement", "concept").distinct()), "statement")
    out = grid.join(by_exact, ["statement", "concept", "ano"], "left").join(
        by_form, ["statement", "concept", "ano"], "left"
    )
    return out.select(
        "concept",
        "ano",
        "empresas",
        F.coalesce("com_conceito", F.lit(0).cast("bigint")).alias("com_conceito"),
        F.coalesce("com_forma_normal", F.lit(0).cast("bigint")).alias("com_forma_normal"),
    )
