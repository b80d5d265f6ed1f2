"""Mend text that keeps filings out of the indicators: wrong charsets and near-miss labels."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.labels import normalise_label
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.partitions import spread_rows
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_TYPES, STATEMENTS
from ledgerlens.session import work_path
from ledgerlens.sources.published import publish_tables, published_table
from ledgerlens.sources.tables import read_back, read_ledger, read_table

log = logging.getLogger(__name__)

#: The characters of bytes 128 to 159 in Windows-1252. Five of these bytes have none.
HIGH_CONTROLS = bytes(b for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))
WINDOWS_1252 = HIGH_CONTROLS.decode("windows-1252")

LOST = "\ufffd"
REPAIRED_NAMES = {s: f"repaired_{s.lower()}" for s in STATEMENTS}


def ungarbled(c: str) -> Column:
    """The text whose UTF-8 bytes were read as Windows-1252, where ``c`` is such a case; else NULL.

    That is so if ``c`` has a character beyond ASCII, all of them exist in
    Windows-1252, and their bytes there are valid UTF-8. The first of them is
    then a UTF-8 lead byte before a continuation byte, which rules out nearly all
    sound text before any conversion.
    """
    text = F.col(c)
    possible = (F.octet_length(text) > F.char_length(text)) & text.rlike(
        f"^[\\x00-\\x7F]*[\\xC2-\\xF4][\\xA0-\\xBF{WINDOWS_1252}][\\x00-\\x7F\\xA0-\\xFF{WINDOWS_1252}]*$")
    # Latin-1 has the same bytes, but for those characters.
    latin = F.translate(text, WINDOWS_1252, HIGH_CONTROLS.decode("latin-1"))
    return F.when(possible, F.try_validate_utf8(F.encode(latin, "ISO-8859-1").cast("string")))


def repair_garbled_text(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every ledger row, with text that was decoded with the wrong charset restored.

    Each damaged value is repaired once; all others, decomposed accents and
    edge spaces included, stay as they are. ``reparada`` marks rows with a
    repaired value, ``perdida`` rows with a character that was lost for good.
    The rows replace tables ``repaired_dre``, ``repaired_bpp`` and
    ``repaired_bpa`` at ``target``. Logged are the filings of either kind.
    """
    texts = [c for c in LEDGER_COLUMNS if c not in LEDGER_TYPES]
    target = target or work_path(spark, "repair_garbled_text")
    tables = {}
    for s in STATEMENTS:
        rows = read_ledger(spark, root, (s,)).withColumns({f"_{c}": ungarbled(c) for c in texts})
        values = {c: F.coalesce(f"_{c}", c) if c in texts else F.col(c) for c in LEDGER_COLUMNS}
        repaired = reduce(Column.__or__, (F.col(f"_{c}").isNotNull() for c in texts))
        lost = F.coalesce(F.concat_ws("", *(values[c] for c in texts)).contains(LOST), F.lit(False))
        tables[s] = rows.select(*(v.alias(c) for c, v in values.items()), repaired.alias("reparada"), lost.alias("perdida"))
    publish_tables(spark, target, tables, REPAIRED_NAMES)
    out = None
    for s in STATEMENTS:
        part = published_table(spark, target, s).select(F.lit(s).alias("statement"), "*")
        out = part if out is None else out.unionByName(part)
    filings = out.filter("reparada OR perdida").groupBy("statement", "cd_cvm", "dt_refer", "versao").agg(
        F.bool_or("reparada").alias("reparada"), F.bool_or("perdida").alias("perdida"))
    for r in filings.groupBy("statement").agg(F.count_if("reparada").alias("repaired"), F.count_if("perdida").alias("lost")).collect():
        log.warning("repair_garbled_text %s: %s filings repaired, %s with lost characters", r.statement, r.repaired, r.lost)
    return out


def _pieces(form: str, edits: int) -> Column:
    """``form`` cut into one piece more than ``edits``, each with its place; one empty piece if it is too short."""
    text, n = F.col(form), F.char_length(form)

    def piece(i: Column) -> Column:
        start = F.floor(i * n / (edits + 1)).cast("int")
        end = F.floor((i + 1) * n / (edits + 1)).cast("int")
        return F.struct(F.substr(text, start + 1, end - start).alias("piece"), start.alias("at"))

    whole = F.transform(F.sequence(F.lit(0), F.lit(edits)), piece)
    return F.when(n > edits, whole).otherwise(F.array(F.struct(F.lit("").alias("piece"), F.lit(0).alias("at"))))


def label_spelling_suggestions(spark: SparkSession, root: str, edits: int = 3) -> DataFrame:
    """Concepts behind account labels that miss a known spelling by at most ``edits`` characters.

    Labels are compared in their normal form (case, accents and spacing
    folded). Of a spelling cut into one piece more than there may be edits, at
    least one piece is whole in the label, about where it was: only labels that
    share one are compared. One row per label and concept, with the closest
    spelling and the companies that use the label.
    """
    dictionary = read_table(spark, root, "concepts").select("statement", "ds_conta", "concept")
    uses = read_ledger(spark, root).filter("ds_conta IS NOT NULL").groupBy("statement", "ds_conta").agg(
        F.count_distinct("cd_cvm").alias("empresas"))
    unknown = uses.join(bounded_broadcast(dictionary), ["statement", "ds_conta"], "left_anti")
    unknown = unknown.withColumn("form", normalise_label("ds_conta"))
    # Stored once: else the filters of the joins below would fold the label of every ledger row.
    location = work_path(spark, "unknown_labels")
    unknown.write.parquet(location)
    unknown = read_back(unknown, location)

    spellings = dictionary.withColumn("known", normalise_label("ds_conta")).withColumnRenamed("ds_conta", "grafia")
    spellings = spellings.select("*", F.inline(_pieces("known", edits)))
    sizes = sorted(r[0] for r in spellings.select(F.char_length("piece")).distinct().collect())
    # A form has about as many pieces of a size as letters. They are many more than the forms, so forms are
    # dealt out by their letters, and their pieces meet the dictionary where they are cut.
    letters = unknown.agg(F.sum(F.char_length("form"))).first()[0] or 0
    forms = spread_rows(unknown.select("statement", "form"), letters, "statement", "form").distinct()
    length = F.char_length("form")
    size = F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size")
    # Only sizes that a spelling of about this length is cut into.
    fits = (length >= F.col("size")) & (F.abs(length - F.col("size") * (edits + 1)) <= 2 * edits)
    starts = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.greatest(length - F.col("size"), F.lit(0))))
    starts = starts.otherwise(F.array(F.lit(0)))  # the empty piece of very short spellings
    places = forms.select("statement", "form", size).filter(fits).select("*", F.explode(starts).alias("place"))
    labels = places.select("statement", "form", "place", F.substr("form", F.col("place") + 1, "size").alias("piece"))
    near = (F.abs(F.col("place") - F.col("at")) <= edits) & (F.abs(F.char_length("form") - F.char_length("known")) <= edits)
    met = labels.join(bounded_broadcast(spellings), ["statement", "piece"]).filter((F.col("piece") == "") | near)
    pairs = met.select("statement", "form", "concept", "grafia", "known").distinct()
    close = pairs.withColumn("distancia", F.levenshtein("form", "known", edits)).filter("distancia >= 0")
    best = close.groupBy("statement", "form", "concept").agg(F.min(F.struct("distancia", "grafia")).alias("best"))
    return unknown.join(best, ["statement", "form"]).select(
        "statement", "ds_conta", "concept", "best.grafia", "best.distancia", "empresas")
