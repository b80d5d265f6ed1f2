"""Find and redact secrets: known formats, and strings of high entropy.

A window slides over every candidate string, and the Shannon entropy of its
characters is kept up to date from the counts of the character that enters
and the one that leaves. What the allow list matches is not reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import let

#: Known formats, in the order that breaks ties between spans with one start.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Matches whose places are summed up at once.
BLOCK = 128
#: Characters in the sliding window; shorter strings are no candidates.
WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Character classes with the least entropy, in bits a character, of a secret.
#: The first class that holds the whole candidate counts.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9+/_-]+$", 3.7))
#: Candidates that are no secrets: without digits or letters, UUIDs, dated paths and names.
ALLOWED = (
    r"^[^0-9]+$",
    r"^[^A-Za-z]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z]+([/_-][A-Za-z]+)*[/_-][0-9]{1,4}([/_-][A-Za-z0-9]{1,12})*$",
    r"(?i)example",
)


def _running_sums(steps: Column) -> Column:
    """The sum up to each of ``steps``.

    Adding to an array copies it, so sums are made in blocks, then moved on by
    the sums of the blocks before: a text with very many steps stays quick.
    """

    def within(values: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("sums"))
        return F.aggregate(values, none, lambda a, x: F.struct(
            (a["at"] + x).alias("at"), F.array_append(a["sums"], a["at"] + x).alias("sums")))

    def moved(blocks: Column) -> Column:
        before = within(F.transform(blocks, lambda b: b["at"]))["sums"]
        return let(before, lambda sums: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b["sums"], lambda x: x + F.when(i > 0, F.get(sums, i - 1)).otherwise(0)))))

    starts = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: within(F.slice(steps, b * BLOCK + 1, BLOCK)))
    return F.when(F.size(steps) <= BLOCK, within(steps)["sums"]).otherwise(let(blocks, moved))


def _located(text: Column, pattern: str) -> Column:
    """Start and end, in code points, of every match of ``pattern`` from left to right."""

    def sums(parts: Column) -> Column:
        steps = F.transform(parts, lambda p: p["gap"] + p["size"])
        return let(_running_sums(steps), lambda ends: F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - p["size"]).alias("start"), end.alias("end"))))

    def spans(found: Column) -> Column:
        parts = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found,
                           lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x).alias("size")))
        none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
        return F.when(F.size(found) == 0, none).otherwise(sums(parts))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _ranked(spans: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("kind"), s["end"].alias("end")))


def _assigned(text: Column) -> Column:
    """Assignments to names of secrets, with a value of 12 characters or more."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    return let(_located(text, ASSIGN), lambda spans: F.when(F.size(spans) == 0, spans).otherwise(
        let(values, lambda found: F.filter(spans, lambda s, i: F.length(F.get(found, i)) >= 12))))


def _high_entropy(string: Column, least: Column) -> Column:
    """Where windows of ``string`` reach ``least`` bits: struct(start, end), or null.

    Entropy = log2(window) - sum / window, where sum adds count * log2(count)
    over the window's characters. When the window moves on, only the counts of
    the character that enters and of the one that leaves change the sum.
    """

    def xlogx(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def number(codes: Column, code: Column) -> Column:
        return F.size(F.filter(codes, lambda c: c == code))

    def slide(codes: Column) -> Column:
        def step(a: Column, i: Column) -> Column:
            entering = F.get(codes, i)
            leaving = F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1)
            first = F.greatest(i - WINDOW + 1, F.lit(0))
            between = F.slice(codes, first + 1, i - first)  # in the window before and after

            def moved(stay: Column) -> Column:
                up, down = number(stay, entering), number(stay, leaving)
                change = F.when(leaving == entering, 0.0).otherwise(
                    xlogx(up + 1) - xlogx(up) - F.when(leaving >= 0, xlogx(down + 1) - xlogx(down)).otherwise(0.0))
                return let(a["sum"] + change, lambda total: let(
                    (i >= WINDOW - 1) & (F.lit(WINDOW).cast("double") * (F.log2(F.lit(float(WINDOW))) - least) >= total - 1e-9),
                    lambda hot: F.struct(
                        total.alias("sum"),
                        F.when(hot & (a["start"] < 0), i - WINDOW + 1).otherwise(a["start"]).alias("start"),
                        F.when(hot, i + 1).otherwise(a["end"]).alias("end"))))

            return let(between, moved)

        empty = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), empty, step,
                           lambda a: F.when(a["start"] >= 0, F.struct(a["start"].alias("start"), a["end"].alias("end"))))

    return let(F.transform(F.split(string, ""), lambda c: F.ascii(c)), slide)


def _entropic(text: Column, allowed: Sequence[str]) -> Column:
    """Candidate strings' windows of high entropy, unless the allow list has the string."""
    pattern = "|".join(f"(?:{x})" for x in allowed)

    def least(string: Column) -> Column:
        out = F.when(string.rlike(CLASSES[0][0]), CLASSES[0][1])
        for chars, bits in CLASSES[1:]:
            out = out.when(string.rlike(chars), bits)
        return out

    def found(spans: Column) -> Column:
        strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
        placed = F.zip_with(spans, strings, lambda s, x: F.struct(s["start"].alias("at"), x.alias("string")))
        secret = F.filter(placed, lambda p: ~p["string"].rlike(pattern)) if allowed else placed
        hot = F.transform(secret, lambda p: let(_high_entropy(p["string"], least(p["string"])), lambda h: F.struct(
            (p["at"] + h["start"]).alias("start"), (p["at"] + h["end"]).alias("end"))))
        return F.when(F.size(spans) == 0, spans).otherwise(F.filter(hot, lambda s: s["start"].isNotNull()))

    # Only strings with digits can be secrets here, and few texts have any.
    return F.when(text.rlike("[0-9]"), let(_located(text, CANDIDATE), found)).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int>>)"))


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets of ``text``, sorted: array of struct(start, kind, end); null text has none.

    ``kind`` is the place in ``KINDS``. Positions count code points from 0,
    and ends are exclusive. Spans of different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(
        _ranked(_assigned(text), "assign"),
        _ranked(_located(text, ACCESS), "access"),
        _ranked(_located(text, HEX), "hex"),
        _ranked(_entropic(text, allowed), "entropy"),
    ))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(documents: DataFrame) -> DataFrame:
    """Secrets of every document (doc_id, text), with a digest of those of known formats."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"] < KINDS.index("entropy"))

    def n(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return documents.select("doc_id", secret_spans(F.col("text")).alias("spans")).select(
        "doc_id", n("assign"), n("access"), n("hex"),
        F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
        n("entropy"),
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when((s["start"] < a["at"]), a["parts"]).otherwise(
                F.concat(a["parts"], F.array(gap, F.lit(mark)))).alias("parts"),
        )

    def rest(a: Column) -> Column:
        return F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with secrets redacted; n_chars, if there is one, follows the text."""
    marked = documents.select(F.struct("*").alias("document"), secret_spans(F.col("text")).alias("spans"))
    clean = redact(F.col("document.text"), F.col("spans"))
    own = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        changed = F.col("document.n_chars").isNotNull() & (F.size("spans") > 0)
        own["n_chars"] = F.when(changed, F.length("clean")).otherwise(F.col("document.n_chars")).cast(
            documents.schema["n_chars"].dataType)
    return marked.withColumn("clean", clean).select(
        *(own.get(c, F.col("document")[c]).alias(c) for c in documents.columns))
